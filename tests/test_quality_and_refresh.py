"""Gates, rule reports, and the full refresh's publish-or-keep behaviour."""

import pytest
from pyspark.sql import functions as F
from ledgerlake.config import R1_STANDARDISED, R2_RECONSTRUCTED
from ledgerlake.operators.quality import ExpectationFailed, expect_or_drop, expect_or_fail, rule_report
from ledgerlake.sources import publish


def test_null_rule_results_count_as_broken(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    rules = {"non_negative": "x >= 0"}
    assert expect_or_drop(df, rules).count() == 1
    with pytest.raises(ExpectationFailed) as err:
        expect_or_fail(df, rules, "t")
    assert err.value.broken == {"non_negative": 2}
    report = rule_report(df, "RX", "fail", rules).first()
    assert (report.checked, report.failed, report.rule_no) == (3, 2, 1)


def test_silver_rules_count_failures(spark, data_root):
    from ledgerlake.plans import silver

    report = {(r.rule_set, r.rule_no): r for r in silver.silver_rule_report(spark, f"{data_root}/sf0.001").collect()}
    assert len(report) == len(R1_STANDARDISED) + len(R2_RECONSTRUCTED)
    rows = silver.rule_violation_rows(spark, f"{data_root}/sf0.001")
    per_rule = {(r.rule_set, r.rule_no): r["count"] for r in rows.groupBy("rule_set", "rule_no").count().collect()}
    for key, r in report.items():
        assert per_rule.get(key, 0) == r.failed
    assert all(r.checked == report[("R1", 1)].checked for r in report.values())
    assert rows.where(F.col("rule_set").isNull()).count() == 0
