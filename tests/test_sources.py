"""Landed-file scans: only files matching the whole pattern are read, and lineage is kept."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ledger_rows import GOLDEN, HEADER, lines_df, write_landing
from ledgerlake.sources import publish
from ledgerlake.sources.landed import _glob_regex, raw_from_landed_files, raw_from_landed_lines


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + "".join(line + "\n" for line in lines))


def test_scan_keeps_only_files_at_the_pattern_depth(spark, scratch):
    root = f"{scratch}/landing"
    write_landing(root)
    extra = [GOLDEN[0]]
    _write(f"{root}/ledgers/east/loose.csv", extra)
    _write(f"{root}/ledgers/east/2024/deeper/txn_2024-01-07.csv", extra)
    _write(f"{root}/ledgers/east/2024/notes.txt", extra)
    _write(f"{root}/elsewhere/east/2024/txn_2024-01-07.csv", extra)
    raw = raw_from_landed_files(spark, root, relative_paths=True)
    assert raw.count() == len(GOLDEN)
    assert {r.source_file for r in raw.select("source_file").distinct().collect()} == {
        "ledgers/east/2024/txn_2024-01-07.csv",
        "ledgers/east/2024/txn_2024-01-08.csv",
        "ledgers/west/2024/txn_2024-01-08.csv",
    }


def test_files_and_line_table_give_the_same_rows(spark, scratch):
    root = f"{scratch}/landing"
    write_landing(root)
    stamp = datetime.datetime(2025, 1, 1)
    from_files = raw_from_landed_files(spark, root, relative_paths=True, load_time=stamp)
    from_lines = raw_from_landed_lines(lines_df(spark), load_time=stamp)
    assert from_files.exceptAll(from_lines).count() == 0
    assert from_lines.exceptAll(from_files).count() == 0
    assert from_files.where(F.col("file_date") == F.lit(datetime.date(2024, 1, 7))).count() == 5


def test_glob_translation():
    folder, name, regex = _glob_regex("ledgers/*/*/*.csv")
    assert (folder, name) == ("ledgers", "*.csv")
    assert regex == r"^ledgers/[^/]*/[^/]*/[^/]*\.csv$"
    assert _glob_regex("ledgers/{a,b}/*.csv") is None


def test_every_spelling_of_the_landing_root_gives_all_rows(spark, scratch):
    root = f"{scratch}/landing"
    write_landing(root, GOLDEN)
    rows = [sorted(r.source_file for r in raw_from_landed_files(spark, spelled, relative_paths=True).collect())
            for spelled in (root, f"file:{root}", f"file://{root}", f"{scratch}/./landing/")]
    assert len(rows[0]) == len(GOLDEN) and all(r == rows[0] for r in rows)


def test_unreadable_manifest_is_not_taken_for_an_empty_one(spark, scratch):
    os.makedirs(f"{scratch}/out/_manifest")
    with open(f"{scratch}/out/_manifest/part-0.parquet", "w", encoding="utf-8") as f:
        f.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        publish.manifest(spark, f"{scratch}/out").count()
    assert publish.manifest(spark, f"{scratch}/none").count() == 0
