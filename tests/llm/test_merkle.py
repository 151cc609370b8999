"""Merkle manifests against a plain recursion over the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import merkle

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _plain(nodes, fan_out):
    """Root of a list of digests, and for each its siblings (left, right) from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % fan_out
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fan_out])))
        nodes = [sha("".join(nodes[i : i + fan_out])) for i in range(0, len(nodes), fan_out)]
        at = [i // fan_out for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out, block", [(2, 4), (3, 1024)])
def test_proofs_equal_a_plain_recursion(spark, monkeypatch, fan_out, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    rows = [(i, ["en", None, "é", "en"][i % 4] if i < 30 else "en", f"text {i}") for i in range(0, 77)]
    rows += [(5, "de", "x"), (5, "de", "x"), (None, "de", None), (1 << 40, "fr", "")]  # a repeated row, one without an id, a tree of one leaf
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash"))
    leaves = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    got = merkle.prove_rows(leaves, fan_out=fan_out).withColumn("folded", merkle.fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append((-1 if r[0] is None else r[0], sha("".join(map(field, r)))))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    grown = {t: _plain([leaf for _, leaf in sorted(trees[t])], fan_out) for t in order}
    root, upper = _plain([grown[t][0] for t in order], fan_out)
    expected = sorted((leaf, grown[t][0], path + above) for t, above in zip(order, upper) for (_, leaf), path in zip(sorted(trees[t]), grown[t][1]))
    assert sorted((r.leaf, r.subroot, list(zip(r.before, r.after))) for r in got) == expected
    assert {r.root for r in got} == {r.folded for r in got} == {root}


def test_no_rows(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.prove_rows(leaves).count() == 0
