"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what the next one works
on. All but the last return the columns of ``documents``: they drop or reorder
rows. The last one returns each document's place in the packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, ngram_join, packing, quality_votes, toxicity
from ledgerlake.llm.membership import among
from ledgerlake.sources.storage import stored, written_place
from ledgerlake.sources.tables import load_table


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``rejected`` names by doc_id.

    It sees each row under a number of its own, so repeated and missing ids do no
    harm. ``docs`` must be read from files that Spark wrote.
    """
    rows = docs.withColumn("row_place", written_place())
    out = rejected(rows.withColumn("doc_id", F.col("row_place")).drop("row_place")).select(F.col("doc_id").alias("row_place"))
    return among(rows, F.col("row_place"), out, keep=False).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones calls clean."""
    labels = load_table(spark, tables_dir, "labels").where(toxicity.hash_fold(F.col("doc_id"), 4) != 2)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.toxicity_scores(docs, model).where(~F.col("is_toxic")).select(*docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    return _without(docs, lambda rows: quality_votes.quality(rows).where(~F.col("kept")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _without(docs, lambda rows: ngram_join.similar_documents(rows).where("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that mixes the sources by the square root of their sizes."""
    return mixing.mixed_corpus(docs, power=0.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048, which follow the order that ``docs`` was written in."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order=written_place())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_junk),
    ("n-gram Jaccard join", drop_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next begins."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
