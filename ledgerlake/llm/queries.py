"""The corpus operators with production parameters, over whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, language_model, license_scan, link_trust, maxscore, merkle, mixing, ngram_join, packing, quality_votes, token_counts, token_files, toxicity
from ledgerlake.sources.tables import load_table

URL_RULES = [
    link_trust.Rule("allow", "org", "/"),
    link_trust.Rule("block", "example.org", "/es/"),
    link_trust.Rule("block", "example.org", "/en/1"),
    link_trust.Rule("allow", "com", "/fr/"),
    link_trust.Rule("block", "com", "/de/"),
]


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a corpus that mixes the sources by the square root of their sizes."""
    return mixing.mix_plan(load_table(spark, tables_dir, "documents").select("doc_id", "source"), power=0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by voting rules whose accuracies are learned from the corpus."""
    return quality_votes.quality(load_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share 85 in 100 of their four-word sequences."""
    return ngram_join.similar_documents(load_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tokens per document, and which exceed a context of 2048 tokens."""
    return token_counts.token_counts(load_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus, a tenth of it held out."""
    held_out = toxicity.hash_fold(F.col("doc_id"), 10) == 0
    scores = language_model.score_texts(load_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside one held-out fold."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = toxicity.hash_fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, load_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2048."""
    return packing.pack(load_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def license_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are known licence texts, and lines that are known licence notices."""
    return license_scan.license_scan(load_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rules or by its host's place in the link graph."""
    return link_trust.judge_urls(load_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return maxscore.top_matches(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs that documents belong to one signed manifest, and which of them fail after some rows were altered.

    A seventh of the documents has its length changed by one to see the proofs catch it.
    """
    docs = load_table(spark, tables_dir, "documents")
    altered = F.col("n_chars") + (F.crc32(F.col("doc_id").cast("string")) % 7 == 0).cast("long")
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), digest(altered).alias("altered"))
    folded = merkle.fold(F.col("altered"), F.col("before"), F.col("after"))
    siblings = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    proofs = merkle.prove_rows(leaves).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens under a byte-level vocabulary correspond to those of a sentencepiece model."""
    return alignment.alignment(load_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the compressed corpus, and their checksum, from the files as read back."""
    found = token_files.corpus_ids(spark, load_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), end=1)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
