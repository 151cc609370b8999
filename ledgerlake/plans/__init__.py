"""Queries of the ledger job: each takes a SparkSession and a folder of input tables."""
