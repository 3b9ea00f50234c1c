"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns
those that it keeps itself; the last one returns packed pieces.  Between
stages the documents are written as Parquet to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestflow.llm import exact_dedup, mixing, ngram_join, packing, quality_rules
from requestflow.llm.queries import documents, labels, tokenizer_path
from requestflow.llm.staging import stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    return quality_rules.keep_good(docs, labels(spark, sf_dir))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return mixing.take_mix(docs)


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in token sequences of one length."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``sf_dir/documents.parquet``."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
