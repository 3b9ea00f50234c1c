"""The operators applied to whole tables of a folder.

Every function takes ``(spark, folder)`` and reads ``folder/documents.parquet``;
most return one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm import collocations, decontamination, exact_dedup, language_id, lexical_search, mixing, ngram_join, packing, personal_data, quality_rules, secret_scan, token_counts
from requestflow.llm import repeated_passages as passages
from requestflow.llm.spans import base_only, count_of, listed


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    got = mixing.mix(documents(spark, folder))
    return got.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in a passage that stands elsewhere too, and a digest of the rest."""
    docs = documents(spark, folder).select("doc_id", "text")
    return passages.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return ngram_join.near_duplicates(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_path())


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer_path()).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules for each document, and the verdict."""
    judged = quality_rules.judge(documents(spark, folder), labels(spark, folder))
    return judged.select("doc_id", *[f"counts.{c}" for c in quality_rules.COUNTS[:5]], "base_failed", "kept")


def marked(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the spans of fixed formats, and all spans."""
    spans = F.col("spans")
    return found.select("doc_id", *[count_of(spans, k).alias(f"n_{k}") for k in kinds], F.sha2(listed(base_only(spans)), 256).alias("base_sha256"), listed(spans).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return marked(personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text")), personal_data.KINDS[:4])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return marked(secret_scan.find_secrets(documents(spark, folder).select("doc_id", "text")), secret_scan.KINDS[:3])


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw the fifth that is held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(docs.where(~held_out), "doc_id", "text", "lang")
    return language_id.label_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in words to each item of ``folder/benchmark.parquet``."""
    return lexical_search.search(documents(spark, folder), benchmark(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ``folder/benchmark.parquet`` too, and a digest of the items."""
    found = decontamination.find_leaks(documents(spark, folder).select("doc_id", "text"), benchmark(spark, folder))
    items, hit = decontamination.items_hit(F.col("matches")), decontamination.words_hit(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(documents(spark, folder))
