"""The text operators applied to whole tables.

Every function takes ``(spark, data_dir)``, reads ``<table>.parquet`` below that
folder and returns one row per input row, with digests in place of long texts so
that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table
from ledgerlake.llm.decontamination import find_contamination
from ledgerlake.llm.line_quality import held_out, with_quality
from ledgerlake.llm.main_text import with_main_text
from ledgerlake.llm.near_dedup import near_duplicates
from ledgerlake.llm.secret_scan import with_secrets
from ledgerlake.llm.sequence_packing import pack_documents
from ledgerlake.llm.shard_balance import balance_shards
from ledgerlake.llm.source_divergence import source_divergence
from ledgerlake.llm.suffix_array_dedup import remove_repeated_bytes
from ledgerlake.llm.substring_dedup import remove_repeats


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on eight shards of near equal size."""
    return balance_shards(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "parts")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    scored = with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer).drop("ids")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and which items they are."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word runs of documents with smaller ids."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur more than once."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"), window=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, and which document of each is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and where all of them stand."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
