"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it makes of all ``docs``;
``data_dir`` holds the labels and the benchmark. All stages but the last return
documents with the columns they had.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import read_table, stored
from ledgerlake.llm.decontamination import without_contaminated
from ledgerlake.llm.line_quality import keep_good
from ledgerlake.llm.near_dedup import keep_one_of_each
from ledgerlake.llm.sequence_packing import pack_documents
from ledgerlake.llm.suffix_array_dedup import with_unique_text


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the line classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts strings of 200 bytes that occur more than once out of the texts."""
    return with_unique_text(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", near_dedup),
    ("repeated text removal", repeated_text),
    ("benchmark decontamination", decontamination),
    ("sequence packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
