"""From raw documents to packed training sequences.

Five stages in turn: drop documents of low quality, keep one document of every near-duplicate
group, mask live secrets, mix the sources to target weights, and pack the result.  Each stage
is a function of (spark, docs, folder) on all that the stage before it kept; its result is
written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import mixing, near_duplicates, packing, quality, queries, secrets
from footfall.session import read_table, work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted to the folder's quality labels doesn't reject."""
    return quality.keep_good(docs, queries.quality_model(docs, spark, root))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with live-looking secrets masked in their texts."""
    return secrets.mask_live(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
