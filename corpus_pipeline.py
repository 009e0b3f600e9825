"""Preparing a corpus for training: from raw documents to shards of a mix.

Each stage takes the documents that the one before it kept, and writes its own.  All but the last
keep the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import decontamination, mixing, quality_rules, sharding, similarity_join
from keelson.llm.frames import free_name, read
from keelson.session import run_folder

SHARDS = 16


def reject_odd(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_sound(docs, quality_rules.fit(docs, read(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mixed(docs, mixing.cycled_weights(docs))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and its place in the order of all.

    The new columns are called shard and place, with an underscore if the documents have such columns.
    """
    names = free_name(docs, "shard"), free_name(docs, "place")
    return sharding.assign_shards(docs, SHARDS, sharding.byte_size(), *names)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", reject_odd),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes Parquet that the next reads."""
    folder, docs = run_folder(spark, "corpus"), read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
