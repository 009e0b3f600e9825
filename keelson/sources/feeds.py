"""Readers for the landed message-topic copies and their decoded forms.

A landed topic copy has the envelope a message broker delivers (key, value, topic, partition,
offset, timestamp, timestampType).  Copies of a message share (topic, partition, offset) and
are identical, so one row per message is kept by that id.  Decoding keeps the envelope id and
uses the producer ``timestamp`` as event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson import fs
from keelson.functions.payloads import decode_person, decode_token

MESSAGE_ID = ["topic", "partition", "offset"]
# The envelope columns a decoded message needs.
MESSAGE_COLUMNS = ["topic", "partition", "offset", "value", "timestamp"]

# The envelope of a message as a broker source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are identical rows, so a plain ``distinct`` over the columns kept
    gives one row per message id.  Grouping on every column (no aggregate buffers) stays a
    hash aggregate with a map-side partial step, and because column pruning cannot remove
    grouping keys, every use of the same feed shares one shuffle (exchange reuse).
    """
    return feed.distinct()


def person_rows(feed: DataFrame) -> DataFrame:
    """Decoded person messages: topic, partition, offset, name, token, event_ts_m.

    Works on batch and streaming frames alike; the caller decides on de-duplication.
    """
    name, token = decode_person("value")
    return feed.select(
        "topic", "partition", "offset",
        name.alias("name"), token.alias("token"),
        F.col("timestamp").alias("event_ts_m"),
    )


def token_rows(feed: DataFrame) -> DataFrame:
    """Decoded draw messages: topic, partition, offset, token2, event_ts."""
    return feed.select(
        "topic", "partition", "offset",
        decode_token("value").alias("token2"),
        F.col("timestamp").alias("event_ts"),
    )


def people(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct decoded person messages of the ``person_feed`` table in ``folder``.

    Copies are removed after decoding, so the shuffle carries the decoded columns only.
    """
    return distinct_messages(person_rows(read_table(spark, folder, "person_feed")))


def draws(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct decoded draw messages of the ``token_feed`` table in ``folder``."""
    return distinct_messages(token_rows(read_table(spark, folder, "token_feed")))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table of ``folder`` read as a file stream.

    Each new Parquet file of the table becomes input of a micro-batch (at most ``max_files``
    per batch); the schema is declared, as file streams require.  A table stored as a folder
    of part files is watched as that folder; a table stored as one file is found by a name
    glob in its parent folder.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(folder, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
