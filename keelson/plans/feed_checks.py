"""Batch checks of the landed topic copies: decoding, redelivery, gaps, lateness, quality.

Every function takes the Spark session and the folder holding the tables, and returns a
DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.payloads import (
    PERSON_REQUIRED,
    TOKEN_REQUIRED,
    payload_problem,
)
from keelson.functions.timebuckets import MICROS_PER_MINUTE, utc_hour
from keelson.operators import ordered
from keelson.session import run_folder
from keelson.sources import feeds

PERSON_TOPIC_TABLE = "person_feed"
DRAW_TOPIC_TABLE = "token_feed"


def _both_feeds(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    person = feeds.read_table(spark, folder, PERSON_TOPIC_TABLE).select(*cols)
    draw = feeds.read_table(spark, folder, DRAW_TOPIC_TABLE).select(*cols)
    return person.unionByName(draw)


def decode_person_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct person message with its decoded name, token and event time."""
    return feeds.people(spark, folder)


def decode_token_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct draw message with its decoded token and event time."""
    return feeds.draws(spark, folder)


def feed_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages present more than once in the landed copies, with their number of copies."""
    ids = _both_feeds(spark, folder, feeds.MESSAGE_ID)
    return (
        ids.groupBy(*feeds.MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


REQUIRED_FIELDS = ((PERSON_TOPIC_TABLE, PERSON_REQUIRED), (DRAW_TOPIC_TABLE, TOKEN_REQUIRED))


def _passing(spark: SparkSession, folder: str, table: str, required: tuple[str, ...]) -> DataFrame:
    """The landed rows of a topic whose payload passes validation, copies included."""
    return feeds.read_table(spark, folder, table).where(payload_problem("value", required).isNull())


def malformed_payload_quarantine(spark: SparkSession, folder: str,
                                 quarantine_path: str | None = None) -> DataFrame:
    """Messages of both topics whose payload fails its schema, with the first reason.

    The quarantine rows are written as a Parquet table at ``quarantine_path`` (a fresh run
    folder by default) and the frame returned reads that table back.  Downstream jobs take
    the passing messages from :func:`valid_person_messages` and :func:`valid_draw_messages`.
    """
    person, draw = (
        feeds.read_table(spark, folder, table).select(
            *feeds.MESSAGE_ID, payload_problem("value", required).alias("reason"))
        for table, required in REQUIRED_FIELDS)
    bad = feeds.distinct_messages(person.unionByName(draw).where(F.col("reason").isNotNull()))
    path = quarantine_path or run_folder(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def valid_person_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person messages that pass validation, decoded: the downstream side of the
    quarantine."""
    good = _passing(spark, folder, PERSON_TOPIC_TABLE, PERSON_REQUIRED)
    return feeds.distinct_messages(feeds.person_rows(good))


def valid_draw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct draw messages that pass validation, decoded."""
    good = _passing(spark, folder, DRAW_TOPIC_TABLE, TOKEN_REQUIRED)
    return feeds.distinct_messages(feeds.token_rows(good))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets absent from each topic partition, between its first and last offset."""
    present = _both_feeds(spark, folder, ["topic", "partition", "offset"]).distinct()
    return ordered.gaps(present, ["topic", "partition"], "offset")


LATENESS_BUCKETS = (
    ("none", 0),
    ("up_to_10m", 10 * MICROS_PER_MINUTE),
    ("10m_to_1h", 60 * MICROS_PER_MINUTE),
)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and lateness bucket.

    A message's lateness is the latest event time among lower offsets of its topic
    partition minus its own event time, or 0 when that is not positive.
    """
    msgs = feeds.distinct_messages(
        _both_feeds(spark, folder, ["topic", "partition", "offset", "timestamp"]))
    msgs = msgs.withColumn("__us", F.unix_micros("timestamp"))
    prior = ordered.max_before(msgs, ["topic", "partition"], "offset", "__us", "__prior_us")
    late = F.greatest(F.coalesce(F.col("__prior_us") - F.col("__us"), F.lit(0)), F.lit(0))
    bucket = F.when(late == 0, "none")
    for label, upper in LATENESS_BUCKETS[1:]:
        bucket = bucket.when(late <= upper, label)
    bucket = bucket.otherwise("over_1h")
    return prior.groupBy("topic", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"))


def feed_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour: rows, distinct messages, repeats and malformed messages."""
    per_msg = []
    for table, required in REQUIRED_FIELDS:
        checked = feeds.read_table(spark, folder, table).select(
            *feeds.MESSAGE_ID, "timestamp", payload_problem("value", required).isNotNull().alias("bad"))
        # Copies are identical rows, so grouping on all kept columns gives one group per message.
        per_msg.append(checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("copies")))
    msgs = per_msg[0].unionByName(per_msg[1])
    return (
        msgs.groupBy("topic", utc_hour("timestamp").alias("hour"))
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("bad").cast("long")).alias("malformed"),
        )
        .withColumn("repeated", F.col("rows") - F.col("messages"))
        .select("topic", "hour", "rows", "messages", "repeated", "malformed")
    )


def person_feed_latest_first(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct person rows, newest event time first."""
    return feeds.people(spark, folder).select("name", "token", "event_ts_m").orderBy(
        F.col("event_ts_m").desc_nulls_last())


def token_feed_latest_first(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct draw rows, newest event time first."""
    return feeds.draws(spark, folder).select("token2", "event_ts").orderBy(
        F.col("event_ts").desc_nulls_last())
