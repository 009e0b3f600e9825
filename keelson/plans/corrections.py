"""Correcting the streamed match count for messages that came too late for it.

The arrival times of the messages tell which of them each micro-batch read, and so which ones the watermark
had passed by then.  The count without those is what the stream wrote; the count over all messages is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.timebuckets import MICROS_PER_MINUTE, bucket_start
from keelson.operators.interval import running_counts
from keelson.plans.matching import BAND_US, WINDOW_US
from keelson.session import run_folder
from keelson.sources import feeds
from keelson.tables.versioned import VersionedTable

BATCH_US = 2 * MICROS_PER_MINUTE
DELAY_US = 10 * MICROS_PER_MINUTE
GROUP = ["window_start", "name", "token"]


def arrived(messages: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The messages that arrived, once each, with the micro-batch that read them.

    Copies leave after the join, which brings the rows of one message together already.  The ids have the
    same types on both sides, or the rows would move again.
    """
    ids = [F.col(c).try_cast(messages.schema[c].dataType).alias(c) for c in feeds.MESSAGE_ID]
    batch = F.floor(F.unix_micros("arrived_at") / F.lit(BATCH_US)).cast("long")
    return messages.join(arrivals.select(*ids, batch.alias("batch")), feeds.MESSAGE_ID).distinct()


def watermarks(people: DataFrame, draws: DataFrame) -> DataFrame:
    """The watermark of each batch in microseconds: batch, passed.

    It trails the slower topic's latest event time of earlier batches, in whole milliseconds, and is NULL until both
    topics had a message.  There is one row for each two minutes, so a single window over all is small.
    """
    latest = people.groupBy("batch").agg(F.max(F.unix_micros("event_ts_m")).alias("people")).join(
        draws.groupBy("batch").agg(F.max(F.unix_micros("event_ts")).alias("draws")), "batch", "full")
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = latest.select("batch", *[F.max(topic).over(earlier).alias(topic) for topic in ("people", "draws")])
    slower = F.when(F.col("people").isNotNull() & F.col("draws").isNotNull(), F.least("people", "draws"))
    return seen.select("batch", (F.floor(slower / 1000) * 1000 - DELAY_US).alias("passed"))


def marked(messages: DataFrame, marks: DataFrame, event_time: str, flag: str) -> DataFrame:
    """Messages with a flag: 1 if the watermark had not passed them when they were read, else 0."""
    late = F.unix_micros(event_time) <= F.col("passed")
    return messages.join(F.broadcast(marks), "batch", "left").withColumn(
        flag, F.when(late, 0).otherwise(1)).drop("passed")


def both_counts(people: DataFrame, draws: DataFrame) -> DataFrame:
    """Match counts of messages on time and of all messages: GROUP, streamed_count, final_count.

    One pass over the messages gives both.  People carry the flag ``sent_on_time``, draws ``drawn_on_time``.
    """
    ends = {"before": -BAND_US - 1, "until_end": BAND_US}
    counted = running_counts(
        people.select("name", "token", "event_ts_m", "sent_on_time"),
        draws.select("token2", "event_ts", "drawn_on_time"),
        left_key="token", right_key="token2", left_ts="event_ts_m", right_ts="event_ts", band_us=BAND_US,
        upto_us=ends | {f"{end}_on_time": offset for end, offset in ends.items()},
        only={f"{end}_on_time": "drawn_on_time" for end in ends})
    streamed = F.greatest(F.col("until_end_on_time") - F.col("before_on_time"), F.lit(1))
    return counted.groupBy(bucket_start("event_ts_m", WINDOW_US).alias("window_start"), "name", "token").agg(
        F.sum(streamed * F.col("sent_on_time")).cast("long").alias("streamed_count"),
        F.sum(F.greatest(F.col("until_end") - F.col("before"), F.lit(1))).cast("long").alias("final_count"))


def count_differences(streamed: DataFrame, final: DataFrame) -> DataFrame:
    """Groups whose counts differ: GROUP, streamed_count, final_count; an absent group counts 0."""
    nothing = F.lit(0).cast("long")
    both = streamed.select(*GROUP, F.col("count").alias("streamed"), nothing.alias("final")).unionByName(
        final.select(*GROUP, nothing.alias("streamed"), F.col("count").alias("final")))
    return both.groupBy(*GROUP).agg(
        F.sum("streamed").alias("streamed_count"), F.sum("final").alias("final_count")
    ).where("streamed_count <> final_count")


def correct(table: VersionedTable, final: DataFrame, target: str) -> DataFrame:
    """Bring a stored table of counts to the final ones; returns the corrections, written to ``target``.

    Without a difference the table keeps its version.
    """
    spark = table.spark
    count_differences(table.read(), final).write.parquet(target)
    corrections = spark.read.parquet(target)
    if not corrections.isEmpty():
        table.replace(GROUP, corrections, corrections.select(*GROUP, F.col("final_count").alias("count")))
    return corrections


def match_count_corrections(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Store the streamed counts, correct them, and return the corrections."""
    base = base or run_folder(spark, "count-corrections")
    # The count and the watermarks read the messages, so they are decoded once.
    arrived(feeds.person_rows(feeds.read_table(spark, folder, "person_feed")),
            feeds.read_table(spark, folder, "person_arrivals")
            ).select("name", "token", "event_ts_m", "batch").write.parquet(f"{base}/people")
    arrived(feeds.token_rows(feeds.read_table(spark, folder, "token_feed")),
            feeds.read_table(spark, folder, "token_arrivals")
            ).select("token2", "event_ts", "batch").write.parquet(f"{base}/draws")
    people, draws = spark.read.parquet(f"{base}/people"), spark.read.parquet(f"{base}/draws")
    marks = watermarks(people, draws)
    both_counts(marked(people, marks, "event_ts_m", "sent_on_time"), marked(draws, marks, "event_ts", "drawn_on_time")
                ).write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    streamed = VersionedTable(spark, f"{base}/streamed")
    streamed.create(counts.where("streamed_count > 0").select(*GROUP, F.col("streamed_count").alias("count")))
    return correct(streamed, counts.select(*GROUP, F.col("final_count").alias("count")), f"{base}/corrections")
