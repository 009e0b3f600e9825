"""Batch lottery matching: person messages against drawn tokens within a time band.

A person message *matches* a draw message when both carry the same non-NULL token and their
event times are at most ``band`` apart, edges included.  The match count of the streaming
job is rebuilt here as a backfill over whole tables: each person message left-joined to its
matching draws, counted per epoch-aligned window, name and token, so an unmatched message
counts 1 (the left join keeps it once).

Per-message match numbers come from :func:`keelson.operators.interval.band_match_counts`,
which never builds the pairs; only the pair listing uses the bucketed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.names import full_name, handle_key
from keelson.functions.timebuckets import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    bucket_start,
    tumbling,
    utc_day,
)
from keelson.operators.interval import band_join, band_match_counts, running_counts
from keelson.sources import feeds

BAND_US = 5 * MICROS_PER_MINUTE
WINDOW_US = 2 * MICROS_PER_MINUTE


def people_with_matches(people: DataFrame, draws: DataFrame, band_us: int = BAND_US) -> DataFrame:
    """Person rows with ``matches``: how many draw rows fall within the band."""
    return band_match_counts(
        people, draws.select("token2", "event_ts"),
        left_key="token", right_key="token2", left_ts="event_ts_m", right_ts="event_ts",
        band_us=band_us,
    )


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return people_with_matches(feeds.people(spark, folder), feeds.draws(spark, folder))


def match_counts(people: DataFrame, draws: DataFrame, band_us: int = BAND_US,
                 window_us: int = WINDOW_US, keep_window: bool = False) -> DataFrame:
    """Left-join rows per tumbling window, name and token.

    ``count`` is the number of joined rows (an unmatched message gives one).  With
    ``keep_window`` the window bounds and ``matches`` (joined rows that found a draw) are
    kept too, which makes the rows unique.
    """
    matched = people_with_matches(people, draws, band_us)
    start, end = tumbling("event_ts_m", window_us)
    grouped = matched.groupBy(start.alias("window_start"), "name", "token").agg(
        F.sum(F.greatest(F.col("matches"), F.lit(1))).cast("long").alias("count"),
        F.sum("matches").cast("long").alias("matches"),
    )
    if keep_window:
        return grouped.select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_us)).alias("window_end"),
            "name", "token", "count", "matches",
        )
    return grouped.select("name", "token", "count")


def lottery_match_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute, 2-minute-window match count over the whole tables."""
    return match_counts(feeds.people(spark, folder), feeds.draws(spark, folder))


def lottery_match_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The match count keeping window bounds and the number of real matches."""
    return match_counts(feeds.people(spark, folder), feeds.draws(spark, folder), keep_window=True)


PAIR_COLUMNS = ["person_partition", "person_offset", "name", "token", "event_ts_m",
                "draw_partition", "draw_offset", "event_ts"]


def match_pairs(people: DataFrame, draws: DataFrame, band_us: int = BAND_US,
                how: str = "left") -> DataFrame:
    """Each person message with every matching draw message (or alone, for ``how='left'``)."""
    left = people.select(
        F.col("partition").alias("person_partition"), F.col("offset").alias("person_offset"),
        "name", "token", "event_ts_m")
    right = draws.select(
        F.col("partition").alias("draw_partition"), F.col("offset").alias("draw_offset"),
        "token2", "event_ts")
    pairs = band_join(left, right, left_key="token", right_key="token2",
                      left_ts="event_ts_m", right_ts="event_ts", band_us=band_us, how=how)
    return pairs.select(*PAIR_COLUMNS)


def match_pairs_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every person message with each draw within 5 minutes, or alone when none."""
    return match_pairs(feeds.people(spark, folder), feeds.draws(spark, folder))


def unmatched_person_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Person messages that found no draw within 5 minutes."""
    matched = _matched(spark, folder)
    return matched.where(F.col("matches") == 0).select(
        "partition", "offset", "name", "token", "event_ts_m")


def _summary(matched: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("person_messages"),
        F.count(F.when(F.col("matches") > 0, True)).alias("matched_messages"),
        F.coalesce(F.sum("matches"), F.lit(0)).cast("long").alias("pairs"),
    ]


def match_rate_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-NULL token: person messages, those with a match, and matching pairs."""
    matched = _matched(spark, folder)
    return matched.where(F.col("token").isNotNull()).groupBy("token").agg(*_summary(matched))


def hourly_match_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of person event time: messages, matched messages and pairs."""
    matched = _matched(spark, folder)
    return matched.groupBy(bucket_start("event_ts_m", MICROS_PER_HOUR).alias("hour")).agg(
        *_summary(matched))


def contacts_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact: person messages sent under its handle and how many of them matched."""
    matched = _matched(spark, folder)
    # Aggregate per name first: the join then meets one row per sender, not per message.
    per_name = matched.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("matches") > 0, True)).alias("matched"),
    )
    contacts = feeds.read_table(spark, folder, "contacts").select("contact_id", "handle")
    joined = contacts.join(per_name, contacts["handle"] == per_name["name"], "left")
    return joined.select(
        "contact_id", "handle",
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
    )


def daily_winner_list(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts who sent a drawn token near its draw, once a UTC day, with their first such message."""
    won = _matched(spark, folder).where((F.col("matches") > 0) & F.col("name").isNotNull())
    # One row per sender and day meets the contacts, not every message.
    first = won.groupBy(utc_day("event_ts_m").alias("day"), "name").agg(
        F.min(F.struct("event_ts_m", "token")).alias("win"))
    contacts = feeds.read_table(spark, folder, "contacts")
    return first.join(contacts, F.col("name") == F.col("handle")).select(
        "day", "contact_id", full_name("first_name", "last_name").alias("full_name"),
        F.col("win.event_ts_m").alias("first_win_ts"), "win.token")


OFFSET_BIN_SECONDS = 30


def match_offset_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs per 30-second bin of (draw time - person time).

    Each person row counts the draws up to every bin edge, so no pair is built.  The last bin
    holds only draws at the very end of the band.
    """
    edge = BAND_US // MICROS_PER_SECOND
    starts = list(range(-edge, edge + 1, OFFSET_BIN_SECONDS))
    upto = {f"before_{i}": start * MICROS_PER_SECOND - 1 for i, start in enumerate(starts)}
    upto[f"before_{len(starts)}"] = BAND_US
    counted = running_counts(
        feeds.people(spark, folder).select("token", "event_ts_m"),
        feeds.draws(spark, folder).select("token2", "event_ts"),
        left_key="token", right_key="token2", left_ts="event_ts_m", right_ts="event_ts",
        band_us=BAND_US, upto_us=upto)
    bins = counted.agg(F.array(*[
        F.struct(F.lit(start).alias("bin_start"),
                 F.sum(F.col(f"before_{i + 1}") - F.col(f"before_{i}")).alias("pairs"))
        for i, start in enumerate(starts)]).alias("bins"))
    return bins.select(F.inline("bins")).where(F.col("pairs") > 0)


def token_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct draws per token in 2-minute windows."""
    start, end = tumbling("event_ts", WINDOW_US)
    return feeds.draws(spark, folder).groupBy(
        start.alias("window_start"), end.alias("window_end"), "token2"
    ).agg(F.count(F.lit(1)).alias("draws")).select(
        "window_start", "window_end", F.col("token2").alias("token"), "draws")


def person_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person messages per name and token in 2-minute windows."""
    start, end = tumbling("event_ts_m", WINDOW_US)
    return feeds.people(spark, folder).groupBy(
        start.alias("window_start"), end.alias("window_end"), "name", "token"
    ).agg(F.count(F.lit(1)).alias("messages"))


TOP_K = 10


def hot_token_top_k(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most drawn tokens of each UTC day (ties by smaller token)."""
    per_day = feeds.draws(spark, folder).where(F.col("token2").isNotNull()).groupBy(
        utc_day("event_ts").alias("day"), F.col("token2").alias("token")
    ).agg(F.count(F.lit(1)).alias("draws"))
    w = Window.partitionBy("day").orderBy(F.col("draws").desc(), F.col("token").asc())
    # A rank filter on row_number lets Spark keep only the top rows per day before the
    # window's shuffle (window group limit).
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "token", "draws")


APPROX_RSD = 0.01


def approx_distinct_names_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL sender names per UTC hour."""
    return feeds.people(spark, folder).groupBy(
        bucket_start("event_ts_m", MICROS_PER_HOUR).alias("hour")
    ).agg(F.approx_count_distinct("name", rsd=APPROX_RSD).cast("double").alias("distinct_names"))


def handle_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised handles (trimmed, lower-cased) spelled in two or more distinct ways."""
    per_name = feeds.people(spark, folder).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("messages"))
    return per_name.groupBy(handle_key("name").alias("handle")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("messages").cast("long").alias("messages"),
    ).where(F.col("spellings") >= 2)


def contact_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact's first and last name joined with one space."""
    contacts = feeds.read_table(spark, folder, "contacts")
    return contacts.select("contact_id", full_name("first_name", "last_name").alias("full_name"))
