"""Dealing documents into shards of nearly equal bytes, equal texts side by side.

Documents are ordered by a hash of their text.  A sample in which large documents are likelier
gives splitters: hash values between which lie about equally many bytes.  The ranges between
splitters are measured exactly, and a range that one text overfills is subdivided by document.
Running sums over ranges, and within each, then place every document on a line of all bytes,
which is cut into equal lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from keelson.llm.frames import free_name, read, settled

#: Bytes of a range at large sizes; small inputs have RANGES_PER_SHARD ranges for each shard.
RANGE_BYTES = 128 << 20
RANGES_PER_SHARD = 16
DRAWS_PER_RANGE = 50

#: Equal texts go to one shard unless they take more than this share of it.
WHOLE_GROUP = 0.04


def byte_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one for the row; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def splitters(sized: DataFrame, key: str, size: str, total: int, ranges: int) -> list[int]:
    """Key values that cut the rows into ranges of about equal size.

    Each row is drawn about size * draws / total times, by its own hash, so that reruns agree.
    A key that fills a range by itself gets a range of its own.
    """
    due = F.col(size) * (DRAWS_PER_RANGE * ranges / max(total, 1))
    chance = F.pmod(F.xxhash64(*sized.columns, F.lit(11)), F.lit(1 << 20)) / (1 << 20)
    drawn = sized.withColumn("draws", F.floor(due + chance)).where("draws > 0")
    drawn = drawn.select(key, F.explode(F.sequence(F.lit(1), "draws")))
    steps = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx(key, steps, 20 * ranges)).first()[0] or []
    alone = {a + 1 for a, b in zip(found, found[1:], strict=False) if a == b}
    return sorted({*found, *alone})


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search."""
    if not bounds:
        return F.lit(0)
    values = F.array(*map(F.lit, bounds))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))

    # The key travels in the running value: a filter that Spark derives from a join must see it
    # outside the lambda function.
    def next_step(now: Column, step: Column) -> Column:
        further = F.get(values, now["at"] + step - 1) <= now["key"]
        at = F.when(further, now["at"] + step).otherwise(now["at"])
        return F.struct(at.alias("at"), now["key"].alias("key"))

    start = F.struct(F.lit(0).alias("at"), key.alias("key"))
    return F.coalesce(F.aggregate(steps, start, next_step, lambda end: end["at"]), F.lit(0))


def assign_shards(docs: DataFrame, shards: int, size: Column, shard: str, place: str) -> DataFrame:
    """Add each row's shard and its place in the order of all rows; both start at 0.

    Rows move once, in a shuffle by range.  Rows that are equal in doc_id and text may swap
    places, which changes nothing.  An empty table stays empty.
    """
    key, row, of, part, weight, before, rank = (
        free_name(docs, f"shard_{c}")
        for c in ("key", "row", "range", "part", "bytes", "before", "rank")
    )
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns(
        {key: F.xxhash64(text), row: F.xxhash64("doc_id", text, F.lit(1)), weight: size}
    )
    sized = rows.select(key, row, weight)
    total = sized.agg(F.sum(weight)).first()[0] or 0
    ranges = max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)
    bounds = splitters(sized, key, weight, total, ranges)

    rows = rows.withColumn(of, range_of(F.col(key), bounds))
    most = 2 * total / ranges
    overfull = {
        r[0]: -(-r[1] * ranges // total)
        for r in rows.groupBy(of).agg(F.sum(weight).alias(weight)).where(F.col(weight) > most).collect()
    }
    parts = F.lit(1)
    if overfull:
        pairs = (F.lit(x) for pair in overfull.items() for x in pair)
        parts = F.coalesce(F.element_at(F.create_map(*pairs), F.col(of)), F.lit(1))
    rows = rows.withColumn(part, F.pmod(F.col(row), parts))

    line = Over.orderBy(of, part).rowsBetween(Over.unboundedPreceding, -1)
    blocks = rows.groupBy(of, part).agg(F.sum(weight).alias(before), F.count("*").alias(rank))
    blocks = settled(
        blocks.select(
            of, part, *(F.coalesce(F.sum(c).over(line), F.lit(0)).alias(c) for c in (before, rank))
        )
    )
    inside = Over.partitionBy(of, part)
    by_text, by_row = inside.orderBy(key), inside.orderBy(key, row)
    group = F.sum(weight).over(by_text.rangeBetween(0, 0))
    group_start = F.sum(weight).over(by_text.rangeBetween(Over.unboundedPreceding, 0)) - group
    own = F.sum(weight).over(by_row.rowsBetween(Over.unboundedPreceding, 0)) - F.col(weight)
    whole = group <= WHOLE_GROUP * total / shards
    middle = F.col(before) + F.when(whole, group_start + group / 2).otherwise(
        own + F.col(weight) / 2
    )
    return rows.join(blocks, [of, part]).select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias(shard),
        (F.col(rank) + F.row_number().over(by_row) - 1).cast("long").alias(place),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Deal the folder's documents into shards of equal bytes, numbered within each shard."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    placed = assign_shards(docs, shards, byte_size(), "shard", "place").select(
        "doc_id",
        byte_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        "place",
    )
    placed = settled(placed)
    first = F.broadcast(placed.groupBy("shard").agg(F.min("place").alias("first")))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
