"""As-of join: for each row of one input the latest row of the other at or before its time.

The latest of several rows is the greatest of (time, tie breaker), so it is a running maximum over both
inputs in time order.  Sorting a whole key at once would put a busy key into a single task.  Time is cut
into blocks instead: the running maximum covers a (key, block) group, and one row per group carries
the maximum of all earlier blocks on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.timebuckets import MICROS_PER_HOUR

_KEY, _AT, _BLOCK, _CHANGE = "__asof_key", "__asof_us", "__asof_block", "__asof_change"


def asof_join(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str, left_ts: str,
              right_ts: Column, order: list[str], take: list[str], found: str = "found",
              block_us: int = MICROS_PER_HOUR) -> DataFrame:
    """The rows of ``left`` with the struct ``found``: ``take`` of the latest ``right`` row of the same key.

    A right row counts from its time on, edges included; of several at one time the greatest in
    ``order`` counts.  A NULL ``right_ts`` is before all times.  ``found`` is NULL where there is no such
    row; NULL keys find none.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    start = F.lit(-(2 ** 62))
    at = F.coalesce(F.unix_micros(right_ts), start)
    change = F.struct(at.alias("at"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      F.struct(*take).alias("take"))
    changes = right.where(F.col(right_key).isNotNull()).select(
        F.lit(None).cast(left.select(payload.alias("p")).schema["p"].dataType).alias("__row"),
        F.col(right_key).alias(_KEY), at.alias(_AT), change.alias(_CHANGE))
    rows = left.select(payload.alias("__row"), F.col(left_key).alias(_KEY), F.unix_micros(left_ts).alias(_AT),
                       F.lit(None).cast(changes.schema[_CHANGE].dataType).alias(_CHANGE))
    both = rows.unionByName(changes).withColumn(_BLOCK, F.floor(F.col(_AT) / F.lit(block_us)).cast("long"))
    # At one time changes come before the rows that they apply to.
    so_far = Window.partitionBy(_KEY, _BLOCK).orderBy(_AT, F.col("__row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_block = both.withColumn("__latest", F.max(_CHANGE).over(so_far)).where(F.col("__row").isNotNull())
    earlier = Window.partitionBy(_KEY).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.where(F.col(_KEY).isNotNull()).groupBy(_KEY, _BLOCK).agg(F.max(_CHANGE).alias("__latest"))
    carried = blocks.select(_KEY, _BLOCK, F.max("__latest").over(earlier).alias("__carried"))
    joined = in_block.join(carried, [_KEY, _BLOCK], "left")
    latest = F.coalesce("__latest", "__carried")
    return joined.select("__row.*", latest["take"].alias(found))
