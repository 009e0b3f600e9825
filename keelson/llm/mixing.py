"""Mixing sources to target weights by taking whole documents some number of times.

A source's target divided by its size says how often each of its documents is due, such as 1.3
times.  The whole part is taken as it is.  The rest is a copy probability, which dependent
rounding turns into 0 or 1: two documents swap words of probability until one of them is decided,
and the undecided one goes on to meet the next.  The words taken in all stay the same at each
step, so a source misses its target by part of one document at most.

Blocks of documents are rounded in parallel; each leaves at most one undecided document, and
these meet in further, much smaller steps.

A document that makes up a good part of its source could stay undecided to the end and then cost
the source many words.  So the largest ones are decided first, each against all smaller ones
together, which take over the words that its rounding adds or leaves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from keelson.llm.frames import beside, free_name, read, settled, text_key

#: Documents that one task rounds at a time.
BLOCK_ROWS = 2_000
#: Documents of at least this share of their source's words are decided first.
LARGE_SHARE = 0.002


def word_count(text: str | Column = "text") -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source.

    sizes has one row per source: source, source_size, weight.  Targets add up to share times
    all sizes and follow the weights, but none is above most times its source's size; what is
    cut there goes to the other sources by weight.  Sources without words get 0.

    The cut sources are those with the least size per weight.  With sources in that order, a
    running sum gives the common factor that each source would see if all before it were cut.
    """
    total = Over.partitionBy()
    order = total.orderBy(F.col("source_size") / F.col("weight"), "source_size", "source")
    before = order.rowsBetween(Over.unboundedPreceding, -1)
    wanted = share * F.sum("source_size").over(total)
    left = wanted - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Over.unboundedFollowing))
    factor = F.when(left / weights * F.col("weight") <= most * F.col("source_size"), left / weights)
    return (
        sizes.withColumn("factor", factor)
        .withColumn("factor", F.max("factor").over(total))
        .withColumn(
            "target",
            F.least(
                F.coalesce(F.col("factor") * F.col("weight"), F.lit(float("inf"))),
                most * F.col("source_size"),
            ).cast("double"),
        )
        .select("source", "source_size", "target")
    )


def round_pairwise(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move copy probability between documents until at most one is neither 0 nor 1.

    Each step keeps the expected words of the pair and, on average, the chance of each document.
    """
    x, size = chance.tolist(), size.tolist()
    draws = rng.random(len(x)).tolist()
    held = -1
    for i, w in enumerate(size):
        if not 0.0 < x[i] < 1.0:
            continue
        if held < 0:
            held = i
            continue
        v = size[held]
        up = min((1.0 - x[held]) * v, x[i] * w)  # words that can go to the held document
        down = min(x[held] * v, (1.0 - x[i]) * w)
        move = up if draws[i] * (up + down) < down else -down
        x[held] = _snap(x[held] + move / v)
        x[i] = _snap(x[i] - move / w)
        if not 0.0 < x[held] < 1.0:
            held = i if 0.0 < x[i] < 1.0 else -1
    return np.array(x)


def _snap(x: float) -> float:
    """0 or 1 for a value that differs from it by rounding errors only."""
    return 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Decide all documents of a block but one; larger ones first, so the last is small."""
    rows = rows.sort_values(["size", "key"], ascending=[False, True], ignore_index=True)
    rng = np.random.default_rng(abs(int(rows["key"].iloc[0])))
    sizes = rows["size"].to_numpy(np.float64)
    return rows.assign(chance=round_pairwise(rows["chance"].to_numpy(), sizes, rng))


def round_copies(chances: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Turn copy probabilities into copies: source, key, size, chance in; key, extra out.

    Blocks are chosen by key, so that a large source is many blocks.  Rounds go on until each
    source is a single block; its last undecided document is taken if its chance is a half or
    more.  Equal inputs give equal results.
    """
    schema = chances.select("source", "key", "size", "chance", F.lit(0).alias("block")).schema
    rows = chances.groupBy("source").count()
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    left = settled(
        chances.join(rows.select(F.col("source").alias("of"), blocks.alias("blocks")),
                     F.col("source").eqNullSafe(F.col("of")))
        .withColumn("block", F.pmod(F.xxhash64("key", F.lit(3)), "blocks").cast("int"))
        .select(*schema.names)
    )
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    done = []
    while True:
        last = left.agg(F.max("block")).first()[0] or 0
        left = settled(left.groupBy("source", "block").applyInPandas(_round_block, schema))
        done.append(left.where(~undecided) if last else left)
        if not last:
            break
        left = left.where(undecided).withColumn("block", (F.col("block") / block_rows).cast("int"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("key", (F.col("chance") >= 0.5).cast("int").alias("extra"))


def _decide_large(rows: pd.DataFrame, most: float) -> pd.DataFrame:
    """Copies of a source's large documents, and how often its others are due after that.

    From the largest on, a document is taken as often as it is due, rounded up with the chance of the part
    over.  The rest of the target then falls to the others; where they couldn't reach it, the
    rounding goes the other way.  The row without a key has what the small documents are due.
    """
    rows = rows.sort_values(["size", "key"], ascending=[False, True], ignore_index=True)
    target, left = float(rows["target"].iloc[0]), float(rows["source_size"].iloc[0])
    rng = np.random.default_rng(abs(int(rows["key"].iloc[0])))
    copies = []
    for size, draw in zip(rows["size"].tolist(), rng.random(len(rows)), strict=True):
        due = min(max(target / left, 0.0), most)
        up = int(due) + (draw < due - int(due))
        left -= size
        reach = lambda n: abs(target - n * size - min(max(target - n * size, 0.0), most * left))
        near = [n for n in range(int(most) + 1) if abs(n - due) < 1]
        best = min(near, key=lambda n: (round(reach(n), 6), n != up))
        copies.append(float(best))
        target -= best * size
    due = min(max(target / left, 0.0), most) if left > 0.5 else 0.0
    keys = pd.array([*rows["key"].tolist(), None], dtype="Int64")
    return pd.DataFrame({"source": rows["source"].iloc[0], "key": keys, "copies": [*copies, due]})


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often to take each document so that sources come near their targets.

    weights has source and weight (above 0).  A source missing there is not taken.  Returns one
    row per different (doc_id, source, text): key, doc_id, source, size, rows (how many rows are
    equal), source_size, target, copies.  Equal rows are taken equally often.  Documents without
    words are not taken.
    """
    rows = settled(
        docs.select("doc_id", "source", word_count().alias("size"),
                    text_key("text", "doc_id", "source").alias("key"))
        .groupBy("key")
        .agg(*(F.first(c).alias(c) for c in ("doc_id", "source", "size")), F.count("*").alias("rows"))
    )
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("of")), "left")
    known = source_targets(sizes.where("weight > 0").drop("of"), share, most)
    targets = sizes.select("source", "source_size").join(
        known.select(F.col("source").alias("of"), "target"),
        F.col("source").eqNullSafe(F.col("of")), "left"
    )
    targets = targets.select(
        F.col("source").alias("of"), "source_size", F.coalesce("target", F.lit(0.0)).alias("target")
    )
    rows = rows.join(beside(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    words = F.col("size") * F.col("rows")
    # At most 1 / LARGE_SHARE documents of a source are large.
    large = rows.where((words >= F.col("source_size") * LARGE_SHARE) & (F.col("size") > 0)).select(
        "source", "key", words.alias("size"), "source_size", "target")
    kind = rows.schema["source"].dataType.simpleString()
    decided = settled(large.groupBy("source").applyInPandas(
        lambda group: _decide_large(group, most), f"source {kind}, key long, copies double"))
    others = decided.where("key IS NULL").select(F.col("source").alias("of"), F.col("copies").alias("others_due"))
    large = decided.where("key IS NOT NULL").select("key", F.col("copies").alias("large_copies"))
    due = F.coalesce("large_copies", "others_due", F.col("target") / F.col("source_size"))
    rows = rows.join(beside(others), F.col("source").eqNullSafe(F.col("of")), "left").join(large, "key", "left").withColumn(
        "due", F.when(F.col("size") > 0, due).otherwise(0.0)
    )
    chances = rows.select(
        "source", "key", (F.col("size") * F.col("rows")).alias("size"),
        (F.col("due") - F.floor("due")).alias("chance"),
    )
    extra = round_copies(chances.where("chance > 0"))
    copies = F.floor("due") + F.coalesce("extra", F.lit(0))
    return rows.join(extra, "key", "left").select(
        "key", "doc_id", "source", "size", "rows", "source_size", "target",
        copies.cast("int").alias("copies"),
    )


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns."""
    key, copies, of = (free_name(docs, c) for c in ("mix_key", "mix_copies", "mix_of"))
    taken = mix_sources(docs, weights, share, most).where("copies > 0")
    taken = taken.select(F.col("key").alias(of), F.col("copies").alias(copies))
    rows = docs.withColumn(key, text_key("text", "doc_id", "source"))
    return (
        rows.join(taken, F.col(key) == F.col(of))
        .withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source: the given ones in turn, by code point order, null last."""
    place = F.row_number().over(Over.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the folder's documents to 1.5 times their words, no source above twice its own."""
    docs = read(spark, folder, "documents")
    plan = mix_sources(docs, cycled_weights(docs))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    each_row = plan.select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each_row.select("doc_id", "source", "size", "source_size", "target", taken, "copies")
