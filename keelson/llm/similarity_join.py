"""Finding near-duplicate documents by the Jaccard similarity of their word n-grams.

The join splits the different texts again and again into buckets of texts that share a sampled
n-gram.  A sampled n-gram is the least one under a random order, so texts with similarity s stay
together with probability s.  A node is split along two orders at once, and only while that
leaves fewer pairs to compare; the texts of a bucket that is small, or too alike to split, are
then compared exactly with each other.  Independent runs from the top make it all but certain
that two similar texts meet in some bucket.

Exact copies are one text throughout.  Pairs are never listed: a bucket yields for each text how
many others it is similar to, and one link to the least text of its part of the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from keelson.llm import words as W
from keelson.llm.components import connected
from keelson.llm.frames import free_name, read, settled, text_key

#: Random orders of n-grams.  The first ones split the top; deeper nodes choose among the rest.
ORDERS = 64
SPLITS = 2

#: Buckets up to this size are compared as they are.
SMALL_BUCKET = 64

#: Splits below the top.  What is still together then has met in seven random orders.
DEPTH = 6

#: Texts of a large bucket are compared in blocks of about so many.
BLOCK = 512

_FLIP = W.mix(np.arange(1, ORDERS + 1, dtype=np.uint64)).astype(np.uint32)
_TIMES = W.mix(np.arange(101, ORDERS + 101, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def runs_for(recall: float, similarity: float, depth: int = 3) -> int:
    """Runs after which two texts with the given similarity have met with the given probability."""
    apart = 1 - (1 - (1 - similarity) ** SPLITS) ** (depth + 1)
    return min(ORDERS // 4, math.ceil(math.log(1 - recall) / math.log(apart)))


def shingle_sets(texts: W.Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of every text's n-grams end to end, and where each text's begin.

    A text of fewer than n words has one: all its words.  A text without words has none.
    """
    words = W.split(texts)
    at, hashes = W.text_grams(words, n)
    rows = words.rows[at]
    counts = words.counts
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            # These few texts have a single gram of their own length.
            found = W.grams(words.hashes, size)[words.first[short]]
            hashes, rows = np.concatenate([hashes, found]), np.concatenate([rows, short])
    order = np.argsort(rows, kind="stable") if (counts < n).any() else slice(None)
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(np.bincount(rows, minlength=len(texts)), out=bounds[1:])
    return (hashes[order] >> np.uint64(32)).astype(np.uint32), bounds


def _once(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each text of a batch once, so that many copies are not handled many times."""
    _, first = np.unique(batch.column("key").to_numpy(), return_index=True)
    return batch.take(pa.array(np.sort(first)))


def _sketches(n: int, runs: int):
    """Per text its least n-gram in each random order, and its top buckets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_once, batches):
            keys = batch.column("key").to_numpy()
            for texts in W.slices(batch.column("text")):
                grams, bounds = shingle_sets(texts, n)
                some = np.flatnonzero(np.diff(bounds))
                if not len(some):
                    continue
                least = np.empty((len(some), ORDERS), dtype=np.uint32)
                for i in range(ORDERS):
                    least[:, i] = np.minimum.reduceat((grams ^ _FLIP[i]) * _TIMES[i], bounds[some])
                top = least[:, : runs * SPLITS].astype(np.uint64)
                top = W.mix(top + (np.arange(runs * SPLITS, dtype=np.uint64) << np.uint64(32)))
                yield pa.record_batch(
                    [
                        pa.array(keys[texts.first_row + some]),
                        pa.array([row.tobytes() for row in least], pa.binary()),
                        pa.array(list(top.view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["key", "sketch", "nodes"],
                )

    return sketch


def _children(runs: int):
    """Split rows (node, key, sketch) into the node's children along two further orders."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spare = ORDERS - runs * SPLITS
        for batch in batches:
            node = batch.column("node").to_numpy().view(np.uint64)
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32)
            sketch = sketch.reshape(-1, ORDERS)
            for i in range(SPLITS):
                order = (W.mix(node) + np.uint64(i)) % np.uint64(spare)
                least = sketch[np.arange(len(node)), runs * SPLITS + order.astype(np.int64)]
                child = W.mix(W.mix(node + np.uint64(i + 1)) + least)
                yield pa.record_batch(
                    [pa.array(child.view(np.int64)), batch.column("node"), batch.column("key")],
                    ["node", "parent", "key"],
                )

    return split


def _buckets(sketches: DataFrame, runs: int) -> DataFrame:
    """Buckets of texts to compare: leaf, n, key.

    Buckets of one text are left out, and so are repeated buckets with the same texts.
    """
    size = (F.count("*").alias("n"), F.bit_xor("key").alias("mark"), F.min("key").alias("least"))
    rows = settled(sketches.select(F.explode("nodes").alias("node"), "key"))
    sizes = settled(rows.groupBy("node").agg(*size).where("n > 1"))
    leaves = []
    for level in range(DEPTH + 1):
        large = sizes.where(F.col("n") > SMALL_BUCKET)
        if level == DEPTH or large.isEmpty():
            leaves.append((sizes, rows))
            break
        parted = rows.join(large.select("node"), "node").join(sketches.select("key", "sketch"), "key")
        children = settled(
            parted.select("node", "key", "sketch").mapInArrow(
                _children(runs), "node long, parent long, key long"
            )
        )
        found = settled(children.groupBy("parent", "node").agg(*size))
        work = found.groupBy("parent").agg(F.sum(F.col("n") * F.col("n")).alias("work"))
        pays = large.join(work, F.col("node") == F.col("parent"))
        pays = settled(pays.where(F.col("work") <= F.col("n") * F.col("n") / 2).select("parent"))
        leaves.append((sizes.join(pays, F.col("node") == F.col("parent"), "left_anti"), rows))
        sizes = settled(found.where("n > 1").join(pays, "parent").drop("parent"))
        rows = children.select("node", "key")
    every = None
    for sizes, rows in leaves:
        part = settled(sizes.groupBy("n", "mark", "least").agg(F.min("node").alias("node")))
        part = rows.join(part, "node").select(F.col("node").alias("leaf"), "n", "key")
        every = part if every is None else every.union(part)
    return every


def common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of a has in common with each set of b."""
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    values = np.concatenate([*a, *b])
    if not len(values):
        return out
    rows = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    change = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(change) - 1
    shared = np.bincount(column)[column] > 1
    rows, column = rows[shared], np.cumsum(change[shared]) - 1
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(a) + len(b), min(4096, column[high - 1] - start + 1)), np.float32)
        has[rows[low:high], column[low:high] - start] = 1
        out += has[: len(a)] @ has[len(a) :].T
    return out


def _similar(a: pd.DataFrame, b: pd.DataFrame, leaf: int, least: float) -> np.ndarray:
    """Pairs with enough similarity, as 1, or 2 if they don't meet in an earlier bucket too."""
    both = common(list(a["grams"]), list(b["grams"]))
    union = a["size"].to_numpy()[:, None] + b["size"].to_numpy()[None, :] - both
    alike = (both >= least * union - 1e-3) & (a["key"].to_numpy()[:, None] != b["key"].to_numpy())
    if not alike.any():
        return alike.astype(np.int8)
    earlier = [[x[x < leaf] for x in rows["leaves"]] for rows in (a, b)]
    return alike * np.where(common(*earlier) > 0, 1, 2).astype(np.int8)


def _compare(least: float):
    """Compare the texts of one bucket, or of two blocks of it, with each other.

    Each pair counts in the first bucket in which it meets.  Returns for each text with a similar
    one: key, links (documents whose text is similar), root (a linked text, the least there).
    """

    def compare(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = group
        rows = rows.assign(
            grams=[np.unique(np.frombuffer(x, np.uint32)) for x in rows["grams"]],
            leaves=[np.asarray(x) for x in rows["leaves"]],
        )
        rows["size"] = rows["grams"].map(len)
        a = rows[rows["block"] == low]
        b = a if low == high else rows[rows["block"] == high]
        found = _similar(a, b, leaf, least)
        if low != high:
            rows = pd.concat([a, b])
            square = np.zeros((len(rows), len(rows)), dtype=np.int8)
            square[: len(a), len(a) :], square[len(a) :, : len(a)] = found, found.T
            found = square
        else:
            rows = a
        keep = found.any(axis=1)
        rows, found = rows[keep], found[np.ix_(keep, keep)]
        key = rows["key"].to_numpy()
        root = key
        while len(key):
            near = np.minimum(root, np.where(found > 0, root, np.iinfo(np.int64).max).min(axis=1))
            if (near == root).all():
                break
            root = near
        links = (found == 2) @ rows["copies"].to_numpy() if len(key) else np.zeros(0, np.int64)
        return pd.DataFrame({"key": key, "links": links, "root": root})

    return compare


def similar_texts(
    docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Links between the different texts of documents, one row per text.

    Returns key (see text_key), copies (documents with that text), first (least doc_id), links
    (other documents with a similar or equal text) and root (equal for texts that are linked,
    directly or through others).  Texts without words are linked to none, not even each other.
    """
    runs = runs_for(recall, similarity)
    keyed = docs.select("doc_id", "text", text_key().alias("key"))
    sketches = keyed.select("key", "text").mapInArrow(
        _sketches(n, runs), "key long, sketch binary, nodes array<long>"
    )
    sketches = settled(sketches.dropDuplicates(["key"]))
    texts = settled(
        keyed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
        .join(sketches.select("key", F.lit(True).alias("words")), "key", "left")
    )
    buckets = settled(_buckets(sketches, runs))
    members = settled(
        buckets.groupBy("key")
        .agg(F.collect_list(F.struct("leaf", "n")).alias("met"))
        .join(texts.select("key", "copies"), "key")
    )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_once, batches):
            for part in W.slices(batch.column("text")):
                found, bounds = shingle_sets(part, n)
                sets = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                keys = batch.column("key").slice(part.first_row, len(part))
                yield pa.record_batch([keys, pa.array(sets, pa.binary())], ["key", "grams"])

    met = (
        keyed.select("key", "text").mapInArrow(grams, "key long, grams binary")
        .join(members, "key").dropDuplicates(["key"])
        .select("key", "copies", "grams", F.col("met.leaf").alias("leaves"), F.explode("met").alias("m"))
    )
    blocks = F.ceil(F.col("m.n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key", F.lit(9)), blocks).cast("int")
    met = met.select("*", own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    met = met.select(
        "key", "copies", "grams", "leaves", "block", F.col("m.leaf").alias("leaf"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    linked = settled(
        met.groupBy("leaf", "low", "high").applyInPandas(
            _compare(similarity), "key long, links long, root long"
        )
    )
    groups = connected(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("key").agg(F.sum("links").alias("others"))
    return texts.join(links, "key", "left").join(groups, F.col("key") == F.col("node"), "left").select(
        "key", "copies", "first",
        (F.coalesce("others", F.lit(0)) + F.when(F.col("words"), F.col("copies") - 1).otherwise(0))
        .alias("links"),
        F.coalesce("root", "key").alias("root"),
        F.coalesce("words", F.lit(False)).alias("words"),
    )


def drop_near_copies(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group of linked ones, that with the least doc_id; the rest go.

    Documents without words all stay, but for rows that repeat in doc_id and text.
    """
    texts = similar_texts(docs, n, similarity)
    best = F.min(F.struct(F.col("first").isNull(), F.col("first"), F.col("key"))).alias("best")
    stay = settled(texts.where("words").groupBy("root").agg(best))
    key, row, stay_key, stay_id = (free_name(docs, f"near_{c}") for c in ("key", "row", "stay", "id"))
    stay = stay.select(F.col("best.key").alias(stay_key), F.col("best.first").alias(stay_id))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = (F.col(key) == F.col(stay_key)) & F.col("doc_id").eqNullSafe(F.col(stay_id))
    repeats = Over.partitionBy(key, "doc_id").orderBy(key)
    return (
        docs.withColumn(key, text_key())
        .join(stay, same, "left")
        .where(F.col(stay_key).isNotNull() | wordless)
        .withColumn(row, F.row_number().over(repeats))
        .where(F.col(row) == 1)
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its class of near copies and its number of links.

    A class is named by its least doc_id.  A document without words is a class of its own.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    texts = settled(similar_texts(docs))
    named = texts.groupBy("root").agg(F.min("first").alias("least"))
    texts = settled(texts.join(named, "root").select("key", "least", "links", "words"))
    return docs.select("doc_id", text_key().alias("key")).join(texts, "key").select(
        "doc_id",
        F.when(F.col("words"), F.col("least")).otherwise(F.col("doc_id")).alias("class_id"),
        F.col("links").alias("n_links"),
    )
