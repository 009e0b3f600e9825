"""The tree of shared beginnings of conversations, for caching and for counting repeated prompts.

A node is a distinct sequence of first turns; its members are the conversations that begin with it.

Conversations are sorted, so that those with a common beginning lie side by side, and each is compared
with the one before: the number of turns both begin with is the *common length*.  The members of a
node of depth d around conversation i are the longest stretch in which no common length is below d.
A sparse table holds the least common length of every stretch of 1, 2, 4 ... conversations, and each
node finds both ends of its stretch by binary search in it, independently of all others.

Equal conversations are merged first.  The sorted rest is cut into ranges that fit a task.  A node
whose members go over the edge of a range has a part in each, and the parts are added up; there are no
more such nodes than turns that neighbours at the edges share.  A turn is held as a hash of 128 bits
and the size of its text, so texts are read once and not shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.frames import settled
from keelson.llm.groups import group_starts, whole_groups
from keelson.llm.words import runs

#: Bytes of a turn in a path: its hash and the size of its text.
TURN_BYTES = 24
#: Paths are cut into ranges of about so many bytes.
RANGE_BYTES = 32 << 20
#: Ids of equal conversations are joined in blocks of neighbouring ids before they meet.
ID_BLOCK = 4096
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _turn_bytes(role: str, text: str) -> Column:
    """A turn as hexadecimal text: 128 bits of hash, then 64 bits with the text's size."""
    role_, text_ = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    key = F.md5(F.concat(F.octet_length(role_).cast("string"), F.lit(":"), role_, text_).cast("binary"))
    return F.concat(key, F.lpad(F.hex(F.octet_length(text_).cast("long")), 16, "0"))


def conversation_paths(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Each conversation with its turns in order as one binary path: conv_id, path."""
    packed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("of"), "place", _turn_bytes("role", "text").alias("turn"))
    paths = packed.groupBy("of").agg(F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"))
    path = F.unhex(F.array_join(F.col("turns.turn"), ""))
    ids = conv_ids.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    return ids.join(paths, F.col("conv_id") == F.col("of"), "left").select(
        "conv_id", F.coalesce(path, F.lit(b"")).alias("path"))


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from the blocks of its ids, which come in order."""
    digest, key, row, out = None, None, None, []

    def done() -> pa.RecordBatch:
        names = ["path", "conv_id", "convs", "ends_sha256"]
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        for block in batch.to_pylist():
            if block["key"] != key:
                if digest:
                    out.append((*row, digest.hexdigest()))
                    if len(out) >= 10_000:
                        yield done()
                        out = []
                key, digest, row = block["key"], hashlib.sha256(), [block["path"], block["first"], 0]
            elif row[2]:
                digest.update(b",")
            digest.update(block["ids"].encode())
            row[2] += block["convs"]
    if digest:
        out.append((*row, digest.hexdigest()))
        yield done()


def merge_equal(paths: DataFrame) -> DataFrame:
    """Distinct paths: path, conv_id (the smallest), convs, ends_sha256 (of all ids in order).

    However many conversations are equal, their ids meet as blocks of joined text and are hashed as they
    pass; no list of them is held.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    blocks = paths.groupBy(F.md5("path").alias("key"), block.alias("block")).agg(
        F.min("path").alias("path"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(
        _hash_ids, "path binary, conv_id long, convs long, ends_sha256 string")


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Least value of each stretch of 1, 2, 4 ... values, by where it begins."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def extend(levels: list[np.ndarray], start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
    """How many values in a row, from ``start`` on in the direction of ``step``, are at least ``least``.

    A binary search: blocks of the sparse table are tried from the largest to the smallest.
    """
    n = len(levels[0])
    found = np.zeros(len(start), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        size = 1 << k
        low = start + found if step > 0 else start - found - size + 1
        inside = (low >= 0) & (low + size <= n)
        fits = inside & (levels[k][np.where(inside, low, 0)] >= least)
        found += size * fits
    return found


def common_lengths(turns: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """With how many equal turns each conversation and the one before it begin; -1 for the first one."""
    both = np.minimum(lengths[1:], lengths[:-1])
    one, two = turns[runs(first[:-1], both)], turns[runs(first[1:], both)]
    differ = np.flatnonzero((one != two).any(axis=1))
    starts = np.cumsum(both) - both
    at = np.searchsorted(differ, starts)
    first_difference = np.append(differ, len(one))[at]
    return np.concatenate([[-1], np.minimum(first_difference - starts, both)]).astype(np.int64)


PART_FIELDS = (
    "depth long, key string, parent_key string, parent_conv_id long, conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _turns_of(paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turns of all paths end to end, the first of each path, and how many it has."""
    paths = paths.cast(pa.large_binary())
    _, offsets, data = paths.buffers()
    offsets = np.frombuffer(offsets, np.int64)[paths.offset : paths.offset + len(paths) + 1]
    data = data[offsets[0] : offsets[-1]] if data is not None else b""
    bounds = (offsets - offsets[0]) // TURN_BYTES
    return np.frombuffer(data, ">u8").reshape(-1, TURN_BYTES // 8), bounds[:-1], np.diff(bounds)


def _prefix_keys(path: bytes, depth: int) -> list[str]:
    """Hashes of the first 0 .. depth turns of a path."""
    digest, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(digest.hexdigest())
        digest.update(path[d * TURN_BYTES : (d + 1) * TURN_BYTES])
    return keys


def range_nodes(table: pa.Table, before: int, after: int) -> pa.RecordBatch:
    """Nodes of a range of sorted distinct conversations.

    ``before`` and ``after`` are the common lengths with the last conversation of the range before
    and the first of the range after (-1: none).  Nodes that go on there have a ``key``; their numbers
    cover this range and add up with those of the other ranges.
    """
    paths = table["path"].combine_chunks()
    turns, first, lengths = _turns_of(paths)
    n = len(lengths)
    common = common_lengths(turns, first, lengths)
    # A node stands with its first member; each conversation is the first member of at least one.
    new = lengths - common
    node_first = np.concatenate([[0], np.cumsum(new)])
    row, depth = np.repeat(np.arange(n), new), runs(common + 1, new)
    nodes = len(row)

    levels = sparse_table(common)
    last = row + extend(levels, row + 1, depth, 1)
    # Where a conversation leaves those before it, its first new node hangs on a node of the first of them.
    parent = np.arange(nodes) - 1
    leaves_at = common[1:]
    owner = np.arange(1, n) - extend(levels, np.arange(1, n), leaves_at, -1)
    parent[node_first[1:-1]] = node_first[owner] + leaves_at - common[owner] - 1

    below_root = depth > 0
    seen = (row == 0) & (depth <= before)
    goes_on = (last == n - 1) & (depth <= after)
    spread = seen | goes_on | ~below_root
    members = np.concatenate([[0], np.cumsum(table["convs"].to_numpy())])
    n_convs = members[last + 1] - members[row]
    # The least id of a stretch, by two blocks that cover it.
    level = np.frexp(last - row + 1)[1] - 1
    least = np.empty(nodes, dtype=np.int64)
    for k, values in enumerate(sparse_table(table["conv_id"].to_numpy())):
        at = np.flatnonzero(level == k)
        least[at] = np.minimum(values[row[at]], values[last[at] - (1 << k) + 1])

    size = np.zeros(nodes, dtype=np.int64)
    size[below_root] = turns[first[row[below_root]] + depth[below_root] - 1, -1].astype(np.int64)
    has_child = np.bincount(parent[below_root], minlength=nodes) > 0

    def in_subtree(values: np.ndarray) -> np.ndarray:
        # The nodes below a node follow it directly, up to those of its last member.
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[node_first[last + 1]] - sums[:-1]

    key = np.full(nodes, None, dtype=object)
    for side, flags, most in ((0, seen, before), (n - 1, goes_on, after), (0, depth == 0, 0)):
        if flags.any():
            key[flags] = np.array(_prefix_keys(paths[side].as_py(), most), dtype=object)[depth[flags]]
    above_spread = below_root & spread[parent]
    ends = np.full(nodes, EMPTY_SHA256, dtype=object)
    ends[node_first[1:] - 1] = table["ends_sha256"].to_pylist()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(depth),
            pa.array(key, pa.string()),
            pa.array(np.where(above_spread, key[parent], None), pa.string()),
            pa.array(least[parent], mask=above_spread | ~below_root),
            pa.array(least),
            pa.array(n_convs),
            pa.array(np.bincount(parent[below_root & ~seen], minlength=nodes)),
            pa.array(in_subtree(~has_child & ~goes_on)),
            pa.array(in_subtree(size * n_convs) - in_subtree(np.where(seen, 0, size))),
            pa.array(ends, pa.string()),
        ],
        names=[x.split()[0] for x in PART_FIELDS.split(", ")],
    )


def _shared_turns(pairs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """With how many equal turns the conversations on both sides of each edge begin."""
    for batch in pairs:
        shared = []
        for low, high in zip(batch["low"].to_pylist(), batch["previous_high"].to_pylist(), strict=True):
            if high is None:
                shared.append(-1)
                continue
            turns, first, lengths = _turns_of(pa.array([high, low], pa.binary()))
            shared.append(int(common_lengths(turns, first, lengths)[1]))
        yield pa.RecordBatch.from_arrays([batch["part"], pa.array(shared, pa.int64())], names=["part", "shared"])


def _sorted_ranges(distinct: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Distinct paths in order, cut into ranges, and what each range shares with both neighbours.

    The driver gets one number for each range.
    """
    spark = distinct.sparkSession
    size = distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    ranges = max(math.ceil(size / RANGE_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = settled(distinct.repartitionByRange(ranges, "path").sortWithinPartitions("path")
                   .withColumn("part", F.spark_partition_id()))
    edges = rows.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    before = F.lag("high").over(Window.orderBy("part"))
    pairs = edges.select("part", "low", before.alias("previous_high"))
    shared = sorted(map(tuple, pairs.mapInArrow(_shared_turns, "part int, shared long").collect()))
    following = [s for _, s in shared[1:]] + [-1] * bool(shared)
    return rows, {part: (s, after) for (part, s), after in zip(shared, following, strict=True)}


def _range_parts(edges: dict[int, tuple[int, int]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            starts = group_starts(table["part"])
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                yield range_nodes(table.slice(a, b - a), *edges[table["part"][a].as_py()])

    return find


NODE_COLUMNS = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
]


def prefix_tree(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id (a whole number), place, role and text; ``conv_ids`` lists all conversations,
    those without turns too.  Returns NODE_COLUMNS:

    * ``conv_id``, the smallest of the members, and ``depth``, the number of turns, name a node;
    * ``parent_conv_id`` is the parent's conv_id, null for the root;
    * ``n_convs`` counts members, ``n_children`` nodes one turn longer, ``n_leaves`` childless nodes in the subtree;
    * ``saved_tokens`` is what caching the subtree's nodes saves: the bytes of each last text once for
      each member after the first;
    * ``ends_sha256`` hashes the ids of the conversations that end here, in order and joined by commas.

    An absent role or text counts as empty, rows with equal places go by their hash, rows without a conv_id
    are left out.  Without conversations there is no node.  A conversation takes 24 bytes a turn in
    a task, however long its texts are.
    """
    distinct = settled(merge_equal(conversation_paths(turns, conv_ids)))
    rows, edges = _sorted_ranges(distinct)
    parts = settled(rows.mapInArrow(_range_parts(edges), PART_FIELDS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != EMPTY_SHA256, F.col("ends_sha256"))), F.lit(EMPTY_SHA256))
    spread = parts.where(F.col("key").isNotNull()).groupBy("key", "depth", "parent_key").agg(
        F.min("conv_id").alias("conv_id"), *sums, ends.alias("ends_sha256"))
    within = parts.where(F.col("key").isNull())
    # Nodes right below a spread one learn its id once its parts have met.
    parents = spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    hanging = within.where(F.col("parent_key").isNotNull()).drop("key", "parent_conv_id")
    hanging = hanging.unionByName(spread.drop("key"))
    return within.where(F.col("parent_key").isNull()).select(*NODE_COLUMNS).unionByName(
        hanging.join(parents, "parent_key", "left").select(*NODE_COLUMNS))
