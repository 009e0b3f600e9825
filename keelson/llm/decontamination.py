"""Finding benchmark items that leaked into documents.

Each item is fingerprinted over all windows of up to half its length, and every document over all
windows of these lengths.  A fingerprint is a SimHash of the window's words: one bit per place,
set if most words have it set.  Fingerprints are cut into four blocks; two that differ in at most
three bits agree in at least one block, so looking up blocks finds all of them.  Half-length
windows at every word matter because a few changed words leave one of them untouched, wherever
they are.

Many items may share a passage, such as the opening of a question.  Its windows tell nothing about which
item it is, so an item that has others is not looked for by them.  Instead, a text that has enough of the
item's rarer 5-grams is compared with it wherever it has one of them: a leak cannot be similar enough with
common 5-grams alone.  An item for which these would do is looked for by all its windows.

Where a window matches, the document's words at the item's place are compared with the item by
the weighted share of word 5-grams that both have.  The weights count the whole benchmark, however many
passes over the documents it takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import words as W
from keelson.llm.frames import read, settled

SHINGLE = 5
RADIUS = 3
BLOCKS = RADIUS + 1

#: A 5-gram that so many items have is common; an item is found by its other 5-grams, if these matter.
COMMON = 20

#: By how much rounding may lower a similarity that equals the limit.
ROUNDING = 1e-9

#: Characters of items whose windows a task holds at a time; a larger benchmark takes several
#: passes over the documents.
CHARS_PER_PASS = 5_000_000

#: Window lengths in words.  The least one suits the shortest items: a leak shares a 5-gram.
LENGTHS = (SHINGLE, 6, 8, 10, 13, 16, 20, 24)

_ONE = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_GATHER = np.uint64(0x0102040810204080)
#: For each byte, its eight bits as the eight bytes of a word.
_SPREAD = np.zeros(256, dtype=np.uint64)
for _bit in range(8):
    _SPREAD |= ((np.arange(256, dtype=np.uint64) >> np.uint64(_bit)) & np.uint64(1)) << np.uint64(8 * _bit)


def running_bits(hashes: np.ndarray) -> np.ndarray:
    """Running counts of each hash bit, eight counters to a 64-bit number.

    A difference of two entries holds the counts between them, exact for up to 255 words.
    """
    sums = np.zeros((8, len(hashes) + 1), dtype=np.uint64)
    for i, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        np.cumsum(_SPREAD[byte], out=sums[i, 1:])
    return sums


def fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the window of so many words from each position on."""
    out = np.zeros(max(0, sums.shape[1] - length), dtype=np.uint64)
    more_than_half = _ONE * np.uint64(127 - length // 2)
    for i in range(8):
        most = ((sums[i, length:] - sums[i, : len(out)] + more_than_half) & _HIGH) >> np.uint64(7)
        out |= ((most * _GATHER) >> np.uint64(56)) << np.uint64(8 * i)
    return out


def window_length(words: int) -> int:
    """Length of the windows by which an item of so many words is looked for."""
    return max((c for c in LENGTHS if 2 * c <= words), default=LENGTHS[0])


@dataclass
class Benchmark:
    """Items with their 5-grams, and the fingerprints of their windows by length and block."""

    ids: np.ndarray
    lengths: np.ndarray
    grams: list[np.ndarray]
    weights: list[np.ndarray]  # of each item's 5-grams
    rare: float
    windows: dict[int, tuple]
    clues: tuple  # rarer 5-grams of items with windows left out, sorted: 5-gram, item, position, weight
    needed: np.ndarray  # how much the clues that a leak has weigh at least, by item

    @classmethod
    def of(
        cls, items: pd.DataFrame, known: np.ndarray | None = None, found_in: np.ndarray | None = None,
        all_items: int | None = None, least: float = 0.8,
    ) -> Benchmark:
        """Index items (item_id, text).  Those under five words have no 5-gram and are left out.

        If these are a part of the benchmark, known holds at least their 5-grams, sorted, found_in how many
        of all items have each, and all_items how many there are.  Leaks are looked for that are at least
        so similar.
        """
        hashes = [W.hashes_of(t or "", W.PLAIN, W.LOWER) for t in items["text"]]
        kept = [i for i, h in enumerate(hashes) if len(h) >= SHINGLE]
        hashes = [hashes[i] for i in kept]
        grams = [np.unique(W.grams(h, SHINGLE)) for h in hashes]
        if known is None:
            known, found_in = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]), return_counts=True)
            all_items = max(1, len(hashes))
        weights = [np.log1p(all_items / found_in[np.searchsorted(known, g)]) for g in grams]
        needed = np.zeros(len(hashes))
        clues = [(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64), np.zeros(0))]
        pieces: dict[int, list] = {}
        for i, h in enumerate(hashes):
            length = window_length(len(h))
            prints = fingerprints(running_bits(h), length)
            every = W.grams(h, SHINGLE)
            rare = found_in[np.searchsorted(known, every)] < COMMON
            telling = np.cumsum(np.append(0, rare))
            at = np.flatnonzero(2 * (telling[length - SHINGLE + 1 :] - telling[: len(prints)]) > length - SHINGLE)
            common = weights[i][found_in[np.searchsorted(known, grams[i])] >= COMMON].sum()
            needed[i] = (least - ROUNDING) * weights[i].sum() - common
            if not len(at) or needed[i] <= ROUNDING:
                at = np.arange(len(prints))
            elif len(at) < len(prints):
                own = np.flatnonzero(rare)
                weight = weights[i][np.searchsorted(grams[i], every[own])]
                clues.append((every[own], np.full(len(own), i), own, weight))
            pieces.setdefault(length, []).append((prints[at], np.full(len(at), i), at))
        windows = {}
        for length, rows in pieces.items():
            prints, item, at = (np.concatenate(x) for x in zip(*rows, strict=True))
            blocks = []
            for b in range(BLOCKS):
                part = _block(prints, b)
                order = np.argsort(part, kind="stable")
                present = np.zeros(1 << 16, dtype=bool)
                present[part] = True
                blocks.append((present, part[order], order))
            windows[length] = prints, item, at, blocks
        clues = [np.concatenate(x) for x in zip(*clues, strict=True)]
        order = np.argsort(clues[0], kind="stable")
        return cls(
            items["item_id"].to_numpy()[kept], np.array([len(h) for h in hashes], np.int64), grams,
            weights, float(np.log1p(all_items)), windows, tuple(x[order] for x in clues), needed,
        )

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted share of 5-grams that an item and a window of a text have in common.

        Rarer 5-grams weigh more; one that the item lacks weighs as much as the rarest.
        """
        own, other = self.grams[item], np.unique(W.grams(window, SHINGLE))
        shared = np.isin(own, other, assume_unique=True)
        both = self.weights[item][shared].sum()
        return float(both / (self.weights[item].sum() + self.rare * (len(other) - shared.sum())))

    def search(self, column: pa.Array, least: float) -> pd.DataFrame:
        """Leaks in a column of texts: row, item, similarity, first_word; the best place of each."""
        found = []
        for texts in W.slices(column):
            words = W.split(texts, W.PLAIN, W.LOWER)
            for row, item, start in self._places(words):
                low, high = words.first[row], words.first[row + 1]
                window = words.hashes[max(low, start) : min(high, start + self.lengths[item])]
                alike = self.similarity(item, window)
                if alike >= least - ROUNDING:
                    found.append((texts.first_row + row, item, alike, max(0, start - low)))
        leaks = pd.DataFrame(found, columns=["row", "item", "similarity", "first_word"])
        leaks = leaks.sort_values(["row", "item", "similarity", "first_word"], ascending=[True, True, False, True])
        return leaks.drop_duplicates(["row", "item"])

    def _places(self, words: W.Words) -> list[list[int]]:
        """Where items may begin: text, item and word position, from windows within the radius and clues."""
        sums, left, rows = running_bits(words.hashes), W.room(words), words.rows
        places = [self._places_by_clues(words)]
        for length, (prints, items, offsets, blocks) in self.windows.items():
            here = fingerprints(sums, length)
            for b, (present, values, order) in enumerate(blocks):
                part = _block(here, b)
                at = np.flatnonzero(present[part])
                low, high = (np.searchsorted(values, part[at], side=s) for s in ("left", "right"))
                other = order[W.runs(low, high - low)]
                at = np.repeat(at, high - low)
                near = np.bitwise_count(here[at] ^ prints[other]) <= RADIUS
                at, other = at[near], other[near]
                inside = left[at] >= length
                at, other = at[inside], other[inside]
                places.append(np.column_stack([rows[at], items[other], at - offsets[other]]))
        return np.unique(np.concatenate(places), axis=0).tolist()

    def _places_by_clues(self, words: W.Words) -> np.ndarray:
        """Where items may begin in the texts that have enough of their clues."""
        known, items, offsets, weights = self.clues
        at, grams = W.text_grams(words, SHINGLE)
        low, high = (np.searchsorted(known, grams, side=s) for s in ("left", "right"))
        clue = W.runs(low, high - low)
        at = np.repeat(at, high - low)
        row, item = words.rows[at], items[clue]
        pair = row * len(self.ids) + item
        # A 5-gram counts once for a text and an item, however often either has it.
        _, first = np.unique(np.column_stack([pair, known[clue].view(np.int64)]), axis=0, return_index=True)
        pairs, place = np.unique(pair, return_inverse=True)
        found = np.bincount(place[first], weights[clue[first]], minlength=len(pairs))
        enough = found[place] >= self.needed[item] - ROUNDING
        return np.column_stack([row, item, at - offsets[clue]])[enough]


def _block(prints: np.ndarray, b: int) -> np.ndarray:
    return ((prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64)


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different 5-grams of each item, with the part that the item is in."""
    for batch in batches:
        for text, part in zip(batch["text"].to_pylist(), batch["part"].to_pylist(), strict=True):
            grams = np.unique(W.grams(W.hashes_of(text or "", W.PLAIN, W.LOWER), SHINGLE)).view(np.int64)
            yield pa.record_batch([pa.array(np.full(len(grams), part)), pa.array(grams)], ["part", "gram"])


def _passes(items: DataFrame, least: float) -> Iterator[Benchmark]:
    """The benchmark in parts of bounded size, for leaks that are at least so similar."""
    n = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_PASS)
    parts = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n, 1))).alias("part"))
    grams = settled(parts.select("text", "part").mapInArrow(_item_grams, "part long, gram long"))
    found_in = grams.groupBy("gram").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    all_items = parts.where(F.col("text").isNotNull()).count()
    for i in range(n):
        known = found_in.where(F.array_contains("parts", i)).select("gram", "n").toPandas()
        order = np.argsort(hashes := known["gram"].to_numpy(np.int64).view(np.uint64))
        part = parts.where(F.col("part") == i).select("item_id", "text").toPandas()
        yield Benchmark.of(part, hashes[order], known["n"].to_numpy(np.int64)[order], max(1, all_items), least)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Items found in documents: doc_id, item_id, similarity, first_word.

    Letter case, punctuation and spacing don't count.  Null and short texts have no leaks.
    """
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long"
    out = docs.sparkSession.createDataFrame([], schema)
    for benchmark in _passes(items, least):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = shared.value.search(batch.column("text"), least)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(leaks["row"], pa.int64())),
                        pa.array(shared.value.ids[leaks["item"].to_numpy(np.int64)]),
                        pa.array(leaks["similarity"], pa.float64()),
                        pa.array(leaks["first_word"], pa.int64()),
                    ],
                    ["doc_id", "item_id", "similarity", "first_word"],
                )

        out = out.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; nothing is shuffled."""
    for benchmark in _passes(items, least):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[shared.value.search(batch.column("text"), least)["row"].to_numpy(np.int64)] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the folder's documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
