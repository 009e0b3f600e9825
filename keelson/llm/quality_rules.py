"""Rule statistics of documents, and an isolation forest that rejects the odd ones.

Each document gets counts that quality rules look at: words, symbols, repeated lines, repeated
passages.  Two plain rules reject very short and very repetitive texts.  For the rest an
isolation forest measures how few random splits set a document's ratios apart from those of a
sample; documents set apart sooner than a threshold are rejected.  The threshold comes from
labelled documents.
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
from keelson.llm.frames import labelled, read

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_RATIOS = 5
#: How far beyond the good rows a ratio may lie and still take part in the splits; ratios are logarithms.
MARGIN = 1.0

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_IS_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
#: Bytes that begin a character and are part of a word.
_IS_WORD_CHAR = (W.SPACED == 1) & ((np.arange(256) & 0xC0) != 0x80)


def rule_counts(column: pa.Array) -> pd.DataFrame:
    """The statistics of every text of a string column; a null text counts as empty."""
    parts = []
    for texts in W.slices(column):
        words = W.split(texts)
        n = len(texts)
        lines = W.split(texts, W.LINES)
        # A line counts if a word starts in it; its repeats within the text are then counted.
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
            words.starts, lines.starts
        )
        of = lines.rows[filled]
        distinct = np.unique(W.mix(lines.hashes[filled] + of.astype(np.uint64)), return_index=True)
        repeats = np.bincount(of, minlength=n) - np.bincount(of[distinct[1]], minlength=n)
        parts.append(
            pd.DataFrame(
                {
                    "n_words": words.counts,
                    "word_chars": texts.total(_IS_WORD_CHAR[texts.data]),
                    "n_symbols": texts.total(_IS_SYMBOL[texts.data]),
                    "n_dup_lines": repeats,
                    "n_repeat_words": _repeated_words(words, n),
                    "n_upper": texts.total(_IS_UPPER[texts.data]),
                }
            )
        )
    if not parts:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in (*COUNTS, "n_upper")})
    return pd.concat(parts, ignore_index=True)


def _repeated_words(words: W.Words, n: int) -> np.ndarray:
    """Words of each text that lie in a window of words found again in the same text."""
    at, hashes = W.text_grams(words, WINDOW)
    hashes = W.mix(hashes + words.rows[at].astype(np.uint64))
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n, dtype=np.int64)
    found = twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    cover[at[found]] += 1
    cover[at[found] + WINDOW] -= 1
    return np.bincount(words.rows[np.cumsum(cover[:-1]) > 0], minlength=n)


def ratios(counts: pd.DataFrame) -> np.ndarray:
    """What the forest sees: values that don't depend on a text's length.

    Shares are on a log scale in steps of about one per cent, so that a share of a half and one
    of twice that are both far from none.
    """
    n = np.maximum(counts["n_words"].to_numpy(), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(), 1)
    shares = [
        counts["n_symbols"] / n,
        counts["n_dup_lines"] / n,
        counts["n_repeat_words"] / n,
        counts["n_upper"] / chars,
    ]
    return np.column_stack([*(np.log1p(100 * x) for x in shares), np.log(chars / n)])


def base_failed(counts: pd.DataFrame) -> np.ndarray:
    """Texts under 20 words, or of which over 30 % of the words are repeated passages."""
    n = counts["n_words"].to_numpy()
    return (n < 20) | (100 * counts["n_repeat_words"].to_numpy() > 30 * n)


@dataclass
class IsolationForest:
    """Random trees as arrays: a row goes left where its feature is below the cut."""

    feature: np.ndarray  # trees x nodes; -1 at a leaf
    cut: np.ndarray
    length: np.ndarray  # path length that a leaf stands for
    norm: float
    box: np.ndarray  # least and largest value of each feature that the cuts cover
    threshold: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; a row that few splits set apart scores high.

        A row outside the box is set apart before any split and scores 1.
        """
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, length in zip(self.feature, self.cut, self.length, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                f = feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                right = x[rows, np.maximum(f, 0)] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        inside = ((x >= self.box[0]) & (x <= self.box[1])).all(axis=1)
        return np.where(inside, 2.0 ** (-total / (len(self.feature) * self.norm)), 1.0)


def _unsplit(n: int) -> float:
    """Mean path length of a random search tree over n rows."""
    if n < 2:
        return 0.0
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(
    good: np.ndarray, box: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 7
) -> IsolationForest:
    """Grow trees, each over a random draw of the rows in good.

    box holds the least and the largest value of each feature that the trees cover.  Cuts fall
    anywhere in a node's part of the box, so that values which no good row has are soon cut off.
    """
    rng = np.random.default_rng(seed)
    rows = min(rows, len(good))
    depth = int(np.ceil(np.log2(max(rows, 2)))) + 2
    nodes = 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1)
    cut, length = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        todo = [(0, 0, good[rng.choice(len(good), rows, replace=False)], box[0], box[1])]
        while todo:
            node, level, part, low, high = todo.pop()
            wide = np.flatnonzero(high > low)
            if level == depth or len(part) < 2 or not len(wide):
                length[tree, node] = level + _unsplit(len(part))
                continue
            f = rng.choice(wide)
            at = rng.uniform(low[f], high[f])
            feature[tree, node], cut[tree, node] = f, at
            right, cut_here = part[:, f] >= at, np.arange(len(low)) == f
            todo.append((2 * node + 1, level + 1, part[~right], low, np.where(cut_here, at, high)))
            todo.append((2 * node + 2, level + 1, part[right], np.where(cut_here, at, low), high))
    return IsolationForest(feature, cut, length, max(_unsplit(rows), 1.0), box)


def calibrate(scores: np.ndarray, good: np.ndarray, lose: float) -> float:
    """The threshold that parts good from bad best, among those that lose few good rows.

    At most the share lose of the good rows may score above it.  Without good rows or without
    bad ones nothing is rejected.
    """
    if not good.any() or good.all():
        return 1.0
    cuts = np.unique(scores)
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts, side="right") / len(s)
    lost, caught = above(scores[good]), above(scores[~good])
    gain = np.where(lost <= lose, caught - lost, -1.0)
    best = int(np.argmax(gain))
    after = cuts[best + 1] if best + 1 < len(cuts) else cuts[best]
    return float((cuts[best] + after) / 2)


def usual_range(good: np.ndarray, spare: float) -> np.ndarray:
    """The least and the largest value of each ratio among good rows, with a margin.

    The share ``spare`` at each end doesn't count, so a few odd rows don't stretch the range.
    """
    ends = np.quantile(good, [spare, 1 - spare], axis=0, method="nearest") if len(good) else np.zeros((2, N_RATIOS))
    return ends + np.array([[-MARGIN], [MARGIN]])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_rows: int = 20_000,
    lose: float = 0.005,
) -> IsolationForest:
    """Grow a forest over good labelled documents and set its threshold from all labelled ones.

    The labelled documents are a sample drawn by hash, of about the given number of rows at any
    corpus size; only their statistics reach the driver.  Others have no part in the forest, so none of
    them changes the verdict on another.  Without good labelled documents nothing is rejected.
    """
    known = labelled(docs, labels, "quality", label_rows, train_only=False).select("label", "text")
    known = known.mapInArrow(_counts_only, "label int, " + _COUNT_SCHEMA).toPandas()
    known = known[~base_failed(known)]
    x, good = ratios(known), known["label"].to_numpy() == 1
    # Good rows outside the range score 1; their share stays well below the one that may be lost.
    forest = grow_forest(x[good], usual_range(x[good], lose / (8 * N_RATIOS)))
    forest.threshold = calibrate(forest.score(x), good, lose)
    return forest


_COUNT_SCHEMA = ", ".join(f"{c} long" for c in (*COUNTS, "n_upper"))


def _counts_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its statistics."""
    for batch in batches:
        counts = rule_counts(batch.column("text"))
        if "label" in batch.schema.names:
            counts.insert(0, "label", batch.column("label").to_numpy())
        yield pa.RecordBatch.from_pandas(counts, preserve_index=False)


def judge_documents(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """Statistics and verdict of every document: doc_id, the counts, base_failed, anomaly, kept."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = rule_counts(batch.column("text"))
            failed, score = base_failed(counts), forest.score(ratios(counts))
            out = [pa.array(counts[c].to_numpy(np.int64)) for c in COUNTS]
            out += [pa.array(failed), pa.array(score), pa.array(~failed & (score <= forest.threshold))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *out], ["doc_id", *COUNTS, "base_failed", "anomaly", "kept"]
            )

    counts = ", ".join(f"{c} long" for c in COUNTS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {counts}, base_failed boolean, anomaly double, kept boolean"
    )


def keep_sound(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """The documents that the rules and the forest keep, with all their columns.

    Rows are dropped where they lie; nothing is shuffled.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = rule_counts(batch.column("text"))
            good = ~base_failed(counts) & (forest.score(ratios(counts)) <= forest.threshold)
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder by rules and forest."""
    docs = read(spark, folder, "documents")
    return judge_documents(docs, fit(docs, read(spark, folder, "labels")))
