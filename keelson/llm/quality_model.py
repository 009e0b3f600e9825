"""Scoring how good a document's text is, from word vectors and a small network.

Word vectors come from random indexing: every word has a fixed sparse random vector, and a word's
meaning is the sum of those of its neighbours over the whole corpus.  A document is the mean of
its words' vectors.  A two-layer network, trained on labelled documents, turns that into a
probability, which a temperature set on documents kept aside makes honest.

Words are runs of letters and digits or runs of marks, so that markup shows.  Vectors are kept by
a hash of the word in a table of fixed size; what rare words add to a place is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelson.llm import words as W
from keelson.llm.frames import held_out, labelled, read

PLACES = 1 << 14
WIDTH = 48
REACH = (1, 2)
#: Rows of the vector table that are summed together.
PART = 256


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(PLACES - 1)).astype(np.int64)


def context_sums(texts: W.Texts) -> np.ndarray:
    """Sum, for each place of the vector table, of the random vectors of its words' neighbours."""
    words = W.split(texts, W.MARKED)
    place, rows = _place(words.hashes), words.rows
    out = np.zeros(PLACES * WIDTH)
    for entry in range(2):  # each random vector has two entries of 1 or -1
        draw = W.mix(words.hashes + np.uint64(entry + 1))
        column = (draw % np.uint64(WIDTH)).astype(np.int64)
        sign = np.where(draw >> np.uint64(63), 1.0, -1.0)
        for step in REACH:
            same = rows[step:] == rows[:-step]
            for word, near in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                cell = place[word] * WIDTH + column[near]
                out += np.bincount(cell[same], sign[near][same], minlength=len(out))
    return out.reshape(PLACES, WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector table over all documents, rows of length 1.

    Each task sums up a table of fixed size; parts of it are then added in parallel.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PLACES, WIDTH))
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                total += context_sums(texts)
        parts = total.reshape(-1, PART * WIDTH).astype(np.float32)
        yield pa.record_batch(
            [pa.array(np.arange(len(parts))), pa.array([x.tobytes() for x in parts], pa.binary())],
            ["part", "sums"],
        )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows["sums"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.astype(np.float32).tobytes()]})

    schema = "part long, sums binary"
    parts = docs.select("text").mapInArrow(sums, schema).groupBy("part").applyInPandas(add, schema)
    table = np.zeros((PLACES // PART, PART * WIDTH), dtype=np.float32)
    for part, values in parts.collect():
        table[part] = np.frombuffer(values, np.float32)
    table = table.reshape(PLACES, WIDTH)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    parts = [np.zeros((0, WIDTH), dtype=np.float32)]
    for texts in W.slices(column):
        words = W.split(texts, W.MARKED)
        out = np.zeros((len(texts), WIDTH), dtype=np.float32)
        some = np.flatnonzero(words.counts)
        if len(some):
            out[some] = np.add.reduceat(vectors[_place(words.hashes)], words.first[some], axis=0)
        parts.append(out / np.maximum(words.counts, 1).astype(np.float32)[:, None])
    return np.concatenate(parts)


@dataclass
class Network:
    """Two layers over standardised inputs; score is the probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 3) -> Network:
    """Fit a network; every fifth row is kept aside to set the temperature.

    With a single label the network gives that label's share for every text.
    """
    x, y = x.astype(np.float64), y.astype(np.float64)
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    if len(y) < 10 or len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        flat = np.zeros((width, hidden))
        return Network(np.zeros(width), np.ones(width), flat, flat[0], flat[0], np.log(share / (1 - share)))
    aside = np.arange(len(y)) % 5 == 0
    net = Network(
        x.mean(axis=0), x.std(axis=0) + 1e-6, rng.normal(0, width**-0.5, (width, hidden)),
        np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), 0.0,
    )
    z, t = (x[~aside] - net.mean) / net.scale, y[~aside]
    names = ("w1", "b1", "w2", "b2")
    first, second = ({n: np.zeros_like(getattr(net, n), dtype=float) for n in names} for _ in range(2))
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(t), 256)
        inner = np.tanh(z[batch] @ net.w1 + net.b1)
        error = (1 / (1 + np.exp(-(inner @ net.w2 + net.b2))) - t[batch]) / len(batch)
        back = np.outer(error, net.w2) * (1 - inner**2)
        slopes = (z[batch].T @ back + 1e-4 * net.w1, back.sum(axis=0), inner.T @ error + 1e-4 * net.w2, error.sum())
        for name, slope in zip(names, slopes, strict=True):
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.999 * second[name] + 0.001 * np.square(slope)
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            setattr(net, name, getattr(net, name) - 0.01 * move)
    logit, truth = net.logit(x[aside]), y[aside]
    loss = lambda c: np.logaddexp(0, np.where(truth == 1, -logit, logit) / c).mean()
    net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, label_rows: int = 20_000) -> DataFrame:
    """Score all documents: doc_id, held_out, score.

    Vectors come from all documents; the network is fitted to a sample of about label_rows
    labelled documents that are not held out.  A null text counts as empty.
    """
    vectors = word_vectors(docs)
    known = labelled(docs, labels, "quality", label_rows).select("doc_id", "label", "text")
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in pooled(batch.column("text"), shared.value)]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())],
                ["doc_id", "label", "x"],
            )

    shared = context.broadcast(vectors)
    sample = known.mapInArrow(pool, f"doc_id {kind}, label int, x binary").orderBy("doc_id").toPandas()
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, WIDTH)
    network = train(x, sample["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.score(pooled(batch.column("text"), shared.value))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "score"],
            )

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder for quality; 0.3 or more predicts a good one."""
    scores = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scores.withColumn("predicted", (scores["score"] >= 0.3).cast("int"))
