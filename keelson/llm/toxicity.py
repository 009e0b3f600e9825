"""Scoring documents for toxicity by their nearest labelled examples.

Documents and examples are sparse TF-IDF vectors over all words of the examples.  Words that toxic examples
have far more often than others weigh more, or else rare words that mean nothing would decide what is
near.  A document's nearest examples by cosine vote, nearer ones counting more, and labelled
documents kept aside tell what chance of being toxic a vote stands for.  The nearest examples are the evidence.

The search is exact.  Examples lie in blocks, and the index knows each word's largest weight in
each block.  That bounds what any example there can score, so blocks that can't reach the best
ones found so far are skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import words as W
from keelson.llm.frames import below, held_out, labelled, read, settled

#: How many standard deviations mark a word, how many toxic examples must have it, and what it then weighs.
MARKED_BY = 5.0
LEAST_TOXIC = 3
MARKED_WEIGHT = 3.0
NEIGHBOURS = 25
BLOCK = 1024
#: Examples' worth of the overall share that every vote is mixed with.
DOUBT = 0.2
#: Share of the labelled documents that is kept aside to calibrate the votes.
ASIDE = 0.2


def term_counts(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which texts have which of the (sorted) terms how often: text, term and times, in order."""
    parts = [np.zeros((3, 0), dtype=np.int64)]
    for texts in W.slices(column) if len(terms) else ():
        words = W.split(texts, W.PLAIN, W.LOWER)
        at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        hit = np.flatnonzero(terms[at] == words.hashes)
        pairs, times = np.unique((words.rows[hit] + texts.first_row) * len(terms) + at[hit], return_counts=True)
        parts.append(np.array([pairs // len(terms), pairs % len(terms), times]))
    rows, at, times = np.concatenate(parts, axis=1)
    return rows, at, times


def tf_idf(rows: np.ndarray, terms: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weight of each text's terms; every text's vector has length 1."""
    x = np.log1p(times) * idf[terms]
    return x / np.maximum(np.sqrt(np.bincount(rows, x**2)), 1e-9)[rows]


def _above(x: np.ndarray) -> np.ndarray:
    """The values as short floats that are not below them."""
    short = x.astype(np.float32)
    return np.where(short < x, np.nextafter(short, np.float32(np.inf)), short)


@dataclass
class BlockMaxIndex:
    """Inverted lists of examples, cut into blocks, with each term's largest weight in each block.

    The lists of term t are first_list[t] .. first_list[t + 1], one for each block that has the term; list l
    holds the entries first_entry[l] .. first_entry[l + 1].
    """

    first_list: np.ndarray
    block: np.ndarray
    most: np.ndarray
    first_entry: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, labels: np.ndarray,
        n_terms: int | None = None,
    ) -> BlockMaxIndex:
        """Index examples; those with the same heaviest term share blocks, which makes the bounds tight."""
        heaviest = np.full(len(ids), -1)
        by_weight = np.lexsort((-terms, weights, rows))
        heaviest[rows[by_weight]] = terms[by_weight]
        order = np.lexsort((ids, heaviest))
        rows = np.argsort(order)[rows]
        by_term = np.lexsort((rows, terms))
        rows, terms, weights = rows[by_term], terms[by_term], weights[by_term]
        blocks = max(1, -(-len(ids) // BLOCK))
        lists, first = np.unique(terms * blocks + rows // BLOCK, return_index=True)
        most = np.maximum.reduceat(weights, first) if len(first) else np.zeros(0)
        n_terms = n_terms if n_terms is not None else int(terms.max(initial=-1)) + 1
        first_list = np.searchsorted(lists, np.arange(n_terms + 1) * blocks)
        # Every task gets the index, so its numbers are as short as they can be.
        whole = (x.astype(np.int32) for x in (first_list, lists % blocks, np.append(first, len(rows)), rows))
        first_list, block, first_entry, example = whole
        return cls(first_list, block, _above(most), first_entry, example, weights.astype(np.float32), ids[order],
                   labels[order])

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples, ties by position; none at cosine 0."""
        known = terms < len(self.first_list) - 1
        terms, weights = terms[known], weights[known]
        counts = self.first_list[terms + 1] - self.first_list[terms]
        lists, own = W.runs(self.first_list[terms], counts), np.repeat(weights, counts)
        block = self.block[lists]
        bound = np.bincount(block, self.most[lists] * own, minlength=-(-len(self.ids) // BLOCK))
        score = np.zeros(len(self.ids))
        # The most promising blocks give the k-th best score so far, which all others must be able to reach.
        first = np.argsort(-bound, kind="stable")[: 1 + k // 8]
        todo, least = np.zeros(len(bound), dtype=bool), 0.0
        todo[first] = True
        for _ in range(2):
            use = np.flatnonzero(todo[block])
            entries = self.first_entry[lists[use]], self.first_entry[lists[use] + 1] - self.first_entry[lists[use]]
            at = W.runs(*entries)
            score += np.bincount(self.example[at], self.weight[at] * np.repeat(own[use], entries[1]), len(score))
            if k < len(score):
                # Bounds and cosines are added up in different orders, so they may differ by rounding.
                least = max(0.0, float(np.partition(score, len(score) - k)[len(score) - k]) - 1e-9)
            todo = (bound > 0) & (bound >= least) & ~todo
        at = np.flatnonzero((score >= least) & (score > 0))
        at = at[np.lexsort((at, -score[at]))[:k]]
        return at, score[at]


def fit_chances(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds that make votes into chances, by logistic regression.

    Votes stay as they are unless there are labels of both kinds.  The targets are drawn in a little, so that
    classes which the votes part fully don't give an endless slope.
    """
    toxic = labels.sum()
    if not 0 < toxic < len(labels):
        return 1.0, 0.0
    x = np.column_stack([_log_odds(votes), np.ones(len(votes))])
    wanted = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (chance - wanted) + 1e-2 * (w - [1, 0])
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(w[0], 0.0)), float(w[1])


def _log_odds(votes: np.ndarray) -> np.ndarray:
    votes = np.clip(votes, 1e-6, 1 - 1e-6)
    return np.log(votes / (1 - votes))


@dataclass
class Examples:
    """Labelled examples, ready to vote on texts."""

    terms: np.ndarray  # sorted hashes of all words of the examples
    importance: np.ndarray
    index: BlockMaxIndex
    share: float

    def vote(self, column: pa.Array) -> tuple[np.ndarray, list[list]]:
        """Toxic share of each text's neighbours, and the ids of up to three; NaN without any."""
        rows, terms, times = term_counts(column, self.terms)
        weights = tf_idf(rows, terms, times, self.importance)
        votes, evidence = np.full(len(column), np.nan), [[] for _ in range(len(column))]
        texts, first = np.unique(rows, return_index=True)
        known = {}
        for i, low, high in zip(texts, first, np.searchsorted(rows, texts, side="right"), strict=True):
            # Copies of a text are looked up once.
            key = hashlib.blake2b(terms[low:high].tobytes() + times[low:high].tobytes(), digest_size=16).digest()
            if key not in known:
                at, near = self.index.nearest(terms[low:high], weights[low:high], NEIGHBOURS)
                weight = near**2
                toxic = (weight * self.index.labels[at]).sum() + DOUBT * self.share
                known[key] = toxic / (weight.sum() + DOUBT), self.index.ids[at[:3]].tolist()
            if known[key][1]:
                votes[i], evidence[i] = known[key]
        return votes, evidence


@dataclass
class Jury:
    """Examples that all executors have, and what chance of being toxic their votes stand for."""

    examples: Broadcast
    alone: float  # chance of a text without neighbours
    slope: float = 1.0
    offset: float = 0.0

    def chances(self, votes: np.ndarray) -> np.ndarray:
        known = 1 / (1 + np.exp(-np.clip(self.slope * _log_odds(votes) + self.offset, -30, 30)))
        return np.where(np.isnan(votes), self.alone, known)


def example_words(known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of labelled texts (label, text), sorted, and which of them mark toxic ones.

    A word is marked if the share of toxic documents with it is above that of the others by
    MARKED_BY standard deviations, and at least LEAST_TOXIC of them have it.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            for texts in W.slices(batch.column("text")):
                words = W.split(texts, W.PLAIN, W.LOWER)
                pairs = pd.DataFrame({"row": words.rows, "word": words.hashes.view(np.int64)})
                pairs = pairs.drop_duplicates()
                toxic = label[texts.first_row + pairs["row"].to_numpy()]
                counts = pd.DataFrame({"word": pairs["word"], "toxic": toxic, "n": 1}).groupby("word").sum()
                yield pa.RecordBatch.from_pandas(counts.reset_index().astype("int64"), preserve_index=False)

    size, toxic = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = known.select("label", "text").mapInArrow(distinct, "word long, toxic long, n long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).toPandas()
    words = counts["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    if not 0 < toxic < size:
        return words[order], np.zeros(len(words), dtype=bool)
    apart = counts["toxic"] / toxic - (counts["n"] - counts["toxic"]) / (size - toxic)
    share = counts["n"] / size
    spread = np.sqrt(share * (1 - share) * (1 / toxic + 1 / (size - toxic)) + 1e-12)
    marked = (counts["toxic"] >= LEAST_TOXIC) & (apart / spread > MARKED_BY)
    return words[order], marked.to_numpy()[order]


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many of all documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            total += np.bincount(term_counts(batch.column("text"), terms)[1], minlength=len(terms))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(terms))
    out[found["term"].to_numpy(np.int64)] = found["n"]
    return out


def gather_examples(docs: DataFrame, labels: DataFrame, label_rows: int = 6_000) -> Jury:
    """Index labelled documents that are not held out, and calibrate their votes.

    About label_rows are drawn by hash, whatever the corpus's size; a part of them is kept aside for the
    calibration.  How common each word is counts all documents.
    """
    known = settled(labelled(docs, labels, "toxic", label_rows))
    aside = below(F.xxhash64("doc_id", F.lit(23)), ASIDE)
    examples = known.where(~aside)
    terms, marked = example_words(examples)
    idf = np.log((1 + docs.count()) / (1 + document_frequencies(docs, terms)))
    importance = (idf * np.where(marked, MARKED_WEIGHT, 1.0)).astype(np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, times = term_counts(batch.column("text"), terms)
            bounds = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("label"),
                 *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (at, times))],
                ["doc_id", "label", "terms", "times"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = examples.select("doc_id", "label", "text").mapInArrow(
        count, f"doc_id {kind}, label int, terms array<long>, times array<long>"
    ).toPandas()
    of = np.repeat(np.arange(len(rows)), rows["terms"].map(len).to_numpy(np.int64))
    at, times = (np.concatenate([*rows[c], np.zeros(0, np.int64)]) for c in ("terms", "times"))
    weights = tf_idf(of, at, times, importance)
    index = BlockMaxIndex.of(
        of, at, weights, rows["doc_id"].to_numpy(), rows["label"].to_numpy(np.int64), len(terms))
    share = float((index.labels.sum() + 0.5) / (len(rows) + 10))
    found = Jury(docs.sparkSession.sparkContext.broadcast(Examples(terms, importance, index, share)), share)
    votes = score_toxicity(known.where(aside), found).select(
        "doc_id", "score", (F.size("evidence") > 0).alias("met")
    ).join(known.select("doc_id", "label"), "doc_id").toPandas()
    met, label = votes["met"].to_numpy(bool), votes["label"].to_numpy(np.int64)
    found.slope, found.offset = fit_chances(votes["score"].to_numpy(float)[met], label[met])
    found.alone = (label[~met].sum() + share) / ((~met).sum() + 1)
    return found


def score_toxicity(docs: DataFrame, jury: Jury) -> DataFrame:
    """Score all documents: doc_id, held_out, score, evidence.  A null text counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, evidence = jury.examples.value.vote(batch.column("text"))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(jury.chances(votes), pa.float64()),
                 pa.array(evidence, pa.list_(batch.schema.field("doc_id").type))],
                ["doc_id", "held_out", "score", "evidence"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, evidence array<{kind}>"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder for toxicity; 0.5 or more predicts a toxic one."""
    docs = read(spark, folder, "documents")
    scores = score_toxicity(docs, gather_examples(docs, read(spark, folder, "labels")))
    return scores.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
