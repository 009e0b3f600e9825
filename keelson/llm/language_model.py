"""Scoring documents by a word bigram model of their own corpus, with stupid backoff.

A word w after v scores count(v w) / count(v), or 0.4 count(w) / words if no other document has
the pair.  Counting a document's own pairs would make every text look likely, so they are taken
off.  A document's score is the mean log10 of its words' scores.

Every word and pair of the corpus counts.  The counts of frequent words, and of pairs of very
frequent ones, have a fixed size and go to every task.  All other pairs are dealt by hash into
partitions of bounded size, where counts meet the pairs of the documents.  A pair with a rare word
goes where all pairs of that word go, so the word's own count is known there too; a rare word is
too rare to make a large group.  With two rare words it goes to both places: the first word's
scores it if other documents have the pair, the second word's if not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import words as W
from keelson.llm.frames import read, text_key

#: Frequent words, with a number of their own and a count in every task; 0 stands for rare words.
VOCABULARY = (1 << 16) - 1
#: Pairs of words numbered below this have their counts in every task.
HEAD = 256
BACKOFF = 0.4
#: Words whose pairs make up one partition.
PARTITION_WORDS = 2_000_000
#: Stands for a text's edge beside its first or last word.
EDGE = np.uint64(0)
#: Set in the hash of a rare word, which tells it from a frequent word's number.
RARE = np.uint64(1 << 63)
#: Set in a rare word's hash where it is the second of a pair.
SECOND = np.uint64(1)


def _merged(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different values with their summed counts."""
    found, which = np.unique(np.concatenate(values), return_inverse=True)
    return found, np.bincount(which, np.concatenate(counts), len(found)).astype(np.int64)


@dataclass
class Vocabulary:
    """Frequent words by hash, their numbers by falling count, and the counts by number."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, size: int = VOCABULARY) -> Vocabulary:
        """Count all words of all documents; each task sends a word once."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for batch in batches:
                for texts in W.slices(batch.column("text")):
                    found, n = np.unique(W.split(texts, W.PLAIN, W.LOWER).hashes, return_counts=True)
                    values.append(found)
                    counts.append(n)
                    if len(values) > 16:
                        values, counts = ([x] for x in _merged(values, counts))
            values, counts = _merged(values, counts)
            for at in range(0, len(values), 100_000):
                part = slice(at, at + 100_000)
                yield pa.record_batch(
                    [pa.array(values[part].view(np.int64)), pa.array(counts[part])], ["word", "n"]
                )

        words = docs.select("text").mapInArrow(count, "word long, n long")
        words = words.groupBy("word").agg(F.sum("n").alias("n"))
        top = words.orderBy(F.desc("n"), "word").limit(size).select("word", "n").toPandas()
        hashes = top["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], order + 1, np.concatenate([[0], top["n"].to_numpy(np.int64)]))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word; 0 if it is not in the vocabulary."""
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], 0)


def _pairs(words: W.Words, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each pair of neighbouring frequent words, and the pair as one number."""
    rows = words.rows
    both = (rows[1:] == rows[:-1]) & (number[:-1] > 0) & (number[1:] > 0)
    return rows[1:][both], ((number[:-1] << 16) | number[1:])[both]


def _rare_pairs(words: W.Words, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with a rare word, once for each of their rare words: text, that word, the other one.

    A text's first and last word also make a pair with its edge, so that each rare word comes up
    as the first and as the second of a pair as often as it is in the corpus.
    """
    rows = words.rows
    rare = np.flatnonzero(number == 0)
    name = np.where(number > 0, number.astype(np.uint64), words.hashes | RARE)
    name = np.concatenate([[EDGE], name, [EDGE]])
    row = np.concatenate([[-1], rows, [-1]])
    before = np.where(row[rare] == rows[rare], name[rare], EDGE)
    after = np.where(row[rare + 2] == rows[rare], name[rare + 2], EDGE)
    word = words.hashes[rare]
    order = np.argsort(np.concatenate([rows[rare], rows[rare]]), kind="stable")
    return (
        np.concatenate([rows[rare], rows[rare]])[order],
        np.concatenate([word & ~SECOND, word | SECOND])[order],
        np.concatenate([after, before])[order],
    )


def _rare_scores(word: np.ndarray, other: np.ndarray, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 scores of what _rare_pairs found, given all pairs of the words in it.

    counts has the frequent words' counts; its first entry is that of all rare words together.
    """
    _, which = np.unique(word, return_inverse=True)
    count = np.bincount(which, n)[which]
    _, which = np.unique(W.mix(W.mix(word) + other), return_inverse=True)
    others = np.bincount(which, n)[which] - n
    second, edge, frequent = (word & SECOND) > 0, other == EDGE, other < RARE
    other_count = np.maximum(counts[np.where(frequent, other, EDGE).astype(np.int64)], 1)
    after = others / np.where(second, other_count, count)
    alone = BACKOFF * np.where(second, count, other_count) / max(counts.sum(), 1)
    score = np.log10(np.where(others > 0, after, alone))
    # With two rare words, each place scores one of the two cases.
    score[~frequent & (second == (others > 0))] = 0
    score[edge] = np.where(second, np.log10(count / max(counts.sum(), 1)), 0)[edge]
    return n * score


def _is_head(pair: np.ndarray) -> np.ndarray:
    return ((pair >> 16) < HEAD) & ((pair & 0xFFFF) < HEAD)


def head_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """Counts of all pairs of the most frequent words, and how many words of the corpus are rare."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(HEAD * HEAD + 1, dtype=np.int64)
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                words = W.split(texts, W.PLAIN, W.LOWER)
                number = shared.value.number(words.hashes)
                _, pair = _pairs(words, number)
                pair = pair[_is_head(pair)]
                cell = (pair >> 16) * HEAD + (pair & 0xFFFF)
                total[:-1] += np.bincount(cell, minlength=HEAD * HEAD)
                total[-1] += (number == 0).sum()
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    out = np.zeros(HEAD * HEAD + 1, dtype=np.int64)
    for cell, n in found.collect():
        out[cell] = n
    return out[:-1], int(out[-1])


def log_scores(pair: np.ndarray, others: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 score of each pair's second word, from how often other documents have the pair."""
    alone = BACKOFF * np.maximum(counts[pair & 0xFFFF], 1) / max(counts.sum(), 1)
    after = others / np.maximum(counts[pair >> 16], 1)
    return np.log10(np.where(others > 0, after, alone))


def score_documents(docs: DataFrame, frequent: int = VOCABULARY) -> DataFrame:
    """Score each different row (doc_id, text): key, n_words, score.

    Texts without words are left out.  Rows that repeat are one row here; each counts towards
    the model.  frequent, up to 65,535, is how many words have their counts in every task; the
    scores don't depend on it.
    """
    vocabulary = Vocabulary.of(docs, frequent)
    head, rare = head_counts(docs, vocabulary)
    vocabulary.counts[0] = rare
    counts = vocabulary.counts
    partitions = max(1, -(-int(counts[1:].sum()) // PARTITION_WORDS))
    rare_partitions = max(1, -(-2 * rare // PARTITION_WORDS))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, head))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, head = shared.value
        task = TaskContext.get().partitionId()
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for texts in W.slices(batch.column("text")):
                words = W.split(texts, W.PLAIN, W.LOWER)
                number = vocabulary.number(words.hashes)
                rows, pair = _pairs(words, number)
                # Each text's different pairs, with how often it has them.
                own, n = np.unique((rows << 32) | pair, return_counts=True)
                rows, pair = own >> 32, own & 0xFFFFFFFF
                common = _is_head(pair)
                known = head[(pair[common] >> 16) * HEAD + (pair[common] & 0xFFFF)] - n[common]
                score = np.zeros(len(texts))
                np.add.at(score, rows[common], n[common] * log_scores(pair[common], known, vocabulary.counts))
                some = np.flatnonzero(words.counts)
                opening = number[words.first[some]]
                some, opening = some[opening > 0], opening[opening > 0]
                score[some] += np.log10(vocabulary.counts[opening] / vocabulary.counts.sum())
                here = keys[texts.first_row : texts.first_row + len(texts)]
                of_slice = int(W.mix(here.view(np.uint64) + np.uint64(task)).sum() >> np.uint64(1))
                base = here.tobytes(), score.tobytes(), words.counts.astype(np.int64).tobytes()
                part = (W.mix(pair[~common]) % np.uint64(partitions)).astype(np.int64)
                pair = pair[~common].astype(np.uint32)
                yield _packed(of_slice, part, rows[~common], pair, n[~common], base)
                rows, word, other = _rare_pairs(words, number)
                if len(rows):
                    # Once per text, in the order of texts.
                    same = W.mix(W.mix(W.mix(word) + other) + rows.astype(np.uint64))
                    _, first, n = np.unique(same, return_index=True, return_counts=True)
                    order = np.argsort(first)
                    first, n = first[order], n[order]
                    part = partitions + (W.mix(word[first]) % np.uint64(rare_partitions)).astype(np.int64)
                    pair = np.column_stack([word[first], other[first]])
                    yield _packed(of_slice, part, rows[first], pair, n)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        """Score the pairs of one partition and sum them up for each text."""
        counts = shared.value[0].counts
        pair, n = b"".join(rows["pairs"]), np.frombuffer(b"".join(rows["n"]), np.uint32).astype(np.int64)
        if not len(n):
            score = np.zeros(0)
        elif rows["partition"].iloc[0] >= partitions:
            score = _rare_scores(*np.frombuffer(pair, np.uint64).reshape(-1, 2).T, n, counts)
        else:
            pair = np.frombuffer(pair, np.uint32).astype(np.int64)
            _, which = np.unique(pair, return_inverse=True)
            score = n * log_scores(pair, np.bincount(which, n)[which] - n, counts)
        sums, at = [], 0
        for sizes in rows["sizes"]:
            ends = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64)
            total = np.concatenate([[0.0], np.cumsum(score[at : at + (ends[-1] if len(ends) else 0)])])
            sums.append(np.diff(total[np.concatenate([[0], ends])]).astype(np.float32).tobytes())
            at += int(ends[-1]) if len(ends) else 0
        return rows[["slice", "texts", "keys", "base", "words"]].assign(sums=sums)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        """Add up the partitions' sums for the texts of one slice."""
        first = rows[rows["keys"].str.len() > 0].iloc[0]
        keys, words = np.frombuffer(first["keys"], np.int64), np.frombuffer(first["words"], np.int64)
        at = np.frombuffer(b"".join(rows["texts"]), np.uint32)
        sums = np.frombuffer(b"".join(rows["sums"]), np.float32)
        score = np.frombuffer(first["base"], np.float64) + np.bincount(at, sums, len(keys))
        some = words > 0
        return pd.DataFrame({"key": keys[some], "n_words": words[some], "score": (score / np.maximum(words, 1))[some]})

    texts = "slice long, texts binary, keys binary, base binary, words binary"
    dealt = docs.select(text_key("text", "doc_id").alias("key"), "text").mapInArrow(
        deal, f"partition int, {texts}, sizes binary, pairs binary, n binary"
    )
    sums = dealt.groupBy("partition").applyInPandas(join, f"{texts}, sums binary")
    scores = sums.groupBy("slice").applyInPandas(add, "key long, n_words long, score double")
    return scores.groupBy("key").agg(F.max("n_words").alias("n_words"), F.max("score").alias("score"))


def _packed(
    of_slice: int, part: np.ndarray, rows: np.ndarray, pair: np.ndarray, n: np.ndarray, base: tuple | None = None
) -> pa.RecordBatch:
    """Pack a slice's pairs by the partition they go to.

    A row holds the texts with pairs there, how many each has, the pairs and their counts.  If
    base is given, one of the rows also has it: what is known of all texts of the slice.
    """
    order = np.argsort(part, kind="stable")
    part, rows, pair, n = part[order], rows[order], pair[order], n[order].astype(np.uint32)
    filled, start = np.unique(part, return_index=True)
    if base and not len(filled):
        filled, start = np.zeros(1, np.int64), np.zeros(1, np.int64)
    out, home = [], of_slice % len(filled)
    for i, (p, low, high) in enumerate(zip(filled, start, [*start[1:], len(part)], strict=True)):
        text, first = np.unique(rows[low:high], return_index=True)
        sizes = np.diff(np.append(first, high - low)).astype(np.uint32)
        known = base if base and i == home else (b"", b"", b"")
        out.append((p, of_slice, text.astype(np.uint32).tobytes(), *known, sizes.tobytes(),
                    pair[low:high].tobytes(), n[low:high].tobytes()))
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 7]
    names = ["partition", "slice", "texts", "keys", "base", "words", "sizes", "pairs", "n"]
    return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder by the language model of them all."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", text_key("text", "doc_id").alias("key"))
    return rows.join(score_documents(docs), "key", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), "score"
    )
