"""Finding license texts in documents by votes on diagonals.

A template is a phrase that names or states a license.  Wherever a document has a word 3-gram of
a template, that place votes for where the template would begin.  Votes of one occurrence fall on
one beginning, or on neighbouring ones if words were added or left out.  An occurrence counts if
its votes cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as Over
from pyspark.sql import functions as F

from keelson.llm import words as W
from keelson.llm.frames import read, settled, text_key

GRAM = 3

#: Phrases that must stand word for word, and the label of each.
EXACT = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Names and texts of licenses.  Names of up to three words must stand word for word; in texts
#: small changes are tolerated.  As with "cc by", a name may be part of a narrower license's name.
STATEMENTS = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "apache license": "apache",
    "apache 2 0 license": "apache",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "the public domain": "public-domain",
    "this program is free software you can redistribute it and or modify it under the terms of the"
    " gnu general public license": "gpl",
}

#: Share of a statement's 3-grams that an occurrence must have, and how far votes may drift.
COVER = 0.75
DRIFT = 3


def templates(spark: SparkSession, exact: dict[str, str], statements: dict[str, str]) -> DataFrame:
    """Every 3-gram of every template: gram, template, at, grams, exact, label.

    A phrase of two words is a single 2-gram.
    """
    rows = []
    for template, (phrase, label) in enumerate([*exact.items(), *statements.items()]):
        hashes = W.hashes_of(phrase, W.PLAIN, W.LOWER)
        grams = W.grams(hashes, min(GRAM, len(hashes))).view(np.int64).tolist()
        rows += [(g, template, at, len(grams), phrase in exact, label) for at, g in enumerate(grams)]
    return spark.createDataFrame(
        rows, "gram long, template int, at int, grams int, exact boolean, label string"
    )


def gram_hits(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per document its number of words and where it has a wanted 2-gram or 3-gram.

    Returns doc_id, key, n_words, hits (array of word position and gram).
    """
    wanted = np.sort(wanted.view(np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows, at, found = [], [], [], []
            for texts in W.slices(batch.column("text")):
                words = W.split(texts, W.PLAIN, W.LOWER)
                for n in (2, GRAM):
                    start, grams = W.text_grams(words, n)
                    place = np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)
                    start = start[hit := wanted[place] == grams]
                    row = words.rows[start]
                    rows.append(row + texts.first_row)
                    at.append(start - words.first[row])
                    found.append(grams[hit])
                counts.append(words.counts)
            n, rows = batch.num_rows, np.concatenate([*rows, np.zeros(0, np.int64)])
            order = np.argsort(rows, kind="stable")
            hits = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate([*at, np.zeros(0, np.int64)])[order]),
                    pa.array(np.concatenate([*found, np.zeros(0, np.uint64)])[order].view(np.int64)),
                ],
                ["word", "gram"],
            )
            bounds = np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column("doc_id"), batch.column("key"),
                    pa.array(np.concatenate([*counts, np.zeros(0, np.int64)])),
                    pa.ListArray.from_arrays(pa.array(bounds), hits),
                ],
                ["doc_id", "key", "n_words", "hits"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key("text").alias("key"), "text").mapInArrow(
        scan, f"doc_id {kind}, key long, n_words long, hits array<struct<word: long, gram: long>>"
    )


def scan_licenses(
    docs: DataFrame, exact: dict[str, str] = EXACT, statements: dict[str, str] = STATEMENTS
) -> tuple[DataFrame, DataFrame]:
    """Documents with their words, and the license spans of each different text.

    The first frame has doc_id, key, n_words; the second key, label, exact, first_word, n_words
    and cover, one row per occurrence.
    """
    known = templates(docs.sparkSession, exact, statements)
    grams = np.array([r[0] for r in known.select("gram").distinct().collect()], dtype=np.int64)
    rows = settled(gram_hits(docs, grams))
    hits = rows.where(F.size("hits") > 0).dropDuplicates(["key"]).select("key", F.explode("hits").alias("hit"))
    votes = (
        hits.join(F.broadcast(known), F.col("hit.gram") == F.col("gram"))
        .withColumn("begin", F.col("hit.word") - F.col("at"))
        .groupBy("key", "template", "grams", "exact", "label", "begin")
        .agg(F.collect_set("at").alias("ats"))
    )
    # Votes for beginnings close to each other are one occurrence with words added or left out.
    along = Over.partitionBy("key", "template").orderBy("begin")
    whole = F.col("exact") | (F.col("grams") == 1)
    apart = whole | (F.col("begin") - F.coalesce(F.lag("begin").over(along), F.lit(-99)) > DRIFT)
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("key", "template", "grams", "exact", "label", "span")
        .agg(F.min("begin").alias("first_word"), F.flatten(F.collect_list("ats")).alias("ats"))
        .withColumn("cover", F.size(F.array_distinct("ats")) / F.col("grams"))
        .where(F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(COVER))
    )
    spans = spans.select(
        "key", "label", "exact", F.greatest("first_word", F.lit(0)).alias("first_word"), "cover"
    )
    return rows.drop("hits"), spans


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the licenses that its text names."""
    rows, spans = scan_licenses(read(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    base = F.when(F.col("exact"), F.col("first_word"))
    found = settled(
        spans.groupBy("key").agg(
            F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
            joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
            joined(F.collect_set("label")).alias("labels"), F.max("cover").alias("score"),
        )
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return rows.join(found, "key", "left").fillna(none).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
