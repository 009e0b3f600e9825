"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import re
import uuid
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm import (
    decontamination, language_model, licenses, mixing, quality_model, quality_rules, sharding,
    similarity_join, toxicity, web_archives,
)
from keelson.llm import words as W
from keelson.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"item{i}" for i in range(40))


def texts() -> list[str | None]:
    """Random prose with exact and near copies, symbols, repeats, an empty and a null text."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    prose = [" ".join(rnd.choices(words, k=rnd.randint(3, 90))) for _ in range(40)]
    near = [f"{p} end{i}" for p in prose[:8] for i in range(3)]
    odd = [None, "", " \n", "one", "é é\né é\né é", "a# b$ |", "x " * 5_000, prose[0], prose[0]]
    return prose + near + odd + [f"Intro. {ITEM.title()}, after", "Licensed under CC BY-NC 4.0. All rights reserved."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts())]
    rows += [rows[0], (None, "no id here", None, None, None)]  # a repeated row and a null id
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(i, i % 2, i % 2) for i in range(40)] + [(None, 1, 1), (3, None, None)],
        "doc_id long, quality int, toxic int",
    )


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_rule_counts_equal_brute_force():
    got = quality_rules.rule_counts(pa.array(texts()))
    for text, row in zip(texts(), got.itertuples(), strict=True):
        words, seen, repeats = spaced(text), set(), 0
        for line in (text or "").split("\n"):
            repeats += bool(spaced(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        found = Counter(windows)
        cover = {j for i, w in enumerate(windows) if found[w] > 1 for j in range(i, i + 8)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(cover)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_forest_rejects_what_good_rows_never_have():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(0, 0.1, (500, 2)), rng.normal(4, 0.5, (50, 2))
    x = np.concatenate([good, bad])
    forest = quality_rules.grow_forest(good, np.array([x.min(axis=0), x.max(axis=0)]))
    threshold = quality_rules.calibrate(forest.score(x), np.arange(550) < 500, 0.01)
    assert (forest.score(bad) > threshold).mean() > 0.95
    assert (forest.score(good) > threshold).mean() <= 0.01


def test_range_of_good_rows_ignores_a_few_odd_ones():
    good = np.random.default_rng(2).uniform(0, 1, (10_000, quality_rules.N_RATIOS))
    plain = quality_rules.usual_range(good, 0.001)
    odd = np.concatenate([good, np.full((5, quality_rules.N_RATIOS), 99.0)])
    assert np.abs(quality_rules.usual_range(odd, 0.001) - plain).max() < 0.01
    assert quality_rules.usual_range(good[:0], 0.001).shape == plain.shape


def test_one_odd_document_changes_no_other_verdict(spark):
    # Made-up prose; every fourth labelled document is full of symbols and labelled bad.
    rnd = random.Random(9)
    rows = []
    for i in range(400):
        prose = [f"w{rnd.randrange(500)}" for _ in range(rnd.randint(30, 60))]
        rows.append((i, " ".join(x + "#" * 9 if i % 4 == 0 and rnd.random() < 0.5 else x for x in prose)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(200).selectExpr("id AS doc_id", "IF(id % 4 = 0, 0, 1) AS quality")
    odd = docs.union(spark.createDataFrame([(-1, " ".join([f"{'#' * 3000}{i}" for i in range(25)]))], docs.schema))
    verdicts = [{r.doc_id: r.kept for r in quality_rules.judge_documents(d, quality_rules.fit(d, labels)).collect()}
                for d in (docs, odd)]
    assert verdicts[1].pop(-1) is False
    assert verdicts[0] == verdicts[1]
    assert sum(verdicts[0][i] for i in range(0, 400, 4)) <= 5
    assert sum(verdicts[0][i] for i in range(400) if i % 4) >= 295


def test_similar_texts_equal_brute_force(docs):
    sets, copies = {}, Counter(r.text for r in docs.select("text").collect())
    for text in copies:
        words = spaced(text)
        sets[text] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {t: copies[t] - 1 if sets[t] else 0 for t in copies}
    for a, b in combinations(copies, 2):
        both = len(sets[a] & sets[b])
        if both and both >= 0.8 * len(sets[a] | sets[b]):
            links[a] += copies[b]
            links[b] += copies[a]
    found = similarity_join.similar_texts(docs)
    got = docs.withColumn("key", similarity_join.text_key()).select("key", "text").distinct().join(found, "key")
    assert {r.text: r.links for r in got.collect()} == links


def test_near_copies_leave_one_and_clashing_columns_stay(docs):
    more = docs.withColumns({"near_key": F.lit(1), "key": F.lit(2)})
    left = similarity_join.drop_near_copies(more)
    assert left.columns == more.columns
    kept = [r.text for r in left.collect()]
    assert kept.count(texts()[0]) == 1 and None in kept and "" in kept


def test_mix_comes_near_targets_and_agrees_with_itself(docs):
    plan = mixing.mix_sources(docs, mixing.cycled_weights(docs)).toPandas()
    again = mixing.mix_sources(docs.repartition(5), mixing.cycled_weights(docs)).toPandas()
    assert plan.set_index("key").copies.to_dict() == again.set_index("key").copies.to_dict()
    assert plan.copies.between(0, 2).all()
    sources = plan.assign(taken=plan["size"] * plan.copies * plan["rows"]).groupby("source", dropna=False)
    total = sum(len(spaced(r.text)) for r in docs.collect())
    assert sources.target.first().sum() == pytest.approx(1.5 * total)
    # One document is nearly all of its source: taken once with all others twice is as near as it gets.
    off = (sources.taken.sum() - sources.target.first()).abs()
    largest = plan.loc[plan["size"].idxmax()]
    assert off[:-1].max() <= 60 and off.iloc[-1] <= largest["size"] / 2 and largest.source is None
    assert mixing.mixed(docs, mixing.cycled_weights(docs)).count() == (plan.copies * plan["rows"]).sum()


def targets_by_hand(sizes, weights, share=1.5, most=2.0):
    """Targets by weight; what a source can't take goes to the others, until none is above its most."""
    full, wanted = {}, share * sum(sizes.values())
    while True:
        open_ = {s: weights[s] for s in sizes if s not in full}
        left = wanted - sum(full.values())
        targets = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: most * sizes[s] for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return full | targets
        full |= over


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_every_source_comes_near_its_target(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    plan = mixing.document_mix(spark, folder).toPandas()
    texts_ = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    assert Counter(plan.doc_id) == Counter(r.doc_id for r in texts_)
    sizes = Counter()
    for r in texts_:
        sizes[r.source] += len(spaced(r.text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = targets_by_hand(dict(sizes), {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for source, rows in plan.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert rows.target.iloc[0] == pytest.approx(targets[source]) and (rows.source_size == sizes[source]).all()
        assert abs(rows.taken.sum() - targets[source]) <= 60
    assert (plan.taken <= 2 * plan["size"]).all()


def test_pairwise_rounding_keeps_words():
    rng = np.random.default_rng(2)
    size, chance = rng.integers(1, 100, 2_000).astype(float), rng.random(2_000)
    out = mixing.round_pairwise(chance, size, rng)
    assert ((out > 0) & (out < 1)).sum() <= 1
    assert (out * size).sum() == pytest.approx((chance * size).sum())


def test_shards_are_even_and_whole(docs):
    short = docs.where("length(text) < 1000 or text is null").withColumn("shard_key", F.lit(0))
    rows = sharding.assign_shards(short, 4, sharding.byte_size(), "shard", "place").toPandas()
    assert sorted(rows.place) == list(range(short.count()))
    sizes = rows.text.fillna("").map(lambda t: len(t.encode()) + 1).groupby(rows["shard"]).sum()
    assert sizes.max() - sizes.min() <= 2 * 600 and len(sizes) == 4


def test_leaks_are_found_with_other_case_marks_and_one_word_changed(spark, docs):
    long = [f"q{i}" for i in range(60)]
    items = spark.createDataFrame([(1, ITEM), (2, " ".join(long)), (3, None), (4, "w1 w2")], "item_id long, text string")
    changed = spark.createDataFrame([(900, " ".join(["pre", *long[:20], "other", *long[21:], "post"]))], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(changed)
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(every, items).collect()}
    leak = next(i for i, t in enumerate(texts()) if t and t.startswith("Intro"))
    assert got == {(leak, 1), (900, 2)}
    assert decontamination.drop_leaks(every, items).count() == every.count() - 2


@pytest.mark.parametrize("words", [9, 26, 32, 40, 48, 59, 94])
def test_leaks_are_found_wherever_words_were_changed(words):
    item = [f"q{i}" for i in range(words)]
    benchmark = decontamination.Benchmark.of(pd.DataFrame({"item_id": [1], "text": [" ".join(item)]}))
    changed = [item[1:], item[:-1]]
    if words > 9:
        changed += [["other", *item[1:-1], "other"], item[1:-1]]
    if words > 50:
        changed += [[*item[:i], "other", *item[i + 1 :]] for i in range(words)]
    found = benchmark.search(pa.array([" ".join(c) for c in changed]), 0.8)
    assert found["row"].tolist() == list(range(len(changed)))


@pytest.mark.parametrize("frequent", [0, 1, 12, 65_535])
def test_language_model_equals_brute_force(docs, frequent):
    words = [(r.doc_id, r.text, plain(r.text)) for r in docs.collect()]
    one = Counter(w for *_, t in words for w in t)
    two = Counter(p for *_, t in words for p in zip(t, t[1:], strict=False))
    total = sum(one.values())
    got = docs.withColumn("key", language_model.text_key("text", "doc_id")).join(language_model.score_documents(docs, frequent), "key")
    got = {r.doc_id: r.score for r in got.collect()}
    for doc_id, _, text in words:
        own, score = Counter(zip(text, text[1:], strict=False)), math.log10(one[text[0]] / total) if text else 0
        for v, w in zip(text, text[1:], strict=False):
            others = two[v, w] - own[v, w]
            score += math.log10(others / one[v] if others else 0.4 * one[w] / total)
        assert not text or got[doc_id] == pytest.approx(score / len(text), abs=1e-4)


def test_licenses_are_found_at_their_words(docs):
    rows, spans = licenses.scan_licenses(docs)
    assert rows.count() == docs.count()
    got = {(r.label, r.exact, r.first_word) for r in spans.collect()}
    assert {("cc-by", True, 2), ("reserved", True, 7), ("cc-by-nc", False, 2)} <= got
    assert not any(label in ("gpl", "mit") for label, *_ in got)


def test_licenses_are_found_in_their_usual_wordings(spark):
    wordings = {
        "Licensed under the MIT license.": {"mit"}, "MIT License\n\nCopyright (c) 2020": {"mit"},
        "Released under the Apache License 2.0": {"apache"}, "Under the Apache 2.0 license": {"apache"},
        "See the BSD 3-Clause License": {"bsd"}, "This file is under the Mozilla Public License": {"mpl"},
        "Shared as CC BY-SA 4.0": {"cc-by", "cc-by-sa"}, "Released into the public domain": {"public-domain"},
        "Creative Commons Attribution 4.0 International": {"cc-by"}, "A license to drive in public": set(),
    }
    docs = spark.createDataFrame(list(enumerate(wordings)), "doc_id long, text string")
    rows, spans = licenses.scan_licenses(docs)
    got = {i: set() for i in range(len(wordings))}
    for row in rows.join(spans, "key").collect():
        got[row.doc_id].add(row.label)
    assert list(got.values()) == list(wordings.values())


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_round_trip(spark, version):
    pages = ["<p>a</p>", "<p>a</p>", "", "line\r\n\r\nWARC/1.1\r\n", "é" * 3_000, "<p>a</p>"]
    rows = [(f"http://x.org/{i} b", "1.2.3.4", "20010203040506", "text/html",
             f"HTTP/1.1 200 OK\r\nX-Capture: {i}\r\n\r\n", p.encode()) for i, p in enumerate(pages)]
    captures = spark.createDataFrame(rows, "uri string, ip string, date string, content_type string, http string, payload binary")
    arc, warc = run_folder(spark, f"arc{version}"), run_folder(spark, f"warc{uuid.uuid4().hex[:4]}")
    web_archives.write_arc(captures, arc, version)
    web_archives.convert_arc(spark, arc, warc, F.regexp_extract("http", r"X-Capture: (\d+)", 1).cast("int"))
    got = sorted(web_archives.read_warc(spark, warc).collect(), key=lambda r: r.http)
    assert [r.record_type for r in got] == ["response", "revisit", *["response"] * 3, "revisit"]
    for page, row in zip(pages, got, strict=True):
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        assert row.headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert row.headers["WARC-Date"] == "2001-02-03T04:05:06Z"
        assert row.payload in (None, page.encode())


def items_with_one_opening():
    """Made-up benchmark items that differ in their last 20 words only."""
    opening = [f"common{i}" for i in range(250)]
    return pd.DataFrame({
        "item_id": range(40), "text": [" ".join(opening + [f"own{i}x{k}" for k in range(20)]) for i in range(40)]})


def leaks_with_a_changed_end(items):
    """Each item with the one word changed that all windows with its own words have."""
    return [t.replace(f"own{i}x8", "changed") for i, t in enumerate(items["text"])]


def test_leaks_are_found_where_only_a_common_opening_is_whole():
    items = items_with_one_opening()
    found = decontamination.Benchmark.of(items).search(pa.array(leaks_with_a_changed_end(items)), 0.8)
    assert found[["row", "item"]].to_numpy().tolist() == [[i, i] for i in range(40)]


def test_the_corpus_pipeline_drops_leaks_with_a_changed_end(spark, tmp_path):
    items = items_with_one_opening()
    spark.createDataFrame(items).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([*enumerate(leaks_with_a_changed_end(items)), (40, "clean")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [40]


def test_leaks_equal_brute_force_however_many_passes(spark, monkeypatch):
    # Made-up items, half of them with one common opening; documents hold them with words changed.
    rnd = random.Random(12)
    opening = [f"o{i}" for i in range(30)]
    items = [[*(opening if i % 2 else []), *(f"i{rnd.randrange(3000)}" for _ in range(rnd.randint(5, 60)))]
             for i in range(120)]
    texts_ = [opening * 20]
    for item in items:
        words = [w if rnd.random() > rnd.choice([0, 0, 0.02, 0.05]) else "x" for w in item]
        texts_.append([f"t{rnd.randrange(99)}" for _ in range(9)] + words + ["t"] * 3)
    def grams(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    found_in = Counter(g for item in items for g in grams(item))
    def alike(item, window):
        own, other = grams(item), grams(window)
        weight = {g: math.log1p(len(items) / found_in[g]) for g in own}
        extra = len(other - own) * math.log1p(len(items))
        return sum(weight[g] for g in own & other) / (sum(weight.values()) + extra)
    want = {(d, i) for d, text in enumerate(texts_) for i, item in enumerate(items) if any(
        alike(item, text[at : at + len(item)]) >= 0.8 - 1e-9 for at in range(len(text) - 4))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts_)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    for size in (decontamination.CHARS_PER_PASS, 8_000):
        monkeypatch.setattr(decontamination, "CHARS_PER_PASS", size)
        got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()}
        assert got <= want and len(got) >= 0.97 * len(want) and len(want) > 60


def test_a_common_opening_is_no_candidate():
    opening = " ".join(f"o{i}" for i in range(30))
    items = pd.DataFrame({"item_id": range(3000), "text": [f"{opening} " + " ".join(
        f"i{i}x{j}" for j in range(20)) for i in range(3000)]})
    benchmark = decontamination.Benchmark.of(items)
    words = [W.split(x, W.PLAIN, W.LOWER) for x in W.slices(pa.array([f"{opening} other words. " * 20]))]
    assert sum(len(benchmark._places(w)) for w in words) < 100


@pytest.mark.parametrize("block", [64, 1024])
def test_block_index_equals_full_search(monkeypatch, block):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    rng = np.random.default_rng(5)
    x = rng.random((700, 12)) * (rng.random((700, 12)) < 0.2)
    rows, terms = np.nonzero(x)
    x[rows, terms] = toxicity.tf_idf(rows, terms, x[rows, terms], np.ones(12))
    index = toxicity.BlockMaxIndex.of(rows, terms, x[rows, terms], np.arange(700), np.zeros(700))
    for query in x[:40]:
        _, near = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        want = np.sort(x @ query)[::-1][:10]
        assert near == pytest.approx(want[want > 0])


def test_a_rare_word_that_only_toxic_examples_have_counts(spark):
    text = F.when(F.col("id") % 1_000 == 0, "plain rare").when(F.col("id") % 10 == 0, "plain bad").otherwise("plain")
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(docs, toxicity.gather_examples(docs, labels))
    assert scores.where("doc_id % 1000 = 0").agg(F.min("score")).first()[0] > 0.9
    assert scores.where("doc_id % 10 > 0").agg(F.max("score")).first()[0] < 0.1


def test_network_learns_and_single_labels_give_a_flat_score():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1_000, 4))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    net = quality_model.train(x[:800], y[:800])
    assert ((net.score(x[800:]) > 0.5) == y[800:]).mean() > 0.9
    assert len(np.unique(quality_model.train(x, np.ones(1_000)).score(x))) == 1


def test_every_operator_takes_an_empty_table(spark, docs, labels):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    frames = [
        similarity_join.similar_texts(none), mixing.mix_sources(none, mixing.cycled_weights(none)),
        sharding.assign_shards(none, 4, sharding.byte_size(), "shard", "place"),
        decontamination.find_leaks(none, items), language_model.score_documents(none),
        quality_rules.judge_documents(none, quality_rules.fit(none, labels)),
        quality_model.score_quality(none, labels), licenses.scan_licenses(none)[1],
        toxicity.score_toxicity(none, toxicity.gather_examples(none, labels)),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_models_score_every_row(docs, labels):
    for scores in (
        quality_model.score_quality(docs, labels),
        toxicity.score_toxicity(docs, toxicity.gather_examples(docs, labels)),
    ):
        rows = scores.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_arc_lines_with_spaces_in_the_url():
    # A made-up archive of each version, as an old crawler may have written it.
    about = {1: b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n",
             2: b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                b"Archive-length\n"}
    middle = {1: b"", 2: b" 200 - - 0 f.arc"}
    for version, block in about.items():
        opening = b"filedesc://f.arc 0.0.0.0 19970101000000 text/plain" + middle[version] + b" %d\n" % len(block)
        line = b"http://a.example/my page.html 1.2.3.4 19970102030405 text/html" + middle[version] + b" 5\n"
        source = io.BytesIO(opening + block + b"\n" + line + b"hello" + b"\n" + line.replace(b"my page", b"x") + b"again\n")
        found = list(web_archives._arc_records(source))
        assert [f["URL"] for f, _ in found] == ["http://a.example/my page.html", "http://a.example/x.html"]
        assert [(f["IP-address"], f["Content-type"], content) for f, content in found] == [
            ("1.2.3.4", "text/html", b"hello"), ("1.2.3.4", "text/html", b"again")]


def test_quality_scores_of_documents_with_text_ids(docs, labels):
    named = docs.select(F.concat(F.lit("d"), "doc_id").alias("doc_id"), "text")
    marks = labels.select(F.concat(F.lit("d"), "doc_id").alias("doc_id"), "quality")
    assert quality_model.score_quality(named, marks).where("doc_id = 'd1'").first().score <= 1
