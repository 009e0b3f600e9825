"""Personal data: the fast patterns against plain expressions, and the trained field on sentences it has not seen."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from keelson.llm import personal_data
from keelson.llm.chain_model import best_tags

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found.group())
            if kind == "ip" and max(map(int, found.group().split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            spans.append((kind, *found.span()))
    return personal_data.in_order(spans)


@pytest.fixture(scope="module")
def model():
    return personal_data.train(personal_data.labelled_sentences())


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111")
    assert not personal_data.passes_luhn("4111111111111112")


@pytest.mark.parametrize("alphabet", ["a1@.-", "12. +-()", "0123456789 -", "a@.%é\n"])
def test_patterns_equal_plain_expressions(alphabet):
    draw = random.Random(alphabet)
    for _ in range(4000):
        text = "".join(draw.choices(alphabet, k=draw.randrange(1, 60)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 10**6 + "@", "1" * 10**6, "1." * 10**5, "+1 " * 10**5, "a@" * 10**5):
        personal_data.pattern_spans(text)


def test_field_finds_forms_that_the_patterns_miss(model):
    # Made-up numbers.
    texts = ["my mobile 07911 123456 is always on", "the ssn 078-05-1120 is on the form", "nothing here", None]
    exact, spans = zip(*personal_data.all_spans(model, texts), strict=True)
    assert exact == ([], [], [], [])
    assert spans == ([("phone", 10, 22)], [("national_id", 8, 19)], [], [])


def test_field_on_held_out_sentences(model):
    table = personal_data.labelled_sentences(copies=4, seed=1234)
    found = model.spans([text for text, _ in table])
    right = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, table, strict=True))
    assert right >= 0.95 * sum(len(s) for _, s in table)
    assert right >= 0.95 * sum(map(len, found))


def test_best_tags_equal_all_tag_sequences(model):
    import itertools

    import numpy as np

    chain, draw = model.chain, np.random.default_rng(3)
    features = draw.integers(0, len(chain.weights), (4, 6))
    scores = chain.scores(features)
    best = max(itertools.product(range(scores.shape[1]), repeat=4), key=lambda t: chain.starts[t[0]] + sum(
        scores[i, t[i]] for i in range(4)) + sum(chain.steps[t[i], t[i + 1]] for i in range(3)))
    assert tuple(best_tags(chain, features, np.array([4]))) == best
    together = best_tags(chain, np.concatenate([features, features[:1], features]), np.array([4, 1, 4]))
    assert tuple(together[:4]) == best == tuple(together[5:])


def test_rows_of_every_kind(spark, model):
    rows = [(1, None, 5), (2, "", 5), (3, "write to a.b1@mail.example.com, twice", 5), (3, "write to a.b1@mail.example.com, twice", 5),
            (None, "x " * 50_000 + "10.0.0.1", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {(r.doc_id, tuple(map(tuple, r.spans))) for r in personal_data.find_personal_data(docs, model).collect()}
    assert found == {(1, ()), (2, ()), (3, (("email", 9, 30),)), (None, (("ip", 100_000, 100_008),))}
    texts = [r.text for r in personal_data.redact(docs, model).orderBy("doc_id").collect()]
    assert texts[1:3] == [None, ""] and texts[3] == texts[4] == "write to [email], twice"
    assert personal_data.find_personal_data(docs.limit(0), model).count() == 0
    named = docs.select(docs.doc_id.cast("string").alias("doc_id"), "text")
    assert personal_data.find_personal_data(named, model).where("doc_id = '3'").count() == 2


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_documents(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = personal_data.document_personal_data(spark, folder).collect()
    assert len(found) >= len(texts)
    for row in found:
        exact = plain_spans(texts[row.doc_id] or "")
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in exact)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        counts = [row.n_email, row.n_ip, row.n_card, row.n_phone]
        assert counts == [sum(s[0] == kind for s in exact) for kind in personal_data.PATTERN_KINDS]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
