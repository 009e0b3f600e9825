"""Payload decoding and validation on hand-made payloads, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.functions.payloads import (
    PERSON_REQUIRED,
    TOKEN_REQUIRED,
    decode_person,
    decode_token,
    payload_problem,
)
from keelson.plans import roster

# Made-up payloads for the test: valid, mistyped, truncated and non-UTF-8 ones.
PERSON_CASES = [
    (b'{"name":"a","token":1}', "a", 1, None),
    (b'{"token": 1, "name": "a", "src": "app-1", "v": 2}', "a", 1, None),
    (b'{"token":2}', None, 2, "missing_field"),
    (b'{"name":"a"}', "a", None, "missing_field"),
    (b'{"name":"a","token":"7"}', "a", None, "bad_type"),
    (b'{"name":"a","token":1.5}', "a", None, "bad_type"),
    (b'{"name":"a","token":7.0}', "a", None, "bad_type"),
    (b'{"name":"a","token":1e2}', "a", None, "bad_type"),
    (b'{"name":"a","token":3000000000}', "a", None, "bad_type"),
    (b'{"name":"a","token":-2147483648}', "a", -2147483648, None),
    (b'{"name":5,"token":1}', "5", 1, None),
    (b'{"name":true,"token":1}', "true", 1, "bad_type"),
    (b'{"name":null,"token":1}', None, 1, "missing_field"),
    (b'{"name":"a","token":null}', "a", None, "missing_field"),
    (b'{"Name":"a","TOKEN":1}', None, None, "missing_field"),
    (b'[1, 2, 3]', None, None, "not_object"),
    (b'"just a string"', None, None, "not_object"),
    (b'null', None, None, "not_object"),
    (b'{"token": 1', None, None, "not_json"),
    (b"{'name':'q','token':4}", None, None, "not_json"),
    (b'not json at all', None, None, "not_json"),
    (b'\xff\xfe\x00bad', None, None, "not_json"),
    (b'{"name":"\xff","token":3}', None, None, "not_json"),
    (b'', None, None, "null_value"),
    (None, None, None, "null_value"),
    (b'{"name":" Quill.Marrowby ","token":2000000007}', " Quill.Marrowby ", 2000000007, None),
    (b'{"name":"a","token":1} xyz', None, None, "not_json"),
    (b'{"name":"a","token":1}] xyz', None, None, "not_json"),
    (b'{"name":"a","token":1}{"name":"b","token":2}', None, None, "not_json"),
    (b'{"name":"a","token":1},{"name":"b","token":2}', None, None, "not_json"),
    (b'{"name":"a","token":1,"odds":NaN}', None, None, "not_json"),
    (b'{"name":"a","name":"b","token":1}', "b", 1, None),
    (b'{"name":1.50,"token":1}', "1.50", 1, None),
    (b'{"token":1, "name" : 1e2 }', "1e2", 1, None),
    (b'{"name":007,"token":1}', None, None, "not_json"),
    (b'{"name":"say \\"name\\": 5, twice","token":1}', 'say "name": 5, twice', 1, None),
    (b'{"name":"\xd0\xbc\xd0\xb8\xd1\x80","token":0}', "мир", 0, None),
]


@pytest.fixture(scope="module")
def person_frame(spark):
    return spark.createDataFrame([(v,) for v, *_ in PERSON_CASES], "value binary")


def test_person_decoding(spark, person_frame):
    name, token = decode_person("value")
    got = person_frame.select(name.alias("n"), token.alias("t")).collect()
    assert [(r.n, r.t) for r in got] == [(n, t) for _, n, t, _ in PERSON_CASES]


def test_person_problems(spark, person_frame):
    got = person_frame.select(payload_problem("value", PERSON_REQUIRED).alias("r")).collect()
    assert [r.r for r in got] == [reason for *_, reason in PERSON_CASES]


def test_draw_decoding_and_problems(spark):
    cases = [(b'{"token":571}', 571, None), (b'{"token":null}', None, "missing_field"),
             (b'{"TOKEN":6}', None, "missing_field"), (b'{"token":150,"name":"house"}', 150, None),
             (b'{"token": "823", "draw": "d-4"}', None, "bad_type"), (b'{}', None, "missing_field"),
             (b'[1, 2, 3]', None, "not_object"), (None, None, "null_value")]
    df = spark.createDataFrame([(v,) for v, *_ in cases], "value binary")
    got = df.select(decode_token("value").alias("t"),
                    payload_problem("value", TOKEN_REQUIRED).alias("r")).collect()
    assert [(r.t, r.r) for r in got] == [(t, r) for _, t, r in cases]
