"""The time-banded join and match counts against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from keelson.plans.matching import match_counts

UTC = dt.timezone.utc
MIN = 60_000_000


def _ts(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


# Boundary cases: both band edges are inclusive, one second beyond is out, the window end is
# exclusive, NULL tokens never match.
PEOPLE = [("ann", 1, _ts(12, 0)), ("ann", 1, _ts(12, 1, 59)), ("ann", 1, _ts(12, 2)),
          ("bob", 2, _ts(12, 0, 30)), ("cy", 3, _ts(12, 1)), ("dee", None, _ts(12, 1))]
DRAWS = [(1, _ts(11, 55)), (1, _ts(12, 5)), (1, _ts(12, 5, 1)), (3, _ts(12, 1)),
         (None, _ts(12, 1)), (9, _ts(12, 0))]


def _frames(spark, people, draws):
    p = spark.createDataFrame(people, "name string, token int, event_ts_m timestamp")
    d = spark.createDataFrame(draws, "token2 int, event_ts timestamp")
    return p, d


def _brute_matches(people, draws, band_us):
    out = []
    for name, tok, t in people:
        n = 0
        for tok2, t2 in draws:
            if tok is not None and tok == tok2 and abs((t2 - t) / dt.timedelta(microseconds=1)) <= band_us:
                n += 1
        out.append((name, tok, t, n))
    return out


def test_boundary_counts(spark):
    p, d = _frames(spark, PEOPLE, DRAWS)
    rows = match_counts(p, d, keep_window=True).collect()
    got = {(r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start, r.name, r.token): (r["count"], r.matches) for r in rows}

    def key(h, m, n, t):
        return (dt.datetime(2024, 1, 1, h, m), n, t)

    assert got[key(12, 0, "ann", 1)] == (4, 4)
    assert got[key(12, 2, "ann", 1)] == (2, 2)
    assert got[key(12, 0, "bob", 2)] == (1, 0)
    assert got[key(12, 0, "cy", 3)] == (1, 1)
    assert got[key(12, 0, "dee", None)] == (1, 0)


def _random_rows(seed, n_people=300, n_draws=300, hot=True):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    tokens = [None, 1, 2, 3, 4, 5] + ([7] * 20 if hot else [])
    people = [(f"p{i}", rnd.choice(tokens), base + dt.timedelta(microseconds=rnd.randrange(0, 90 * MIN)))
              for i in range(n_people)]
    draws = [(rnd.choice(tokens), base + dt.timedelta(microseconds=rnd.randrange(0, 90 * MIN)))
             for _ in range(n_draws)]
    # Exact band edges and repeated rows.
    people.append(("edge", 1, base + dt.timedelta(minutes=30)))
    draws += [(1, base + dt.timedelta(minutes=25)), (1, base + dt.timedelta(minutes=35))] * 2
    return people, draws
