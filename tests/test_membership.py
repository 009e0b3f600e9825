"""Classes at sending time and class histories against SQL, and the as-of join against a scan."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.operators.asof import asof_join
from keelson.plans import matching, matching_sql, membership, membership_sql
from keelson.session import run_folder
from keelson.sources import feeds
from tests.compare import assert_same_bag, duck


@pytest.mark.parametrize("query,sql", [
    (membership.person_class_at_send, membership_sql.PERSON_CLASS_AT_SEND_SQL),
    (membership.roster_class_history, membership_sql.ROSTER_CLASS_HISTORY_SQL),
    (matching.daily_winner_list, matching_sql.DAILY_WINNER_LIST_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, query, sql, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    assert assert_same_bag(query(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("block_us", [1_000_000, 7_000_000, 10 ** 12])
def test_asof_join_equals_a_scan(spark, block_us):
    draw, start = random.Random(3), dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    def when():
        return start + dt.timedelta(seconds=draw.randrange(-40, 40))
    left = [(i, draw.choice(["a", "b", None]), when()) for i in range(150)]
    right = [(i, draw.choice(["a", "b", None]), draw.choice([None, when(), when()]), draw.choice([None, 1, 2]))
             for i in range(60)]
    got = asof_join(
        spark.createDataFrame(left, "id int, k string, ts timestamp"),
        spark.createDataFrame(right, "rid int, key string, at timestamp, v int"),
        left_key="k", right_key="key", left_ts="ts", right_ts=F.col("at"), order=["rid"], take=["v"],
        block_us=block_us)
    first = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for row in got.collect():
        _, key, ts = left[row.id]
        before = [((at or first), rid, v) for rid, k, at, v in right if k == key and k and (at or first) <= ts]
        assert (row.found and (row.found.v,)) == ((max(before)[2],) if before else None)
    assert got.count() == len(left)


def test_history_extends_and_repeats_nothing(spark, odd):
    root = run_folder(spark, "history-test")
    middle = dt.datetime(2024, 5, 8, tzinfo=dt.timezone.utc)
    rows = membership.roster_class_history(spark, odd, root, split_at=middle)
    assert_same_bag(rows, duck(odd), membership_sql.ROSTER_CLASS_HISTORY_SQL)
    history = membership.ClassHistory(spark, root)
    before, version = Counter(map(tuple, rows.collect())), history.periods.current_version
    changes = feeds.read_table(spark, odd, "roster_changes")
    assert not history.apply(changes)
    assert history.periods.current_version == version
    # Made-up late change of a known name, older than all others.
    name = changes.where("Name IS NOT NULL").first().Name
    late = spark.createDataFrame([(-5, name, 11, dt.datetime(2020, 1, 1))],
                                 "change_id long, Name string, Class long, changed_at timestamp")
    assert history.apply(late)
    after = Counter(map(tuple, history.periods.read().select(*membership.HISTORY_COLUMNS).collect()))
    assert after != before and {r[0] for r in (after - before)} == {name}
