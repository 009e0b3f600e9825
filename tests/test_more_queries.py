"""Queries without an exact SQL statement: approximate counts, table profile, CSV widths."""

from __future__ import annotations

import csv
import io
import os

import duckdb

from keelson.plans import matching, roster
from keelson.plans.feed_sql import DECODED_CTES
from keelson.tables.versioned import VersionedTable
from keelson.session import run_folder
from tests.compare import duck


def test_approx_distinct_names_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "WITH " + DECODED_CTES + """
        SELECT epoch_us(to_timestamp(floor(epoch_us(event_ts_m) / 3600000000) * 3600)), COUNT(DISTINCT name)
        FROM people GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in matching.approx_distinct_names_hourly(spark, sf001)
           .selectExpr("unix_micros(hour)", "distinct_names").collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


def test_table_detail_counts_current_files(spark, sf001):
    t = VersionedTable(spark, run_folder(spark, "t-detail"))
    t.create(roster.roster(spark, sf001).repartition(3))
    d = t.detail().first()
    files = t.commit().files
    assert d.format == "parquet" and d.location == t.root
    assert d.num_files == len(files) == 3
    assert d.size_in_bytes == sum(os.path.getsize(f["path"].replace("file:", "", 1)) for f in files)
    t.update("Class = 8", {"Class": "10"})
    assert t.detail().first().num_files == len(t.commit().files)


def test_hot_token_top_k_has_at_most_ten_per_day(spark, sf001):
    per_day = {}
    for r in matching.hot_token_top_k(spark, sf001).collect():
        per_day.setdefault(r.day, []).append((r.rank, r.draws, r.token))
    for day, ranks in per_day.items():
        ranks.sort()
        assert [r for r, _, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert all((a[1], -a[2]) >= (b[1], -b[2]) for a, b in zip(ranks, ranks[1:]))


def test_quarantine_and_valid_rows_partition_the_messages(spark, sf001):
    from keelson.plans import feed_checks
    from keelson.sources import feeds

    bad = feed_checks.malformed_payload_quarantine(spark, sf001)
    good = feed_checks.valid_person_messages(spark, sf001)
    total = feeds.people(spark, sf001).count()
    bad_people = bad.where("topic = 'lotto.people'").count()
    assert bad_people + good.count() == total
    assert good.where("name IS NULL OR token IS NULL").count() == 0
    assert feed_checks.valid_draw_messages(spark, sf001).where("token2 IS NULL").count() == 0
