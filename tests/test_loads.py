"""Landing loads and count corrections: against SQL and plain Python, and run a second time."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter, defaultdict

import pytest

from keelson.plans import corrections, landing_load, matching_sql
from keelson.session import run_folder
from keelson.tables.versioned import VersionedTable
from tests.compare import assert_same_bag, duck


def counts_by_hand(rows):
    """path -> [loaded, rejected, skipped]."""
    files = defaultdict(list)
    for path, line_no, line in rows:
        if re.fullmatch(r"other-data/[^/]*\.(csv|json)", path):
            files[path] += [line or ""] if line_no else []
    out = {}
    for path, texts in files.items():
        full = [t for t in texts if t.strip(" \t\r")]
        if path.endswith(".csv"):
            widths = [len(next(csv.reader([t[:-1] if t.endswith("\r") else t]))) for t in full]
            usual = min(Counter(widths).items(), key=lambda x: (-x[1], x[0]))[0] if widths else 0
            loaded = widths.count(usual)
        else:
            loaded = sum(is_object(t) for t in full)
        out[path] = (loaded, len(full) - loaded, len(texts) - len(full))
    return out


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_ties_and_files_of_a_later_run(spark):
    # Made-up files: as many narrow as wide lines, an empty file, blank lines, and one that arrives later.
    rows = [("other-data/a.csv", 1, "x,y"), ("other-data/a.csv", 2, 'p,"q,r",s'), ("other-data/a.csv", 3, " \t\r"),
            ("other-data/b.json", 0, None), ("other-data/sub/c.csv", 1, "x"), ("other-data/d.csv.tmp", 1, "x")]
    schema, target = "path string, line_no int, line string", run_folder(spark, "loads")
    assert landing_load.load_files(spark.createDataFrame(rows[4:], schema), target).count() == 0
    landing_load.load_files(spark.createDataFrame(rows, schema), target)
    later = spark.createDataFrame([*rows, ("other-data/e.json", 1, '\t{"Name": "n"}')], schema)
    kinds = {(r.path[11:], r.line_no): r.kind for r in landing_load.load_files(later, target).collect()}
    assert kinds == {("a.csv", 1): "csv", ("a.csv", 2): "rejected", ("a.csv", 3): "skipped", ("b.json", 0): "empty",
                     ("e.json", 1): "json"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections(spark, scale, sf001, odd):
    folder, base = sf001 if scale == "sf0.01" else odd, run_folder(spark, "corrections")
    found = corrections.match_count_corrections(spark, folder, base)
    assert_same_bag(found, duck(folder), matching_sql.MATCH_COUNT_CORRECTIONS_SQL)
    table = VersionedTable(spark, f"{base}/streamed")
    version = table.current_version
    assert version == (0 if found.isEmpty() else 1)
    assert corrections.correct(table, table.read(), f"{base}/again").isEmpty()
    assert table.current_version == version


def test_a_message_moves_once_to_meet_its_arrival(spark):
    sent = spark.range(4).selectExpr("'people' AS topic", "1 AS partition", "id % 2 AS offset", "'ann' AS name")
    arrivals = spark.range(2).selectExpr(
        "'people' AS topic", "1L AS partition", "id AS offset", "timestamp_seconds(120 * id) AS arrived_at")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        met = corrections.arrived(sent, arrivals)
        plan = met._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.offset, r.batch) for r in met.collect()) == [(0, 0), (1, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2
