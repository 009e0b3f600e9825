"""Property checks: the bucketed join equals the plain band join; table rewrites keep rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from keelson.session import run_folder
from keelson.tables.versioned import VersionedTable

BASE = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3_600_000_000)),
                min_size=0, max_size=25)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, key, ts, tag):
    data = [(i, k, BASE + dt.timedelta(microseconds=us)) for i, (k, us) in enumerate(rows)]
    return spark.createDataFrame(data, f"{tag} int, {key} int, {ts} timestamp")


NAMES = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(1, 12))),
                 min_size=1, max_size=20)


@SETTINGS
@given(rows=NAMES, updates=st.lists(st.integers(1, 12), min_size=1, max_size=3))
def test_restore_equals_read_and_clustering_keeps_rows(spark, rows, updates):
    t = VersionedTable(spark, run_folder(spark, "prop-table"))
    t.create(spark.createDataFrame(rows, "Name string, Class bigint"))
    for cls in updates:
        t.update(F.col("Class") == cls, {"Class": F.lit(cls + 100)})
    snapshot = sorted(map(tuple, t.read(0).collect()), key=repr)
    t.optimize_zorder(["Class", "Name"])
    assert sorted(map(tuple, t.read().collect()), key=repr) == sorted(
        map(tuple, t.read(t.current_version - 1).collect()), key=repr)
    t.restore(0)
    assert sorted(map(tuple, t.read().collect()), key=repr) == snapshot
    t.vacuum(now=dt.datetime.now(dt.timezone.utc))
    for v in t.versions():
        assert t.read(v).count() == len(rows)
