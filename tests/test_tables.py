"""Versioned roster tables and landed-file scans against expected-result SQL and hand checks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson import fs
from keelson.plans import roster, roster_sql
from keelson.session import run_folder
from keelson.tables.catalog import LocationNotEmptyError, ctas_external
from keelson.tables.versioned import (
    AmbiguousMergeError,
    NoSuchNameError,
    NoSuchVersionError,
    SchemaMismatchError,
    TableExistsError,
    VersionedTable,
)
from tests.compare import duck


def test_roster_history(spark, sf001):
    rows = roster.roster_history(spark, sf001).collect()
    assert [r.version for r in rows] == [3, 2, 1, 0]
    assert [r.operation for r in rows] == ["RESTORE", "MERGE", "UPDATE", "WRITE"]
    con = duck(sf001)
    n0 = con.execute("SELECT COUNT(*) FROM roster").fetchall()[0][0]
    n2 = con.execute("WITH " + roster_sql.ROSTER_VERSION_CTES + "SELECT COUNT(*) FROM v2").fetchall()[0][0]
    assert [r.num_rows for r in rows] == [n0, n2, n0, n0]


# A bag of rows as a roster may hold them: names that repeat, differ in case or spaces, or are NULL.
MEMBERS = [("quill", 8), ("quill", 3), ("Quill", 8), (" quill ", None), (None, 8), (None, 2), ("mara", 4), ("mara", 4)]


def _small(spark):
    return spark.createDataFrame(MEMBERS, "Name string, Class bigint")


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_lifecycle_by_hand(spark):
    t = VersionedTable(spark, run_folder(spark, "t-hand"))
    t.create(_small(spark))
    with pytest.raises(TableExistsError):
        t.create(_small(spark))
    t.update("Class = 8", {"Class": "10"})
    updated = Counter((name, 10 if number == 8 else number) for name, number in MEMBERS)
    assert _bag(t.read(1)) == updated
    assert _bag(t.read(0)) == Counter(MEMBERS)
    # A source row changes every row of its name; another case or a NULL name is a new member.
    src = spark.createDataFrame([("mara", 6), ("Mara", 1), (None, 5)], "Name string, Class bigint")
    t.merge(src, on=["Name"], update={"Class": "Class"}, insert={"Name": "Name", "Class": "Class"})
    updated[("mara", 6)] = updated.pop(("mara", 4))
    assert _bag(t.read()) == updated + Counter([("Mara", 1), (None, 5)])
    t.restore(0)
    assert _bag(t.read()) == Counter(MEMBERS)
    with pytest.raises(NoSuchVersionError):
        t.read(42)
    dup = spark.createDataFrame([("mara", 1), ("mara", 2)], "Name string, Class bigint")
    with pytest.raises(AmbiguousMergeError):
        t.merge(dup, on=["Name"], update={"Class": "Class"}, insert=None)
    with pytest.raises(SchemaMismatchError):
        t.append(t.read().withColumn("extra", F.lit(1)))
    t.append(t.read().withColumn("extra", F.lit(1)), merge_schema=True)
    assert t.read().where(F.col("extra").isNull()).count() == 8


def test_changes_by_name_show_in_the_views_over_it(spark):
    name = f"members_{uuid.uuid4().hex[:10]}"
    with pytest.raises(NoSuchNameError):
        VersionedTable.named(spark, name)
    made = VersionedTable(spark, f"{run_folder(spark, 't-named')}/it's 100% mine")
    made.create(_small(spark))
    made.publish_view(name)
    spark.sql(f"CREATE VIEW {name}_eights AS SELECT Name FROM {name} WHERE Class = 8")
    VersionedTable.named(spark, name).update("Name = 'mara'", {"Class": "8"})
    assert spark.table(f"{name}_eights").count() == 5
    src = spark.createDataFrame([("quill", 1), ("new", 8)], "Name string, Class bigint")
    table = VersionedTable.named(spark, f"default.{name}")
    table.merge(src, on=["Name"], update={"Class": "Class"}, insert={"Name": "Name", "Class": "Class"})
    assert spark.table(f"{name}_eights").count() == 5 and _bag(spark.table(name)) == _bag(made.read())
    # A change made by path shows too, with its new column.
    made.append(src.withColumn("extra", F.lit(1)), merge_schema=True)
    assert spark.table(name).columns == ["Name", "Class", "extra"]
    assert spark.table(name).where("extra IS NULL").count() == 9
    assert [r.version for r in table.history().collect()] == [3, 2, 1, 0]
    assert table.vacuum().count() == 0
    made.overwrite(made.read().limit(0))
    assert spark.table(name).count() == 0


def test_update_rewrites_only_touched_files(spark):
    t = VersionedTable(spark, run_folder(spark, "t-files"))
    t.create(_small(spark).where("Class <= 4").coalesce(1))
    t.append(_small(spark).where("Class > 4").coalesce(1))
    before = {f["path"] for f in t.commit().files}
    t.update(F.col("Class") == 8, {"Class": F.lit(10)})
    after = {f["path"] for f in t.commit().files}
    assert len(before & after) == 1


def test_vacuum_keeps_retained_versions(spark):
    t = VersionedTable(spark, run_folder(spark, "t-vacuum"))
    t.create(_small(spark))
    t.update("Class = 8", {"Class": "10"})
    now = dt.datetime.now(dt.timezone.utc)
    kept = t.vacuum(now=now)
    assert kept.count() == 0
    assert t.read(0).count() == 8
    removed = t.vacuum(now=now + dt.timedelta(days=8)).collect()
    assert len(removed) >= 1 and all(r.removed for r in removed)
    assert all(r.path.startswith(t.root) for r in removed)
    assert t.read().count() == 8


def test_vacuum_spares_files_of_other_writers(spark):
    t = VersionedTable(spark, run_folder(spark, "t-vacuum-others"))
    t.create(_small(spark))
    # Files of no version yet, as another writer leaves them until its commit.
    _small(spark).write.parquet(f"{t.root}/data/1-other")
    now = dt.datetime.now(dt.timezone.utc)
    assert t.vacuum(now=now).count() == 0
    expired = t.vacuum(now=now + dt.timedelta(days=8)).collect()
    assert expired and not any(r.removed for r in expired)
    assert spark.read.parquet(f"{t.root}/data/1-other").count() == 8


def test_zorder_files_cover_narrow_ranges(spark, sf001):
    t = VersionedTable(spark, run_folder(spark, "t-z"))
    t.create(roster.roster(spark, sf001).repartition(4))
    t.optimize_zorder(["Class"], target_file_bytes=4096)
    per_file = t.read().groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min("Class").alias("lo"), F.max("Class").alias("hi")).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        if a.hi is not None and b.lo is not None:
            assert a.hi <= b.lo
    assert t.history().first().operation == "OPTIMIZE"


def test_external_copy_refuses_non_empty_location(spark, sf001):
    loc = run_folder(spark, "t-ext")
    fs.write_text(spark, f"{loc}/occupied.txt", "x")
    with pytest.raises(LocationNotEmptyError):
        ctas_external(spark, "copy_refused", loc, "SELECT 1 AS x")


def _brute_csv(folder):
    import duckdb

    con = duckdb.connect()
    rows = con.execute(
        "SELECT path, line_no, line FROM read_parquet(?) WHERE regexp_matches(path, '^other-data/[^/]*\\.csv$') "
        "AND line_no > 0 AND line IS NOT NULL", [os.path.join(folder, "landing_files.parquet")]).fetchall()
    out = []
    for path, line_no, line in rows:
        line = line[:-1] if line.endswith("\r") else line
        fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=False), [""])
        raw = []
        # Keep empty unquoted fields apart from quoted empty strings.
        for i, value in enumerate(fields):
            raw.append(None if value == "" else value)
        out += [(path, line_no, i, v) for i, v in enumerate(raw)]
    return out


def test_external_copy_files_outlive_the_table(spark, sf001):
    loc = run_folder(spark, "t-ext-drop")
    ns = "copy_ns_drop"
    roster.roster_external_copy(spark, sf001, namespace=ns, location=loc).count()
    spark.sql(f"DROP TABLE {ns}.roster_copy")
    assert spark.read.parquet(loc).count() == roster.roster(spark, sf001).count()
    assert spark.catalog.currentDatabase() == "default"


def test_json_convert_refuses_an_existing_table(spark, sf001):
    root = run_folder(spark, "t-json-twice")
    roster.json_to_table_convert(spark, sf001, root=root)
    with pytest.raises(TableExistsError):
        roster.json_to_table_convert(spark, sf001, root=root)
    assert VersionedTable(spark, root).history().first().operation == "WRITE"


def test_clustering_by_strings_with_a_long_common_prefix(spark):
    rows = spark.range(4000).selectExpr(
        "concat('warehouse/region/', lpad(cast(id * 7919 % 4000 AS string), 5, '0')) AS path",
        "CAST(id * 104729 % 4000 AS int) AS size", "IF(id % 50 = 0, NULL, date_add(DATE'2024-01-01', CAST(id % 300 AS int))) AS day")
    table = VersionedTable(spark, run_folder(spark, "t-prefix"))
    table.create(rows)
    table.optimize_zorder(["path", "size"], target_file_bytes=table.detail().first().size_in_bytes // 16)
    spans = table._scan_with_file(table.commit()).groupBy("__file").agg(
        (F.max("size") - F.min("size")).alias("sizes"),
        (F.max(F.right("path", F.lit(5)).cast("int")) - F.min(F.right("path", F.lit(5)).cast("int"))).alias("paths"))
    wide = spans.agg(F.avg("sizes"), F.avg("paths"), F.count("*")).first()
    assert wide[2] >= 12 and wide[0] < 2400 and wide[1] < 2400  # of 4000 each, were the files in any order
    table.optimize_zorder(["day", "path"])
    assert _bag(table.read()) == _bag(rows)


def test_the_text_of_a_view_does_not_grow_with_the_files(spark):
    name, sizes = f"many_{uuid.uuid4().hex[:10]}", []
    for files in (2, 40):
        table = VersionedTable(spark, run_folder(spark, "t-many"))
        table.create(spark.range(4000).repartition(files))
        assert len(table.commit().files) == files
        sizes.append(len(table.glob()))
    assert sizes[0] == sizes[1]
    table.publish_view(name)
    table.update("id = 7", {"id": "-7"})
    table.append(spark.range(4000, 4010))
    assert spark.table(name).agg(F.sum("id"), F.count("*")).first() == (sum(range(4010)) - 14, 4010)
    table.optimize_zorder(["id"])
    assert len(table.glob()) == sizes[0] and spark.table(name).count() == 4010
