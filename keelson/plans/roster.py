"""Roster table lifecycle: create, append, update, merge, read old versions, restore, history,
diff, detail, clustering, vacuum, catalog copies and views.

Every job builds its table under a fresh folder of the shared checkpoint root (or a root the
caller passes), so runs never meet each other's files or names.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.names import handle_key
from keelson.functions.strict_json import read_object
from keelson.plans import landing
from keelson.session import run_folder
from keelson.sources import feeds
from keelson.tables.catalog import append_named, ctas_external, restore_namespace
from keelson.tables.versioned import DEFAULT_RETENTION_HOURS, VersionedTable

ROSTER_COLUMNS = ["Name", "Class"]
UPDATE_FROM_CLASS = 8
UPDATE_TO_CLASS = 10


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table(spark, folder, "roster").select(*ROSTER_COLUMNS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The merge source: for each non-NULL Name its newest change (highest change_id), plus
    every change with a NULL Name (those never match, so each inserts its row).

    ``max_by`` is an ordinary aggregate with a map-side partial step.
    """
    named = changes.where(F.col("Name").isNotNull()).groupBy("Name").agg(
        F.max_by(F.struct("change_id", "Class"), "change_id").alias("c")
    ).select("Name", F.col("c.Class").alias("Class"))
    unnamed = changes.where(F.col("Name").isNull()).select("Name", "Class")
    return named.unionByName(unnamed)


def _table(spark: SparkSession, root: str | None, label: str) -> VersionedTable:
    return VersionedTable(spark, root or run_folder(spark, label))


def update_class(table: VersionedTable, use_sql_text: bool = False):
    """Set Class to 10 where it is 8, as SQL text or as Column expressions."""
    if use_sql_text:
        return table.update(f"Class = {UPDATE_FROM_CLASS}", {"Class": str(UPDATE_TO_CLASS)})
    return table.update(F.col("Class") == UPDATE_FROM_CLASS, {"Class": F.lit(UPDATE_TO_CLASS)})


def merge_changes(table: VersionedTable, changes: DataFrame):
    """Upsert the newest change per Name: matched rows take its Class, new Names insert."""
    return table.merge(latest_changes(changes), on=["Name"],
                       update={"Class": "Class"}, insert={"Name": "Name", "Class": "Class"})


def lifecycle(spark: SparkSession, folder: str, root: str | None = None,
              restore_to: int | None = None) -> VersionedTable:
    """Create (v0), update (v1) and merge the change set (v2); optionally restore a version."""
    table = _table(spark, root, "roster")
    table.create(roster(spark, folder))
    update_class(table)
    merge_changes(table, feeds.read_table(spark, folder, "roster_changes"))
    if restore_to is not None:
        table.restore(restore_to)
    return table


def roster_create_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = _table(spark, root, "roster-create")
    table.create(roster(spark, folder))
    return table.read(0)


def roster_append_named(spark: SparkSession, folder: str, name: str | None = None,
                        location: str | None = None) -> DataFrame:
    """Append the roster twice to a named table that the first append creates."""
    name = name or f"roster_named_{uuid.uuid4().hex[:10]}"
    location = location or run_folder(spark, "roster-named")
    rows = roster(spark, folder)
    append_named(rows, name, location)
    append_named(rows, name, location)
    return spark.table(name)


def roster_update_class(spark: SparkSession, folder: str, root: str | None = None,
                        use_sql_text: bool = False) -> DataFrame:
    table = _table(spark, root, "roster-update")
    table.create(roster(spark, folder))
    update_class(table, use_sql_text)
    return table.read(1)


def roster_merge_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = _table(spark, root, "roster-merge")
    table.create(roster(spark, folder))
    merge_changes(table, feeds.read_table(spark, folder, "roster_changes"))
    return table.read()


def roster_read_version(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = lifecycle(spark, folder, root)
    parts = [table.read(v).select(F.lit(v).cast("long").alias("version"), *ROSTER_COLUMNS)
             for v in (0, 1, 2)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def roster_restore_version(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = lifecycle(spark, folder, root, restore_to=0)
    return table.read()


def roster_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = lifecycle(spark, folder, root, restore_to=0)
    return table.history().select("version", "operation", "num_rows", "committed_at")


def version_diff(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Rows added to and removed from ``old`` to get ``new``, as bags (repeats count)."""
    signed = new.select(*columns, F.lit(1).alias("__d")).unionByName(
        old.select(*columns, F.lit(-1).alias("__d")))
    net = signed.groupBy(*columns).agg(F.sum("__d").alias("__n")).where(F.col("__n") != 0)
    return net.select(
        F.when(F.col("__n") > 0, "added").otherwise("removed").alias("change"),
        *columns, F.abs("__n").cast("long").alias("rows"))


def roster_version_diff(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = lifecycle(spark, folder, root)
    return version_diff(table.read(1), table.read(2), ROSTER_COLUMNS)


def roster_table_detail(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = _table(spark, root, "roster-detail")
    table.create(roster(spark, folder))
    return table.detail()


def roster_zorder_cluster(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    table = _table(spark, root, "roster-cluster")
    table.create(roster(spark, folder))
    table.optimize_zorder(["Class"])
    return table.read()


def roster_vacuum(spark: SparkSession, folder: str, root: str | None = None,
                  now: dt.datetime | None = None,
                  retention_hours: float = DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Vacuum the roster table after create, update and merge; returns the current rows.

    ``now`` is the clock the retention is measured against.  By default it is set past the
    retention, so the superseded versions expire and their files go.
    """
    table = lifecycle(spark, folder, root)
    clock = now or dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=retention_hours + 1)
    table.vacuum(retention_hours=retention_hours, now=clock)
    return table.read()


def roster_external_copy(spark: SparkSession, folder: str, root: str | None = None,
                         namespace: str | None = None, location: str | None = None) -> DataFrame:
    """Copy the updated roster into an external table of a new namespace, then merge the
    change set into the source; the copy keeps the updated rows."""
    table = _table(spark, root, "roster-source")
    table.create(roster(spark, folder))
    update_class(table)
    namespace = namespace or f"roster_copy_{uuid.uuid4().hex[:10]}"
    location = location or run_folder(spark, "roster-copy")
    source_view = f"roster_source_{uuid.uuid4().hex[:10]}"
    table.publish_view(source_view)
    ctas_external(spark, f"{namespace}.roster_copy", location, f"SELECT * FROM {source_view}",
                  namespace=namespace)
    merge_changes(table, feeds.read_table(spark, folder, "roster_changes"))
    with restore_namespace(spark, namespace):
        copy = spark.table("roster_copy")
    return copy


def roster_live_view(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A stored view over the named roster table, created before the merge, read after it."""
    table = _table(spark, root, "roster-live")
    table.create(roster(spark, folder))
    update_class(table)
    suffix = uuid.uuid4().hex[:10]
    name, view = f"roster_tbl_{suffix}", f"roster_live_{suffix}"
    table.publish_view(name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT Name, Class FROM {name}")
    merge_changes(VersionedTable.named(spark, name), feeds.read_table(spark, folder, "roster_changes"))
    return spark.table(view)


def roster_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return roster(spark, folder).groupBy("Class").agg(F.count(F.lit(1)).alias("rows"))


def latest_handle_changes(changes: DataFrame) -> DataFrame:
    """Of the changes whose Names are spellings of one handle, the newest; and every change without a Name."""
    newest = changes.where(F.col("Name").isNotNull()).groupBy(handle_key("Name")).agg(
        F.max_by(F.struct("Name", "Class"), "change_id").alias("c")).select("c.*")
    return newest.unionByName(changes.where(F.col("Name").isNull()).select(*ROSTER_COLUMNS))


def roster_named_upkeep(spark: SparkSession, folder: str, name: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Append, update, merge and vacuum the roster by its name; returns the table read by it.

    The merge matches all spellings of a handle and gives each matching row the newest Class.
    """
    name = name or f"roster_kept_{uuid.uuid4().hex[:10]}"
    VersionedTable.append_named(spark, name, roster(spark, folder), root or run_folder(spark, "roster-named"))
    VersionedTable.named(spark, name).update(f"Class = {UPDATE_FROM_CLASS}", {"Class": str(UPDATE_TO_CLASS)})
    VersionedTable.named(spark, name).merge_where(
        latest_handle_changes(feeds.read_table(spark, folder, "roster_changes")),
        handle_key("t.Name") == handle_key("s.Name"),
        update={"Class": "s.Class"}, insert={"Name": "s.Name", "Class": "s.Class"})
    VersionedTable.named(spark, name).vacuum()
    return spark.table(name)


def json_roster_records(landing_lines: DataFrame) -> DataFrame:
    """Newest (Name, Class) record per Name from the raw JSON-lines files.

    A record is a JSON object with a string Name and a Class that is an integer or a string of
    decimal digits.  The newest is the one of the latest file (modified_at, then path) and
    the highest line_no.
    """
    objs = landing_lines.where((F.col("line_no") > 0) & F.col("line").isNotNull())
    objs = objs.select(
        "path", "modified_at", "line_no",
        read_object(F.col("line"), "Name:variant,Class:variant").alias("typed"),
        read_object(F.col("line"), "Class:string").getField("Class").alias("class_text"))
    name_kind = F.schema_of_variant("typed.Name")
    class_kind = F.schema_of_variant("typed.Class")
    class_text = F.col("class_text")
    cls = F.when(
        class_kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$") & class_text.rlike(r"^-?[0-9]+$"),
        class_text.try_cast("long"),
    ).when((class_kind == "STRING") & class_text.rlike(r"^[0-9]+$"), class_text.try_cast("long"))
    recs = objs.select(
        "path", "modified_at", "line_no",
        F.when(name_kind == "STRING", F.variant_get("typed.Name", "$", "string")).alias("Name"),
        cls.alias("Class"),
    ).where(F.col("Name").isNotNull() & F.col("Class").isNotNull())
    order = F.struct("modified_at", "path", "line_no")
    return recs.groupBy("Name").agg(F.max_by(F.col("Class"), order).alias("Class"))


def json_records_roster_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the newest JSON record per Name into the roster table."""
    table = _table(spark, root, "roster-json-upsert")
    table.create(roster(spark, folder))
    raw = landing.matching_lines(landing.lines(spark, folder), landing.RAW_JSON_GLOB)
    table.merge(json_roster_records(raw), on=["Name"], update={"Class": "Class"},
                insert={"Name": "Name", "Class": "Class"})
    return table.read()


def converted_json_table(spark: SparkSession, folder: str, root: str | None = None) -> VersionedTable:
    table = _table(spark, root, "json-table")
    table.create(landing.json_glob_scan(spark, folder))
    return table


def json_to_table_convert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return converted_json_table(spark, folder, root).read(0)


def json_table_evolve_append(spark: SparkSession, folder: str, root: str | None = None,
                             commit_time: dt.datetime | None = None) -> DataFrame:
    """Append the converted table to itself with ``updated_ts``, widening the schema by opt-in."""
    table = converted_json_table(spark, folder, root)
    stamp = commit_time or dt.datetime.now(dt.timezone.utc)
    current = table.read().withColumn("updated_ts", F.lit(stamp).cast("timestamp"))
    table.append(current, merge_schema=True)
    return table.read()
