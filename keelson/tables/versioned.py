"""Versioned Parquet tables: create, append, update, merge, time travel, restore, history,
detail, clustering and vacuum, as ordinary Spark jobs.

Layout under a table root::

    <root>/data/<n>-<id>/part-*.parquet    data files, never modified after they are written
    <root>/_log/<n:020d>.json             one commit per version
    <root>/_names/<namespace>.<name>      an empty file per name

A commit names every data file of its snapshot with its size, the row count, the schema, the
operation and its parameters.  Changes are copy-on-write at file granularity: a job finds the
files that hold affected rows with one distributed query, rewrites only those into a new
folder, and publishes a commit listing the untouched files plus the new ones.  The commit is
written to a temporary name and renamed into place, so readers never see half a version and a
second writer of the same version fails instead of overwriting.  Only the commit metadata
passes through the driver; rows never do.

A table may also have names: catalog views that each commit points at its files.  A name opens
the table for further changes.

One writer at a time is assumed.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from keelson import fs
from keelson.tables.catalog import plain_name

LOG = "_log"
DATA = "data"
NAMES = "_names"
# View property that leads from a table's name to its folder.
ROOT_PROPERTY = "keelson.root"
DEFAULT_RETENTION_HOURS = 7 * 24
TARGET_FILE_BYTES = 128 * 1024 * 1024


class TableExistsError(RuntimeError):
    pass


class NoSuchVersionError(KeyError):
    pass


class SchemaMismatchError(ValueError):
    pass


class AmbiguousMergeError(ValueError):
    pass


class NoSuchNameError(KeyError):
    pass


@dataclass(frozen=True)
class Erasure:
    """What an erasure did to the current version, and the files that others have to delete."""

    erased: int
    kept: int
    leftover: list[str]


@dataclass
class Commit:
    version: int
    committed_at: str  # ISO-8601, UTC
    operation: str
    parameters: dict
    num_rows: int
    schema_json: str
    files: list[dict] = field(default_factory=list)  # {"path": str, "size": int}

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Commit":
        return Commit(**json.loads(text))

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))


def _now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


class VersionedTable:
    """A versioned Parquet table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = fs.qualify(spark, root.rstrip("/"))
        self._own_files: set[str] = set()

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> VersionedTable:
        """The table that :meth:`publish_view` gave this name."""
        root = _root_of(spark, plain_name(name))
        if root is None:
            raise NoSuchNameError(f"{name} names no versioned table")
        return cls(spark, root)

    # ----------------------------------------------------------------- log access
    def _log_dir(self) -> str:
        return f"{self.root}/{LOG}"

    def _commit_path(self, version: int) -> str:
        return f"{self._log_dir()}/{version:020d}.json"

    @classmethod
    def append_named(cls, spark: SparkSession, name: str, rows: DataFrame, root: str) -> VersionedTable:
        """Append rows to the table of this name; without one, a table is made at ``root`` and named."""
        if _root_of(spark, plain_name(name)) is not None:
            table = cls.named(spark, name)
            table.append(rows)
        else:
            table = cls(spark, root)
            table.create(rows, {"mode": "Append"})
            table.publish_view(name)
        return table

    def versions(self) -> list[int]:
        out = []
        for st in fs.list_dir(self.spark, self._log_dir()):
            name = st.path.rsplit("/", 1)[-1]
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.versions())

    def commit(self, version: int | None = None) -> Commit:
        versions = self.versions()
        if not versions:
            raise NoSuchVersionError(f"no table at {self.root}")
        v = versions[-1] if version is None else version
        if v not in versions:
            raise NoSuchVersionError(f"version {v} of {self.root} does not exist")
        return Commit.from_json(fs.read_text(self.spark, self._commit_path(v)))

    @property
    def current_version(self) -> int:
        versions = self.versions()
        if not versions:
            raise NoSuchVersionError(f"no table at {self.root}")
        return versions[-1]

    def _publish(self, commit: Commit) -> Commit:
        tmp = f"{self._log_dir()}/.{commit.version:020d}.json.{uuid.uuid4().hex}.tmp"
        fs.write_text(self.spark, tmp, commit.to_json())
        if fs.exists(self.spark, self._commit_path(commit.version)) or not fs.rename(
            self.spark, tmp, self._commit_path(commit.version)
        ):
            fs.delete(self.spark, tmp)
            raise RuntimeError(f"version {commit.version} of {self.root} was written concurrently")
        self._point_views(commit)
        return commit

    def _point_views(self, commit: Commit) -> None:
        for entry in fs.list_dir(self.spark, f"{self.root}/{NAMES}"):
            name = entry.path.rsplit("/", 1)[-1]
            # Another session's catalog may not have the view, or use its name for something else.
            if _root_of(self.spark, name) == self.root:
                self._point_view(name, commit)

    # ----------------------------------------------------------------- data files
    def _write(self, df: DataFrame, version: int) -> tuple[list[dict], int]:
        """Write ``df`` into a new data folder; returns its files and the row count."""
        folder = f"{self.root}/{DATA}/{version}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").parquet(folder)
        rows = int(obs.get.get("rows", 0))
        files = [
            {"path": st.path, "size": st.size}
            for st in fs.list_dir(self.spark, folder)
            if not st.is_dir and st.path.rsplit("/", 1)[-1].startswith("part-")
        ]
        self._own_files.update(f["path"] for f in files)
        return files, rows

    def _read_files(self, files: list[dict], schema: T.StructType) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f["path"] for f in files])

    # ----------------------------------------------------------------- reads
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (the current one by default)."""
        c = self.commit(version)
        return self._read_files(c.files, c.schema)

    def glob(self, version: int | None = None) -> str:
        """A single path glob that names exactly the files of a version.

        A folder that the version uses whole is one entry, however many files it has.  Folders never get
        new files, so such an entry stays exact.
        """
        c = self.commit(version)
        base = f"{self.root}/{DATA}/"
        folders: dict[str, list[str]] = {}
        for f in c.files:
            p = f["path"]
            if not p.startswith(base):
                raise ValueError(f"{p} lies outside {base}")
            folder, name = p[len(base):].rsplit("/", 1)
            folders.setdefault(folder, []).append(name)
        entries = []
        for folder, names in folders.items():
            parts = [st for st in fs.list_dir(self.spark, base + folder) if "/part-" in st.path]
            entries += [f"{folder}/{name}" for name in (["part-*"] if len(parts) == len(names) else names)]
        return base + "{" + ",".join(entries) + "}"

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        log = self.spark.read.schema(
            "version long, committed_at string, operation string, parameters map<string,string>, "
            "num_rows long, files array<struct<path:string,size:long>>"
        ).json(f"{self._log_dir()}/*.json")
        return log.select(
            "version",
            F.to_timestamp("committed_at").alias("committed_at"),
            "operation",
            F.to_json("parameters").alias("parameters"),
            "num_rows",
            F.size("files").cast("long").alias("num_files"),
            F.aggregate("files", F.lit(0).cast("long"), lambda acc, f: acc + f["size"]).alias("size_in_bytes"),
        ).orderBy(F.col("version").desc())

    def detail(self) -> DataFrame:
        """One row: format, location, data files of the current version and their bytes."""
        c = self.commit()
        return self.spark.createDataFrame(
            [("parquet", self.root, len(c.files), sum(int(f["size"]) for f in c.files))],
            "format string, location string, num_files long, size_in_bytes long",
        )

    # ----------------------------------------------------------------- writes
    def create(self, df: DataFrame, parameters: dict | None = None) -> Commit:
        """Write ``df`` as version 0; refuses when the root already holds a table."""
        if self.exists():
            raise TableExistsError(f"{self.root} already holds a table")
        files, rows = self._write(df, 0)
        return self._publish(Commit(0, _now_iso(), "WRITE", {"mode": "ErrorIfExists", **(parameters or {})},
                                    rows, df.schema.json(), files))

    def append(self, df: DataFrame, merge_schema: bool = False) -> Commit:
        """Append rows; new columns are accepted only with ``merge_schema``.

        Older files lack the new columns and read them as NULL.
        """
        c = self.commit()
        old = c.schema
        new_cols = [f for f in df.schema.fields if f.name not in old.fieldNames()]
        if new_cols and not merge_schema:
            raise SchemaMismatchError(
                f"columns {[f.name for f in new_cols]} are not in the table; pass merge_schema=True")
        for f in df.schema.fields:
            if f.name in old.fieldNames() and old[f.name].dataType != f.dataType:
                raise SchemaMismatchError(f"column {f.name} has type {f.dataType}, table has {old[f.name].dataType}")
        schema = T.StructType(list(old.fields) + new_cols)
        aligned = df.select(*[F.col(f"`{f.name}`") if f.name in df.columns
                              else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        files, rows = self._write(aligned, c.version + 1)
        return self._publish(Commit(c.version + 1, _now_iso(), "WRITE",
                                    {"mode": "Append", "mergeSchema": str(merge_schema).lower()},
                                    c.num_rows + rows, schema.json(), c.files + files))

    def _touched_files(self, rows_of_interest: DataFrame) -> set[str]:
        """Paths of the files that hold the given rows (a frame over this table's files with
        the ``__file`` column)."""
        return {r[0] for r in rows_of_interest.select("__file").distinct().collect()}

    def _scan_with_file(self, c: Commit) -> DataFrame:
        # Spark gives the path URL-encoded; commits list it as it is.
        encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        return self._read_files(c.files, c.schema).withColumn("__file", F.url_decode(encoded))

    def _rewrite(self, c: Commit, touched: set[str], rewritten: DataFrame, inserted: DataFrame | None,
                 operation: str, parameters: dict) -> Commit:
        touched_q = {fs.qualify(self.spark, t) for t in touched}
        # Commit paths are already qualified (they come from listings of the qualified root).
        keep = [f for f in c.files if f["path"] not in touched_q]
        obs = Observation(f"rewritten_{uuid.uuid4().hex[:8]}")
        new_data = rewritten.observe(obs, F.count(F.lit(1)).alias("rows"))
        if inserted is not None:
            new_data = new_data.unionByName(inserted)
        files, rows = self._write(new_data, c.version + 1)
        replaced = int(obs.get.get("rows", 0)) if touched else 0
        return self._publish(Commit(c.version + 1, _now_iso(), operation, parameters,
                                    c.num_rows - replaced + rows, c.schema_json, keep + files))

    def publish_view(self, name: str) -> None:
        """Give the table a name: a stored catalog view that shows the current version.

        Every later change made through a session with the same catalog moves the view on, so it
        and the views over it show that change, new columns included.
        """
        name = plain_name(name)
        if "." not in name:
            name = f"{self.spark.catalog.currentDatabase()}.{name}"
        self._point_view(name, self.commit())
        fs.write_text(self.spark, f"{self.root}/{NAMES}/{name}", "")

    def _point_view(self, name: str, c: Commit) -> None:
        quoted = [f"`{f.name.replace('`', '``')}`" for f in c.schema.fields]
        if c.files:
            # Files older than a column lack it, so the columns of all files count.
            glob = self.glob(c.version).replace("`", "``")
            rows = f"SELECT {', '.join(quoted)} FROM parquet.`{glob}` WITH (mergeSchema = 'true')"
        else:
            nulls = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {q}"
                     for f, q in zip(c.schema.fields, quoted, strict=True)]
            rows = f"SELECT {', '.join(nulls)} WHERE false"
        root = self.root.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{ROOT_PROPERTY}' = '{root}') AS {rows}")

    def update(self, condition: Column | str, assignments: dict[str, Column | str]) -> Commit:
        """Set columns on the rows where ``condition`` is true.

        Assignments all read the old row; a NULL condition changes nothing.  Strings are SQL
        expressions.  Only files holding a matching row are rewritten.
        """
        c = self.commit()
        cond = F.expr(condition) if isinstance(condition, str) else condition
        scan = self._scan_with_file(c)
        touched = self._touched_files(scan.where(cond))
        hit = F.coalesce(cond, F.lit(False))
        exprs = []
        for f in c.schema.fields:
            if f.name in assignments:
                a = assignments[f.name]
                new = (F.expr(a) if isinstance(a, str) else a).cast(f.dataType)
                exprs.append(F.when(hit, new).otherwise(F.col(f"`{f.name}`")).alias(f.name))
            else:
                exprs.append(F.col(f"`{f.name}`"))
        if not touched:
            return self._publish(Commit(c.version + 1, _now_iso(), "UPDATE",
                                        {"predicate": str(condition)}, c.num_rows, c.schema_json, c.files))
        rewritten = self._scan_with_file(c).where(F.col("__file").isin(sorted(touched))).select(*exprs)
        return self._rewrite(c, touched, rewritten, None, "UPDATE", {"predicate": str(condition)})

    def merge(self, source: DataFrame, on: list[str], update: dict[str, str] | None,
              insert: dict[str, str] | None, check_unique: bool = True,
              commit_parameters: dict | None = None) -> Commit:
        """Upsert ``source`` on equality of the ``on`` columns.

        Matched target rows take ``update`` (column -> source column name); unmatched source
        rows are inserted with ``insert`` (column -> source column name; unlisted columns are
        NULL).  NULL keys never match, so such source rows insert.  With ``check_unique``, a
        key held by several source rows that match the target is an error.
        """
        def named(columns: dict[str, str] | None) -> dict[str, str] | None:
            return columns and {to: f"s.`{name}`" for to, name in columns.items()}

        return self.merge_where(source, " AND ".join(f"t.`{k}` = s.`{k}`" for k in on), named(update),
                                named(insert), check_unique, commit_parameters)

    def merge_where(self, source: DataFrame, condition: Column | str, update: dict[str, Column | str] | None,
                    insert: dict[str, Column | str] | None, check_unique: bool = True,
                    commit_parameters: dict | None = None) -> Commit:
        """Upsert ``source`` where a condition over both sides holds.

        Condition and assignments are SQL text or Columns in which ``t`` is the table and ``s`` the
        source.  Rows of the table that match take ``update``, the others stay; rows of the source that
        match none are inserted with ``insert``, whose unlisted columns are NULL.  With
        ``check_unique``, a table row that several source rows match is an error.

        One pass over the table finds the files that hold a matching row.  Every later step reads
        only those.
        """
        c = self.commit()
        on = _expression(condition)
        # Several steps read the source; it is computed once.
        src = source.withColumn("__present", F.lit(True)).persist()
        try:
            s = src.alias("s")
            touched = self._touched_files(self._scan_with_file(c).alias("t").join(s, on, "left_semi"))
            entries = [f for f in c.files if f["path"] in {fs.qualify(self.spark, t) for t in touched}]
            part = self._read_files(entries, c.schema).alias("t")
            if check_unique and entries:
                row = F.struct("_metadata.file_path", "_metadata.row_index")
                twice = self._read_files(entries, c.schema).withColumn("__row", row).alias("t").join(s, on)
                if not twice.groupBy("__row").count().where("count > 1").isEmpty():
                    raise AmbiguousMergeError("several source rows match the same target row")
            hit = F.col("s.__present").isNotNull()
            rewritten = part.join(s, on, "left").select(*[
                F.when(hit, _expression(update[f.name]).cast(f.dataType)).otherwise(_of("t", f.name)).alias(f.name)
                if f.name in (update or {}) else _of("t", f.name) for f in c.schema.fields])
            inserted = None
            if insert is not None:
                inserted = s.join(part, on, "left_anti").select(*[
                    _expression(insert.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in c.schema.fields])
            parameters = {"predicate": str(condition), **(commit_parameters or {})}
            return self._rewrite(c, touched, rewritten, inserted, "MERGE", parameters)
        finally:
            src.unpersist()

    def replace(self, on: list[str], keys: DataFrame, rows: DataFrame) -> Commit:
        """Put ``rows`` in the place of all rows whose ``on`` columns equal a row of ``keys``.

        NULLs equal each other here.
        """
        c = self.commit()
        same = _expression(" AND ".join(f"t.`{k}` <=> k.`{k}`" for k in on))
        keys = keys.select(*[f"`{k}`" for k in on]).alias("k")
        touched = self._touched_files(self._scan_with_file(c).alias("t").join(keys, same, "left_semi"))
        entries = [f for f in c.files if f["path"] in {fs.qualify(self.spark, t) for t in touched}]
        kept = self._read_files(entries, c.schema).alias("t").join(keys, same, "left_anti")
        # Rows of the rewritten files are counted before the others leave.
        before = self._read_files(entries, c.schema).count() if entries else 0
        files, written = self._write(kept.unionByName(rows.select(*kept.columns)), c.version + 1)
        gone = {f["path"] for f in entries}
        return self._publish(Commit(
            c.version + 1, _now_iso(), "REPLACE", {"on": ", ".join(on)}, c.num_rows - before + written, c.schema_json,
            [f for f in c.files if f["path"] not in gone] + files))

    def overwrite(self, df: DataFrame, parameters: dict | None = None) -> Commit:
        """Replace the content with ``df`` as a new version (older versions stay readable)."""
        c = self.commit()
        files, rows = self._write(df, c.version + 1)
        return self._publish(Commit(c.version + 1, _now_iso(), "WRITE",
                                    {"mode": "Overwrite", **(parameters or {})},
                                    rows, df.schema.json(), files))

    def restore(self, version: int) -> Commit:
        """Make ``version`` current again as a new version; its files are reused, not copied."""
        old = self.commit(version)
        c = self.commit()
        return self._publish(Commit(c.version + 1, _now_iso(), "RESTORE", {"version": str(version)},
                                    old.num_rows, old.schema_json, list(old.files)))

    def optimize_zorder(self, columns: list[str], target_file_bytes: int = TARGET_FILE_BYTES) -> Commit:
        """Rewrite the current files clustered by ``columns``; content is unchanged.

        One column: a range repartition on it.  Several: a Z-order (Morton) value built
        from each column's approximate-quantile bucket, with the bits interleaved.  Output
        files are sized by ``target_file_bytes``.
        """
        c = self.commit()
        df = self._read_files(c.files, c.schema)
        total = sum(int(f["size"]) for f in c.files)
        n_files = max(1, math.ceil(total / target_file_bytes))
        if len(columns) == 1:
            key = F.col(f"`{columns[0]}`")
            clustered = df.repartitionByRange(n_files, key).sortWithinPartitions(key)
        else:
            z = zorder_value(df, columns)
            clustered = df.withColumn("__z", z).repartitionByRange(n_files, "__z").sortWithinPartitions("__z").drop("__z")
        files, rows = self._write(clustered, c.version + 1)
        return self._publish(Commit(c.version + 1, _now_iso(), "OPTIMIZE",
                                    {"zOrderBy": json.dumps(columns)}, rows, c.schema_json, files))

    def erase(self, condition: Column | str) -> Erasure:
        """Remove the rows where ``condition`` is true from every version, for good.

        Files that hold such rows are written anew without them, and the versions that used the old
        files use the new ones.  The old files are deleted, and so are files of no version
        that hold such rows, if this object wrote them.  Those of earlier runs or other writers are returned
        as ``leftover`` for their owner to delete.  A column that a version lacks is NULL in its rows.
        """
        commits = {v: self.commit(v) for v in self.versions()}
        current = commits[max(commits)]
        used = {}  # by file: the versions that list it
        for v, c in commits.items():
            for f in c.files:
                used.setdefault(f["path"], []).append(v)
        sizes = {st.path: st.size for folder in fs.list_dir(self.spark, f"{self.root}/{DATA}") if folder.is_dir
                 for st in fs.list_dir(self.spark, folder.path)
                 if not st.is_dir and st.path.rsplit("/", 1)[-1].startswith("part-")}
        # Files with the same schema and the same versions are handled together.
        alike: dict[tuple, list[dict]] = {}
        for path, size in sizes.items():
            versions = tuple(used.get(path, ()))
            schema = commits[versions[0]].schema_json if versions else current.schema_json
            alike.setdefault((versions, schema), []).append({"path": path, "size": size})
        hit = F.coalesce(_expression(condition), F.lit(False))
        gone: dict[str, int] = {}
        fresh: dict[tuple, list[dict]] = {}
        for (versions, schema), files in alike.items():
            scope = dataclasses.replace(current, files=files, schema_json=schema)
            erased = self._scan_with_file(scope).where(hit).groupBy("__file").count().collect()
            gone.update({fs.qualify(self.spark, r["__file"]): r["count"] for r in erased})
            touched = [f for f in files if f["path"] in gone]
            if touched and versions:
                others = self._read_files(touched, scope.schema).where(~hit)
                fresh[versions] = self._write(others, current.version)[0]
        for v, c in commits.items():
            if any(f["path"] in gone for f in c.files):
                c.num_rows -= sum(gone.get(f["path"], 0) for f in c.files)
                c.files = [f for f in c.files if f["path"] not in gone] + [
                    f for versions, files in fresh.items() if v in versions for f in files]
                fs.replace_text(self.spark, self._commit_path(v), c.to_json())
        erased_now = sum(n for path, n in gone.items() if current.version in used.get(path, ()))
        if gone:
            self._point_views(current)
            self._publish(Commit(current.version + 1, _now_iso(), "ERASE", {}, current.num_rows, current.schema_json,
                                 current.files))
        for path in gone:
            if path in self._own_files:
                fs.delete(self.spark, path)
        return Erasure(erased_now, current.num_rows, sorted(set(gone) - self._own_files))

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS,
               now: dt.datetime | None = None, dry_run: bool = False) -> DataFrame:
        """Find the data files that no version current within the retention needs.

        A version stops being current when the next one is committed; it is retained while
        that moment lies within ``retention_hours`` of ``now``.  The current version is always
        kept.  A file of no version may belong to a write in progress and is kept until it is
        older than the retention.

        Returns those files.  The ones this object wrote are deleted (``removed``), unless with
        ``dry_run``; files of earlier runs or other writers are only reported.
        """
        now = now or dt.datetime.now(dt.timezone.utc)
        horizon = now - dt.timedelta(hours=retention_hours)
        versions = self.versions()
        needed: set[str] = set()
        listed: set[str] = set()
        for i, v in enumerate(versions):
            c = self.commit(v)
            listed.update(f["path"] for f in c.files)
            if i == len(versions) - 1:
                needed.update(f["path"] for f in c.files)
                continue
            superseded = dt.datetime.fromisoformat(self.commit(versions[i + 1]).committed_at)
            if superseded >= horizon:
                needed.update(f["path"] for f in c.files)
        data_root = f"{self.root}/{DATA}"
        removable = []
        for folder in fs.list_dir(self.spark, data_root):
            if not folder.is_dir:
                continue
            for st in fs.list_dir(self.spark, folder.path):
                if st.is_dir or not st.path.rsplit("/", 1)[-1].startswith("part-"):
                    continue
                p = st.path
                written = dt.datetime.fromtimestamp(st.modified_ms / 1000, dt.timezone.utc)
                if p not in needed and (p in listed or written < horizon):
                    removable.append((p, st.size, not dry_run and p in self._own_files))
        for p, _, remove in removable:
            if remove:
                fs.delete(self.spark, p)
        return self.spark.createDataFrame(removable, "path string, size long, removed boolean")


def _expression(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _of(side: str, name: str) -> Column:
    """A column of one side of a join, under its own name."""
    return F.col(f"{side}.`{name}`").alias(name)


def _root_of(spark: SparkSession, name: str) -> str | None:
    """The folder of the versioned table that a catalog name stands for, if it does."""
    if not spark.catalog.tableExists(name):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in properties}.get(ROOT_PROPERTY)


def zorder_value(df: DataFrame, columns: list[str], bits: int = 10) -> Column:
    """A Morton (Z-order) value over ``columns``.

    Each column maps to a bucket in ``[0, 2**bits)``, and the buckets' bits are interleaved.  The bucket is
    the value's rank among boundaries taken from a sample of real values, so it follows the column's
    own order whatever its type.  ``2**bits - 1`` values a column reach the driver.  NULLs come first.
    """
    z = F.lit(0).cast("long")
    for j, name in enumerate(columns):
        bucket = _bucket(F.col(f"`{name}`"), _boundaries(df, name, 1 << bits), bits)
        for bit in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)), bit * len(columns) + j))
    return z


SAMPLED_PER_BUCKET = 20


def _boundaries(df: DataFrame, name: str, buckets: int) -> list:
    """Values that cut the column into ``buckets`` parts of about equal size, from a bounded sample."""
    values = df.select(F.col(f"`{name}`").alias("v")).where(F.col("v").isNotNull())
    share = min(1.0, buckets * SAMPLED_PER_BUCKET / max(1, values.count()))
    ordered = values.sample(share, seed=11).agg(F.array_sort(F.collect_list("v")).alias("s"))
    places = F.transform(F.sequence(F.lit(1), F.lit(buckets - 1)),
                         lambda i: F.get("s", F.floor(i * F.size("s") / F.lit(buckets)).cast("int")))
    return ordered.select(F.when(F.size("s") > 0, places)).first()[0] or []


def _bucket(value: Column, boundaries: list, bits: int) -> Column:
    """How many boundaries are below the value, by binary search."""
    if not boundaries:
        return F.lit(0).cast("long")
    bounds = F.array(*[F.lit(b) for b in boundaries])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) < value, at + step).otherwise(at))
    return F.coalesce(found, F.lit(0)).cast("long")
