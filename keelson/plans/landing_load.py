"""Loading landed CSV and JSON-lines files into tables, with every line accounted for.

Each run loads the files that no earlier run has.  Its lines go to one folder, ``load=<id>``, split by
what became of them: ``csv`` (split into fields), ``json`` (records), ``rejected`` (kept with path, line
number and text), ``skipped`` (blank) and ``empty`` (a file without lines).  The folder is renamed into
place at the end, so a run that fails leaves nothing behind that a reader or the next run would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fs
from keelson.functions.strict_json import is_json, read_object
from keelson.plans.landing import JSON_RECORD_SCHEMA, RAW_CSV_GLOB, RAW_JSON_GLOB, csv_fields, glob_regex, lines
from keelson.session import run_folder

BLANKS = " \t\r"
LINE_SCHEMA = (
    f"path string, line_no int, line string, fields array<string>, record struct<{JSON_RECORD_SCHEMA}>, kind string"
)


def sorted_lines(landing: DataFrame) -> DataFrame:
    """Lines of the raw files with their ``kind``: path, line_no, line, fields, record, kind.

    A CSV line is loaded if it is as wide as most lines of its file (the smaller width of equally common
    ones), a JSON line if it is one object.
    """
    is_csv = F.col("path").rlike(glob_regex(RAW_CSV_GLOB))
    text = F.coalesce(F.col("line"), F.lit(""))
    rows = landing.select(
        "path", "line_no", "line", is_csv.alias("is_csv"),
        F.when(F.col("line_no") == 0, "empty").when(F.btrim(text, F.lit(BLANKS)) == "", "skipped").alias("kind"))
    fields = F.when(F.col("kind").isNull() & F.col("is_csv"), csv_fields(F.col("line")))
    rows = rows.withColumn("fields", fields)
    widths = rows.where(F.col("fields").isNotNull()).groupBy("path", F.size("fields").alias("width")).count()
    usual = widths.groupBy("path").agg(F.max_by("width", F.struct("count", -F.col("width"))).alias("usual_width"))
    is_object = is_json(F.col("line")) & F.ltrim(F.col("line"), F.lit(BLANKS)).startswith("{")
    fits = F.when(F.col("is_csv"), F.size("fields") == F.col("usual_width")).otherwise(is_object)
    found = F.coalesce("kind", F.when(~fits, "rejected").when(F.col("is_csv"), "csv").otherwise("json"))
    joined = rows.join(usual, "path", "left").withColumn("kind", found)
    return joined.select(
        "path", "line_no", "line", F.when(F.col("kind") == "csv", F.col("fields")).alias("fields"),
        F.when(F.col("kind") == "json", read_object(F.col("line"), JSON_RECORD_SCHEMA)).alias("record"), "kind")


def load_files(landing: DataFrame, target: str) -> DataFrame:
    """Load the raw files that are not in ``target`` yet; returns all loaded lines."""
    spark = landing.sparkSession
    raw = landing.where(F.col("path").rlike(glob_regex(RAW_CSV_GLOB)) | F.col("path").rlike(glob_regex(RAW_JSON_GLOB)))
    new = raw.join(loaded_lines(spark, target).select("path").distinct(), "path", "left_anti")
    if not new.isEmpty():
        name = uuid.uuid4().hex[:12]
        sorted_lines(new).write.partitionBy("kind").parquet(f"{target}/_staging/{name}")
        if not fs.rename(spark, f"{target}/_staging/{name}", f"{target}/load={name}"):
            raise RuntimeError(f"could not publish a load under {target}")
    return loaded_lines(spark, target)


def loaded_lines(spark: SparkSession, target: str, kind: str | None = None) -> DataFrame:
    """Lines of all loads, or those of one kind: the tables of CSV rows, JSON records and rejected lines."""
    if any("/load=" in st.path for st in fs.list_dir(spark, target)):
        rows = spark.read.schema(f"{LINE_SCHEMA}, load string").parquet(target)
    else:
        rows = spark.createDataFrame([], f"{LINE_SCHEMA}, load string")
    return rows if kind is None else rows.where(F.col("kind") == kind)


def landing_files_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the raw files and count each one's loaded, rejected and skipped lines."""
    rows = load_files(lines(spark, folder), target or run_folder(spark, "landing-load"))
    counts = {"loaded": ["csv", "json"], "rejected": ["rejected"], "skipped": ["skipped"]}
    return rows.groupBy("path").agg(
        *[F.count_if(F.col("kind").isin(kinds)).alias(name) for name, kinds in counts.items()])
