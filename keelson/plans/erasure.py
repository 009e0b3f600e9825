"""Erasing one sender from every table that may name them, older versions included.

A text names the sender if it is their handle in any letter case, with or without spaces around it.
What cannot be read as a JSON object is erased if it contains the handle anywhere, since nothing else
tells whom it is about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.names import handle_key
from keelson.functions.strict_json import JSON_OPTIONS, is_json
from keelson.plans.landing import csv_fields
from keelson.session import run_folder
from keelson.sources import feeds
from keelson.tables.versioned import VersionedTable

HANDLE = "quill.marrowby"


def names_sender(text: Column | str, handle: str) -> Column:
    return handle_key(text) == handle_key(F.lit(handle))


def json_names_sender(text: Column, handle: str) -> Column:
    """Whether a JSON object has the handle in a field "name" (in any letter case); other texts: anywhere."""
    is_object = is_json(text) & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    fields = F.map_entries(F.from_json(text, "map<string,string>", JSON_OPTIONS))
    named = F.exists(fields, lambda f: (F.lower(f["key"]) == "name") & F.coalesce(
        names_sender(f["value"], handle), F.lit(False)))
    return F.when(is_object, named).otherwise(F.lower(text).contains(handle.lower()))


def erasure_conditions(handle: str) -> dict[str, Column]:
    """By table: which rows name the sender."""
    path, line = F.col("path"), F.col("line")
    payload = F.make_valid_utf8(F.col("value").cast("string"))
    return {
        "person_feed": F.coalesce(names_sender(F.col("key").cast("string"), handle), F.lit(False))
        | json_names_sender(payload, handle),
        "roster": names_sender("Name", handle),
        "roster_changes": names_sender("Name", handle),
        "contacts": names_sender("handle", handle),
        "landing_files": F.when(path.endswith(".csv"), names_sender(F.get(csv_fields(line), F.lit(0)), handle))
        .when(path.endswith(".json"), json_names_sender(line, handle)),
    }


def erase_sender(tables: dict[str, VersionedTable], handle: str) -> DataFrame:
    """Erase the sender from each table; returns table_name, erased and kept rows, and leftover files."""
    conditions, rows = erasure_conditions(handle), []
    for name, table in tables.items():
        done = table.erase(conditions[name])
        rows.append((name, done.erased, done.kept, done.leftover))
    spark = next(iter(tables.values())).spark
    return spark.createDataFrame(rows, "table_name string, erased long, kept long, leftover array<string>")


def versioned_copies(spark: SparkSession, folder: str, base: str) -> dict[str, VersionedTable]:
    """The tables that may name a sender, copied as versioned ones.

    The roster is clustered after that, so that it has an older version with files of its own.
    """
    tables = {name: VersionedTable(spark, f"{base}/{name}") for name in erasure_conditions(HANDLE)}
    for name, table in tables.items():
        table.create(feeds.read_table(spark, folder, name))
    tables["roster"].optimize_zorder(["Class"])
    return tables


def sender_erasure(spark: SparkSession, folder: str, handle: str = HANDLE, base: str | None = None) -> DataFrame:
    """Erase one sender from copies of all tables; returns how many rows went and stayed."""
    tables = versioned_copies(spark, folder, base or run_folder(spark, "erasure"))
    return erase_sender(tables, handle).drop("leftover")
