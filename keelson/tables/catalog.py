"""Catalog helpers: named tables at chosen locations, namespaces, copies and views."""

from __future__ import annotations

import contextlib
import re

from pyspark.sql import DataFrame, SparkSession

from keelson import fs

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


class LocationNotEmptyError(RuntimeError):
    pass


def plain_name(name: str) -> str:
    """The name itself if it is a plain one, with at most one namespace; else an error."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def append_named(df: DataFrame, name: str, location: str) -> None:
    """Append ``df`` to the named Parquet table at ``location``, creating it when missing.

    Duplicates are kept.  The table is external: its files live at ``location`` (a shared
    folder), not in a warehouse folder on the machine that runs the driver.
    """
    plain_name(name)
    df.write.mode("append").format("parquet").option("path", location).saveAsTable(name)


def create_namespace(spark: SparkSession, namespace: str) -> None:
    plain_name(namespace)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def ctas_external(spark: SparkSession, name: str, location: str, query: str,
                  namespace: str | None = None) -> None:
    """``CREATE TABLE name USING parquet LOCATION ... AS query``.

    Refuses a location that already holds files.  The files stay after ``DROP TABLE``
    because the table is external.
    """
    plain_name(name)
    if not fs.is_empty_or_absent(spark, location):
        raise LocationNotEmptyError(f"{location} is not empty")
    if namespace:
        create_namespace(spark, namespace)
    escaped = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{escaped}' AS {query}")


@contextlib.contextmanager
def restore_namespace(spark: SparkSession, namespace: str):
    """Resolve bare names in ``namespace`` inside the block, then switch back."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(plain_name(namespace))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)
