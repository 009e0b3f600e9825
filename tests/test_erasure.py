"""Erasing rows from every version of a table, and one sender from all tables."""

from __future__ import annotations

import csv
import json
import uuid

import pytest
from pyspark.sql import functions as F

from keelson import fs
from keelson.plans import erasure
from keelson.session import run_folder
from keelson.sources import feeds
from keelson.tables.versioned import VersionedTable

HANDLE = erasure.HANDLE


def names(text):
    return text is not None and text.strip(" ").lower() == HANDLE


def not_json(name):
    raise ValueError(name)


def json_names(text):
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("object", p), parse_constant=not_json)
    except ValueError:
        pairs = None
    if not (isinstance(pairs, tuple) and pairs[0] == "object"):
        return HANDLE in text.lower()
    return any(k.lower() == "name" and isinstance(v, str) and names(v) for k, v in pairs[1])


def erased_by_hand(row, table):
    if table == "person_feed":
        key, value = row["key"], row["value"]
        return names(key and key.decode(errors="replace")) or value is not None and json_names(
            value.decode(errors="replace"))
    if table == "landing_files":
        if row["line"] is None:
            return False
        if row["path"].endswith(".csv"):
            return names(next(csv.reader([row["line"]]), [None])[0])
        return row["path"].endswith(".json") and json_names(row["line"])
    return names(row["handle" if table == "contacts" else "Name"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sender_is_gone_from_all_versions(spark, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    base = run_folder(spark, "erasure-test")
    tables = erasure.versioned_copies(spark, folder, base)
    found = {r.table_name: (r.erased, r.kept, r.leftover) for r in erasure.erase_sender(tables, HANDLE).collect()}
    for name, table in tables.items():
        rows = feeds.read_table(spark, folder, name).collect()
        gone = sum(bool(erased_by_hand(r, name)) for r in rows)
        assert found[name] == (gone, len(rows) - gone, [])
        assert table.read().count() == len(rows) - gone == table.commit().num_rows
        left = spark.read.option("recursiveFileLookup", "true").parquet(f"{table.root}/data").collect()
        assert not any(erased_by_hand(r, name) for r in left)
    assert found["person_feed"][0] > 0 and found["roster"][0] > 0
    again = erasure.erase_sender(tables, HANDLE).collect()
    assert [(r.erased, r.kept) for r in again] == [(0, found[r.table_name][1]) for r in again]


def test_older_versions_keep_their_other_rows(spark):
    # A made-up table with a version of each kind, and a file that no version lists.
    root, name = run_folder(spark, "erase-versions"), f"members_{uuid.uuid4().hex[:8]}"
    table = VersionedTable(spark, root)
    table.create(spark.createDataFrame([("ann", 1), ("bob", 2)], "name string, class int").repartition(2))
    table.publish_view(name)
    table.update("name = 'bob'", {"class": "3"})
    more = spark.createDataFrame([("ann", 5, "x"), (None, 6, "y")], "name string, class int, note string")
    table.append(more, merge_schema=True)
    kept = [[r for r in map(tuple, table.read(v).collect()) if r[0] != "ann"] for v in range(3)]
    stray = table._write(table.read(), 9)[0]
    done = table.erase(F.col("name") == "ann")
    assert (done.erased, done.kept, done.leftover) == (2, 2, [])
    for v in range(3):
        assert sorted(map(tuple, table.read(v).collect()), key=str) == sorted(kept[v], key=str)
        assert table.commit(v).num_rows == len(kept[v])
    assert spark.table(name).count() == 2
    assert not all(fs.exists(spark, f["path"]) for f in stray)
    assert spark.read.parquet(f"{root}/data/*").where("name = 'ann'").isEmpty()
    assert table.history().first().operation == "ERASE"

    other = VersionedTable(spark, root).erase("name = 'bob'")  # another object deletes none of these files
    assert other.erased == 1 and other.leftover and all(fs.exists(spark, p) for p in other.leftover)
