"""Inputs that once gave wrong results: odd CSV lines, odd folder names, empty strings."""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import functions as F
from keelson.session import checkpoint_root
from keelson.tables.versioned import VersionedTable


def test_changes_under_a_folder_name_with_spaces_and_signs(spark):
    root = f"{checkpoint_root(spark)}/my tables %1+{uuid.uuid4().hex[:6]}"
    table = VersionedTable(spark, root)
    rows = [("ann", 8), ("Bob", 8), (None, 3), ("ann b", 2)]
    table.create(spark.createDataFrame(rows, "Name string, Class long"))
    table.update("Class = 8", {"Class": F.lit(10)})
    key = lambda r: (r[0] is None, r)
    got = sorted((tuple(r) for r in table.read().collect()), key=key)
    assert got == sorted([("ann", 10), ("Bob", 10), (None, 3), ("ann b", 2)], key=key)
    changes = spark.createDataFrame([("ann", 1), ("new", 4)], "Name string, Class long")
    table.merge(changes, ["Name"], {"Class": "Class"}, {"Name": "Name", "Class": "Class"})
    got = sorted((tuple(r) for r in table.read().collect()), key=key)
    assert got == sorted([("ann", 1), ("Bob", 10), (None, 3), ("ann b", 2), ("new", 4)], key=key)
