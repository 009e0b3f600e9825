"""Reading texts that are exactly one JSON value, as Spark column expressions.

Spark's JSON reader stops after the first value of a text, so ``{"a":1} xyz`` and
``{"a":1}{"a":2}`` pass for ``{"a":1}``.  Here a text is read as the first element of an array
whose second and last element carries a hash of that text.  Text after the value breaks the
array, closes it early or moves the hash, and only the value's own text keeps it in place.

``NaN``, single quotes and leading zeros are no JSON.  Of a repeated field the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
_MARK = "__text_hash"


def read_object(text: Column, fields: str) -> Column:
    """The declared ``fields`` of a text that is one JSON object; NULL for any other text.

    A field that is absent or has another type is NULL.
    """
    def parse(t: Column) -> Column:
        array = F.concat(F.lit("["), t, F.lit(f',{{"{_MARK}":'), F.xxhash64(t).cast("string"), F.lit("}]"))
        parsed = F.from_json(array, f"array<struct<{fields},{_MARK}:bigint>>", JSON_OPTIONS)
        return F.transform(F.array(parsed), lambda p: F.when(
            (F.size(p) == 2) & (F.get(p, F.lit(1))[_MARK] == F.xxhash64(t)), F.get(p, F.lit(0))))[0]

    # Text and result are bound once, so that each text is made and parsed once even in a filter.
    return F.transform(F.array(text), parse)[0]


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value of any type; false for NULL."""
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", JSON_OPTIONS)
    found = F.transform(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == mark))[0]
    return F.coalesce(found, F.lit(False))
