"""Name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, exactly as stored.

    NULL when either part is NULL (``concat`` semantics; ``concat_ws`` would hide a missing
    part).  No trimming and no case change, and empty strings stay empty.
    """
    first_c = F.col(first) if isinstance(first, str) else first
    last_c = F.col(last) if isinstance(last, str) else last
    return F.concat(first_c, F.lit(" "), last_c)


def handle_key(name: Column | str) -> Column:
    """A handle without surrounding spaces, lower-cased (Unicode default case mapping)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.btrim(c, F.lit(" ")))
