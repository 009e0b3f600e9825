"""Decoding and validation of message payloads, as Spark column expressions.

Messages carry a binary ``value`` that is meant to be UTF-8 JSON.  The person topic sends
``{"name": string, "token": int}`` and the draw topic ``{"token": int}``.  Decoding follows
strict JSON (one object and nothing after it), matches field names case-sensitively and keeps
every row: a NULL, non-UTF-8, malformed or non-object value gives NULL fields.  A token counts only when
it is a JSON integer that fits 32 bits; a string ``"7"``, a fraction ``7.5`` or ``7.0`` and an
out-of-range number all give NULL.  A name given as a JSON number keeps its own text (``1.50`` stays ``1.50``).

Everything here is a JVM-side expression; no payload passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.strict_json import is_json, read_object

# Declared payload schemas of the two topics.
PERSON_PAYLOAD = "name:string,token:int"
TOKEN_PAYLOAD = "token:int"

# A number given as the field "name".  Inside a JSON string every quote is escaped, so the
# pattern meets whole field names only.
_NUMERIC_NAME = (r'("name"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')

# Quarantine reasons, in the order they are tested; the first that applies is reported.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
REASONS = (NULL_VALUE, NOT_JSON, NOT_OBJECT, MISSING_FIELD, BAD_TYPE)

# Variant type names of JSON numbers, as schema_of_variant reports them.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text, or NULL when the bytes are not valid UTF-8."""
    text = F.col(value).cast("string") if isinstance(value, str) else value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(value: Column | str, schema: str) -> Column:
    """The UTF-8 payload read as one JSON object with a declared schema; a struct column."""
    return read_object(F.regexp_replace(payload_text(value), _NUMERIC_NAME, '$1"$2"'), schema)


def decode_person(value: Column | str = "value") -> tuple[Column, Column]:
    """(name, token) columns decoded from a person payload."""
    parsed = parse_payload(value, PERSON_PAYLOAD)
    return parsed.getField("name"), parsed.getField("token")


def decode_token(value: Column | str = "value") -> Column:
    """The token column decoded from a draw payload."""
    return parse_payload(value, TOKEN_PAYLOAD).getField("token")


def _field_problem(fields: Column, required: tuple[str, ...]) -> Column:
    """The first reason that applies to an object whose required fields were read as variants."""
    missing = F.lit(False)
    bad = F.lit(False)
    for field in required:
        v = fields[field]
        missing = missing | v.isNull() | F.is_variant_null(v)
        kind = F.schema_of_variant(v)
        if field == "token":
            bad = bad | ~(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
                          & F.try_variant_get(v, "$", "bigint").between(-(2 ** 31), 2 ** 31 - 1))
        elif field == "name":
            bad = bad | ~((kind == F.lit("STRING")) | kind.rlike(_NUMBER_TYPE))
    return F.when(missing, F.lit(MISSING_FIELD)).when(bad, F.lit(BAD_TYPE))


def payload_problem(value: Column | str, required: tuple[str, ...]) -> Column:
    """Why a payload fails validation, or NULL when it passes.

    ``required`` lists the fields that must be present and non-null; ``token`` must be a JSON
    integer within 32 bits and ``name`` a JSON string or number.  Reasons are tested in the
    order of :data:`REASONS`.  The required fields are read as variants: an integer literal
    becomes an integer type there, while ``7.0`` or ``1e2`` become decimals or doubles.

    The rules look at the fields many times.  They are bound once per row through a
    one-element ``transform``, so each payload is parsed once even where the optimizer moves
    the expression into a filter.  Only payloads that are no object are parsed again, to tell
    other JSON from no JSON.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = payload_text(raw)
    fields = read_object(text, ",".join(f"{field}:variant" for field in required))
    other = F.when(is_json(text), F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON))
    checked = F.transform(
        F.array(fields),
        lambda f: F.when(f.isNull(), other).otherwise(_field_problem(f, required)))[0]
    return F.when(raw.isNull() | (F.length(raw) == 0), F.lit(NULL_VALUE)).otherwise(checked)


PERSON_REQUIRED = ("name", "token")
TOKEN_REQUIRED = ("token",)
