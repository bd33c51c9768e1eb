"""Typed reading of JSON text.

Two strategies are used, both JVM-side:

* ``decode_record`` parses compact message values with ``from_json`` and a
  corrupt-record column.  A wrong-typed integer ("2", 2.0, or a value
  outside 32 bits) leaves its field null and marks the record corrupt,
  while the other fields keep their values.
* ``json_int`` / ``json_text`` read single paths out of a ``VARIANT``.  They
  are used on API payload elements, where validation must tell an absent
  path, a JSON null and a wrong JSON type apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.schemas import ddl

CORRUPT_FIELD = "_corrupt_record"
OBJECT_START = r"^\s*\{"
LONGEST_STRING = 20_000_000

# Variant type names of JSON integers (parse_json picks the narrowest).
_VARIANT_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_one_json_value(text: Column) -> Column:
    """True when the text is a single JSON value; Spark's parsers ignore what follows the first."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object_text(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    followed = F.from_json(_followed(text), "e int", {"allowSingleQuotes": "false"})
    return F.coalesce(text.rlike(OBJECT_START) & is_one_json_value(text) & (followed.getField("e") == 1), F.lit(False))


def json_variant(text: Column) -> Column:
    """One JSON object's text as a ``VARIANT``; null if it is broken, an error if it is too large for one."""
    # ``try_parse_json`` gives null for strings beyond this length, ``from_json`` can be told to read them.
    options = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}
    whole = F.coalesce(F.from_json(text, "variant", options), F.raise_error(F.lit("a long JSON object cannot be read as a variant")))
    return F.coalesce(F.try_parse_json(text), F.when(F.length(text) > LONGEST_STRING, whole))


def _followed(text: Column) -> Column:
    # The field after the text is only reached if the text ends where its first value does.
    return F.concat(F.lit('{"r":'), text, F.lit(',"e":1}'))


def decode_record(text: Column, fields) -> Column:
    """Parse JSON object text into a struct, for ``record_field`` and ``is_corrupt``."""
    schema = f"r struct<{ddl(fields)}>, e int, {CORRUPT_FIELD} string"
    parsed = F.from_json(
        _followed(text),
        schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"},
    )
    return F.struct(parsed.alias("parsed"), (text.rlike(OBJECT_START) & is_one_json_value(text)).alias("single"))


def _is_object(record: Column) -> Column:
    return F.coalesce(record["single"] & (record["parsed"]["e"] == 1), F.lit(False))


def record_field(record: Column, name: str) -> Column:
    """A field of a decoded record; null unless the text was one JSON object."""
    return F.when(_is_object(record), record["parsed"]["r"][name])


def is_corrupt(record: Column) -> Column:
    """True for null, empty, malformed or non-object text, and for any field
    whose JSON value does not fit its declared type."""
    return ~_is_object(record) | record["parsed"][CORRUPT_FIELD].isNotNull()


def variant_at(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path: SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_present(v: Column, path: str) -> Column:
    """True when the path exists and holds a non-null JSON value."""
    sub = variant_at(v, path)
    return sub.isNotNull() & ~F.is_variant_null(sub)


def json_int(v: Column, path: str) -> Column:
    """A JSON integer in the 32-bit range at ``path``; null otherwise."""
    sub = variant_at(v, path)
    return F.when(
        F.schema_of_variant(sub).isin(*_VARIANT_INTEGER_TYPES),
        F.try_variant_get(sub, "$", "int"),
    )


def json_int_type_ok(v: Column, path: str) -> Column:
    """False when a non-null value at ``path`` is not a 32-bit JSON integer."""
    sub = variant_at(v, path)
    return ~json_present(v, path) | json_int(v, path).isNotNull()


def json_text(v: Column, path: str) -> Column:
    """A JSON string unchanged; any other non-null value as its JSON text."""
    sub = variant_at(v, path)
    return (
        F.when(~json_present(v, path), F.lit(None).cast("string"))
        .when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))
        .otherwise(F.to_json(sub))
    )


def json_string(v: Column, path: str) -> Column:
    """A JSON string at ``path``; null for any other value."""
    sub = variant_at(v, path)
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def json_whole_number(v: Column, path: str) -> Column:
    """A JSON integer of up to 64 bits at ``path``; null for any other value."""
    sub = variant_at(v, path)
    return F.when(F.schema_of_variant(sub).isin(*_VARIANT_INTEGER_TYPES), F.try_variant_get(sub, "$", "bigint"))


def json_string_type_ok(v: Column, path: str) -> Column:
    """False when a non-null value at ``path`` is not a JSON string."""
    sub = variant_at(v, path)
    return ~json_present(v, path) | (F.schema_of_variant(sub) == "STRING")


def json_array_size(v: Column, path: str) -> Column:
    """Number of elements of the JSON array at ``path``; null if not an array."""
    sub = variant_at(v, path)
    return F.when(
        F.schema_of_variant(sub).startswith("ARRAY"),
        F.size(F.try_variant_get(sub, "$", "array<variant>")),
    )
