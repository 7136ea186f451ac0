"""Tolerant extraction of top-level string fields from one-object JSON lines.

A line counts as a *record* only when, apart from JSON white space (space, tab, CR, LF) at either end,
it is exactly one JSON object. Top-level keys are matched case-sensitively, a field is kept only when
its value is a JSON string, escapes are decoded, and when a key repeats the last occurrence wins.

Spark's JSON readers are lenient in two ways that matter here: they stop after the first complete
value (so ``{...} junk`` parses) and, by default, accept single quotes and NaN. The rule is therefore
checked with three cheap tests that together are exact:

1. the line, wrapped as ``[line]``, parses as a JSON array of exactly one element under strict
   options (single quotes and non-numeric numbers off); any junk after the object then sits inside
   the array and fails the parse, and ``{a},{b}`` gives two elements;
2. the line, wrapped as ``[line,0]``, has exactly two elements; this rejects the one case the first
   test misses, a stray ``]`` after the object (``{a}] junk``), which closes the array early;
3. the first non-blank character is ``{``, so the single value is an object.

Fields are read as VARIANT from that same parse, so a number, object or array under ``text`` is
recognised as not-a-string instead of being rendered as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

# Jackson options that make from_json strict JSON: no single quotes, no NaN/Infinity literals.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

# The line starts, after JSON white space, with an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _object_schema(paths: Sequence[Sequence[str]]) -> StructType:
    inner: dict[str, list[Sequence[str]]] = {}
    for key, *rest in paths:
        inner.setdefault(key, []).append(rest)
    return StructType(
        [StructField(key, _object_schema(rests) if all(rests) else VariantType()) for key, rests in inner.items()]
    )


def wrapped_fields_schema(fields: Sequence[Sequence[str]]) -> ArrayType:
    """Schema of ``[line]`` parsed as an array of objects holding the requested fields as VARIANT.

    A field is the path of keys that leads to it; one key is read either whole or for fields inside it.
    """
    return ArrayType(_object_schema(fields))


def parse_wrapped(value: Column, fields: Sequence[Sequence[str]]) -> Column:
    """``[value]`` parsed strictly as an array of objects; null when it is not valid JSON."""
    wrapped = F.concat(F.lit("["), value, F.lit("]"))
    return F.from_json(wrapped, wrapped_fields_schema(fields), STRICT_JSON_OPTIONS)


def line_checks(value: Column) -> Column:
    """Checks 2 and 3 of the record rule, which need only the raw line: object start, no stray ``]``."""
    with_sentinel = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]")))
    return F.regexp_like(value, F.lit(_OBJECT_START)) & (with_sentinel == 2)


def is_record(parsed: Column, checks: Column) -> Column:
    """True when the line is exactly one JSON object, from ``parse_wrapped`` and ``line_checks``."""
    return F.coalesce(checks & (F.size(parsed) == 1), F.lit(False))


def string_value(variant: Column) -> Column:
    """The decoded string when ``variant`` holds a JSON string, else null."""
    return F.when(
        F.schema_of_variant(variant) == F.lit("STRING"),
        F.variant_get(variant, "$", "string"),
    )


def record_field(parsed: Column, record: Column, path: Sequence[str]) -> Column:
    """String field of a record at a path of keys, null for non-records and non-strings."""
    field = F.get(parsed, 0)
    for key in path:
        field = field.getField(key)
    return F.when(record, string_value(field))
