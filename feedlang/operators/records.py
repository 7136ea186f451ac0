"""Record-level operators: extract fields, filter, label, quarantine and deduplicate landed lines.

Every operator here is a narrow transformation (no shuffle) except ``dedupe_lines`` and
``first_copy_per_key``. The JSON parse runs once per line: ``extract_fields`` evaluates it inside a one-row ``Generate`` so the optimizer
cannot copy the parse into each later filter and projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlang.functions import json as jf
from feedlang.functions.labels import language_label

TARGET_LANGUAGES = ("en", "es")
_PARSED = "__feedlang_parsed"
_RECORD = "__feedlang_is_record"
_CHECKS = "__feedlang_line_checks"


def require_string(df: DataFrame, column: str) -> None:
    """Fail before any job runs unless ``column`` exists and is a string."""
    if column not in df.columns:
        raise ValueError(f"input column {column!r} is missing; columns are {df.columns}")
    dtype = df.schema[column].dataType.simpleString()
    if dtype != "string":
        raise TypeError(f"input column {column!r} must be a string, found {dtype}")


def require_absent(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail before any job runs if an output column would shadow an input column."""
    clash = [c for c in columns if c in df.columns]
    if clash:
        raise ValueError(f"output columns {clash} already exist in the input")


def extract_fields(
    df: DataFrame,
    fields: Mapping[str | tuple[str, ...], str] | Sequence[str] = (("text", "tweet"), ("lang", "lang")),
    value_col: str = "value",
    record_col: str | None = None,
) -> DataFrame:
    """Append JSON string fields of ``value_col`` as string columns.

    ``fields`` maps top-level JSON keys to output column names (a sequence of keys keeps the names); a
    tuple of keys such as ``("user", "lang")`` leads to a field inside nested objects. A field is
    null when the line is not exactly one JSON object, the key is missing, or its value is not a JSON
    string. When ``record_col`` is given, a boolean column of that name tells whether the line is a
    record at all. All input columns are kept.
    """
    pairs = list(fields.items()) if isinstance(fields, Mapping) else [
        (f, f) if isinstance(f, str) else tuple(f) for f in fields
    ]
    require_string(df, value_col)
    outputs = [name for _, name in pairs] + ([record_col] if record_col else [])
    require_absent(df, outputs)
    pairs = [((key,) if isinstance(key, str) else key, name) for key, name in pairs]
    keys = list(dict.fromkeys(key for key, _ in pairs))
    value = F.col(value_col)
    # One row in, one row out: the Generate evaluates the parse and the line checks exactly once,
    # and the optimizer cannot copy them into the filters and projections that follow.
    once = F.struct(jf.parse_wrapped(value, keys).alias(_PARSED), jf.line_checks(value).alias(_CHECKS))
    parsed = df.select("*", F.inline(F.array(once)))
    record = jf.is_record(F.col(_PARSED), F.col(_CHECKS))
    extracted = [record.alias(_RECORD)] + [
        jf.record_field(F.col(_PARSED), record, key).alias(name) for key, name in pairs
    ]
    out = parsed.select(*df.columns, *extracted)
    if record_col:
        return out.withColumnRenamed(_RECORD, record_col)
    return out.drop(_RECORD)


def keep_text_present(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Keep rows whose extracted text is not null; empty and blank text is kept."""
    return df.filter(F.col(text_col).isNotNull())


def keep_languages(
    df: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES, lang_col: str = "lang"
) -> DataFrame:
    """Keep rows whose language equals one of ``languages`` exactly (case and white space count)."""
    return df.filter(F.col(lang_col).isin(list(languages)))


def parse_records(
    df: DataFrame,
    languages: Sequence[str] | None = TARGET_LANGUAGES,
    value_col: str = "value",
    text_col: str = "tweet",
    lang_col: str = "lang",
) -> DataFrame:
    """The parse: extract ``text`` and ``lang``, drop rows without text, keep the target languages.

    With ``languages=None`` no language condition applies. Input columns are kept unchanged and
    repeated input rows stay repeated.
    """
    out = extract_fields(df, {"text": text_col, "lang": lang_col}, value_col=value_col)
    out = keep_text_present(out, text_col)
    if languages is not None:
        out = keep_languages(out, languages, lang_col)
    return out


def label_languages(df: DataFrame, lang_col: str = "lang", label_col: str = "label") -> DataFrame:
    """Append the class label: 0 for exactly 'en', 1 for exactly 'es', -1 for anything else."""
    require_absent(df, [label_col])
    return df.withColumn(label_col, language_label(F.col(lang_col)))


def labeled_examples(
    lines: DataFrame,
    keys: Sequence[str] = ("line_id",),
    value_col: str = "value",
) -> DataFrame:
    """Turn raw lines into ``(keys..., text, label)`` training rows of English and Spanish posts.

    Rows whose text is missing are dropped, because no later text step can use them.
    """
    parsed = parse_records(lines, TARGET_LANGUAGES, value_col, text_col="text", lang_col="lang")
    return parsed.select(*keys, "text", language_label(F.col("lang")).alias("label"))


def quarantine_split(
    df: DataFrame, value_col: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (well-formed records, malformed lines); both keep the input columns.

    A line is malformed when it is not exactly one JSON object. Lines with duplicated keys are records.
    """
    flagged = extract_fields(df, {}, value_col=value_col, record_col=_RECORD)
    good = flagged.filter(F.col(_RECORD)).drop(_RECORD)
    bad = flagged.filter(~F.col(_RECORD)).drop(_RECORD)
    return good, bad


QUARANTINED = "quarantine"
PARSED = "parsed"


def route_lines(
    df: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES, value_col: str = "value"
) -> DataFrame:
    """Tag each line with ``outcome``: 'quarantine' when it is not a record, 'parsed' when the parse
    keeps it; other lines are dropped. ``tweet`` and ``lang`` are appended (null for quarantined lines).

    One parse serves both tables, so writing the result partitioned by ``outcome`` quarantines
    malformed lines and passes the well-formed ones on to parsing in a single pass.
    """
    extracted = extract_fields(df, value_col=value_col, record_col=_RECORD)
    kept = F.col("tweet").isNotNull() & F.col("lang").isin(list(languages))
    outcome = F.when(~F.col(_RECORD), F.lit(QUARANTINED)).when(kept, F.lit(PARSED))
    return extracted.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull()).drop(_RECORD)


# Why a line is not a record, tested in this order; the first that applies is the reason.
MALFORMED_REASONS = (
    "null",
    "blank",
    "byte_order_mark",
    "markup",
    "top_level_array",
    "not_an_object",
    "trailing_content",
    "non_standard_json",
    "cut_off_or_invalid",
)


def malformed_reason(value: Column) -> Column:
    """Why a malformed line is not a record (apply only to lines that are not records).

    Leading and trailing JSON white space is ignored. An object followed by anything is
    ``trailing_content``; an object that only a lenient reader accepts (single quotes, raw control
    characters in strings) is ``non_standard_json``; everything else starting with a brace is cut off
    or otherwise invalid.
    """
    body = F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    lenient = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(body == "", F.lit("blank"))
        .when(value.startswith("\ufeff"), F.lit("byte_order_mark"))
        .when(body.startswith("<"), F.lit("markup"))
        .when(body.startswith("["), F.lit("top_level_array"))
        .when(~body.startswith("{"), F.lit("not_an_object"))
        .when(F.try_parse_json(value).isNotNull(), F.lit("trailing_content"))
        .when(lenient == 1, F.lit("non_standard_json"))
        .otherwise(F.lit("cut_off_or_invalid"))
    )


def first_copy_per_key(df: DataFrame, key_col: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per non-null ``key_col``: the first by ``order_cols``; null keys are all kept.

    Adds ``n_copies``, the rows sharing the key. The ``row_number() = 1`` filter plans a window group
    limit that keeps one row per key in each task before the shuffle, so a key repeated across a
    third of all rows reaches the final sort as one row per task. Copy counts come from a separate
    map-side-combined count joined on the key (both sides have one row per key). ``df`` is read
    twice, so pass a written table.
    """
    keyed = df.filter(F.col(key_col).isNotNull())
    order = Window.partitionBy(key_col).orderBy(*[F.col(c).asc() for c in order_cols])
    first = keyed.withColumn("__rank", F.row_number().over(order)).filter(F.col("__rank") == 1).drop("__rank")
    copies = keyed.groupBy(key_col).agg(F.count(F.lit(1)).alias("n_copies"))
    unkeyed = df.filter(F.col(key_col).isNull()).withColumn("n_copies", F.lit(1).cast("long"))
    return first.join(copies, key_col).select(*df.columns, "n_copies").unionByName(unkeyed)


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of each landed line; copies of a line are equal in every column.

    Because copies are whole-row equal, ``distinct`` gives one row per line id. It plans as a hash
    aggregate on all columns, combined map-side before the exchange, whereas deduplicating on the id
    alone would carry the other columns through ``first`` and force a sort-based aggregate. The
    exchange hashes whole rows, so a redelivered file spreads over all partitions.
    """
    return df.distinct()
