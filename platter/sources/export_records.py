"""Parse raw CSV export records (one table row per record) into typed track rows.

Each file's record 0 is its header. A record is split with a single regular expression
(quoted fields may hold commas, doubled quotes and newlines), checked for quoting and field
count, and its fields are matched to header names per file, so files with different header
styles or an extra trailing column parse in one pass with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from platter.functions.text import MISSING_TOKENS, parse_flag
from platter.session import stored
from platter.sources.tables import TRACK_ROWS_SCHEMA

# One CSV field: a quoted field with doubled quotes inside, or an unquoted run without , or ".
# Possessive quantifiers keep matching linear on titles thousands of characters long.
FIELD_RE = r'"(?:[^"]++|"")*+"|[^,"]*+'
# \z is the very end: a line break after the last closing quote is text outside the quotes.
RECORD_RE = rf"^(?:{FIELD_RE})(?:,(?:{FIELD_RE}))*+\z"
_SPLIT_RE = rf",({FIELD_RE})"

# Numbers as exports write them. Casts also take forms such as 1.5d, which are no numbers here.
NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

TARGET_COLUMNS = [f.name for f in TRACK_ROWS_SCHEMA.fields]
NUMERIC_TYPES = {
    f.name: f.dataType for f in TRACK_ROWS_SCHEMA.fields if isinstance(f.dataType, (IntegerType, LongType, DoubleType))
}


def split_fields(text: Column) -> Column:
    """Array of unquoted field texts of one CSV record (valid records only)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_SPLIT_RE), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            F.startswith(f, F.lit('"')),
            F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def normalize_header(name: Column) -> Column:
    """Lower-case a header name and turn each space into '_'."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def parsed_records(export: DataFrame) -> DataFrame:
    """Every non-header record with its fields, header names and status flags.

    Columns: file_name, record_no, text, fields (array), names (array of normalised header
    names, the first renamed to row_ord), well_quoted, field_count_ok.
    """
    headers = (
        export.where(F.col("record_no") == 0)
        .select("file_name", split_fields(F.col("text")).alias("_hdr"))
        .select(
            "file_name",
            F.transform(
                "_hdr", lambda n, i: F.when(i == 0, F.lit("row_ord")).otherwise(normalize_header(n))
            ).alias("names"),
        )
    )
    records = export.where(F.col("record_no") > 0)
    # Stored, the headers show Spark their size of one row per file, so it need not shuffle the records.
    joined = records.join(stored(headers, "headers"), "file_name", "left")
    well_quoted = F.col("text").rlike(RECORD_RE)
    fields = F.when(well_quoted, split_fields(F.col("text")))
    return joined.select(
        "file_name",
        "record_no",
        "text",
        fields.alias("fields"),
        "names",
        (F.col("text") != "").alias("non_empty"),
        well_quoted.alias("well_quoted"),
        (F.size(fields) == F.size("names")).alias("field_count_ok"),
    )


def _field(name: str) -> Column:
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _present(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def typed_fields(records: DataFrame) -> DataFrame:
    """Add one column per target column (typed), plus ``_raw_<name>`` texts and ``bad_value``.

    Missing values (empty or a missing token) become null; numbers that do not parse become
    null and set ``bad_value``; so does an explicit flag outside the accepted tokens.
    """
    cols = []
    bad_tests = []
    for f in TRACK_ROWS_SCHEMA.fields:
        raw = _present(_field(f.name))
        cols.append(raw.alias(f"_raw_{f.name}"))
        if f.name in NUMERIC_TYPES:
            text = F.col(f"_raw_{f.name}")
            typed = F.when(text.rlike(NUMBER_RE), text.try_cast(NUMERIC_TYPES[f.name]))
            bad_tests.append(F.col(f"_raw_{f.name}").isNotNull() & typed.isNull())
        elif f.name == "explicit":
            typed = parse_flag(F.col("_raw_explicit"))
            bad_tests.append(F.col("_raw_explicit").isNotNull() & typed.isNull())
        else:
            typed = F.col(f"_raw_{f.name}")
        cols.append((f.name, typed))
    staged = records.select("*", *[c for c in cols if not isinstance(c, tuple)])
    typed_cols = [t.alias(n) for n, t in (c for c in cols if isinstance(c, tuple))]
    bad = F.lit(False)
    for t in bad_tests:
        bad = bad | F.coalesce(t, F.lit(False))
    return staged.select("*", *typed_cols, bad.alias("bad_value"))


def well_formed() -> Column:
    """True for a non-empty, well-quoted record with the header's field count."""
    return F.col("non_empty") & F.col("well_quoted") & F.coalesce(F.col("field_count_ok"), F.lit(False))


def quarantine_reason() -> Column:
    """First reason that applies: empty, bad_quoting, field_count, bad_value; null for good records."""
    return (
        F.when(~F.col("non_empty"), F.lit("empty"))
        .when(~F.col("well_quoted"), F.lit("bad_quoting"))
        .when(~F.coalesce(F.col("field_count_ok"), F.lit(False)), F.lit("field_count"))
        .when(F.col("bad_value"), F.lit("bad_value"))
    )
