"""Column expressions for missing values, flag parsing and performer-name normalisation.

Everything here returns a ``Column`` built from Spark's built-in functions, so it runs inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Text cells read as missing: the empty string plus the default missing-value tokens of the
# common CSV readers that produced the export.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Flag texts accepted as booleans, compared after lower-casing and trimming.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

# One Unicode whitespace character, as Python's ``str.split()``/``\s`` understands it:
# tab to carriage return, the four information separators, next-line and every Z category char.
WS_CLASS = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"

# Collation under which two performer names are the same performer: case and accents ignored.
NAME_COLLATION = "UNICODE_CI_AI"


def is_missing(col: Column | str, data_type: DataType) -> Column:
    """True when the cell is null, NaN (floating columns) or a missing-value token (text columns)."""
    c = F.col(col) if isinstance(col, str) else col
    test = c.isNull()
    if isinstance(data_type, (DoubleType, FloatType)):
        test = test | F.isnan(c)
    if isinstance(data_type, StringType):
        test = test | c.isin(*MISSING_TOKENS)
    return F.coalesce(test, F.lit(True))


def parse_flag(col: Column | str) -> Column:
    """Parse a boolean flag from text: true/t/yes/y/1 and false/f/no/n/0, any case and edge spaces.

    Anything else, missing tokens included, becomes null; ``'False'`` never becomes true.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(strip_ws(c.cast("string")))
    return F.when(key.isin(*TRUE_TOKENS), F.lit(True)).when(key.isin(*FALSE_TOKENS), F.lit(False))


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode whitespace at both ends only; inner runs are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Turn every run of Unicode whitespace into one space and trim both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, WS_CLASS + "+", " "))


def name_pieces(col: Column | str, sep: str = ";") -> Column:
    """Array of normalised, non-empty performer names of a ``sep``-joined list, repeats kept."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, _quote_regex(sep))
    return F.filter(F.transform(parts, collapse_ws), lambda p: p != F.lit(""))


def literal_pieces(col: Column | str, sep: str = ";") -> Column:
    """Array of pieces trimmed of edge whitespace only (inner runs kept), empty pieces dropped."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, _quote_regex(sep))
    return F.filter(F.transform(parts, strip_ws), lambda p: p != F.lit(""))


def name_key(col: Column | str) -> Column:
    """Match key of a performer name: equal for spellings that differ only in case or accents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, NAME_COLLATION)


def truncate_chars(col: Column | str, n: int) -> Column:
    """Keep the first ``n`` characters (code points) of a text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, n)


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)
