"""Render values as text the same way on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_double(col: Column | str) -> Column:
    """A double as plain decimal text with the fewest digits that read back as the same value.

    Spark renders doubles with Java's shortest round-trip digits but switches to an exponent
    outside [1e-3, 1e7): ``1.0E-5``. This expands the exponent (``0.00001``) and drops a
    trailing ``.0`` (``92``), with no Python in the loop.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    mant = F.substring_index(s, "E", 1)
    expo = F.substring_index(s, "E", -1).cast("int")
    neg = F.startswith(mant, F.lit("-"))
    unsigned = F.regexp_replace(mant, "^-", "")
    digits0 = F.regexp_replace(F.regexp_replace(unsigned, r"\.", ""), "0+$", "")
    digits = F.when(digits0 == "", F.lit("0")).otherwise(digits0)
    point = expo + F.lit(1)
    nd = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= nd, F.concat(digits, F.repeat(F.lit("0"), point - nd)))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    sci = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), expanded)
    plain = F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.contains(s, F.lit("E")) & ~F.contains(s, F.lit("Infinity")), sci)
        .when(F.contains(s, F.lit(".")), plain)
        .otherwise(s)
    )
