"""Fingerprints of texts that can be merged and compared at any ratio of lengths.

A text's shingles are hashed, and every hash in a fixed share of the hash range is kept. The sketch
grows with the text: what part of a short text lies in a long one can be told as well as how alike
two texts of one length are, and the sketch of two texts together is the union of theirs. Everything
is a column expression of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platter.llm.common import bind

WIDTH = 5
SHARE = 0.125
_GAP = r"[\x20\x09-\x0D]+"


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _kept(hashes: Column, share: float) -> Column:
    """The hashes in the lowest ``share`` of the range, in order; if there are none, the smallest."""
    bound = F.lit(int(-(2**63) + share * 2**64))
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < bound)))
    return F.when(F.size(low) > 0, low).otherwise(F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull()))


def sketch(text: Column | str, width: int = WIDTH, share: float = SHARE) -> Column:
    """The kept hashes of a text's shingles of ``width`` words, as a sorted array.

    Words are what ASCII white space separates; a text of fewer words is one shingle. A text none of
    whose hashes lies in the kept share keeps its smallest, so only texts without words (null and
    empty ones among them) have an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(_column(text), F.lit("")), _GAP), "")

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
        short = F.filter(F.array(F.xxhash64(w)), lambda h: F.size(w) > 0)
        return F.when(F.size(w) >= width, windows).otherwise(short)

    return bind(bind(words, shingles), lambda hashes: _kept(hashes, share))


def merged(a: Column | str, b: Column | str, share: float = SHARE) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    return bind(F.array_union(_column(a), _column(b)), lambda hashes: _kept(hashes, share))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 for two texts without words."""
    a, b = _column(a), _column(b)
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common.cast("double"), (F.size(a) + F.size(b) - common).cast("double")), F.lit(1.0))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for a text without words."""
    a, b = _column(a), _column(b)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)).cast("double"), F.size(a).cast("double")), F.lit(1.0))


def as_text(a: Column | str) -> Column:
    """A sketch as one string: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(_column(a), lambda h: F.lpad(F.hex(h), 16, "0")), "")
