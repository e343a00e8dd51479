"""Benchmark decontamination: Wu-Manber search for the word windows of a benchmark in documents.

The search strings are all runs of ``window`` consecutive words of the items (a shorter item is
one string). A table of word blocks tells how far the search may jump; where it may not jump, the
block's bucket names the few strings that end in it, and comparing the words settles the match.
Items are searched for in blocks of bounded size, each sent to the executors once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platter.llm.common import table
from platter.session import stored

WINDOW = 10
#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class WuManber:
    """Search tables for strings of ``length`` words each."""

    def __init__(self, length: int, block: int):
        self.length, self.block = length, min(block, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, dict[tuple, set[str]]]] = defaultdict(lambda: defaultdict(dict))

    def add(self, string: tuple, item: str) -> None:
        for end in range(self.block, self.length + 1):
            part = string[end - self.block : end]
            self.shift[part] = min(self.shift.get(part, self.length), self.length - end)
        same_start = self.buckets[string[-self.block :]][string[: self.block]]
        same_start.setdefault(string, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """``(start, end, items)`` of every occurrence, in order."""
        end, length, block = self.length, self.length, self.block
        jump, furthest = self.shift.get, length - block + 1
        while end <= len(words):
            tail = tuple(words[end - block : end])
            if step := jump(tail, furthest):
                end += step
                continue
            start = end - length
            if same_start := self.buckets[tail].get(tuple(words[start : start + block])):
                if items := same_start.get(tuple(words[start:end])):
                    yield start, end, items
            end += 1


def search_tables(items: list[tuple[str, str]], window: int = WINDOW, block: int = 3) -> list[WuManber]:
    """One set of tables per string length, for ``(item, text)`` pairs."""
    tables: dict[int, WuManber] = {}
    for item, text in items:
        words = folded_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, WuManber(length, block)).add(tuple(words[start : start + length]), item)
    return list(tables.values())


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int):
    block, size = [], 0
    rows = benchmark.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
    for item, text in rows.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    found_col: str = "found",
    window: int = WINDOW,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """``docs`` with a struct column: n_words, spans (word positions inside any occurrence) and items.

    Every row of ``docs`` stays, with all its columns; a column already named ``found_col`` is
    replaced. Null or wordless texts contain nothing; items without id, text or words match
    nothing. A benchmark over ``block_chars`` characters is searched for in several passes.
    """
    context = docs.sparkSession.sparkContext
    found = docs.withColumn(found_col, F.lit(None).cast(from_arrow_type(_FOUND)))
    for number, block in enumerate(_item_blocks(benchmark, item_col, item_text_col, block_chars)):
        if number:
            found = stored(found, "benchmark-pass")
        shared = context.broadcast(block)  # at most block_chars characters, or one item
        found = found.withColumn(found_col, _search(shared, window)(text_col, found_col))
    return found


def _search(shared, window: int):
    tables: list[WuManber] = []

    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not tables:
            tables.extend(search_tables(shared.value, window))
        return pa.array((one(t.as_py(), b.as_py()) for t, b in zip(texts, before)), type=_FOUND)

    def one(text: str | None, before: dict | None) -> dict:
        words = folded_words(text)
        spans = [(s["start"], s["end"]) for s in before["spans"]] if before else []
        items = set(before["items"]) if before else set()
        for t in tables:
            for start, end, hit in t.find(words):
                spans.append((start, end))
                items |= hit
        spans = [{"start": s, "end": e} for s, e in joined_spans(spans)]
        return {"n_words": len(words), "spans": spans, "items": sorted(items)}

    return F.arrow_udf(run, from_arrow_type(_FOUND))


def hit_words(found_col: str = "found") -> Column:
    """Number of words inside the found spans."""
    return F.aggregate(f"{found_col}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words shared with benchmark items, and a digest of the items found.

    ``items_sha256`` is the SHA-256 of the sorted item ids joined by commas (of the empty string
    for a clean document); ``contaminated`` is true when any word is hit.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, data_dir, "benchmark")).select("doc_id", "found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, all columns unchanged."""
    found = find_items(docs, table(spark, data_dir, "benchmark"), found_col="_found")
    return found.where(F.size("_found.spans") == 0).select(*docs.columns)
