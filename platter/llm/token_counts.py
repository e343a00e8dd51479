"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections apart would give other tokens at their edges. Here the whole document is encoded
once, every token keeps its place in the text, and the sorted tokens are joined to the sections by
position. A rule says who gets a token that lies across an edge:

``start``   the section that holds its first byte
``middle``  the section that holds its middle byte
``share``   every section it touches, in proportion to the bytes there
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platter.llm.common import per_text, table

RULES = ("start", "middle", "share")
#: How the rank files' vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SECTION = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_COUNTED = pa.struct([("n_tokens", pa.int64()), ("section_tokens", pa.list_(pa.float64()))])


class OffsetEncoder:
    """Encodes texts with a byte-level vocabulary and keeps where each token ends."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("offsets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def edges(self, text: str) -> np.ndarray:
        """Byte positions between the tokens, from 0 to the length of the text."""
        return np.concatenate([[0], np.cumsum(self.lengths[self.encoding.encode_ordinary(text)])])


def tokens_before(edges: np.ndarray, at: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens the rule counts before each byte position."""
    if rule == "share":
        return np.interp(at, edges, np.arange(len(edges)))
    first, size = edges[:-1], np.diff(edges)
    return np.searchsorted(first if rule == "start" else first + (size - 1) // 2, at).astype(float)


def section_counter(spark: SparkSession, rank_file: str, rule: str = "start"):
    """Column function of a text and its sections: all tokens, and the tokens of each section in order.

    Sections are structs with start and end in characters, end exclusive. A null text has no tokens,
    and each of its sections 0; null sections give an empty list.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())  # one vocabulary
    encoder: list[OffsetEncoder] = []

    def count(text: str | None, sections: list[dict] | None) -> dict:
        text, places = text or "", np.array([(s["start"], s["end"]) for s in sections or []], np.int64).reshape(-1, 2)
        edges = encoder[0].edges(text)
        if not text.isascii():
            codes = np.frombuffer(text.encode(), np.uint8)
            places = np.append(np.flatnonzero(codes & 0xC0 != 0x80), len(codes))[np.minimum(places, len(text))]
        before = tokens_before(edges, places.ravel(), rule).reshape(-1, 2)
        return {"n_tokens": len(edges) - 1, "section_tokens": before[:, 1] - before[:, 0]}

    def run(texts: pa.Array, sections: pa.Array) -> pa.Array:
        if not encoder:
            encoder.append(OffsetEncoder(shared.value))
        return pa.array((count(t.as_py(), s.as_py()) for t, s in zip(texts, sections)), type=_COUNTED)

    return F.arrow_udf(run, from_arrow_type(_COUNTED))


def line_sections(text: Column | str) -> Column:
    """Each line of a text as a section, its line break included, so that the lines cover the text."""

    def lines(value: str | None) -> list[dict]:
        out, start = [], 0
        for line in (value or "").split("\n"):
            end = start + len(line) + 1
            out.append({"start": start, "end": end})
            start = end
        if value:
            out[-1]["end"] -= 1
        return [s for s in out if s["end"] > s["start"]] if value else []

    return per_text(lines, pa.list_(_SECTION))(text)


def count_line_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, rule: str = "start") -> DataFrame:
    """Tokens of every document and of each of its lines; the lines' tokens add up to the document's.

    ``tokenizer_dir`` (by default the folder named by TOKENIZER_DIR) holds the vocabulary's rank file.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", line_sections("text").alias("lines"))
    counted = docs.select("doc_id", section_counter(spark, rank_file, rule)("text", "lines").alias("c"))
    return counted.select("doc_id", "c.n_tokens", F.size("c.section_tokens").alias("n_lines"), F.col("c.section_tokens").alias("line_tokens"))
