"""Secret scans: known credential formats, and random-looking strings found by Markov models.

Two character models are learned from labelled strings of all documents: values in known
credential formats (random) and ordinary identifiers (words). A string without a known
format counts as a secret when the random model explains it better, by the mean log-likelihood
ratio per character. Short strings give less evidence and must exceed a greater margin, which also
keeps clear of the ratios that identifiers of other documents reach.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.llm.common import per_text, table

KINDS = ["assign", "access", "hex", "random"]
_FORMATS = {  # kind: pattern, group holding the value, fewest characters of the value
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
_COMPILED = {kind: (re.compile(p, re.ASCII), group, least) for kind, (p, group, least) in _FORMATS.items()}
#: Strings with a letter, and long ones of digits and marks; the rest are numbers, dates and rules.
_STRING = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[0-9+/=_-]*+[A-Za-z]|(?=[+/=_-]*+[0-9])(?=[0-9]*+[+/=_-])[0-9+/=_-]{20})[A-Za-z0-9+/=_-]{8,}+")
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_-]{5,}")
_SIZE = 128  # characters the models know; character 0 marks both ends of a string
_PARTS = 3  # of the documents; the strings of one are judged by models of the others to find the margin
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def known_spans(text: str) -> Iterator[tuple[int, str, int, str]]:
    """``(start, kind, end, value)`` of the known formats, leftmost and non-overlapping per kind."""
    for kind, (pattern, group, least) in _COMPILED.items():
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                yield m.start(), kind, m.end(), m[group]


def _transitions(strings: list[str]) -> np.ndarray:
    """Codes of all neighbouring character pairs; every string begins after and ends before an edge."""
    codes = np.frombuffer("\0".join(["", *strings, ""]).encode("ascii"), np.uint8).astype(np.int64)
    return codes[:-1] * _SIZE + codes[1:]


def _ordinary(text: str, values: list[str]) -> list[str]:
    """Identifiers of a text, without those that are or may be credentials."""
    return [w for w in _IDENTIFIER.findall(text) if len(w) < 20 and w not in values]


def _mean_ratios(ratio: np.ndarray, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of character pairs and mean ratio of each string."""
    pairs = np.array([len(s) + 1 for s in strings])
    return pairs, np.add.reduceat(ratio[_transitions(strings)], np.cumsum(pairs) - pairs) / pairs


def _texts_by_part(docs: DataFrame) -> DataFrame:
    """``text`` and the part of each document, chosen by a checksum of its id."""
    return docs.select("text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % _PARTS, F.lit(0)).cast("int").alias("part"))


def _ratio(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio (random over identifier) of every character pair, from the counts of both labels."""
    by_first = counts.reshape(2, _SIZE, _SIZE) + 0.1
    chance = by_first / by_first.sum(axis=2, keepdims=True)
    return np.log(chance[1] / chance[0]).ravel()


def learn_ratios(docs: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """The ratio of every character pair learned from all documents, and for each part that of the other parts.

    Labels come from the texts themselves: values in a known format are random strings, other
    runs of letters and digits are identifiers. Without examples every ratio is zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((_PARTS, 2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            for text, part in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py() or ""
                values = [value for _, _, _, value in known_spans(text)]
                for label, strings in enumerate([_ordinary(text, values), values]):
                    if strings:
                        seen[part, label] += np.bincount(_transitions(strings), minlength=_SIZE * _SIZE)
        found = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*found, seen[found])], names=["part", "label", "pair", "n"])

    pairs = _texts_by_part(docs).mapInArrow(count, "part long, label long, pair long, n long")
    counts = np.zeros((_PARTS, 2, _SIZE * _SIZE))
    for part, label, pair, n in pairs.groupBy("part", "label", "pair").agg(F.sum("n")).collect():
        counts[part, label, pair] = n  # at most 3 * 2 * 128 * 128 rows
    total = counts.sum(0)
    return _ratio(total), [_ratio(total - own) for own in counts]


def learn_margin(docs: DataFrame, ratios: list[np.ndarray], least: float = 0.5) -> Callable[[np.ndarray], np.ndarray]:
    """Function from a string's number of character pairs to the mean ratio that a secret exceeds.

    It is ``least`` for strings of 20 characters and the same evidence in all for shorter ones, but
    always six standard deviations above the mean of the identifiers in ``docs``. Those of each part
    are measured by its entry in ``ratios``, which was learned from the other parts.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(4)
        for batch in batches:
            for text, part in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py() or ""
                if words := _ordinary(text, [value for _, _, _, value in known_spans(text)]):
                    pairs, mean = _mean_ratios(ratios[part], words)
                    sums += len(words), pairs.sum(), (pairs * mean).sum(), (pairs * mean**2).sum()
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in sums], names=["n", "pairs", "total", "squares"])

    sums = _texts_by_part(docs).mapInArrow(measure, "n double, pairs double, total double, squares double")
    n, pairs, total, squares = (x or 0.0 for x in sums.agg(*map(F.sum, sums.columns)).first())
    mean = total / max(pairs, 1)
    deviation = (max(squares - mean * total, 0) / max(n, 1)) ** 0.5  # of one pair
    return lambda pairs: np.maximum(least * np.maximum(21 / pairs, 1), mean + 6 * deviation / np.sqrt(pairs))


def span_finder(ratio: np.ndarray, margin: Callable[[np.ndarray], np.ndarray]):
    """A function from a text to its secret spans, sorted by start and then by kind.

    Strings outside every known format are kept when their mean ratio exceeds the margin for their length.
    """

    def find(text: str | None) -> list[dict]:
        text = text or ""
        spans = [(start, kind, end) for start, kind, end, _ in known_spans(text)]
        found = list(_STRING.finditer(text))
        if found:
            pairs, mean = _mean_ratios(ratio, [m[0] for m in found])
            known = [(start, end) for start, _, end in spans]
            for i in np.flatnonzero(mean > margin(pairs)):
                at, to = found[i].span()
                if not any(start < to and at < end for start, end in known):
                    spans.append((at, "random", to))
        spans.sort(key=lambda s: (s[0], KINDS.index(s[1])))
        return [{"kind": kind, "start": start, "end": end} for start, kind, end in spans]

    return find


def trained_finder(docs: DataFrame):
    """A span finder whose models and margin are both learned from every document."""
    ratio, of_others = learn_ratios(docs)
    return span_finder(ratio, learn_margin(docs, of_others))


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def secret_report(spans_col: str = "spans") -> list[Column]:
    """Counts of the known formats, a digest of their spans, and all spans as text."""
    spans = F.col(spans_col)
    kinds = F.transform(spans, lambda s: s["kind"])
    others = {kind: F.size(F.array_remove(kinds, kind)) for kind in _FORMATS}
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{kind}") for kind, n in others.items()]
    known = F.filter(spans, lambda s: s["kind"] != "random")
    return [*counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(spans).alias("spans")]


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known formats, and every span found.

    Spans read ``kind:start:end`` in characters, end exclusive. Null and empty texts have none.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    find = per_text(trained_finder(docs), pa.list_(_SPAN))
    return docs.select("doc_id", find("text").alias("spans")).select("doc_id", *secret_report())


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; no row goes, and a null text stays null.

    ``n_chars`` is counted anew where there is such a column.
    """
    find = trained_finder(docs.select("doc_id", "text"))

    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for span in find(text):
            if span["start"] >= done:
                parts += [text[done : span["start"]], "[secret]"]
            done = max(done, span["end"])
        return "".join(parts) + text[done:]

    masked = docs.withColumn("text", per_text(mask, pa.string())("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
