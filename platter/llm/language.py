"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte n-grams, weighted by term frequency and inverse
document frequency and scaled to length one. Each language's training vectors are clustered, so a
language can have several kinds of text; a new text takes the language of the centroid with the
greatest cosine. Texts farther from it than its own training texts are marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platter.llm.common import held_out, per_text, table
from platter.session import stored

SLOTS = 4096
UNKNOWN = "und"
#: Blanks every ASCII character that is not a letter.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def ngram_counts(text: str | None) -> np.ndarray:
    """Square roots of the counts of hashed three-byte n-grams of the lower-cased letters."""
    padded = b" " + (text or "").lower().encode().translate(_LETTERS) + b" "
    codes = np.frombuffer(padded, np.uint8).astype(np.uint32)
    grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) if len(codes) > 2 else codes[:0]
    slots = (grams * np.uint32(2654435761)) >> np.uint32(20)
    return np.sqrt(np.bincount(slots, minlength=SLOTS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, started from vectors far from each other, and who is where."""
    chosen = [rows.mean(axis=0)]
    while len(chosen) < min(most, len(rows)) + 1:
        chosen.append(rows[np.argmin(np.max(rows @ np.array(chosen).T, axis=1))])
    centroids, nearest = _unit(np.array(chosen[1:])), None
    while True:
        now = np.argmax(rows @ centroids.T, axis=1)
        if nearest is not None and (now == nearest).mean() > 0.999:
            return centroids, now
        nearest = now
        centroids = np.array([_unit(rows[now == k].mean(axis=0)) if (now == k).any() else c for k, c in enumerate(centroids)])


def _share(sizes: list[int], rows: int) -> int:
    """Most rows to take of each language so that all together give ``rows``; at least one."""
    for i, size in enumerate(sorted(sizes)):
        share = rows // (len(sizes) - i)
        if size > share:
            return max(share, 1)
        rows -= size
    return max([1, *sizes])


def sample_languages(labelled: DataFrame, id_col: str, lang_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows, the same ones on every run: all of rare languages, an equal share of the others."""
    sizes = stored(labelled.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_size")), "languages")
    share = _share([r["_size"] for r in sizes.select("_size").collect()], rows)  # one row per language
    place = F.xxhash64(F.lit("sample"), F.col(id_col))
    # A hash limit leaves somewhat more than the share of each language, of which the first are taken.
    limit = (2 * share + 30) / F.col("_size")
    near = labelled.join(sizes, lang_col).where(place / 2.0**64 + 0.5 <= limit)
    first = F.row_number().over(Window.partitionBy(lang_col).orderBy(place, id_col))
    return near.withColumn("_first", first).where(F.col("_first") <= share).select(*labelled.columns)


def train(labelled: DataFrame, text_col: str, lang_col: str, clusters: int = 3) -> pd.DataFrame:
    """One row per centroid: lang, centroid, least (the lowest usual cosine of its texts) and idf.

    ``labelled`` must be of bounded size: one task reads it. Rows without a language are ignored.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lang", "text"], na_position="first")
        counts = np.stack([ngram_counts(t) for t in rows["text"]])
        idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
        vectors, out = _unit(counts * idf), []
        for lang in rows["lang"].unique():
            own = vectors[(rows["lang"] == lang).to_numpy()]
            centroids, nearest = _clusters(own, clusters)
            for k, centroid in enumerate(centroids):
                near = own[nearest == k] @ centroid
                out.append((lang, centroid, float(np.quantile(near, 0.01)) if len(near) else 1.0, idf))
        return pd.DataFrame(out, columns=["lang", "centroid", "least", "idf"])

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    fitted = rows.groupBy().applyInPandas(fit, "lang string, centroid array<double>, least double, idf array<double>")
    return fitted.toPandas()  # a few rows per language


def guesser(spark: SparkSession, model: pd.DataFrame):
    """Column function giving each text's lang, score (the cosine) and whether it is rejected as too far.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a model.
    """
    langs, least = list(model["lang"]), list(model["least"])
    arrays = (np.array(model["centroid"].to_list(), np.float32), np.array(model["idf"].to_list()[:1], np.float32))
    shared = spark.sparkContext.broadcast(arrays)  # a few centroids per language

    def guess(text: str | None) -> dict:
        if not langs or not any(map(str.isalpha, text or "")):
            return {"lang": UNKNOWN, "score": 0.0, "rejected": True}
        centroids, idf = shared.value
        near = centroids @ _unit(ngram_counts(text) * idf[0])
        k = int(np.argmax(near))
        return {"lang": langs[k], "score": min(max(float(near[k]), 0.0), 1.0), "rejected": bool(near[k] < least[k])}

    return per_text(guess, _GUESS)


def identify_languages(spark: SparkSession, data_dir: str, train_rows: int = 4_000) -> DataFrame:
    """Predicted language of every document, learned from about ``train_rows`` labelled ones of all languages.

    ``held_out`` marks the third of documents never used for training. ``rejected`` marks texts
    unlike those learned from; their nearest language is still given.
    """
    docs = table(spark, data_dir, "documents")
    known = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id")).select("doc_id", "text", "lang")
    model = train(sample_languages(known, "doc_id", "lang", train_rows), "text", "lang")
    guessed = docs.select("doc_id", held_out("doc_id").alias("held_out"), guesser(spark, model)("text").alias("g"))
    return guessed.select("doc_id", "held_out", F.col("g.lang").alias("lang_pred"), "g.score", "g.rejected")
