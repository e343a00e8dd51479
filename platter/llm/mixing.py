"""Mixing sources to target weights by systematic sampling.

Each source gets a target size; each of its documents then expects ``target / source size``
copies. Along the documents of a source, ordered by size, those expectations are summed up from
one random offset, and a document is emitted once for every whole number that its step crosses.
Expected copies are whole multiples of 2**-24, so sums are exact and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platter.llm.common import WORD, table
from platter.operators.keys import dense_ids
from platter.session import stored

_UNIT = 1 << 24


def source_targets(
    sizes: DataFrame, source_col: str, size_col: str, weights: Sequence[float], share: float, most_copies: float
) -> DataFrame:
    """One row per source: n_docs, docs_before, source_size and target.

    Sources take the weights in turn by name (null last) and divide ``share`` times the total
    size in proportion to them. No target exceeds ``most_copies`` times its source's size; what is
    cut there goes to the other sources by weight, until none is above.
    """
    by_name = Window.orderBy(F.col(source_col).asc_nulls_last())  # windows over one row per source
    totals = sizes.groupBy(source_col).agg(F.count(F.lit(1)).alias("n_docs"), F.sum(size_col).alias("source_size"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    named = totals.select(
        "*",
        F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")).alias("_weight"),
        (F.coalesce(F.sum("n_docs").over(by_name), F.lit(0)) - F.col("n_docs")).alias("docs_before"),
        (F.col("source_size") * F.lit(float(most_copies))).alias("_most"),
    )
    # Sources reach their limit in order of limit per weight. Those that do form the longest run of
    # sources whose limit is below what the rest of the total gives them.
    by_limit = Window.orderBy(F.col("_most") / F.col("_weight"), F.col(source_col).asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = named.withColumn("_level", left / weight_left).withColumn(
        "_open", F.col("_most") > F.col("_level") * F.col("_weight")
    )
    level = F.min(F.when(F.col("_open"), F.struct(F.col("_most") / F.col("_weight"), "_level"))).over(everything)
    return levels.withColumn("_final", level["_level"]).select(
        source_col,
        "n_docs",
        "docs_before",
        "source_size",
        F.least("_most", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_most"))).alias("target"),
    )


def systematic_copies(
    sizes: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2.0,
    draws: int = 16,
    seed: int = 7,
) -> DataFrame:
    """Id, source and size of every row with source_size, target and ``copies``, how often the mix takes it.

    Rows may repeat an id; each is a document of its own. A null source is a source like any
    other. Documents of size 0 may be taken but add nothing. Each source's offset is, of ``draws``
    random ones, the one whose documents come nearest to the target. ``sizes`` should be a stored table.
    """
    docs = sizes.select(id_col, source_col, F.coalesce(size_col, F.lit(0)).cast("long").alias(size_col))
    order = F.xxhash64(F.lit(seed), id_col)
    ranked = dense_ids(docs, [F.col(source_col).asc_nulls_last(), F.col(size_col), order, F.col(id_col)], "_rank")
    targets = source_targets(docs, source_col, size_col, weights, share, most_copies)
    targets = targets.withColumnRenamed(source_col, "_source")
    rows = ranked.join(targets, F.col(source_col).eqNullSafe(F.col("_source")))
    expected = F.when(
        F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * F.lit(_UNIT)).cast("long")
    ).otherwise(F.lit(0))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_source", "_draw"), F.lit(_UNIT))
    place = F.col("_rank") - F.col("docs_before")
    copies = lambda offset: F.shiftright(place * F.col("_step") + offset, 24) - F.shiftright(
        (place - 1) * F.col("_step") + offset, 24
    )
    rows = rows.withColumn("_step", expected)
    taken = (
        rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("_draw"))
        .groupBy("_source", "_draw")
        .agg(F.sum(copies(drawn) * F.col(size_col)).alias("_taken"), F.first("target").alias("_aim"))
    )
    offsets = taken.groupBy(F.col("_source").alias("_of")).agg(
        F.min_by(drawn, F.struct(F.abs(F.col("_taken") - F.col("_aim")), "_draw")).alias("_offset")
    )
    return rows.join(offsets, F.col("_source").eqNullSafe(F.col("_of"))).select(
        id_col, source_col, size_col, "source_size", "target", copies(F.col("_offset")).alias("copies")
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size")), "word-counts")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mix takes: size in words, the source's size and target, and words taken.

    The mix holds one and a half times the words of ``documents``, shared among the sources by
    the weights 3, 1, 2 in turn; no document is taken more than twice.
    """
    mixed = systematic_copies(_word_counts(table(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: every document once per copy taken, numbered in ``copy_no`` from 1.

    Rows that share a doc_id are taken equally often, as often as the luckiest of them. A column
    already named ``copy_no`` is replaced.
    """
    docs = docs.drop("copy_no")
    mixed = systematic_copies(_word_counts(docs))
    copies = mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy_no"))
