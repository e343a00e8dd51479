"""Quality rules: word statistics of texts, and robust multivariate outliers among them.

Beside fixed limits, a document is judged against documents of its own language and source. Their
statistics are described by a minimum-covariance-determinant estimate: the mean and covariance of
the most central three quarters, found by repeated concentration steps from several starts, so that
junk does not widen the description of what is normal. Documents at a large Mahalanobis distance are rejected.
Everything runs as built-in column expressions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.llm.common import WORD, bind, table
from platter.session import stored

_WINDOW = 5
#: Statistic vector and the smallest spread assumed for each entry, so that a statistic which is
#: the same in nearly all documents does not turn every small difference into an outlier.
FEATURES = {
    "word_length": ("(word_chars + 100) / (n_words + 20)", 0.25),
    "symbols": ("ln(1 + n_symbols / (n_words + 20))", 0.05),
    "repeated": ("n_repeat_words / (n_words + 20)", 0.05),
    "same_lines": ("ln(1 + 10 * n_dup_lines / (n_words + 20))", 0.05),
}
_CENTRAL = 0.75
#: Starting estimates of each group, steps that all of them make, and rows in those drawn at random.
_STARTS = 14
_FIRST_STEPS = 2
_FEW = 5
_MOST_SENT = 20_000
#: Ratio of a normal distribution's covariance to that of its central three quarters, in 4 dimensions.
_CONSISTENCY = 1.48


def _repeated_words(words: Column) -> Column:
    """Words inside any window of five words that occurs at least twice."""
    last = F.size(words) - _WINDOW
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(_WINDOW))))

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(
            places,
            lambda p: F.filter(
                F.transform(p, lambda x, k: F.when((F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]), x["i"])),
                lambda i: i.isNotNull(),
            ),
        )
        gaps = bind(
            F.sort_array(twice),
            lambda p: F.transform(p, lambda i, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(_WINDOW)))),
        )
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    return F.when(last < 1, F.lit(0)).otherwise(
        bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def word_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    of_words = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    same = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return bind(
        of_words,
        lambda w: F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            same.cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def _group(keys: list[str]) -> Column:
    """Number of a row's group by some of the keys; null is a value like any other."""
    return F.xxhash64(F.lit(len(keys)), *(F.coalesce(F.concat(F.lit("="), F.col(k)), F.lit("")) for k in keys))


def _factored(estimates: DataFrame, floors: list[float], scale: float = 1.0) -> DataFrame:
    """Replace the covariance ``c_i_j`` by its Cholesky factor ``l_i_j`` and add ``_volume``, half its log determinant."""
    p = range(len(floors))
    for i in p:
        for j in range(i + 1):
            left = F.col(f"c_{i}_{j}") * scale + (floors[i] ** 2 if i == j else 0)
            for k in range(j):
                left = left - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(left, F.lit(1e-12))) if i == j else left / F.col(f"l_{j}_{j}"))
    return estimates.withColumn("_volume", sum((F.log(f"l_{i}_{i}") for i in p[1:]), F.log("l_0_0")))


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance from the estimate's mean, by forward substitution in its Cholesky factor."""
    solved: list[Column] = []
    for i, f in enumerate(features):
        rest = F.col(f) - F.col(f"m_{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _moments(values: list[str]) -> list[Column]:
    """Aggregates for mean ``m_i`` and covariance ``c_i_j``."""
    p = range(len(values))
    return [*(F.avg(values[i]).alias(f"m_{i}") for i in p), *(F.covar_pop(values[i], values[j]).alias(f"c_{i}_{j}") for i in p for j in range(i + 1))]


def _with_group(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Join rows with a stored table of one row per group; few groups go to every task, so large ones are not sent to one."""
    return rows.join(F.broadcast(groups) if groups.count() <= _MOST_SENT else groups, on)


def _first_guesses(rows: DataFrame, features: list[str], floors: list[float]) -> DataFrame:
    """For each group several starting estimates, so that not all of them are drawn to a cluster of outliers.

    Two lie around the medians, with the covariance of squashed values and that of directions alone.
    The others are mean and covariance of a few rows each, drawn by checksum.
    """
    p = range(len(features))
    quartiles = rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_rows"), *(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, f in enumerate(features))
    )
    spread = [F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(floors[i])).alias(f"s_{i}") for i in p]
    middle = stored(quartiles.select("_group", "_rows", *(F.col(f"q_{i}")[1].alias(f"q_{i}") for i in p), *spread), "middle")
    scaled = _with_group(rows, middle, ["_group"]).select("_group", "_rows", *(((F.col(f) - F.col(f"q_{i}")) / F.col(f"s_{i}")).alias(f"z_{i}") for i, f in enumerate(features)))
    scaled = scaled.withColumn("_length", F.sqrt(sum((F.col(f"z_{i}") ** 2 for i in p), F.lit(1e-12))))
    drawn = lambda s: F.pmod(F.xxhash64(F.lit(s), *(f"z_{i}" for i in p)), F.lit(1_000_000)) < 1_000_000 * _FEW / F.col("_rows")
    guess = lambda s, value: F.struct(F.lit(s).alias("_start"), *(value(F.col(f"z_{i}")).alias(f"u_{i}") for i in p))
    guesses = [guess(0, F.tanh), guess(1, lambda z: z / F.col("_length"))]
    guesses += [F.when(drawn(s), guess(s, lambda z: z)) for s in range(2, _STARTS)]
    values = scaled.select("_group", F.explode(F.array(*guesses)).alias("_u")).where("_u is not null").select("_group", "_u.*")
    found = values.groupBy("_group", "_start").agg(*_moments([f"u_{i}" for i in p])).join(middle, "_group")
    centre = [(F.col(f"q_{i}") + F.when(F.col("_start") > 1, F.col(f"m_{i}") * F.col(f"s_{i}")).otherwise(0)).alias(f"m_{i}") for i in p]
    shape = [(F.col(f"c_{i}_{j}") * F.col(f"s_{i}") * F.col(f"s_{j}")).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)]
    return stored(_factored(found.select("_group", "_start", *centre, *shape), floors), "estimates")


def _concentrated(rows: DataFrame, estimates: DataFrame, features: list[str], floors: list[float]) -> DataFrame:
    """The next estimates: mean and covariance of the rows nearest to each."""
    each = ["_group", "_start"]
    measured = _with_group(rows, estimates, ["_group"]).select(*each, *features, _distance(features).alias("_d"))
    limits = stored(measured.groupBy(*each).agg(F.percentile_approx("_d", _CENTRAL, 1000).alias("_limit"), F.count(F.lit(1)).alias("_rows")), "limits")
    central = _with_group(measured, limits, each).where("_d <= _limit").groupBy(*each).agg(F.first("_rows").alias("_rows"), *_moments(features))
    return stored(_factored(central, floors, _CONSISTENCY), "estimates")


def _robust_groups(rows: DataFrame, features: list[str], floors: list[float]) -> DataFrame:
    """Per group its number of rows, and mean ``m_i`` and covariance ``c_i_j`` of the central rows with the least determinant.

    After a few steps from every start, only the start with the least determinant goes on.
    """
    estimates = _first_guesses(rows, features, floors)
    for _ in range(_FIRST_STEPS):
        estimates = _concentrated(rows, estimates, features, floors)
    best = estimates.groupBy("_group").agg(F.min_by(F.struct(*estimates.columns), F.struct("_volume", "_start")).alias("_best"))
    estimates, volume = stored(best.select("_best.*"), "estimates"), None
    while True:
        estimates = _concentrated(rows, estimates, features, floors)
        now = estimates.agg(F.avg("_volume")).first()[0]
        # Each step shrinks the determinants until the central rows stay the same.
        if now is None or volume is not None and now > volume - 1e-3:
            return estimates
        volume = now


def mahalanobis_distances(
    df: DataFrame, keys: list[str], features: dict[str, float], distance_col: str = "distance", prior_rows: int = 50
) -> DataFrame:
    """``df`` with the squared distance of every row from the robust centre of its group.

    ``features`` maps numeric, non-null columns to their least spread. ``df`` should be a stored
    table. Groups are estimated on every level of the keys. Each estimate is drawn towards that of
    the next wider group as if ``prior_rows`` rows of that one belonged to it, so the description
    of a group changes smoothly with its size and a single row is judged by the wider group.
    """
    names, floors = list(features), list(features.values())
    moments = [*(f"m_{i}" for i in range(len(names))), *(f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1))]
    levels = [keys[:n] for n in range(len(keys) + 1)]
    rows = stored(df.select(F.explode(F.array(*map(_group, levels))).alias("_group"), *names), "grouped")
    found = _robust_groups(rows, names, floors)
    wider = found.where(F.col("_group") == _group([])).drop("_rows")
    for narrow, level in zip(levels, levels[1:]):
        links = df.select(_group(level).alias("_group"), _group(narrow).alias("_wider")).distinct()
        above = wider.select(F.col("_group").alias("_wider"), *(F.col(c).alias(f"w_{c}") for c in moments))
        own = F.col("_rows") / (F.col("_rows") + prior_rows)
        drawn = [(own * F.col(c) + (1 - own) * F.col(f"w_{c}")).alias(c) for c in moments]
        wider = stored(links.join(found, "_group").join(above, "_wider").select("_group", *drawn), "groups")
    final = stored(_factored(wider, floors, _CONSISTENCY), "groups")
    own_columns = [F.col(f"_row.{c}").alias(c) for c in df.columns if c != distance_col]
    judged = _with_group(df.select(F.struct(*df.columns).alias("_row"), _group(keys).alias("_group"), *names), final, ["_group"])
    return judged.select(*own_columns, _distance(names).alias(distance_col))


def judge_documents(spark: SparkSession, data_dir: str, limit: float = 25.0) -> DataFrame:
    """Word statistics of every document, the fixed limits it breaks, and whether it is kept.

    ``base_failed``: under 10 words, or over 20% of the words in repeated five-word windows. Of the
    others, those are kept whose squared distance from their language and source is at most
    ``limit`` (five standard deviations). Null texts have no words and fail.
    """
    docs = table(spark, data_dir, "documents")
    counted = docs.select("doc_id", "lang", "source", word_statistics(F.col("text")).alias("s"))
    stats = stored(counted.select("doc_id", "lang", "source", "s.*"), "word-statistics").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    vectors = stats.select("*", *(F.expr(f"double({e})").alias(name) for name, (e, _) in FEATURES.items()))
    judged = mahalanobis_distances(
        vectors.where("not base_failed"), ["lang", "source"], {name: floor for name, (_, floor) in FEATURES.items()}
    )
    failed = vectors.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept"),
        "distance",
    )
