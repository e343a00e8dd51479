"""What to aim for in each genre: a production brief, and how its figures move from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platter.operators.analytics import exact_percentiles, long_features, pearson
from platter.plans.catalog import Catalog, catalog_of, published_catalog
from platter.plans.loading import publish_catalog
from platter.session import new_work_dir, stored
from platter.sources.tables import AUDIO_FEATURES, track_refresh

TOP_SHARE = 0.75


def _per_feature(values: dict[str, Column]) -> Column:
    """An array of ``(feature, value)`` from one aggregate per feature."""
    return F.array(*[F.struct(F.lit(f).alias("feature"), v.alias("value")) for f, v in values.items()])


def _varied_correlation(feature: str) -> Column:
    """Correlation with popularity; null where either side has one value only."""
    both = F.col("popularity").isNotNull()
    varied = (F.min(F.when(both, F.col(feature))) < F.max(F.when(both, F.col(feature)))) & (F.min("popularity") < F.max("popularity"))
    return F.when(varied, F.round(pearson(feature, "popularity"), 6))


def top_feature_means(tracks: DataFrame, groups: list[str]) -> DataFrame:
    """``(groups, feature, target_value)``: feature means of each group's most popular quarter, ties included."""
    bounds = exact_percentiles(tracks, groups, "popularity", {"_bound": TOP_SHARE}).drop("tracks")
    top = tracks.join(bounds, groups).where(F.col("popularity") >= F.col("_bound"))
    means = top.groupBy(*groups).agg(_per_feature({f: F.avg(f) for f in AUDIO_FEATURES}).alias("_m"))
    return means.select(*groups, F.inline("_m")).withColumnRenamed("value", "target_value")


def genre_briefs(cat: Catalog) -> DataFrame:
    """Per genre and audio feature: popularity, its correlation with the feature, typical and target value."""
    tracks = cat.track.join(cat.genre, "genre_id").select("genre_name", "popularity", "explicit", *AUDIO_FEATURES)
    group = ["genre_name"]
    summary = tracks.groupBy(*group).agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg(F.when(F.col("explicit"), F.col("popularity"))).alias("explicit_popularity"),
        F.avg(F.when(~F.col("explicit"), F.col("popularity"))).alias("other_popularity"),
        _per_feature({f: _varied_correlation(f) for f in AUDIO_FEATURES}).alias("_r"),
    )
    summary = summary.select(*summary.columns[:-1], F.inline("_r")).withColumnRenamed("value", "correlation")
    values = long_features(tracks, group, AUDIO_FEATURES)
    medians = exact_percentiles(values, [*group, "feature"], "value", {"typical_value": 0.5}).drop("tracks")
    keys = [*group, "feature"]
    return summary.join(medians, keys, "left").join(top_feature_means(tracks, group), keys, "left").select(
        *keys, "tracks", "mean_popularity", "explicit_popularity", "other_popularity", "correlation", "typical_value", "target_value"
    )


def production_brief(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load and store the catalog once, then write the briefs of all genres from the stored tables alone."""
    out_dir = out_dir or new_work_dir(spark, "brief")
    publish_catalog(spark, catalog_of(spark, data_dir), f"{out_dir}/tables")
    return stored(genre_briefs(published_catalog(spark, f"{out_dir}/tables")), "brief")


def monthly_popularity(track: DataFrame, refresh: DataFrame) -> DataFrame:
    """``(month, track_id, popularity)`` of every catalog track available at each month's end.

    Observations are first reduced to one row per track and month; redelivered ones are equal and
    change no last value. Values then carry over to later
    months within a track, so the largest group is the number of months.
    """
    month = F.trunc(F.to_utc_timestamp("fetched_at", F.current_timezone()), "month")
    obs = refresh.withColumn("month", month)
    version = F.struct("fetched_at", "refresh_id")
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), version)).alias(f"_{c}")
    seen = obs.groupBy("track_id", "month").agg(last("popularity"), last("status"))
    months = stored(obs.select("month").distinct(), "months")
    calendar = months.agg(F.array_sort(F.collect_set("month")).alias("_months"))
    grid = track.select("track_id", "popularity").join(F.broadcast(calendar)).select("track_id", "popularity", F.explode("_months").alias("month"))
    so_far = Window.partitionBy("track_id").orderBy("month")
    carried = grid.join(seen, ["track_id", "month"], "left").select(
        "month", "track_id",
        F.coalesce(F.last("_popularity", ignorenulls=True).over(so_far), "popularity").alias("popularity"),
        F.last("_status", ignorenulls=True).over(so_far).alias("_status"),
    )
    return carried.where(F.coalesce("_status", F.lit("")) != "removed").drop("_status")


def genre_month_trends(cat: Catalog, refresh: DataFrame) -> DataFrame:
    """Per month, genre and audio feature: size, popularity rank and the sound of the most popular tracks."""
    sound = cat.track.join(cat.genre, "genre_id").select("track_id", "genre_name", *AUDIO_FEATURES)
    tracks = stored(monthly_popularity(cat.track, refresh).join(sound, "track_id"), "month-tracks")
    groups = ["month", "genre_name"]
    sizes = tracks.groupBy(*groups).agg(F.count(F.lit(1)).cast("long").alias("tracks"), F.avg("popularity").alias("mean_popularity"))
    # One row per genre and month: the window over a month spans its genres.
    by_popularity = Window.partitionBy("month").orderBy(F.desc(F.round("mean_popularity", 6)))
    ranked = sizes.withColumn("popularity_rank", F.rank().over(by_popularity))
    before = Window.partitionBy("genre_name", "feature").orderBy("month")
    months = tracks.select("month").distinct().withColumn("_no", F.row_number().over(Window.orderBy("month")))
    rows = ranked.join(top_feature_means(tracks, groups), groups).join(F.broadcast(months), "month")
    follows = F.lag("_no").over(before) == F.col("_no") - 1
    return rows.select(
        *groups, "feature", "tracks", "mean_popularity", "popularity_rank", "target_value",
        F.when(follows, F.lag("target_value").over(before)).alias("previous_value"),
    )


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, which genres gain popularity and how their most popular tracks sound; written as a table."""
    return stored(genre_month_trends(catalog_of(spark, data_dir), track_refresh(spark, data_dir)), "trends")
