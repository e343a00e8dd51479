"""Loading twice into the same place leaves identical tables and counts."""

from platter.plans import loading
from platter.plans.catalog import published_catalog


def _snapshot(spark, root):
    return {n: sorted(df.collect()) for n, df in published_catalog(spark, f"{root}/tables").tables().items()}


def test_load_catalog_twice_is_identical(spark, sf0001, scratch):
    first = sorted(loading.load_catalog(spark, sf0001, scratch, db="rerun_a").collect())
    tables = _snapshot(spark, scratch)
    second = sorted(loading.load_catalog(spark, sf0001, scratch, db="rerun_a").collect())
    assert first == second
    assert _snapshot(spark, scratch) == tables
    for name in ("not_null", "unique_keys", "max_length", "foreign_keys"):
        spark.read.parquet(f"{scratch}/audit/{name}")


def test_catalog_refresh_twice_is_identical(spark, sf0001, scratch):
    first = dict(loading.catalog_refresh(spark, sf0001, scratch, db="rerun_b").collect())
    tables = _snapshot(spark, f"{scratch}/catalog")
    second = dict(loading.catalog_refresh(spark, sf0001, scratch, db="rerun_b").collect())
    assert first == second
    assert _snapshot(spark, f"{scratch}/catalog") == tables
    assert first["main"] + first["holdout"] == loading.cleaned_rows(spark, sf0001).count()
    assert first["holdout"] == round(0.2 * (first["main"] + first["holdout"]))
