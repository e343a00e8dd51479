"""CSV round trip, column clean-up and insert-ignore appends on small made-up tables."""

from pyspark.sql import functions as F

from platter.operators.clean import drop_unnamed_columns, normalize_column_names
from platter.sources.catalog_store import append_new_keys
from platter.sources.csv_files import read_csv, read_csv_inferred, write_csv


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(1, ' lead space', 'comma, "quote"', 'two\nlines', 1.0e-5), (2, 'NA inside NA text', 'None,', 'ü ✓ 日本', 0.1)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d double")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv_inferred(spark, f"{scratch}/out")
    assert dict(inferred.dtypes)["id"] in ("int", "bigint")


def test_column_cleanup(spark):
    df = spark.createDataFrame([(0, 1, "x", None)], "_c0 int, `Unnamed: 0` int, `Track Genre` string, `Unnamed: 21` string")
    out = normalize_column_names(drop_unnamed_columns(df))
    assert out.columns == ["track_genre"]


def test_append_new_keys_first_wins_and_skips_stored(spark, scratch):
    path = f"{scratch}/names"
    first = spark.createDataFrame([("a", 2), ("a", 1), ("b", 3)], "k string, ord int")
    added = append_new_keys(spark, first, path, ["k"], "ord")
    assert sorted(added.collect()) == [("a", 1), ("b", 3)]
    second = spark.createDataFrame([("b", 0), ("c", 5)], "k string, ord int")
    added = append_new_keys(spark, second, path, ["k"], "ord")
    assert added.collect() == [("c", 5)]
    assert spark.read.parquet(path).where(F.col("k") == "b").count() == 1
