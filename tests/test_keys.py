from pyspark.sql import functions as F

from platter.operators.keys import dense_ids, holdout_split, sample_exact


def test_dense_ids_follow_order_without_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    for parts in (1, 3, 16):
        ids = dense_ids(df.repartition(parts), ["k"], "id", num_partitions=parts)
        rows = sorted((r["k"], r["id"]) for r in ids.collect())
        assert [i for _, i in rows] == list(range(1, 5001))


def test_sample_exact_size_and_layout_independence(spark):
    df = spark.range(0, 7777).withColumnRenamed("id", "row_ord")
    a = {r[0] for r in sample_exact(df.repartition(1), 0.2, 42).collect()}
    b = {r[0] for r in sample_exact(df.repartition(13), 0.2, 42).collect()}
    c = {r[0] for r in sample_exact(df, 0.2, 7).collect()}
    assert len(a) == round(0.2 * 7777) == len(b)
    assert a == b
    assert a != c


def test_sample_exact_narrows_with_small_limit(spark):
    from platter.operators.keys import sample_cutoff, in_sample

    df = spark.range(0, 3000).withColumnRenamed("id", "row_ord")
    n, k, cutoff = sample_cutoff(df, 0.3, 42, exact_limit=5)
    assert (n, k) == (3000, 900)
    assert df.where(in_sample(cutoff, 42)).count() == 900


def test_holdout_split_covers_input(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "row_ord")
    s = holdout_split(df, 0.2, 42)
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"holdout": 200, "main": 801}
