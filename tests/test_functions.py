from pyspark.sql import functions as F

from platter.functions.render import plain_double
from platter.functions.text import collapse_ws, name_key, name_pieces, parse_flag, strip_ws


def test_parse_flag(spark):
    values = ["True", "FALSE", " yes ", "n", "1", "0", "t", "2", "?", "N/A", "", None, "False"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", parse_flag("v").alias("p")).collect())
    assert got["True"] is True and got["FALSE"] is False and got[" yes "] is True
    assert got["n"] is False and got["1"] is True and got["0"] is False and got["t"] is True
    assert got["2"] is None and got["?"] is None and got["N/A"] is None and got[""] is None
    assert got["False"] is False


def test_whitespace_rules(spark):
    df = spark.createDataFrame([("  Bo\t\tLi  ",)], "s string")
    row = df.select(collapse_ws("s").alias("c"), strip_ws("s").alias("t")).first()
    assert row["c"] == "Bo Li"
    assert row["t"] == "Bo\t\tLi"


def test_name_pieces_and_key(spark):
    df = spark.createDataFrame([("Zoe; Ana;;ana ;  ",)], "s string")
    assert df.select(name_pieces("s").alias("p")).first()["p"] == ["Zoe", "Ana", "ana"]
    names = spark.createDataFrame([("Zoé",), ("ZOE",), ("Straße",), ("strasse",), ("Øy",), ("oy",)], "n string")
    groups = names.groupBy(name_key("n").alias("k")).agg(F.min("n").alias("m")).collect()
    assert sorted(r["m"] for r in groups) == ["Straße", "ZOE", "oy"]


def test_plain_double(spark):
    values = [0.5, 1e-5, 0.0, 92.0, -9.425, 1.2345e-7, 12345678.9, 1e22, -3e-4]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(plain_double("d")).collect()]
    assert got == ["0.5", "0.00001", "0", "92", "-9.425", "0.00000012345", "12345678.9", "10000000000000000000000", "-0.0003"]
    assert all(float(s) == v for s, v in zip(got, values))
