"""Rows of CSV files without row numbers keep their order, however the files are divided."""

import pytest

from platter.sources.csv_files import read_numbered_csv, write_ordered_csv


@pytest.mark.parametrize("split", ["300", "10m"])
@pytest.mark.parametrize("files, line_breaks", [(1, False), (3, False), (4, True)])
def test_numbers_follow_files_and_rows(spark, scratch, split, files, line_breaks):
    text = "concat('no ', id, '{}', repeat('x', int(id % 40)))".format("\\n, \"" if line_breaks else ", ")
    rows = spark.range(500).selectExpr("999 - id as place", f"{text} as text", "id")
    write_ordered_csv(rows, f"{scratch}/csv", "place", files, rows_per_file=90)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, split)
    try:
        back = read_numbered_csv(spark, f"{scratch}/csv", rows.drop("place").schema, multi_line=line_breaks).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = [(i + 1, r["text"], r["id"]) for i, r in enumerate(rows.orderBy("place").collect())]
    assert sorted(tuple(r) for r in back) == expected
