"""Rows that are dropped by their id."""

from scrubjay.llm.links import without


def test_rows_with_unwanted_ids_are_left_out(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)], "id long, `a.b` string")
    left = without(rows, spark.createDataFrame([(2,), (4,)], "id long"), "id")
    assert left.columns == rows.columns
    assert sorted(map(tuple, left.collect()), key=repr) == [(1, "a"), (3, None), (None, "d")]
