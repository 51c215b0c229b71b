from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators.keys import assign_keys, in_key_order


def test_keys_equal_a_global_row_number_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("a"), (F.col("id") % 3).alias("b"))
    expected = {
        (r["a"], r["b"]): r["k"]
        for r in df.select("a", "b", F.row_number().over(Window.orderBy("b", "a")).alias("k")).collect()
    }
    for parts in (1, 3, 16):
        got = {(r["a"], r["b"]): r["k"] for r in assign_keys(df.repartition(parts), "k", ["b", "a"], 0, parts).collect()}
        assert got == expected
    shifted = assign_keys(df, "k", ["b", "a"], start_after=100)
    assert shifted.agg(F.min("k"), F.max("k")).first() == (101, 5100)


def test_few_rows_are_keyed_in_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        stored = in_key_order(spark.range(1000), ["id"])
        assert stored.rdd.getNumPartitions() < 16
        assert assign_keys(spark.range(1000), "k", ["id"]).where("k <> id + 1").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rows_are_numbered_where_they_are_sorted(spark):
    # Made-up rows: null keys come first, and repeated rows get a number each.
    rows = spark.createDataFrame([("b", 2), (None, 1), ("a", None), ("a", 3), ("a", 3), (None, None)], "x string, y int")
    keyed = assign_keys(rows, "k", ["x", "y"], start_after=10)
    assert [tuple(r) for r in keyed.orderBy("k").collect()] == [
        (None, None, 11), (None, 1, 12), ("a", None, 13), ("a", 3, 14), ("a", 3, 15), ("b", 2, 16)
    ]
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan  # that would exchange and sort every row once more
    assert assign_keys(rows.limit(0), "k", ["x", "y"]).isEmpty()
