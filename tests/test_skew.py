"""The grid join gives exactly the plain join, whichever side a key is heavy on."""

import pytest
from pyspark.sql import functions as F

from accessweave.operators import skew


@pytest.mark.parametrize("cell_side", [2, 7, 4096])
def test_grid_join_is_exact(spark, cell_side):
    left = spark.range(0, 200).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    left = left.unionByName(spark.createDataFrame([(7, 1), (7, 1), (8, None), (None, 5)], "k long, v long"))
    right = spark.range(0, 40).select((F.col("id") % 2).alias("k"), F.col("id").alias("w"))
    right = right.unionByName(spark.createDataFrame([(7, 1), (8, 2), (9, 3), (None, 4)], "k long, w long"))
    rows = lambda df: sorted(map(str, df.select("k", "v", "w").collect()))
    assert rows(skew.grid_join(left, right, ["k"], F.col("v"), F.col("w"), cell_side)) == rows(left.join(right, "k"))


def test_grid_follows_the_rows_of_both_sides(spark):
    left = spark.range(0, 100).select((F.col("id") % 2).alias("k"))
    right = spark.createDataFrame([(0,)] * 25 + [(1,)], "k long")
    heavy = skew.heavy_keys(left, right, ["k"], cell_side=10)
    assert [tuple(r) for r in heavy.collect()] == [(0, 5, 3)]


@pytest.mark.parametrize("keys", [1, 40])
def test_small_inputs_that_make_many_rows_are_joined_by_several_tasks(spark, keys):
    rows = lambda name: spark.range(0, 400 * min(keys, 4)).select((F.col("id") % keys).alias("k"), F.col("id").alias(name))
    joined = skew.grid_join(rows("v"), rows("w"), ["k"], F.col("v"), F.col("w"), cell_side=50)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == (400 * min(keys, 4)) ** 2 / keys
    assert len(sizes) > 3 and max(sizes) < sum(sizes) / 2
