"""A join that stays balanced when one key has many rows on both sides.

A large organization can pass on access to a million contacts and be held by
thousands of users.  Both inputs of such a key are small, but their join is
not, and a plain shuffle join makes all of it in one task.  Adaptive execution
doesn't help: it looks at the size of the inputs.  Here the rows of a heavy key
are laid out on a grid: one side picks the row, the other the column, and every
cell is joined on its own.

For the same reason adaptive execution would merge small inputs into a few
tasks again, so a join that makes many rows gets its number of tasks from them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of each side that meet in one cell of the grid, on average.
CELL_SIDE = 1024
CELLS_IN_A_TASK = 4


def _rows_by_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that both sides have, with the number of rows on each and of those that their join makes."""
    count = lambda df, name: df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(name))
    return count(left, "_left").join(count(right, "_right"), on=keys).withColumn("_made", F.col("_left") * F.col("_right"))


def heavy_keys(left: DataFrame, right: DataFrame, keys: list[str], cell_side: int = CELL_SIDE) -> DataFrame:
    """Keys whose join makes more rows than a cell, with the grid's numbers of rows and columns.

    There can't be more of them than output rows / ``cell_side`` squared, which
    keeps the table small enough to broadcast at every size of the output.
    """
    parts = lambda name: F.ceil(F.col(name) / cell_side).cast("int")
    heavy = _rows_by_key(left, right, keys).filter(F.col("_made") > float(cell_side) ** 2)
    return heavy.select(*keys, parts("_left").alias("_rows"), parts("_right").alias("_columns"))


def grid_join(
    left: DataFrame, right: DataFrame, keys: list[str], left_by: Column, right_by: Column, cell_side: int = CELL_SIDE
) -> DataFrame:
    """``left.join(right, keys)``; ``left_by`` and ``right_by`` should vary within a key.

    The cells are always shuffled: the files of ids are small even where their rows would fill the driver.
    Both sides are counted first, so inputs that take long to derive should be stored.
    """
    made = _rows_by_key(left, right, keys).agg(F.sum("_made")).first()[0] or 0
    if made <= cell_side**2:
        return left.hint("merge").join(right, on=keys)
    tasks = math.ceil(made / (CELLS_IN_A_TASK * cell_side**2))
    heavy = F.broadcast(heavy_keys(left, right, keys, cell_side))

    def placed(df: DataFrame, own: str, by: Column, other: str) -> DataFrame:
        size = lambda name: F.coalesce(F.col(name), F.lit(1))
        with_size = df.join(heavy, on=keys, how="left").withColumn(f"{own}_at", F.pmod(F.xxhash64(by), size(own)).cast("int"))
        copies = F.explode(F.sequence(F.lit(0), size(other) - 1))
        return with_size.withColumn(f"{other}_at", copies).drop("_rows", "_columns").repartition(tasks, *keys, *cells)

    cells = ["_rows_at", "_columns_at"]
    rows, columns = placed(left, "_rows", left_by, "_columns"), placed(right, "_columns", right_by, "_rows")
    return rows.hint("merge").join(columns, on=[*keys, *cells]).drop(*cells)
