"""Held-out folds and bounded training samples shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_PER_CLASS = 256


def held_out(id_column: str, folds: int) -> Column:
    """True for documents set aside for testing: remainder 2 of the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == 2, F.lit(False))


def bounded_sample(rows: DataFrame, class_column: str, id_column: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` rows of each class, chosen by a hash of the id, so the choice is repeatable.

    ``rows`` should hold ids and classes only: the sample is then small enough
    to be broadcast when the texts are looked up.
    """
    order = [F.xxhash64(id_column), F.col(id_column)]
    first = lambda df, *groups: df.withColumn("_rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).filter(F.col("_rank") <= per_class).drop("_rank")
    # Ranked in parts first, so that one class never meets in one task as a whole.
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(1), F.col(id_column)), F.lit(PARTS_PER_CLASS)))
    return first(first(parts, class_column, "_part").drop("_part"), class_column)
