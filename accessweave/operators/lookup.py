"""Attach contact attributes to relationship endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_endpoint(rows: DataFrame, contacts: DataFrame, endpoint: str, columns: dict[str, str]) -> DataFrame:
    """Left-join ``contacts`` on ``rows[endpoint] == contact_id``, adding ``columns`` (source -> new name).

    A ``_found_<endpoint>`` flag tells whether the contact exists.  ``contacts``
    holds one row per id.  A large employer can be the endpoint of a tenth of
    all rows; adaptive execution splits its partition.
    """
    right = contacts.select(
        F.col("contact_id").alias(endpoint),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
        F.lit(True).alias(f"_found_{endpoint}"),
    )
    return rows.join(right, on=endpoint, how="left")
