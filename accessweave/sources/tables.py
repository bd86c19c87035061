"""Readers for the access tables.

Each table is one dataset named ``<name>.parquet`` under a root folder (or any
other format Spark can load).  Reading always applies the declared schema, so
column types never depend on the files.  Any DataFrame of the same shape, for
example a JDBC read of the live database, can be passed to the jobs instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table under its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.format(fmt).schema(schema).load(table_path(root, name))


def empty_text_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read the empty string as NULL in the given text columns."""
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


@dataclass(frozen=True)
class Graph:
    """The contact graph: vertices and the relationship rows linking them."""

    contacts: DataFrame
    relationships: DataFrame


def read_graph(spark: SparkSession, root: str, fmt: str = "parquet") -> Graph:
    """Scan contacts and relationships with only the columns the graph jobs use."""
    contacts = read_table(spark, root, "contacts", fmt).select(
        "contact_id", "contact_type", "display_name", "is_deleted"
    )
    relationships = read_table(spark, root, "relationships", fmt).select(*schemas.GRAPH_RELATIONSHIP_COLUMNS)
    return Graph(contacts, relationships)


def read_principals(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "principals", fmt).select("principal_id", "edit_all")
