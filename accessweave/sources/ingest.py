"""Load raw exports under a declared schema, quarantine unusable rows and store clean tables.

Both jobs read the files with the declared schema (nothing is inferred),
read empty text as NULL, and write two tables: the clean rows and the
quarantined ones.  Every step is a shuffle keyed on the row id, so no key
ever gathers more rows than it has copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessweave.sources import schemas, snapshots
from accessweave.sources.tables import empty_text_as_null, read_table
from accessweave.workspace import new_folder, shuffled_if_large


@dataclass
class Ingested:
    clean: DataFrame
    quarantine: DataFrame


def _split(rows: DataFrame, key: str, usable: Column, columns: list[str]) -> Ingested:
    """``usable`` rows whose ``key`` is theirs alone, and all others.

    Rows without a key are set aside before rows are counted by key, so they never meet in one task.
    """
    keyed = rows.filter(F.col(key).isNotNull()).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    good = usable & (F.col("_n") == F.lit(1))
    keyless = rows.filter(F.col(key).isNull()).select(*columns)
    return Ingested(keyed.filter(good).select(*columns), keyed.filter(~good).select(*columns).unionByName(keyless))


def clean_contacts(raw: DataFrame) -> Ingested:
    """Contacts with one row per id; NULL or repeated ids (all copies) go to quarantine."""
    rows = empty_text_as_null(raw, ["contact_type", "display_name", "external_identifier"])
    return _split(rows, "contact_id", F.lit(True), [f.name for f in schemas.CONTACTS.fields])


def clean_relationships(raw: DataFrame) -> Ingested:
    """Relationships with exact repeats collapsed; keyless or conflicting ids go to quarantine."""
    rows = empty_text_as_null(raw.distinct(), ["description"])
    whole = F.col("contact_id_a").isNotNull() & F.col("contact_id_b").isNotNull() & F.col("relationship_type_id").isNotNull()
    return _split(rows, "relationship_id", whole, [f.name for f in schemas.RELATIONSHIPS.fields])


def _store(spark: SparkSession, result: Ingested, name: str, location: str | None) -> DataFrame:
    where = location or new_folder(spark, f"ingest_{name}")
    path = snapshots.save_version(result.clean, f"{where}/{name}")
    snapshots.save_version(result.quarantine, f"{where}/{name}_quarantine")
    return shuffled_if_large(spark.read.schema(result.clean.schema).parquet(path))


def ingest_contacts(spark: SparkSession, root: str, location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean the raw contact export and store it; returns the stored clean table."""
    return _store(spark, clean_contacts(read_table(spark, root, "contacts", fmt)), "contacts", location)


def ingest_relationships(
    spark: SparkSession, root: str, location: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Clean the raw relationship export and store it; returns the stored clean table."""
    return _store(spark, clean_relationships(read_table(spark, root, "relationships", fmt)), "relationships", location)
