"""Stored grant snapshots and other versioned job outputs.

A snapshot is written whole into a new version folder, then recorded in an
append-only manifest beside it.  Readers take the latest recorded version, so
a new snapshot replaces the old one entirely: revoked grants cannot survive
in a partition the new run did not touch, and nothing is overwritten in
place.  Old versions stay until retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessweave.workspace import output_root, shuffled_if_large

MANIFEST = "_manifest"
_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)


def grant_snapshot_location(spark: SparkSession, as_of: dt.date, transitive: bool) -> str:
    """Folder of the grant snapshots for one evaluation date and inheritance setting."""
    flag = "true" if transitive else "false"
    return f"{output_root(spark)}/grant_snapshots/as_of={as_of.isoformat()}/transitive={flag}"


def save_version(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``location`` and record it; returns the version folder."""
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:12]}"
    path = f"{location.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = spark.createDataFrame([(version, path, now)], _MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{MANIFEST}")
    return path


def latest_version(spark: SparkSession, location: str) -> str:
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location.rstrip('/')}/{MANIFEST}")
    row = manifest.orderBy(F.col("created_at").desc(), F.col("version").desc()).select("path").first()
    if row is None:
        raise FileNotFoundError(f"no version recorded under {location}")
    return row["path"]


def save_grants(grants: DataFrame, location: str) -> str:
    """Store grants split by level as a new snapshot version."""
    return save_version(grants.select("principal_id", "level", "contact_id"), location, ["level"])


def load_grants(spark: SparkSession, location: str, version_path: str | None = None) -> DataFrame:
    """The latest stored grant snapshot (or a given version) as (principal_id, level, contact_id)."""
    path = version_path or latest_version(spark, location)
    schema = T.StructType(
        [
            T.StructField("principal_id", T.LongType(), True),
            T.StructField("contact_id", T.LongType(), True),
            T.StructField("level", T.StringType(), True),
        ]
    )
    return shuffled_if_large(spark.read.schema(schema).parquet(path).select("principal_id", "level", "contact_id"))
