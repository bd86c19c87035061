"""Where jobs keep intermediate and output tables.

All of it lives under the shared folder the cluster names in
``spark.checkpoint.dir``: reliable checkpoints cut lineage there, and job
outputs are written below it unless the caller passes an explicit location.
Nothing is kept on a machine-local disk, so a lost executor only costs a
recomputation of its tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.accessweave.outputDir"
# Tables written by materialize with more rows than this are never broadcast.
FEW_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raise if there is none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared, reliable location "
            "(for example an object-store or HDFS path)."
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder that receives job outputs unless a job is given its own path."""
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/accessweave-output"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def shuffled_if_large(stored: DataFrame) -> DataFrame:
    """``stored`` such that its joins shuffle it if it has many rows.

    Ids compress so well that a file of a few MB can hold rows of a GB.  Spark
    judges tables by their files and would send these rows through the driver to
    every executor.  Counting reads file footers only.
    """
    return stored.hint("merge") if stored.count() > FEW_ROWS else stored


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint but runs a single job, and
    the read-back carries file statistics for adaptive planning.  A lost
    executor cannot lose the data: it lives in shared storage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/accessweave-materialized/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return shuffled_if_large(spark.read.schema(df.schema).parquet(path))


class Scratch:
    """Intermediate tables of one run, each written once below the shared checkpoint folder.

    The folder is named by this object and fresh, so :meth:`keep_last` and
    :meth:`clear` can only remove tables that the run wrote itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = f"{checkpoint_root(spark).rstrip('/')}/accessweave-materialized/{name}-{uuid.uuid4().hex}"
        self._written = 0
        self._kept: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and read it back: lineage is cut and the data survives lost executors."""
        path = f"{self._folder}/{self._written}"
        self._written += 1
        df.write.mode("errorifexists").parquet(path)
        self._kept.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_last(self, tables: int) -> None:
        """Remove all but the last ``tables`` tables; nothing may still need the others."""
        gone, self._kept = self._kept[: len(self._kept) - tables], self._kept[len(self._kept) - tables :]
        for path in gone:
            target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)

    def clear(self) -> None:
        """Remove every table of the run."""
        self.keep_last(0)
