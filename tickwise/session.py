"""Where jobs keep the tables, checkpoints and stores they write.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) may fall
back to a fresh temporary folder; a cluster job without that setting fails
early instead of writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.tables import file_system

#: Deletes a query's shuffle files when it ends, not when Spark next collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables this library writes."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    folder = tempfile.mkdtemp(prefix="tickwise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the workspace for one run of ``job``."""
    return f"{workspace(spark)}/tickwise/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the workspace and return the written table.

    Used for small intermediate tables that a plan reads more than once: the
    result is computed by one job, survives executor loss, and cuts lineage.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Large intermediate tables of one run, which go when nothing reads them any more.

    With shuffle files deleted as soon as a table is written, a job of many steps
    takes the disk of its largest step, not of all together.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the workspace and return the written table."""
        path = run_folder(self.spark, name)
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables written under these names."""
        for name in names:
            fs, path = file_system(self.spark, self._made.pop(name))
            fs.delete(path, True)
