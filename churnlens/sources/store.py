"""Tables that jobs write, kept as versions.

Parquet has no row updates, so a change writes the whole new version of a table beside the
old one. A version counts once Spark has marked it complete, and readers take the newest:
a job can read the table it is about to replace, and a failed write changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import checkpoint_root, output_root
from churnlens.sources.tables import Tables


def job_table_path(spark: SparkSession, job: str, table: str) -> str:
    """Location of ``table`` as written by ``job`` under the session's output folder."""
    return f"{output_root(spark)}/{job}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers under ``path`` and whether each is complete."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = {}
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            found[int(name[1:])] = files.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, if there is one."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    return f"{path}/v{max(complete):08d}" if complete else None


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    found = latest_version(spark, path)
    if not found:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(found)


def read_every_version(spark: SparkSession, path: str) -> DataFrame:
    """All complete versions of the table at ``path`` together, for tables that each run adds to."""
    return spark.read.parquet(*[f"{path}/v{n:08d}" for n, done in sorted(_versions(spark, path).items()) if done])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return a scan of it.

    Reading back cuts the lineage: later steps start from the stored rows, so a lost
    executor does not recompute the upstream work (or repeat upstream side effects).
    """
    spark = df.sparkSession
    version = f"{path}/v{max(_versions(spark, path), default=0) + 1:08d}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return spark.read.parquet(version)


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and return a scan of it.

    For results that several steps read: none of them repeats the work, and losing an executor
    loses nothing.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class JobTables(Tables):
    """The tables of a folder, with those that earlier runs under ``state`` wrote in their place.

    Jobs that share a ``state`` build on each other's tables; without one, a job reads the
    folder alone.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, state: str | None):
        super().__init__(spark, tables_dir)
        self.state = state

    def __getattr__(self, name: str) -> DataFrame:
        base = super().__getattr__(name)
        found = self.state and latest_version(self.spark, job_table_path(self.spark, self.state, name))
        return self.spark.read.parquet(found) if found else base
