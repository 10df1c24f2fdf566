"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (event times are UTC instants and month
# or day boundaries must not move with the host zone); adaptive execution, so that shuffle
# partition counts, join strategies and skewed partitions are re-planned at run time; and
# JSON objects that repeat a key, which are valid JSON.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "churnlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint directory. A session that
    runs on one machine may leave both unset and uses its warehouse folder; on a cluster that
    is an error, as a job never picks a machine-local folder on its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.churnlens.output.dir`` when set, else ``<spark.sql.warehouse.dir>/churnlens``.
    """
    root = spark.conf.get("spark.churnlens.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/churnlens"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context can checkpoint; returns :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root
