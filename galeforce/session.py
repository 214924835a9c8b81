"""Session settings every entry point applies, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings: UTC days, adaptive execution with skew splitting.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


#: Parts into which shuffles are cut at least, before adaptive execution merges the small ones.
#: Up to 200, Spark writes them without sorting.
SHUFFLE_PARTS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's runtime settings to an existing session.

    Calendar days are UTC days whatever the host's zone, adaptive execution
    re-plans joins and shuffle sizes from runtime statistics, and partitioned
    overwrites replace only the partitions a write touches. Shuffles start with many
    parts, so that those of a large table fit in memory also where the session's number
    of shuffle partitions suits small ones.
    """
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    parts = max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "galeforce",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for development and tests, with the UI off.

    ``extra`` adds settings that must be fixed at start, such as
    ``spark.sql.warehouse.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("GALEFORCE_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**SQL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh temporary folder; on a cluster a machine-local folder would be
    invisible to the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="galeforce-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """The frame's rows, computed once and read from then on from Parquet files in the shared folder.

    Serves as ``checkpoint()`` does, in a fraction of its space, and later steps read
    only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
