"""Session helpers: building a session for command-line runs and finding the
shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "spindle",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so that joins against small aggregates become
    broadcast joins only after their real size is measured, skewed join
    partitions are split, and shuffle partitions are coalesced at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. When it is unset and Spark runs on
    this machine alone, a folder under the system temporary directory is
    used. On a cluster the setting must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        import tempfile
        root = os.path.join(tempfile.gettempdir(), "spindle-checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext checkpoint directory at the shared folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for intermediate tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    read it back: the lineage is cut, a lost executor only re-reads the table,
    and later joins see the table's real size (so small iteration states can
    be broadcast)."""
    path = scratch_path(spark, "iter")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cached(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A checkpoint of ``df`` that Spark also keeps in memory, for models that read it
    many times. ``persist`` alone recognises a table by its path and would answer from
    the old rows after the table has changed."""
    return checkpoint(spark, df).persist()
