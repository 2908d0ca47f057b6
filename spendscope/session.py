"""Session helpers: a tuned local session and the shared output folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "spendscope", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the package defaults, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh temporary folder of its own; on a cluster the
    setting is required, since a machine-local folder is not visible to the
    other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            context = spark.sparkContext
        except Exception:  # a remote session has no local context
            context = None
        if context is not None:
            folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
            if not folder and context.master.startswith("local"):
                folder = tempfile.mkdtemp(prefix="spendscope-")
                context.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return folder.rstrip("/")


def default_parallelism(spark: SparkSession) -> int:
    """Task slots to spread CPU-heavy work over: the context's default parallelism, else shuffle partitions."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # a remote session has no local context
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder when the context has no folder yet."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(spark))
