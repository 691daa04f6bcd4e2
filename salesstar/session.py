"""Session settings and the shared output folder.

Jobs write their results under one shared folder: ``spark.checkpoint.dir`` as
the cluster names it.  On a cluster this must be a shared file system (HDFS,
object store); a lost executor's work is then recomputed from durable files
rather than from lineage.  Only a local session without that setting gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "salesstar", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, skew-join handling, no UI.

    A local session starts with 8 shuffle partitions.  Any other master keeps
    the cluster's own number and gets :data:`LARGE_DATA_SETTINGS`.  Both can be
    overridden with ``shuffle_partitions`` and ``extra``.
    """
    local = master.startswith("local")
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions or local:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    extra = ({} if local else LARGE_DATA_SETTINGS) | (extra or {})
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings for large data: start with many shuffle partitions and let adaptive
# execution coalesce them to about 256 MB each; read files in 256 MB splits.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def output_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without it gets a new scratch folder, which is then also set as the
    checkpoint folder so ``DataFrame.checkpoint`` uses it too.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
        # The setting itself can't change in a running session; the context keeps the folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesstar-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder, lineage cut.

    Makes sure the SparkContext checkpoints to the session's folder first, so
    a session that names ``spark.checkpoint.dir`` only at run time works too.
    """
    spark = df.sparkSession
    root = output_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for one written table of one run."""
    return f"{output_root(spark)}/salesstar/{name}/{uuid.uuid4().hex}"
