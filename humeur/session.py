"""Session helpers: a configured SparkSession and job folders under the checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "humeur", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    UTC session time, adaptive query execution with skew-join handling and
    partition coalescing, streaming state on disk, and no web UI.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config(STATE_STORE_CONF, ROCKSDB)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, whatever the session's
    state store is; a query takes its settings over when it starts."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint dir. Jobs that write
    state or intermediate tables need one. When none is set, a local-mode session (one
    machine, so any folder is shared) gets a new scratch folder; on a cluster a missing
    setting is an error, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = None
    if not root:
        try:
            context = spark.sparkContext
            root = context.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root and context is not None and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="humeur-checkpoints-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder configured: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster.")
    return str(root).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/humeur/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a job folder and read it back, so that what follows
    reads files instead of repeating the work, also after executors are lost."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
