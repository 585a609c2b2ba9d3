"""Session helpers: a local session for tests and tools, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "fencepost") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Checkpoints, result tables and streaming state live below it so that a lost
    executor never takes written data with it.  Only a local session without the
    setting gets a fresh folder of its own; a cluster must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect): the server owns the setting.
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fencepost-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fencepost/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back, so that it is worked out once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def fitted_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark fit the number of tasks to the data, also inside a stream's micro-batches.

    Streams turn this off, as their state needs a fixed number of partitions.
    Queries on a micro-batch that has arrived hold no such state, and most of
    them are small.
    """
    with setting(spark, "spark.sql.adaptive.enabled", "true"):
        yield


def each_batch(run: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``run`` for ``foreachBatch``, with ``fitted_tasks``."""

    def fitted(batch: DataFrame, batch_id: int) -> None:
        with fitted_tasks(batch.sparkSession):
            run(batch, batch_id)

    return fitted
