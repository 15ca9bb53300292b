"""Spark session defaults and the shared checkpoint location."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI SQL, UTC wall-clock for timestamp_ntz
# arithmetic, adaptive execution for runtime join and skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Folders that ``materialize`` has written within the innermost ``intermediates`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "campaignflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults.

    On a cluster the master and memory come from spark-submit; this helper is
    for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there.  Only when the session has none
    (a local run or a test) is a fresh scratch folder made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="campaignflow-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a written intermediate."""
    return os.path.join(checkpoint_dir(spark), name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return a frame that reads it back.

    Used where one expensive plan feeds several later steps (sizes, numbering,
    joins): they then scan the written rows instead of recomputing the plan,
    and a lost executor costs a re-read, not a recomputation.  Unlike an RDD
    checkpoint, which runs the plan a second time to save it, the write runs
    the plan once, and the read-back keeps column pruning and filter
    pushdown for the steps that follow.

    The folder stays until the ``intermediates`` block around the call ends;
    outside of one, whoever runs the session removes it.
    """
    path = scratch_path(df.sparkSession, f"materialized-{uuid.uuid4().hex}")
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Own what ``materialize`` writes within the block: it is removed at the end, also after an error.

    What leaves the block must have been written elsewhere, since frames that still read an
    intermediate cannot run any more.  Blocks may nest; each removes its own folders.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        remove_written(spark, written)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that the caller wrote earlier in this run."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
