"""Stored tables that jobs add to or change in part.

A table of appends keeps every append in a folder of its own and lists the complete ones in a
manifest.  Readers follow the manifest, so an append that was cut off stays invisible, and
one that is repeated under its name is not stored twice.  A partitioned table is changed by
rewriting the partitions concerned.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignflow.session import intermediates, materialize, path_exists

MANIFEST = T.StructType([T.StructField("name", T.StringType()), T.StructField("folder", T.StringType())])


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """The manifest: one row per complete append, in a folder per row so that appends do not disturb each other."""
    folder = os.path.join(path, "manifest")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").parquet(folder)


def append_rows(rows: DataFrame, path: str, name: str) -> bool:
    """Add ``rows`` to the table at ``path``, once under each ``name``.

    Returns False, and stores nothing, where an append of that name is complete already, so a job may
    simply run again after a failure.  The rows appear together, when their manifest entry is written
    as the last step.  They may lack columns of the table, which then read as NULL.
    """
    spark = rows.sparkSession
    if not _entries(spark, path).where(F.col("name") == F.lit(name)).isEmpty():
        return False
    folder = uuid.uuid4().hex
    rows.write.parquet(os.path.join(path, "data", folder))
    entry = spark.range(1).select(F.lit(name).alias("name"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.parquet(os.path.join(path, "manifest", folder))
    return True


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All complete appends of the table at ``path``, none where there is no such table."""
    # Two runs of one name at the same time may both complete: the first by folder name counts.
    folders = _entries(spark, path).groupBy("name").agg(F.min("folder").alias("folder")).collect()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(os.path.join(path, "data", r["folder"]) for r in folders))


def rewrite_partitions(spark: SparkSession, path: str, schema: T.StructType, key: str, touched: DataFrame,
                       change: Callable[[DataFrame], DataFrame]) -> None:
    """Apply ``change`` to the partitions by ``key`` that ``touched`` names, and leave the files of all others as they are.

    ``change`` gets the rows of those partitions and returns what they should hold; it must keep their
    ``key``.  Only these partitions are read.  They are replaced when all are written.
    """
    stored = spark.read.schema(schema).parquet(path)
    with intermediates(spark):
        # Written first, since the files that it reads are replaced.
        changed = materialize(change(stored.join(touched.select(key).distinct(), key, "left_semi")))
        (changed.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(key).parquet(path))
