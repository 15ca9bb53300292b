"""Writing results: per-run replacement, audit rows and validated ledgers.

Parquet tables cannot be updated in place, so a run's rows live in their own
``run_id=<id>`` folder and a rerun overwrites exactly that folder, also when
it has no rows.  Readers pass the table schema, so partition values keep
their declared type.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignflow.functions.time import ntz
from campaignflow.session import scratch_path

AUDIT_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()), T.StructField("run_id", T.StringType())])


def run_folder(path: str, run_id: str, column: str = "run_id") -> str:
    return os.path.join(path, f"{column}={run_id}")


def replace_run(rows: DataFrame, path: str, run_id: str, column: str = "run_id") -> None:
    """Replace one run's rows of a run-partitioned table (an empty rerun
    leaves the run empty; other runs are untouched)."""
    body = rows.drop(column) if column in rows.columns else rows
    body.write.mode("overwrite").parquet(run_folder(path, run_id, column))


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a run-partitioned table with its declared schema."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_audit(spark: SparkSession, path: str, run_id: str, source_name: str,
                started_at: dt.datetime, ended_at: dt.datetime | None) -> None:
    """The run's audit row: source, start time and, only on success, end time."""
    row = spark.range(1).select(F.lit(source_name).alias("source_name"), ntz(started_at).alias("started_at"),
                                ntz(ended_at).alias("ended_at"))
    replace_run(row.coalesce(1), path, run_id)


def checked_ledger(rows: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """Offending rows of a ledger: repeated keys or NULL required fields."""
    dup = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)
    nulls = F.lit(False)
    for c in required:
        nulls = nulls | F.col(c).isNull()
    return rows.join(dup, key, "left_semi").unionByName(rows.where(nulls))


def _refuse_bad_ledger(rows: DataFrame, key: list[str], required: list[str]) -> None:
    if not checked_ledger(rows, key, required).isEmpty():
        raise ValueError("ledger rows repeat a key or miss a required field; nothing written")


def write_ledger_run(rows: DataFrame, path: str, run_id: str, key: list[str], required: list[str]) -> None:
    """Validate the run's ledger rows, then replace the run.  Raises without
    writing when a key repeats or a required field is NULL."""
    _refuse_bad_ledger(rows, key, required)
    replace_run(rows, path, run_id)


def publish_ledger(spark: SparkSession, rows: DataFrame, path: str, key: list[str], required: list[str]) -> DataFrame:
    """Validate the ledger rows of any runs as ``write_ledger_run`` does, write them as a new table and return it."""
    _refuse_bad_ledger(rows, key, required)
    return publish_table(spark, rows, path)


PACKAGE_KEY = ["communication_id", "collateral_id", "template_id", "run_id"]
NO_VALUE = "none"   # stands for a missing part of the key in folder names


def write_packages(recipients: DataFrame, controls: DataFrame, path: str,
                   key: list[str] = PACKAGE_KEY) -> None:
    """Write each package's member list, then the control documents.

    Members go to ``path/members/<key=value>/...`` as one XML element per
    line (column ``recipient``), one folder per package; the control
    documents go to ``path/controls`` as Parquet.  Controls are written
    last, so a reader that finds a control document finds its members
    complete.  Every write goes through Spark's output committer, which
    stages the files in a temporary folder under the target and moves them
    in place when the job commits; a rerun overwrites both.

    Members are rebalanced by package before the write: adaptive execution
    shuffles them by package key, coalesces small packages into few tasks
    and splits a package holding a third of all members over several tasks,
    so small packages give one file and a huge one is not left to one task.
    """
    members = recipients.select(*[F.coalesce(F.col(k), F.lit(NO_VALUE)).alias(k) for k in key], "recipient")
    members.hint("rebalance", *key).write.mode("overwrite").partitionBy(*key).text(os.path.join(path, "members"))
    controls.write.mode("overwrite").parquet(os.path.join(path, "controls"))


def write_delivery(spark: SparkSession, run: dict[str, DataFrame], controls: DataFrame, path: str) -> DataFrame:
    """Write a delivery run under ``path`` in its fixed order and return the
    written file status table.

    Member lists first, then the control documents that name them
    (``write_packages``), then the quarantined records with their reason
    (``rejected``) and the records with a wrong field count (``bad_records``),
    and last the file status table (``status``), so a status row means the
    file's packages are complete.
    """
    write_packages(run["recipients"], controls, path)
    run["rejected"].select("file_name", "line_no", F.to_json("fields").alias("fields"), "reason") \
        .write.mode("overwrite").parquet(os.path.join(path, "rejected"))
    run["bad_count"].write.mode("overwrite").parquet(os.path.join(path, "bad_records"))
    run["status"].write.mode("overwrite").parquet(os.path.join(path, "status"))
    return spark.read.parquet(os.path.join(path, "status"))


def output_folder(spark: SparkSession, out_path: str | None, name: str) -> str:
    """``out_path``, or a new folder for ``name`` under the shared checkpoint
    location when the caller names none."""
    return out_path or scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def published_run(spark: SparkSession, rows: DataFrame, path: str, run_id: str,
                  column: str = "run_id") -> DataFrame:
    """The run's rows as stored in the run-partitioned table at ``path``,
    in the columns and types of ``rows``."""
    return (read_runs(spark, path, rows.schema).where(F.col(column) == F.lit(run_id))
            .select(*rows.columns))


def publish_run(spark: SparkSession, rows: DataFrame, path: str, run_id: str, column: str = "run_id") -> DataFrame:
    """Replace one run's rows (``replace_run``) and return them as written."""
    replace_run(rows, path, run_id, column)
    return published_run(spark, rows, path, run_id, column)


def publish_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new table at ``path`` and return it as written."""
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
