"""Stage e-mail responses as they arrive, one staged run per micro-batch.

``foreachBatch`` writes each micro-batch into its own run folder, named after
the batch id, by overwriting that folder; a batch replayed after a restart
therefore replaces its own rows and nothing is staged twice.  An audit row
per batch records the start time, and the end time once the rows are in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campaignflow.plans.responses import staged_rows
from campaignflow.sources.sinks import read_runs, replace_run, write_audit

STAGED_SCHEMA = T.StructType([
    T.StructField("response_type", T.StringType()), T.StructField("response_at", T.TimestampNTZType()),
    T.StructField("bounce_category", T.StringType()), T.StructField("link_category", T.LongType()),
    T.StructField("contact_id", T.LongType()), T.StructField("output_id", T.StringType()),
    T.StructField("lead_key", T.StringType()), T.StructField("schema_id", T.IntegerType()),
    T.StructField("collateral_id", T.StringType()), T.StructField("link", T.StringType()),
    T.StructField("process_at", T.TimestampNTZType()), T.StructField("run_id", T.StringType())])


def batch_run_id(batch_id: int) -> str:
    return f"MB{batch_id:010d}"


def stream_stage_responses(stream: DataFrame, staging_path: str, audit_path: str, checkpoint: str,
                           process_at: dt.datetime, source_name: str = "email_responses",
                           available_now: bool = True) -> StreamingQuery:
    """Start the staging stream; each micro-batch becomes one staged run."""

    def stage(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_id = batch_run_id(batch_id)
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        write_audit(spark, audit_path, run_id, source_name, started, None)
        replace_run(staged_rows(batch, run_id, process_at), staging_path, run_id)
        write_audit(spark, audit_path, run_id, source_name, started,
                    dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    writer = stream.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    return read_runs(spark, staging_path, STAGED_SCHEMA).select(*[f.name for f in STAGED_SCHEMA.fields])
