"""Streaming hourly response counts per message.

Events are deduplicated on ``response_id`` within the watermark and counted
in tumbling event-time windows.  Rows whose event time is more than the
allowed delay behind the greatest event time seen in earlier micro-batches
fall behind the watermark and are dropped; the batch job
(``time_distribution``) corrects for them later.  Event times are wall-clock
times, so the counts do not depend on the session zone.

The query runs in update mode; every micro-batch writes the windows it
changed into its own ``batch_id=<n>`` folder (overwritten on replay), and the
reader keeps the row of the latest batch per window.  State and progress live
in the checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campaignflow.functions.text import norm_type
from campaignflow.functions.time import as_utc_instant, as_utc_wall_clock
from campaignflow.plans.responses import RESPONSE_TYPES
from campaignflow.sources.sinks import replace_run

COUNT_COLUMNS = ["sent", "opens", "clicks", "bounced", "unsubscribed"]
OUT_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("period_start", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS], T.StructField("batch_id", T.LongType())])


def windowed_counts(stream: DataFrame, delay: dt.timedelta, interval: str = "1 hour") -> DataFrame:
    t = norm_type("response_type")
    events = (stream.select("response_id", "message_id", t.alias("t"),
                            as_utc_instant(F.col("response_at")).alias("ts"))
              .where(F.col("t").isin(*RESPONSE_TYPES)))
    watermarked = events.withWatermark("ts", f"{int(delay.total_seconds())} seconds")
    unique = watermarked.dropDuplicatesWithinWatermark(["response_id"])
    return unique.groupBy("message_id", F.window("ts", interval).alias("w")).agg(
        F.count_if(F.col("t") == "send").cast("long").alias("sent"),
        F.count_if(F.col("t") == "open").cast("long").alias("opens"),
        F.count_if(F.col("t") == "click").cast("long").alias("clicks"),
        F.count_if(F.col("t") == "bounce").cast("long").alias("bounced"),
        F.count_if(F.col("t") == "unsubscribe").cast("long").alias("unsubscribed"))


def stream_time_distribution(stream: DataFrame, out_path: str, checkpoint: str,
                             delay: dt.timedelta = dt.timedelta(days=1),
                             available_now: bool = True) -> StreamingQuery:
    """Start the streaming hourly counts."""
    counts = windowed_counts(stream, delay)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("message_id", as_utc_wall_clock(F.col("w.start")).alias("period_start"),
                            *COUNT_COLUMNS)
        replace_run(rows, out_path, str(batch_id), column="batch_id")

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_time_distribution(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest counts per (message, period) across published batches."""
    rows = spark.read.schema(OUT_SCHEMA).option("basePath", out_path).parquet(out_path)
    w = Window.partitionBy("message_id", "period_start").orderBy(F.desc("batch_id"))
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("message_id", "period_start", *COUNT_COLUMNS))
