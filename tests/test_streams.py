"""Streaming jobs restarted from their checkpoints.

The response table is landed as one Parquet folder per arrival month, in
arrival order, and read as a file stream with one folder per trigger.  The
stream runs in two phases (the first months, then the rest) from the same
checkpoint, and once more after its last commit is removed so that the last
micro-batch is replayed; the staged rows must still equal batch staging of
all rows, and the streaming counts must equal one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from campaignflow.plans import responses as R
from campaignflow.sources.tables import read_table
from campaignflow.streaming import distribution, staging

PROCESS_AT = dt.datetime(2024, 7, 1)


def _months(responses):
    keyed = responses.withColumn("_m", F.date_format("received_at", "yyyy-MM"))
    return keyed, [r["_m"] for r in keyed.select("_m").distinct().orderBy("_m").collect()]


def _land(keyed, months, landing, start):
    for i, m in enumerate(months, start=start):
        keyed.where(F.col("_m") == m).drop("_m").orderBy("received_at").coalesce(1) \
            .write.parquet(os.path.join(landing, f"month={i:05d}"))


def _stream(spark, schema, landing):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_staging_restarts_and_replays_without_loss_or_duplicates(spark, small):
    responses = read_table(spark, small, "email_responses")
    keyed, months = _months(responses)
    base = tempfile.mkdtemp(prefix="stage-stream-")
    landing, staged, audit, ckpt = (os.path.join(base, x) for x in ("landing", "staged", "audit", "ckpt"))
    half = max(1, len(months) // 2)
    _land(keyed, months[:half], landing, 0)
    staging.stream_stage_responses(_stream(spark, responses.schema, landing), staged, audit, ckpt,
                                   PROCESS_AT).awaitTermination()
    _land(keyed, months[half:], landing, half)
    staging.stream_stage_responses(_stream(spark, responses.schema, landing), staged, audit, ckpt,
                                   PROCESS_AT).awaitTermination()
    # Remove the last commit: the restart replays that micro-batch.
    commits = sorted(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    staging.stream_stage_responses(_stream(spark, responses.schema, landing), staged, audit, ckpt,
                                   PROCESS_AT).awaitTermination()
    got = staging.read_staged(spark, staged)
    want = R.staged_rows(responses, "x", PROCESS_AT).drop("run_id")
    assert _rows(got.drop("run_id")) == _rows(want)
    runs = {r["run_id"] for r in got.select("run_id").distinct().collect()}
    assert len(runs) == len(months)
    ended = spark.read.parquet(audit).where(F.col("ended_at").isNotNull()).count()
    assert ended == len(months)


def test_counts_restart_without_double_counting(spark, small):
    responses = read_table(spark, small, "email_responses")
    keyed, months = _months(responses)
    once_base = tempfile.mkdtemp(prefix="counts-once-")
    _land(keyed, months, os.path.join(once_base, "landing"), 0)
    distribution.stream_time_distribution(_stream(spark, responses.schema, os.path.join(once_base, "landing")),
                                          os.path.join(once_base, "out"),
                                          os.path.join(once_base, "ckpt")).awaitTermination()
    once = distribution.read_time_distribution(spark, os.path.join(once_base, "out"))

    base = tempfile.mkdtemp(prefix="counts-twice-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    half = max(1, len(months) // 2)
    _land(keyed, months[:half], landing, 0)
    distribution.stream_time_distribution(_stream(spark, responses.schema, landing), out, ckpt).awaitTermination()
    _land(keyed, months[half:], landing, half)
    distribution.stream_time_distribution(_stream(spark, responses.schema, landing), out, ckpt).awaitTermination()
    twice = distribution.read_time_distribution(spark, out)
    assert _rows(twice) == _rows(once)
    # No cell counts more than the distinct responses of that cell.
    exact = R.time_distribution(responses, "hour").select(
        "message_id", F.col("period_start"), "sent", "opens", "clicks", "bounced", "unsubscribed")
    over = twice.alias("s").join(exact.alias("e"), ["message_id", "period_start"], "left").where(
        F.col("e.sent").isNull() | (F.col("s.sent") > F.col("e.sent")) | (F.col("s.opens") > F.col("e.opens"))
        | (F.col("s.clicks") > F.col("e.clicks")))
    assert over.count() == 0
