"""Results on wall-clock times do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from campaignflow.plans import responses as R
from campaignflow.streaming import distribution as D

# Berlin skips the hour from 2:00 on this day.
SPRING = dt.datetime(2024, 3, 31)


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def responses(spark):
    kinds = {"response_at": "timestamp_ntz", "received_at": "timestamp_ntz", "response_id": "long",
             "message_id": "long", "contact_id": "long", "response_type": "string"}
    rows = [(1, 7, 1, "open", SPRING.replace(hour=1, minute=30), SPRING.replace(hour=3, minute=30)),
            (2, 7, 1, "open", SPRING.replace(hour=2, minute=30), SPRING.replace(hour=3))]
    named = ["response_id", "message_id", "contact_id", "response_type", "response_at", "received_at"]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in named))
    return frame.selectExpr(*named, *(f"cast(null as string) as {c}" for c in R.RESPONSE_COLUMNS if c not in named))


def test_hourly_and_daily_counts(zoned):
    hours = sorted((r["period_start"], r["opens"]) for r in R.time_distribution(responses(zoned)).collect())
    assert hours == [(SPRING.replace(hour=1), 1), (SPRING.replace(hour=2), 1)]
    assert [(r["period_start"], r["opens"], r["openers"]) for r in R.time_distribution(responses(zoned), "day").collect()] \
        == [(SPRING, 2, 1)]


def test_late_responses(zoned):
    row = R.late_response_report(responses(zoned)).first()
    assert (row["received"], row["late"], row["max_delay_seconds"]) == (2, 1, 7200)


def test_streamed_counts(zoned):
    base = tempfile.mkdtemp(prefix="zoned-")
    rows = responses(zoned)
    rows.write.parquet(os.path.join(base, "in"))
    stream = zoned.readStream.schema(rows.schema).parquet(os.path.join(base, "in"))
    D.stream_time_distribution(stream, os.path.join(base, "out"), os.path.join(base, "state")).awaitTermination()
    got = sorted((r["period_start"], r["opens"]) for r in D.read_time_distribution(zoned, os.path.join(base, "out")).collect())
    assert got == [(SPRING.replace(hour=1), 1), (SPRING.replace(hour=2), 1)]
