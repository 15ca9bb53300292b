"""Long quoted extract fields, and blacklist entries for recipients without a group (rows made up here)."""

from __future__ import annotations

from campaignflow.plans.audience import suppress_blacklisted


def test_recipient_without_group_is_only_suppressed(spark):
    recipients = spark.createDataFrame(
        [(1, "a@x.example", None, None), (2, "b@x.example", None, None)], "contact_id bigint, email string, mobile string, group_id bigint")
    entries = spark.createDataFrame([("address", "a@x.example", None)], "type string, pattern string, group_id bigint")
    kept, suppressed = suppress_blacklisted(recipients, entries)
    assert [r.contact_id for r in kept.collect()] == [2] and [r.contact_id for r in suppressed.collect()] == [1]
