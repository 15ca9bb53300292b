"""E-mail response feed: dedupe, staging and engagement summaries.

The feed repeats some responses and delivers some late.  Every summary first
keeps one row per ``response_id`` (the first arrival) and normalises the type
(trimmed, lower-cased).  Summaries are hash aggregations with map-side
partial aggregation, so a hot message or contact is pre-combined before the
shuffle instead of landing whole on one task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.functions.time import micros_between, ntz, start_of
from campaignflow.functions.text import norm_type

RESPONSE_TYPES = ("send", "open", "click", "bounce", "unsubscribe")

RESPONSE_COLUMNS = ["response_id", "response_type", "response_at", "received_at", "message_id",
                    "contact_id", "lead_key", "collateral_id", "output_id", "schema_id",
                    "bounce_category", "link_category_id", "link"]

# Columns copied into the staging table, in staging order (link_category_id is
# staged as link_category).
STAGED_COLUMNS = ["response_type", "response_at", "bounce_category", "link_category", "contact_id",
                  "output_id", "lead_key", "schema_id", "collateral_id", "link"]


def first_arrivals(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per response_id: the earliest received (ties by the kept columns,
    so the choice is deterministic).  Type is trimmed and lower-cased.

    Names the ``columns`` to keep, by default all; others are not read.
    """
    kept = [c for c in RESPONSE_COLUMNS if not columns or c in columns or c == "response_id"]
    others = [c for c in kept if c not in ("response_id", "received_at")]
    picked = (responses.groupBy("response_id")
              .agg(F.min(F.struct("received_at", *others)).alias("_r")))
    return picked.select("response_id", *[(norm_type(f"_r.{c}") if c == "response_type" else F.col(f"_r.{c}")).alias(c)
                                          for c in kept[1:]])


def dedupe_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): first arrivals with a known type, and those without."""
    first = first_arrivals(responses)
    known = F.coalesce(F.col("response_type").isin(*RESPONSE_TYPES), F.lit(False))
    return first.where(known), first.where(~known)


def _counts(prefix_group: Sequence[str | Column]) -> list[Column]:
    t = F.col("response_type")
    return [
        F.count_if(t == "send").cast("long").alias("sent"),
        F.count_if(t == "bounce").cast("long").alias("bounced"),
        F.count_if(t == "open").cast("long").alias("opens"),
        F.count_if(t == "click").cast("long").alias("clicks"),
        F.count_if(t == "unsubscribe").cast("long").alias("unsubscribed"),
    ]


def message_statistics(responses: DataFrame) -> DataFrame:
    """Per message: sends, bounces, opens, unique openers, clicks, unique
    clickers, unsubscribes, and first and last response time (any type)."""
    first = first_arrivals(responses, "response_type", "response_at", "message_id", "contact_id")
    per_contact = first.groupBy("message_id", "contact_id").agg(
        *_counts([]), F.min("response_at").alias("first_at"), F.max("response_at").alias("last_at"))
    return per_contact.groupBy("message_id").agg(
        F.sum("sent").cast("long").alias("sent"),
        F.sum("bounced").cast("long").alias("bounced"),
        F.sum("opens").cast("long").alias("opens"),
        F.count_if((F.col("opens") > 0) & F.col("contact_id").isNotNull()).cast("long").alias("openers"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.count_if((F.col("clicks") > 0) & F.col("contact_id").isNotNull()).cast("long").alias("clickers"),
        F.sum("unsubscribed").cast("long").alias("unsubscribed"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def time_distribution(responses: DataFrame, interval: str = "hour") -> DataFrame:
    """Counts per message and hour (or day) of event time."""
    if interval not in ("hour", "day"):
        raise ValueError(f"unknown interval {interval!r}")
    first = first_arrivals(responses, "response_type", "response_at", "message_id", "contact_id").where(
        F.col("response_type").isin(*RESPONSE_TYPES))
    period = start_of(interval, F.col("response_at")).alias("period_start")
    per_contact = first.groupBy("message_id", period, "contact_id").agg(*_counts([]))
    return per_contact.groupBy("message_id", "period_start").agg(
        F.sum("sent").cast("long").alias("sent"),
        F.sum("opens").cast("long").alias("opens"),
        F.count_if((F.col("opens") > 0) & F.col("contact_id").isNotNull()).cast("long").alias("openers"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.count_if((F.col("clicks") > 0) & F.col("contact_id").isNotNull()).cast("long").alias("clickers"),
        F.sum("bounced").cast("long").alias("bounced"),
        F.sum("unsubscribed").cast("long").alias("unsubscribed"))


def late_response_report(responses: DataFrame, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per arrival day: responses received, those later than ``delay`` after
    their event, and the longest delay in whole seconds."""
    first = first_arrivals(responses, "response_at", "received_at")
    lag_us = micros_between(F.col("response_at"), F.col("received_at"))
    limit_us = int(delay.total_seconds() * 1_000_000)
    return (first.select(F.to_date("received_at").alias("received_date"), lag_us.alias("_lag"))
            .groupBy("received_date")
            .agg(F.count(F.lit(1)).cast("long").alias("received"),
                 F.count_if(F.col("_lag") > limit_us).cast("long").alias("late"),
                 F.floor(F.max("_lag") / 1_000_000).cast("long").alias("max_delay_seconds")))


def bounce_suppression_list(responses: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts with an unsubscribe or a hard bounce, the first time it
    happened, and their normalised e-mail address."""
    # Repeated responses change neither flags nor times, so none need removing.
    first = responses.withColumn("response_type", norm_type("response_type"))
    unsub = F.col("response_type") == "unsubscribe"
    hard = (F.col("response_type") == "bounce") & (norm_type("bounce_category") == "hard")
    stops = first.where(unsub | hard).groupBy("contact_id").agg(
        F.bool_or(unsub).alias("_unsub"), F.min("response_at").alias("since"))
    mail = contacts.select("contact_id", F.lower(F.trim("email")).alias("email"))
    return (stops.join(mail, "contact_id", "left")
            .select("contact_id", F.when(F.col("_unsub"), "unsubscribe").otherwise("hard_bounce").alias("reason"),
                    "since", "email"))


def campaign_response_funnel(leads: DataFrame, responses: DataFrame) -> DataFrame:
    """Per communication: distinct leads, and those sent to, opened, clicked."""
    # Repeated responses change neither flags nor times, so none need removing.
    first = responses.withColumn("response_type", norm_type("response_type")).where(F.col("lead_key").isNotNull())
    t = F.col("response_type")
    flags = first.groupBy("lead_key").agg(
        F.bool_or(t == "send").alias("_s"), F.bool_or(t == "open").alias("_o"),
        F.bool_or(t == "click").alias("_c"))
    lead = leads.select("communication_id", "lead_key").distinct()
    return (lead.join(flags, "lead_key", "left")
            .groupBy("communication_id")
            .agg(F.count(F.lit(1)).cast("long").alias("leads"),
                 F.count_if(F.coalesce("_s", F.lit(False))).cast("long").alias("sent"),
                 F.count_if(F.coalesce("_o", F.lit(False))).cast("long").alias("opened"),
                 F.count_if(F.coalesce("_c", F.lit(False))).cast("long").alias("clicked")))


def approx_message_reach(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per message and day: estimated distinct openers and clickers
    (HyperLogLog sketches, relative standard deviation ``rsd``).

    A sketch grows with its contacts up to a fixed size, and a task holds those of a few cells at a
    time, so memory does not grow with the number of messages and days.
    """
    # Repeated responses do not change distinct counts, so none need removing.
    first = responses.withColumn("response_type", norm_type("response_type")).where(F.col("response_type").isin("open", "click"))
    t, log2_size = F.col("response_type"), math.ceil(2 * math.log2(1.04 / rsd))
    contacts = lambda kind: F.hll_sketch_estimate(F.hll_sketch_agg(F.when(t == kind, F.col("contact_id")), F.lit(log2_size)))
    return first.groupBy("message_id", F.to_date("response_at").alias("day")).agg(
        contacts("open").alias("openers"), contacts("click").alias("clickers"))


# Link categories used when the caller gives none: (category id, pattern searched in the link).
DEFAULT_LINK_CATEGORIES = (
    (1, r"utm_campaign="),
    (2, r"^https://"),
    (3, r"^http://"),
    (4, r"example\.com"),
    (5, r"/[0-9]+\?"),
    (6, r"unsubscribe"),
)


def categorize_links(responses: DataFrame, categories=DEFAULT_LINK_CATEGORIES) -> DataFrame:
    """Every (link, category) whose pattern occurs in the link, with the
    link's click count.  Patterns are tested as one projection per link, so
    no join with the category list is needed."""
    first = first_arrivals(responses, "link").where(F.col("link").isNotNull())
    links = first.groupBy("link").agg(F.count(F.lit(1)).cast("long").alias("n_clicks"))
    hits = F.array_compact(F.array(*[F.when(F.col("link").rlike(p), F.lit(int(i)).cast("long"))
                                     for i, p in categories]))
    return links.select("link", F.explode(hits).alias("category_id"), "n_clicks")


def message_history(responses: DataFrame, message_id: int, start: dt.date, end: dt.date) -> DataFrame:
    """One row per send of a message in [start, end] with the recipient's
    bounce, open and click outcome before their next send of it.

    Each outcome is attached to the latest send at or before it by a window
    over the contact's timeline, so no send-by-event pairs are formed.
    """
    if (end - start).days > 31:
        raise ValueError("the interval may span at most a month")
    # Repeated responses change neither flags nor times, so none need removing.
    first = responses.withColumn("response_type", norm_type("response_type")).where(F.col("message_id") == message_id)
    t = F.col("response_type")
    sends = first.where(t == "send").select("contact_id", F.col("response_at").alias("at"),
                                            F.lit(0).alias("_kind")).distinct()
    events = first.where(t.isin("bounce", "open", "click")).select(
        "contact_id", F.col("response_at").alias("at"),
        F.when(t == "bounce", 1).when(t == "open", 2).otherwise(3).alias("_kind"))
    timeline = sends.unionByName(events)
    w = Window.partitionBy("contact_id").orderBy("at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    owned = timeline.withColumn("send_at", F.max(F.when(F.col("_kind") == 0, F.col("at"))).over(w)) \
        .where(F.col("send_at").isNotNull())
    per_send = owned.groupBy("contact_id", "send_at").agg(
        F.bool_or(F.col("_kind") == 1).alias("bounced"),
        F.bool_or(F.col("_kind") == 2).alias("opened"),
        F.bool_or(F.col("_kind") == 3).alias("clicked"))
    in_range = F.to_date("send_at").between(F.lit(start), F.lit(end))
    return per_send.where(in_range).select(
        "contact_id", "send_at", F.when(F.col("bounced"), "bounced").otherwise("sent").alias("status"),
        "bounced", "opened", "clicked")


def stage_responses(responses: DataFrame, run_id: str, process_at: dt.datetime,
                    received_from: dt.datetime, received_to: dt.datetime) -> DataFrame:
    """Rows received in [from, to), repeats included, as staging rows of the run."""
    window = (F.col("received_at") >= ntz(received_from)) & (
        F.col("received_at") < ntz(received_to))
    return staged_rows(responses.where(window), run_id, process_at)


def staged_rows(responses: DataFrame, run_id: str | Column, process_at: dt.datetime) -> DataFrame:
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return responses.select(
        "response_type", "response_at", "bounce_category", F.col("link_category_id").alias("link_category"),
        "contact_id", "output_id", "lead_key", "schema_id", "collateral_id", "link",
        ntz(process_at).alias("process_at"), run.cast("string").alias("run_id"))
