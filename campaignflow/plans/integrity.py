"""Checks across tables and runs: dangling references, leads that a run left out, and too frequent contacts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.functions.time import EPOCH, micros_between, ntz
from campaignflow.plans.delivery import named_value


class Reference(NamedTuple):
    """A column whose values must occur in a column of another table."""
    table: str
    column: str
    target_table: str
    target_column: str

    @property
    def source(self) -> str:
        return f"{self.table}.{self.column}"

    @property
    def target(self) -> str:
        return f"{self.target_table}.{self.target_column}"


REFERENCES = (
    Reference("campaign_packages", "collateral_id", "collaterals", "collateral_id"),
    Reference("campaign_leads", "collateral_id", "collaterals", "collateral_id"),
    Reference("email_responses", "collateral_id", "collaterals", "collateral_id"),
    Reference("collaterals", "incentive_ref", "incentive_elements", "incentive_ref"),
    Reference("email_responses", "message_id", "prepared_messages", "id"),
    Reference("campaign_leads", "communication_id", "campaign_packages", "communication_id"),
    Reference("coupon_reservations", "job_history_id", "campaign_runs", "job_history_id"),
    Reference("email_responses", "contact_id", "contacts", "contact_id"),
    Reference("email_responses", "lead_key", "campaign_leads", "lead_key"),
)


def orphan_values(tables: Mapping[str, DataFrame], references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """(source, target, value, n_rows) for each value that its target column does not hold.

    Rows are counted per value before they meet the target, so a value that a third of all rows
    share is one row there.
    """
    def orphans(ref: Reference) -> DataFrame:
        value = F.col(ref.column).cast("string").alias("value")
        held = tables[ref.target_table].select(F.col(ref.target_column).cast("string").alias("value")).distinct()
        used = tables[ref.table].select(value).where("value is not null").groupBy("value").agg(F.count("*").alias("n_rows"))
        return used.join(held, "value", "left_anti").select(
            F.lit(ref.source).alias("source"), F.lit(ref.target).alias("target"), "value", "n_rows")
    return reduce(DataFrame.unionByName, map(orphans, references))


def reference_report(tables: Mapping[str, DataFrame], orphans: DataFrame,
                     references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """One row per reference: its rows, those without a value, those with an orphan value, and the orphan values.

    A reference of an empty table has zeros.  Each table is scanned once for all of its references.
    """
    def sizes(table: str) -> DataFrame:
        own = [ref for ref in references if ref.table == table]
        counts = tables[table].agg(F.count("*").alias("n_rows"), *[F.count(c).alias(f"n_{c}") for c in {r.column for r in own}])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(r.source).alias("source"), F.lit(r.target).alias("target"), F.col("n_rows"),
                     (F.col("n_rows") - F.col(f"n_{r.column}")).alias("n_null")) for r in own])))
    found = orphans.groupBy("source", "target").agg(F.sum("n_rows").alias("n_orphans"), F.count("*").alias("n_values"))
    rows = reduce(DataFrame.unionByName, map(sizes, sorted({r.table for r in references})))
    return rows.join(found, ["source", "target"], "left").na.fill(0, ["n_orphans", "n_values"])


PAIR = ["run_id", "communication_id"]


def compare_delivery(runs: DataFrame, leads: DataFrame, records: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per lead that a run had to deliver (``due``) or that its extracts hold (``delivered``).

    ``elsewhere`` marks due leads that only extracts of another run or communication hold.  Files
    whose name cannot be decoded are left out, and so are records without a lead key.
    """
    steps = runs.select(*PAIR, F.col("process_at").alias("step_at")).distinct()
    due = (leads.select("lead_key", "communication_id", "step_at").join(steps, ["communication_id", "step_at"])
           .select(*PAIR, "lead_key").distinct())
    delivered = (records.select("file_name", F.trim(named_value(F.col("fields"), "lead_key_id")).alias("lead_key"))
                 .where("lead_key != ''").join(decoded_files(facts), "file_name").select(*PAIR, "lead_key").distinct())
    sides = (due.withColumn("due", F.lit(True)).unionByName(delivered.withColumn("delivered", F.lit(True)), allowMissingColumns=True)
             .groupBy(*PAIR, "lead_key")
             .agg(*[F.coalesce(F.bool_or(side), F.lit(False)).alias(side) for side in ("due", "delivered")]))
    anywhere = delivered.select("lead_key").distinct().withColumn("_found", F.lit(True))
    return sides.join(anywhere, "lead_key", "left").select(
        *PAIR, "lead_key", "due", "delivered", (~F.col("delivered") & F.col("_found").isNotNull()).alias("elsewhere"))


def decoded_files(facts: DataFrame) -> DataFrame:
    return facts.where("run_id is not null").select("file_name", *PAIR)


def delivery_balance(runs: DataFrame, facts: DataFrame, compared: DataFrame) -> DataFrame:
    """Per run and communication: leads due, delivered, missing, unexpected, and missing but delivered elsewhere."""
    pairs = runs.select(*PAIR).unionByName(decoded_files(facts).select(*PAIR)).distinct()
    counts = compared.groupBy(*PAIR).agg(
        F.count_if("due").alias("n_due"), F.count_if("delivered").alias("n_delivered"),
        F.count_if(~F.col("delivered")).alias("n_missing"), F.count_if(~F.col("due")).alias("n_unexpected"),
        F.count_if("elsewhere").alias("n_elsewhere"))
    return pairs.join(counts, PAIR, "left").na.fill(0)


LEAD = ["person_id", "communication_id", "selected_at", "step_id", "step_at"]


def missed_follow_ups(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Leads that a follow-up run had to move on and did not.

    A run moves on the waiting leads (status 0) of its message whose step lies before its process
    time.  ``moved_at`` is when a lead left that step after all, NULL if it never did.
    """
    steps = runs.select("run_id", "communication_id", "message_id", "process_at").distinct()
    waiting = (history.where("status = 0").select(*LEAD, "message_id", "lead_key").join(steps, ["communication_id", "message_id"])
               .where("step_at < process_at").groupBy("run_id", *LEAD, "process_at").agg(F.min("lead_key").alias("lead_key")))
    moved = history.where("status not in (0, 1)").groupBy(*LEAD).agg(F.min("status_at").alias("moved_at"))
    return (waiting.join(moved, LEAD, "left").where("moved_at is null or moved_at > process_at")
            .select("run_id", *LEAD, "process_at", "moved_at", "lead_key"))


def contact_pressure(leads: DataFrame, days: int = 7, limit: int = 3) -> DataFrame:
    """Per person, the most contacts within ``days`` times 24 hours, and whether they exceed ``limit``.

    A lead is one contact, at its first step time, however many collaterals it gets.  A period
    includes its start and not its end; ``peak_from`` is the earliest start of a fullest one.

    Periods are counted in stretches of time as long as a period, each together with the next one,
    so that a person's whole history never meets in one task.
    """
    length = dt.timedelta(days=days) // dt.timedelta(microseconds=1)
    touches = leads.groupBy("person_id", "lead_key", "communication_id").agg(F.min("step_at").alias("step_at"))
    contacts = (touches.groupBy("person_id", "lead_key").agg(F.min("step_at").alias("at"))
                .withColumn("micros", micros_between(ntz(EPOCH), F.col("at"))))
    times = contacts.groupBy("person_id", "at", "micros").agg(F.count("*").alias("n"))
    stretch = F.floor(F.col("micros") / length)
    placed = times.withColumn("own", stretch).withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    period = Window.partitionBy("person_id", "stretch").orderBy("micros").rangeBetween(0, length - 1)
    peaks = (placed.withColumn("full", F.sum("n").over(period)).where("stretch = own").groupBy("person_id")
             .agg(F.sum("n").alias("n_contacts"), F.max(F.struct("full", -F.col("micros"), "at")).alias("top"))
             .select("person_id", "n_contacts", F.col("top.full").alias("peak"), F.col("top.at").alias("peak_from")))
    since = F.col("micros") - micros_between(ntz(EPOCH), F.col("peak_from"))
    return (touches.drop("step_at").join(contacts, ["person_id", "lead_key"]).join(peaks, "person_id")
            .where((since >= 0) & (since < length)).groupBy("person_id", "n_contacts", "peak", "peak_from")
            .agg(F.count_distinct("communication_id").alias("n_communications"))
            .withColumn("over_limit", F.col("peak") > limit))
