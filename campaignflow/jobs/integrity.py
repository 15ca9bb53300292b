"""Integrity jobs over a table folder: references, delivered against due leads, missed follow-ups, contact pressure."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaignflow.plans import delivery as V
from campaignflow.plans import integrity as I
from campaignflow.session import intermediates, materialize
from campaignflow.sources.sinks import output_folder, publish_table
from campaignflow.sources.tables import Tables, read_table

CONTACT_DAYS = 7    # length of the period in which contacts are counted
CONTACT_LIMIT = 3   # contacts that a person may get within it


def check_references(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Per reference between the tables: rows, rows without a value and rows that point at nothing.

    Writes the values that point at nothing to ``out_path/orphans``, with the rows of each.
    """
    names = {name for ref in I.REFERENCES for name in (ref.table, ref.target_table)}
    tables = {name: read_table(spark, folder, name) for name in names}
    path = output_folder(spark, out_path, "references")
    return I.reference_report(tables, publish_table(spark, I.orphan_values(tables), os.path.join(path, "orphans")))


def reconcile_delivery(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Per run and communication: leads that were due against those that its extracts handed over.

    Writes the missing and unexpected leads to ``out_path/differences`` and the returned table to
    ``out_path/balance``.
    """
    t = Tables(spark, folder)
    facts = V.file_facts(t.lead_extract_lines)
    path = output_folder(spark, out_path, "reconciliation")
    with intermediates(spark):
        facts = materialize(facts)
        records = V.parse_extract_records(t.lead_extract_lines, facts)[0]
        compared = materialize(I.compare_delivery(t.campaign_runs, t.campaign_leads, records, facts))
        compared.where("due != delivered").write.mode("overwrite").parquet(os.path.join(path, "differences"))
        return publish_table(spark, I.delivery_balance(t.campaign_runs, facts, compared), os.path.join(path, "balance"))


def missed_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Leads that a follow-up run left behind, and when they moved on after all."""
    t = Tables(spark, folder)
    return I.missed_follow_ups(t.follow_up_runs, t.lead_history)


def contact_pressure(spark: SparkSession, folder: str, days: int = CONTACT_DAYS, limit: int = CONTACT_LIMIT) -> DataFrame:
    """Per person: the most contacts within a few days across all campaigns, and whether they exceed the limit."""
    return I.contact_pressure(Tables(spark, folder).campaign_leads, days, limit)
