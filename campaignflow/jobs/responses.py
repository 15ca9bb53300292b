"""Response jobs over a table folder: clean feed, engagement summaries and staging."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from campaignflow.plans import responses as R
from campaignflow.sources.sinks import output_folder, publish_run, publish_table, write_audit
from campaignflow.sources.tables import Tables

# Defaults of the parameterised response jobs.
HISTORY_MESSAGE = 1                      # message whose sends are listed
HISTORY_START = dt.date(2024, 1, 1)      # first send date listed
HISTORY_END = dt.date(2024, 1, 31)       # last send date listed
STAGE_RUN_ID = "RN_STAGE_0001"           # run id of the staged load window
STAGE_PROCESS_AT = dt.datetime(2024, 7, 1, 0, 0, 0)
STAGE_FROM = dt.datetime(2024, 1, 1)     # load window on received_at, [from, to)
STAGE_TO = dt.datetime(2024, 2, 1)
STAGE_SOURCE = "email_responses"         # source name written on the audit row


def dedupe_responses(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """First arrival of each response id with a known type (the clean feed).

    Rows whose type is unknown are quarantined to ``out_path/quarantine``,
    then the clean feed is written to ``out_path/clean`` and returned as
    written."""
    clean, rejected = R.dedupe_responses(Tables(spark, folder).email_responses)
    path = output_folder(spark, out_path, "responses")
    rejected.write.mode("overwrite").parquet(os.path.join(path, "quarantine"))
    return publish_table(spark, clean, os.path.join(path, "clean"))


def message_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: sends, bounces, opens, openers, clicks, clickers, unsubscribes, time frame."""
    return R.message_statistics(Tables(spark, folder).email_responses)


def time_distribution(spark: SparkSession, folder: str, interval: str = "hour") -> DataFrame:
    """Per message and hour (or day): counts of each response type."""
    return R.time_distribution(Tables(spark, folder).email_responses, interval)


def late_response_report(spark: SparkSession, folder: str, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per arrival day: responses received, late ones and the longest delay."""
    return R.late_response_report(Tables(spark, folder).email_responses, delay)


def bounce_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts to stop mailing after a hard bounce or an unsubscribe."""
    t = Tables(spark, folder)
    return R.bounce_suppression_list(t.email_responses, t.contacts)


def campaign_response_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per communication: leads, and those sent to, opened and clicked."""
    t = Tables(spark, folder)
    return R.campaign_response_funnel(t.campaign_leads, t.email_responses)


def approx_message_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per message and day: estimated distinct openers and clickers."""
    return R.approx_message_reach(Tables(spark, folder).email_responses)


def categorize_links(spark: SparkSession, folder: str, categories=R.DEFAULT_LINK_CATEGORIES) -> DataFrame:
    """Every link category whose pattern a clicked link matches."""
    return R.categorize_links(Tables(spark, folder).email_responses, categories)


def message_history(spark: SparkSession, folder: str, message_id: int = HISTORY_MESSAGE,
                    start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> DataFrame:
    """Sends of one message in a date range with their bounce, open and click outcome."""
    return R.message_history(Tables(spark, folder).email_responses, message_id, start, end)


def stage_responses(spark: SparkSession, folder: str, run_id: str = STAGE_RUN_ID,
                    process_at: dt.datetime = STAGE_PROCESS_AT, received_from: dt.datetime = STAGE_FROM,
                    received_to: dt.datetime = STAGE_TO, out_path: str | None = None,
                    source_name: str = STAGE_SOURCE) -> DataFrame:
    """Responses of one load window as staging rows of a run.

    Writes the run's audit row with its start time, replaces the run's rows
    in the staging table at ``out_path/staging`` (an empty window leaves the
    run empty), then rewrites the audit row with its end time; a failure in
    between leaves the end time NULL.  Returns the run's rows as written.
    """
    rows = R.stage_responses(Tables(spark, folder).email_responses, run_id, process_at,
                             received_from, received_to)
    path = output_folder(spark, out_path, "staging")
    audit = os.path.join(path, "audit")
    write_audit(spark, audit, run_id, source_name, process_at, None)
    staged = publish_run(spark, rows, os.path.join(path, "staging"), run_id)
    write_audit(spark, audit, run_id, source_name, process_at, process_at)
    return staged
