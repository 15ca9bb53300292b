"""Rollback jobs: undo the follow-up step of communications that failed.

The failed set comes from the follow-up coupon run over the same folder
(every run when no run id is given).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaignflow.jobs.coupons import follow_up_outputs, history_tables
from campaignflow.plans import rollback as R
from campaignflow.sources.sinks import output_folder
from campaignflow.sources.tables import Tables


def lead_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Next action and reminder time of every lead that a follow-up run may put back."""
    t = Tables(spark, folder)
    return R.lead_timers(t.lead_history.where("status = 0"), t.follow_up_runs)


def restore_current_leads(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Current leads with the failed follow-up steps undone."""
    t = Tables(spark, folder)
    failed = follow_up_outputs(spark, folder, run_id)["failed"]
    return R.restore_current_leads(t.campaign_leads, t.lead_history, t.follow_up_runs, failed)


def purge_failed_batch(spark: SparkSession, folder: str, run_id: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Write each history table without the failed steps under ``out_path``;
    returns the rows before, deleted and after per table."""
    failed = follow_up_outputs(spark, folder, run_id)["failed"]
    remaining, report = R.purge_failed_batch(history_tables(Tables(spark, folder)), failed)
    path = output_folder(spark, out_path, "purged-history")
    for name, rows in remaining.items():
        rows.write.mode("overwrite").parquet(os.path.join(path, name))
    return report


def requeue_responses(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Waiting answers after those that failed follow-up steps processed wait again."""
    failed = follow_up_outputs(spark, folder, run_id)["failed"]
    return R.requeue_responses(Tables(spark, folder).response_queue, failed)[0]


def requeue_requests(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Waiting requests after those whose answer waits again wait too."""
    return R.requeue_requests(Tables(spark, folder).response_queue, requeue_responses(spark, folder, run_id))[0]
