"""Batch rollback: undo the follow-up step of communications that failed.

A follow-up coupon run that cannot serve a communication (its incentive is
held by another run, or its pool is short) must leave no trace of that
step: the leads go back to waiting, the batch's rows leave the history
tables, and the answers and requests it consumed are queued again.

``failed`` is always a DataFrame with (run_id, communication_id, process_at):
one row per failed communication of a run, with the time of its step.  Every
step is a join against it, so the work is distributed over the lead and
response tables and the failed set is never collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses that a step sets for good; a lead that it gave any other goes back to waiting.
FINAL_STATUSES = (1, 2, 4, 11, 18)
WAITING = 1

LEAD = ["person_id", "communication_id", "selected_at", "step_id", "step_at"]
SETTINGS = ["delay_days", "reminder", "reminder_origin", "reminder_days"]


def _with_failed(rows: DataFrame, failed: DataFrame, time_col: str, how: str) -> DataFrame:
    keys = failed.select(F.col("communication_id").alias("_communication"), F.col("process_at").alias("_at")).distinct()
    return rows.join(keys, (F.col("communication_id") == F.col("_communication")) & (F.col(time_col) == F.col("_at")), how)


def failed_at(rows: DataFrame, failed: DataFrame, time_col: str) -> DataFrame:
    """Rows of a failed communication whose ``time_col`` is the time of its step."""
    return _with_failed(rows, failed, time_col, "left_semi")


def not_failed_at(rows: DataFrame, failed: DataFrame, time_col: str) -> DataFrame:
    """All other rows, those without a time or communication included."""
    return _with_failed(rows, failed, time_col, "left_anti")


def lead_timers(leads: DataFrame, settings: DataFrame) -> DataFrame:
    """Leads with ``next_action_at`` and ``reminder_at``, from the settings of their message.

    ``settings`` holds ``delay_days``, ``reminder``, ``reminder_origin`` and
    ``reminder_days`` per communication and message.  The next action is the step
    time plus the delay (none counts as 0).  With the reminder on, origin 1
    reminds at step time plus the reminder days and origin 4 at the step time
    itself; any other case has no reminder.
    """
    key = ["communication_id", "message_id"]
    one = settings.groupBy(*key).agg(F.max(F.struct(*SETTINGS)).alias("_set"))
    step = F.col("step_at")
    after = {c: F.timestamp_add("DAY", F.coalesce(F.col(f"_set.{c}"), F.lit(0)).cast("int"), step)
             for c in ("delay_days", "reminder_days")}
    origin = F.when(F.col("_set.reminder") == 1, F.col("_set.reminder_origin"))
    return leads.join(one, key, "left").select(
        *[leads[c] for c in leads.columns], after["delay_days"].alias("next_action_at"),
        F.when(origin == 1, after["reminder_days"]).when(origin == 4, step).alias("reminder_at"))


def restore_current_leads(current: DataFrame, history: DataFrame, settings: DataFrame, failed: DataFrame) -> DataFrame:
    """Current leads with the failed steps undone.

    The leads that a failed step selected are dropped.  The leads that it moved on come
    back from ``history`` as they were in the step before, waiting and with new
    timers; those to which it gave a final status stay moved.  ``history`` holds
    each lead once with status 0 and each of its status changes, as before any purge.
    """
    moved = (failed_at(history.where(F.col("status") != 0), failed, "status_at")
             .where(~F.col("status").isin(*FINAL_STATUSES)).select(*LEAD).distinct())
    waiting = (history.where(F.col("status") == 0).join(moved, LEAD, "left_semi")
               .withColumn("status", F.lit(WAITING).cast(current.schema["status"].dataType)))
    columns = [c for c in waiting.columns if c in current.columns]
    restored = lead_timers(waiting.select(*columns), settings)
    return not_failed_at(current, failed, "step_at").unionByName(restored, allowMissingColumns=True)


def purge_failed_batch(tables: Mapping[str, tuple[DataFrame, str]], failed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the failed steps from every history table.

    ``tables`` maps a name to (rows, time column); a row is deleted when its
    communication failed and its time is that of the step.  Returns the
    remaining rows per table and one report row per table with the rows
    before, deleted and after.
    """
    remaining, reports = {}, []
    for name, (rows, time_col) in tables.items():
        remaining[name] = not_failed_at(rows, failed, time_col)
        reports.append(_with_failed(rows, failed, time_col, "left").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_before"), F.count("_at").alias("rows_deleted"),
            F.count_if(F.col("_at").isNull()).alias("rows_after")))
    report = reports[0]
    for one in reports[1:]:
        report = report.unionByName(one)
    return remaining, report


def requeue_responses(queue: DataFrame, failed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(waiting, processed) answers after those that a failed step processed wait again.

    ``queue`` holds answers (request type 0) and requests; ``status_at`` is when a
    row was processed, NULL while it waits.  No answer waits twice.
    """
    answers = queue.where(F.col("request_type") == 0)
    return _requeue(answers, failed_at(answers, failed, "status_at"), not_failed_at(answers, failed, "status_at"))


def requeue_requests(queue: DataFrame, waiting_answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(waiting, processed) requests after those whose answer (same lead key and
    response time) waits again wait too.  No request waits twice."""
    requests = queue.where(F.coalesce(F.col("request_type") != 0, F.lit(True)))
    key = ["lead_key", "response_at"]
    answers = waiting_answers.select(*key).distinct()
    return _requeue(requests, requests.join(answers, key, "left_semi").select(*queue.columns),
                    requests.join(answers, key, "left_anti").select(*queue.columns))


def _requeue(rows: DataFrame, again: DataFrame, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    never = F.lit(None).cast(rows.schema["status_at"].dataType)
    waiting = others.where("status_at is null").unionByName(again.withColumn("status_at", never)).distinct()
    return waiting, others.where("status_at is not null")
