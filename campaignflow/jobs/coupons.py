"""Coupon jobs over a table folder: routing, conflicts, supply, allocation,
publishing and pool quality checks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.jobs import defaults as D
from campaignflow.plans import coupons as C
from campaignflow.plans import rollback as R
from campaignflow.session import intermediates, materialize, path_exists
from campaignflow.sources.stored import append_rows, read_appended, rewrite_partitions
from campaignflow.sources.sinks import output_folder, publish_ledger, publish_run, published_run, replace_run, write_ledger_run
from campaignflow.sources.tables import Tables


# Partition column of a stored pool that this module starts, and about how many codes share a value of it.
GROUP = "incentive_group"
GROUP_CODES = 50_000


def _incentives(t: Tables) -> DataFrame:
    return C.resolve_incentives(t.campaign_packages, t.collaterals, t.incentive_elements)


def resolve_incentives(spark: SparkSession, folder: str) -> DataFrame:
    """Incentive number, program, kind and first-step flag per campaign package."""
    return _incentives(Tables(spark, folder))


def route_communications(spark: SparkSession, folder: str, phase: str = "first") -> DataFrame:
    """Per communication: allocate unique codes, non-unique codes, or skip."""
    t = Tables(spark, folder)
    return C.route_communications(t.campaign_packages, _incentives(t), phase)


def lead_coupon_demand(spark: SparkSession, folder: str, phase: str = "first",
                       run_id: str | None = None) -> DataFrame:
    """Every (lead, collateral, step, unique incentive) that needs a code."""
    t = Tables(spark, folder)
    return C.lead_demand(t.campaign_leads, _incentives(t), phase, t.campaign_runs, run_id)


def check_coupon_supply(spark: SparkSession, folder: str, rule: str = "pooled") -> DataFrame:
    """Free unique codes against first-step demand per collateral and pool."""
    t = Tables(spark, folder)
    demand = C.lead_demand(t.campaign_leads, _incentives(t), "first")
    return C.check_supply(t.coupon_codes, demand, rule)


def number_free_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Free codes of every pool numbered 1..n by (code, code_source)."""
    return C.number_free_codes(Tables(spark, folder).coupon_codes)


def _first_pairs(t: Tables) -> DataFrame:
    demand = materialize(C.lead_demand(t.campaign_leads, _incentives(t), "first"))
    return C.allocate_codes(demand, t.coupon_codes)


def allocate_coupon_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: each first-step demand row paired with a distinct free code of its pool."""
    return _first_pairs(Tables(spark, folder))


def allocate_codes_per_collateral(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy per-collateral pairing, flagging codes it would issue twice."""
    t = Tables(spark, folder)
    demand = materialize(C.lead_demand(t.campaign_leads, _incentives(t), "first"))
    return C.allocate_codes_per_collateral(demand, t.coupon_codes)


def consume_coupon_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The coupon pool after the first-step allocation marks its codes 'AS'."""
    t = Tables(spark, folder)
    return C.consume_codes(t.coupon_codes, _first_pairs(t))


def consume_stored_codes(spark: SparkSession, folder: str, pool_path: str | None = None) -> DataFrame:
    """Mark the codes of the first-step allocation in a stored pool, and return the pool.

    The pool is a table at ``pool_path``, partitioned by incentive or by group of incentives; where there is
    none yet, it starts as the coupon codes of ``folder``, in groups of about ``GROUP_CODES`` codes, so that its files
    grow with the codes and not with the incentives.  Only the partitions that codes were drawn from are rewritten.
    """
    codes = Tables(spark, folder).coupon_codes
    path = output_folder(spark, pool_path, "coupon-pool")
    if not path_exists(spark, path):
        groups = codes.count() // GROUP_CODES + 1
        grouped = codes.withColumn(GROUP, F.pmod(F.xxhash64("incentive"), F.lit(groups)).cast("int"))
        grouped.hint("rebalance", GROUP).write.partitionBy(GROUP).parquet(path)
    grouped = GROUP in spark.read.parquet(path).columns
    schema = codes.withColumn(GROUP, F.lit(0)).schema if grouped else codes.schema
    with intermediates(spark):
        pairs = materialize(_first_pairs(Tables(spark, folder)))
        touched = pairs
        if grouped:
            touched = materialize(spark.read.schema(schema).parquet(path).join(pairs.select("incentive").distinct(), "incentive", "left_semi")
                                  .select(GROUP).distinct())
        rewrite_partitions(spark, path, schema, GROUP if grouped else "incentive", touched,
                           lambda stored: C.consume_codes(stored, pairs, *([GROUP] if grouped else [])))
    return spark.read.schema(schema).parquet(path).select(*codes.columns)


def assignment_records(spark: SparkSession, folder: str, run_id: str = D.RUN_ID, user: str = D.USER,
                       load_id: str = D.LOAD_ID, campaign_source: int = D.CAMPAIGN_SOURCE,
                       log_source: int = D.LOG_SOURCE,
                       out_path: str | None = None) -> DataFrame:
    """Ledger rows of the first-step allocation, written to the run's folder
    of the ledger table at ``out_path`` (replacing earlier rows of the run)
    after checking that no ledger key repeats and no required field is NULL;
    returns the rows as written."""
    path = output_folder(spark, out_path, "coupon-ledger")
    with intermediates(spark):
        rows = C.assignment_records(_first_pairs(Tables(spark, folder)), run_id, user, load_id,
                                    campaign_source, log_source)
        write_ledger_run(rows, path, run_id, C.LEDGER_KEY, C.LEDGER_REQUIRED)
        return published_run(spark, rows, path, run_id)


def find_reservation_conflicts(spark: SparkSession, folder: str, job_history_id: str = D.JOB_HISTORY_ID,
                               phase: str = "first") -> DataFrame:
    """Wanted unique incentives held by other jobs' runs, and the communications they block."""
    t = Tables(spark, folder)
    return C.find_conflicts(_incentives(t), t.coupon_reservations, t.campaign_runs, job_history_id, phase)


def update_reservations(spark: SparkSession, folder: str, job_history_id: str = D.JOB_HISTORY_ID,
                        user: str = D.USER, at: dt.datetime = D.NOW, action: str = "reserve",
                        phase: str = "first") -> DataFrame:
    """The reservation ledger after this job reserves (or releases) its incentives."""
    t = Tables(spark, folder)
    inc = _incentives(t)
    conflicts = C.find_conflicts(inc, t.coupon_reservations, t.campaign_runs, job_history_id, phase)
    return C.update_reservations(t.coupon_reservations, inc, conflicts, job_history_id, user, at,
                                 action, phase)


def record_reservations(spark: SparkSession, folder: str, ledger_path: str | None = None,
                        job_history_id: str = D.JOB_HISTORY_ID, user: str = D.USER, at: dt.datetime = D.NOW,
                        phase: str = "first") -> DataFrame:
    """Append this job's reservations to a stored ledger, and return the ledger.

    The ledger is a table of appends at ``ledger_path`` that starts as the reservations of ``folder``.
    The rows of a job are added once, together, however often it runs.
    """
    t = Tables(spark, folder)
    path = output_folder(spark, ledger_path, "reservation-ledger")
    schema = t.coupon_reservations.schema
    append_rows(t.coupon_reservations, path, "start")
    ledger, inc = read_appended(spark, path, schema), _incentives(t)
    conflicts = C.find_conflicts(inc, ledger, t.campaign_runs, job_history_id, phase)
    append_rows(C.new_reservations(ledger, inc, conflicts, job_history_id, user, at, phase), path, job_history_id)
    return read_appended(spark, path, schema)


def coupon_failure_records(spark: SparkSession, folder: str, run_id: str = D.RUN_ID,
                           job_history_id: str = D.JOB_HISTORY_ID, out_path: str | None = None) -> DataFrame:
    """Failure rows of a first-step run (blocked by a reservation, or short
    of codes), replacing the run's earlier failure rows in the table at
    ``out_path``; returns the rows as written."""
    t = Tables(spark, folder)
    inc = _incentives(t)
    conflicts = C.find_conflicts(inc, t.coupon_reservations, t.campaign_runs, job_history_id, "first")
    supply = C.check_supply(t.coupon_codes, C.lead_demand(t.campaign_leads, inc, "first"), "pooled")
    rows = C.failure_records(conflicts, supply, run_id)
    return publish_run(spark, rows, output_folder(spark, out_path, "coupon-failures"), run_id)


def _store(path: str, name: str):
    """Write a table of a run under its name."""
    return lambda rows: rows.write.mode("overwrite").parquet(os.path.join(path, name))


def first_step_coupon_run(spark: SparkSession, folder: str, out_path: str | None = None,
                          run_id: str = D.RUN_ID, job_history_id: str = D.JOB_HISTORY_ID, user: str = D.USER,
                          load_id: str = D.LOAD_ID, now: dt.datetime = D.NOW,
                          campaign_source: int = D.CAMPAIGN_SOURCE, log_source: int = D.LOG_SOURCE) -> DataFrame:
    """The whole first-step coupon job, served all-or-nothing per
    communication, with every output written under ``out_path``.

    In order: the reservation ledger while the job holds its unblocked
    incentives (``reservations_held``, written before any code is paired), the ledger rows of the run
    (``ledger``, replacing the run's earlier rows, checked first), the pool
    with consumed codes set to 'AS' (``pool``, a new table), the coupon
    history of served leads and the failure records (both replacing the
    run), the status per communication, and last the ledger after the job
    releases its reservations (``reservations``).  Returns the ledger rows
    as written.
    """
    t = Tables(spark, folder)
    path = output_folder(spark, out_path, "coupon-run")
    with intermediates(spark):
        out = C.first_step_run(t.campaign_packages, t.collaterals, t.incentive_elements, t.coupon_codes,
                               t.campaign_leads, t.coupon_reservations, t.campaign_runs, run_id=run_id,
                               job_history_id=job_history_id, user=user, load_id=load_id, now=now,
                               campaign_source=campaign_source, log_source=log_source,
                               hold=_store(path, "reservations_held"))
        write_ledger_run(out["assignments"], os.path.join(path, "ledger"), run_id, C.LEDGER_KEY, C.LEDGER_REQUIRED)
        _store(path, "pool")(out["pool"])
        replace_run(out["history"], os.path.join(path, "history"), run_id)
        replace_run(out["failures"], os.path.join(path, "failures"), run_id)
        _store(path, "status")(out["status"])
        _store(path, "reservations")(out["released"])
        return published_run(spark, out["assignments"], os.path.join(path, "ledger"), run_id)


def coupon_history_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead and legal entity, the first-step codes in 40 slots."""
    t = Tables(spark, folder)
    return C.coupon_history(_first_pairs(t), t.campaign_leads)


def pool_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Free, assigned and unreadable codes per pool, and whether its incentive is known."""
    t = Tables(spark, folder)
    return C.pool_inventory(t.coupon_codes, t.incentive_elements)


def pool_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Code keys that repeat or carry a NULL status."""
    return C.pool_key_violations(Tables(spark, folder).coupon_codes)


def coupon_order_plan(spark: SparkSession, folder: str, since: dt.date | None = None) -> DataFrame:
    """Per pool, the codes missing for the leads of all steps and the day on which it runs short."""
    t = Tables(spark, folder)
    return C.order_plan(t.campaign_leads, _incentives(t), t.coupon_codes, since)


def follow_up_outputs(spark: SparkSession, folder: str, run_id: str | None = None,
                      job_history_id: str = D.JOB_HISTORY_ID, user: str = D.USER, load_id: str = D.LOAD_ID,
                      now: dt.datetime = D.NOW, hold=None) -> dict[str, DataFrame]:
    """Every named output of a follow-up run; with no run id, of every run."""
    t = Tables(spark, folder)
    batch = t.follow_up_runs if run_id is None else t.follow_up_runs.where(F.col("run_id") == run_id)
    return C.follow_up_run(t.campaign_packages, t.collaterals, t.incentive_elements, t.coupon_codes,
                           t.campaign_leads, t.coupon_reservations, t.campaign_runs, batch,
                           job_history_id=job_history_id, user=user, load_id=load_id, now=now, hold=hold)


def follow_up_coupon_run(spark: SparkSession, folder: str, out_path: str | None = None, **params) -> DataFrame:
    """The whole follow-up coupon job: the later steps of every communication of
    a run (of every run when no ``run_id`` is given), served all or nothing, and the failed ones
    rolled back.  Every output is a table under ``out_path``.

    In order: ``reservations_held`` before any code is paired, the ``failures``, then the
    rollback: ``leads`` with the failed communications waiting in their earlier step,
    the history tables without the failed step, and the answers and requests that wait again
    (``queue``); then the ``ledger``, the ``pool``, the coupon ``history`` and last
    the released ``reservations``.  Returns the ledger rows as written.
    """
    t = Tables(spark, folder)
    path = output_folder(spark, out_path, "follow-up-run")
    with intermediates(spark):
        out = follow_up_outputs(spark, folder, hold=_store(path, "reservations_held"), **params)
        _store(path, "failures")(out["failures"])

        failed = out["failed"]
        _store(path, "leads")(R.restore_current_leads(t.campaign_leads, t.lead_history, t.follow_up_runs, failed))
        for name, rows in R.purge_failed_batch(history_tables(t), failed)[0].items():
            _store(path, name)(rows)
        answers, old_answers = R.requeue_responses(t.response_queue, failed)
        requests, old_requests = R.requeue_requests(t.response_queue, answers)
        _store(path, "queue")(answers.unionByName(old_answers).unionByName(requests).unionByName(old_requests))

        ledger = publish_ledger(spark, out["assignments"], os.path.join(path, "ledger"), C.LEDGER_KEY, C.LEDGER_REQUIRED)
        _store(path, "pool")(out["pool"])
        _store(path, "history")(out["history"])
        _store(path, "reservations")(out["released"])
        return ledger


def history_tables(t: Tables) -> dict[str, tuple[DataFrame, str]]:
    """The history tables that a step writes, each with the column of the step's time."""
    return {"lead_history": (t.lead_history, "status_at"), "campaign_runs": (t.campaign_runs, "process_at"),
            "planned_outputs": (t.planned_outputs, "step_at")}
