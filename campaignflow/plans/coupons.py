"""Coupon allocation: give each lead a single-use code from a finite pool.

The job decodes which incentive each campaign package carries, decides per
communication whether unique codes are needed, checks reservations held by
other runs and the free supply of each pool, pairs demand rows with free
codes in a fixed order, and publishes ledger rows, the consumed pool, the
per-lead history and failure records.

All functions take and return DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.functions.time import ntz
from campaignflow.functions.text import norm_flag, whole_number
from campaignflow.operators.numbering import number_rows
from campaignflow.session import materialize

POOL = ["incentive", "program"]
CODE_KEY = ["incentive", "program", "code", "code_source"]
# Key and required fields of the coupon ledger: a code goes to a lead once.
LEDGER_KEY = ["incentive", "program", "code", "code_source", "lead_key"]
LEDGER_REQUIRED = LEDGER_KEY + ["communication_id", "run_id"]
DEMAND_KEY = ["lead_key", "communication_id", "collateral_id", "step_id", "incentive", "program"]
DEMAND_ORDER = ["communication_id", "collateral_id", "step_id", "lead_key"]

INCENTIVE_ELEMENT = 94      # element id of an incentive row in the generic element table
RESERVATION_TYPE = 12       # component type of a coupon reservation
HISTORY_SLOTS = 40          # code columns per lead in the coupon history


# --------------------------------------------------------------------------
# Incentives and routing
# --------------------------------------------------------------------------

def resolve_incentives(packages: DataFrame, collaterals: DataFrame, elements: DataFrame) -> DataFrame:
    """Distinct (communication, plan, collateral, step) with the incentive its
    collateral carries: number, program, kind ('CPY' unique, 'CPN' non-unique)
    and the first-step flag.  Only element-94 rows with key3 'I' count."""
    el = (elements.where((F.col("element_id") == INCENTIVE_ELEMENT) & (norm_flag("key3") == "I"))
          .select("incentive_ref",
                  whole_number("key1").alias("incentive"),
                  whole_number("key4", "int").alias("program"),
                  norm_flag("key2").alias("kind")))
    col = collaterals.where(F.col("incentive_ref").isNotNull()).select("collateral_id", "incentive_ref")
    pk = packages.select("communication_id", "plan_id", "collateral_id", "step_id",
                         (F.col("first_step") == 1).alias("first_step")).distinct()
    return (pk.join(col, "collateral_id").join(el, "incentive_ref")
            .select("communication_id", "plan_id", "collateral_id", "step_id",
                    "incentive", "program", "kind", "first_step")
            .distinct())


def _phase_filter(phase: str):
    if phase == "first":
        return F.col("first_step")
    if phase == "follow_up":
        return ~F.col("first_step")
    raise ValueError(f"unknown phase {phase!r}")


def route_communications(packages: DataFrame, incentives: DataFrame, phase: str = "first") -> DataFrame:
    """Per communication: 'unique' if a package of the phase has kind CPY,
    else (first step only) 'non_unique' if one has CPN, else 'skip'."""
    inc = incentives.where(_phase_filter(phase))
    flags = inc.groupBy("communication_id").agg(
        F.bool_or(F.col("kind") == "CPY").alias("any_cpy"),
        F.bool_or(F.col("kind") == "CPN").alias("any_cpn"))
    comms = packages.select("communication_id").distinct()
    routed = comms.join(flags, "communication_id", "left")
    route = F.when(F.coalesce("any_cpy", F.lit(False)), "unique")
    if phase == "first":
        route = route.when(F.coalesce("any_cpn", F.lit(False)), "non_unique")
    return routed.select("communication_id", route.otherwise("skip").alias("route"))


def unique_incentives(incentives: DataFrame, phase: str) -> DataFrame:
    """Packages that carry a readable unique-code incentive: those of the
    first step, or of every step for the phases 'follow_up' and 'all'."""
    cond = (F.col("kind") == "CPY") & F.col("incentive").isNotNull()
    if phase == "first":
        cond = cond & F.col("first_step")
    elif phase not in ("follow_up", "all"):
        raise ValueError(f"unknown phase {phase!r}")
    return incentives.where(cond)


# --------------------------------------------------------------------------
# Reservations
# --------------------------------------------------------------------------

def find_conflicts(incentives: DataFrame, reservations: DataFrame, runs: DataFrame,
                   job_history_id: str, phase: str = "first") -> DataFrame:
    """Wanted unique incentives held by another job that has a run row, with
    every communication of the holder's run."""
    wanted = unique_incentives(incentives, phase).select("communication_id", "incentive").distinct()
    held = (reservations
            .where((F.col("component_type") == RESERVATION_TYPE)
                   & (F.col("job_history_id") != F.lit(job_history_id)))
            .select(whole_number("component_id").alias("incentive"),
                    F.col("job_history_id").alias("blocking_job_history_id"))
            .where(F.col("incentive").isNotNull()).distinct())
    holder_run = runs.select(F.col("job_history_id").alias("blocking_job_history_id"),
                             F.col("run_id").alias("blocking_run_id")).distinct()
    run_comms = runs.select(F.col("run_id").alias("blocking_run_id"),
                            F.col("communication_id").alias("blocking_communication_id")).distinct()
    return (wanted.join(held, "incentive")
            .join(holder_run, "blocking_job_history_id")
            .join(run_comms, "blocking_run_id")
            .select("communication_id", "incentive", "blocking_job_history_id",
                    "blocking_run_id", "blocking_communication_id")
            .distinct())


def update_reservations(reservations: DataFrame, incentives: DataFrame, conflicts: DataFrame,
                        job_history_id: str, user: str, at: dt.datetime,
                        action: str = "reserve", phase: str = "first") -> DataFrame:
    """The reservation ledger after this job reserves its unblocked unique
    incentives ('reserve') or drops all of its rows ('release')."""
    cols = ["component_id", "component_type", "job_history_id", "update_user", "updated_at"]
    if action == "release":
        return reservations.where(~F.col("job_history_id").eqNullSafe(F.lit(job_history_id))).select(*cols)
    if action != "reserve":
        raise ValueError(f"unknown action {action!r}")
    return reservations.select(*cols).unionByName(
        new_reservations(reservations, incentives, conflicts, job_history_id, user, at, phase))


def new_reservations(reservations: DataFrame, incentives: DataFrame, conflicts: DataFrame,
                     job_history_id: str, user: str, at: dt.datetime, phase: str = "first") -> DataFrame:
    """The rows that this job adds to the ledger for its unblocked unique incentives."""
    blocked = conflicts.select("communication_id").distinct()
    wanted = (unique_incentives(incentives, phase)
              .join(blocked, "communication_id", "left_anti")
              .select("incentive").distinct())
    own = (reservations.where((F.col("component_type") == RESERVATION_TYPE)
                              & (F.col("job_history_id") == F.lit(job_history_id)))
           .select(whole_number("component_id").alias("incentive")))
    return (wanted.join(own, "incentive", "left_anti")
            .select(F.col("incentive").cast("string").alias("component_id"),
                    F.lit(RESERVATION_TYPE).alias("component_type"),
                    F.lit(job_history_id).alias("job_history_id"),
                    F.lit(user).alias("update_user"),
                    ntz(at).alias("updated_at")))


# --------------------------------------------------------------------------
# Demand and supply
# --------------------------------------------------------------------------

def lead_demand(leads: DataFrame, incentives: DataFrame, phase: str = "first",
                runs: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """One row per (lead, collateral, step, unique incentive) that needs a code.

    Follow-up demand keeps only leads whose step time is the process time of
    the run's row for their communication.
    """
    inc = (unique_incentives(incentives, phase)
           .select("communication_id", "collateral_id", "step_id", "incentive", "program").distinct())
    lead = leads.select("lead_key", "communication_id", "collateral_id", "step_id", "person_id", "step_at")
    if phase == "follow_up":
        if runs is None or run_id is None:
            raise ValueError("follow-up demand needs runs and run_id")
        at = (runs.where(F.col("run_id") == F.lit(run_id))
              .select("communication_id", F.col("process_at").alias("step_at")).distinct())
        lead = lead.join(at, ["communication_id", "step_at"], "left_semi")
    return (lead.join(inc, ["communication_id", "collateral_id", "step_id"])
            .groupBy(*DEMAND_KEY)
            .agg(F.min("person_id").alias("person_id"), F.min("step_at").alias("step_at")))


def free_codes(codes: DataFrame) -> DataFrame:
    """Distinct free code keys with their legal entity (status 'UN', case-blind)."""
    return (codes.where(norm_flag("status") == "UN")
            .groupBy(*CODE_KEY).agg(F.min("legal_entity").alias("legal_entity")))


def check_supply(codes: DataFrame, demand: DataFrame, rule: str = "pooled") -> DataFrame:
    """Free codes against demand per (communication, collateral, pool).

    'pooled' compares the pool's free codes with the summed demand of every
    row drawing on it; 'average' splits the pool evenly over those rows.
    """
    per = demand.groupBy("communication_id", "collateral_id", *POOL).agg(
        F.count(F.lit(1)).alias("n_leads"))
    wanted_pools = per.select(*POOL).distinct()
    supply = (free_codes(codes).join(wanted_pools, POOL, "left_semi")
              .groupBy(*POOL).agg(F.count(F.lit(1)).alias("n_free")))
    pool_w = Window.partitionBy(*POOL)
    joined = per.join(supply, POOL, "left").withColumn("n_free", F.coalesce("n_free", F.lit(0)))
    if rule == "pooled":
        out = joined.select("communication_id", "collateral_id", *POOL,
                            F.col("n_free").cast("long").alias("n_codes"), "n_leads",
                            (F.sum("n_leads").over(pool_w) > F.col("n_free")).alias("short"))
    elif rule == "average":
        out = (joined.withColumn("_rows", F.count(F.lit(1)).over(pool_w)).withColumn("n_codes", F.expr("n_free div _rows"))
               .select("communication_id", "collateral_id", *POOL, "n_codes", "n_leads",
                       (F.col("n_codes") < F.col("n_leads")).alias("short")))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return out.select("communication_id", "collateral_id", "incentive", "program",
                      F.col("n_codes").cast("long"), F.col("n_leads").cast("long"), "short")


def order_plan(leads: DataFrame, incentives: DataFrame, codes: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Per pool, how many codes the leads of all steps need beyond the free
    ones, and the first day on which the demand so far exceeds them.

    Demand is dated by its earliest step time; days before ``since`` are left
    out.  A pool without a program has no codes.
    """
    demand = lead_demand(leads, incentives, "all").withColumn("_day", F.to_date("step_at"))
    if since is not None:
        demand = demand.where(F.col("_day") >= F.lit(since))
    daily = demand.groupBy(*POOL, "_day").agg(F.count(F.lit(1)).alias("_n"))
    free = free_codes(codes).groupBy(*POOL).agg(F.count(F.lit(1)).alias("n_free"))
    so_far = Window.partitionBy(*POOL).orderBy("_day")
    days = (daily.join(free, POOL, "left").withColumn("n_free", F.coalesce("n_free", F.lit(0)))
            .withColumn("_needed", F.sum("_n").over(so_far)))
    plan = days.groupBy(*POOL, "n_free").agg(
        F.sum("_n").alias("n_needed"), F.min(F.when(F.col("_needed") > F.col("n_free"), F.col("_day"))).alias("short_on"))
    return plan.select(*POOL, "n_free", "n_needed",
                       F.greatest(F.col("n_needed") - F.col("n_free"), F.lit(0)).alias("n_missing"), "short_on")


# --------------------------------------------------------------------------
# Numbering and pairing
# --------------------------------------------------------------------------

def number_free_codes(codes: DataFrame) -> DataFrame:
    """Free codes numbered 1..n per pool by (code, code_source)."""
    return number_rows(free_codes(codes), POOL, ["code", "code_source"], "number")


def allocate_codes(demand: DataFrame, codes: DataFrame,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Pair the k-th demand row of each pool with its k-th free code.

    Codes are numbered only in pools with demand, and codes numbered past the
    pool's demand are dropped before the pairing join, so spare codes never
    travel further.  ``carry`` names extra demand columns (such as the run)
    that are kept on the pairs and also order the demand after the usual key.
    """
    demand = demand.select(*DEMAND_KEY, "person_id", *carry)
    pools = demand.groupBy(*POOL).agg(F.count(F.lit(1)).alias("_m"))
    free = free_codes(codes).join(pools.select(*POOL), POOL, "left_semi")
    numbered_codes = number_rows(free, POOL, ["code", "code_source"], "number")
    numbered_demand = number_rows(demand, POOL, DEMAND_ORDER + list(carry), "number")
    useful = (numbered_codes.join(pools, POOL)
              .where(F.col("number") <= F.col("_m")).drop("_m"))
    return (numbered_demand.join(useful, POOL + ["number"])
            .select("lead_key", "communication_id", "collateral_id", "step_id", "incentive", "program",
                    "code", "code_source", "legal_entity", "person_id", *carry))


def allocate_codes_per_collateral(demand: DataFrame, codes: DataFrame) -> DataFrame:
    """The legacy pairing: numbering restarts for every (communication,
    collateral, step), so collaterals sharing a pool can issue one code twice.
    ``reused`` marks code keys paired with more than one demand row."""
    demand = demand.select(*DEMAND_KEY)
    group = ["communication_id", "collateral_id", "step_id"] + POOL
    numbered_demand = number_rows(demand, group, ["lead_key"], "number")
    need = numbered_demand.groupBy(*POOL).agg(F.max("number").alias("_m"))
    free = free_codes(codes).join(need.select(*POOL), POOL, "left_semi")
    numbered_codes = (number_rows(free, POOL, ["code", "code_source"], "number")
                      .join(need, POOL).where(F.col("number") <= F.col("_m")).drop("_m", "legal_entity"))
    paired = numbered_demand.join(numbered_codes, POOL + ["number"])
    uses = Window.partitionBy(*CODE_KEY)
    return paired.select("lead_key", "communication_id", "collateral_id", "step_id", "incentive",
                         "program", "code", "code_source",
                         (F.count(F.lit(1)).over(uses) > 1).alias("reused"))


def consume_codes(codes: DataFrame, assignments: DataFrame, *others: str) -> DataFrame:
    """The pool with every row of an assigned code key set to 'AS'; all other
    rows, repeats included, unchanged.  ``others`` names further columns to keep."""
    taken = assignments.select(*CODE_KEY).distinct().withColumn("_taken", F.lit(True))
    return (codes.join(taken, CODE_KEY, "left")
            .select("incentive", "program", "code", "code_source", "legal_entity",
                    F.when(F.col("_taken"), F.lit("AS")).otherwise(F.col("status")).alias("status"),
                    "loaded_at", *others))


# --------------------------------------------------------------------------
# Publishing
# --------------------------------------------------------------------------

def assignment_records(pairs: DataFrame, run_id: str | None, user: str, load_id: str,
                       campaign_source: int = 1234, log_source: int = 23) -> DataFrame:
    """The 13-column ledger row of every allocated pair.  With ``run_id``
    None the pairs carry their own ``run_id`` column."""
    run = F.col("run_id") if run_id is None else F.lit(run_id)
    return pairs.select(
        "incentive", "program", "code", "code_source", "lead_key",
        F.col("legal_entity").cast("smallint"), F.col("person_id").cast("bigint"), "communication_id",
        F.lit(campaign_source).cast("int").alias("campaign_source"),
        run.alias("run_id"),
        F.lit(Decimal(log_source)).cast("decimal(18,0)").alias("log_source"),
        F.lit(user).alias("log_user"),
        F.lit(load_id).alias("log_load_id"))


def coupon_history(assignments: DataFrame, leads: DataFrame, slots: int = HISTORY_SLOTS) -> DataFrame:
    """One row per (lead, legal entity): the lead's natural key, two empty
    placeholders and ``slots`` code columns in incentive order (ties by code).

    Slots are numbered per lead, as the ledger does, so a lead whose codes
    span two legal entities has gaps in each row.  ``more_codes`` lists the
    codes past the last slot in the same order, empty for most leads.
    """
    w = Window.partitionBy("lead_key").orderBy("incentive", "program", "code", "code_source")
    ranked = assignments.select("lead_key", "legal_entity", "incentive", "program", "code", "code_source") \
        .withColumn("slot", F.row_number().over(w))
    pivot = ranked.groupBy("lead_key", "legal_entity").agg(
        *[F.max(F.when(F.col("slot") == k, F.col("code"))).alias(f"code_{k}") for k in range(1, slots + 1)],
        F.array_sort(F.collect_list(F.when(F.col("slot") > slots, F.struct("slot", "code"))))["code"].alias("more_codes"))
    natural = ["communication_id", "plan_id", "household_id", "consumer_id", "person_id",
               "selected_at", "selection_group", "step_id", "step_at", "message_id"]
    key_w = Window.partitionBy("lead_key").orderBy(*natural)
    lead_rows = (leads.select("lead_key", *natural)
                 .join(pivot.select("lead_key").distinct(), "lead_key", "left_semi")
                 .withColumn("_r", F.row_number().over(key_w)).where("_r = 1").drop("_r"))
    return (pivot.join(lead_rows, "lead_key", "left")
            .select("lead_key", *natural, "legal_entity",
                    F.lit(None).cast("string").alias("placeholder_1"),
                    F.lit(None).cast("string").alias("placeholder_2"),
                    *[f"code_{k}" for k in range(1, slots + 1)], "more_codes"))


def failure_records(conflicts: DataFrame, supply: DataFrame, run_id: str,
                    step_id: str | None = None, step_at: dt.datetime | None = None) -> DataFrame:
    """Distinct failure rows: type 1 blocked (with the blocker), type 2 short
    (with both counts) for communications that are not blocked."""
    blocked = conflicts.select(
        "communication_id", F.lit(1).cast("tinyint").alias("failure_type"), "incentive",
        F.lit(None).cast("long").alias("n_codes"), F.lit(None).cast("long").alias("n_leads"),
        "blocking_communication_id", "blocking_run_id")
    short = (supply.where("short")
             .join(conflicts.select("communication_id").distinct(), "communication_id", "left_anti")
             .select("communication_id", F.lit(2).cast("tinyint").alias("failure_type"), "incentive",
                     "n_codes", "n_leads",
                     F.lit(None).cast("string").alias("blocking_communication_id"),
                     F.lit(None).cast("string").alias("blocking_run_id")))
    return (blocked.unionByName(short).distinct()
            .select("communication_id", F.lit(run_id).alias("run_id"), "failure_type", "incentive",
                    "n_codes", "n_leads", "blocking_communication_id", "blocking_run_id",
                    F.lit(step_id).cast("string").alias("step_id"),
                    ntz(step_at).alias("step_at")))


# --------------------------------------------------------------------------
# Whole first-step run
# --------------------------------------------------------------------------

def first_step_run(packages: DataFrame, collaterals: DataFrame, elements: DataFrame, codes: DataFrame,
                   leads: DataFrame, reservations: DataFrame, runs: DataFrame, *, run_id: str,
                   job_history_id: str, user: str, load_id: str, now: dt.datetime,
                   campaign_source: int = 1234, log_source: int = 23,
                   hold: Callable[[DataFrame], None] | None = None) -> dict[str, DataFrame]:
    """Route, check conflicts and supply, allocate all-or-nothing per
    communication, and derive every output of the run.

    ``hold`` gets the reservation ledger to store before any code is paired, so
    that no other run takes codes of the same pools.

    Returns named DataFrames: ``assignments`` (ledger rows), ``pool``
    (codes after consumption), ``history``, ``failures``, ``reserved`` (the
    ledger while the run holds its incentives), ``released`` (after the run)
    and ``status`` (served, blocked, short or skipped per communication).
    """
    incentives = resolve_incentives(packages, collaterals, elements)
    routes = route_communications(packages, incentives, "first")
    # Conflicts feed the status, both reservation ledgers and the failures;
    # demand feeds supply, the status and the numbering; supply (a scan of
    # the whole pool) feeds the status and the failures.  Each is written
    # once rather than recomputed by every step that reads it.
    conflicts = materialize(find_conflicts(incentives, reservations, runs, job_history_id, "first"))
    demand = materialize(lead_demand(leads, incentives, "first"))
    supply = materialize(check_supply(codes, demand, "pooled"))

    blocked = conflicts.select("communication_id").distinct().withColumn("_blocked", F.lit(True))
    short = supply.where("short").select("communication_id").distinct().withColumn("_short", F.lit(True))
    status = (routes.join(blocked, "communication_id", "left").join(short, "communication_id", "left")
              .select("communication_id", "route",
                      F.when(F.col("route") != "unique", "skipped")
                      .when(F.col("_blocked"), "blocked")
                      .when(F.col("_short"), "short")
                      .otherwise("served").alias("status")))
    status = materialize(status)  # one row per communication
    reserved = update_reservations(reservations, incentives, conflicts, job_history_id, user, now,
                                   "reserve", "first")
    released = update_reservations(reserved, incentives, conflicts, job_history_id, user, now,
                                   "release", "first")
    if hold is not None:
        hold(reserved)
    served = status.where(F.col("status") == "served").select("communication_id")
    served_demand = demand.join(served, "communication_id", "left_semi")
    # The pairs feed the ledger, its checks, the consumed pool and the
    # history; they are written once instead of re-allocated for each.
    pairs = materialize(allocate_codes(served_demand, codes))
    assignments = assignment_records(pairs, run_id, user, load_id, campaign_source, log_source)
    return {
        "assignments": assignments,
        "pool": consume_codes(codes, pairs),
        "history": coupon_history(pairs, leads),
        "failures": failure_records(conflicts, supply, run_id),
        "reserved": reserved,
        "released": released,
        "status": status,
        "conflicts": conflicts,
        "supply": supply,
    }


# --------------------------------------------------------------------------
# Whole follow-up run
# --------------------------------------------------------------------------

def follow_up_run(packages: DataFrame, collaterals: DataFrame, elements: DataFrame, codes: DataFrame,
                  leads: DataFrame, reservations: DataFrame, runs: DataFrame, batch: DataFrame, *,
                  job_history_id: str, user: str, load_id: str, now: dt.datetime,
                  campaign_source: int = 1234, log_source: int = 23,
                  hold: Callable[[DataFrame], None] | None = None) -> dict[str, DataFrame]:
    """Serve the later steps of every communication in ``batch``, all or nothing
    per communication, and name the communications to roll back.

    ``batch`` has one row (run_id, communication_id, process_at) per communication
    of a run, or of several; its leads are those whose step time is the process time.
    A communication fails when another job holds one of its unique incentives
    (type 1) or its pool cannot serve it (type 2); both kinds are recorded for each of its steps.
    Failed communications get no codes; ``failed`` lists them for the rollback.
    ``hold`` gets the reservation ledger to store before any code is paired.
    """
    batch = batch.select("run_id", "communication_id", "process_at").distinct()
    later = (resolve_incentives(packages, collaterals, elements).where(~F.col("first_step"))
             .join(batch.select("communication_id").distinct(), "communication_id", "left_semi"))
    wanted = (unique_incentives(later, "follow_up")
              .select("communication_id", "collateral_id", "step_id", "incentive", "program").distinct())
    at_step = (leads.select("lead_key", "communication_id", "collateral_id", "step_id", "person_id", "step_at")
               .join(batch.withColumnRenamed("process_at", "step_at"), ["communication_id", "step_at"]))
    demand = materialize(at_step.join(wanted, ["communication_id", "collateral_id", "step_id"])
                         .groupBy(*DEMAND_KEY, "run_id")
                         .agg(F.min("person_id").alias("person_id"), F.min("step_at").alias("step_at")))

    conflicts = materialize(find_conflicts(later, reservations, runs, job_history_id, "follow_up"))
    supply = check_supply(codes, demand.drop("run_id"), "pooled")
    steps = demand.select("run_id", "communication_id", "step_id", "step_at").distinct()
    blocked = conflicts.select(
        "communication_id", F.lit(1).cast("tinyint").alias("failure_type"), "incentive",
        F.lit(None).cast("long").alias("n_codes"), F.lit(None).cast("long").alias("n_leads"),
        "blocking_communication_id", "blocking_run_id")
    short = supply.where("short").select(
        "communication_id", F.lit(2).cast("tinyint").alias("failure_type"), "incentive", "n_codes", "n_leads",
        F.lit(None).cast("string").alias("blocking_communication_id"),
        F.lit(None).cast("string").alias("blocking_run_id"))
    failures = materialize(
        blocked.unionByName(short).distinct().join(steps, "communication_id")
        .select("communication_id", "run_id", "failure_type", "incentive", "n_codes", "n_leads",
                "blocking_communication_id", "blocking_run_id", "step_id", "step_at"))
    failed = materialize(batch.join(failures, ["run_id", "communication_id"], "left_semi"))

    reserved = update_reservations(reservations, later, conflicts, job_history_id, user, now, "reserve", "follow_up")
    released = update_reservations(reserved, later, conflicts, job_history_id, user, now, "release", "follow_up")
    if hold is not None:
        hold(reserved)
    served = demand.join(failed.select("run_id", "communication_id"), ["run_id", "communication_id"], "left_anti")
    pairs = materialize(allocate_codes(served, codes, carry=("run_id",)))
    return {
        "assignments": assignment_records(pairs, None, user, load_id, campaign_source, log_source),
        "pool": consume_codes(codes, pairs),
        "history": coupon_history(pairs, leads),
        "failures": failures,
        "failed": failed,
        "demand": demand,
        "released": released,
    }


# --------------------------------------------------------------------------
# Pool quality checks
# --------------------------------------------------------------------------

def pool_inventory(codes: DataFrame, elements: DataFrame) -> DataFrame:
    """Free, assigned and unreadable code counts per pool, and whether the
    pool's incentive has an element-94 row."""
    keyed = codes.groupBy(*CODE_KEY).agg(F.max(norm_flag("status")).alias("s"))
    counts = keyed.groupBy(*POOL).agg(
        F.count_if(F.col("s") == "UN").cast("long").alias("n_free"),
        F.count_if(F.col("s") == "AS").cast("long").alias("n_assigned"),
        F.count_if(F.col("s").isNull() | ~F.col("s").isin("UN", "AS")).cast("long").alias("n_other"))
    known = (elements.where(F.col("element_id") == INCENTIVE_ELEMENT)
             .select(whole_number("key1").alias("incentive")).where(F.col("incentive").isNotNull())
             .distinct().withColumn("known", F.lit(True)))
    return (counts.join(known, "incentive", "left")
            .select("incentive", "program", "n_free", "n_assigned", "n_other",
                    F.coalesce("known", F.lit(False)).alias("known")))


def pool_key_violations(codes: DataFrame) -> DataFrame:
    """Code keys that occur in more than one row or in a row with NULL status."""
    whole = codes.columns
    per_row = codes.groupBy(*whole).agg(F.count(F.lit(1)).alias("_c"))
    return (per_row.groupBy(*CODE_KEY)
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_distinct"),
                 F.bool_or(F.col("status").isNull()).alias("null_status"))
            .where((F.col("n_rows") > 1) | F.col("null_status")))
