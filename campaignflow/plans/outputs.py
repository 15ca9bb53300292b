"""Output pruning: drop planned outputs of a run that no lead fills.

A run plans outputs per (communication, plan, step, message, segment, step
time).  After selection some of them have no leads; the policy decides per
run whether such outputs are deleted, and whether emptiness is judged against
current leads or against the collateral history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.operators.prefilter import keep_possible

OUTPUT_KEY = ["communication_id", "plan_id", "step_id", "message_id", "segment_id", "step_at", "single_step"]
OUTPUT_COLUMNS = ["run_id"] + OUTPUT_KEY
MESSAGE_GRAIN = ["communication_id", "plan_id", "step_id", "message_id", "single_step"]
MATCH_KEY = ["communication_id", "plan_id", "step_id", "message_id", "segment_id", "step_at"]


def _switch_on(value: str | None) -> bool:
    """A text switch is on when, trimmed and cut to one character, it sorts
    above '0' ('1', ' 1 ' and '10' are on; '0', '' and missing are off)."""
    if value is None:
        return False
    cut = value.strip(" ")[:1]
    return cut != "" and cut > "0"


def prune_policy(runs: DataFrame, group_switch: str | None, adhoc_switch: str | None,
                 archive_period: str | None) -> DataFrame:
    """Per run: kind ('group' when any job has type 2, else 'ad_hoc'),
    whether pruning is on for that kind, and whether emptiness is judged by
    collateral history (archive period, as text, above '0')."""
    by_history = archive_period is not None and archive_period.strip(" ") > "0"
    kinds = runs.groupBy("run_id").agg(F.bool_or(F.col("job_type") == 2).alias("_group"))
    return kinds.select(
        "run_id",
        F.when(F.col("_group"), "group").otherwise("ad_hoc").alias("kind"),
        F.when(F.col("_group"), F.lit(_switch_on(group_switch)))
        .otherwise(F.lit(_switch_on(adhoc_switch))).alias("enabled"),
        F.lit(by_history).alias("by_history"))


def _run_outputs(outputs: DataFrame, run_id: str) -> DataFrame:
    return outputs.where(F.col("run_id") == F.lit(run_id)).select(*OUTPUT_KEY).distinct()


def _eq(left: DataFrame, right: DataFrame, cols, null_safe: bool = False) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c]
        cond = part if cond is None else cond & part
    return cond


def empty_outputs(outputs: DataFrame, leads: DataFrame, run_id: str) -> DataFrame:
    """Distinct output keys of the run that no lead matches on communication,
    plan, step, message, segment and step time (plain equality, so a NULL
    segment or time is always empty).  Leads of other outputs are left out where
    they are scanned, before any shuffle."""
    planned = _run_outputs(outputs, run_id)
    lead_keys = keep_possible(leads.select(*MATCH_KEY), planned, MATCH_KEY).distinct()
    return planned.join(lead_keys, _eq(planned, lead_keys, MATCH_KEY), "left_anti")


def empty_outputs_by_history(outputs: DataFrame, history: DataFrame, runs: DataFrame, run_id: str) -> DataFrame:
    """Empty outputs judged against collateral history.  An output with
    neither segment nor step time is filled by history rows of its four keys
    whose step time is the run's process time for the communication."""
    planned = _run_outputs(outputs, run_id)
    unset = F.col("segment_id").isNull() & F.col("step_at").isNull()
    with_seg = planned.where(~unset)
    without = planned.where(unset)
    hist_keys = keep_possible(history.select(*MATCH_KEY), with_seg, MATCH_KEY).distinct()
    empty_a = with_seg.join(hist_keys, _eq(with_seg, hist_keys, MATCH_KEY), "left_anti")
    at = (runs.where(F.col("run_id") == F.lit(run_id))
          .select("communication_id", F.col("process_at").alias("step_at")).distinct())
    four = ["communication_id", "plan_id", "step_id", "message_id"]
    at_run = (keep_possible(history, without, four).join(at, ["communication_id", "step_at"], "left_semi")
              .select(*four).distinct())
    empty_b = without.join(at_run, _eq(without, at_run, four), "left_anti")
    return empty_a.unionByName(empty_b)


def prune_outputs(outputs: DataFrame, empty: DataFrame, run_id: str, grain: str = "message") -> DataFrame:
    """Planned outputs after deleting the run's outputs that share the grain
    of an empty output.  'message' also removes sibling segments; 'segment'
    needs segment and step time to match too (NULL-safe)."""
    gone, cond = _grain_match(outputs, empty, run_id, grain)
    return outputs.join(gone, cond, "left_anti").select(*OUTPUT_COLUMNS)


def deleted_outputs(outputs: DataFrame, empty: DataFrame, run_id: str, grain: str = "message") -> DataFrame:
    """The rows ``prune_outputs`` removes."""
    gone, cond = _grain_match(outputs, empty, run_id, grain)
    return outputs.join(gone, cond, "left_semi").select(*OUTPUT_COLUMNS)


def _grain_match(outputs: DataFrame, empty: DataFrame, run_id: str, grain: str):
    if grain not in ("message", "segment"):
        raise ValueError(f"unknown grain {grain!r}")
    cols = MESSAGE_GRAIN + (["segment_id", "step_at"] if grain == "segment" else [])
    gone = empty.select(*cols).distinct()
    cond = (outputs["run_id"] == F.lit(run_id)) & _eq(outputs, gone, MESSAGE_GRAIN)
    if grain == "segment":
        cond = cond & _eq(outputs, gone, ["segment_id", "step_at"], null_safe=True)
    return gone, cond


def prune_empty_outputs_run(outputs: DataFrame, leads: DataFrame, runs: DataFrame, run_id: str,
                            group_switch: str | None, adhoc_switch: str | None,
                            archive_period: str | None, grain: str = "message") -> dict[str, DataFrame]:
    """The whole pruning job for one run.

    Returns ``pruned`` (all planned outputs after deletion), ``deleted`` (the
    removed rows) and ``policy`` (the run's policy row).  Collateral history
    is represented by the lead table.
    """
    policy = prune_policy(runs.where(F.col("run_id") == F.lit(run_id)), group_switch, adhoc_switch,
                          archive_period)
    row = policy.first()    # one row: the run's own policy
    if row is None or not row["enabled"]:
        pruned = outputs.select(*OUTPUT_COLUMNS)
        deleted = pruned.limit(0)
    else:
        empty = (empty_outputs_by_history(outputs, leads, runs, run_id) if row["by_history"]
                 else empty_outputs(outputs, leads, run_id))
        pruned = prune_outputs(outputs, empty, run_id, grain)
        deleted = deleted_outputs(outputs, empty, run_id, grain)
    return {"pruned": pruned, "deleted": deleted, "policy": policy}
