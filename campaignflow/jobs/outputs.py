"""Output-pruning jobs over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.plans import outputs as O
from campaignflow.sources.sinks import output_folder, publish_table
from campaignflow.sources.tables import Tables

# Policy settings used when the caller gives none: pruning on for group
# batches, off for ad-hoc runs, no archive period (judge by current leads).
GROUP_SWITCH = "1"
ADHOC_SWITCH = "0"
ARCHIVE_PERIOD = None


def busiest_run(planned_outputs: DataFrame) -> str:
    """The run with the most planned outputs (ties: smallest run id); the
    default run of the pruning jobs."""
    row = (planned_outputs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("run_id")).first())
    return None if row is None else row["run_id"]


def prune_policy(spark: SparkSession, folder: str, group_switch: str | None = GROUP_SWITCH,
                 adhoc_switch: str | None = ADHOC_SWITCH, archive_period: str | None = ARCHIVE_PERIOD) -> DataFrame:
    """Per run: kind, whether pruning is on, and whether by history."""
    return O.prune_policy(Tables(spark, folder).campaign_runs, group_switch, adhoc_switch, archive_period)


def empty_outputs(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Planned outputs of a run that no current lead fills."""
    t = Tables(spark, folder)
    run_id = run_id or busiest_run(t.planned_outputs)
    return O.empty_outputs(t.planned_outputs, t.campaign_leads, run_id)


def empty_outputs_by_history(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Planned outputs of a run that no collateral history fills."""
    t = Tables(spark, folder)
    run_id = run_id or busiest_run(t.planned_outputs)
    return O.empty_outputs_by_history(t.planned_outputs, t.campaign_leads, t.campaign_runs, run_id)


def prune_outputs(spark: SparkSession, folder: str, run_id: str | None = None, grain: str = "message") -> DataFrame:
    """Planned outputs after deleting a run's empty outputs at the chosen grain."""
    t = Tables(spark, folder)
    run_id = run_id or busiest_run(t.planned_outputs)
    empty = O.empty_outputs(t.planned_outputs, t.campaign_leads, run_id)
    return O.prune_outputs(t.planned_outputs, empty, run_id, grain)


def prune_empty_outputs_run(spark: SparkSession, folder: str, run_id: str | None = None,
                            group_switch: str | None = GROUP_SWITCH, adhoc_switch: str | None = ADHOC_SWITCH,
                            archive_period: str | None = ARCHIVE_PERIOD, grain: str = "message",
                            out_path: str | None = None) -> DataFrame:
    """The whole pruning job for one run: policy, empty outputs, deletion.

    Writes the deleted output keys to ``out_path/deleted``, then the pruned
    planned outputs as a new table at ``out_path/planned_outputs``, and
    returns the pruned table as written."""
    t = Tables(spark, folder)
    run_id = run_id or busiest_run(t.planned_outputs)
    out = O.prune_empty_outputs_run(t.planned_outputs, t.campaign_leads, t.campaign_runs, run_id,
                                    group_switch, adhoc_switch, archive_period, grain)
    path = output_folder(spark, out_path, "pruning")
    out["deleted"].write.mode("overwrite").parquet(os.path.join(path, "deleted"))
    return publish_table(spark, out["pruned"], os.path.join(path, "planned_outputs"))
