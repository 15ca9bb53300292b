"""Access groups of the batch user.

The batch user must see every marketing program whose people are waiting
in a current lead on a segment-based step response or on a communication
event with a segment.  A program is seen through its access group, and only
groups that already have a member count.  The grants are then replaced for
the users of the new set only; everybody else keeps their grants.

The current leads are read once and flagged by left joins against the two
small key sets; they are never regrouped by person beyond the distinct
persons of the flagged leads (a map-side combined aggregation), which are
then mapped to programs and groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRANT_COLUMNS = ["group_id", "user_id", "display_order"]


def waiting_persons(leads: DataFrame, step_responses: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct persons of current leads that wait on a step response with a
    segment (same plan, step and message) or on an event with a segment of
    their communication.

    The leads are read once: both key sets are distinct, so the two left
    joins flag each lead without multiplying it.
    """
    by_step = step_responses.where(F.col("segment_id").isNotNull()) \
        .select("plan_id", "step_id", "message_id").distinct().withColumn("_step", F.lit(True))
    by_event = events.where(F.col("segment_id").isNotNull()).select("communication_id").distinct() \
        .withColumn("_event", F.lit(True))
    flagged = (leads.select("communication_id", "plan_id", "step_id", "message_id", "person_id")
               .join(by_step, ["plan_id", "step_id", "message_id"], "left")
               .join(by_event, "communication_id", "left"))
    return flagged.where(F.col("_step") | F.col("_event")).select("person_id").distinct()


def active_program_groups(leads: DataFrame, step_responses: DataFrame, events: DataFrame,
                          person_programs: DataFrame, program_groups: DataFrame, grants: DataFrame,
                          user_id: str) -> DataFrame:
    """Distinct (group_id, program_id, user_id) the batch user ``user_id``
    needs: groups of programs whose people wait in a current lead on a
    segment-based response or event, where the group already has a member."""
    persons = waiting_persons(leads, step_responses, events)
    programs = person_programs.join(persons, "person_id", "left_semi").select("program_id").distinct()
    staffed = grants.select("group_id").distinct()
    return (program_groups.join(programs, "program_id", "left_semi")
            .join(staffed, "group_id", "left_semi")
            .select("group_id", "program_id", F.lit(user_id).alias("user_id")).distinct())


def replace_grants(grants: DataFrame, wanted: DataFrame) -> DataFrame:
    """Grants after replacing all grants of the users in ``wanted`` with the
    wanted (group, user) pairs at display order 1.  Users outside ``wanted``
    keep their grants; an empty ``wanted`` changes nothing; a pair wanted
    twice (two programs in one group) is granted once."""
    new = wanted.select("group_id", "user_id").distinct()
    users = new.select("user_id").distinct()
    kept = grants.select(*GRANT_COLUMNS).join(users, "user_id", "left_anti").select(*GRANT_COLUMNS)
    return kept.unionByName(new.select("group_id", "user_id", F.lit(1).alias("display_order")))
