"""Access-group jobs over a table folder.

The segment-based step responses and the communication events with a
segment are read from the planned outputs: an output planned for a segment
at a step is what leads of that step wait on.  Person-to-program and
program-to-group mappings and the grant table come from outside, as they
live in the access store rather than in the campaign tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignflow.plans import access as G
from campaignflow.sources.tables import Tables

BATCH_USER = "batch_user"   # user id of the batch user whose groups are recomputed


def active_program_groups(spark: SparkSession, folder: str, person_programs: DataFrame, program_groups: DataFrame,
                          grants: DataFrame, user_id: str = BATCH_USER) -> DataFrame:
    """(group_id, program_id, user_id) the batch user needs."""
    t = Tables(spark, folder)
    outputs = t.planned_outputs
    return G.active_program_groups(t.campaign_leads, outputs, outputs, person_programs, program_groups, grants,
                                   user_id)


def replace_grants(spark: SparkSession, folder: str, grants: DataFrame, wanted: DataFrame) -> DataFrame:
    """Grant table after replacing the grants of the users in ``wanted``."""
    return G.replace_grants(grants, wanted)
