"""Quality checks of the lead keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NATURAL_KEY = ["communication_id", "plan_id", "household_id", "consumer_id", "person_id",
               "selected_at", "selection_group", "step_id", "step_at", "message_id"]


def lead_key_violations(leads: DataFrame) -> DataFrame:
    """Lead keys mapped to several natural leads ('key_split'), and lead keys
    of natural leads carried by several keys ('key_shared').

    Natural leads are told apart by a fingerprint of 128 bits, so their ten columns are never
    shuffled.  Among a billion natural leads, the chance that any two share one is below 1 in 10**20.
    A natural lead with a null value can split a key but counts as shared by none.
    """
    nulls = [F.col(c).isNull() for c in NATURAL_KEY]
    values = [*NATURAL_KEY, *nulls]  # a hash skips null values, so it needs to know where they are
    pairs = leads.select("lead_key", F.xxhash64(*values).alias("natural_a"), F.xxhash64(F.lit(1), *values).alias("natural_b"),
                         F.greatest(*nulls).alias("partial")).distinct()
    natural = ["natural_a", "natural_b"]
    split = (pairs.groupBy("lead_key").agg(F.count("*").alias("n"))
             .where("n > 1").select(F.lit("key_split").alias("kind"), "lead_key", "n"))
    per_natural = pairs.groupBy(*natural).agg(F.count_if(~F.col("partial")).alias("n")).where("n > 1")
    shared = (pairs.join(per_natural, natural)
              .groupBy("lead_key").agg(F.max("n").alias("n"))
              .select(F.lit("key_shared").alias("kind"), "lead_key", "n"))
    return split.unionByName(shared)
