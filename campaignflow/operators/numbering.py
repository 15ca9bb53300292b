"""Gap-free row numbering that stays balanced when one group is huge.

``row_number()`` over a window partitioned by the group puts a whole group on
one task, and a coupon pool or a communication may hold a third of all rows.
``number_rows`` therefore sorts the rows into ranges of group and order
columns, numbers them within each range, and adds the rows that the group has
in earlier ranges.  A large group covers many ranges, small ones share one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignflow.session import materialize


def number_rows(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                number_col: str = "number") -> DataFrame:
    """Add ``number_col`` = 1..n within each group of ``partition_cols`` in
    ascending order of ``order_cols`` (NULLs first).  The order columns must
    make the order total within a group, as for any reproducible numbering.

    The rows are written once with their range, so that a recomputed task finds
    the same ranges.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    groups = [F.col(c).asc_nulls_first() for c in partition_cols]
    placed = materialize(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))

    earlier = Window.partitionBy(*partition_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*partition_cols, "_range").agg(F.count("*").alias("_rows"))
    before = sizes.select(*[F.col(c).alias(f"_{c}") for c in partition_cols], F.col("_range").alias("_at"),
                          F.sum("_rows").over(earlier).alias("_before")).where("_before > 0")
    same = F.col("_range") == F.col("_at")
    for c in partition_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))

    within = Window.partitionBy(*partition_cols, "_range").orderBy(*order)
    numbered = placed.withColumn("_place", F.row_number().over(within))
    # Only the first group of a range can have begun in an earlier one: at most one row per range.
    return numbered.join(F.broadcast(before), same, "left").select(
        *df.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("long").alias(number_col))
