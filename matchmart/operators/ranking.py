"""Ranking without funnelling rows into one task.

* ``top_k_per_group`` keeps the first ``k`` rows of each group.  A group can
  be very large (one capture day holds every player), so rows are first
  ranked within ``salt_buckets`` hash slices of each group; only the ``k``
  best of every slice reach the final per-group ranking.
* ``global_rank`` numbers all rows 1..n in a total order.  A window without
  ``partitionBy`` would move every row into one task; instead the rows are
  range-partitioned by a sort, each partition's size is counted, and every
  row's rank is its partition's offset plus its position inside it.
* ``rank_in_large_groups`` does the same within each of a few large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.session import work_root


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 1,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """First ``k`` rows per group by ``order_cols`` (which must be a total order)."""
    ranked = df
    if salt_buckets > 1:
        salt_source = [F.col(c) for c in (salt_cols or df.columns)]
        ranked = ranked.withColumn("__slice", F.pmod(F.xxhash64(*salt_source), F.lit(salt_buckets)))
        slice_window = Window.partitionBy(*group_cols, "__slice").orderBy(*order_cols)
        ranked = ranked.withColumn("__r", F.row_number().over(slice_window)).where(F.col("__r") <= k)
        ranked = ranked.drop("__slice", "__r")
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return ranked.withColumn(rank_col, F.row_number().over(window).cast("bigint")).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n by ``order_cols`` (a total order) in parallel."""
    ordered = df.orderBy(*order_cols).withColumn("__pos", F.monotonically_increasing_id())
    # The ordered rows are used twice (sizes, then ranks); a reliable
    # checkpoint fixes them once and cuts the lineage.
    work_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    partition = F.shiftrightunsigned(F.col("__pos"), 33)
    sizes = ordered.groupBy(partition.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    # One row per partition: a size bound known before the join.
    ranked = ordered.withColumn("__part", partition).join(F.broadcast(offsets), "__part")
    position = F.col("__pos") - F.shiftleft(F.col("__part"), 33)
    return ranked.withColumn(rank_col, (F.col("__offset") + position + 1).cast("bigint")).drop(
        "__part", "__pos", "__offset"
    )


def rank_in_large_groups(df: DataFrame, group_col: str, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of every group 1..n by ``order_cols`` (a total order).

    For groups whose number is bounded but whose size is not, such as the
    gameweeks of a season: all rows are numbered together, and a rank is the
    distance to the group's first number.
    """
    numbered = global_rank(df, [F.asc(group_col), *order_cols], "__number")
    first = F.broadcast(numbered.groupBy(F.col(group_col).alias("__group")).agg(F.min("__number").alias("__first")))
    ranked = numbered.join(first, F.col(group_col).eqNullSafe(F.col("__group")))
    return ranked.withColumn(rank_col, F.col("__number") - F.col("__first") + 1).drop("__number", "__first", "__group")
