"""Duplicate handling and newest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_distinct(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (nested values compared by value)."""
    return df.distinct()


def newest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Per group of ``keys``, the row with the greatest ``order`` tuple.

    Written as one aggregate (``max_by`` over a struct) rather than a window,
    so it combines map-side and never sorts a whole group.  ``keep`` names the
    columns returned besides the keys (default: all); ``count_as`` adds the
    group's row count.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order])).alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return grouped.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in keep], *extra)
