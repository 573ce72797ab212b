"""Pivoting a long table of identifier/value pairs into fixed columns.

A pivot over a fixed value list is written as conditional sums in one
aggregation: it plans as a single (partial + final) hash aggregate, where
``GroupedData.pivot`` adds a second exchange.  Identifiers outside the list
still form their groups, with every pivoted column at zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
    fill: bool = True,
) -> DataFrame:
    """Group by ``keys``; for each ``pivot value -> column name`` sum the values.

    With ``fill`` the sums are 0 instead of null where no entry matched.
    """
    sums = []
    for pivot_value, name in columns.items():
        total = F.sum(F.when(F.col(pivot_col) == F.lit(pivot_value), F.col(value_col)))
        sums.append((F.coalesce(total, F.lit(0)) if fill else total).cast("bigint").alias(name))
    return df.groupBy(*keys).agg(*sums)


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null by 0 in ``columns``, keeping their types and order."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns})
