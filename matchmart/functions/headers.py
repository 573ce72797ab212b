"""Response header lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header_lookup(headers: Column, name: str) -> Column:
    """Value of the header called ``name``, ignoring case; null when absent.

    HTTP header names are case-insensitive, but a captured map may hold the
    same name twice in different spellings.  The entry spelled exactly like
    ``name`` (lower case) wins, otherwise the lexically smallest spelling.
    The value is returned verbatim.
    """
    wanted = name.lower()
    matches = F.map_filter(headers, lambda k, v: F.lower(k) == F.lit(wanted))
    entries = F.array_sort(
        F.transform(
            F.map_entries(matches),
            lambda e: F.struct(
                F.when(e["key"] == F.lit(wanted), 0).otherwise(1).alias("rank"),
                e["key"].alias("key"),
                e["value"].alias("value"),
            ),
        )
    )
    return F.when(F.size(entries) > 0, entries[0]["value"])
