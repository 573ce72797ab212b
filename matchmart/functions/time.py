"""Capture dates and UTC conversions that do not depend on the session time zone.

Capture times are stored as naive UTC (``timestamp_ntz``); arrival times
and kickoffs are instants (``timestamp``).  Spark renders instants in the
session time zone, so every conversion here goes through epoch arithmetic
or explicit UTC construction instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def capture_date(capture_time: Column) -> Column:
    """Snapshot date of a naive-UTC capture time."""
    return F.to_date(capture_time)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(instant: Column) -> Column:
    """An instant as its naive UTC wall-clock time (``timestamp_ntz``)."""
    micros = F.unix_micros(instant)
    day = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    in_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds = (in_day % F.lit(60_000_000)).cast("decimal(16,6)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (in_day / F.lit(3_600_000_000)).cast("int"),
        ((in_day % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        seconds,
    )


def ntz_as_utc_instant(naive_utc: Column) -> Column:
    """A naive-UTC time as the instant it denotes."""
    fraction = F.date_format(naive_utc, "SSSSSS").cast("decimal(16,6)") / F.lit(1_000_000)
    return F.make_timestamp(
        F.year(naive_utc),
        F.month(naive_utc),
        F.dayofmonth(naive_utc),
        F.hour(naive_utc),
        F.minute(naive_utc),
        F.second(naive_utc).cast("decimal(16,6)") + fraction,
        F.lit("UTC"),
    )


def iso_utc_text(instant: Column) -> Column:
    """An instant as ISO-8601 UTC text, ``YYYY-MM-DDTHH:MM:SSZ``."""
    return F.date_format(utc_wall_clock(instant), "yyyy-MM-dd'T'HH:mm:ss'Z'")
