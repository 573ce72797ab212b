"""Raw and staging locations of captured documents.

Raw objects use ``key:value`` folders, staged tables Hive-style
``key=value`` folders:

* raw:      ``raw/source_name:S/source_date:D/data001.json``, or for a feed
            with a parameter ``raw/source_name:S/event_id:N/source_date:D/data001.json``
* staging:  ``staging/source_name=S/source_date=D/``, or for the live feed
            ``staging/source_name=S/element=stats/event_id=N/source_date=D/``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_path(source_name: Column, day_text: Column, event_id: Column) -> Column:
    """Raw object path; the ``event_id`` folder appears only when it is known."""
    return F.when(
        event_id.isNotNull(),
        F.format_string("raw/source_name:%s/event_id:%d/source_date:%s/data001.json", source_name, event_id, day_text),
    ).otherwise(F.format_string("raw/source_name:%s/source_date:%s/data001.json", source_name, day_text))


def staging_path(source_name: Column, day_text: Column, event_id: Column, is_live: Column) -> Column:
    """Staging partition folder of a document's first staged table."""
    return F.when(
        is_live,
        F.format_string(
            "staging/source_name=%s/element=stats/event_id=%s/source_date=%s/",
            source_name,
            event_id.cast("string"),
            day_text,
        ),
    ).otherwise(F.format_string("staging/source_name=%s/source_date=%s/", source_name, day_text))


def raw_path_date(path: Column) -> Column:
    """The capture date read back out of a raw path."""
    return F.to_date(F.regexp_extract(path, r"/source_date:(\d{4}-\d{2}-\d{2})/", 1))
