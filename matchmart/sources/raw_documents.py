"""Loose raw documents: one verbatim response body per file.

Raw objects live under ``key:value`` folders
(``raw/source_name:S/source_date:D/data001.json``, with an
``event_id:N`` level for the live feed).  Spark's partition discovery
only understands ``key=value`` folders, and globs over names containing
``:`` fail, so the root is read recursively as whole-file text and the
keys are parsed back out of each file's path.  Every file is one row, so
the read is as parallel as the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_key(path, key: str):
    return F.regexp_extract(path, rf"/{key}:([^/]+)/", 1)


def read_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """(source_name, event_id, source_date, path, body) for every file under ``root``."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    event_id = _path_key(path, "event_id")
    return files.select(
        F.nullif(_path_key(path, "source_name"), F.lit("")).alias("source_name"),
        F.when(event_id != "", event_id.try_cast("bigint")).alias("event_id"),
        F.to_date(F.nullif(_path_key(path, "source_date"), F.lit(""))).alias("source_date"),
        path.alias("path"),
        F.col("value").alias("body"),
    )
