"""Partitioned staging storage.

Staged tables are text formats under Hive-style partition folders, one
full copy per capture day:

* JSON lines (``write_jsonl`` / ``read_jsonl``) keep every field, nulls
  written out;
* headed CSV (``write_csv`` / ``read_csv``) fixes the column order;
* a scalar series (``write_scalar_series`` / ``read_scalar_series``) holds a
  bare number per file and is read back as a typed one-column CSV.

Writes replace only the partitions they name (dynamic partition overwrite)
and leave every other day alone.  A rerun that yields no rows for a day it
covers must still clear that day: ``clear_partitions`` overwrites those
partition folders with an empty result.  The list of such partitions comes
from the input documents and is small (days times tables of one run).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts keep their outer spaces, quotes, backslashes and line breaks.
_CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _writer(df: DataFrame, partition_cols: Sequence[str], max_records: int | None):
    # Rows of one partition folder are brought together first, so each folder
    # gets a few files instead of one per writing task; the rebalance hint
    # lets adaptive execution split a skewed folder and merge small ones.
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    writer = df.write.mode("overwrite").options(**_DYNAMIC).partitionBy(*partition_cols)
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    return writer


def partition_folder(root: str, values: Mapping[str, object]) -> str:
    """Folder of one partition, ``root/k1=v1/k2=v2``."""
    parts = "/".join(f"{k}={_escape(v)}" for k, v in values.items())
    return f"{root.rstrip('/')}/{parts}"


def _escape(value: object) -> str:
    # Partition values are escaped the way Spark escapes them in paths.
    text = str(value)
    special = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(ch):02X}" if ch in special or ord(ch) < 0x20 else ch for ch in text)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def clear_partitions(
    spark: SparkSession, root: str, partitions: Iterable[Mapping[str, object]], fmt: str, parallelism: int = 8
) -> None:
    """Overwrite each named partition that holds data with an empty result.

    Partitions that do not exist yet need nothing.  The overwrites are
    independent jobs, submitted from a few driver threads at once.
    """
    folders = [partition_folder(root, values) for values in partitions]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return
    empty = spark.createDataFrame([], "value string")

    def clear(folder: str) -> None:
        empty.write.mode("overwrite").format(fmt).save(folder)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(clear, folders))


def write_jsonl(df: DataFrame, root: str, partition_cols: Sequence[str], max_records: int | None = None) -> None:
    """Rows as JSON lines, null fields written out."""
    _writer(df, partition_cols, max_records).option("ignoreNullFields", False).json(root)


def write_json_text(df: DataFrame, text_col: str, root: str, partition_cols: Sequence[str], max_records: int | None = None) -> None:
    """Pass-through records: ``text_col`` already holds one JSON value per row."""
    _writer(df.select(text_col, *partition_cols), partition_cols, max_records).text(root)


def read_jsonl(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(root)


def write_csv(df: DataFrame, root: str, columns: Sequence[str], partition_cols: Sequence[str], max_records: int | None = None) -> None:
    """Headed CSV with the given column order and no index column."""
    _writer(df.select(*columns, *partition_cols), partition_cols, max_records).options(header=True, **_CSV_TEXT).csv(root)


def read_csv(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Headed CSV; the header must name the schema's columns in order."""
    return spark.read.schema(schema).options(header=True, enforceSchema=False, multiLine=True, **_CSV_TEXT).csv(root)


def write_scalar_series(df: DataFrame, value_col: str, root: str, partition_cols: Sequence[str]) -> None:
    """One bare value per line, one file per partition."""
    rows = df.select(F.col(value_col).cast("string").alias(value_col), *partition_cols)
    rows = rows.repartition(*partition_cols)
    _writer(rows, partition_cols, None).text(root)


def read_scalar_series(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Files of bare values as a typed series; text that does not parse is null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").csv(root)
