"""Giving staged folders SQL names, publishing views, and storing built tables.

* ``register_table`` names a partitioned folder in the catalog if the name
  is free, and rediscovers its partitions (a folder written after the
  registration is otherwise invisible to the name).
* ``publish_view`` defines a view by SQL text over registered names, so it
  follows new data in those tables without being recreated.
* ``replace_table`` stores a DataFrame as a table rebuilt in full: each
  build goes to its own folder and the name is then pointed at it in one
  catalog update, so a reader sees either the old or the new build, never a
  half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` with its own location if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{location}'")


def register_table(
    spark: SparkSession, name: str, location: str, fmt: str = "parquet", partition_cols: tuple[str, ...] = ("source_date",)
) -> None:
    """Register ``location`` under ``name`` unless the name exists; then rediscover partitions.

    The column list is taken from the files themselves (partition columns
    last, as Spark lays them out).
    """
    if not spark.catalog.tableExists(name):
        schema = spark.read.format(fmt).load(location).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}) USING {fmt} {partitioned} LOCATION '{location}'"
        )
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace the view ``name`` as the SQL text ``sql``."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {sql}")


#: Folders that this process built for each table, oldest first.
_builds: dict[str, list[str]] = {}


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Store ``df`` as the table ``name``, replacing any earlier build as a whole.

    The rows are written to a new folder under ``root``; only then is the
    name created or pointed at that folder.  Returns the folder.

    The build before it stays, for readers that have begun.  Older ones are
    removed if this process made them; those of earlier runs are left alone.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/build={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quote(name)} USING parquet LOCATION '{location}'")
    builds = _builds.setdefault(name, [])
    builds.append(location)
    while len(builds) > 2:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(builds.pop(0))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return location
