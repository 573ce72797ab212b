"""Session helpers: configuration and shared work folders.

Jobs that write intermediate tables or stream checkpoints put them under
the session's checkpoint folder, which a cluster names in
``spark.checkpoint.dir``.  Only a local session may go without one:
``work_root`` then creates a folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs rely on.  They are runtime SQL settings, so they can be
#: applied to a session someone else created.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def document_reader(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads Parquet files, and hands rows to Python, a few at a time.

    Captured bodies have up to megabytes each, and a batch of the usual thousands
    of rows would hold them all in memory.  Its data frames join with those of ``spark``,
    whose own reads stay as they are.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    for key in ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        reader.conf.set(key, "32")
    return reader


def local_session(
    app_name: str = "matchmart",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for development and tests: UTC, AQE on, UI off.

    A local session has no cluster-provided ``spark.checkpoint.dir``, so a
    fresh local folder is used unless ``checkpoint_dir`` names one.
    """
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="matchmart-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.sql.warehouse.dir", f"{checkpoint_dir}/warehouse")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("MATCHMART_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The folder the session already checkpoints to comes first, then the one
    named by ``spark.checkpoint.dir``.  A local session without either gets a
    new local folder.  On a cluster such a folder would exist on one machine
    only, so a missing setting is an error there.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    root = context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="matchmart-")
    context.setCheckpointDir(root)
    return context._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the work root and read it back.

    The plan runs once, later uses read the stored rows, and a lost executor
    costs nothing that was already written.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
