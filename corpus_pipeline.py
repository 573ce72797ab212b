"""From raw documents to packed training sequences.

The stages run in order.  Each gets what the one before it kept, and its result
is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.decontamination import benchmark_leaks
from matchmart.llm.near_duplicates import drop_near_duplicates
from matchmart.llm.packing import pack_documents
from matchmart.llm.personal_data import redact
from matchmart.llm.quality_rules import keep_good, trusted_documents
from matchmart.session import saved
from matchmart.tables import load


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, trusted_documents(load(spark, tables_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, load(spark, tables_dir, "benchmark"))
    return docs.join(saved(leaks.select("doc_id").distinct(), "leaking-documents"), "doc_id", "left_anti").select(*docs.columns)


def anonymous_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in the training sequences."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
