"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, base_dir)`` and returns a table that is written as
Parquet and read again as the next one's ``docs``. All stages but the last return the
columns of ``documents``, and each works on all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.llm import jaccard_join, packing, quality_net, quality_rules
from tracelens.llm.token_ids import default_tokenizer_path
from tracelens.session import new_work_dir
from tracelens.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_net(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_net.keep_good_documents(docs, spark.read.parquet(table_path(base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs all documents that are left into training windows."""
    return packing.pack(docs, default_tokenizer_path())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_net),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs all stages over ``documents`` and returns the packed pieces."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
