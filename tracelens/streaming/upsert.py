"""Upserting micro-batch results into a Parquet table keyed by columns.

Parquet has no MERGE, so each micro-batch writes a complete new version of the
table under ``v=<batch id>`` from the newest complete version before it plus
the batch's changed rows. Re-running a batch after a failure rewrites the same
version from the same base, so the upsert is idempotent; readers take the
newest version whose ``_SUCCESS`` marker exists. (With a table format that
has MERGE INTO, such as Delta Lake, the same helper becomes one MERGE.)
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of the table with a ``_SUCCESS`` marker, ascending."""
    fs, P = _fs(spark, path)
    root = P(path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(P(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path}/v={version:012d}"


def read_current(spark: SparkSession, path: str, schema: str,
                 below: int | None = None) -> DataFrame:
    """The newest complete version (optionally below a batch id), or an
    empty table of ``schema`` when there is none."""
    versions = [v for v in complete_versions(spark, path) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], schema: str,
           batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Write version ``batch_id``: the previous version with the rows of
    ``updates`` replacing rows of equal ``keys`` (null-safe), or combined with
    them by ``merge(old, new)`` when given."""
    base = read_current(spark, path, schema, below=batch_id)
    cols = [f.split()[0] for f in schema.split(", ")]
    if merge is not None:
        new = merge(base, updates).select(*cols)
    else:
        k = F.to_json(F.struct(*keys))
        kept = (base.withColumn("_k", k)
                .join(updates.select(k.alias("_k")).distinct(), on="_k", how="left_anti")
                .drop("_k"))
        new = kept.unionByName(updates.select(*cols))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new.repartition(n).write.mode("overwrite").parquet(version_path(path, batch_id))
