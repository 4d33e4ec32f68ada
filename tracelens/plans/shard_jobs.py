"""Flattening jobs for the sharded cluster trace.

Samples keep file order: the first n lines of one finished shard. Whole-table
flattening is one parallel scan across shards with no shuffle, written as CSV
with a header in the fixed column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.sources import shards
from tracelens.sources.sinks import write_csv

SAMPLE_ROWS = 10_000


def sample_job(spark: SparkSession, folder: str, table: str, out_path: str | None = None,
               n: int = SAMPLE_ROWS, shard: int = 0) -> DataFrame:
    """Flat CSV sample of the first ``n`` records of one finished shard."""
    df = shards.sample_shard(spark, folder, table, n, shard)
    if out_path:
        write_csv(df, out_path, shards.FLAT_COLUMNS[table])
    return df


def flatten_job(spark: SparkSession, folder: str, table: str,
                out_path: str | None = None) -> DataFrame:
    """Every row of every finished shard, flattened, written as CSV."""
    df = shards.flatten_all(spark, folder, table)
    if out_path:
        write_csv(df, out_path, shards.FLAT_COLUMNS[table])
    return df


def shard_scan(spark: SparkSession, folder: str, table: str, max_shards: int = 5) -> DataFrame:
    """Shards 0..k-1 as one flat table with shard and line numbers, stopping
    at the first shard number without a finished file."""
    return shards.scan_shards(spark, folder, table, max_shards)
