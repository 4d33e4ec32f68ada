"""Typed access to stored trace tables.

A stored table is a Parquet dataset named ``<name>.parquet`` under a base
folder. Columns are selected by name and cast to the declared types, so the
rest of the library can rely on them; the scan reads only the columns a query
uses (Catalyst prunes the projection into the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import TABLE_DDL, struct_of


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored trace table with its declared column types."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = struct_of(TABLE_DDL[name])
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
