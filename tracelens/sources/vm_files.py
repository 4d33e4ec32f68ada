"""Readers for the VM trace's raw files.

The VM table, deployments, subscriptions, CPU readings and bucket definitions
are headerless comma-separated files, plain or gzip (Spark picks the codec
from the file extension). The default mode is permissive: tokens such as
``NA`` in numeric columns, NaN and short rows become nulls and a trailing comma
is ignored, so no row is lost. ``strict=True`` fails on any malformed row.

A gzip file cannot be split, so one task reads it; repartition after the scan
(``load_*`` does) or store the table as Parquet once before running several
reports over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import (
    BUCKET_DEFINITIONS_DDL, CPU_READINGS_DDL, DEPLOYMENTS_DDL, SUBSCRIPTIONS_DDL,
    VMTABLE_DDL,
)


def read_headerless_csv(spark: SparkSession, path: str | list[str], ddl: str,
                        strict: bool = False, keep_text: bool = True) -> DataFrame:
    """Read comma-separated files without a header under a declared schema.

    ``keep_text`` keeps string values exactly as read (no trimming). Paths may
    be files, folders or glob patterns.
    """
    reader = (spark.read.schema(ddl)
              .option("header", False)
              .option("sep", ",")
              .option("escape", '"')
              .option("mode", "FAILFAST" if strict else "PERMISSIVE")
              .option("nanValue", "NaN")
              .option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", not keep_text)
              .option("ignoreTrailingWhiteSpace", not keep_text))
    return reader.csv(path)


def read_vmtable(spark: SparkSession, path, strict: bool = False) -> DataFrame:
    """The 11-column VM table."""
    return read_headerless_csv(spark, path, VMTABLE_DDL, strict)


def read_deployments(spark: SparkSession, path, strict: bool = False) -> DataFrame:
    return read_headerless_csv(spark, path, DEPLOYMENTS_DDL, strict)


def read_subscriptions(spark: SparkSession, path, strict: bool = False) -> DataFrame:
    return read_headerless_csv(spark, path, SUBSCRIPTIONS_DDL, strict)


def read_cpu_readings(spark: SparkSession, path, strict: bool = False) -> DataFrame:
    """CPU readings; ``path`` is usually the shard pattern, e.g.
    ``.../vm_cpu_readings-file-*-of-195.csv.gz``. NaN readings become null."""
    df = read_headerless_csv(spark, path, CPU_READINGS_DDL, strict)
    return df.select("timestamp", "vmid",
                     *[F.nanvl(c, F.lit(None).cast("double")).alias(c)
                       for c in ["mincpu", "maxcpu", "avgcpu"]])


def read_bucket_definitions(spark: SparkSession, path, strict: bool = False) -> DataFrame:
    return read_headerless_csv(spark, path, BUCKET_DEFINITIONS_DDL, strict)
