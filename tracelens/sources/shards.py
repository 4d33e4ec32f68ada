"""Readers for the sharded cluster trace.

Each table is a folder of gzip JSON Lines shards named
``<table>-NNNNNNNNNNNN.json.gz`` (12-digit shard number). Unfinished downloads
end in ``.part`` and are never read. Records are nested; integer fields are
read as text and cast, so quoted and bare integers both work, including ids too
large for a double. Malformed lines fail the read.

JSON has no row-position column. A gzip file can't be split, so each shard is
scanned on its own, by one task, and a record's 0-based line number is its place
in that task. Shards are read once and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import (
    COLLECTION_EVENTS_FLAT_COLUMNS, COLLECTION_EVENTS_RAW, EVENTS_FLAT_COLUMNS, EVENTS_RAW,
    MACHINE_EVENTS_FLAT_COLUMNS, MACHINE_EVENTS_RAW, USAGE_FLAT_COLUMNS, USAGE_RAW,
)

EVENTS, USAGE = "instance_events", "instance_usage"
MACHINES, COLLECTIONS = "machine_events", "collection_events"
RAW_SCHEMA = {EVENTS: EVENTS_RAW, USAGE: USAGE_RAW, MACHINES: MACHINE_EVENTS_RAW, COLLECTIONS: COLLECTION_EVENTS_RAW}
FLAT_COLUMNS = {EVENTS: EVENTS_FLAT_COLUMNS, USAGE: USAGE_FLAT_COLUMNS, MACHINES: MACHINE_EVENTS_FLAT_COLUMNS,
                COLLECTIONS: COLLECTION_EVENTS_FLAT_COLUMNS}
#: Text columns of the raw records that stay text; all others hold integers.
TEXTS = ["type", "user"]
#: Flat columns that are a field of an object.
LIFTED = {
    "resource_request_cpus": "resource_request.cpus", "resource_request_memory": "resource_request.memory",
    "average_cpu": "average_usage.cpus", "average_memory": "average_usage.memory",
    "maximum_cpu": "maximum_usage.cpus", "maximum_memory": "maximum_usage.memory",
    "capacity_cpus": "capacity.cpus", "capacity_memory": "capacity.memory",
}
SHARD_DIGITS = 12


def shard_name(table: str, number: int) -> str:
    return f"{table}-{number:0{SHARD_DIGITS}d}.json.gz"


def finished_regex(table: str) -> str:
    return rf"^{re.escape(table)}-[0-9]{{{SHARD_DIGITS}}}\.json\.gz$"


def is_finished(file_col: Column, table: str) -> Column:
    """True for a finished shard file name of ``table``."""
    return file_col.rlike(finished_regex(table))


def shard_number(file_col: Column) -> Column:
    """The 12-digit shard number in a shard file name."""
    return F.regexp_extract(file_col, rf"-([0-9]{{{SHARD_DIGITS}}})\.json\.gz", 1).cast("bigint")


def cast_raw(raw: DataFrame, table: str) -> DataFrame:
    """Typed nested records: integer text cast to bigint, the rest unchanged."""
    fields = RAW_SCHEMA[table].fields
    is_integer = lambda f: f.dataType.typeName() == "string" and f.name not in TEXTS
    extra = [c for c in raw.columns if c not in {f.name for f in fields}]
    return raw.select(*[F.col(f.name).cast("bigint").alias(f.name) if is_integer(f) else F.col(f.name)
                        for f in fields], *extra)


def _raw_reader(spark: SparkSession, table: str):
    return spark.read.schema(RAW_SCHEMA[table]).option("mode", "FAILFAST")


def read_shards(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Typed records of the shard files ``paths``, with ``shard_file`` (the file's name) and
    ``line_no`` (0-based). Each file is a scan of its own: give up to a few hundred at once."""
    # The lower 33 bits of Spark's row id count the rows of a task.
    line = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    each = [_raw_reader(spark, table).json(path).select(
        "*", F.lit(os.path.basename(path)).alias("shard_file"), line.alias("line_no")) for path in paths]
    if not each:
        each = [spark.createDataFrame([], RAW_SCHEMA[table]).select(
            "*", F.lit(None).cast("string").alias("shard_file"), F.lit(None).cast("bigint").alias("line_no"))]
    return cast_raw(reduce(DataFrame.union, each), table)


def flatten(df: DataFrame, table: str, keep: list[str] | tuple = ()) -> DataFrame:
    """The table's flat columns in their fixed order, fields lifted out of their objects; a null
    object or field gives null."""
    return df.select(*[F.col(LIFTED.get(c, c)).alias(c) for c in FLAT_COLUMNS[table]], *keep)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file is there and not empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).getLen() > 0


def present_prefix(spark: SparkSession, folder: str, table: str, max_shards: int) -> int:
    """k: the first shard number in ``0..max_shards-1`` with no finished file,
    or ``max_shards`` when all exist. A ``.part`` file does not count."""
    for i in range(max_shards):
        if not _fs_exists(spark, os.path.join(folder, shard_name(table, i))):
            return i
    return max_shards


def scan_shards(spark: SparkSession, folder: str, table: str, max_shards: int = 5) -> DataFrame:
    """Flat rows of shards ``0..k-1`` with ``shard`` and ``line_no``, stopping
    at the first missing shard number."""
    k = present_prefix(spark, folder, table, max_shards)
    rows = read_shards(spark, [os.path.join(folder, shard_name(table, i)) for i in range(k)], table)
    return flatten(rows.withColumn("shard", shard_number(F.col("shard_file"))), table, keep=["shard", "line_no"])


def sample_shard(spark: SparkSession, folder: str, table: str, n: int = 10_000,
                 shard: int = 0) -> DataFrame:
    """Flat rows of the first ``n`` lines of one finished shard, in file order."""
    # One compressed file is one task, so a limit takes its first lines and reads no further.
    path = os.path.join(folder, shard_name(table, shard))
    raw = _raw_reader(spark, table).json(path)
    return flatten(cast_raw(raw.limit(n), table), table)


def flatten_all(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Flat rows of every finished shard under ``folder``; the scan runs in
    parallel across shards and needs no shuffle."""
    reader = _raw_reader(spark, table).option("pathGlobFilter", f"{table}-*.json.gz")
    raw = reader.json(folder).withColumn("_file", F.col("_metadata.file_name"))
    raw = cast_raw(raw.filter(is_finished(F.col("_file"), table)), table)
    return flatten(raw, table)
