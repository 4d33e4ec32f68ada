"""Tables kept up to date from streams of shard and reading files.

Deduplication and per-key aggregation run in Structured Streaming's state
store (``dropDuplicates`` followed by ``groupBy`` in update mode), so only the
keys a micro-batch changes are emitted; ``foreachBatch`` then upserts those
rows into a keyed Parquet table (see ``upsert``). State and progress live in
the checkpoint, so a stopped or restarted job resumes where it left off and a
rerun adds nothing. There is no watermark: a late record counts in its own key
however late it arrives. ``build_session`` sets the RocksDB state store, which keeps
this state on disk. Its number of partitions is fixed when a stream first starts
and follows the size of the files present then (see ``_partitions``).

Each function runs its streams to completion over the files present
(``availableNow``) and returns the maintained table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import nan_to_null
from tracelens.plans.cluster_reports import EVENT_CONTENT, USAGE_CONTENT, _flat_events, _flat_usage
from tracelens.schemas import CPU_READINGS_DDL
from tracelens.sources import shards
from tracelens.streaming.ingest import MAX_FILE_AGE, landed_shards, read_landed, shard_stream
from tracelens.streaming.upsert import _fs, read_current, upsert

INSTANCE = ["collection_id", "instance_index"]
#: Size of the files whose rows meet in one partition of the state; the rows
#: themselves take about twice the size of gzip files.
BYTES_PER_PARTITION = 16 << 20
_PARTITIONS = "spark.sql.shuffle.partitions"


def _partitions(spark: SparkSession, folder: str) -> int:
    """The session's shuffle partitions, or as many more as the files of ``folder``
    fill: Spark neither splits nor adds partitions of a stream's state later."""
    fs, path = _fs(spark, folder)
    size = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(path(folder)) or [])
    return max(int(spark.conf.get(_PARTITIONS)), math.ceil(size / BYTES_PER_PARTITION))


def _run(stream: DataFrame, folder: str, checkpoint: str, handler, mode: str = "update") -> None:
    spark = stream.sparkSession
    usual = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, _partitions(spark, folder))
    try:
        q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        spark.conf.set(_PARTITIONS, usual)


def _upserting(spark, path, keys, schema):
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, path, batch, keys, schema, batch_id)
    return handle


def _typed_stream(spark: SparkSession, landing: str, table: str,
                  max_files_per_trigger: int | None) -> DataFrame:
    raw = shard_stream(spark, landing, table, max_files_per_trigger)
    typed = shards.cast_raw(raw, table)
    return typed.filter(shards.is_finished(F.col("shard_file"), table))


# --- instance state ---------------------------------------------------------

LATEST_SCHEMA = ("collection_id bigint, instance_index bigint, "
                 "latest struct<time:bigint,shard_file:string,line_no:bigint,type:string,"
                 "machine_id:bigint>")
EVENT_COUNT_SCHEMA = "collection_id bigint, instance_index bigint, events bigint"


def instance_state_stream(spark: SparkSession, landing: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each instance's latest event (by time, ties to the greatest
    (shard_file, line_no)) and its number of distinct events."""
    latest_path, count_path = f"{work}/latest", f"{work}/event_counts"

    def merge_latest(batch: DataFrame, batch_id: int) -> None:
        rows = read_landed(batch, shards.EVENTS)
        new = rows.groupBy(*INSTANCE).agg(F.max(F.struct(
            "time", "shard_file", "line_no", "type", "machine_id")).alias("latest"))

        def merge(old: DataFrame, upd: DataFrame) -> DataFrame:
            j = old.join(upd.withColumnRenamed("latest", "_new"), on=INSTANCE, how="full_outer")
            return j.select(*INSTANCE, F.greatest("latest", "_new").alias("latest"))
        upsert(spark, latest_path, new, INSTANCE, LATEST_SCHEMA, batch_id, merge=merge)

    _run(landed_shards(spark, landing, shards.EVENTS, max_files_per_trigger),
         landing, f"{work}/checkpoints/latest", merge_latest, mode="append")

    distinct = (_flat_events(_typed_stream(spark, landing, shards.EVENTS, max_files_per_trigger)
                             .withColumn("line_no", F.lit(None).cast("bigint")))
                .dropDuplicates(EVENT_CONTENT))
    counts = distinct.groupBy(*INSTANCE).agg(F.count(F.lit(1)).alias("events"))
    _run(counts, landing, f"{work}/checkpoints/event_counts",
         _upserting(spark, count_path, INSTANCE, EVENT_COUNT_SCHEMA))
    return read_instance_state(spark, work)


def read_instance_state(spark: SparkSession, work: str) -> DataFrame:
    latest = read_current(spark, f"{work}/latest", LATEST_SCHEMA)
    counts = read_current(spark, f"{work}/event_counts", EVENT_COUNT_SCHEMA)
    return latest.join(counts, on=INSTANCE, how="left").select(
        *INSTANCE, F.col("latest.type").alias("state_type"),
        F.col("latest.time").alias("state_time"), F.col("latest.machine_id").alias("machine_id"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


# --- collection totals ------------------------------------------------------

TOTALS_SCHEMA = ("collection_id bigint, records bigint, cpu_seconds double, "
                 "memory_seconds double")
INSTANCES_SCHEMA = "collection_id bigint, instances bigint"


def _usage_seconds(value: str):
    dur = F.col("end_time") - F.col("start_time")
    return F.when((dur > 0) & F.col(value).isNotNull(),
                  F.col(value) * dur.cast("double") / F.lit(1_000_000.0))


def usage_stream_collection_totals(spark: SparkSession, landing: str, work: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per collection: distinct records, distinct instances, CPU- and
    memory-seconds, counting a record repeated at another position once, even
    across batches."""
    flat = _flat_usage(_typed_stream(spark, landing, shards.USAGE, max_files_per_trigger)
                       .withColumn("line_no", F.lit(None).cast("bigint")))
    records = flat.dropDuplicates(USAGE_CONTENT)
    totals = records.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(_usage_seconds("average_cpu")), F.lit(0.0)).alias("cpu_seconds"),
        F.coalesce(F.sum(_usage_seconds("average_memory")), F.lit(0.0)).alias("memory_seconds"))
    _run(totals, landing, f"{work}/checkpoints/totals",
         _upserting(spark, f"{work}/totals", ["collection_id"], TOTALS_SCHEMA))
    flat2 = _flat_usage(_typed_stream(spark, landing, shards.USAGE, max_files_per_trigger)
                        .withColumn("line_no", F.lit(None).cast("bigint")))
    instances = (flat2.select("collection_id", "instance_index").dropDuplicates()
                 .groupBy("collection_id").agg(F.count(F.lit(1)).alias("instances")))
    _run(instances, landing, f"{work}/checkpoints/instances",
         _upserting(spark, f"{work}/instances", ["collection_id"], INSTANCES_SCHEMA))
    return read_collection_totals(spark, work)


def read_collection_totals(spark: SparkSession, work: str) -> DataFrame:
    t = read_current(spark, f"{work}/totals", TOTALS_SCHEMA)
    i = read_current(spark, f"{work}/instances", INSTANCES_SCHEMA)
    return t.join(i, on="collection_id", how="left").select(
        "collection_id", "records", F.coalesce("instances", F.lit(0)).cast("bigint").alias("instances"),
        "cpu_seconds", "memory_seconds")


# --- CPU readings -----------------------------------------------------------

def readings_stream(spark: SparkSession, folder: str, pattern: str = "*.csv*",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of headerless CSV reading files (plain or gzip)."""
    reader = (spark.readStream.schema(CPU_READINGS_DDL).option("header", False)
              .option("nanValue", "NaN").option("pathGlobFilter", pattern)
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


DEDUP_SCHEMA = ("timestamp bigint, vmid string, mincpu_nan boolean, mincpu double, "
                "maxcpu_nan boolean, maxcpu double, avgcpu_nan boolean, avgcpu double, copies bigint")
CPU = ["mincpu", "maxcpu", "avgcpu"]


def readings_stream_ingest(spark: SparkSession, folder: str, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct full reading rows with the number of input rows each stands
    for; null equals null and NaN equals NaN, and NaN is output as null."""
    r = readings_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    enc = r.select("timestamp", "vmid", *[c for x in CPU for c in (
        F.isnan(F.col(x)).alias(f"{x}_nan"), nan_to_null(x).alias(x))])
    keys = ["timestamp", "vmid"] + [c for x in CPU for c in (f"{x}_nan", x)]
    counts = enc.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    _run(counts, folder, f"{work}/checkpoints/readings",
         _upserting(spark, f"{work}/readings", keys, DEDUP_SCHEMA))
    return read_readings_dedup(spark, work)


def read_readings_dedup(spark: SparkSession, work: str) -> DataFrame:
    t = read_current(spark, f"{work}/readings", DEDUP_SCHEMA)
    return t.select("timestamp", "vmid", *CPU, "copies")


HOURLY_SCHEMA = ("vmid string, hour_start bigint, readings bigint, peak_maxcpu double, "
                 "avg_sum double, avg_count bigint")


def readings_stream_hourly_peaks(spark: SparkSession, folder: str, work: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per VM and hour: readings, peak max CPU and mean average CPU."""
    r = readings_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    hour = (F.floor(F.col("timestamp") / F.lit(3600)) * F.lit(3600)).cast("bigint")
    a = nan_to_null("avgcpu")
    agg = r.groupBy("vmid", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.max(nan_to_null("maxcpu")).alias("peak_maxcpu"),
        F.sum(a).alias("avg_sum"), F.count(a).alias("avg_count"))
    _run(agg, folder, f"{work}/checkpoints/hourly",
         _upserting(spark, f"{work}/hourly", ["vmid", "hour_start"], HOURLY_SCHEMA))
    return read_hourly_peaks(spark, work)


def read_hourly_peaks(spark: SparkSession, work: str) -> DataFrame:
    t = read_current(spark, f"{work}/hourly", HOURLY_SCHEMA)
    return t.select("vmid", "hour_start", "readings", "peak_maxcpu",
                    F.try_divide("avg_sum", F.col("avg_count").cast("double")).alias("mean_avgcpu"))

