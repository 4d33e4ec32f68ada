"""One table of runs from both traces: when a VM or an instance ran, for how long, and how loaded it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import LIFETIME_FLOOR_SECONDS, is_value, nan_to_null
from tracelens.functions.labels import SCHEDULE, TERMINAL_TYPES
from tracelens.operators.windows import with_latest
from tracelens.plans.cluster_capacity import DAY_US, HOUR_US, TRACE_END_US
from tracelens.plans.cluster_reports import INSTANCE, MICROS, finished_only, usage_records
from tracelens.plans.simulation import TRACE_END
from tracelens.session import cut_lineage, new_work_dir
from tracelens.tables import read_table

COLUMNS = ["source", "vmid", *INSTANCE, "start_time", "end_time", "ended", "lifetime_hours", "load_percent"]


def vm_runs(vms: DataFrame) -> DataFrame:
    """One run per VM with a known end, over all its reports."""
    runs = vms.groupBy("vmid").agg(F.min("vmcreated").alias("start"), F.max("vmdeleted").alias("end"),
                                   F.avg(nan_to_null("avgcpu")).alias("load_percent")).where("end is not null")
    seconds = F.greatest(F.col("end") - F.col("start"), F.lit(LIFETIME_FLOOR_SECONDS))
    return runs.select(
        F.lit("vm").alias("source"), "vmid", *[F.lit(None).cast("bigint").alias(c) for c in INSTANCE],
        (F.col("start") * MICROS).alias("start_time"), (F.col("end") * MICROS).alias("end_time"),
        (F.col("end") < TRACE_END).alias("ended"), (seconds / 3600).alias("lifetime_hours"), "load_percent")


def instance_runs(events: DataFrame, usage: DataFrame) -> DataFrame:
    """One run per stay of an instance: from its placement to the first later event that ends it, or to
    the trace's end. Load is the mean CPU use within the run, as percent of the largest request then."""
    inside = finished_only(events).where(F.col("time") < TRACE_END_US)
    placed = inside.where(F.col("type") == SCHEDULE).select(*INSTANCE, "time", F.col("resource_request.cpus").alias("cpus"))
    # The first later event is the latest one up to the moment before, with time running backwards.
    ends = inside.where(F.col("type").isin(TERMINAL_TYPES)).select(*INSTANCE, (-F.col("time")).alias("back")).distinct()
    found = with_latest(placed.withColumn("back", -F.col("time") - 1), ends, INSTANCE, "back", "back", [], [], DAY_US, "end")
    runs = cut_lineage(found.groupBy(*INSTANCE, (-F.col("end.back")).alias("end")).agg(
        F.min("time").alias("start"), F.max("cpus").alias("cpus")))
    # Runs of an instance don't overlap: a record can only be in the last one begun.
    records = usage_records(usage).where((F.col("end_time") > F.col("start_time")) & is_value("average_cpu")).select(
        *INSTANCE, "start_time", "average_cpu", (F.col("end_time") - F.col("start_time")).alias("length"))
    used = with_latest(records, runs, INSTANCE, "start_time", "start", [], ["end"], DAY_US, "run").where(
        f"run is not null and start_time < coalesce(run.end, {TRACE_END_US})").groupBy(*INSTANCE, F.col("run.start").alias("start")).agg(
        (F.sum(F.col("average_cpu") * F.col("length")) / F.sum("length")).alias("mean"))
    end = F.coalesce("end", F.lit(TRACE_END_US))
    return runs.join(used, [*INSTANCE, "start"], "left").select(
        F.lit("instance").alias("source"), F.lit(None).cast("string").alias("vmid"), *INSTANCE,
        F.col("start").alias("start_time"), end.alias("end_time"), F.col("end").isNotNull().alias("ended"),
        ((end - F.col("start")) / HOUR_US).alias("lifetime_hours"),
        F.when(F.col("cpus") > 0, F.col("mean") / F.col("cpus") * 100).alias("load_percent"))


WORKLOAD_RUNS_SQL = f"""
WITH e AS (SELECT * FROM instance_events WHERE shard_file LIKE '%.json.gz' AND time < {TRACE_END_US}),
p AS (SELECT collection_id, instance_index, time, resource_request.cpus AS cpus,
        (SELECT min(x.time) FROM e x WHERE x.collection_id = e.collection_id AND x.instance_index = e.instance_index
           AND x.time > e.time AND x.type IN ('4', '5', '6', '7', '8')) AS e FROM e WHERE type = '3'),
r AS (SELECT collection_id, instance_index, min(time) AS s, e, max(cpus) AS cpus FROM p GROUP BY ALL),
u AS (SELECT DISTINCT * EXCLUDE (shard_file, line_no) FROM instance_usage
      WHERE shard_file LIKE '%.json.gz' AND end_time > start_time AND average_usage.cpus IS NOT NULL),
m AS (SELECT r.collection_id, r.instance_index, s,
        sum(average_usage.cpus * (end_time - start_time)) / sum(end_time - start_time) AS mean
      FROM r JOIN u ON u.collection_id = r.collection_id AND u.instance_index = r.instance_index
        AND start_time >= s AND start_time < coalesce(e, {TRACE_END_US}) GROUP BY ALL)
SELECT 'vm' AS source, vmid, CAST(NULL AS BIGINT) AS collection_id, CAST(NULL AS BIGINT) AS instance_index,
       min(vmcreated) * {MICROS} AS start_time, max(vmdeleted) * {MICROS} AS end_time, max(vmdeleted) < {TRACE_END} AS ended,
       greatest(max(vmdeleted) - min(vmcreated), 300) / 3600 AS lifetime_hours, avg(avgcpu) FILTER (NOT isnan(avgcpu)) AS load_percent
FROM vmtable GROUP BY vmid HAVING max(vmdeleted) IS NOT NULL
UNION ALL
SELECT 'instance', NULL, collection_id, instance_index, s, coalesce(e, {TRACE_END_US}), e IS NOT NULL,
       (coalesce(e, {TRACE_END_US}) - s) / {HOUR_US}, CASE WHEN cpus > 0 THEN mean / cpus * 100 END
FROM r LEFT JOIN m USING (collection_id, instance_index, s)
"""


def run_workload_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the runs of both traces as one table and returns it."""
    vms, events, usage = (read_table(spark, base_dir, t) for t in ("vmtable", "instance_events", "instance_usage"))
    table = new_work_dir(spark, "workload-runs") + "/runs.parquet"
    vm_runs(vms).unionByName(instance_runs(events, usage)).select(COLUMNS).write.parquet(table)
    return spark.read.parquet(table)
