"""Cluster-trace reports: deduplicated events and usage, instance life
cycles, per-collection and per-machine usage, and shard monitoring.

Stored cluster tables carry each record's source file and line. Only
finished shards (file names ending ``.json.gz``) count; a record repeated at
another position is one record. Deduplication is a ``groupBy`` over the record
content, so it is partially aggregated before the shuffle, and a hot collection
spreads over many distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.labels import (
    END_TYPES, EVICT, SCHEDULE, SUBMIT, TERMINAL_TYPES, event_type_name,
)
from tracelens.operators.distribution import (
    concentration_curve, cumulative_percent, frequency_table,
)
from tracelens.session import cut_lineage, new_work_dir
from tracelens.tables import read_table

MAX_TIME = 9223372036854775807
WINDOW_US = 300_000_000
MICROS = 1_000_000

EVENT_CONTENT = ["time", "type", "collection_id", "instance_index", "machine_id", "priority",
                 "resource_request_cpus", "resource_request_memory", "alloc_collection_id",
                 "alloc_instance_index", "scheduling_class"]
USAGE_CONTENT = ["start_time", "end_time", "collection_id", "instance_index", "machine_id",
                 "average_cpu", "average_memory", "maximum_cpu", "maximum_memory",
                 "assigned_memory", "page_cache_memory", "sample_rate"]
INSTANCE = ["collection_id", "instance_index"]


def finished_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("shard_file").endswith(".json.gz"))


def _flat_events(events: DataFrame) -> DataFrame:
    return events.select(
        "time", "type", "collection_id", "instance_index", "machine_id", "priority",
        F.col("resource_request.cpus").alias("resource_request_cpus"),
        F.col("resource_request.memory").alias("resource_request_memory"),
        "alloc_collection_id", "alloc_instance_index", "scheduling_class",
        "shard_file", "line_no")


def _flat_usage(usage: DataFrame) -> DataFrame:
    return usage.select(
        "start_time", "end_time", "collection_id", "instance_index", "machine_id",
        F.col("average_usage.cpus").alias("average_cpu"),
        F.col("average_usage.memory").alias("average_memory"),
        F.col("maximum_usage.cpus").alias("maximum_cpu"),
        F.col("maximum_usage.memory").alias("maximum_memory"),
        "assigned_memory", "page_cache_memory", "sample_rate", "shard_file", "line_no")


def _distinct(flat: DataFrame, content: list[str]) -> DataFrame:
    first = F.min(F.struct("shard_file", "line_no"))
    return (flat.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .select(*content, "copies", F.col("_first.shard_file").alias("first_shard"),
                    F.col("_first.line_no").alias("first_line")))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct finished-shard event (null equals null), with the
    number of copies and the first (shard_file, line_no) it appears at."""
    return _distinct(_flat_events(finished_only(events)), EVENT_CONTENT)


def distinct_usage(usage: DataFrame) -> DataFrame:
    """One row per distinct finished-shard usage record, as for events."""
    return _distinct(_flat_usage(finished_only(usage)), USAGE_CONTENT)


def usage_records(usage: DataFrame) -> DataFrame:
    """The distinct finished-shard usage records alone, for sums that don't ask where they stand."""
    return _flat_usage(finished_only(usage)).select(*USAGE_CONTENT).distinct()


def _dedup_sql(flat_select: str, table: str, content: list[str]) -> str:
    cols = ", ".join(content)
    return f"""
SELECT {cols}, CAST(count(*) AS BIGINT) AS copies,
       min(shard_file || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS _k
FROM (SELECT {flat_select}, shard_file, line_no FROM {table} WHERE shard_file LIKE '%.json.gz')
GROUP BY ALL
"""


_EVENT_FLAT_SQL = ("time, type, collection_id, instance_index, machine_id, priority, "
                   "resource_request.cpus AS resource_request_cpus, "
                   "resource_request.memory AS resource_request_memory, "
                   "alloc_collection_id, alloc_instance_index, scheduling_class")
_USAGE_FLAT_SQL = ("start_time, end_time, collection_id, instance_index, machine_id, "
                   "average_usage.cpus AS average_cpu, average_usage.memory AS average_memory, "
                   "maximum_usage.cpus AS maximum_cpu, maximum_usage.memory AS maximum_memory, "
                   "assigned_memory, page_cache_memory, sample_rate")


def _dedup_out_sql(inner: str, content: list[str]) -> str:
    return f"""
SELECT {", ".join(content)}, copies, split_part(_k, chr(1), 1) AS first_shard,
       CAST(split_part(_k, chr(1), 2) AS BIGINT) AS first_line FROM ({inner})
"""


DISTINCT_EVENTS_SQL = _dedup_out_sql(_dedup_sql(_EVENT_FLAT_SQL, "instance_events", EVENT_CONTENT),
                                     EVENT_CONTENT)
DISTINCT_USAGE_SQL = _dedup_out_sql(_dedup_sql(_USAGE_FLAT_SQL, "instance_usage", USAGE_CONTENT),
                                    USAGE_CONTENT)
EVENTS_DEDUP_SQL = DISTINCT_EVENTS_SQL
USAGE_DEDUP_SQL = DISTINCT_USAGE_SQL


def event_type_counts(events: DataFrame) -> DataFrame:
    """Distinct events and instances per event type, with the type's name."""
    d = distinct_events(events)
    return (d.groupBy("type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(*INSTANCE).alias("instances"))
            .select("type", event_type_name("type").alias("type_name"), "events", "instances"))


EVENT_TYPE_COUNTS_SQL = f"""
SELECT type, CASE type WHEN '0' THEN 'SUBMIT' WHEN '1' THEN 'QUEUE' WHEN '2' THEN 'ENABLE'
  WHEN '3' THEN 'SCHEDULE' WHEN '4' THEN 'EVICT' WHEN '5' THEN 'FAIL' WHEN '6' THEN 'FINISH'
  WHEN '7' THEN 'KILL' WHEN '8' THEN 'LOST' WHEN '9' THEN 'UPDATE_PENDING'
  WHEN '10' THEN 'UPDATE_RUNNING' END AS type_name,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT (collection_id, instance_index)) AS BIGINT) AS instances
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY type
"""


def _latest(*fields: str) -> Column:
    """Greatest struct by time, then first (shard_file, line_no)."""
    return F.max(F.struct("time", "first_shard", "first_line", *fields))


def instance_priority(devents: DataFrame) -> DataFrame:
    """Each instance's priority: that of its latest distinct event by time,
    ties to the greatest first position."""
    return (devents.groupBy(*INSTANCE).agg(_latest("priority").alias("_l"))
            .select(*INSTANCE, F.col("_l.priority").alias("priority")))


def instance_lifecycle(events: DataFrame) -> DataFrame:
    """Submission, first placement, placements and evictions, and the last
    terminal event of every instance, in one aggregation."""
    d = distinct_events(events)
    t = F.col("type")
    terminal = F.when(t.isin(*TERMINAL_TYPES), F.struct(
        F.col("time"), t.cast("int").alias("_ti"), t.alias("_t")))
    agg = d.groupBy(*INSTANCE).agg(
        F.min(F.when(t == SUBMIT, F.col("time"))).alias("first_submit"),
        F.min(F.when(t == SCHEDULE, F.col("time"))).alias("first_schedule"),
        F.count(F.when(t == SCHEDULE, 1)).alias("schedules"),
        F.count(F.when(t == EVICT, 1)).alias("evictions"),
        F.max(terminal).alias("_end"),
        _latest("priority").alias("_l"),
    )
    return agg.select(*INSTANCE, "first_submit", "first_schedule", "schedules", "evictions",
                      F.col("_end._t").alias("end_type"), F.col("_end.time").alias("end_time"),
                      F.col("_l.priority").alias("priority"))


_PRIORITY_SQL = f"""
SELECT collection_id, instance_index, priority FROM (
  SELECT collection_id, instance_index, priority,
         row_number() OVER (PARTITION BY collection_id, instance_index
                            ORDER BY time DESC, first_shard DESC, first_line DESC) AS rn
  FROM ({DISTINCT_EVENTS_SQL})) WHERE rn = 1
"""

INSTANCE_LIFECYCLE_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
a AS (SELECT collection_id, instance_index,
        min(CASE WHEN type = '0' THEN time END) AS first_submit,
        min(CASE WHEN type = '3' THEN time END) AS first_schedule,
        CAST(count(CASE WHEN type = '3' THEN 1 END) AS BIGINT) AS schedules,
        CAST(count(CASE WHEN type = '4' THEN 1 END) AS BIGINT) AS evictions
      FROM d GROUP BY collection_id, instance_index),
e AS (SELECT collection_id, instance_index, type AS end_type, time AS end_time FROM (
        SELECT *, row_number() OVER (PARTITION BY collection_id, instance_index
                                     ORDER BY time DESC, CAST(type AS INTEGER) DESC) AS rn
        FROM d WHERE type IN ('4', '5', '6', '7', '8')) WHERE rn = 1),
p AS ({_PRIORITY_SQL})
SELECT a.collection_id, a.instance_index, first_submit, first_schedule, schedules, evictions,
       end_type, end_time, p.priority
FROM a LEFT JOIN e USING (collection_id, instance_index)
       LEFT JOIN p USING (collection_id, instance_index)
"""


def instance_scheduling_delay(events: DataFrame) -> DataFrame:
    """Wait from first in-trace submission to the first placement after it."""
    d = distinct_events(events)
    t, time = F.col("type"), F.col("time")
    submits = (d.filter((t == SUBMIT) & (time > 0) & (time < F.lit(MAX_TIME)))
               .groupBy(*INSTANCE).agg(F.min("time").alias("submit_time")))
    schedules = (d.filter((t == SCHEDULE) & (time < F.lit(MAX_TIME)))
                 .select(*INSTANCE, "time"))
    first_after = (schedules.join(submits, on=INSTANCE, how="inner")
                   .filter(F.col("time") >= F.col("submit_time"))
                   .groupBy(*INSTANCE, "submit_time").agg(F.min("time").alias("schedule_time")))
    return (first_after.join(instance_priority(d), on=INSTANCE, how="left")
            .select(*INSTANCE, "priority", "submit_time", "schedule_time",
                    (F.col("schedule_time") - F.col("submit_time")).alias("delay_us")))


INSTANCE_SCHEDULING_DELAY_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
s AS (SELECT collection_id, instance_index, min(time) AS submit_time FROM d
      WHERE type = '0' AND time > 0 AND time < {MAX_TIME} GROUP BY ALL),
c AS (SELECT s.collection_id, s.instance_index, s.submit_time, min(d.time) AS schedule_time
      FROM s JOIN d ON d.collection_id = s.collection_id AND d.instance_index = s.instance_index
      WHERE d.type = '3' AND d.time >= s.submit_time AND d.time < {MAX_TIME} GROUP BY ALL),
p AS ({_PRIORITY_SQL})
SELECT c.collection_id, c.instance_index, p.priority, submit_time, schedule_time,
       schedule_time - submit_time AS delay_us
FROM c LEFT JOIN p USING (collection_id, instance_index)
"""


def collection_runtimes(events: DataFrame) -> DataFrame:
    """Run time of every collection whose whole run lies inside the trace:
    from the first placement of any of its instances to the last fail,
    finish, kill or lost event among them.

    A collection is left out when one of its instances was placed before the
    trace began, or a placed instance has no end after its last placement
    (still running, or evicted and never ended): its run is cut by the
    trace's edges. Instances never placed do not count, and ``instances``
    is the number of placed ones. Both steps are
    ``groupBy`` aggregations of min/max, so repeated events need no
    deduplication and a collection with very many instances is combined
    map-side.
    """
    t, time = F.col("type"), F.col("time")
    inside = (time > 0) & (time < F.lit(MAX_TIME))
    placed, ended = t == SCHEDULE, t.isin(*END_TYPES)
    per_instance = (finished_only(events).select(*INSTANCE, "type", "time")
                    .filter(placed | ended)
                    .groupBy(*INSTANCE).agg(
                        F.min(F.when(placed & inside, time)).alias("first_schedule"),
                        F.max(F.when(placed & inside, time)).alias("last_schedule"),
                        F.max(F.when(placed & (time == 0), F.lit(1))).alias("early"),
                        F.max(F.when(ended & inside, time)).alias("last_end")))
    open_run = (F.col("early").isNotNull() | F.col("last_end").isNull()
                | (F.col("last_end") < F.col("last_schedule")))
    per_collection = (per_instance
                      .filter(F.col("first_schedule").isNotNull() | F.col("early").isNotNull())
                      .groupBy("collection_id").agg(
                          F.min("first_schedule").alias("start_time"),
                          F.max("last_end").alias("end_time"),
                          F.count(F.when(open_run, F.lit(1))).alias("_open"),
                          F.count(F.lit(1)).alias("instances")))
    return per_collection.filter(F.col("_open") == 0).select(
        "collection_id", "instances", "start_time", "end_time",
        ((F.col("end_time") - F.col("start_time")).cast("double") / F.lit(float(MICROS)))
        .alias("run_seconds"))


def collection_runtime_cdf(events: DataFrame) -> DataFrame:
    """Exact CDF of collection run times (seconds): one point per distinct
    run time with the number of collections and the percent at or below it."""
    # Written once, so the band splits do not re-run the event aggregations.
    runs = cut_lineage(collection_runtimes(events).select("run_seconds"))
    freq = frequency_table(runs, "run_seconds", bucket="run_seconds", freq="collections")
    cdf = cumulative_percent(freq, bucket="run_seconds", freq="collections", keep_counts=True)
    return cdf.select("run_seconds", "collections", "cum_pct")


COLLECTION_RUNTIME_CDF_SQL = f"""
WITH e AS (SELECT collection_id, instance_index, type, time FROM instance_events
           WHERE shard_file LIKE '%.json.gz'),
i AS (SELECT collection_id, instance_index,
        min(CASE WHEN type = '3' AND time > 0 AND time < {MAX_TIME} THEN time END) AS first_schedule,
        max(CASE WHEN type = '3' AND time > 0 AND time < {MAX_TIME} THEN time END) AS last_schedule,
        max(CASE WHEN type = '3' AND time = 0 THEN 1 END) AS early,
        max(CASE WHEN type IN ('5', '6', '7', '8') AND time > 0 AND time < {MAX_TIME}
                 THEN time END) AS last_end
      FROM e GROUP BY collection_id, instance_index),
c AS (SELECT collection_id,
             CAST(max(last_end) - min(first_schedule) AS DOUBLE) / CAST({MICROS} AS DOUBLE)
               AS run_seconds
      FROM i WHERE first_schedule IS NOT NULL OR early IS NOT NULL
      GROUP BY collection_id
      HAVING count(CASE WHEN early IS NOT NULL OR last_end IS NULL OR last_end < last_schedule
                        THEN 1 END) = 0),
f AS (SELECT run_seconds, count(*) AS collections FROM c GROUP BY run_seconds)
SELECT run_seconds, CAST(collections AS BIGINT) AS collections,
       CAST(sum(collections) OVER (ORDER BY run_seconds) AS DOUBLE)
         / CAST(sum(collections) OVER () AS DOUBLE) * 100.0 AS cum_pct
FROM f
"""


def collection_size_cdf(events: DataFrame) -> DataFrame:
    """Exact CDF of collection sizes: per collection, the distinct instances
    seen in its finished-shard events, then one point per distinct size with the
    number of collections and the percent at or below it (the cluster-trace
    counterpart of the deployment-size distribution). Counting distinct
    instances needs no deduplication of repeated events, and a collection with
    very many instances is combined map-side."""
    sizes = (finished_only(events).filter(F.col("instance_index").isNotNull())
             .groupBy("collection_id")
             .agg(F.count_distinct("instance_index").alias("instances")))
    # Written once, so the band splits do not re-run the count over the events.
    sizes = cut_lineage(sizes.select("instances"))
    freq = frequency_table(sizes, "instances", bucket="instances", freq="collections",
                           drop_nan=False)
    cdf = cumulative_percent(freq, bucket="instances", freq="collections", keep_counts=True)
    return cdf.select("instances", "collections", "cum_pct")


COLLECTION_SIZE_CDF_SQL = """
WITH c AS (SELECT collection_id, count(DISTINCT instance_index) AS instances FROM instance_events
           WHERE shard_file LIKE '%.json.gz' AND instance_index IS NOT NULL
           GROUP BY collection_id),
f AS (SELECT instances, count(*) AS collections FROM c GROUP BY instances)
SELECT CAST(instances AS BIGINT) AS instances, CAST(collections AS BIGINT) AS collections,
       CAST(sum(collections) OVER (ORDER BY instances) AS DOUBLE)
         / CAST(sum(collections) OVER () AS DOUBLE) * 100.0 AS cum_pct
FROM f
"""


def _usage_seconds(value: str) -> Column:
    """Usage times interval length in seconds, for valid intervals only."""
    dur = F.col("end_time") - F.col("start_time")
    return F.when((dur > 0) & F.col(value).isNotNull(),
                  F.col(value) * dur.cast("double") / F.lit(float(MICROS)))


def collection_cpu_usage(usage: DataFrame) -> DataFrame:
    """Distinct records, instances and CPU- and memory-seconds per collection."""
    d = distinct_usage(usage)
    return d.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("instance_index").alias("instances"),
        F.coalesce(F.sum(_usage_seconds("average_cpu")), F.lit(0.0)).alias("cpu_seconds"),
        F.coalesce(F.sum(_usage_seconds("average_memory")), F.lit(0.0)).alias("memory_seconds"),
    )


def _usage_seconds_sql(value: str) -> str:
    return (f"CASE WHEN end_time - start_time > 0 AND {value} IS NOT NULL "
            f"THEN {value} * CAST(end_time - start_time AS DOUBLE) / 1000000.0 END")


COLLECTION_CPU_USAGE_SQL = f"""
SELECT collection_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT instance_index) AS BIGINT) AS instances,
       coalesce(sum({_usage_seconds_sql('average_cpu')}), 0.0) AS cpu_seconds,
       coalesce(sum({_usage_seconds_sql('average_memory')}), 0.0) AS memory_seconds
FROM ({DISTINCT_USAGE_SQL}) GROUP BY collection_id
"""


def instance_cpu_cdf(usage: DataFrame) -> DataFrame:
    """Exact CDFs of per-instance CPU use over the trace, the cluster-trace
    counterpart of the VM CPU distributions: ``metric`` ``mean`` is the
    time-weighted mean of average CPU over an instance's valid usage records,
    ``peak`` the highest maximum CPU among them. Records are deduplicated first;
    both metrics come from one aggregation per instance, and the two curves
    share one banded running sum over the per-instance table, which is written
    once to the shared checkpoint folder."""
    d = distinct_usage(usage).filter(F.col("end_time") > F.col("start_time"))
    dur = (F.col("end_time") - F.col("start_time")).cast("double")
    has_avg = F.col("average_cpu").isNotNull()
    per_instance = d.groupBy(*INSTANCE).agg(
        F.try_divide(F.sum(F.when(has_avg, F.col("average_cpu") * dur)),
                     F.sum(F.when(has_avg, dur))).alias("mean"),
        F.max("maximum_cpu").alias("peak"))
    # Written once: the band splits and the curve both read it, and the usage
    # deduplication behind it (a shuffle of the whole table) runs only once.
    long = cut_lineage(per_instance).select(F.explode(F.array(
        F.struct(F.lit("mean").alias("metric"), F.col("mean").alias("v")),
        F.struct(F.lit("peak").alias("metric"), F.col("peak").alias("v")),
    )).alias("_m")).select("_m.metric", "_m.v")
    freq = frequency_table(long, "v", ["metric"], freq="instances")
    cdf = cumulative_percent(freq, ["metric"], freq="instances", keep_counts=True)
    return cdf.select("metric", "bucket", "instances", "cum_pct")


INSTANCE_CPU_CDF_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_USAGE_SQL}) WHERE end_time > start_time),
i AS (SELECT collection_id, instance_index,
             sum(CASE WHEN average_cpu IS NOT NULL
                      THEN average_cpu * CAST(end_time - start_time AS DOUBLE) END)
               / sum(CASE WHEN average_cpu IS NOT NULL
                          THEN CAST(end_time - start_time AS DOUBLE) END) AS mean,
             max(maximum_cpu) AS peak
      FROM d GROUP BY collection_id, instance_index),
l AS (SELECT 'mean' AS metric, mean AS v FROM i UNION ALL SELECT 'peak' AS metric, peak AS v FROM i),
f AS (SELECT metric, v AS bucket, CAST(count(*) AS BIGINT) AS instances FROM l
      WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY metric, v)
SELECT metric, bucket, instances,
       CAST(sum(instances) OVER (PARTITION BY metric ORDER BY bucket) AS DOUBLE)
         / CAST(sum(instances) OVER (PARTITION BY metric) AS DOUBLE) * 100.0 AS cum_pct
FROM f
"""


def collection_cpu_concentration(usage: DataFrame) -> DataFrame:
    """How concentrated CPU use is among collections: one point per distinct
    per-collection CPU-seconds total, from the largest down, with the
    collections holding it, the percent of all collections at or above it and
    the percent of all CPU-seconds they used."""
    per = collection_cpu_usage(usage).select("collection_id", "cpu_seconds")
    curve = concentration_curve(per, "cpu_seconds", "collections")
    return curve.select("cpu_seconds", "collections",
                        F.col("cum_keys_pct").alias("cum_collections_pct"),
                        F.col("cum_value_pct").alias("cum_cpu_pct"))


COLLECTION_CPU_CONCENTRATION_SQL = f"""
WITH c AS ({COLLECTION_CPU_USAGE_SQL}),
f AS (SELECT cpu_seconds, count(*) AS collections, sum(cpu_seconds) AS held
      FROM c GROUP BY cpu_seconds)
SELECT cpu_seconds, CAST(collections AS BIGINT) AS collections,
       CAST(sum(collections) OVER (ORDER BY cpu_seconds DESC) AS DOUBLE)
         / CAST(sum(collections) OVER () AS DOUBLE) * 100.0 AS cum_collections_pct,
       CASE WHEN sum(held) OVER () = 0 THEN NULL
            ELSE sum(held) OVER (ORDER BY cpu_seconds DESC) / sum(held) OVER () * 100.0 END
         AS cum_cpu_pct
FROM f
"""


def top_collections_by_cpu(usage: DataFrame, k: int = 10) -> DataFrame:
    """The k collections with the most CPU-seconds, ties to the smaller id."""
    totals = collection_cpu_usage(usage).select("collection_id", "cpu_seconds")
    top = totals.orderBy(F.col("cpu_seconds").desc(), F.col("collection_id").asc()).limit(k)
    return top.select(
        F.row_number().over(
            Window.orderBy(F.col("cpu_seconds").desc(), F.col("collection_id").asc())
        ).cast("int").alias("rank"),
        "collection_id", "cpu_seconds")


TOP_COLLECTIONS_BY_CPU_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cpu_seconds DESC, collection_id) AS INTEGER) AS rank,
       collection_id, cpu_seconds
FROM ({COLLECTION_CPU_USAGE_SQL}) ORDER BY cpu_seconds DESC, collection_id LIMIT 10
"""


def machine_usage_windows(usage: DataFrame) -> DataFrame:
    """Summed usage of all instances per machine and 5-minute window; a
    record belongs to the window ending at the first boundary at or after its
    end."""
    d = distinct_usage(usage).filter(
        F.col("machine_id").isNotNull() & (F.col("end_time") > F.col("start_time")))
    end = F.col("end_time")
    window_end = end + F.pmod(-end, F.lit(WINDOW_US))
    return (d.withColumn("window_end", window_end)
            .groupBy("machine_id", "window_end")
            .agg(F.count_distinct(*INSTANCE).alias("instances"),
                 F.coalesce(F.sum("average_cpu"), F.lit(0.0)).alias("cpu"),
                 F.coalesce(F.sum("average_memory"), F.lit(0.0)).alias("memory")))


MACHINE_USAGE_WINDOWS_SQL = f"""
SELECT machine_id, end_time + ((-end_time) % {WINDOW_US} + {WINDOW_US}) % {WINDOW_US} AS window_end,
       CAST(count(DISTINCT (collection_id, instance_index)) AS BIGINT) AS instances,
       coalesce(sum(average_cpu), 0.0) AS cpu, coalesce(sum(average_memory), 0.0) AS memory
FROM ({DISTINCT_USAGE_SQL}) WHERE machine_id IS NOT NULL AND end_time > start_time
GROUP BY ALL
"""


HOUR_US = 3_600_000_000


def machine_hourly_load(usage: DataFrame) -> DataFrame:
    """Per machine and trace hour: the instances that ran on it, the CPU- and
    memory-seconds they used (divided by 3,600 this is the mean load over the
    hour), the highest summed average CPU and memory of any 5-minute window in
    the hour, and the largest single-instance peak CPU and memory.

    A record belongs to the window ending at the first boundary at or after its
    end, and the window to the hour holding its last microsecond. Usage is
    summed per (machine, window) first, so the hour step reads one row per
    window; both steps aggregate partially before their shuffle.
    """
    d = distinct_usage(usage).filter(
        F.col("machine_id").isNotNull() & (F.col("end_time") > F.col("start_time")))
    end = F.col("end_time")
    d = d.withColumn("window_end", end + F.pmod(-end, F.lit(WINDOW_US)))
    d = d.withColumn("hour", F.floor((F.col("window_end") - F.lit(1)) / F.lit(HOUR_US))
                     .cast("bigint"))
    windows = (d.groupBy("machine_id", "hour", "window_end")
               .agg(F.sum("average_cpu").alias("_wcpu"),
                    F.sum("average_memory").alias("_wmem"),
                    F.sum(_usage_seconds("average_cpu")).alias("_cpu_s"),
                    F.sum(_usage_seconds("average_memory")).alias("_mem_s"),
                    F.max("maximum_cpu").alias("_pcpu"),
                    F.max("maximum_memory").alias("_pmem")))
    hours = (windows.groupBy("machine_id", "hour")
             .agg(F.count(F.lit(1)).alias("windows"),
                  F.coalesce(F.sum("_cpu_s"), F.lit(0.0)).alias("cpu_seconds"),
                  F.coalesce(F.sum("_mem_s"), F.lit(0.0)).alias("memory_seconds"),
                  F.max("_wcpu").alias("peak_window_cpu"),
                  F.max("_wmem").alias("peak_window_memory"),
                  F.max("_pcpu").alias("peak_instance_cpu"),
                  F.max("_pmem").alias("peak_instance_memory")))
    instances = (d.groupBy("machine_id", "hour")
                 .agg(F.count_distinct(*INSTANCE).alias("instances")))
    return hours.join(instances, on=["machine_id", "hour"], how="inner").select(
        "machine_id", "hour", "instances", "windows", "cpu_seconds", "memory_seconds",
        "peak_window_cpu", "peak_window_memory", "peak_instance_cpu", "peak_instance_memory")


MACHINE_HOURLY_LOAD_SQL = f"""
WITH d AS (
  SELECT *, CAST(floor((window_end - 1) / {HOUR_US}) AS BIGINT) AS hour FROM (
    SELECT *, end_time + ((-end_time) % {WINDOW_US} + {WINDOW_US}) % {WINDOW_US} AS window_end
    FROM ({DISTINCT_USAGE_SQL}) WHERE machine_id IS NOT NULL AND end_time > start_time)),
w AS (
  SELECT machine_id, hour, window_end, sum(average_cpu) AS wcpu, sum(average_memory) AS wmem,
         sum({_usage_seconds_sql('average_cpu')}) AS cpu_s,
         sum({_usage_seconds_sql('average_memory')}) AS mem_s,
         max(maximum_cpu) AS pcpu, max(maximum_memory) AS pmem
  FROM d GROUP BY machine_id, hour, window_end),
h AS (
  SELECT machine_id, hour, CAST(count(*) AS BIGINT) AS windows,
         coalesce(sum(cpu_s), 0.0) AS cpu_seconds, coalesce(sum(mem_s), 0.0) AS memory_seconds,
         max(wcpu) AS peak_window_cpu, max(wmem) AS peak_window_memory,
         max(pcpu) AS peak_instance_cpu, max(pmem) AS peak_instance_memory
  FROM w GROUP BY machine_id, hour),
i AS (
  SELECT machine_id, hour,
         CAST(count(DISTINCT (collection_id, instance_index)) AS BIGINT) AS instances
  FROM d GROUP BY machine_id, hour)
SELECT h.machine_id, h.hour, i.instances, h.windows, h.cpu_seconds, h.memory_seconds,
       h.peak_window_cpu, h.peak_window_memory, h.peak_instance_cpu, h.peak_instance_memory
FROM h JOIN i ON h.machine_id = i.machine_id AND h.hour = i.hour
"""


def machine_evictions_hourly(events: DataFrame) -> DataFrame:
    """Per machine and trace hour: distinct eviction events and distinct
    instances evicted, to find machines that keep pushing work off. Only
    evictions inside the trace on a known machine count. Counting distinct
    events needs the deduplicated table; the aggregation is partial, so a busy
    machine is combined map-side."""
    d = distinct_events(events).filter(
        (F.col("type") == EVICT) & F.col("machine_id").isNotNull()
        & (F.col("time") > 0) & (F.col("time") < F.lit(MAX_TIME)))
    return (d.groupBy("machine_id",
                      F.floor(F.col("time") / F.lit(HOUR_US)).cast("bigint").alias("hour"))
            .agg(F.count(F.lit(1)).alias("evictions"),
                 F.count_distinct(*INSTANCE).alias("instances")))


MACHINE_EVICTIONS_HOURLY_SQL = f"""
SELECT machine_id, CAST(floor(time / {HOUR_US}) AS BIGINT) AS hour,
       CAST(count(*) AS BIGINT) AS evictions,
       CAST(count(DISTINCT (collection_id, instance_index)) AS BIGINT) AS instances
FROM ({DISTINCT_EVENTS_SQL})
WHERE type = '{EVICT}' AND machine_id IS NOT NULL AND time > 0 AND time < {MAX_TIME}
GROUP BY ALL
"""


DAY_US = 86_400_000_000


def eviction_requeue_delay(events: DataFrame, chunk: int = DAY_US) -> DataFrame:
    """Per distinct eviction of an instance (time and machine, inside the
    trace): the instance's next placement strictly after it, the machine it
    went to (the smallest known id when several placements share that time),
    and the wait in seconds; both null when it was never placed again.

    Finding the next placement is a look-ahead per instance. To keep one
    instance with very many events from landing in one task, events are cut
    into time chunks: the next placement inside an eviction's own chunk comes
    from a window over that (instance, chunk); otherwise it is the first
    placement of the nearest later chunk, from a table with one row per
    instance and chunk. No eviction is paired with every placement.
    """
    d = distinct_events(events).filter((F.col("time") > 0) & (F.col("time") < F.lit(MAX_TIME)))
    c = F.floor(F.col("time") / F.lit(chunk)).cast("bigint").alias("_chunk")
    ev = (d.filter(F.col("type") == EVICT)
          .select(*INSTANCE, F.col("time").alias("evict_time"),
                  F.col("machine_id").alias("evicted_from")).distinct())
    sch = (d.filter(F.col("type") == SCHEDULE).groupBy(*INSTANCE, "time")
           .agg(F.min("machine_id").alias("machine_id")))
    # Placements sort before evictions at the same time, so only later ones follow.
    rows = (sch.select(*INSTANCE, "time", F.lit(0).alias("_kind"), c,
                       F.lit(None).cast("bigint").alias("evicted_from"))
            .unionByName(ev.select(*INSTANCE, F.col("evict_time").alias("time"),
                                   F.lit(1).alias("_kind"),
                                   F.floor(F.col("evict_time") / F.lit(chunk)).cast("bigint")
                                   .alias("_chunk"), "evicted_from")))
    following = (Window.partitionBy(*INSTANCE, "_chunk").orderBy("time", "_kind")
                 .rowsBetween(1, Window.unboundedFollowing))
    within = (rows.select("*", F.min(F.when(F.col("_kind") == 0, F.col("time")))
                          .over(following).alias("_next_in_chunk"))
              .filter(F.col("_kind") == 1))
    firsts = (rows.groupBy(*INSTANCE, "_chunk")
              .agg(F.min(F.when(F.col("_kind") == 0, F.col("time"))).alias("_first")))
    later = Window.partitionBy(*INSTANCE).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    ahead = firsts.select(*INSTANCE, "_chunk", F.min("_first").over(later).alias("_next_later"))
    nxt = (within.join(ahead, on=[*INSTANCE, "_chunk"], how="left")
           .select(*INSTANCE, F.col("time").alias("evict_time"), "evicted_from",
                   F.coalesce("_next_in_chunk", "_next_later").alias("next_schedule_time")))
    placed = sch.select(*INSTANCE, F.col("time").alias("next_schedule_time"),
                        F.col("machine_id").alias("rescheduled_on"))
    return (nxt.join(placed, on=[*INSTANCE, "next_schedule_time"], how="left")
            .select(*INSTANCE, "evict_time", "evicted_from", "next_schedule_time",
                    "rescheduled_on",
                    ((F.col("next_schedule_time") - F.col("evict_time")).cast("double")
                     / F.lit(float(MICROS))).alias("wait_seconds")))


EVICTION_REQUEUE_DELAY_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_EVENTS_SQL}) WHERE time > 0 AND time < {MAX_TIME}),
e AS (SELECT DISTINCT collection_id, instance_index, time AS evict_time, machine_id AS evicted_from
      FROM d WHERE type = '{EVICT}'),
s AS (SELECT collection_id, instance_index, time, min(machine_id) AS machine_id
      FROM d WHERE type = '{SCHEDULE}' GROUP BY collection_id, instance_index, time),
n AS (SELECT e.collection_id, e.instance_index, e.evict_time, e.evicted_from,
             min(s.time) AS next_schedule_time
      FROM e LEFT JOIN s ON s.collection_id = e.collection_id
                        AND s.instance_index = e.instance_index AND s.time > e.evict_time
      GROUP BY e.collection_id, e.instance_index, e.evict_time, e.evicted_from)
SELECT n.collection_id, n.instance_index, n.evict_time, n.evicted_from, n.next_schedule_time,
       s.machine_id AS rescheduled_on,
       CAST(n.next_schedule_time - n.evict_time AS DOUBLE) / {MICROS}.0 AS wait_seconds
FROM n LEFT JOIN s ON s.collection_id = n.collection_id AND s.instance_index = n.instance_index
                  AND s.time = n.next_schedule_time
"""


def instance_memory_headroom(usage: DataFrame) -> DataFrame:
    """Per instance with usage: records, its peak memory use, the largest
    memory assigned to it, the records whose peak went above what was assigned
    at the time, and peak over assigned, to see how much assigned memory could
    be reclaimed or is already overrun. Records are deduplicated first; one
    partially aggregated ``groupBy`` per instance."""
    d = distinct_usage(usage)
    over = F.col("maximum_memory") > F.col("assigned_memory")
    per = d.groupBy(*INSTANCE).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("maximum_memory").alias("peak_memory"),
        F.max("assigned_memory").alias("max_assigned_memory"),
        F.count(F.when(over, F.lit(1))).alias("records_over_assigned"))
    ratio = F.when(F.col("max_assigned_memory") > 0,
                   F.col("peak_memory") / F.col("max_assigned_memory"))
    return per.select("*", ratio.alias("peak_to_assigned"))


INSTANCE_MEMORY_HEADROOM_SQL = f"""
SELECT collection_id, instance_index, CAST(count(*) AS BIGINT) AS records,
       max(maximum_memory) AS peak_memory, max(assigned_memory) AS max_assigned_memory,
       CAST(count(*) FILTER (WHERE maximum_memory > assigned_memory) AS BIGINT)
         AS records_over_assigned,
       CASE WHEN max(assigned_memory) > 0 THEN max(maximum_memory) / max(assigned_memory) END
         AS peak_to_assigned
FROM ({DISTINCT_USAGE_SQL}) GROUP BY collection_id, instance_index
"""


def request_vs_usage(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Requested resources (latest request by time) against peak usage, per
    instance with usage. Both sides are aggregated to one row per instance
    before the join."""
    d = distinct_events(events.filter(F.col("resource_request").isNotNull()))
    req = (d.groupBy(*INSTANCE)
           .agg(_latest("resource_request_cpus", "resource_request_memory").alias("_r"))
           .select(*INSTANCE, F.col("_r.resource_request_cpus").alias("request_cpus"),
                   F.col("_r.resource_request_memory").alias("request_memory")))
    # Repeated records change no maximum, so they need not go first.
    peak = finished_only(usage).groupBy(*INSTANCE).agg(
        F.max("maximum_usage.cpus").alias("peak_cpus"), F.max("maximum_usage.memory").alias("peak_memory"))

    def ratio(p, r):
        return F.when(F.col(r) != 0, F.col(p) / F.col(r))
    return (peak.join(req, on=INSTANCE, how="left")
            .select(*INSTANCE, "request_cpus", "request_memory", "peak_cpus", "peak_memory",
                    ratio("peak_cpus", "request_cpus").alias("cpu_ratio"),
                    ratio("peak_memory", "request_memory").alias("memory_ratio")))


REQUEST_VS_USAGE_SQL = f"""
WITH r AS (
  SELECT collection_id, instance_index, resource_request_cpus AS request_cpus,
         resource_request_memory AS request_memory FROM (
    SELECT *, row_number() OVER (PARTITION BY collection_id, instance_index
                                 ORDER BY time DESC, first_shard DESC, first_line DESC) AS rn
    FROM ({DISTINCT_EVENTS_SQL})
    WHERE resource_request_cpus IS NOT NULL OR resource_request_memory IS NOT NULL) WHERE rn = 1),
u AS (SELECT collection_id, instance_index, max(maximum_cpu) AS peak_cpus,
             max(maximum_memory) AS peak_memory FROM ({DISTINCT_USAGE_SQL}) GROUP BY ALL)
SELECT u.collection_id, u.instance_index, request_cpus, request_memory, peak_cpus, peak_memory,
       CASE WHEN request_cpus <> 0 THEN peak_cpus / request_cpus END AS cpu_ratio,
       CASE WHEN request_memory <> 0 THEN peak_memory / request_memory END AS memory_ratio
FROM u LEFT JOIN r USING (collection_id, instance_index)
"""


def priority_usage_and_evictions(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Per priority: instances, placed, evicted, eviction rate and usage."""
    d = distinct_events(events)
    t = F.col("type")
    inst = d.groupBy(*INSTANCE).agg(
        _latest("priority").alias("_l"),
        F.max((t == SCHEDULE).cast("int")).alias("_scheduled"),
        F.max((t == EVICT).cast("int")).alias("_evicted"),
    ).select(*INSTANCE, F.col("_l.priority").alias("priority"), "_scheduled", "_evicted")
    used = distinct_usage(usage).groupBy(*INSTANCE).agg(
        F.sum(_usage_seconds("average_cpu")).alias("_cpu"),
        F.sum(_usage_seconds("average_memory")).alias("_mem"))
    both = inst.join(used, on=INSTANCE, how="full_outer")
    out = both.groupBy("priority").agg(
        F.count(F.lit(1)).alias("instances"),
        F.coalesce(F.sum("_scheduled"), F.lit(0)).cast("bigint").alias("scheduled"),
        F.coalesce(F.sum("_evicted"), F.lit(0)).cast("bigint").alias("evicted"),
        F.coalesce(F.sum("_cpu"), F.lit(0.0)).alias("cpu_seconds"),
        F.coalesce(F.sum("_mem"), F.lit(0.0)).alias("memory_seconds"),
    )
    return out.select("priority", "instances", "scheduled", "evicted",
                      F.try_divide(F.col("evicted").cast("double"),
                                   F.col("scheduled").cast("double")).alias("eviction_rate"),
                      "cpu_seconds", "memory_seconds")


PRIORITY_USAGE_AND_EVICTIONS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
i AS (SELECT collection_id, instance_index,
             max(CASE WHEN type = '3' THEN 1 ELSE 0 END) AS sch,
             max(CASE WHEN type = '4' THEN 1 ELSE 0 END) AS ev FROM d GROUP BY ALL),
p AS ({_PRIORITY_SQL}),
u AS (SELECT collection_id, instance_index, sum({_usage_seconds_sql('average_cpu')}) AS cpu,
             sum({_usage_seconds_sql('average_memory')}) AS mem
      FROM ({DISTINCT_USAGE_SQL}) GROUP BY ALL),
a AS (SELECT p.priority, i.sch, i.ev, u.cpu, u.mem
      FROM i JOIN p USING (collection_id, instance_index)
      FULL OUTER JOIN u USING (collection_id, instance_index))
SELECT priority, CAST(count(*) AS BIGINT) AS instances,
       CAST(coalesce(sum(sch), 0) AS BIGINT) AS scheduled,
       CAST(coalesce(sum(ev), 0) AS BIGINT) AS evicted,
       CASE WHEN coalesce(sum(sch), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(ev), 0) AS DOUBLE) / CAST(sum(sch) AS DOUBLE) END AS eviction_rate,
       coalesce(sum(cpu), 0.0) AS cpu_seconds, coalesce(sum(mem), 0.0) AS memory_seconds
FROM a GROUP BY priority
"""


def alloc_set_occupancy(events: DataFrame) -> DataFrame:
    """Instances, events and time span per alloc-set instance."""
    d = distinct_events(events).filter(
        F.col("alloc_collection_id").isNotNull() & F.col("alloc_instance_index").isNotNull())
    return d.groupBy("alloc_collection_id", "alloc_instance_index").agg(
        F.count_distinct(*INSTANCE).alias("instances"),
        F.count(F.lit(1)).alias("events"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


ALLOC_SET_OCCUPANCY_SQL = f"""
SELECT alloc_collection_id, alloc_instance_index,
       CAST(count(DISTINCT (collection_id, instance_index)) AS BIGINT) AS instances,
       CAST(count(*) AS BIGINT) AS events, min(time) AS first_time, max(time) AS last_time
FROM ({DISTINCT_EVENTS_SQL})
WHERE alloc_collection_id IS NOT NULL AND alloc_instance_index IS NOT NULL GROUP BY ALL
"""


def shard_inventory(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Every shard file of both tables with status, records and time range."""
    e = events.select(F.lit("instance_events").alias("table"), "shard_file", F.col("time").alias("_t"))
    u = usage.select(F.lit("instance_usage").alias("table"), "shard_file",
                     F.col("start_time").alias("_t"))
    f = F.col("shard_file")
    return (e.unionByName(u).groupBy("table", "shard_file")
            .agg(F.count(F.lit(1)).alias("records"), F.min("_t").alias("min_time"),
                 F.max("_t").alias("max_time"))
            .select("table", "shard_file",
                    F.regexp_extract(f, r"([0-9]{12})", 1).cast("bigint").alias("shard"),
                    F.when(f.endswith(".json.gz"), "finished")
                    .when(f.endswith(".part"), "partial").alias("status"),
                    "records", "min_time", "max_time"))


SHARD_INVENTORY_SQL = """
SELECT "table", shard_file, CAST(regexp_extract(shard_file, '([0-9]{12})', 1) AS BIGINT) AS shard,
       CASE WHEN shard_file LIKE '%.json.gz' THEN 'finished'
            WHEN shard_file LIKE '%.part' THEN 'partial' END AS status,
       CAST(count(*) AS BIGINT) AS records, min(t) AS min_time, max(t) AS max_time
FROM (SELECT 'instance_events' AS "table", shard_file, time AS t FROM instance_events
      UNION ALL SELECT 'instance_usage', shard_file, start_time FROM instance_usage)
GROUP BY ALL
"""


def shard_time_order(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Per finished shard file of both tables: records, records whose time
    (event time, usage start) is earlier than that of the record on the line
    before, and the largest such step back in seconds. Event times 0 and
    after-the-end are markers, not times, and are not compared.

    Each record meets the record on its previous line through an equi-join on
    (file, line), a key that is unique, so a large file spreads over many tasks
    instead of being ordered in one window.
    """
    inside = (F.col("_t") > 0) & (F.col("_t") < F.lit(MAX_TIME))
    e = (finished_only(events).select(F.lit("instance_events").alias("table"), "shard_file",
                                      "line_no", F.col("time").alias("_t"))
         .withColumn("_t", F.when(inside, F.col("_t"))))
    u = finished_only(usage).select(F.lit("instance_usage").alias("table"), "shard_file",
                                    "line_no", F.col("start_time").alias("_t"))
    rows = e.unionByName(u)
    prev = rows.select("table", "shard_file", (F.col("line_no") + 1).alias("line_no"),
                       F.col("_t").alias("_prev"))
    back = F.when(F.col("_t") < F.col("_prev"), F.col("_prev") - F.col("_t"))
    return (rows.join(prev, on=["table", "shard_file", "line_no"], how="left")
            .groupBy("table", "shard_file")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(back).alias("out_of_order"),
                 (F.max(back).cast("double") / F.lit(float(MICROS))).alias("max_backstep_seconds")))


SHARD_TIME_ORDER_SQL = f"""
WITH r AS (
  SELECT 'instance_events' AS "table", shard_file, line_no,
         CASE WHEN time > 0 AND time < {MAX_TIME} THEN time END AS t
  FROM instance_events WHERE shard_file LIKE '%.json.gz'
  UNION ALL
  SELECT 'instance_usage', shard_file, line_no, start_time FROM instance_usage
  WHERE shard_file LIKE '%.json.gz'),
j AS (SELECT a."table", a.shard_file, CASE WHEN a.t < b.t THEN b.t - a.t END AS back
      FROM r a LEFT JOIN r b ON a."table" = b."table" AND a.shard_file = b.shard_file
                             AND b.line_no + 1 = a.line_no)
SELECT "table", shard_file, CAST(count(*) AS BIGINT) AS records,
       CAST(count(back) AS BIGINT) AS out_of_order,
       CAST(max(back) AS DOUBLE) / {MICROS}.0 AS max_backstep_seconds
FROM j GROUP BY ALL
"""


def usage_quarantine_reason() -> Column:
    dur_bad = F.col("end_time") <= F.col("start_time")
    rate = F.col("sample_rate")
    rate_bad = rate.isNull() | F.isnan(rate) | (rate <= 0) | (rate > 1)
    return F.when(dur_bad, "empty_interval").when(rate_bad, "bad_sample_rate")


def split_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean flat rows, bad rows with their first broken rule) of finished shards."""
    flat = _flat_usage(finished_only(usage)).withColumn("reason", usage_quarantine_reason())
    clean = flat.filter(F.col("reason").isNull()).drop("reason")
    bad = flat.filter(F.col("reason").isNotNull())
    return clean, bad


def usage_interval_quarantine(usage: DataFrame, clean_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Quarantined usage rows (shard_file, line_no, reason). With paths given,
    the clean rows and the full quarantined rows are written as Parquet."""
    clean, bad = split_usage(usage)
    if clean_path:
        clean.write.mode("overwrite").parquet(clean_path)
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return bad.select("shard_file", "line_no", "reason")


USAGE_INTERVAL_QUARANTINE_SQL = """
SELECT shard_file, line_no, CASE WHEN end_time <= start_time THEN 'empty_interval'
                                 ELSE 'bad_sample_rate' END AS reason
FROM instance_usage WHERE shard_file LIKE '%.json.gz'
  AND (end_time <= start_time OR sample_rate IS NULL OR isnan(sample_rate)
       OR sample_rate <= 0 OR sample_rate > 1)
"""


# --- runners over stored tables ---------------------------------------------

def _events(spark, base_dir):
    return read_table(spark, base_dir, "instance_events")


def _usage(spark, base_dir):
    return read_table(spark, base_dir, "instance_usage")


def run_events_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "events_dedup") + "/distinct_events"
    distinct_events(_events(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_usage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "usage_dedup") + "/distinct_usage"
    distinct_usage(_usage(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_type_counts(_events(spark, base_dir))


def run_instance_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return instance_lifecycle(_events(spark, base_dir))


def run_instance_scheduling_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return instance_scheduling_delay(_events(spark, base_dir))


def run_collection_cpu_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_cpu_usage(_usage(spark, base_dir))


def run_instance_cpu_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return instance_cpu_cdf(_usage(spark, base_dir))


def run_collection_cpu_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_cpu_concentration(_usage(spark, base_dir))


def run_top_collections_by_cpu(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_collections_by_cpu(_usage(spark, base_dir))


def run_machine_usage_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return machine_usage_windows(_usage(spark, base_dir))


def run_machine_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return machine_hourly_load(_usage(spark, base_dir))


def run_machine_evictions_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return machine_evictions_hourly(_events(spark, base_dir))


def run_eviction_requeue_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return eviction_requeue_delay(_events(spark, base_dir))


def run_instance_memory_headroom(spark: SparkSession, base_dir: str) -> DataFrame:
    return instance_memory_headroom(_usage(spark, base_dir))


def run_request_vs_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_vs_usage(_events(spark, base_dir), _usage(spark, base_dir))


def run_priority_usage_and_evictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return priority_usage_and_evictions(_events(spark, base_dir), _usage(spark, base_dir))


def run_alloc_set_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return alloc_set_occupancy(_events(spark, base_dir))


def run_shard_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return shard_inventory(_events(spark, base_dir), _usage(spark, base_dir))


def run_shard_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return shard_time_order(_events(spark, base_dir), _usage(spark, base_dir))


def run_usage_interval_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "usage_quarantine")
    usage_interval_quarantine(_usage(spark, base_dir), work + "/clean_usage", work + "/quarantine")
    return spark.read.parquet(work + "/quarantine").select("shard_file", "line_no", "reason")


def run_collection_runtime_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_runtime_cdf(_events(spark, base_dir))


def run_collection_size_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_size_cdf(_events(spark, base_dir))
