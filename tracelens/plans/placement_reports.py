"""Reports on where instances ran: usage records that contradict the life-cycle events, what machine
outages interrupted, and requests that fit what collections use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import is_value, percent_of
from tracelens.functions.labels import RUNNING_TYPES, SCHEDULE
from tracelens.operators.distribution import banded_running_sum
from tracelens.operators.windows import with_latest, with_previous
from tracelens.plans.cluster_capacity import AMOUNTS, DAY_US, REMOVED, TRACE_END_US, exact
from tracelens.plans.cluster_reports import (
    INSTANCE, _flat_usage, distinct_events, finished_only, usage_records,
)
from tracelens.session import cut_lineage, new_work_dir
from tracelens.tables import read_table

POSITION = ["shard_file", "line_no"]
#: Codes that interrupt an instance: evict, fail, kill, lost.
INTERRUPTING_TYPES = ["4", "5", "7", "8"]


def audited_usage(usage: DataFrame, instance_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """The finished-shard usage records with ``reason``: the first way in which a record contradicts the
    events at its start, or null. Its instance has no events at all, or isn't running; it runs on
    another machine than the record says; or that machine is out of service."""
    states = finished_only(instance_events).select(*INSTANCE, "time", *POSITION, "type", F.col("machine_id").alias("on"))
    found = with_latest(finished_only(usage), states, INSTANCE, "start_time", "time", POSITION, ["type", "on"], DAY_US, "instance")
    machines = finished_only(machine_events).select("machine_id", "time", *POSITION, "type")
    placed = with_latest(found.where("machine_id is not null"), machines, ["machine_id"], "start_time", "time",
                         POSITION, ["type"], DAY_US, "machine")
    # Records that name no machine can't contradict one.
    found = placed.unionByName(found.where("machine_id is null"), allowMissingColumns=True)
    running = F.coalesce(F.col("instance.type").isin(RUNNING_TYPES), F.lit(False))
    in_service = F.coalesce(F.col("machine.type") != REMOVED, F.lit(False))
    reason = (F.when(~F.col("instance_known"), "unknown_instance").when(~running, "not_running")
              .when(F.col("instance.on") != F.col("machine_id"), "other_machine")
              .when(F.col("machine_id").isNotNull() & ~in_service, "machine_out"))
    return found.select(*usage.columns, reason.alias("reason"))


USAGE_PLACEMENT_AUDIT_SQL = """
WITH u AS (SELECT * FROM instance_usage WHERE shard_file LIKE '%.json.gz'),
i AS (SELECT * FROM instance_events WHERE shard_file LIKE '%.json.gz'),
m AS (SELECT * FROM machine_events WHERE shard_file LIKE '%.json.gz'),
s AS (SELECT u.shard_file, u.line_no, i.type, i.machine_id AS m FROM u JOIN i ON i.collection_id = u.collection_id
        AND i.instance_index = u.instance_index AND i.time <= u.start_time
      QUALIFY row_number() OVER (PARTITION BY u.shard_file, u.line_no ORDER BY i.time DESC, i.shard_file DESC, i.line_no DESC) = 1),
t AS (SELECT u.shard_file, u.line_no, m.type FROM u JOIN m ON m.machine_id = u.machine_id AND m.time <= u.start_time
      QUALIFY row_number() OVER (PARTITION BY u.shard_file, u.line_no ORDER BY m.time DESC, m.shard_file DESC, m.line_no DESC) = 1),
r AS (SELECT u.shard_file, u.line_no, CASE
        WHEN (u.collection_id, u.instance_index) NOT IN (SELECT (collection_id, instance_index) FROM i) THEN 'unknown_instance'
        WHEN s.type IS NULL OR s.type NOT IN ('3', '10') THEN 'not_running'
        WHEN s.m <> u.machine_id THEN 'other_machine'
        WHEN u.machine_id IS NOT NULL AND coalesce(t.type, '2') = '2' THEN 'machine_out' END AS reason
      FROM u LEFT JOIN s USING (shard_file, line_no) LEFT JOIN t USING (shard_file, line_no))
SELECT * FROM r WHERE reason IS NOT NULL
"""


def split_audited(audited: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Writes the records without a reason, flattened, and the others with all their columns; returns
    position and reason of the latter."""
    audited = cut_lineage(audited)
    _flat_usage(audited.where("reason is null")).write.parquet(clean_path)
    audited.where("reason is not null").write.parquet(quarantine_path)
    return audited.sparkSession.read.parquet(quarantine_path).select(*POSITION, "reason")


def machine_outages(machine_events: DataFrame) -> DataFrame:
    """(machine_id, out_time, back_time) of every change from in service to out; null if never back."""
    events = finished_only(machine_events).where(F.col("time") <= TRACE_END_US)
    latest = events.groupBy("machine_id", "time").agg(F.max(F.struct(*POSITION, "type")).alias("last"))
    states = latest.select("machine_id", "time", (F.col("last.type") != REMOVED).alias("up"))
    # Reports that change nothing are left out, so that each outage is followed by its end.
    changes = with_previous(states, ["machine_id"], "time", [], ["up"], 31 * DAY_US).where(
        F.col("up") != F.coalesce("previous.up", F.lit(False))).select("machine_id", "time", "up")
    ends = with_previous(changes, ["machine_id"], "time", [], ["time"], 31 * DAY_US, reverse=True, name="next")
    return ends.where(~F.col("up")).select("machine_id", F.col("time").alias("out_time"), F.col("next.time").alias("back_time"))


def machine_outage_impact(machine_events: DataFrame, instance_events: DataFrame) -> DataFrame:
    """Per machine outage, the instances that ran there when it began, what they requested, and how
    many were interrupted, or placed on another machine, before the machine came back."""
    outages = cut_lineage(machine_outages(machine_events))
    events = finished_only(instance_events).where(F.col("time") <= TRACE_END_US)
    held = with_previous(events.select(*INSTANCE, "time", *POSITION, "type", "machine_id", "resource_request"),
                         INSTANCE, "time", POSITION, ["time"], DAY_US, reverse=True, name="next")
    hit = held.where(F.col("type").isin(RUNNING_TYPES)).join(outages, "machine_id").where(
        "time < out_time and coalesce(next.time >= out_time, true)").select(
        "machine_id", "out_time", F.coalesce("back_time", F.lit(TRACE_END_US)).alias("until"), *INSTANCE,
        *[exact(F.col(f"resource_request.{a}")).alias(a) for a in AMOUNTS])
    hit = cut_lineage(hit)
    later = events.where(F.col("type").isin([SCHEDULE, *INTERRUPTING_TYPES])).select(
        *INSTANCE, "time", "type", F.col("machine_id").alias("to_machine"))
    flag = lambda c: F.max(F.coalesce(c, F.lit(False)).cast("int"))
    after = hit.join(later, INSTANCE).where("time between out_time and until").groupBy("machine_id", "out_time", *INSTANCE).agg(
        flag(F.col("type") != SCHEDULE).alias("interrupted"),
        flag((F.col("type") == SCHEDULE) & (F.col("to_machine") != F.col("machine_id"))).alias("moved"))
    total = lambda a: F.sum(a).cast("double").alias(f"requested_{a}")
    outage = ["machine_id", "out_time"]
    impact = hit.join(after, [*outage, *INSTANCE], "left").groupBy(*outage).agg(
        F.count("*").alias("instances"), *map(total, AMOUNTS), F.sum("interrupted").alias("interrupted"), F.sum("moved").alias("moved"))
    columns = ["instances", "requested_cpus", "requested_memory", "interrupted", "moved"]
    return outages.join(impact, outage, "left").fillna(0, columns).select(*outage, "back_time", *columns)


MACHINE_OUTAGE_IMPACT_SQL = f"""
WITH l AS (SELECT machine_id, time, type <> '2' AS up FROM machine_events WHERE shard_file LIKE '%.json.gz' AND time <= {TRACE_END_US}
           QUALIFY row_number() OVER (PARTITION BY machine_id, time ORDER BY shard_file DESC, line_no DESC) = 1),
o AS (SELECT machine_id, time AS out_time, (SELECT min(b.time) FROM l b WHERE b.machine_id = a.machine_id AND b.up AND b.time > a.time) AS back_time
      FROM (SELECT *, lag(up) OVER (PARTITION BY machine_id ORDER BY time) AS was FROM l) a WHERE was AND NOT up),
e AS (SELECT * FROM instance_events WHERE shard_file LIKE '%.json.gz' AND time <= {TRACE_END_US}),
p AS (SELECT o.*, e.collection_id, e.instance_index, e.type, e.machine_id AS m, e.resource_request AS r FROM o JOIN e ON e.time < o.out_time
      QUALIFY row_number() OVER (PARTITION BY o.machine_id, out_time, collection_id, instance_index
                                 ORDER BY time DESC, shard_file DESC, line_no DESC) = 1),
h AS (SELECT *, coalesce(back_time, {TRACE_END_US}) AS b FROM p WHERE type IN ('3', '10') AND m = machine_id),
x AS (SELECT machine_id, out_time, count(*) AS n, sum(coalesce(r.cpus, 0)) AS c, sum(coalesce(r.memory, 0)) AS mem,
        count(*) FILTER (EXISTS (SELECT 1 FROM e WHERE e.collection_id = h.collection_id AND e.instance_index = h.instance_index
          AND e.time BETWEEN h.out_time AND h.b AND e.type IN ('4', '5', '7', '8'))) AS i,
        count(*) FILTER (EXISTS (SELECT 1 FROM e WHERE e.collection_id = h.collection_id AND e.instance_index = h.instance_index
          AND e.time BETWEEN h.out_time AND h.b AND e.type = '3' AND e.machine_id <> h.machine_id)) AS v
      FROM h GROUP BY ALL)
SELECT machine_id, out_time, back_time, coalesce(n, 0) AS instances, coalesce(c, 0) AS requested_cpus,
       coalesce(mem, 0) AS requested_memory, coalesce(i, 0) AS interrupted, coalesce(v, 0) AS moved
FROM o LEFT JOIN x USING (machine_id, out_time)
"""


def collection_rightsizing(usage: DataFrame, instance_events: DataFrame, percent: int = 95) -> DataFrame:
    """Per collection and resource, the least request that would have covered the peaks of ``percent``
    of its earlier running time, how much of its later time would have exceeded it, and the change
    from what it requests.

    Peaks are counted per distinct value, and their running sums split into bands, so a collection
    with very many records is spread over tasks."""
    group = ["collection_id", "resource"]
    peak = lambda name, c: F.struct(F.lit(name).alias("resource"), F.col(c).alias("peak"))
    peaks = usage_records(usage).where("end_time > start_time").select(
        "collection_id", "start_time", (F.col("end_time") - F.col("start_time")).alias("weight"),
        F.explode(F.array(peak("cpus", "maximum_cpu"), peak("memory", "maximum_memory"))).alias("p")).select(
        "collection_id", "start_time", "weight", "p.*").where(is_value("peak"))
    # Written once, as both the halves' border and their sums come from it.
    counted = cut_lineage(peaks.groupBy(*group, "start_time", "peak").agg(F.sum("weight").alias("weight")))
    ends = counted.groupBy(*group).agg((F.min("start_time") + F.max("start_time")).alias("twice_middle"))
    halves = cut_lineage(counted.join(ends, group).groupBy(
        *group, "peak", (2 * F.col("start_time") <= F.col("twice_middle")).alias("early")).agg(F.sum("weight").alias("weight")))
    running = banded_running_sum(halves.where("early").drop("early"), "peak", ["weight"], group)
    recommended = running.where(F.col("running_weight") * 100 >= F.col("total_weight") * percent).groupBy(*group).agg(
        F.min("peak").alias("recommended"))
    late = halves.where("not early").join(recommended, group).groupBy(*group).agg(percent_of(
        F.sum(F.when(F.col("peak") > F.col("recommended"), F.col("weight")).otherwise(0)), F.sum("weight")).alias("late_over_percent"))
    requests = distinct_events(instance_events).where(F.col("type") == SCHEDULE).groupBy("collection_id").agg(
        *[F.avg(f"resource_request_{a}").alias(a) for a in AMOUNTS])
    requested = F.when(F.col("resource") == "cpus", F.col("cpus")).otherwise(F.col("memory"))
    change = (F.try_divide(F.col("recommended"), F.col("requested")) - 1) * 100
    return recommended.join(late, group, "left").join(requests, "collection_id", "left").withColumn("requested", requested).select(
        *group, "requested", "recommended", change.alias("change_percent"), "late_over_percent")


COLLECTION_RIGHTSIZING_SQL = """
WITH u AS (SELECT DISTINCT * EXCLUDE (shard_file, line_no) FROM instance_usage WHERE shard_file LIKE '%.json.gz' AND end_time > start_time),
p AS (SELECT collection_id, 'cpus' AS resource, start_time AS t, end_time - start_time AS w, maximum_usage.cpus AS p FROM u
      UNION ALL SELECT collection_id, 'memory', start_time, end_time - start_time, maximum_usage.memory FROM u),
h AS (SELECT *, 2 * t <= min(t) OVER g + max(t) OVER g AS early FROM p WHERE p IS NOT NULL AND NOT isnan(p)
      WINDOW g AS (PARTITION BY collection_id, resource)),
c AS (SELECT *, sum(w) OVER (PARTITION BY collection_id, resource ORDER BY p) AS upto,
        sum(w) OVER (PARTITION BY collection_id, resource) AS total FROM h WHERE early),
r AS (SELECT collection_id, resource, min(p) AS recommended FROM c WHERE 100 * upto >= 95 * total GROUP BY ALL),
l AS (SELECT collection_id, resource, coalesce(sum(w) FILTER (p > recommended), 0) / sum(w) * 100 AS over
      FROM h JOIN r USING (collection_id, resource) WHERE NOT early GROUP BY ALL),
e AS (SELECT collection_id, avg(resource_request.cpus) AS c, avg(resource_request.memory) AS m
      FROM (SELECT DISTINCT * EXCLUDE (shard_file, line_no) FROM instance_events WHERE shard_file LIKE '%.json.gz' AND type = '3') GROUP BY ALL)
SELECT collection_id, resource, CASE resource WHEN 'cpus' THEN c ELSE m END AS requested, recommended,
       (recommended / nullif(CASE resource WHEN 'cpus' THEN c ELSE m END, 0) - 1) * 100 AS change_percent, over AS late_over_percent
FROM r LEFT JOIN l USING (collection_id, resource) LEFT JOIN e USING (collection_id)
"""


# --- runners over stored tables ---------------------------------------------

def run_usage_placement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "placement-audit")
    audited = audited_usage(*[read_table(spark, base_dir, t) for t in ("instance_usage", "instance_events", "machine_events")])
    return split_audited(audited, work + "/usage", work + "/quarantine")


def run_machine_outage_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return machine_outage_impact(*[read_table(spark, base_dir, t) for t in ("machine_events", "instance_events")])


def run_collection_rightsizing(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_rightsizing(*[read_table(spark, base_dir, t) for t in ("instance_usage", "instance_events")])
