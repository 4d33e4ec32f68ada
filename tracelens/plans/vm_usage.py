"""Core-hour accounting and demand over time for the VM trace.

Per-subscription sums are partially aggregated before the shuffle, so a
subscription holding a large share of all VMs costs no more than any other.
Concurrency over time is a sweep: each VM adds +1 (and its cores) at the first
5-minute slot it runs in and -1 at the first slot after it, deltas are summed
per slot, and a running sum over the fixed slot grid (8,640 slots for 30 days,
independent of the number of VMs) gives the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import (
    core_seconds, decode_cores, lifetime_seconds, nan_to_null, percent_of, seconds_to_hours,
)
from tracelens.operators.distribution import concentration_curve
from tracelens.plans.models import cpu_class
from tracelens.session import cut_lineage
from tracelens.tables import read_table

SLOT = 300
LAST_SLOT = 2_591_700


def core_hours_by_subscription(vms: DataFrame) -> DataFrame:
    """VM rows, distinct deployments, VM-hours and core-hours per subscription."""
    return vms.groupBy("subscriptionid").agg(
        F.count(F.lit(1)).alias("vm_rows"),
        F.count_distinct("deploymentid").alias("deployments"),
        seconds_to_hours(F.sum(lifetime_seconds())).alias("vm_hours"),
        seconds_to_hours(F.sum(core_seconds())).alias("core_hours"))


_LIFE_SQL = "CASE WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END"
_CORES_SQL = ("CASE WHEN vmcorecountbucket = '>24' THEN 30 "
              "ELSE CAST(vmcorecountbucket AS INTEGER) END")

CORE_HOURS_BY_SUBSCRIPTION_SQL = f"""
SELECT subscriptionid, CAST(count(*) AS BIGINT) AS vm_rows,
       CAST(count(DISTINCT deploymentid) AS BIGINT) AS deployments,
       CAST(coalesce(sum({_LIFE_SQL}), 0) AS DOUBLE) / 3600 AS vm_hours,
       CAST(coalesce(sum({_LIFE_SQL} * {_CORES_SQL}), 0) AS DOUBLE) / 3600 AS core_hours
FROM vmtable GROUP BY subscriptionid
"""


def top_subscriptions_by_core_hours(vms: DataFrame, k: int = 20) -> DataFrame:
    """The k subscriptions with the most core-hours and their share of all
    core-hours; the grand total is a scalar subquery over the VM table."""
    per_sub = (vms.groupBy("subscriptionid")
               .agg(F.coalesce(F.sum(core_seconds()), F.lit(0)).alias("_cs")))
    total = vms.select(F.sum(core_seconds())).scalar()
    order = [F.col("_cs").desc(), F.col("subscriptionid").asc()]
    top = per_sub.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "subscriptionid", seconds_to_hours("_cs").alias("core_hours"),
        percent_of("_cs", total).alias("share_pct"))


TOP_SUBSCRIPTIONS_BY_CORE_HOURS_SQL = f"""
WITH s AS (SELECT subscriptionid, coalesce(sum({_LIFE_SQL} * {_CORES_SQL}), 0) AS cs
           FROM vmtable GROUP BY subscriptionid),
t AS (SELECT sum({_LIFE_SQL} * {_CORES_SQL}) AS total FROM vmtable)
SELECT CAST(row_number() OVER (ORDER BY cs DESC, subscriptionid) AS INTEGER) AS rank,
       subscriptionid, CAST(cs AS DOUBLE) / 3600 AS core_hours,
       CASE WHEN t.total = 0 OR t.total IS NULL THEN NULL
            ELSE CAST(cs AS DOUBLE) / CAST(t.total AS DOUBLE) * 100.0 END AS share_pct
FROM s, t ORDER BY cs DESC, subscriptionid LIMIT 20
"""


def core_hours_rollup(vms: DataFrame) -> DataFrame:
    """Core-hours and rows per (category, cores), per category and in total."""
    base = (vms.select("vmcategory", decode_cores().alias("cores"), core_seconds().alias("_cs"))
            .filter(F.col("vmcategory").isNotNull() & F.col("cores").isNotNull()))
    g = base.rollup("vmcategory", "cores").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("vm_rows"),
        seconds_to_hours(F.sum("_cs")).alias("core_hours"))
    level = (F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "category")
             .otherwise("total"))
    return g.select(level.alias("level"), "vmcategory", "cores", "vm_rows", "core_hours")


CORE_HOURS_ROLLUP_SQL = f"""
WITH b AS (SELECT vmcategory, {_CORES_SQL} AS cores, {_LIFE_SQL} AS s FROM vmtable
           WHERE vmcategory IS NOT NULL AND vmcorecountbucket IS NOT NULL)
SELECT CASE grouping(vmcategory, cores) WHEN 0 THEN 'cell' WHEN 1 THEN 'category' ELSE 'total' END
         AS level, vmcategory, cores, CAST(count(*) AS BIGINT) AS vm_rows,
       CAST(coalesce(sum(s * cores), 0) AS DOUBLE) / 3600 AS core_hours
FROM b GROUP BY ROLLUP (vmcategory, cores)
"""


def _ceil_slot(c: Column) -> Column:
    return c + F.pmod(-c, F.lit(SLOT))


def _deltas(vms: DataFrame, group_cols: list[str], last_slot: int) -> DataFrame:
    """+1/-1 (and +/- cores) per slot where a VM starts or stops running."""
    start = F.greatest(_ceil_slot(F.col("vmcreated")), F.lit(0).cast("bigint"))
    end = _ceil_slot(F.col("vmdeleted"))
    cores = F.coalesce(decode_cores().cast("bigint"), F.lit(0).cast("bigint"))
    runs = (vms.select(*group_cols, start.alias("_s"), end.alias("_e"), cores.alias("_c"))
            .filter(F.col("vmcreated").isNotNull() & F.col("_e").isNotNull()
                    & (F.col("_s") < F.col("_e")) & (F.col("_s") <= F.lit(last_slot))))
    ev = runs.select(*group_cols, F.explode(F.array(
        F.struct(F.col("_s").alias("slot"), F.lit(1).cast("bigint").alias("dv"), F.col("_c").alias("dc")),
        F.struct(F.col("_e").alias("slot"), F.lit(-1).cast("bigint").alias("dv"), (-F.col("_c")).alias("dc")),
    )).alias("_d")).select(*group_cols, "_d.*").filter(F.col("slot") <= F.lit(last_slot))
    return ev.groupBy(*group_cols, "slot").agg(F.sum("dv").alias("dv"), F.sum("dc").alias("dc"))


def vm_concurrency_timeline(vms: DataFrame, last_slot: int = LAST_SLOT) -> DataFrame:
    """Running VMs and cores at every 5-minute slot of the trace."""
    spark = vms.sparkSession
    grid = spark.range(0, last_slot + 1, SLOT).select(F.col("id").alias("slot"))
    d = grid.join(_deltas(vms, [], last_slot), on="slot", how="left")
    w = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select("slot",
                    F.sum(F.coalesce("dv", F.lit(0))).over(w).cast("bigint").alias("running_vms"),
                    F.sum(F.coalesce("dc", F.lit(0))).over(w).cast("bigint").alias("running_cores"))


# CPU percents are carried as exact decimals (to a millionth of a percent), so
# the running sums of used cores do not depend on the order deltas are added in.
CPU_DECIMAL = "decimal(20,6)"


def vm_cpu_demand_timeline(vms: DataFrame) -> DataFrame:
    """For every 5-minute slot until the last VM ends: running VMs and allocated cores, and the cores
    they actually used by their average CPU (``sum(cores * avgcpu / 100)``) and
    by their P95 max CPU, the headroom a placement policy could oversubscribe.
    A VM with a missing CPU value holds its cores but adds no use. The same
    sweep as the concurrency timeline: deltas are summed per slot before one
    running sum over the slots, so the work per VM is two rows."""
    start = F.greatest(_ceil_slot(F.col("vmcreated")), F.lit(0).cast("bigint"))
    end = _ceil_slot(F.col("vmdeleted"))
    cores = F.coalesce(decode_cores().cast("bigint"), F.lit(0).cast("bigint"))

    def used(c: str) -> Column:
        return F.coalesce(nan_to_null(c).cast(CPU_DECIMAL) * cores, F.lit(0).cast(CPU_DECIMAL))
    runs = (vms.select(start.alias("_s"), end.alias("_e"), cores.alias("_c"),
                       used("avgcpu").alias("_ua"), used("p95maxcpu").alias("_up"))
            .filter(F.col("vmcreated").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") < F.col("_e"))))
    ev = runs.select(F.explode(F.array(
        F.struct(F.col("_s").alias("slot"), F.lit(1).cast("bigint").alias("dv"),
                 F.col("_c").alias("dc"), F.col("_ua").alias("dua"), F.col("_up").alias("dup")),
        F.struct(F.col("_e").alias("slot"), F.lit(-1).cast("bigint").alias("dv"),
                 (-F.col("_c")).alias("dc"), (-F.col("_ua")).alias("dua"),
                 (-F.col("_up")).alias("dup")),
    )).alias("_d")).select("_d.*")
    deltas = cut_lineage(ev.groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["dv", "dc", "dua", "dup"]]))
    grid = deltas.agg((F.max("slot") - SLOT).alias("_last")).select(F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("_last"), F.lit(SLOT).cast("bigint"))).alias("slot"))
    d = grid.join(deltas, on="slot", how="left")
    w = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def run(c: str) -> Column:
        return F.sum(F.coalesce(c, F.lit(0))).over(w)
    return d.select(
        "slot", run("dv").cast("bigint").alias("running_vms"),
        run("dc").cast("bigint").alias("running_cores"),
        (run("dua").cast("double") / F.lit(100.0)).alias("used_cores_avg"),
        (run("dup").cast("double") / F.lit(100.0)).alias("used_cores_p95"))


def _timeline_sql(group: str) -> str:
    g = f"{group}, " if group else ""
    return f"""
WITH r AS (SELECT {g}greatest(vmcreated + ((-vmcreated) % 300 + 300) % 300, 0) AS s,
                  vmdeleted + ((-vmdeleted) % 300 + 300) % 300 AS e,
                  coalesce({_CORES_SQL}, 0) AS c FROM vmtable
           WHERE vmcreated IS NOT NULL AND vmdeleted IS NOT NULL)
"""


VM_CPU_DEMAND_TIMELINE_SQL = f"""
WITH r AS (SELECT greatest(vmcreated + ((-vmcreated) % 300 + 300) % 300, 0) AS s,
                  vmdeleted + ((-vmdeleted) % 300 + 300) % 300 AS e,
                  coalesce({_CORES_SQL}, 0) AS c,
                  CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS a,
                  CASE WHEN isnan(p95maxcpu) THEN NULL ELSE p95maxcpu END AS p
           FROM vmtable WHERE vmcreated IS NOT NULL AND vmdeleted IS NOT NULL),
g AS (SELECT unnest(range(0, (SELECT max(e) FROM r WHERE s < e), {SLOT})) AS slot)
SELECT g.slot, CAST(count(r.s) AS BIGINT) AS running_vms,
       CAST(coalesce(sum(r.c), 0) AS BIGINT) AS running_cores,
       CAST(coalesce(sum(CAST(r.a AS DECIMAL(20,6)) * r.c), 0) AS DOUBLE) / 100.0 AS used_cores_avg,
       CAST(coalesce(sum(CAST(r.p AS DECIMAL(20,6)) * r.c), 0) AS DOUBLE) / 100.0 AS used_cores_p95
FROM g LEFT JOIN r ON r.s <= g.slot AND g.slot < r.e GROUP BY g.slot
"""


VM_CONCURRENCY_TIMELINE_SQL = f"""
{_timeline_sql('')},
g AS (SELECT range AS slot FROM range(0, {LAST_SLOT + 1}, {SLOT}))
SELECT g.slot, CAST(count(r.s) AS BIGINT) AS running_vms,
       CAST(coalesce(sum(r.c), 0) AS BIGINT) AS running_cores
FROM g LEFT JOIN r ON r.s <= g.slot AND g.slot < r.e GROUP BY g.slot
"""


def peak_core_demand_by_category(vms: DataFrame, last_slot: int = LAST_SLOT) -> DataFrame:
    """Per category: peak running cores, the first slot reaching it, and the
    VMs running then. Running totals change only at delta slots, so the window
    runs over those (at most the slot grid per category) plus slot 0."""
    cats = vms.filter(F.col("vmcategory").isNotNull())
    zero = cats.select("vmcategory").distinct().select(
        "vmcategory", F.lit(0).cast("bigint").alias("slot"),
        F.lit(0).cast("bigint").alias("dv"), F.lit(0).cast("bigint").alias("dc"))
    d = (_deltas(cats, ["vmcategory"], last_slot).unionByName(zero)
         .groupBy("vmcategory", "slot").agg(F.sum("dv").alias("dv"), F.sum("dc").alias("dc")))
    w = (Window.partitionBy("vmcategory").orderBy("slot")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = d.select("vmcategory", "slot", F.sum("dv").over(w).alias("vms_now"),
                   F.sum("dc").over(w).alias("cores_now"))
    best = F.max(F.struct(F.col("cores_now"), (-F.col("slot")).alias("_neg"), F.col("vms_now")))
    return run.groupBy("vmcategory").agg(best.alias("_b")).select(
        "vmcategory", F.col("_b.cores_now").cast("bigint").alias("peak_cores"),
        (-F.col("_b._neg")).cast("bigint").alias("peak_slot"),
        F.col("_b.vms_now").cast("bigint").alias("peak_vms"))


PEAK_CORE_DEMAND_BY_CATEGORY_SQL = f"""
{_timeline_sql('vmcategory')},
g AS (SELECT range AS slot FROM range(0, {LAST_SLOT + 1}, {SLOT})),
c AS (SELECT DISTINCT vmcategory FROM vmtable WHERE vmcategory IS NOT NULL),
t AS (SELECT c.vmcategory, g.slot, count(r.s) AS vms_now, coalesce(sum(r.c), 0) AS cores_now
      FROM c CROSS JOIN g LEFT JOIN r ON r.vmcategory = c.vmcategory AND r.s <= g.slot AND g.slot < r.e
      GROUP BY c.vmcategory, g.slot)
SELECT vmcategory, CAST(cores_now AS BIGINT) AS peak_cores, CAST(slot AS BIGINT) AS peak_slot,
       CAST(vms_now AS BIGINT) AS peak_vms FROM (
  SELECT *, row_number() OVER (PARTITION BY vmcategory ORDER BY cores_now DESC, slot) AS rn FROM t)
WHERE rn = 1
"""


def vm_arrivals_hourly(vms: DataFrame) -> DataFrame:
    """VM creations and cores requested per hour, leaving out VMs already
    running at the start of the trace."""
    return (vms.filter(F.col("vmcreated") != 0)
            .groupBy(F.floor(F.col("vmcreated") / F.lit(3600)).cast("bigint").alias("hour"))
            .agg(F.count(F.lit(1)).alias("created_vms"),
                 F.coalesce(F.sum(decode_cores().cast("bigint")), F.lit(0)).cast("bigint")
                 .alias("created_cores")))


VM_ARRIVALS_HOURLY_SQL = f"""
SELECT CAST(floor(vmcreated / 3600) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS created_vms,
       CAST(coalesce(sum({_CORES_SQL}), 0) AS BIGINT) AS created_cores
FROM vmtable WHERE vmcreated <> 0 GROUP BY ALL
"""


# Lifetime classes in hours: under one hour, one hour to a day, a day or more.
LIFETIME_CLASS_EDGES = (1, 24)


def lifetime_class(edges: tuple[int, int] = LIFETIME_CLASS_EDGES) -> Column:
    """``<1h``, ``1-24h`` or ``>=24h`` from the floored lifetime; null when
    the lifetime is unknown."""
    life = lifetime_seconds()
    short, long_ = edges
    return (F.when(life.isNull(), F.lit(None).cast("string"))
            .when(life < F.lit(short * 3600), F.lit(f"<{short}h"))
            .when(life < F.lit(long_ * 3600), F.lit(f"{short}-{long_}h"))
            .otherwise(F.lit(f">={long_}h")))


def utilisation_by_lifetime_class(vms: DataFrame) -> DataFrame:
    """Per VM category and lifetime class: VM rows, mean average CPU, mean
    P95 max CPU and core-hours, to see whether short-lived VMs load their cores
    differently from long-lived ones. Rows with a missing category or lifetime
    are left out; NaN CPU values count as missing. One partially aggregated
    ``groupBy`` over at most nine keys."""
    return (vms.select("vmcategory", lifetime_class().alias("lifetime_class"),
                       nan_to_null("avgcpu").alias("_a"), nan_to_null("p95maxcpu").alias("_p"),
                       core_seconds().alias("_cs"))
            .filter(F.col("vmcategory").isNotNull() & F.col("lifetime_class").isNotNull())
            .groupBy("vmcategory", "lifetime_class")
            .agg(F.count(F.lit(1)).alias("vm_rows"), F.avg("_a").alias("mean_avgcpu"),
                 F.avg("_p").alias("mean_p95maxcpu"),
                 seconds_to_hours(F.sum("_cs")).alias("core_hours")))


UTILISATION_BY_LIFETIME_CLASS_SQL = f"""
WITH b AS (SELECT vmcategory, {_LIFE_SQL} AS s, {_CORES_SQL} AS c,
                  CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS a,
                  CASE WHEN isnan(p95maxcpu) THEN NULL ELSE p95maxcpu END AS p
           FROM vmtable WHERE vmcategory IS NOT NULL AND vmcreated IS NOT NULL
             AND vmdeleted IS NOT NULL)
SELECT vmcategory, CASE WHEN s < 3600 THEN '<1h' WHEN s < 86400 THEN '1-24h' ELSE '>=24h' END
         AS lifetime_class,
       CAST(count(*) AS BIGINT) AS vm_rows, avg(a) AS mean_avgcpu, avg(p) AS mean_p95maxcpu,
       CAST(coalesce(sum(s * c), 0) AS DOUBLE) / 3600 AS core_hours
FROM b GROUP BY ALL
"""


def deployment_lifetime_spread(vms: DataFrame) -> DataFrame:
    """Per deployment: VM rows, first creation, last deletion, and the
    shortest, longest and mean floored VM lifetime in hours (over the rows with
    a known lifetime). A narrow spread means the deployment's VMs come and go
    together, which is what makes a new VM's lifetime predictable from its
    deployment. Lifetimes are summed as integer seconds and divided once; one
    partially aggregated ``groupBy``, so a very large deployment is combined
    map-side."""
    life = lifetime_seconds()
    return (vms.filter(F.col("deploymentid").isNotNull())
            .groupBy("deploymentid")
            .agg(F.count(F.lit(1)).alias("vm_rows"),
                 F.min("vmcreated").alias("first_created"),
                 F.max("vmdeleted").alias("last_deleted"),
                 (F.min(life) / F.lit(3600)).alias("min_lifetime_hours"),
                 (F.max(life) / F.lit(3600)).alias("max_lifetime_hours"),
                 F.try_divide(F.sum(life).cast("double"), F.count(life).cast("double")
                              * F.lit(3600.0)).alias("mean_lifetime_hours")))


DEPLOYMENT_LIFETIME_SPREAD_SQL = f"""
SELECT deploymentid, CAST(count(*) AS BIGINT) AS vm_rows, min(vmcreated) AS first_created,
       max(vmdeleted) AS last_deleted, min({_LIFE_SQL}) / 3600 AS min_lifetime_hours,
       max({_LIFE_SQL}) / 3600 AS max_lifetime_hours,
       CAST(sum({_LIFE_SQL}) AS DOUBLE) / (CAST(count({_LIFE_SQL}) AS DOUBLE) * 3600.0)
         AS mean_lifetime_hours
FROM vmtable WHERE deploymentid IS NOT NULL GROUP BY deploymentid
"""


def subscription_cpu_consistency(vms: DataFrame) -> DataFrame:
    """Per subscription: VM rows, rows with an average CPU, their mean and
    sample standard deviation, and the percent of them in each average-CPU
    class (below 25%, 25-50%, 50-75%, 75% and above), to judge how far a
    subscription's earlier VMs predict a new VM's load. NaN counts as missing.
    One partially aggregated ``groupBy``, so the heaviest subscription is
    combined map-side."""
    a = nan_to_null("avgcpu")
    base = vms.filter(F.col("subscriptionid").isNotNull()).select(
        "subscriptionid", a.alias("_a"), F.when(a.isNotNull(), cpu_class(a)).alias("_k"))
    n = F.count("_a")
    shares = [percent_of(F.count(F.when(F.col("_k") == k, F.lit(1))), n).alias(name)
              for k, name in enumerate(["pct_below_25", "pct_25_50", "pct_50_75", "pct_75_up"])]
    return base.groupBy("subscriptionid").agg(
        F.count(F.lit(1)).alias("vm_rows"), n.alias("vms_with_cpu"),
        F.avg("_a").alias("mean_avgcpu"), F.stddev_samp("_a").alias("stddev_avgcpu"), *shares)


SUBSCRIPTION_CPU_CONSISTENCY_SQL = """
WITH c AS (SELECT subscriptionid, CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS a
           FROM vmtable WHERE subscriptionid IS NOT NULL)
SELECT subscriptionid, CAST(count(*) AS BIGINT) AS vm_rows, CAST(count(a) AS BIGINT) AS vms_with_cpu,
       avg(a) AS mean_avgcpu, stddev_samp(a) AS stddev_avgcpu,
       CASE WHEN count(a) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE a < 25) AS DOUBLE) / count(a) * 100.0 END AS pct_below_25,
       CASE WHEN count(a) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE a >= 25 AND a < 50) AS DOUBLE) / count(a) * 100.0 END
         AS pct_25_50,
       CASE WHEN count(a) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE a >= 50 AND a < 75) AS DOUBLE) / count(a) * 100.0 END
         AS pct_50_75,
       CASE WHEN count(a) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE a >= 75) AS DOUBLE) / count(a) * 100.0 END AS pct_75_up
FROM c GROUP BY subscriptionid
"""


def subscription_concentration(vms: DataFrame) -> DataFrame:
    """How concentrated core-hours are among subscriptions: one point per
    distinct per-subscription core-hours total, from the largest down, with
    the subscriptions holding that total, the percent of all subscriptions at
    or above it and the percent of all core-hours they hold (a Lorenz curve
    read from the top). Subscriptions with a missing id are left out.

    Totals are exact integer core-seconds, so equal totals are one point.
    """
    per_sub = (vms.filter(F.col("subscriptionid").isNotNull()).groupBy("subscriptionid")
               .agg(F.coalesce(F.sum(core_seconds()), F.lit(0)).alias("_cs")))
    curve = concentration_curve(per_sub, "_cs", "subscriptions")
    return curve.select(seconds_to_hours("_cs").alias("core_hours"), "subscriptions",
                        F.col("cum_keys_pct").alias("cum_subscriptions_pct"),
                        F.col("cum_value_pct").alias("cum_core_hours_pct"))


SUBSCRIPTION_CONCENTRATION_SQL = f"""
WITH s AS (SELECT subscriptionid, coalesce(sum({_LIFE_SQL} * {_CORES_SQL}), 0) AS cs
           FROM vmtable WHERE subscriptionid IS NOT NULL GROUP BY subscriptionid),
f AS (SELECT cs, count(*) AS subscriptions, sum(cs) AS held FROM s GROUP BY cs)
SELECT CAST(cs AS DOUBLE) / 3600 AS core_hours, CAST(subscriptions AS BIGINT) AS subscriptions,
       CAST(sum(subscriptions) OVER (ORDER BY cs DESC) AS DOUBLE)
         / CAST(sum(subscriptions) OVER () AS DOUBLE) * 100.0 AS cum_subscriptions_pct,
       CASE WHEN sum(held) OVER () = 0 THEN NULL
            ELSE CAST(sum(held) OVER (ORDER BY cs DESC) AS DOUBLE)
                 / CAST(sum(held) OVER () AS DOUBLE) * 100.0 END AS cum_core_hours_pct
FROM f
"""


DAY = 86_400


def subscription_growth_daily(vms: DataFrame) -> DataFrame:
    """Per subscription and trace day: VMs created, cores requested and the
    core-hours of the VMs created that day, with running totals over the
    subscription's days. VMs already running at the start of the trace are left
    out. Rows are summed per (subscription, day) before the window, so even the
    heaviest subscription brings at most one row per day to it.
    """
    created = vms.filter(F.col("vmcreated").isNotNull() & (F.col("vmcreated") != 0))
    daily = (created.groupBy("subscriptionid",
                             F.floor(F.col("vmcreated") / F.lit(DAY)).cast("bigint").alias("day"))
             .agg(F.count(F.lit(1)).alias("created_vms"),
                  F.coalesce(F.sum(decode_cores().cast("bigint")), F.lit(0)).cast("bigint")
                  .alias("created_cores"),
                  F.sum(core_seconds()).alias("_cs")))
    w = (Window.partitionBy("subscriptionid").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "subscriptionid", "day", "created_vms", "created_cores",
        seconds_to_hours("_cs").alias("core_hours_started"),
        F.sum("created_vms").over(w).cast("bigint").alias("cum_vms"),
        seconds_to_hours(F.sum(F.coalesce("_cs", F.lit(0))).over(w)).alias("cum_core_hours"))


SUBSCRIPTION_GROWTH_DAILY_SQL = f"""
WITH d AS (
  SELECT subscriptionid, CAST(floor(vmcreated / {DAY}) AS BIGINT) AS day,
         CAST(count(*) AS BIGINT) AS created_vms,
         CAST(coalesce(sum({_CORES_SQL}), 0) AS BIGINT) AS created_cores,
         coalesce(sum({_LIFE_SQL} * {_CORES_SQL}), 0) AS cs
  FROM vmtable WHERE vmcreated IS NOT NULL AND vmcreated <> 0 GROUP BY ALL)
SELECT subscriptionid, day, created_vms, created_cores, CAST(cs AS DOUBLE) / 3600 AS core_hours_started,
       CAST(sum(created_vms) OVER (PARTITION BY subscriptionid ORDER BY day) AS BIGINT) AS cum_vms,
       CAST(sum(cs) OVER (PARTITION BY subscriptionid ORDER BY day) AS DOUBLE) / 3600 AS cum_core_hours
FROM d
"""


def _vms(spark, base_dir):
    return read_table(spark, base_dir, "vmtable")


def run_utilisation_by_lifetime_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return utilisation_by_lifetime_class(_vms(spark, base_dir))


def run_deployment_lifetime_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return deployment_lifetime_spread(_vms(spark, base_dir))


def run_subscription_cpu_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_cpu_consistency(_vms(spark, base_dir))


def run_subscription_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_concentration(_vms(spark, base_dir))


def run_subscription_growth_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_growth_daily(_vms(spark, base_dir))


def run_core_hours_by_subscription(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_hours_by_subscription(_vms(spark, base_dir))


def run_top_subscriptions_by_core_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_subscriptions_by_core_hours(_vms(spark, base_dir))


def run_core_hours_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_hours_rollup(_vms(spark, base_dir))


def run_vm_cpu_demand_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_cpu_demand_timeline(_vms(spark, base_dir))


def run_vm_concurrency_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_concurrency_timeline(_vms(spark, base_dir))


def run_peak_core_demand_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_core_demand_by_category(_vms(spark, base_dir))


def run_vm_arrivals_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_arrivals_hourly(_vms(spark, base_dir))
