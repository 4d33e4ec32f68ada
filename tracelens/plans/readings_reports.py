"""Reports over the 5-minute VM CPU readings.

Readings are by far the largest VM-trace table, so every report aggregates
readings to one row per VM (or per VM and slot) before it joins with the VM
table, and per-VM statistics that need an order (exact percentiles, trailing
windows, smoothing) are computed in bands or time chunks rather than one task
per VM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import is_value, nan_to_null
from tracelens.operators.distribution import (
    band_splits, banded_running_sum, cumulative_percent, empirical_cdf, frequency_table,
)
from tracelens.operators.windows import exponential_smoothing, trailing_window
from tracelens.session import cut_lineage, new_work_dir
from tracelens.tables import read_table

SLOT = 300
CPU = ["mincpu", "maxcpu", "avgcpu"]


def _value_key(c: str):
    """A comparison key where null equals null and NaN equals NaN, but NaN
    differs from null."""
    return F.struct(F.isnan(F.col(c)).alias("nan"), nan_to_null(c).alias("v"))


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One row per (vmid, timestamp): copies, whether the copies disagree,
    and the common values when they agree."""
    key = F.struct(*[_value_key(c).alias(c) for c in CPU])
    agg = readings.groupBy("vmid", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return agg.select(
        "vmid", "timestamp", "copies", conflict.alias("conflict"),
        *[F.when(~conflict, F.col(f"_lo.{c}.v")).alias(c) for c in CPU])


def _enc_sql(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END, 'null')"


def _clean_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


READINGS_DEDUP_SQL = f"""
WITH k AS (SELECT *, {_enc_sql('mincpu')} || '|' || {_enc_sql('maxcpu')} || '|' || {_enc_sql('avgcpu')}
                     AS _key FROM vm_cpu_readings)
SELECT vmid, timestamp, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT _key) > 1 AS conflict,
       CASE WHEN count(DISTINCT _key) = 1 THEN max({_clean_sql('mincpu')}) END AS mincpu,
       CASE WHEN count(DISTINCT _key) = 1 THEN max({_clean_sql('maxcpu')}) END AS maxcpu,
       CASE WHEN count(DISTINCT _key) = 1 THEN max({_clean_sql('avgcpu')}) END AS avgcpu
FROM k GROUP BY vmid, timestamp
"""


def readings_orphans(readings: DataFrame, vms: DataFrame) -> DataFrame:
    """Readings of ids the VM table does not know, summarised per id. The
    readings are aggregated per id before the anti-join."""
    per_id = readings.groupBy("vmid").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    known = vms.select("vmid").distinct()
    return per_id.join(known, on="vmid", how="left_anti")


READINGS_ORPHANS_SQL = """
SELECT vmid, CAST(count(*) AS BIGINT) AS readings, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM vm_cpu_readings WHERE vmid NOT IN (SELECT vmid FROM vmtable WHERE vmid IS NOT NULL)
GROUP BY vmid
"""


def vm_bounds(vms: DataFrame) -> DataFrame:
    """Per VM id: earliest creation and latest non-null deletion."""
    return vms.groupBy("vmid").agg(F.min("vmcreated").alias("created"),
                                   F.max("vmdeleted").alias("deleted"))


def readings_outside_lifetime(readings: DataFrame, vms: DataFrame) -> DataFrame:
    """Readings taken before the VM was created or after it was deleted."""
    r = readings.select("vmid", "timestamp")
    j = r.join(vm_bounds(vms), on="vmid", how="inner")
    outside = (F.col("timestamp") < F.col("created")) | (
        F.col("deleted").isNotNull() & (F.col("timestamp") > F.col("deleted")))
    return j.filter(outside).select("vmid", "timestamp", "created", "deleted")


READINGS_OUTSIDE_LIFETIME_SQL = """
SELECT r.vmid, r.timestamp, b.created, b.deleted
FROM vm_cpu_readings r JOIN (SELECT vmid, min(vmcreated) AS created, max(vmdeleted) AS deleted
                             FROM vmtable GROUP BY vmid) b ON r.vmid = b.vmid
WHERE r.timestamp < b.created OR (b.deleted IS NOT NULL AND r.timestamp > b.deleted)
"""


def readings_gap_report(readings: DataFrame, slot: int = SLOT) -> DataFrame:
    """Missing 5-minute slots between each VM's first and last reading.

    Distinct timestamps are counted per residue class modulo the slot, so the
    count on the first reading's grid comes from two aggregations and no join.
    """
    ts = readings.select("vmid", "timestamp").distinct()
    by_class = ts.groupBy("vmid", F.pmod("timestamp", F.lit(slot)).alias("_r")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_lo"),
        F.max("timestamp").alias("_hi"))
    per_vm = by_class.groupBy("vmid").agg(
        F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"),
        F.min_by("_n", "_lo").alias("present"))
    expected = F.floor((F.col("last_ts") - F.col("first_ts")) / F.lit(slot)).cast("bigint") + 1
    return per_vm.select("vmid", "first_ts", "last_ts", expected.alias("expected"),
                         F.col("present").cast("bigint").alias("present"),
                         (expected - F.col("present")).alias("missing"))


READINGS_GAP_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT vmid, timestamp FROM vm_cpu_readings),
b AS (SELECT vmid, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM t GROUP BY vmid)
SELECT b.vmid, first_ts, last_ts, CAST((last_ts - first_ts) // {SLOT} + 1 AS BIGINT) AS expected,
       CAST(count(*) AS BIGINT) AS present,
       CAST((last_ts - first_ts) // {SLOT} + 1 - count(*) AS BIGINT) AS missing
FROM b JOIN t ON t.vmid = b.vmid AND (t.timestamp - b.first_ts) % {SLOT} = 0
GROUP BY b.vmid, first_ts, last_ts
"""


def exact_percentile(df: DataFrame, key: str, value: str, p_percent: int,
                     out: str) -> DataFrame:
    """Per key, the smallest value v with at least ``p_percent`` percent of
    the key's non-null values at or below v (a discrete percentile).

    Values are counted per (key, value), and the running count per key comes
    from the banded running sum, so one key's values spread over many tasks.
    The band splits come from the raw values, so the count per (key, value)
    is shuffled once, not once more to find the splits.
    The comparison ``100 * running >= p * total`` is exact integer arithmetic.
    """
    values = df.filter(is_value(F.col(value)))
    freq = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    run = banded_running_sum(freq, value, ["_n"], [key], splits=band_splits(values, value))
    hit = F.col("running__n") * F.lit(100) >= F.col("total__n") * F.lit(p_percent)
    return run.filter(hit).groupBy(key).agg(F.min(value).alias(out))


def readings_vm_stats(readings: DataFrame) -> DataFrame:
    """Per VM: readings, lowest minimum, highest maximum, mean average and
    exact 95th percentile of maxima (NaN counts as null)."""
    clean = readings.select("vmid", *[nan_to_null(c).alias(c) for c in CPU])
    stats = clean.groupBy("vmid").agg(
        F.count(F.lit(1)).alias("readings"), F.min("mincpu").alias("min_cpu"),
        F.max("maxcpu").alias("max_cpu"), F.avg("avgcpu").alias("mean_avg"))
    p95 = exact_percentile(clean, "vmid", "maxcpu", 95, "p95_max")
    return stats.join(p95, on="vmid", how="left")


READINGS_VM_STATS_SQL = """
WITH c AS (SELECT vmid, CASE WHEN isnan(mincpu) THEN NULL ELSE mincpu END AS mincpu,
                  CASE WHEN isnan(maxcpu) THEN NULL ELSE maxcpu END AS maxcpu,
                  CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS avgcpu
           FROM vm_cpu_readings),
f AS (SELECT vmid, maxcpu, count(*) AS n FROM c WHERE maxcpu IS NOT NULL GROUP BY vmid, maxcpu),
r AS (SELECT vmid, maxcpu, sum(n) OVER (PARTITION BY vmid ORDER BY maxcpu) AS run,
             sum(n) OVER (PARTITION BY vmid) AS tot FROM f),
p AS (SELECT vmid, min(maxcpu) AS p95_max FROM r WHERE run * 100 >= tot * 95 GROUP BY vmid)
SELECT s.vmid, s.readings, s.min_cpu, s.max_cpu, s.mean_avg, p.p95_max FROM (
  SELECT vmid, CAST(count(*) AS BIGINT) AS readings, min(mincpu) AS min_cpu,
         max(maxcpu) AS max_cpu, avg(avgcpu) AS mean_avg FROM c GROUP BY vmid) s
LEFT JOIN p USING (vmid)
"""


def vm_summary_consistency(vms: DataFrame, readings: DataFrame) -> DataFrame:
    """Each VM row's summary CPU columns minus statistics of its readings."""
    stats = readings_vm_stats(readings).select("vmid", "max_cpu", "mean_avg", "p95_max")
    v = vms.select("vmid", *[nan_to_null(c).alias(c) for c in ["maxcpu", "avgcpu", "p95maxcpu"]])
    return v.join(stats, on="vmid", how="inner").select(
        "vmid", (F.col("maxcpu") - F.col("max_cpu")).alias("max_diff"),
        (F.col("avgcpu") - F.col("mean_avg")).alias("avg_diff"),
        (F.col("p95maxcpu") - F.col("p95_max")).alias("p95_diff"))


VM_SUMMARY_CONSISTENCY_SQL = f"""
WITH s AS ({READINGS_VM_STATS_SQL})
SELECT v.vmid, CASE WHEN isnan(v.maxcpu) THEN NULL ELSE v.maxcpu END - s.max_cpu AS max_diff,
       CASE WHEN isnan(v.avgcpu) THEN NULL ELSE v.avgcpu END - s.mean_avg AS avg_diff,
       CASE WHEN isnan(v.p95maxcpu) THEN NULL ELSE v.p95maxcpu END - s.p95_max AS p95_diff
FROM vmtable v JOIN s ON s.vmid = v.vmid
"""


def readings_hourly_profile(readings: DataFrame, vms: DataFrame) -> DataFrame:
    """Mean average CPU by hour of day for each VM category. Readings are
    reduced to one row per VM and hour of day before joining categories."""
    hod = F.pmod(F.floor(F.col("timestamp") / F.lit(3600)), F.lit(24)).cast("int")
    a = nan_to_null("avgcpu")
    per_vm = readings.groupBy("vmid", hod.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(a).alias("_s"), F.count(a).alias("_c"))
    cats = vms.filter(F.col("vmcategory").isNotNull()).select("vmid", "vmcategory").distinct()
    j = per_vm.join(cats, on="vmid", how="inner")
    return j.groupBy("vmcategory", "hour_of_day").agg(
        F.sum("_n").cast("bigint").alias("readings"),
        F.try_divide(F.sum("_s"), F.sum("_c")).alias("mean_avgcpu"))


READINGS_HOURLY_PROFILE_SQL = """
SELECT c.vmcategory, CAST(floor(r.timestamp / 3600) % 24 AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN isnan(r.avgcpu) THEN NULL ELSE r.avgcpu END) AS mean_avgcpu
FROM vm_cpu_readings r
JOIN (SELECT DISTINCT vmid, vmcategory FROM vmtable WHERE vmcategory IS NOT NULL) c
  ON c.vmid = r.vmid
GROUP BY ALL
"""


def vm_rolling_peak(readings: DataFrame, lookback: int = 3300) -> DataFrame:
    """Per distinct (vmid, timestamp): highest max CPU and number of readings
    over the hour ending then (the current and 11 previous slots)."""
    per_ts = readings.groupBy("vmid", "timestamp").agg(
        F.max(nan_to_null("maxcpu")).alias("_peak"), F.count(F.lit(1)).alias("_n"))
    out = trailing_window(per_ts, "vmid", "timestamp", lookback,
                          {"peak_1h": ("max", "_peak"), "readings_1h": ("sum", "_n")})
    return out.select("vmid", "timestamp", "peak_1h",
                      F.col("readings_1h").cast("bigint").alias("readings_1h"))


VM_ROLLING_PEAK_SQL = """
WITH t AS (SELECT vmid, timestamp, max(CASE WHEN isnan(maxcpu) THEN NULL ELSE maxcpu END) AS pk,
                  count(*) AS n FROM vm_cpu_readings GROUP BY vmid, timestamp)
SELECT vmid, timestamp,
       max(pk) OVER (PARTITION BY vmid ORDER BY timestamp RANGE BETWEEN 3300 PRECEDING AND CURRENT ROW)
         AS peak_1h,
       CAST(sum(n) OVER (PARTITION BY vmid ORDER BY timestamp
                         RANGE BETWEEN 3300 PRECEDING AND CURRENT ROW) AS BIGINT) AS readings_1h
FROM t
"""


def vm_cpu_ewma(readings: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Exponentially smoothed average CPU per VM along its readings; repeated
    timestamps are first collapsed to the mean of their values."""
    pts = (readings.groupBy("vmid", "timestamp")
           .agg(F.avg(nan_to_null("avgcpu")).alias("avgcpu"))
           .filter(F.col("avgcpu").isNotNull()))
    return exponential_smoothing(pts, "vmid", "timestamp", "avgcpu", alpha)


def readings_vs_table_avgcpu_cdf(vms: DataFrame, readings: DataFrame) -> DataFrame:
    """Exact CDF of each VM's average CPU recomputed from its readings
    (``source`` = ``readings``) beside the CDF of the VM table's ``avgcpu``
    (``source`` = ``table``), both over the VMs present in both tables.

    A reading counts once per distinct (vmid, timestamp, avgcpu); NaN counts as
    missing. Readings are summed as decimals to a millionth of a percent, so a
    VM's mean does not depend on the order its readings are added in. Readings
    are reduced to one row per VM before the VM table is joined; the two value
    sets share one banded running sum.
    """
    a = nan_to_null("avgcpu")
    r = (readings.select("vmid", "timestamp", a.alias("a")).filter(F.col("a").isNotNull())
         .dropDuplicates(["vmid", "timestamp", "a"]))
    per_vm = r.groupBy("vmid").agg(
        (F.sum(F.col("a").cast(MEAN_DECIMAL)).cast("double")
         / F.count(F.lit(1)).cast("double")).alias("value"))
    # Written once: it is read by both sides, by the band splits and by the
    # curve, and the readings behind it are the largest table of the trace.
    per_vm = cut_lineage(per_vm)
    recomputed = (per_vm.join(vms.select("vmid"), on="vmid", how="left_semi")
                  .select(F.lit("readings").alias("source"), "value"))
    summary = (vms.join(per_vm.select("vmid"), on="vmid", how="left_semi")
               .select(F.lit("table").alias("source"), nan_to_null("avgcpu").alias("value")))
    return empirical_cdf(recomputed.unionByName(summary), "value", ["source"])


MEAN_DECIMAL = "decimal(38,6)"

READINGS_VS_TABLE_AVGCPU_CDF_SQL = f"""
WITH r AS (SELECT DISTINCT vmid, timestamp, CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS a
           FROM vm_cpu_readings),
p AS (SELECT vmid, CAST(sum(CAST(a AS {MEAN_DECIMAL.upper()})) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS v
      FROM r WHERE a IS NOT NULL GROUP BY vmid),
vals AS (SELECT 'readings' AS source, v FROM p WHERE vmid IN (SELECT vmid FROM vmtable)
         UNION ALL
         SELECT 'table' AS source, CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS v
         FROM vmtable WHERE vmid IN (SELECT vmid FROM p)),
f AS (SELECT source, v AS bucket, count(*) AS freq FROM vals WHERE v IS NOT NULL GROUP BY ALL)
SELECT source, bucket,
       CAST(sum(freq) OVER (PARTITION BY source ORDER BY bucket) AS DOUBLE)
         / CAST(sum(freq) OVER (PARTITION BY source) AS DOUBLE) * 100.0 AS cum_pct
FROM f
"""


IDLE_MAX_CPU = 5.0


def vm_idle_share_cdf(readings: DataFrame, idle_below: float = IDLE_MAX_CPU) -> DataFrame:
    """Exact CDF over VMs of the percent of their 5-minute slots that were
    idle: the slot's highest max CPU (over repeated readings) stayed below
    ``idle_below`` percent. Slots with no max CPU are left out (NaN counts as
    missing). Mostly idle VMs are where cores can be reclaimed. Readings are
    reduced to one row per (VM, slot) and then per VM, and the per-VM table is
    written once before its curve."""
    slots = (readings.groupBy("vmid", "timestamp")
             .agg(F.max(nan_to_null("maxcpu")).alias("_peak"))
             .filter(F.col("_peak").isNotNull()))
    per_vm = slots.groupBy("vmid").agg(
        F.count(F.lit(1)).alias("_slots"),
        F.count(F.when(F.col("_peak") < F.lit(idle_below), F.lit(1))).alias("_idle"))
    share = cut_lineage(per_vm.select(
        (F.col("_idle").cast("double") / F.col("_slots").cast("double") * F.lit(100.0))
        .alias("idle_pct")))
    freq = frequency_table(share, "idle_pct", bucket="idle_pct", freq="vms")
    cdf = cumulative_percent(freq, bucket="idle_pct", freq="vms", keep_counts=True)
    return cdf.select("idle_pct", "vms", "cum_pct")


VM_IDLE_SHARE_CDF_SQL = f"""
WITH s AS (SELECT vmid, timestamp, max(CASE WHEN isnan(maxcpu) THEN NULL ELSE maxcpu END) AS pk
           FROM vm_cpu_readings GROUP BY vmid, timestamp),
v AS (SELECT vmid, CAST(count(*) FILTER (WHERE pk < {IDLE_MAX_CPU}) AS DOUBLE)
                   / CAST(count(*) AS DOUBLE) * 100.0 AS idle_pct
      FROM s WHERE pk IS NOT NULL GROUP BY vmid),
f AS (SELECT idle_pct, count(*) AS vms FROM v GROUP BY idle_pct)
SELECT idle_pct, CAST(vms AS BIGINT) AS vms,
       CAST(sum(vms) OVER (ORDER BY idle_pct) AS DOUBLE) / CAST(sum(vms) OVER () AS DOUBLE) * 100.0
         AS cum_pct
FROM f
"""


# --- runners over stored tables ---------------------------------------------

def _readings(spark, base_dir):
    return read_table(spark, base_dir, "vm_cpu_readings")


def _vms(spark, base_dir):
    return read_table(spark, base_dir, "vmtable")


def run_readings_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "readings_dedup") + "/readings"
    readings_dedup(_readings(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_readings_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_orphans(_readings(spark, base_dir), _vms(spark, base_dir))


def run_readings_outside_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_outside_lifetime(_readings(spark, base_dir), _vms(spark, base_dir))


def run_readings_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_gap_report(_readings(spark, base_dir))


def run_readings_vm_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_vm_stats(_readings(spark, base_dir))


def run_vm_summary_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_summary_consistency(_vms(spark, base_dir), _readings(spark, base_dir))


def run_readings_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_hourly_profile(_readings(spark, base_dir), _vms(spark, base_dir))


def run_vm_rolling_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_rolling_peak(_readings(spark, base_dir))


def run_readings_vs_table_avgcpu_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_vs_table_avgcpu_cdf(_vms(spark, base_dir), _readings(spark, base_dir))


def run_vm_idle_share_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_idle_share_cdf(_readings(spark, base_dir))


def run_vm_cpu_ewma(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_cpu_ewma(_readings(spark, base_dir))
