"""VM-trace characterisation: totals, distributions and shares.

Each report takes DataFrames and returns a lazy DataFrame. ``run_<report>``
reads the stored tables under a base folder and calls the report. Reference
SQL constants (``*_SQL``) state the same results over tables registered under
their stored names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import (
    core_seconds, decode_cores, decode_memory, is_value, lifetime_hours,
    lifetime_seconds, nan_to_null, percent_of, seconds_to_hours,
)
from tracelens.functions.labels import CATEGORIES, CORE_LABELS, MEMORY_LABELS, bucket_label
from tracelens.operators.compare import BASELINE, TRACE, align_shares, overlay, shares_wide
from tracelens.operators.distribution import (
    cumulative_percent, first_k, frequency_table, in_range, value_shares,
)
from tracelens.schemas import VMTABLE_COLUMNS
from tracelens.tables import read_table

CPU_COLUMNS = ["maxcpu", "avgcpu", "p95maxcpu"]
LIFETIME_POINTS = 2500
DEPLOYMENT_POINTS = 50


def clean_vms(vms: DataFrame) -> DataFrame:
    """The eleven VM columns with NaN CPU values turned into nulls."""
    return vms.select(*[nan_to_null(c).alias(c) if c in CPU_COLUMNS else F.col(c)
                        for c in VMTABLE_COLUMNS])


def enrich_vms(vms: DataFrame) -> DataFrame:
    """Add lifetime (hours, 300 s floor), decoded cores and memory, and
    core-hours to every row. Nothing is filtered or corrected."""
    base = clean_vms(vms)
    cores = decode_cores()
    return base.select(
        "*",
        lifetime_hours().alias("lifetime"),
        cores.alias("cores"),
        decode_memory().alias("memory_gb"),
        (lifetime_hours() * cores).alias("corehour"),
    )


# --- totals -----------------------------------------------------------------

def _distinct_with_null(c: str):
    """Distinct values counting a null as one more value."""
    return (F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))
            ).cast("bigint")


def trace_summary(vms: DataFrame) -> DataFrame:
    """Five trace totals in one pass: rows, distinct subscriptions and
    deployments, VM-hours and core-hours (sums of exact seconds, divided once)."""
    return vms.agg(
        F.count(F.lit(1)).alias("vm_count"),
        _distinct_with_null("subscriptionid").alias("subscription_count"),
        _distinct_with_null("deploymentid").alias("deployment_count"),
        seconds_to_hours(F.sum(lifetime_seconds())).alias("vm_hours"),
        seconds_to_hours(F.sum(core_seconds())).alias("core_hours"),
    )


TRACE_SUMMARY_SQL = """
WITH v AS (
  SELECT subscriptionid, deploymentid,
         CASE WHEN vmdeleted - vmcreated IS NULL THEN NULL
              WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END AS life_s,
         CASE WHEN vmcorecountbucket = '>24' THEN 30
              ELSE CAST(vmcorecountbucket AS INTEGER) END AS cores
  FROM vmtable)
SELECT CAST(count(*) AS BIGINT) AS vm_count,
       CAST(count(DISTINCT subscriptionid)
            + coalesce(max(CASE WHEN subscriptionid IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS subscription_count,
       CAST(count(DISTINCT deploymentid)
            + coalesce(max(CASE WHEN deploymentid IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS deployment_count,
       CAST(coalesce(sum(life_s), 0) AS DOUBLE) / 3600 AS vm_hours,
       CAST(coalesce(sum(life_s * cores), 0) AS DOUBLE) / 3600 AS core_hours
FROM v
"""


def core_hours_by_category(vms: DataFrame) -> DataFrame:
    """Rows and core-hours per non-null VM category."""
    return (vms.filter(F.col("vmcategory").isNotNull())
            .groupBy("vmcategory")
            .agg(F.count(F.lit(1)).alias("vms"),
                 seconds_to_hours(F.sum(core_seconds())).alias("core_hours")))


CORE_HOURS_BY_CATEGORY_SQL = """
SELECT vmcategory, CAST(count(*) AS BIGINT) AS vms,
       CAST(coalesce(sum(CASE WHEN vmdeleted - vmcreated < 300 THEN 300
                              ELSE vmdeleted - vmcreated END
                         * CASE WHEN vmcorecountbucket = '>24' THEN 30
                                ELSE CAST(vmcorecountbucket AS INTEGER) END), 0) AS DOUBLE)
         / 3600 AS core_hours
FROM vmtable WHERE vmcategory IS NOT NULL GROUP BY vmcategory
"""


# --- frequency tables and curves --------------------------------------------

def _lifetime_freq(vms: DataFrame) -> DataFrame:
    """Frequency of exact floored spans in seconds, bucketed as hours."""
    f = frequency_table(vms, lifetime_seconds(), (), "_life_s", "freq", drop_nan=False)
    return f.select((F.col("_life_s") / F.lit(3600)).alias("bucket"), "freq")


def value_frequency_table(vms: DataFrame, deployments: DataFrame) -> DataFrame:
    """Rows per exact distinct value of average CPU, P95 max CPU, lifetime
    and declared deployment size; nothing rounded, binned or cut."""
    avg = frequency_table(vms, "avgcpu").select(F.lit("avg").alias("metric"), "bucket", "freq")
    p95 = frequency_table(vms, "p95maxcpu").select(F.lit("p95").alias("metric"), "bucket", "freq")
    life = _lifetime_freq(vms).select(F.lit("lifetime").alias("metric"), "bucket", "freq")
    dep = (frequency_table(deployments, F.col("deploymentsize").cast("double"))
           .select(F.lit("deployment").alias("metric"), "bucket", "freq"))
    return avg.unionByName(p95).unionByName(life).unionByName(dep)


VALUE_FREQUENCY_TABLE_SQL = """
SELECT 'avg' AS metric, avgcpu AS bucket, CAST(count(*) AS BIGINT) AS freq FROM vmtable
  WHERE avgcpu IS NOT NULL AND NOT isnan(avgcpu) GROUP BY avgcpu
UNION ALL
SELECT 'p95', p95maxcpu, CAST(count(*) AS BIGINT) FROM vmtable
  WHERE p95maxcpu IS NOT NULL AND NOT isnan(p95maxcpu) GROUP BY p95maxcpu
UNION ALL
SELECT 'lifetime', s / 3600, CAST(count(*) AS BIGINT) FROM (
  SELECT CASE WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END AS s
  FROM vmtable WHERE vmdeleted IS NOT NULL AND vmcreated IS NOT NULL) GROUP BY s
UNION ALL
SELECT 'deployment', CAST(deploymentsize AS DOUBLE), CAST(count(*) AS BIGINT) FROM deployments
  WHERE deploymentsize IS NOT NULL GROUP BY deploymentsize
"""


def _cpu_trace_freq(vms: DataFrame) -> DataFrame:
    """Frequencies of average and P95 CPU, one metric column, in one scan."""
    long = vms.select(F.explode(F.array(
        F.struct(F.lit("avg").alias("metric"), F.col("avgcpu").alias("v")),
        F.struct(F.lit("p95").alias("metric"), F.col("p95maxcpu").alias("v")),
    )).alias("_m")).select("_m.metric", "_m.v")
    return frequency_table(long, "v", ["metric"])


def cpu_cdf_report(vms: DataFrame, curves: DataFrame) -> DataFrame:
    """Exact CDFs of average and P95 max CPU beside the published CPU curves."""
    trace = cumulative_percent(_cpu_trace_freq(vms), ["metric"], write_once=True)
    base = (curves.filter(F.col("curve").isin("cpu_avg", "cpu_p95"))
            .select(F.when(F.col("curve") == "cpu_avg", "avg").otherwise("p95").alias("metric"),
                    "bucket", F.col("value").alias("cum_pct")))
    return overlay(trace, base, ["metric", "bucket", "cum_pct"])


def _cdf_sql(value_sql: str, source_sql: str, group: str = "") -> str:
    """CDF over the non-null values of ``value_sql`` in ``source_sql``."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return f"""
SELECT {g}bucket, CAST(sum(freq) OVER ({part}ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING
       AND CURRENT ROW) AS DOUBLE) / CAST(sum(freq) OVER ({part.strip()}) AS DOUBLE) * 100.0 AS cum_pct
FROM (SELECT {g}{value_sql} AS bucket, count(*) AS freq FROM {source_sql} GROUP BY ALL)
"""


CPU_CDF_REPORT_SQL = f"""
WITH m AS (
  SELECT 'avg' AS metric, avgcpu AS v FROM vmtable WHERE avgcpu IS NOT NULL AND NOT isnan(avgcpu)
  UNION ALL
  SELECT 'p95', p95maxcpu FROM vmtable WHERE p95maxcpu IS NOT NULL AND NOT isnan(p95maxcpu))
SELECT 'trace' AS source, metric, bucket, cum_pct FROM ({_cdf_sql('v', 'm', 'metric')})
UNION ALL
SELECT 'baseline', CASE WHEN curve = 'cpu_avg' THEN 'avg' ELSE 'p95' END, bucket, value
FROM baseline_curves WHERE curve IN ('cpu_avg', 'cpu_p95')
"""


def lifetime_cdf_report(vms: DataFrame, curves: DataFrame, points: int = LIFETIME_POINTS) -> DataFrame:
    """Exact lifetime CDF (hours), cut to the first ``points`` buckets after
    normalising, beside the first ``points`` buckets of the published curve."""
    trace = first_k(cumulative_percent(_lifetime_freq(vms), write_once=True), points)
    base = first_k(curves.filter(F.col("curve") == "lifetime")
                   .select("bucket", F.col("value").alias("cum_pct")), points)
    return overlay(trace, base, ["bucket", "cum_pct"])


_LIFETIME_CDF_SQL = _cdf_sql(
    "s / 3600",
    "(SELECT CASE WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END AS s "
    "FROM vmtable WHERE vmdeleted IS NOT NULL AND vmcreated IS NOT NULL)")

LIFETIME_CDF_REPORT_SQL = f"""
SELECT * FROM (SELECT 'trace' AS source, bucket, cum_pct FROM ({_LIFETIME_CDF_SQL})
               ORDER BY bucket LIMIT {LIFETIME_POINTS})
UNION ALL
SELECT * FROM (SELECT 'baseline', bucket, value FROM baseline_curves WHERE curve = 'lifetime'
               ORDER BY bucket LIMIT {LIFETIME_POINTS})
"""


def deployment_frequency(deployments: DataFrame) -> DataFrame:
    """Deployment rows per declared non-null size; every size kept."""
    f = frequency_table(deployments, "deploymentsize", (), "bucket", "freq", drop_nan=False)
    return f.select(F.col("bucket").cast("bigint").alias("bucket"), "freq")


DEPLOYMENT_FREQUENCY_EXPORT_SQL = """
SELECT deploymentsize AS bucket, CAST(count(*) AS BIGINT) AS freq FROM deployments
WHERE deploymentsize IS NOT NULL GROUP BY deploymentsize
"""


def export_deployment_frequency(deployments: DataFrame, path: str) -> None:
    """Write the whole size histogram as tab-separated text with header
    ``bucket``, ``Freq``, ascending, overwriting ``path``."""
    from tracelens.sources.sinks import write_tsv
    write_tsv(deployment_frequency(deployments).withColumnRenamed("freq", "Freq"), path, "bucket")


def deployment_cdf_report(deployments: DataFrame, curves: DataFrame,
                          points: int = DEPLOYMENT_POINTS,
                          export_path: str | None = None) -> DataFrame:
    """CDF of declared deployment sizes, first ``points`` sizes, beside the
    whole published curve. With ``export_path`` the uncut size frequencies are
    also written there as tab-separated text."""
    if export_path is not None:
        export_deployment_frequency(deployments, export_path)
    trace = first_k(cumulative_percent(deployment_frequency(deployments), write_once=True),
                    points)
    base = (curves.filter(F.col("curve") == "deployment")
            .select(F.col("bucket").cast("bigint").alias("bucket"), F.col("value").alias("cum_pct")))
    return overlay(trace, base, ["bucket", "cum_pct"])


_DEPLOYMENT_CDF_SQL = _cdf_sql("deploymentsize",
                               "(SELECT deploymentsize FROM deployments WHERE deploymentsize IS NOT NULL)")

DEPLOYMENT_CDF_REPORT_SQL = f"""
SELECT * FROM (SELECT 'trace' AS source, bucket, cum_pct FROM ({_DEPLOYMENT_CDF_SQL})
               ORDER BY bucket LIMIT {DEPLOYMENT_POINTS})
UNION ALL
SELECT 'baseline', CAST(bucket AS BIGINT), value FROM baseline_curves WHERE curve = 'deployment'
"""


def maxcpu_cdf(vms: DataFrame) -> DataFrame:
    """Exact CDF of VM max CPU with the frequency of every value."""
    freq = frequency_table(vms, "maxcpu")
    out = cumulative_percent(freq, keep_counts=True, write_once=True)
    return out.select("bucket", "freq", "cum_pct")


MAXCPU_CDF_SQL = """
SELECT bucket, freq, CAST(sum(freq) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING
       AND CURRENT ROW) AS DOUBLE) / CAST(sum(freq) OVER () AS DOUBLE) * 100.0 AS cum_pct
FROM (SELECT maxcpu AS bucket, CAST(count(*) AS BIGINT) AS freq FROM vmtable
      WHERE maxcpu IS NOT NULL AND NOT isnan(maxcpu) GROUP BY maxcpu)
"""


def vm_peak_to_mean_cdf(vms: DataFrame) -> DataFrame:
    """Exact CDFs of how bursty VMs are: ``metric`` ``max`` is max CPU over
    average CPU, ``p95`` is P95 max CPU over average CPU, one point per
    distinct ratio. Only VM rows with a positive average and a present peak
    count; NaN counts as missing. A VM with a high ratio idles far below the
    peak it must be able to reach, which bounds how far its cores can be
    oversubscribed. Both curves share one banded running sum."""
    avg = nan_to_null("avgcpu")
    ok = avg > F.lit(0.0)
    long = vms.select(F.explode(F.array(
        F.struct(F.lit("max").alias("metric"),
                 F.when(ok, nan_to_null("maxcpu") / avg).alias("v")),
        F.struct(F.lit("p95").alias("metric"),
                 F.when(ok, nan_to_null("p95maxcpu") / avg).alias("v")),
    )).alias("_m")).select("_m.metric", "_m.v")
    freq = frequency_table(long, "v", ["metric"])
    return cumulative_percent(freq, ["metric"], keep_counts=True, write_once=True).select(
        "metric", "bucket", "freq", "cum_pct")


VM_PEAK_TO_MEAN_CDF_SQL = """
WITH c AS (SELECT CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS a,
                  CASE WHEN isnan(maxcpu) THEN NULL ELSE maxcpu END AS mx,
                  CASE WHEN isnan(p95maxcpu) THEN NULL ELSE p95maxcpu END AS p
           FROM vmtable),
m AS (SELECT 'max' AS metric, mx / a AS v FROM c WHERE a > 0 AND mx IS NOT NULL
      UNION ALL
      SELECT 'p95' AS metric, p / a AS v FROM c WHERE a > 0 AND p IS NOT NULL),
f AS (SELECT metric, v AS bucket, CAST(count(*) AS BIGINT) AS freq FROM m GROUP BY metric, v)
SELECT metric, bucket, freq,
       CAST(sum(freq) OVER (PARTITION BY metric ORDER BY bucket) AS DOUBLE)
         / CAST(sum(freq) OVER (PARTITION BY metric) AS DOUBLE) * 100.0 AS cum_pct
FROM f
"""


def lifetime_cdf_by_category(vms: DataFrame) -> DataFrame:
    """Exact, uncut lifetime CDF for each non-null VM category."""
    f = frequency_table(vms.filter(F.col("vmcategory").isNotNull()), lifetime_seconds(),
                        ["vmcategory"], "_life_s", "freq", drop_nan=False)
    cdf = cumulative_percent(f, ["vmcategory"], bucket="_life_s", write_once=True)
    return cdf.select("vmcategory", (F.col("_life_s") / F.lit(3600)).alias("bucket"), "cum_pct")


LIFETIME_CDF_BY_CATEGORY_SQL = """
SELECT vmcategory, s / 3600 AS bucket,
       CAST(sum(freq) OVER (PARTITION BY vmcategory ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
       AND CURRENT ROW) AS DOUBLE) / CAST(sum(freq) OVER (PARTITION BY vmcategory) AS DOUBLE)
       * 100.0 AS cum_pct
FROM (SELECT vmcategory, s, count(*) AS freq FROM (
        SELECT vmcategory, CASE WHEN vmdeleted - vmcreated < 300 THEN 300
                                ELSE vmdeleted - vmcreated END AS s
        FROM vmtable WHERE vmcategory IS NOT NULL AND vmdeleted IS NOT NULL
          AND vmcreated IS NOT NULL) GROUP BY vmcategory, s)
"""


TRACE_END = 2_591_700


def vm_lifetime_survival(vms: DataFrame, trace_end: int = TRACE_END,
                         group_cols: list[str] | tuple = ()) -> DataFrame:
    """Kaplan-Meier survival curve of VM lifetime by whole hour.

    VMs created inside the trace with a known deletion time count; a VM whose
    ``vmdeleted`` is the trace's last timestamp (or later) is still running and
    so censored: it is at risk up to its observed hour but never counts as a
    death. Lifetimes take the 300-second floor. Per hour ``h`` of lifetime:
    ``at_risk`` VMs lived at least ``h`` whole hours, ``deaths`` ended during
    it, and ``survival`` is the product of ``1 - deaths / at_risk`` up to ``h``,
    the chance of living past hour ``h``. The VMs are counted per hour first,
    so both windows run over at most one row per hour of the trace (721 for 30
    days) and group, whatever the number of VMs. With ``group_cols`` each group
    (rows with a null group key left out) gets its own curve.
    """
    group_cols = list(group_cols)
    life = lifetime_seconds()
    censored = F.col("vmdeleted") >= F.lit(trace_end)
    known = vms.filter((F.col("vmcreated") > 0) & life.isNotNull())
    for g in group_cols:
        known = known.filter(F.col(g).isNotNull())
    per_hour = known.groupBy(*group_cols,
                             F.floor(life / F.lit(3600)).cast("bigint").alias("hour")).agg(
        F.count(F.when(~censored, F.lit(1))).alias("deaths"),
        F.count(F.when(censored, F.lit(1))).alias("censored"))
    from_here = (Window.partitionBy(*group_cols).orderBy(F.col("hour").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    risk = per_hour.select(
        *group_cols, "hour",
        F.sum(F.col("deaths") + F.col("censored")).over(from_here).cast("bigint")
        .alias("at_risk"), "deaths", "censored")
    so_far = (Window.partitionBy(*group_cols).orderBy("hour")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hazard = F.col("deaths").cast("double") / F.col("at_risk").cast("double")
    return risk.select(*group_cols, "hour", "at_risk", "deaths", "censored",
                       F.product(F.lit(1.0) - hazard).over(so_far).alias("survival"))


def vm_lifetime_survival_by_category(vms: DataFrame, trace_end: int = TRACE_END) -> DataFrame:
    """The censored lifetime survival curve separately for each VM category."""
    return vm_lifetime_survival(vms, trace_end, ["vmcategory"])


def _survival_sql(group: str = "") -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    keep = f" AND {group} IS NOT NULL" if group else ""
    return f"""
WITH k AS (SELECT {g}CAST(floor(CASE WHEN vmdeleted - vmcreated < 300 THEN 300
                                  ELSE vmdeleted - vmcreated END / 3600) AS BIGINT) AS hour,
                  vmdeleted >= {TRACE_END} AS cens
           FROM vmtable WHERE vmcreated > 0 AND vmdeleted IS NOT NULL{keep}),
h AS (SELECT {g}hour, CAST(count(*) FILTER (WHERE NOT cens) AS BIGINT) AS deaths,
             CAST(count(*) FILTER (WHERE cens) AS BIGINT) AS censored FROM k GROUP BY ALL),
r AS (SELECT {g}hour, CAST(sum(deaths + censored) OVER ({part}ORDER BY hour DESC ROWS BETWEEN
             UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS at_risk, deaths, censored FROM h)
SELECT {g}hour, at_risk, deaths, censored,
       product(1.0 - CAST(deaths AS DOUBLE) / CAST(at_risk AS DOUBLE)) OVER ({part}ORDER BY hour ROWS
         BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r
"""


VM_LIFETIME_SURVIVAL_SQL = _survival_sql()
VM_LIFETIME_SURVIVAL_BY_CATEGORY_SQL = _survival_sql("vmcategory")


# --- range-limited curves (as charted) --------------------------------------

def cpu_cdf_in_range(vms: DataFrame, curves: DataFrame, lo: float = 1, hi: float = 100) -> DataFrame:
    """The CPU comparison limited to the charted 1-100 percent range."""
    return in_range(cpu_cdf_report(vms, curves), lo, hi)


CPU_CDF_IN_RANGE_SQL = f"SELECT * FROM ({CPU_CDF_REPORT_SQL}) WHERE bucket BETWEEN 1 AND 100"


def lifetime_cdf_in_range(vms: DataFrame, curves: DataFrame, lo: float = 1,
                          hi: float = 100) -> DataFrame:
    """The lifetime comparison as charted: 2,500-point cut, then 1-100 hours."""
    return in_range(lifetime_cdf_report(vms, curves), lo, hi)


LIFETIME_CDF_IN_RANGE_SQL = f"SELECT * FROM ({LIFETIME_CDF_REPORT_SQL}) WHERE bucket BETWEEN 1 AND 100"


def deployment_cdf_in_range(deployments: DataFrame, curves: DataFrame, lo: int = 1,
                            hi: int = 50) -> DataFrame:
    """The deployment comparison as charted: 50-point cut, then sizes 1-50."""
    return in_range(deployment_cdf_report(deployments, curves), lo, hi)


DEPLOYMENT_CDF_IN_RANGE_SQL = f"SELECT * FROM ({DEPLOYMENT_CDF_REPORT_SQL}) WHERE bucket BETWEEN 1 AND 50"


# --- shares ----------------------------------------------------------------

def _baseline_share(shares: DataFrame, dimension: str, as_int: bool) -> DataFrame:
    b = F.trim(F.col("bucket"))
    return (shares.filter(F.col("dimension") == dimension)
            .select((b.cast("int") if as_int else F.col("bucket")).alias("bucket"),
                    F.col("value").alias("pct")))


def _count_share_report(vms: DataFrame, shares: DataFrame, decoded, dimension: str,
                        labels: dict[int, str]) -> DataFrame:
    trace = value_shares(vms, decoded)
    aligned = align_shares(trace, _baseline_share(shares, dimension, True))
    return aligned.select("source", "bucket", bucket_label("bucket", labels).alias("label"), "pct")


def memory_share_report(vms: DataFrame, shares: DataFrame) -> DataFrame:
    """Percent of VMs per memory bucket, zero-filled against the baseline."""
    return _count_share_report(vms, shares, decode_memory(), "memory", MEMORY_LABELS)


def core_share_report(vms: DataFrame, shares: DataFrame) -> DataFrame:
    """Percent of VMs per core-count bucket, zero-filled against the baseline."""
    return _count_share_report(vms, shares, decode_cores(), "cores", CORE_LABELS)


def _label_sql(labels: dict[int, str]) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE bucket {whens} ELSE CAST(bucket AS VARCHAR) END"


def _count_share_sql(token_col: str, open_token: str, open_value: int, dimension: str,
                     labels: dict[int, str]) -> str:
    return f"""
WITH t AS (
  SELECT bucket, CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) * 100.0 AS pct
  FROM (SELECT CASE WHEN {token_col} = '{open_token}' THEN {open_value}
                    ELSE CAST({token_col} AS INTEGER) END AS bucket
        FROM vmtable WHERE {token_col} IS NOT NULL) GROUP BY bucket),
b AS (SELECT CAST(trim(bucket) AS INTEGER) AS bucket, value AS pct FROM baseline_shares
      WHERE dimension = '{dimension}'),
k AS (SELECT bucket FROM t UNION SELECT bucket FROM b)
SELECT source, bucket, {_label_sql(labels)} AS label, pct FROM (
  SELECT 'trace' AS source, k.bucket, coalesce(t.pct, 0.0) AS pct FROM k LEFT JOIN t USING (bucket)
  UNION ALL
  SELECT 'baseline', k.bucket, coalesce(b.pct, 0.0) FROM k LEFT JOIN b USING (bucket))
"""


MEMORY_SHARE_REPORT_SQL = _count_share_sql("vmmemorybucket", ">64", 70, "memory", MEMORY_LABELS)
CORE_SHARE_REPORT_SQL = _count_share_sql("vmcorecountbucket", ">24", 30, "cores", CORE_LABELS)


def _category_trace_share(vms: DataFrame) -> DataFrame:
    by_cat = (vms.filter(F.col("vmcategory").isNotNull())
              .groupBy("vmcategory").agg(F.coalesce(F.sum(core_seconds()), F.lit(0)).alias("cs")))
    total = F.sum("cs").over(Window.partitionBy())
    return by_cat.select(F.col("vmcategory").alias("bucket"), percent_of("cs", total).alias("pct"))


def category_share_report(vms: DataFrame, shares: DataFrame) -> DataFrame:
    """Percent of core-hours per VM category beside the baseline; a category
    missing from one source stays null there."""
    return align_shares(_category_trace_share(vms), _baseline_share(shares, "category", False),
                        fill=None)


CATEGORY_SHARE_REPORT_SQL = """
WITH c AS (
  SELECT vmcategory AS bucket,
         coalesce(sum(CASE WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END
                      * CASE WHEN vmcorecountbucket = '>24' THEN 30
                             ELSE CAST(vmcorecountbucket AS INTEGER) END), 0) AS cs
  FROM vmtable WHERE vmcategory IS NOT NULL GROUP BY vmcategory),
t AS (SELECT bucket, CASE WHEN sum(cs) OVER () = 0 THEN NULL
                          ELSE CAST(cs AS DOUBLE) / CAST(sum(cs) OVER () AS DOUBLE) * 100.0 END AS pct
      FROM c),
b AS (SELECT bucket, value AS pct FROM baseline_shares WHERE dimension = 'category'),
k AS (SELECT bucket FROM t UNION SELECT bucket FROM b)
SELECT 'trace' AS source, k.bucket, t.pct FROM k LEFT JOIN t USING (bucket)
UNION ALL
SELECT 'baseline', k.bucket, b.pct FROM k LEFT JOIN b USING (bucket)
"""


MEMORY_BUCKETS = list(MEMORY_LABELS)
CORE_BUCKETS = list(CORE_LABELS)
CATEGORY_COLUMNS = ["delay_insensitive", "interactive", "unknown"]


def memory_share_wide(vms: DataFrame, shares: DataFrame) -> DataFrame:
    """Memory shares as a two-row matrix, one column per bucket, gaps 0."""
    return shares_wide(memory_share_report(vms, shares), MEMORY_BUCKETS,
                       [f"b{b}" for b in MEMORY_BUCKETS])


def core_share_wide(vms: DataFrame, shares: DataFrame) -> DataFrame:
    """Core-count shares as a two-row matrix, one column per bucket, gaps 0."""
    return shares_wide(core_share_report(vms, shares), CORE_BUCKETS,
                       [f"b{b}" for b in CORE_BUCKETS])


def category_share_wide(vms: DataFrame, shares: DataFrame) -> DataFrame:
    """Core-hour category shares as a two-row matrix, gaps null."""
    return shares_wide(category_share_report(vms, shares), CATEGORIES, CATEGORY_COLUMNS,
                       fill=None)


def _wide_sql(report_sql: str, buckets: list, names: list[str], fill: str, quote: bool) -> str:
    cols = ", ".join(
        f"coalesce(max(CASE WHEN bucket = {repr(b) if quote else b} THEN pct END), {fill}) AS {n}"
        for b, n in zip(buckets, names))
    return f"""
SELECT s.source, {cols} FROM (SELECT 'trace' AS source UNION ALL SELECT 'baseline') s
LEFT JOIN ({report_sql}) r ON r.source = s.source GROUP BY s.source
"""


MEMORY_SHARE_WIDE_SQL = _wide_sql(MEMORY_SHARE_REPORT_SQL, MEMORY_BUCKETS,
                                  [f"b{b}" for b in MEMORY_BUCKETS], "0.0", False)
CORE_SHARE_WIDE_SQL = _wide_sql(CORE_SHARE_REPORT_SQL, CORE_BUCKETS,
                                [f"b{b}" for b in CORE_BUCKETS], "0.0", False)
CATEGORY_SHARE_WIDE_SQL = _wide_sql(CATEGORY_SHARE_REPORT_SQL, CATEGORIES, CATEGORY_COLUMNS,
                                    "NULL", True)


def vm_trace_load(vms: DataFrame) -> DataFrame:
    """The enriched VM table stored for the reports."""
    return enrich_vms(vms)


VM_TRACE_LOAD_SQL = """
SELECT vmid, subscriptionid, deploymentid, vmcreated, vmdeleted,
       CASE WHEN isnan(maxcpu) THEN NULL ELSE maxcpu END AS maxcpu,
       CASE WHEN isnan(avgcpu) THEN NULL ELSE avgcpu END AS avgcpu,
       CASE WHEN isnan(p95maxcpu) THEN NULL ELSE p95maxcpu END AS p95maxcpu,
       vmcategory, vmcorecountbucket, vmmemorybucket,
       CASE WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END / 3600 AS lifetime,
       CASE WHEN vmcorecountbucket = '>24' THEN 30 ELSE CAST(vmcorecountbucket AS INTEGER) END AS cores,
       CASE WHEN vmmemorybucket = '>64' THEN 70 ELSE CAST(vmmemorybucket AS INTEGER) END AS memory_gb,
       CASE WHEN vmdeleted - vmcreated < 300 THEN 300 ELSE vmdeleted - vmcreated END / 3600
       * CASE WHEN vmcorecountbucket = '>24' THEN 30 ELSE CAST(vmcorecountbucket AS INTEGER) END
         AS corehour
FROM vmtable
"""


# --- runners over stored tables ---------------------------------------------

def run_trace_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace_summary(read_table(spark, base_dir, "vmtable"))


def run_core_hours_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_hours_by_category(read_table(spark, base_dir, "vmtable"))


def run_value_frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_frequency_table(read_table(spark, base_dir, "vmtable"),
                                 read_table(spark, base_dir, "deployments"))


def run_cpu_cdf_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_cdf_report(read_table(spark, base_dir, "vmtable"),
                          read_table(spark, base_dir, "baseline_curves"))


def run_lifetime_cdf_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifetime_cdf_report(read_table(spark, base_dir, "vmtable"),
                               read_table(spark, base_dir, "baseline_curves"))


def run_deployment_cdf_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracelens.session import new_work_dir
    export = new_work_dir(spark, "deployment_frequency") + "/deployment_frequency.tsv"
    return deployment_cdf_report(read_table(spark, base_dir, "deployments"),
                                 read_table(spark, base_dir, "baseline_curves"),
                                 export_path=export)


def run_deployment_frequency_export(spark: SparkSession, base_dir: str) -> DataFrame:
    from tracelens.session import new_work_dir
    deployments = read_table(spark, base_dir, "deployments")
    export_deployment_frequency(
        deployments, new_work_dir(spark, "deployment_frequency") + "/deployment_frequency.tsv")
    return deployment_frequency(deployments)


def run_memory_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return memory_share_report(read_table(spark, base_dir, "vmtable"),
                               read_table(spark, base_dir, "baseline_shares"))


def run_core_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_share_report(read_table(spark, base_dir, "vmtable"),
                             read_table(spark, base_dir, "baseline_shares"))


def run_category_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_share_report(read_table(spark, base_dir, "vmtable"),
                                 read_table(spark, base_dir, "baseline_shares"))


def run_memory_share_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return memory_share_wide(read_table(spark, base_dir, "vmtable"),
                             read_table(spark, base_dir, "baseline_shares"))


def run_core_share_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_share_wide(read_table(spark, base_dir, "vmtable"),
                           read_table(spark, base_dir, "baseline_shares"))


def run_category_share_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_share_wide(read_table(spark, base_dir, "vmtable"),
                               read_table(spark, base_dir, "baseline_shares"))


def run_cpu_cdf_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_cdf_in_range(read_table(spark, base_dir, "vmtable"),
                            read_table(spark, base_dir, "baseline_curves"))


def run_lifetime_cdf_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifetime_cdf_in_range(read_table(spark, base_dir, "vmtable"),
                                 read_table(spark, base_dir, "baseline_curves"))


def run_deployment_cdf_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return deployment_cdf_in_range(read_table(spark, base_dir, "deployments"),
                                   read_table(spark, base_dir, "baseline_curves"))


def run_maxcpu_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return maxcpu_cdf(read_table(spark, base_dir, "vmtable"))


def run_vm_peak_to_mean_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_peak_to_mean_cdf(read_table(spark, base_dir, "vmtable"))


def run_lifetime_cdf_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifetime_cdf_by_category(read_table(spark, base_dir, "vmtable"))


def run_vm_lifetime_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_lifetime_survival(read_table(spark, base_dir, "vmtable"))


def run_vm_lifetime_survival_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_lifetime_survival_by_category(read_table(spark, base_dir, "vmtable"))


def run_vm_trace_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_trace_load(read_table(spark, base_dir, "vmtable"))
