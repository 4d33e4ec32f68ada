"""Inputs for simulations drawn from the VM trace: lifetime models and synthetic traces."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import SECONDS_PER_HOUR, is_value, lifetime_seconds
from tracelens.schemas import VMTABLE_COLUMNS
from tracelens.session import cut_lineage, new_work_dir
from tracelens.tables import read_table

SLOT = 300
#: Last timestamp of the trace. VMs deleted then were still running.
TRACE_END = 2_591_700

SYNTHETIC_COLUMNS = ["vmid", "vmcreated", "vmdeleted", "maxcpu", "avgcpu", "p95maxcpu", "vmcategory",
                     "vmcorecountbucket", "vmmemorybucket"]


def lifetime_counts(vms: DataFrame) -> DataFrame:
    """(vmcategory, seconds, ended, n): how many VMs of known age lived how long, and whether they
    had ended. This is all that a lifetime model needs, and no larger than the trace has time steps."""
    known = vms.where("vmdeleted is not null and vmcreated <> 0")
    return known.groupBy("vmcategory", lifetime_seconds().alias("seconds"),
                         (F.col("vmdeleted") < TRACE_END).alias("ended")).agg(F.count("*").alias("n"))


def weibull_fit(vms: DataFrame, tolerance: float = 1e-10, max_steps: int = 100) -> DataFrame:
    """Per category, the Weibull distribution under which its lifetimes are most likely, VMs still
    running counting as lifetimes of at least that length.

    The shape k solves ``sum(n t^k ln t) / sum(n t^k) - 1 / k = mean(ln t of ended)``, whose left side
    only grows with k. Newton steps find it for all categories at once; each takes one aggregation of
    the lifetime counts. Times are taken relative to the longest one, so powers stay in range. Without
    an ended lifetime below the longest one there is no best shape, and the parameters are null."""
    counts = cut_lineage(lifetime_counts(vms))
    ended = F.when(F.col("ended"), F.col("n"))
    totals = counts.groupBy("vmcategory").agg(
        F.sum("n").alias("vms"), F.coalesce(F.sum(ended), F.lit(0)).alias("n_ended"),
        F.max("seconds").alias("longest"), F.min(F.when(F.col("ended"), F.col("seconds"))).alias("shortest_ended"),
        F.sum(ended * F.log("seconds")).alias("sum_log_ended"))
    solvable = F.col("shortest_ended") < F.col("longest")
    fits = cut_lineage(totals.withColumns({
        "mean_log": F.col("sum_log_ended") / F.col("n_ended") - F.log("longest"),
        "shape": F.when(solvable, F.lit(1.0)), "change": F.when(solvable, F.lit(1.0)), "power_sum": F.lit(0.0)}))
    for _ in range(max_steps):
        if fits.where(F.abs("change") > tolerance * F.col("shape")).isEmpty():
            break
        same = counts["vmcategory"].eqNullSafe(fits["vmcategory"])
        at = counts.join(fits.select("vmcategory", "longest", "shape"), same).select(
            counts["vmcategory"], "n", "shape", F.log(F.col("seconds") / F.col("longest")).alias("x"))
        power = F.col("n") * F.exp(F.col("shape") * F.col("x"))
        sums = at.groupBy(F.col("vmcategory").alias("category")).agg(
            F.sum(power).alias("s0"), F.sum(power * F.col("x")).alias("s1"), F.sum(power * F.col("x") ** 2).alias("s2"))
        k, mean = F.col("shape"), F.col("s1") / F.col("s0")
        slope = F.col("s2") / F.col("s0") - mean ** 2 + 1 / k ** 2
        step = (mean - 1 / k - F.col("mean_log")) / slope
        better = F.greatest(k - step, k / 2)  # a long step back must not leave the positive shapes
        fits = cut_lineage(fits.join(sums, F.col("vmcategory").eqNullSafe(F.col("category"))).select(
            "vmcategory", "vms", "n_ended", "longest", "mean_log", better.alias("shape"), (better - k).alias("change"),
            # At the shape before, which is the same by the last step.
            F.col("s0").alias("power_sum")))
    scale = F.col("longest") / SECONDS_PER_HOUR * (F.col("power_sum") / F.col("n_ended")) ** (1 / F.col("shape"))
    return fits.select("vmcategory", "vms", F.col("n_ended").alias("ended"), "shape", F.when(
        F.col("shape").isNotNull(), scale).alias("scale_hours")).withColumn(
        "mean_hours", F.col("scale_hours") * gamma(1 + 1 / F.col("shape")))


def gamma(x: Column) -> Column:
    """The gamma function, for a few positive values."""

    @F.pandas_udf("double")
    def each(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.gamma(v) if v < 171 else math.inf, na_action="ignore")

    return each(x)


def is_clean() -> Column:
    """A VM row that has every value, ends after it began, and has its CPU figures in order."""
    numbers = ["maxcpu", "avgcpu", "p95maxcpu"]
    clean = (F.col("vmdeleted") > F.col("vmcreated")) & (F.col("avgcpu") <= F.col("p95maxcpu")) & (
        F.col("p95maxcpu") <= F.col("maxcpu"))
    for c in VMTABLE_COLUMNS:
        clean &= is_value(c) if c in numbers else F.col(c).isNotNull()
    return F.coalesce(clean, F.lit(False))


def synthesise_vms(vms: DataFrame, factor: int = 2, seed: int = 0, per_group: int = 5_000) -> DataFrame:
    """A synthetic trace with ``factor`` VMs for every clean VM row of a category.

    Each invented VM has the times of one real VM and the load and sizes of another with the same
    category and a like lifetime (within a factor of two). Within such a group the loads are dealt out
    in a ring, in the order of a seeded hash: every load is used as often as every lifetime, so all
    distributions stay as they were, and so does the way load depends on lifetime. Large groups are
    split by the hash into rings of about ``per_group`` VMs.

    Everything random is a hash of the seed, the row's content and a running number, so the same seed
    gives the same rows however the table is stored."""
    clean = vms.where(is_clean()).groupBy(*VMTABLE_COLUMNS).agg(F.count("*").alias("rows"))
    clean = cut_lineage(clean)
    rings = max(1, (clean.agg(F.sum("rows")).first()[0] or 0) * factor // per_group)
    each = clean.select("*", F.explode(F.sequence(F.lit(1), F.col("rows") * factor)).alias("copy"))
    each = each.withColumn("id", F.sha2(F.concat_ws("|", F.lit(seed), *VMTABLE_COLUMNS, "copy"), 256))
    lifetime = F.greatest(F.round((F.col("vmdeleted") - F.col("vmcreated")) / SLOT), F.lit(1)).cast("bigint") * SLOT
    created = F.least(F.greatest(F.round(F.col("vmcreated") / SLOT).cast("bigint") * SLOT, F.lit(0)), F.lit(TRACE_END - SLOT))
    load = F.struct("maxcpu", "avgcpu", "p95maxcpu", "vmcorecountbucket", "vmmemorybucket")
    mixed = F.xxhash64(F.lit(seed), "id")
    each = each.select("id", "vmcategory", created.alias("vmcreated"), lifetime.alias("lifetime"), load.alias("own"),
                       F.floor(F.log2(lifetime / SLOT)).alias("like"), mixed.alias("mixed"), F.pmod(mixed, F.lit(rings)).alias("ring"))
    ring = Window.partitionBy("vmcategory", "like", "ring").orderBy("mixed", "id")
    dealt = F.coalesce(F.lead("own").over(ring), F.first("own").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    return each.select(F.col("id").alias("vmid"), "vmcreated", "vmcategory", F.least(
        F.col("vmcreated") + F.col("lifetime"), F.lit(TRACE_END)).alias("vmdeleted"), dealt.alias("load")).select(
        "*", "load.*").select(*SYNTHETIC_COLUMNS)


# --- runners over stored tables ---------------------------------------------

def run_vm_lifetime_weibull_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return weibull_fit(read_table(spark, base_dir, "vmtable"))


def run_vm_trace_synthesis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the synthetic trace as a table and returns it."""
    table = new_work_dir(spark, "synthetic-trace") + "/vmtable.parquet"
    synthesise_vms(read_table(spark, base_dir, "vmtable")).write.parquet(table)
    return spark.read.parquet(table)
