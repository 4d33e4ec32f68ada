"""Approximate summaries with stated error bounds.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
and distinct counts use HyperLogLog sketches (``hll_sketch_agg``); both are
partially aggregated in every task, so memory per group stays bounded however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import is_value
from tracelens.plans.cluster_reports import finished_only
from tracelens.tables import read_table

PERCENTS = list(range(1, 100))


def approx_cpu_percentiles(vms: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1..99 of average, P95 and max CPU; rank error at most
    ``n / accuracy``."""
    long = vms.select(F.explode(F.array(
        F.struct(F.lit("avg").alias("metric"), F.col("avgcpu").alias("v")),
        F.struct(F.lit("p95").alias("metric"), F.col("p95maxcpu").alias("v")),
        F.struct(F.lit("max").alias("metric"), F.col("maxcpu").alias("v")),
    )).alias("_m")).select("_m.metric", "_m.v").filter(is_value(F.col("v")))
    probs = [p / 100 for p in PERCENTS]
    q = long.groupBy("metric").agg(F.percentile_approx("v", probs, accuracy).alias("_q"))
    return q.select("metric", F.posexplode("_q").alias("_i", "value")).select(
        "metric", (F.col("_i") + 1).cast("int").alias("p"), "value")


def approx_distinct_counts(vms: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct VMs, subscriptions and deployments per category
    and over all rows ('ALL'), in one scan with a rollup.

    Counts come from mergeable HyperLogLog sketches (``hll_sketch_agg``):
    relative error about ``1.04 / sqrt(2 ** lg_config_k)`` (under 1% for the
    default), and small sets are kept as exact coupon lists, so counts below a
    few hundred are exact.
    """
    def est(c: str):
        # Sketches skip empty text, so they are fed the hash of each id.
        return F.hll_sketch_estimate(F.hll_sketch_agg(
            F.when(F.col(c).isNotNull(), F.xxhash64(c)), lg_config_k))
    g = vms.rollup("vmcategory").agg(
        F.grouping_id().alias("_gid"), est("vmid").alias("vms"),
        est("subscriptionid").alias("subscriptions"), est("deploymentid").alias("deployments"))
    g = g.filter((F.col("_gid") == 1) | F.col("vmcategory").isNotNull())
    return g.select(F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("vmcategory"))
                    .alias("vmcategory"), "vms", "subscriptions", "deployments")


def approx_machine_cpu_quantiles(usage: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per machine: exact count of CPU values and approximate median and 95th
    percentile (rank error at most ``n / accuracy``)."""
    u = (finished_only(usage)
         .select("machine_id", F.col("average_usage.cpus").alias("cpu"))
         .filter(F.col("machine_id").isNotNull() & F.col("cpu").isNotNull()))
    q = u.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("cpu", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("machine_id", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"))


def approx_heavy_collections(usage: DataFrame, share: float = 0.01) -> DataFrame:
    """Collections holding at least ``share`` of all finished-shard usage rows.

    Row counts per collection are partially aggregated (one row per
    collection and task before the shuffle), so the counts reported are exact
    and well inside the allowed error; the total is a scalar subquery.
    """
    u = finished_only(usage).select("collection_id")
    counts = u.groupBy("collection_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = u.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_rows").cast("double") >= total.cast("double") * F.lit(share))


def run_approx_cpu_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_cpu_percentiles(read_table(spark, base_dir, "vmtable"))


def run_approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_counts(read_table(spark, base_dir, "vmtable"))


def run_approx_machine_cpu_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_machine_cpu_quantiles(read_table(spark, base_dir, "instance_usage"))


def run_approx_heavy_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_heavy_collections(read_table(spark, base_dir, "instance_usage"))
