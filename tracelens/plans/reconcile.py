"""Reconciling the VM table with the deployment and subscription tables.

Both sides are aggregated to one row per id before a full outer join, so
repeated ids on either side cannot multiply rows, and ids present on only one
side are kept with a status that says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.tables import read_table


def deployment_reconcile(deployments: DataFrame, vms: DataFrame) -> DataFrame:
    """Declared deployment sizes against VM rows seen per deployment."""
    declared = deployments.groupBy("deploymentid").agg(
        F.count(F.lit(1)).alias("declared_rows"),
        F.max("deploymentsize").alias("declared_size"),
        (F.count_distinct("deploymentsize") >= 2).alias("size_conflict"))
    seen = vms.groupBy("deploymentid").agg(
        F.count(F.lit(1)).alias("trace_vms"),
        F.count_distinct("vmid").alias("trace_distinct_vms"))
    both = declared.join(seen.withColumn("_t", F.lit(True)), on="deploymentid", how="full_outer")
    status = (F.when(F.col("declared_rows").isNull(), "trace_only")
              .when(F.col("_t").isNull(), "declared_only").otherwise("both"))
    return both.select(
        "deploymentid",
        F.coalesce("declared_rows", F.lit(0)).cast("bigint").alias("declared_rows"),
        "declared_size",
        F.coalesce("size_conflict", F.lit(False)).alias("size_conflict"),
        F.coalesce("trace_vms", F.lit(0)).cast("bigint").alias("trace_vms"),
        F.coalesce("trace_distinct_vms", F.lit(0)).cast("bigint").alias("trace_distinct_vms"),
        status.alias("status"))


DEPLOYMENT_RECONCILE_SQL = """
WITH d AS (SELECT deploymentid, count(*) AS declared_rows, max(deploymentsize) AS declared_size,
                  count(DISTINCT deploymentsize) >= 2 AS size_conflict
           FROM deployments GROUP BY deploymentid),
v AS (SELECT deploymentid, count(*) AS trace_vms, count(DISTINCT vmid) AS trace_distinct_vms
      FROM vmtable GROUP BY deploymentid)
SELECT coalesce(d.deploymentid, v.deploymentid) AS deploymentid,
       CAST(coalesce(d.declared_rows, 0) AS BIGINT) AS declared_rows, d.declared_size,
       coalesce(d.size_conflict, false) AS size_conflict,
       CAST(coalesce(v.trace_vms, 0) AS BIGINT) AS trace_vms,
       CAST(coalesce(v.trace_distinct_vms, 0) AS BIGINT) AS trace_distinct_vms,
       CASE WHEN d.deploymentid IS NULL THEN 'trace_only'
            WHEN v.deploymentid IS NULL THEN 'declared_only' ELSE 'both' END AS status
FROM d FULL OUTER JOIN v ON d.deploymentid = v.deploymentid
"""


def subscription_reconcile(subscriptions: DataFrame, vms: DataFrame) -> DataFrame:
    """The subscription table against what the VM table shows per subscription."""
    declared = subscriptions.groupBy("subscriptionid").agg(
        F.max("vmcount").alias("declared_vms"), F.min("firstvmcreated").alias("declared_first"),
        F.lit(True).alias("_d"))
    seen = vms.groupBy("subscriptionid").agg(
        F.count_distinct("vmid").alias("trace_vms"), F.min("vmcreated").alias("trace_first"),
        F.lit(True).alias("_t"))
    both = declared.join(seen, on="subscriptionid", how="full_outer")
    status = (F.when(F.col("_d").isNull(), "trace_only")
              .when(F.col("_t").isNull(), "declared_only")
              .when(F.col("declared_vms") < F.col("trace_vms"), "count_too_low")
              .when(F.col("declared_first") > F.col("trace_first"), "first_too_late")
              .otherwise("ok"))
    return both.select(
        "subscriptionid", "declared_vms", "declared_first",
        F.coalesce("trace_vms", F.lit(0)).cast("bigint").alias("trace_vms"), "trace_first",
        status.alias("status"))


SUBSCRIPTION_RECONCILE_SQL = """
WITH s AS (SELECT subscriptionid, max(vmcount) AS declared_vms, min(firstvmcreated) AS declared_first
           FROM subscriptions GROUP BY subscriptionid),
v AS (SELECT subscriptionid, count(DISTINCT vmid) AS trace_vms, min(vmcreated) AS trace_first
      FROM vmtable GROUP BY subscriptionid)
SELECT coalesce(s.subscriptionid, v.subscriptionid) AS subscriptionid, s.declared_vms,
       s.declared_first, CAST(coalesce(v.trace_vms, 0) AS BIGINT) AS trace_vms, v.trace_first,
       CASE WHEN s.subscriptionid IS NULL THEN 'trace_only'
            WHEN v.subscriptionid IS NULL THEN 'declared_only'
            WHEN s.declared_vms < v.trace_vms THEN 'count_too_low'
            WHEN s.declared_first > v.trace_first THEN 'first_too_late' ELSE 'ok' END AS status
FROM s FULL OUTER JOIN v ON s.subscriptionid = v.subscriptionid
"""


def run_deployment_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return deployment_reconcile(read_table(spark, base_dir, "deployments"),
                                read_table(spark, base_dir, "vmtable"))


def run_subscription_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_reconcile(read_table(spark, base_dir, "subscriptions"),
                                  read_table(spark, base_dir, "vmtable"))
