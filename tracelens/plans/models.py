"""Placement hints learned from the VM trace.

Features use only what is known when a VM is created: its category and
buckets, its creation time, and the history of its subscription: the VMs of
the same subscription deleted strictly before it was created. That history is
an as-of aggregation per subscription; it is computed as a banded running sum
over deletion and creation events ordered by time, so a subscription holding
a large share of all VMs is spread over many tasks. Models are Spark ML
pipelines trained on the earlier part of the trace and scored on the later
part.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import decode_cores, decode_memory, lifetime_seconds, nan_to_null
from tracelens.operators.distribution import banded_running_sum
from tracelens.session import cut_lineage
from tracelens.tables import read_table

TRAIN_END = 1_728_000
STILL_RUNNING = 2_591_700
LONG_HOURS = 24
CPU_CLASS_EDGES = [25.0, 50.0, 75.0]


def subscription_history(vms: DataFrame, value_cols: dict) -> DataFrame:
    """Per VM row (``_row`` id kept): sums of ``value_cols`` expressions over
    rows of the same subscription deleted strictly before the row's creation,
    plus ``prior_vms``, their number."""
    # Written once: numbers made again after a shuffle could go to other rows.
    rows = cut_lineage(vms.withColumn("_row", F.monotonically_increasing_id()))
    deleted = rows.filter(F.col("vmdeleted").isNotNull()).select(
        "subscriptionid", (F.col("vmdeleted") * 2 + 1).alias("_ord"),
        F.lit(None).cast("bigint").alias("_row"), F.lit(1).cast("bigint").alias("prior_vms"),
        *[e.cast("double").alias(n) for n, e in value_cols.items()])
    created = rows.filter(F.col("vmcreated").isNotNull()).select(
        "subscriptionid", (F.col("vmcreated") * 2).alias("_ord"), "_row",
        F.lit(0).cast("bigint").alias("prior_vms"),
        *[F.lit(0.0).alias(n) for n in value_cols])
    events = deleted.unionByName(created)
    names = ["prior_vms", *value_cols]
    run = banded_running_sum(events, "_ord", names, ["subscriptionid"])
    hist = run.filter(F.col("_row").isNotNull()).select(
        "_row", *[F.col(f"running_{n}").alias(n) for n in names])
    return rows.join(hist, on="_row", how="left")


def _base_features(vms: DataFrame) -> DataFrame:
    return vms.select(
        "*",
        F.coalesce(F.col("vmcategory"), F.lit("missing")).alias("_cat"),
        F.coalesce(decode_cores(), F.lit(0)).cast("double").alias("_cores"),
        F.coalesce(decode_memory(), F.lit(0)).cast("double").alias("_mem"),
        (F.pmod(F.col("vmcreated"), F.lit(86_400)) / F.lit(3600.0)).alias("_hour"),
        (F.col("vmcreated") == 0).cast("double").alias("_at_start"),
    )


def _history_features(vms: DataFrame, extra: dict | None = None) -> DataFrame:
    life = lifetime_seconds()
    values = {
        "prior_long": (life >= LONG_HOURS * 3600).cast("int"),
        "prior_log_life": F.log1p(life.cast("double") / 3600.0),
        **(extra or {}),
    }
    h = subscription_history(_base_features(vms), values)
    n = F.coalesce(F.col("prior_vms"), F.lit(0)).cast("double")
    cols = [
        F.log1p(n).alias("f_prior_n"),
        ((F.coalesce("prior_long", F.lit(0.0)) + 1) / (n + 2)).alias("f_prior_long_rate"),
        F.coalesce(F.try_divide("prior_log_life", n), F.lit(0.0)).alias("f_prior_log_life"),
        F.sin(F.col("_hour") * F.lit(2 * 3.141592653589793 / 24)).alias("f_hour_sin"),
        F.cos(F.col("_hour") * F.lit(2 * 3.141592653589793 / 24)).alias("f_hour_cos"),
        F.log1p("_cores").alias("f_cores"), F.log1p("_mem").alias("f_mem"),
        F.col("_at_start").alias("f_at_start"),
    ]
    for name in (extra or {}):
        cols.append(F.coalesce(F.try_divide(name, n), F.lit(-1.0)).alias(f"f_{name}"))
    return h.select("*", *cols)


def _fit(pipeline: Pipeline, train: DataFrame):
    """Fit on a persisted training set: the optimiser passes over it many
    times, and the feature plan (with its shuffles) should run once. The cache
    is rebuilt from lineage if an executor is lost, and dropped after the fit."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def _classifier(features: list[str], label: str, family: str) -> Pipeline:
    idx = StringIndexer(inputCol="_cat", outputCol="_cat_i", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["_cat_i"], outputCols=["_cat_v"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[*features, "_cat_v"], outputCol="_x")
    scale = StandardScaler(inputCol="_x", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=30,
                            regParam=0.01, family=family)
    return Pipeline(stages=[idx, enc, asm, scale, lr])


def vm_lifetime_class_model(vms: DataFrame, subscriptions: DataFrame, train_end: int = TRAIN_END,
                            trace_end: int = STILL_RUNNING) -> DataFrame:
    """Probability that a VM lives at least a day, scored on VMs created
    after ``train_end`` by a model trained on VMs created before it.

    A logistic model reads what is known when the VM is created: its own
    category and size, the hour, the lifetimes of VMs that its subscription has
    deleted before, and how long the subscription has been in use.
    """
    first = subscriptions.groupBy("subscriptionid").agg(F.min("firstvmcreated").alias("_first"))
    vms = vms.join(first, on="subscriptionid", how="left")
    age = F.greatest(F.col("vmcreated") - F.col("_first"), F.lit(0)) / F.lit(3600.0)
    life = lifetime_seconds()
    labelled = vms.withColumn(
        "long", F.when(life.isNotNull() & (F.col("vmdeleted") != trace_end),
                       life >= LONG_HOURS * 3600))
    feats = cut_lineage(_history_features(labelled).withColumns({
        "_y": F.col("long").cast("double"),
        "f_age": F.coalesce(F.log1p(age), F.lit(0.0)), "f_no_age": F.col("_first").isNull().cast("double")}))
    names = [c for c in feats.columns if c.startswith("f_")]
    train = feats.filter((F.col("vmcreated") < train_end) & F.col("long").isNotNull())
    test = feats.filter((F.col("vmcreated") >= train_end) & F.col("long").isNotNull())
    model = _fit(_classifier(names, "_y", "binomial"), train)
    prob = vector_to_array("probability")[1]
    return model.transform(test).select("vmid", "vmcreated", "long", prob.alias("prob"),
                         (prob >= 0.5).alias("long_pred"))


def cpu_class(c) -> F.Column:
    """Average-CPU class: 0 below 25%, 1 below 50%, 2 below 75%, 3 above."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.lit(0)
    for edge in CPU_CLASS_EDGES:
        out = out + (col >= F.lit(edge)).cast("int")
    return out


def vm_avgcpu_class_model(vms: DataFrame, train_end: int = TRAIN_END) -> DataFrame:
    """Predicted average-CPU class of VMs created after ``train_end`` from
    their subscription's earlier VMs, as a placement hint."""
    avg = nan_to_null("avgcpu")
    extra = {"prior_avgcpu": F.coalesce(avg, F.lit(0.0)),
             **{f"prior_class{k}": (cpu_class(avg) == k).cast("int") for k in range(4)}}
    feats = cut_lineage(_history_features(vms.withColumn("_avg", avg), extra)
                        .filter(F.col("_avg").isNotNull())
                        .withColumn("_y", cpu_class("_avg").cast("double")))
    names = [c for c in feats.columns if c.startswith("f_")]
    train = feats.filter(F.col("vmcreated") < train_end)
    test = feats.filter(F.col("vmcreated") >= train_end)
    model = _fit(_classifier(names, "_y", "multinomial"), train)
    scored = model.transform(test)
    probs = vector_to_array("probability")
    pred = F.col("prediction").cast("int")
    return scored.select("vmid", "vmcreated", F.col("_y").cast("int").alias("cpu_class"),
                         pred.alias("predicted_class"),
                         F.element_at(probs, pred + 1).alias("prob"))


def vm_cpu_pattern_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group VMs into ``k`` classes of daily CPU pattern.

    Each VM's profile is its mean average CPU in each hour of day divided by
    its overall mean (hours without readings take the mean, i.e. 1.0), plus
    its overall level; readings are reduced per VM and hour before the pivot.
    """
    hod = F.pmod(F.floor(F.col("timestamp") / F.lit(3600)), F.lit(24)).cast("int")
    a = nan_to_null("avgcpu")
    per = (readings.filter(a.isNotNull())
           .groupBy("vmid", hod.alias("h")).agg(F.sum(a).alias("s"), F.count(a).alias("n")))
    hours = list(range(24))
    wide = per.groupBy("vmid").pivot("h", hours).agg(F.first("s").alias("s"), F.first("n").alias("n"))
    total_s = sum(F.coalesce(F.col(f"{h}_s"), F.lit(0.0)) for h in hours)
    total_n = sum(F.coalesce(F.col(f"{h}_n"), F.lit(0)) for h in hours)
    prof = wide.select("vmid", total_n.alias("readings"), (total_s / total_n).alias("mean_cpu"),
                       *[F.col(f"{h}_s").alias(f"_s{h}") for h in hours],
                       *[F.col(f"{h}_n").alias(f"_n{h}") for h in hours])
    shape = [F.coalesce(F.try_divide(F.try_divide(F.col(f"_s{h}"), F.col(f"_n{h}")),
                                     F.col("mean_cpu")), F.lit(1.0)).alias(f"p{h}") for h in hours]
    prof = prof.select("vmid", "readings", "mean_cpu", *shape,
                       F.log1p("mean_cpu").alias("level"))
    asm = VectorAssembler(inputCols=[f"p{h}" for h in hours] + ["level"], outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = _fit(Pipeline(stages=[asm, km]), prof)
    out = model.transform(prof)
    peak = F.array_max(F.array(*[F.struct(F.col(f"p{h}").alias("v"), F.lit(h).alias("h"))
                                 for h in hours]))
    return out.select("vmid", F.col("cluster").cast("int").alias("cluster"),
                      F.col("readings").cast("bigint").alias("readings"), "mean_cpu",
                      peak["h"].cast("int").alias("peak_hour"),
                      peak["v"].alias("peak_to_mean"))


def run_vm_lifetime_class_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_lifetime_class_model(read_table(spark, base_dir, "vmtable"),
                                   read_table(spark, base_dir, "subscriptions"))


def run_vm_avgcpu_class_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_avgcpu_class_model(read_table(spark, base_dir, "vmtable"))


def run_vm_cpu_pattern_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_cpu_pattern_clusters(read_table(spark, base_dir, "vm_cpu_readings"))
