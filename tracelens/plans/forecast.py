"""Forecasts of each VM's load for the coming hour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import is_value
from tracelens.session import cut_lineage
from tracelens.tables import read_table

#: The first hour (of the trace) that is forecast; the model learns from those before.
FIRST_HOUR = 480
#: CPU percent below which loads count as equally idle.
LEAST_LEVEL = 0.5
FEATURES = ["last_hour", "last_six_hours", "all_before", "same_hour_before"]


def hourly_load(readings: DataFrame) -> DataFrame:
    """(vmid, hour, actual): mean CPU per VM and hour; repeated readings count once."""
    return readings.where(is_value("avgcpu")).distinct().groupBy(
        "vmid", F.expr("timestamp div 3600").alias("hour")).agg(F.avg("avgcpu").alias("actual"))


def with_history(hours: DataFrame) -> DataFrame:
    """Hours whose hour before is known too, with means over the VM's earlier hours: the last one,
    the last six, all, and all at the same time of day. A VM has at most one row per hour here."""
    by_hour = Window.partitionBy("vmid").orderBy("hour")
    same_time = Window.partitionBy("vmid", F.col("hour") % 24).orderBy("hour")
    mean = lambda window: F.avg("actual").over(window)
    found = hours.select(
        "*", mean(by_hour.rangeBetween(-1, -1)).alias("last_hour"), mean(by_hour.rangeBetween(-6, -1)).alias("last_six_hours"),
        mean(by_hour.rangeBetween(Window.unboundedPreceding, -1)).alias("all_before"),
        mean(same_time.rangeBetween(Window.unboundedPreceding, -1)).alias("same_time"))
    return found.where("last_hour is not null").select(
        "vmid", "hour", "actual", *FEATURES[:3], F.coalesce("same_time", "all_before").alias(FEATURES[3]))


def forecast_load(readings: DataFrame, first_hour: int = FIRST_HOUR) -> DataFrame:
    """(vmid, hour, actual, forecast) for hours from ``first_hour`` on whose hour before has readings.

    A linear model over the VM's own history, learnt from earlier hours of all VMs, weighs recent
    against long-term load. A VM's load varies about in proportion to its level, so errors count
    relative to that, and there is no constant that would lift idle VMs. With nothing to learn from,
    the forecast is the VM's mean so far."""
    hours = cut_lineage(with_history(hourly_load(readings)))
    earlier, later = hours.where(F.col("hour") < first_hour), hours.where(F.col("hour") >= first_hour)
    if earlier.isEmpty():
        guess = later.withColumn("guess", F.col("all_before"))
    else:
        weighted = earlier.withColumn("weight", 1 / (F.col("all_before") + LEAST_LEVEL) ** 2)
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(labelCol="actual", predictionCol="guess", weightCol="weight", fitIntercept=False,
                             regParam=1e-4, solver="normal")]).fit(weighted)
        guess = model.transform(later)
    return guess.select("vmid", "hour", "actual", F.least(F.greatest("guess", F.lit(0.0)), F.lit(100.0)).alias("forecast"))


def run_vm_cpu_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_load(read_table(spark, base_dir, "vm_cpu_readings"))
