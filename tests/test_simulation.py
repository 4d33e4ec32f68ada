"""Lifetime models, synthetic traces and load forecasts against direct computations and error bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tracelens.plans import forecast, simulation
from tracelens.tables import read_table

VM = ("vmid string, subscriptionid string, deploymentid string, vmcreated long, vmdeleted long, maxcpu double, "
      "avgcpu double, p95maxcpu double, vmcategory string, vmcorecountbucket string, vmmemorybucket string")


def direct_fit(times, ended):
    """Shape and scale by bisection of the likelihood equation."""
    t, low, high = times / times.max(), 1e-3, 1e3
    for _ in range(200):
        k = math.sqrt(low * high)
        power = t ** k
        excess = (power * np.log(t)).sum() / power.sum() - 1 / k - np.log(t[ended]).mean()
        low, high = (low, k) if excess > 0 else (k, high)
    return k, times.max() * ((t ** k).sum() / ended.sum()) ** (1 / k)


def test_weibull_matches_direct_fit(spark):
    rng, rows, expected = np.random.default_rng(9), [], {}
    for name, shape in [("steep", 3.0), ("flat", 0.4), (None, 1.0)]:
        seconds = np.maximum((rng.weibull(shape, 400) * 200_000).astype(int), 1)
        created = rng.integers(1, 2_000_000, 400)
        deleted = np.minimum(created + seconds, simulation.TRACE_END)
        rows += [(name, int(c), int(d)) for c, d in zip(created, deleted)]
        expected[name] = direct_fit(np.maximum(deleted - created, 300) / 3600, deleted < simulation.TRACE_END)
    rows += [("one", 5, 4000), ("running", 5, 2_591_700), ("running", 9, 2_591_700), ("one", 0, 9), ("one", 7, None)]
    table = spark.createDataFrame(rows, "vmcategory string, vmcreated long, vmdeleted long")
    found = {r["vmcategory"]: r for r in simulation.weibull_fit(table).collect()}
    for name, (shape, scale) in expected.items():
        assert found[name]["shape"] == pytest.approx(shape, rel=1e-8)
        assert found[name]["scale_hours"] == pytest.approx(scale, rel=1e-8)
        assert found[name]["mean_hours"] == pytest.approx(scale * math.gamma(1 + 1 / shape), rel=1e-8)
    assert tuple(found["one"]) == ("one", 1, 1, None, None, None)
    assert tuple(found["running"]) == ("running", 2, 0, None, None, None)
    assert simulation.weibull_fit(table.limit(0)).count() == 0


def largest_gap(a, b):
    """Largest difference between two cumulative distributions."""
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_synthetic_trace_keeps_distributions(spark, size):
    vms = read_table(spark, os.path.join(data_root(), size), "vmtable")
    made = simulation.synthesise_vms(vms, per_group=300)
    again = simulation.synthesise_vms(vms.repartition(7, "avgcpu"), per_group=300)
    real, new = vms.where(simulation.is_clean()).toPandas(), made.toPandas()
    assert sorted(new["vmid"]) == sorted(r["vmid"] for r in again.select("vmid").collect())
    assert made.exceptAll(again).isEmpty()
    assert new["vmid"].is_unique and not set(new["vmid"]) & set(real["vmid"])
    assert ((new["vmdeleted"] > new["vmcreated"]) & (new["avgcpu"] <= new["p95maxcpu"]) & (new["p95maxcpu"] <= new["maxcpu"])).all()
    assert (new["vmcreated"] % 300 == 0).all() and (new["vmdeleted"] % 300 == 0).all()
    assert new["vmcreated"].min() >= 0 and new["vmdeleted"].max() <= simulation.TRACE_END
    for table in (real, new):
        table["lifetime"] = table["vmdeleted"] - table["vmcreated"]
        for c in ("vmcorecountbucket", "vmmemorybucket"):
            table[c] = table[c].str.replace(">", "9").astype(int)
    for name, part in real.groupby("vmcategory"):
        own = new[new["vmcategory"] == name]
        assert len(own) == 2 * len(part)
        for c in ["vmcreated", "lifetime", "avgcpu", "p95maxcpu", "maxcpu", "vmcorecountbucket", "vmmemorybucket"]:
            assert largest_gap(part[c].to_numpy(), own[c].to_numpy()) <= 0.05 + 2 / math.sqrt(len(part)), (name, c)


def test_other_seeds_give_other_traces(spark, sf_dir):
    vms = read_table(spark, sf_dir, "vmtable")
    one, two = (simulation.synthesise_vms(vms, factor=1, seed=s) for s in (1, 2))
    assert one.count() == two.count() and one.join(two, "vmid").isEmpty()
    assert simulation.synthesise_vms(vms.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_the_last_hour(spark, size):
    readings = read_table(spark, os.path.join(data_root(), size), "vm_cpu_readings")
    found = forecast.forecast_load(readings)
    hours = forecast.hourly_load(readings)
    before = hours.select("vmid", (F.col("hour") + 1).alias("hour"), F.col("actual").alias("repeated"))
    expected = hours.where("hour >= 480").join(before, ["vmid", "hour"])
    both = found.join(before, ["vmid", "hour"]).toPandas()
    assert len(both) == expected.count() == found.count()
    assert both["forecast"].between(0, 100).all()
    error = (both["forecast"] - both["actual"]).abs().mean()
    assert error <= 0.9 * (both["repeated"] - both["actual"]).abs().mean()


def test_forecast_ignores_the_future(spark, sf_dir):
    readings = read_table(spark, sf_dir, "vm_cpu_readings")
    whole = {(r["vmid"], r["hour"]): r["forecast"] for r in forecast.forecast_load(readings).collect()}
    cut = forecast.forecast_load(readings.where("timestamp < 550 * 3600")).collect()
    assert cut and all(whole[r["vmid"], r["hour"]] == pytest.approx(r["forecast"], rel=1e-9) for r in cut)
    late = forecast.forecast_load(readings.where("timestamp >= 480 * 3600"))
    assert late.count() > 0 and late.where("forecast is null").isEmpty()
    assert forecast.forecast_load(readings.limit(0)).count() == 0
