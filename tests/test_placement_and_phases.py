"""Host placement and load phases against their laws and a direct search."""

import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from tracelens.plans import host_placement, load_phases
from tracelens.tables import read_table


def busiest(rows: pd.DataFrame, value: str) -> int:
    """The most of ``value`` held at once; what ends is gone before what starts then."""
    steps = pd.concat([pd.DataFrame({"t": rows["start_time"], "v": rows[value]}),
                       pd.DataFrame({"t": rows["end_time"], "v": -rows[value]})])
    return int(steps.groupby("t")["v"].sum().sort_index().cumsum().max())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_hosts_are_never_overfilled(spark, size):
    vms = read_table(spark, os.path.join(data_root(), size), "vmtable")
    placed = host_placement.place_vms(vms).toPandas()
    assert placed["vmid"].is_unique and len(placed) == host_placement.vm_demands(vms).count()
    assert placed["host"].notna().all()
    for _, rows in placed.groupby("host"):
        assert busiest(rows, "cores") <= 64 and busiest(rows, "memory_gb") <= 256
    needed = 0
    for (cores, memory), rows in placed.assign(one=1).groupby(["cores", "memory_gb"]):
        needed += -(-busiest(rows, "one") // min(64 // cores, 256 // memory))
    assert placed["host"].nunique() <= needed


def test_vms_larger_than_a_host_get_none(spark, sf_dir):
    vms = read_table(spark, sf_dir, "vmtable")
    placed = host_placement.place_vms(vms, host_cores=4).toPandas()
    assert (placed["host"].isna() == (placed["cores"] > 4)).all() and placed["host"].notna().any()
    assert host_placement.place_vms(vms.limit(0)).count() == 0


def test_phases_have_the_least_total():
    rng = np.random.default_rng(12)
    error = lambda part: ((part - part.mean()) ** 2).sum()
    for _ in range(60):
        load = np.repeat(rng.uniform(0, 60, 3), rng.integers(1, 4, 3)) + rng.normal(0, 4, 1)
        load = load + rng.normal(0, 3, len(load))
        total = lambda cuts: sum(error(p) for p in np.split(load, cuts)) + 100 * (len(cuts) + 1)
        every = [total(list(c)) for n in range(len(load)) for c in combinations(range(1, len(load)), n)]
        assert total(load_phases.best_cuts(load, 100)[1:]) == pytest.approx(min(every))


def test_phases_cover_each_vm(spark, sf_dir):
    readings = read_table(spark, sf_dir, "vm_cpu_readings")
    found = load_phases.load_phases(readings, penalty=5).toPandas().sort_values(["vmid", "phase"])
    hours = load_phases.hourly_load(readings).toPandas()
    assert found.groupby("vmid")["hours"].sum().to_dict() == hours.groupby("vmid").size().to_dict()
    assert (found["phase"] == found.groupby("vmid").cumcount() + 1).all() and found["phase"].max() > 1
    row = found[found["phase"] == 2].iloc[0]
    inside = hours[(hours["vmid"] == row["vmid"]) & hours["hour"].between(row["first_hour"], row["last_hour"])]
    assert len(inside) == row["hours"] and inside["actual"].mean() == pytest.approx(row["mean_load"])
    assert load_phases.load_phases(readings.limit(0)).count() == 0
