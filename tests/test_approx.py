"""Approximate summaries checked against exact answers within their bounds."""

import math

import pandas as pd
import pytest

from tracelens.plans import approx as A
from tracelens.tables import read_table


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cpu_percentiles_within_rank_error(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    vms = read_table(spark, base, "vmtable").toPandas()
    got = A.run_approx_cpu_percentiles(spark, base).toPandas()
    for metric, col in [("avg", "avgcpu"), ("p95", "p95maxcpu"), ("max", "maxcpu")]:
        vals = sorted(v for v in vms[col] if v is not None and not math.isnan(v))
        n = len(vals)
        rows = got[got.metric == metric].sort_values("p")
        assert list(rows.p) == list(range(1, 100))
        assert list(rows.value) == sorted(rows.value)
        for p, v in zip(rows.p, rows.value):
            target = math.ceil(p * n / 100)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_distinct_counts_within_error(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    vms = read_table(spark, base, "vmtable").toPandas()
    got = A.run_approx_distinct_counts(spark, base).toPandas().set_index("vmcategory")
    groups = {c: g for c, g in vms.groupby("vmcategory")}
    groups["ALL"] = vms
    assert set(got.index) == set(groups)
    for cat, g in groups.items():
        for out, col in [("vms", "vmid"), ("subscriptions", "subscriptionid"),
                         ("deployments", "deploymentid")]:
            exact = g[col].dropna().nunique()
            est = got.loc[cat, out]
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_machine_quantiles_within_rank_error(spark, sf_dir):
    usage = read_table(spark, sf_dir, "instance_usage").toPandas()
    usage = usage[usage.shard_file.str.endswith(".json.gz")]
    usage = usage.assign(cpu=usage.average_usage.map(lambda s: None if s is None else s["cpus"]))
    usage = usage[usage.machine_id.notna() & usage.cpu.notna()]
    got = A.run_approx_machine_cpu_quantiles(spark, sf_dir).toPandas().set_index("machine_id")
    assert len(got) == usage.machine_id.nunique()
    for m, g in usage.groupby("machine_id"):
        vals = sorted(g.cpu)
        n = len(vals)
        assert got.loc[m, "records"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got.loc[m, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_heavy_collections(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    usage = read_table(spark, base, "instance_usage").toPandas()
    usage = usage[usage.shard_file.str.endswith(".json.gz")]
    n = len(usage)
    true = usage.groupby("collection_id").size()
    got = A.run_approx_heavy_collections(spark, base).toPandas().set_index("collection_id")
    for c, t in true.items():
        if t >= 0.01 * n:
            assert c in got.index
        if t < 0.005 * n:
            assert c not in got.index
    for c, est in got.est_rows.items():
        assert abs(est - true[c]) <= 0.005 * n
