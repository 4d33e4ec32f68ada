"""Edge semantics on small rows built by the tests (all made up for the
tests): lifetime floor, missing values, bucket decoding, distinct counts with
nulls, empty input, one-sided share buckets and the banded running sum."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tracelens.functions.columns import decode_cores, lifetime_hours
from tracelens.operators.distribution import banded_running_sum, cumulative_percent, frequency_table
from tracelens.plans import vm_reports as R
from tracelens.schemas import VMTABLE_DDL

# Six made-up VMs: a zero span, a span on the floor, both open buckets, a
# negative span and a row with missing values.
VMS = [
    ("v1", "s1", "d1", 0, 0, 10.0, 1.0, 5.0, "Interactive", "2", "2"),
    ("v2", "s1", "d1", 0, 300, 20.0, 1.0, 15.0, "Interactive", "4", "8"),
    ("v3", "s1", "d2", 600, 4200, 90.0, 40.0, 80.0, "Delay-insensitive", ">24", ">64"),
    ("v4", "s2", "d3", 0, 7200, 50.0, 20.0, 15.0, "Unknown", "8", "32"),
    ("v5", "s2", "d3", 900, 600, 5.0, 2.5, 4.0, "Unknown", "2", "4"),
    ("v6", None, "d4", 0, None, 30.0, None, 25.0, None, "2", "4"),
]


@pytest.fixture()
def vms(spark):
    return spark.createDataFrame(VMS, VMTABLE_DDL)


def test_lifetime_floor_and_core_hours(vms):
    rows = R.enrich_vms(vms).orderBy("vmid").select("lifetime", "corehour").collect()
    life = [r.lifetime for r in rows]
    core = [r.corehour for r in rows]
    assert [round(x, 4) if x is not None else None for x in life] == [0.0833, 0.0833, 1.0, 2.0, 0.0833, None]
    assert [round(x, 4) if x is not None else None for x in core] == [0.1667, 0.3333, 30.0, 16.0, 0.1667, None]


def test_summary_counts_null_as_a_value(vms):
    r = R.trace_summary(vms).first()
    assert (r.vm_count, r.subscription_count, r.deployment_count) == (6, 3, 4)
    assert math.isclose(r.vm_hours, 3.25) and math.isclose(r.core_hours, 46.0 + 2 / 3)


def test_summary_of_empty_table(spark):
    r = R.trace_summary(spark.createDataFrame([], VMTABLE_DDL)).first()
    assert tuple(r) == (0, 0, 0, 0.0, 0.0)


def test_cpu_curves(spark, vms):
    curves = spark.createDataFrame([], "curve string, bucket double, value double")
    got = R.cpu_cdf_report(vms, curves).orderBy("metric", "bucket").collect()
    avg = [(r.bucket, round(r.cum_pct, 4)) for r in got if r.metric == "avg"]
    p95 = [(r.bucket, round(r.cum_pct, 4)) for r in got if r.metric == "p95"]
    assert avg == [(1.0, 40.0), (2.5, 60.0), (20.0, 80.0), (40.0, 100.0)]
    assert p95 == [(4.0, 16.6667), (5.0, 33.3333), (15.0, 66.6667), (25.0, 83.3333), (80.0, 100.0)]


def test_nan_is_dropped_from_curves(spark):
    rows = [("a", "s", "d", 0, 300, float("nan"), float("nan"), 1.0, "Unknown", "2", "2"),
            ("b", "s", "d", 0, 300, 2.0, 3.0, 1.0, "Unknown", "2", "2")]
    df = spark.createDataFrame(rows, VMTABLE_DDL)
    assert [tuple(r) for r in R.maxcpu_cdf(df).collect()] == [(2.0, 1, 100.0)]


def test_shares_and_labels(spark, vms):
    shares = spark.createDataFrame([("cores", "2", 10.0), ("cores", "4", 90.0)],
                                   "dimension string, bucket string, value double")
    got = {(r.source, r.bucket): (r.label, round(r.pct, 4))
           for r in R.core_share_report(vms, shares).collect()}
    assert got[("trace", 2)] == ("0-2", 50.0)
    assert got[("trace", 30)] == (">24", 16.6667)
    assert got[("baseline", 30)] == (">24", 0.0)
    assert got[("baseline", 4)] == ("2-4", 90.0)


def test_unknown_bucket_labelled_by_number(spark):
    rows = [("a", "s", "d", 0, 300, 1.0, 1.0, 1.0, "Unknown", "16", "2")]
    df = spark.createDataFrame(rows, VMTABLE_DDL)
    shares = spark.createDataFrame([], "dimension string, bucket string, value double")
    got = R.core_share_report(df, shares).filter("source = 'trace'").first()
    assert (got.bucket, got.label, got.pct) == (16, "16", 100.0)


def test_category_shares_keep_missing(spark, vms):
    shares = spark.createDataFrame([("category", "Interactive", 44.0), ("category", "Other", 1.0)],
                                   "dimension string, bucket string, value double")
    got = {(r.source, r.bucket): r.pct for r in R.category_share_report(vms, shares).collect()}
    assert round(got[("trace", "Delay-insensitive")], 4) == 64.2857
    assert round(got[("trace", "Interactive")], 4) == 1.0714
    assert got[("trace", "Other")] is None
    assert got[("baseline", "Unknown")] is None


def test_bad_bucket_token_fails(spark):
    df = spark.createDataFrame([(">64",)], "b string")
    with pytest.raises(Exception, match="not an integer"):
        df.select(decode_cores("b")).collect()


def test_lifetime_null_when_an_end_is_missing(spark):
    df = spark.createDataFrame([(None, 5), (5, None)], "vmcreated bigint, vmdeleted bigint")
    assert [r[0] for r in df.select(lifetime_hours()).collect()] == [None, None]


def test_deployment_cut_follows_normalising(spark):
    deps = spark.createDataFrame([("d1", 2), ("d2", 1), ("d3", 2), ("d4", 1), ("d5", 60)],
                                 "deploymentid string, deploymentsize bigint")
    curves = spark.createDataFrame([], "curve string, bucket double, value double")
    full = R.deployment_cdf_report(deps, curves).collect()
    assert [(r.bucket, round(r.cum_pct, 1)) for r in sorted(full, key=lambda r: r.bucket)] == [
        (1, 40.0), (2, 80.0), (60, 100.0)]
    cut = R.deployment_cdf_report(deps, curves, points=2).collect()
    assert max(r.cum_pct for r in cut) == 80.0
    in_range = R.deployment_cdf_in_range(deps, curves).collect()
    assert sorted(r.bucket for r in in_range) == [1, 2]


@pytest.mark.parametrize("bands", [1, 3, 64])
def test_banded_running_sum_equals_plain_window(spark, bands):
    rows = [(g, float(v), (v * 7 + g) % 5 + 1) for g in range(3) for v in range(0, 200, 3)]
    df = spark.createDataFrame(rows, "g int, v double, n long")
    got = banded_running_sum(df, "v", ["n"], ["g"], bands=bands).select(
        "g", "v", "running_n", "total_n").collect()
    expected = []
    for g in range(3):
        run = 0
        mine = sorted((v, n) for gg, v, n in rows if gg == g)
        tot = sum(n for _, n in mine)
        for v, n in mine:
            run += n
            expected.append((g, v, run, tot))
    assert_same_rows([tuple(r) for r in got], expected)


def test_cdf_does_not_depend_on_partitioning(spark):
    rows = [(float(i % 97) / 3,) for i in range(2000)]
    df = spark.createDataFrame(rows, "x double")
    a = cumulative_percent(frequency_table(df, "x")).orderBy("bucket").collect()
    b = cumulative_percent(frequency_table(df.repartition(13), "x")).orderBy("bucket").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert a[-1].cum_pct == 100.0
    assert all(x.cum_pct < y.cum_pct for x, y in zip(a, a[1:]))


def test_reports_stay_on_the_jvm(spark, vms):
    curves = spark.createDataFrame([], "curve string, bucket double, value double")
    plan = R.cpu_cdf_report(vms, curves)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan.split("Window")[-1] or "partitionBy" in plan


def test_csv_sink_quotes_and_nulls(spark, tmp_path):
    from tracelens.sources.sinks import write_csv
    # Made-up values with a quote, a comma and an empty string.
    df = spark.createDataFrame([("a\"b", None, ""), ("c,d", "x", "y")], "p string, q string, r string")
    out = str(tmp_path / "out")
    write_csv(df, out)
    text = "".join(open(f, newline="").read() for f in sorted(__import__("glob").glob(out + "/part-*.csv")))
    assert text.startswith("p,q,r\r\n")
    assert '"a""b",,""\r\n' in text and '"c,d",x,y\r\n' in text


def test_frequency_table_drops_null_group(spark):
    df = spark.createDataFrame([(1.0,), (None,), (1.0,)], "x double")
    assert [tuple(r) for r in frequency_table(df, "x").collect()] == [(1.0, 2)]
    assert F is not None
