"""Learned placement hints: output shape, held-out scoring and the as-of
subscription history they are built on."""

import pandas as pd
import pytest

from tests.conftest import assert_same_rows
from tracelens.plans import models as M
from tracelens.tables import read_table


def test_subscription_history_matches_brute_force(spark):
    # Made-up VM rows for the test: two subscriptions, a deletion at the same
    # second as a creation (not "before"), a VM never deleted.
    rows = [("a", "s1", 0, 100), ("b", "s1", 50, 200), ("c", "s1", 100, 400),
            ("d", "s1", 300, None), ("e", "s2", 10, 20), ("f", "s2", 20, 30),
            ("g", "s1", 500, 600)]
    df = spark.createDataFrame(rows, "vmid string, subscriptionid string, vmcreated bigint, vmdeleted bigint")
    got = (M.subscription_history(df, {"span": span_expr()}).select("vmid", "prior_vms", "span")
           .toPandas())
    pdf = pd.DataFrame(rows, columns=["vmid", "subscriptionid", "vmcreated", "vmdeleted"])
    expected = []
    for r in pdf.itertuples():
        prior = pdf[(pdf.subscriptionid == r.subscriptionid) & pdf.vmdeleted.notna()
                    & (pdf.vmdeleted < r.vmcreated)]
        expected.append((r.vmid, len(prior), float((prior.vmdeleted - prior.vmcreated).sum())))
    assert_same_rows([(a, int(b), float(c)) for a, b, c in got.itertuples(index=False)], expected)


def span_expr():
    from pyspark.sql import functions as F
    return F.col("vmdeleted") - F.col("vmcreated")


def test_lifetime_model_scores_every_test_row(spark, sf_dir):
    vms = read_table(spark, sf_dir, "vmtable").toPandas()
    life = (vms.vmdeleted - vms.vmcreated).clip(lower=300)
    labelled = vms[life.notna() & (vms.vmdeleted != 2_591_700) & (vms.vmcreated >= 1_728_000)]
    got = M.run_vm_lifetime_class_model(spark, sf_dir).toPandas()
    assert len(got) == len(labelled)
    assert got.prob.between(0, 1).all()
    assert (got.long_pred == (got.prob >= 0.5)).all()
    expected_long = (life[labelled.index] >= 86_400).tolist()
    assert sorted(got.long.tolist()) == sorted(expected_long)


def test_cpu_class_model_and_clusters(spark, sf_dir):
    c = M.run_vm_avgcpu_class_model(spark, sf_dir).toPandas()
    assert c.predicted_class.between(0, 3).all() and c.prob.between(0, 1).all()
    k = M.run_vm_cpu_pattern_clusters(spark, sf_dir).toPandas()
    readings = read_table(spark, sf_dir, "vm_cpu_readings").toPandas()
    with_values = readings[readings.avgcpu.notna()].vmid.nunique()
    assert len(k) == with_values and k.cluster.between(0, 3).all()
    assert k.peak_hour.between(0, 23).all()


@pytest.mark.parametrize("value,expected", [(0.0, 0), (24.99, 0), (25.0, 1), (74.9, 2), (100.0, 3)])
def test_cpu_class_edges(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(M.cpu_class("v").alias("c")).first()["c"] == expected
