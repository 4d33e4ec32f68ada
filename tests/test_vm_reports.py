"""VM-trace reports against their reference SQL on the stored test tables."""

import pytest


def test_lifetime_survival_counts_censoring(spark):
    from tracelens.plans.vm_reports import TRACE_END, vm_lifetime_survival
    h = 3600
    rows = [
        # (vmcreated, vmdeleted): two end in hour 0 (one with a negative span), one in hour 2.
        (300, 600), (900, 600), (300, 300 + 2 * h + 60),
        # Still running at the end of the trace: at risk, never a death.
        (TRACE_END - 2 * h - 60, TRACE_END), (TRACE_END - 10, TRACE_END),
        # Left out: running at the start, or no deletion time.
        (0, 5 * h), (600, None),
    ]
    df = spark.createDataFrame(rows, "vmcreated bigint, vmdeleted bigint")
    got = [(r.hour, r.at_risk, r.deaths, r.censored, round(r.survival, 12))
           for r in vm_lifetime_survival(df).orderBy("hour").collect()]
    # Hour 0: five at risk, two deaths and the short censored VM; hour 2: the other two.
    s0 = 1 - 2 / 5
    assert got == [(0, 5, 2, 1, round(s0, 12)), (2, 2, 1, 1, round(s0 * (1 - 1 / 2), 12))]
