"""CPU-reading reports against their reference SQL on the stored tables."""

import pandas as pd
import pytest

from tests.conftest import assert_matches_sql, assert_same_rows
from tracelens.plans import readings_reports as RR

CASES = [
    ("readings_dedup", RR.run_readings_dedup, RR.READINGS_DEDUP_SQL),
    ("readings_orphans", RR.run_readings_orphans, RR.READINGS_ORPHANS_SQL),
    ("readings_outside_lifetime", RR.run_readings_outside_lifetime, RR.READINGS_OUTSIDE_LIFETIME_SQL),
    ("readings_gap_report", RR.run_readings_gap_report, RR.READINGS_GAP_REPORT_SQL),
    ("readings_vm_stats", RR.run_readings_vm_stats, RR.READINGS_VM_STATS_SQL),
    ("vm_summary_consistency", RR.run_vm_summary_consistency, RR.VM_SUMMARY_CONSISTENCY_SQL),
    ("readings_hourly_profile", RR.run_readings_hourly_profile, RR.READINGS_HOURLY_PROFILE_SQL),
    ("vm_rolling_peak", RR.run_vm_rolling_peak, RR.VM_ROLLING_PEAK_SQL),
    ("readings_vs_table_avgcpu_cdf", RR.run_readings_vs_table_avgcpu_cdf,
     RR.READINGS_VS_TABLE_AVGCPU_CDF_SQL),
    ("vm_idle_share_cdf", RR.run_vm_idle_share_cdf, RR.VM_IDLE_SHARE_CDF_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, name, run, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(run(spark, base), base, sql)


def _ewma_brute_force(pdf: pd.DataFrame, alpha: float) -> list[tuple]:
    """The recurrence written out row by row."""
    pdf = pdf[pdf["avgcpu"].notna()]
    pts = pdf.groupby(["vmid", "timestamp"], as_index=False)["avgcpu"].mean()
    out = []
    for vmid, g in pts.sort_values(["vmid", "timestamp"]).groupby("vmid"):
        s = None
        for ts, x in zip(g["timestamp"], g["avgcpu"]):
            s = x if s is None else alpha * x + (1 - alpha) * s
            out.append((vmid, int(ts), float(x), float(s)))
    return out


@pytest.mark.parametrize("alpha", [0.5, 0.9])
def test_ewma_matches_brute_force(spark, odd_dir, alpha):
    from tracelens.tables import read_table
    readings = read_table(spark, odd_dir, "vm_cpu_readings")
    got = RR.vm_cpu_ewma(readings, alpha).toPandas()
    expected = _ewma_brute_force(readings.toPandas(), alpha)
    cols = ["vmid", "timestamp", "avgcpu", "smoothed"]
    assert_same_rows([tuple(r) for r in got[cols].itertuples(index=False, name=None)], expected)
