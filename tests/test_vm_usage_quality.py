"""Core-hour accounting, reconciliation and quality checks against their
reference SQL on the stored tables."""

import pytest

from tests.conftest import assert_matches_sql
from tracelens.plans import quality as Q
from tracelens.plans import reconcile as RC
from tracelens.plans import vm_usage as U

CASES = [
    ("core_hours_by_subscription", U.run_core_hours_by_subscription, U.CORE_HOURS_BY_SUBSCRIPTION_SQL),
    ("top_subscriptions_by_core_hours", U.run_top_subscriptions_by_core_hours,
     U.TOP_SUBSCRIPTIONS_BY_CORE_HOURS_SQL),
    ("core_hours_rollup", U.run_core_hours_rollup, U.CORE_HOURS_ROLLUP_SQL),
    ("vm_concurrency_timeline", U.run_vm_concurrency_timeline, U.VM_CONCURRENCY_TIMELINE_SQL),
    ("peak_core_demand_by_category", U.run_peak_core_demand_by_category,
     U.PEAK_CORE_DEMAND_BY_CATEGORY_SQL),
    ("vm_arrivals_hourly", U.run_vm_arrivals_hourly, U.VM_ARRIVALS_HOURLY_SQL),
    ("subscription_growth_daily", U.run_subscription_growth_daily, U.SUBSCRIPTION_GROWTH_DAILY_SQL),
    ("utilisation_by_lifetime_class", U.run_utilisation_by_lifetime_class,
     U.UTILISATION_BY_LIFETIME_CLASS_SQL),
    ("deployment_lifetime_spread", U.run_deployment_lifetime_spread,
     U.DEPLOYMENT_LIFETIME_SPREAD_SQL),
    ("vm_cpu_demand_timeline", U.run_vm_cpu_demand_timeline, U.VM_CPU_DEMAND_TIMELINE_SQL),
    ("subscription_cpu_consistency", U.run_subscription_cpu_consistency,
     U.SUBSCRIPTION_CPU_CONSISTENCY_SQL),
    ("subscription_concentration", U.run_subscription_concentration,
     U.SUBSCRIPTION_CONCENTRATION_SQL),
    ("deployment_reconcile", RC.run_deployment_reconcile, RC.DEPLOYMENT_RECONCILE_SQL),
    ("subscription_reconcile", RC.run_subscription_reconcile, RC.SUBSCRIPTION_RECONCILE_SQL),
    ("vm_duplicate_report", Q.run_vm_duplicate_report, Q.VM_DUPLICATE_REPORT_SQL),
    ("vm_table_validate", Q.run_vm_table_validate, Q.VM_TABLE_VALIDATE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, name, run, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(run(spark, base), base, sql)
