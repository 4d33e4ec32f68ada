"""Placement reports against their reference SQL."""

import bisect

import numpy as np
import pytest

from tests.conftest import assert_matches_sql
from tracelens.plans import placement_reports as P

CASES = [
    (P.run_usage_placement_audit, P.USAGE_PLACEMENT_AUDIT_SQL),
    (P.run_machine_outage_impact, P.MACHINE_OUTAGE_IMPACT_SQL),
    (P.run_collection_rightsizing, P.COLLECTION_RIGHTSIZING_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, run, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(run(spark, base), base, sql)
