"""Runs of both traces against reference SQL."""

import pytest

from tests.conftest import assert_matches_sql
from tracelens.plans import workload_runs as W


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_runs_match_sql(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(W.run_workload_runs(spark, base), base, W.WORKLOAD_RUNS_SQL)
