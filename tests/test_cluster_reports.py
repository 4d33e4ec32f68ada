"""Cluster-trace reports against their reference SQL on the stored tables."""

import pytest

from tests.conftest import assert_matches_sql
from tracelens.plans import cluster_reports as C

CASES = [
    ("events_dedup", C.run_events_dedup, C.EVENTS_DEDUP_SQL),
    ("usage_dedup", C.run_usage_dedup, C.USAGE_DEDUP_SQL),
    ("event_type_counts", C.run_event_type_counts, C.EVENT_TYPE_COUNTS_SQL),
    ("instance_lifecycle", C.run_instance_lifecycle, C.INSTANCE_LIFECYCLE_SQL),
    ("instance_scheduling_delay", C.run_instance_scheduling_delay, C.INSTANCE_SCHEDULING_DELAY_SQL),
    ("collection_cpu_usage", C.run_collection_cpu_usage, C.COLLECTION_CPU_USAGE_SQL),
    ("top_collections_by_cpu", C.run_top_collections_by_cpu, C.TOP_COLLECTIONS_BY_CPU_SQL),
    ("machine_usage_windows", C.run_machine_usage_windows, C.MACHINE_USAGE_WINDOWS_SQL),
    ("machine_hourly_load", C.run_machine_hourly_load, C.MACHINE_HOURLY_LOAD_SQL),
    ("machine_evictions_hourly", C.run_machine_evictions_hourly, C.MACHINE_EVICTIONS_HOURLY_SQL),
    ("eviction_requeue_delay", C.run_eviction_requeue_delay, C.EVICTION_REQUEUE_DELAY_SQL),
    ("request_vs_usage", C.run_request_vs_usage, C.REQUEST_VS_USAGE_SQL),
    ("instance_memory_headroom", C.run_instance_memory_headroom, C.INSTANCE_MEMORY_HEADROOM_SQL),
    ("priority_usage_and_evictions", C.run_priority_usage_and_evictions,
     C.PRIORITY_USAGE_AND_EVICTIONS_SQL),
    ("alloc_set_occupancy", C.run_alloc_set_occupancy, C.ALLOC_SET_OCCUPANCY_SQL),
    ("shard_inventory", C.run_shard_inventory, C.SHARD_INVENTORY_SQL),
    ("shard_time_order", C.run_shard_time_order, C.SHARD_TIME_ORDER_SQL),
    ("usage_interval_quarantine", C.run_usage_interval_quarantine, C.USAGE_INTERVAL_QUARANTINE_SQL),
    ("collection_runtime_cdf", C.run_collection_runtime_cdf, C.COLLECTION_RUNTIME_CDF_SQL),
    ("collection_size_cdf", C.run_collection_size_cdf, C.COLLECTION_SIZE_CDF_SQL),
    ("instance_cpu_cdf", C.run_instance_cpu_cdf, C.INSTANCE_CPU_CDF_SQL),
    ("collection_cpu_concentration", C.run_collection_cpu_concentration,
     C.COLLECTION_CPU_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, sf_dir, odd_dir, name, run, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(run(spark, base), base, sql)


def test_collection_runtimes_edge_rules(spark):
    from tracelens.plans.cluster_reports import MAX_TIME, collection_runtimes
    shard, part = "instance_events-000000000000.json.gz", "instance_events-000000000001.json.gz.part"
    rows = [
        # 1: two instances, placed at 10 and 20 s, ending at 50 and 90 s; the end repeated.
        (1, 0, "3", 10_000_000, shard), (1, 1, "3", 20_000_000, shard),
        (1, 0, "6", 50_000_000, shard), (1, 1, "5", 90_000_000, shard),
        (1, 1, "5", 90_000_000, shard),
        # 2: placed before the trace began (time 0): left out.
        (2, 0, "3", 0, shard), (2, 0, "6", 40_000_000, shard),
        # 3: evicted, placed again and still running at the end: left out.
        (3, 0, "3", 5_000_000, shard), (3, 0, "4", 8_000_000, shard),
        (3, 0, "3", 9_000_000, shard), (3, 0, "6", MAX_TIME, shard),
        # 4: evicted, placed again, then killed: kept, 1 s to 30 s.
        (4, 0, "3", 1_000_000, shard), (4, 0, "4", 2_000_000, shard),
        (4, 0, "3", 3_000_000, shard), (4, 0, "7", 30_000_000, shard),
        # 4: an instance never placed does not hold the collection open.
        (4, 1, "0", 1_000_000, shard), (4, 1, "7", 2_000_000, shard),
        # 5: its only end is in an unfinished shard file: left out.
        (5, 0, "3", 1_000_000, shard), (5, 0, "6", 9_000_000, part),
    ]
    df = spark.createDataFrame(
        rows, "collection_id bigint, instance_index bigint, type string, time bigint, "
              "shard_file string")
    got = sorted((r.collection_id, r.instances, r.run_seconds)
                 for r in collection_runtimes(df).collect())
    assert got == [(1, 2, 80.0), (4, 1, 29.0)]


def test_eviction_requeue_delay_across_chunks(spark):
    from tracelens.plans.cluster_reports import eviction_requeue_delay
    schema = ("time bigint, type string, collection_id bigint, instance_index bigint, "
              "machine_id bigint, priority bigint, resource_request struct<cpus:double,memory:double>, "
              "alloc_collection_id bigint, alloc_instance_index bigint, scheduling_class bigint, "
              "shard_file string, line_no bigint")
    shard = "instance_events-000000000000.json.gz"
    s = 1_000_000

    def ev(t, typ, inst, machine, line):
        return (t * s, typ, 7, inst, machine, 100, (0.1, 0.1), None, None, 1, shard, line)
    rows = [
        # Instance 0: evicted at 5 s, placed again at 25 s (two chunks later) on machine 9.
        ev(1, "3", 0, 8, 0), ev(5, "4", 0, 8, 1), ev(25, "3", 0, 9, 2),
        # The same eviction again at another position counts once.
        ev(5, "4", 0, 8, 3),
        # Instance 1: placed at the very time it is evicted (not after it), then at 12 s.
        ev(3, "4", 1, 5, 4), ev(3, "3", 1, 6, 5), ev(12, "3", 1, 4, 6), ev(12, "3", 1, 2, 7),
        # Instance 2: evicted and never placed again.
        ev(2, "3", 2, 1, 8), ev(4, "4", 2, 1, 9),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.instance_index, r.evict_time // s, r.evicted_from,
                  None if r.next_schedule_time is None else r.next_schedule_time // s,
                  r.rescheduled_on, r.wait_seconds)
                 for r in eviction_requeue_delay(df, chunk=10 * s).collect())
    assert got == [(0, 5, 8, 25, 9, 20.0), (1, 3, 5, 12, 2, 9.0), (2, 4, 1, None, None, None)]
