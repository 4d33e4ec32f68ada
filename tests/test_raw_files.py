"""Readers and writers over small files written by hand for these tests."""

import gzip
import os

import pandas
import pytest
from pyspark.errors import StreamingQueryException

from tracelens.plans import vm_reports, vm_usage
from tracelens.plans.approx import approx_distinct_counts
from tracelens.sources import shards, vm_files
from tracelens.streaming import ingest, state_tables


def _write_shard(folder, number, text):
    with open(os.path.join(folder, shards.shard_name(shards.EVENTS, number)), "wb") as out:
        out.write(gzip.compress(text.encode()) if text else b"")


def test_doubled_quotes_blank_lines_and_crlf(spark, tmp_path):
    path = tmp_path / "definitions.csv"
    path.write_bytes(b'cores,2,"up to ""two"", or fewer"\r\n\r\n"memory","4",plain\r\n')
    rows = vm_files.read_bucket_definitions(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("cores", "2", 'up to "two", or fewer'), ("memory", "4", "plain")]


def test_sample_stops_before_a_damaged_line(spark, tmp_path):
    lines = [f'{{"time": "{k}", "type": "0", "collection_id": "1", "instance_index": "{k}"}}' for k in range(5)]
    _write_shard(tmp_path, 0, "\n".join([*lines, "{damaged"]) + "\n")
    rows = shards.sample_shard(spark, str(tmp_path), shards.EVENTS, n=3).collect()
    assert [r["instance_index"] for r in rows] == [0, 1, 2]


def test_an_empty_shard_ends_the_scan(spark, tmp_path):
    line = '{"time": "1", "type": "0", "collection_id": "1", "instance_index": "0"}\n'
    for number, text in enumerate([line, "", line]):
        _write_shard(tmp_path, number, text)
    assert shards.present_prefix(spark, str(tmp_path), shards.EVENTS, 5) == 1


def test_frequency_file_has_a_header_and_ascending_sizes(spark, tmp_path):
    sizes = spark.createDataFrame([("a", 30), ("b", 4), ("c", 4), ("d", None)], "deploymentid string, deploymentsize bigint")
    vm_reports.export_deployment_frequency(sizes, str(tmp_path / "out"))
    [part] = [p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-")]
    assert part.read_text() == "bucket\tFreq\n4\t2\n30\t1\n"


def test_vm_without_creation_time_never_runs(spark):
    vms = spark.createDataFrame([(None, 900, "2"), (300, 900, "2")], "vmcreated bigint, vmdeleted bigint, vmcorecountbucket string")
    running = {r["slot"]: r["running_vms"] for r in vm_usage.vm_concurrency_timeline(vms, 1200).collect()}
    assert running == {0: 0, 300: 1, 600: 1, 900: 0, 1200: 0}


def test_empty_ids_are_counted(spark):
    vms = spark.createDataFrame([("", "s", "d", "x"), ("a", "s", None, "x")],
                                "vmid string, subscriptionid string, deploymentid string, vmcategory string")
    total = next(r for r in approx_distinct_counts(vms).collect() if "ALL" in tuple(r))
    assert (total["vms"], total["subscriptions"], total["deployments"]) == (2, 1, 1)


def _event(number):
    return f'{{"time": "{number}", "type": "0", "collection_id": {number}, "instance_index": "0"}}\n'


def test_shards_are_scanned_once_with_their_lines(spark, tmp_path):
    for number in range(3):
        _write_shard(tmp_path, number, "".join(_event(10 * number + k) for k in range(4)))
    found = shards.scan_shards(spark, str(tmp_path), shards.EVENTS)
    assert sorted((r["shard"], r["line_no"], r["collection_id"]) for r in found.collect()) == [
        (n, k, 10 * n + k) for n in range(3) for k in range(4)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan json") == 3 and "Exchange" not in plan and "Join" not in plan


def test_ingest_resumes_after_a_failed_batch(spark, tmp_path, monkeypatch):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    os.mkdir(landing)
    run = lambda: sorted((r["shard_file"], r["line_no"], r["time"]) for r in ingest.ingest_shards(
        spark, landing, shards.EVENTS, out, checkpoint, max_files_per_trigger=1).collect())
    assert run() == []
    for number in range(3):
        _write_shard(landing, number, _event(number) * 2)
    (tmp_path / "landing" / (shards.shard_name(shards.EVENTS, 7) + ".part")).write_bytes(b"unfinished")
    expected = lambda n: [(shards.shard_name(shards.EVENTS, k), line, k) for k in range(n) for line in range(2)]

    read, calls = ingest.read_landed, []

    def stop_in_second_batch(batch, table):
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return read(batch, table)

    monkeypatch.setattr(ingest, "read_landed", stop_in_second_batch)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ingest, "read_landed", read)
    assert run() == expected(3)
    _write_shard(landing, 3, _event(3) * 2)
    assert run() == expected(4) == run()


def test_stream_state_has_more_partitions_for_larger_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_tables, "BYTES_PER_PARTITION", 400, raising=False)
    rows = [f"{300 * k},vm{k % 9},1.5,2.5,{k % 4}.0\n" for k in range(200)]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "readings.csv").write_text("".join(rows + rows[:50]))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = state_tables.readings_stream_ingest(spark, f"{tmp_path}/files", f"{tmp_path}/work").collect()
    assert sorted((r["timestamp"], r["copies"]) for r in found) == [(300 * k, 1 + (k < 50)) for k in range(200)]
    partitions = [p for p in (tmp_path / "work/checkpoints/readings/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) >= len("".join(rows)) / 400 > int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
