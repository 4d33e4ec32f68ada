"""Replaying the VM trace onto physical hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import decode_cores, decode_memory
from tracelens.operators.distribution import banded_running_sum
from tracelens.plans.job_reports import tree_roots
from tracelens.session import cut_lineage
from tracelens.tables import read_table

HOST_CORES, HOST_MEMORY_GB = 64, 256
SIZE = ["cores", "memory_gb"]


def vm_demands(vms: DataFrame) -> DataFrame:
    """One row per VM that ran and has a size: its whole life and its largest reported size."""
    found = vms.groupBy("vmid").agg(
        F.min("vmcreated").alias("start_time"), F.max("vmdeleted").alias("end_time"),
        F.max(decode_cores()).alias("cores"), F.max(decode_memory()).alias("memory_gb"))
    return found.where("end_time > start_time and cores > 0 and memory_gb > 0")


def _ranked(demands: DataFrame, time: str, name: str) -> DataFrame:
    """Adds each VM's rank by ``time`` among those of its size, from 1. VMs of one moment are put in
    the order of a hash, so that even they are ranked in several tasks."""
    order = F.col(time).cast("double") + F.pmod(F.xxhash64("vmid"), F.lit(1 << 30)) / float(1 << 30)
    ranked = banded_running_sum(demands.withColumns({"_order": order, name: F.lit(1)}), "_order", [name], SIZE)
    return ranked.drop(name, "_order", f"total_{name}").withColumnRenamed(f"running_{name}", name)


def place_vms(vms: DataFrame, host_cores: int = HOST_CORES, host_memory_gb: int = HOST_MEMORY_GB) -> DataFrame:
    """Gives every VM one host for its whole life, so that no host ever holds more than it has.

    VMs of one size share hosts, which are divided into slots of that size. If at most m of them ever
    run at once, m slots do: freed slots queue up, and each VM takes the one that has been free for
    longest. So the k-th VM to start takes over from the (k - m)-th one to end, and the slot of every
    VM is that of the first in its chain of predecessors. Ranks and chains are found by distributed
    running sums and pointer jumping, not by replaying the trace in order."""
    demands = cut_lineage(vm_demands(vms))
    fits = F.least(F.floor(host_cores / F.col("cores")), F.floor(host_memory_gb / F.col("memory_gb")))
    fitting = demands.where(fits > 0)
    change = lambda time, by: fitting.select(*SIZE, F.col(time).alias("time"), F.lit(by).alias("change"))
    steps = change("start_time", 1).union(change("end_time", -1)).groupBy(*SIZE, "time").agg(F.sum("change").alias("change"))
    # One row per size and moment: no more than the trace has time steps.
    running = steps.withColumn("running", F.sum("change").over(Window.partitionBy(*SIZE).orderBy("time")))
    slots = running.groupBy(*SIZE).agg(F.max("running").alias("slots"))
    # One row per size.
    before = Window.orderBy(*SIZE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut_lineage(slots.withColumn("fits", fits).withColumn("first_host", F.coalesce(
        F.sum(F.ceil(F.col("slots") / F.col("fits"))).over(before), F.lit(0))))

    ranked = cut_lineage(_ranked(_ranked(fitting, "start_time", "started"), "end_time", "ended").join(sizes, SIZE))
    freed = ranked.select(*SIZE, F.col("vmid").alias("parent"), (F.col("ended") + F.col("slots")).alias("started"))
    parents = ranked.join(freed, [*SIZE, "started"], "left").select(F.col("vmid").alias("node"), "parent")
    first = ranked.select(F.col("vmid").alias("root"), (F.floor((F.col("started") - 1) / F.col("fits"))
                                                        + F.col("first_host")).alias("host"))
    hosts = tree_roots(parents).join(first, "root").select(F.col("node").alias("vmid"), "host")
    return demands.join(hosts, "vmid", "left").select("vmid", "start_time", "end_time", *SIZE, F.col("host").cast("bigint"))


def run_vm_host_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_vms(read_table(spark, base_dir, "vmtable"))
