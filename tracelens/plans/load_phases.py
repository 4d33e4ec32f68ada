"""Phases of steady load in the lives of VMs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tracelens.plans.forecast import hourly_load
from tracelens.tables import read_table

PENALTY = 100.0


def best_cuts(load: np.ndarray, penalty: float) -> list[int]:
    """First positions of the phases with the least squared error plus ``penalty`` for each phase.

    The best way to cut the first n hours ends with some last phase after the best way to cut the hours
    before it. Hours from which a last phase can't be best any more are dropped along the way, so a
    series with changes takes time in proportion to its length."""
    sums = np.concatenate([[0.0], np.cumsum(load - load.mean())])
    squares = np.concatenate([[0.0], np.cumsum((load - load.mean()) ** 2)])
    best, last = np.zeros(len(load) + 1), np.zeros(len(load) + 1, int)
    starts = np.zeros(1, int)
    for end in range(1, len(load) + 1):
        error = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(error, 0)
        least = total.argmin()
        best[end], last[end] = total[least] + penalty, starts[least]
        starts = np.append(starts[total <= best[end]], end)
    cuts, end = [], len(load)
    while end:
        end = last[end]
        cuts.append(int(end))
    return cuts[::-1]


def load_phases(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(vmid, phase, first_hour, last_hour, hours, mean_load): each VM's hours with readings, cut into
    phases of steady mean CPU. A VM has one row per hour here, so its series is short."""

    def cut(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour")
        starts = best_cuts(hours["actual"].to_numpy(), penalty)
        size = np.diff([*starts, len(hours)])
        hour, load = hours["hour"].to_numpy(), hours["actual"].to_numpy()
        return pd.DataFrame({
            "vmid": hours["vmid"].iloc[0], "phase": np.arange(1, len(starts) + 1), "first_hour": hour[starts],
            "last_hour": hour[np.add(starts, size) - 1], "hours": size, "mean_load": np.add.reduceat(load, starts) / size})

    return hourly_load(readings).groupBy("vmid").applyInPandas(
        cut, "vmid string, phase bigint, first_hour bigint, last_hour bigint, hours bigint, mean_load double")


def run_vm_load_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_phases(read_table(spark, base_dir, "vm_cpu_readings"))
