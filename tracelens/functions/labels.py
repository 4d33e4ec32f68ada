"""Fixed labels and codes of the two traces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legend labels of the decoded memory buckets (GB), in bucket order.
MEMORY_LABELS = {2: "0-2", 4: "2-4", 8: "4-8", 32: "8-32", 64: "32-64", 70: ">64"}
# Legend labels of the decoded core-count buckets, in bucket order.
CORE_LABELS = {2: "0-2", 4: "2-4", 8: "4-8", 12: "8-12", 24: "12-24", 30: ">24"}

# Valid bucket tokens of the VM table.
CORE_TOKENS = ["2", "4", "8", "12", "24", ">24"]
MEMORY_TOKENS = ["2", "4", "8", "32", "64", ">64"]

# The VM categories of the trace.
CATEGORIES = ["Delay-insensitive", "Interactive", "Unknown"]

# Instance event codes 0..10 of the cluster trace, in code order.
EVENT_TYPE_NAMES = [
    "SUBMIT", "QUEUE", "ENABLE", "SCHEDULE", "EVICT", "FAIL", "FINISH", "KILL",
    "LOST", "UPDATE_PENDING", "UPDATE_RUNNING",
]
SUBMIT, SCHEDULE, EVICT = "0", "3", "4"
TERMINAL_TYPES = ["4", "5", "6", "7", "8"]
# Codes that end a run for good: fail, finish, kill, lost.
END_TYPES = ["5", "6", "7", "8"]
# Codes after which an instance runs and holds its request: schedule, update running.
RUNNING_TYPES = ["3", "10"]


def bucket_label(bucket, labels: dict[int, str]) -> Column:
    """Label a decoded bucket by key; an unknown bucket is labelled with its number."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), b), b.cast("string"))


def event_type_name(type_col) -> Column:
    """Name of an event code given as text; null for any other value."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    pairs = []
    for code, name in enumerate(EVENT_TYPE_NAMES):
        pairs += [F.lit(str(code)), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), t)
