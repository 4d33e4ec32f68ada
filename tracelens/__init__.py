"""Spark-native analytics for public cloud workload traces.

The library reads a VM trace (VM table, deployments, subscriptions, 5-minute
CPU readings) and a sharded, nested cluster trace (instance events and usage),
flattens and loads shards incrementally, derives lifetimes and core-hours, and
computes trace totals, exact cumulative distributions and resource shares that
can be set beside published baseline distributions.

Every operation is a lazy DataFrame transformation; nothing collects trace rows
to the Spark driver, so the same calls run on a sample or on a whole trace.
"""

__version__ = "0.1.0"
