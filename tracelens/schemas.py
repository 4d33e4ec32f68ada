"""Declared schemas of the trace tables, raw files and flat outputs.

Every column is nullable. Times are integer seconds (VM trace) or integer
microseconds (cluster trace) and stay ``bigint``; lifetimes are fractional
hours.
"""

from __future__ import annotations

from pyspark.sql import types as T

# VM trace: headerless comma-separated files, plain or gzip.
VMTABLE_DDL = (
    "vmid string, subscriptionid string, deploymentid string, vmcreated bigint, "
    "vmdeleted bigint, maxcpu double, avgcpu double, p95maxcpu double, "
    "vmcategory string, vmcorecountbucket string, vmmemorybucket string"
)
DEPLOYMENTS_DDL = "deploymentid string, deploymentsize bigint"
SUBSCRIPTIONS_DDL = "subscriptionid string, firstvmcreated bigint, vmcount bigint"
CPU_READINGS_DDL = "timestamp bigint, vmid string, mincpu double, maxcpu double, avgcpu double"
BUCKET_DEFINITIONS_DDL = "kind string, bucket string, definition string"

# Published baseline distributions, as long tables.
BASELINE_CURVES_DDL = "curve string, bucket double, value double"
BASELINE_SHARES_DDL = "dimension string, bucket string, value double"

RESOURCE = T.StructType([
    T.StructField("cpus", T.DoubleType()),
    T.StructField("memory", T.DoubleType()),
])

# Cluster trace tables as stored, with the source position of every record.
INSTANCE_EVENTS_DDL = (
    "time bigint, type string, collection_id bigint, instance_index bigint, "
    "machine_id bigint, priority bigint, resource_request struct<cpus:double,memory:double>, "
    "alloc_collection_id bigint, alloc_instance_index bigint, scheduling_class bigint, "
    "shard_file string, line_no bigint"
)
INSTANCE_USAGE_DDL = (
    "start_time bigint, end_time bigint, collection_id bigint, instance_index bigint, "
    "machine_id bigint, average_usage struct<cpus:double,memory:double>, "
    "maximum_usage struct<cpus:double,memory:double>, assigned_memory double, "
    "page_cache_memory double, sample_rate double, shard_file string, line_no bigint"
)
MACHINE_EVENTS_DDL = (
    "time bigint, type string, machine_id bigint, capacity struct<cpus:double,memory:double>, "
    "shard_file string, line_no bigint"
)
COLLECTION_EVENTS_DDL = (
    "time bigint, type string, collection_id bigint, collection_type bigint, priority bigint, "
    "scheduling_class bigint, user string, parent_collection_id bigint, shard_file string, "
    "line_no bigint"
)

# Raw JSON Lines records. Integers are read as text and cast afterwards, so
# quoted and bare integers both survive, including ids above 2**53.
EVENTS_RAW = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("instance_index", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("resource_request", RESOURCE),
    T.StructField("alloc_collection_id", T.StringType()),
    T.StructField("alloc_instance_index", T.StringType()),
    T.StructField("scheduling_class", T.StringType()),
])
USAGE_RAW = T.StructType([
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("instance_index", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("average_usage", RESOURCE),
    T.StructField("maximum_usage", RESOURCE),
    T.StructField("assigned_memory", T.DoubleType()),
    T.StructField("page_cache_memory", T.DoubleType()),
    T.StructField("sample_rate", T.DoubleType()),
])
MACHINE_EVENTS_RAW = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("capacity", RESOURCE),
])
COLLECTION_EVENTS_RAW = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("collection_type", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("scheduling_class", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("parent_collection_id", T.StringType()),
])

# Flat outputs, in their fixed column order.
EVENTS_FLAT_COLUMNS = [
    "time", "type", "collection_id", "instance_index", "machine_id", "priority",
    "resource_request_cpus", "resource_request_memory", "alloc_collection_id",
    "alloc_instance_index",
]
USAGE_FLAT_COLUMNS = [
    "start_time", "end_time", "collection_id", "instance_index", "machine_id",
    "average_cpu", "average_memory", "maximum_cpu", "maximum_memory",
    "assigned_memory", "page_cache_memory", "sample_rate",
]
MACHINE_EVENTS_FLAT_COLUMNS = ["time", "type", "machine_id", "capacity_cpus", "capacity_memory"]
COLLECTION_EVENTS_FLAT_COLUMNS = [f.name for f in COLLECTION_EVENTS_RAW.fields]

VMTABLE_COLUMNS = [f.split()[0] for f in VMTABLE_DDL.split(", ")]

TABLE_DDL = {
    "vmtable": VMTABLE_DDL,
    "deployments": DEPLOYMENTS_DDL,
    "subscriptions": SUBSCRIPTIONS_DDL,
    "vm_cpu_readings": CPU_READINGS_DDL,
    "bucket_definitions": BUCKET_DEFINITIONS_DDL,
    "baseline_curves": BASELINE_CURVES_DDL,
    "baseline_shares": BASELINE_SHARES_DDL,
    "instance_events": INSTANCE_EVENTS_DDL,
    "instance_usage": INSTANCE_USAGE_DDL,
    "machine_events": MACHINE_EVENTS_DDL,
    "collection_events": COLLECTION_EVENTS_DDL,
}


def struct_of(ddl: str) -> T.StructType:
    """The ``StructType`` of a DDL string."""
    return T._parse_datatype_string(ddl)
