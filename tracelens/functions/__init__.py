"""Column expressions: lifetimes, bucket decoding, labels and codes."""

from tracelens.functions.columns import (
    core_seconds,
    decode_bucket,
    decode_cores,
    decode_memory,
    is_value,
    lifetime_hours,
    lifetime_seconds,
    nan_to_null,
    percent_of,
    seconds_to_hours,
)
from tracelens.functions.labels import bucket_label, event_type_name

__all__ = [
    "bucket_label", "core_seconds", "decode_bucket", "decode_cores", "decode_memory",
    "event_type_name", "is_value", "lifetime_hours", "lifetime_seconds", "nan_to_null",
    "percent_of", "seconds_to_hours",
]
