"""Column expressions shared by the VM-trace reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifetime floor in seconds: spans shorter than one 5-minute slot, zero or
# negative, count as one slot.
LIFETIME_FLOOR_SECONDS = 300
SECONDS_PER_HOUR = 3600

# Open top buckets of the VM table and the numbers they stand for.
CORES_OPEN_TOKEN, CORES_OPEN_VALUE = ">24", 30
MEMORY_OPEN_TOKEN, MEMORY_OPEN_VALUE = ">64", 70


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL, so sums and means skip it as pandas does."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_value(c) -> Column:
    """True for a present, non-NaN double."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def lifetime_seconds(created="vmcreated", deleted="vmdeleted",
                     floor: int = LIFETIME_FLOOR_SECONDS) -> Column:
    """``max(deleted - created, floor)`` as bigint; null when either time is null.

    ``greatest`` skips nulls, so the span is guarded explicitly.
    """
    span = _col(deleted) - _col(created)
    return F.when(span.isNotNull(), F.greatest(span, F.lit(floor).cast("bigint")))


def lifetime_hours(created="vmcreated", deleted="vmdeleted",
                   floor: int = LIFETIME_FLOOR_SECONDS) -> Column:
    """Lifetime in hours with the 300-second floor."""
    return lifetime_seconds(created, deleted, floor) / F.lit(SECONDS_PER_HOUR)


def decode_bucket(c, open_token: str, open_value: int) -> Column:
    """Decode a bucket token to an integer.

    The open token becomes ``open_value``; any other token must be an integer,
    and the job fails on one that is not. Null stays null.
    """
    c = _col(c)
    as_int = c.try_cast("int")
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == F.lit(open_token), F.lit(open_value))
        .otherwise(F.coalesce(
            as_int,
            F.raise_error(F.concat(F.lit("bucket token is not an integer: "), c)).cast("int"),
        ))
    )


def decode_cores(c="vmcorecountbucket") -> Column:
    return decode_bucket(c, CORES_OPEN_TOKEN, CORES_OPEN_VALUE)


def decode_memory(c="vmmemorybucket") -> Column:
    return decode_bucket(c, MEMORY_OPEN_TOKEN, MEMORY_OPEN_VALUE)


def core_seconds(created="vmcreated", deleted="vmdeleted",
                 cores_token="vmcorecountbucket") -> Column:
    """Floored lifetime in seconds times decoded cores, as an exact bigint.

    Sums of core-hours are taken over these integers and divided once, so the
    totals do not depend on the order rows are added in.
    """
    return lifetime_seconds(created, deleted) * decode_cores(cores_token).cast("bigint")


def seconds_to_hours(total) -> Column:
    """An integer sum of seconds as hours; an empty sum is 0."""
    return F.coalesce(_col(total), F.lit(0)).cast("double") / F.lit(SECONDS_PER_HOUR)


def percent_of(part, whole) -> Column:
    """``part / whole * 100``; null when the whole is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
