"""Setting a trace distribution beside a published baseline.

Trace and baseline are never joined on floating-point buckets: curves are
stacked (each keeps its own buckets), and shares are aligned over the union of
their buckets. Share tables hold one row per bucket, so they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACE, BASELINE = "trace", "baseline"


def overlay(trace: DataFrame, baseline: DataFrame, columns: list[str]) -> DataFrame:
    """Tag two curves with their source and stack them."""
    return (trace.select(F.lit(TRACE).alias("source"), *columns)
            .unionByName(baseline.select(F.lit(BASELINE).alias("source"), *columns)))


def align_shares(trace: DataFrame, baseline: DataFrame, bucket: str = "bucket",
                 pct: str = "pct", fill: float | None = 0.0) -> DataFrame:
    """Both sources over the union of their buckets, in long form.

    A bucket absent from one source gets ``fill`` there: 0 for VM-count
    shares, null (``fill=None``) for category shares.
    """
    t = trace.select(F.col(bucket).alias("_b"), F.col(pct).alias("_t"))
    b = baseline.select(F.col(bucket).alias("_b"), F.col(pct).alias("_p"))
    both = t.join(b, on="_b", how="full_outer")
    fill_col = F.lit(fill).cast("double")
    stacked = both.select(
        "_b",
        F.explode(F.array(
            F.struct(F.lit(TRACE).alias("source"), F.coalesce("_t", fill_col).alias("pct")),
            F.struct(F.lit(BASELINE).alias("source"), F.coalesce("_p", fill_col).alias("pct")),
        )).alias("_s"),
    )
    return stacked.select(F.col("_s.source").alias("source"), F.col("_b").alias(bucket),
                          F.col("_s.pct").alias(pct))


def shares_wide(long_df: DataFrame, buckets: list, names: list[str], bucket: str = "bucket",
                pct: str = "pct", fill: float | None = 0.0) -> DataFrame:
    """Two rows (trace, baseline) with one column per listed bucket.

    Buckets not listed get no column. A source without a bucket gets ``fill``.
    """
    pivoted = (long_df.groupBy("source").pivot(bucket, buckets)
               .agg(F.first(pct)))
    sources = long_df.sparkSession.createDataFrame(
        [(TRACE,), (BASELINE,)], "source string")
    out = sources.join(pivoted, on="source", how="left")
    fill_col = F.lit(fill).cast("double")
    return out.select("source", *[
        F.coalesce(F.col(f"`{b}`").cast("double"), fill_col).alias(n)
        for b, n in zip(buckets, names)])
