"""Frequency tables, exact cumulative distributions and shares.

An exact CDF needs a running sum in value order. A plain
``Window.orderBy(value)`` sends every row to one task, so the running sum here
is *banded*: each value gets an order-preserving band from approximate
quantile splits of the values, band totals are summed in band order (a table of
at most ``groups x bands`` rows), and the window runs within each band with the
band's offset added. The result is exact; the splits only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import is_value
from tracelens.session import cut_lineage

# Without a given number of bands there is one for each so many rows, within these
# bounds: enough to keep a small cluster busy, and few enough to list in a plan.
ROWS_PER_BAND = 1_000_000
FEWEST_BANDS, MOST_BANDS = 64, 1_024


def band_splits(df: DataFrame, order_col: str, bands: int | None = None) -> list[float]:
    """Approximate quantile splits of ``order_col``; at most ``bands - 1`` values.

    Any splits give an exact running sum; they only balance the work. Taking
    them from the raw rows rather than from an aggregated table costs one scan
    with quantile sketches merged map-side, and no shuffle of the rows.
    """
    if bands is not None and bands <= 1:
        return []
    fine = bands or MOST_BANDS
    probs = [i / fine for i in range(1, fine)]
    row = df.select(F.percentile_approx(order_col, probs, 4 * fine).alias("s"),
                    F.count(F.lit(1)).alias("n")).first()
    splits = row["s"] or []
    if bands is None:
        # The finest splits are thinned out by powers of two, as the rows are counted with them.
        wanted = max(FEWEST_BANDS, row["n"] // ROWS_PER_BAND)
        step = 1
        while fine // (2 * step) >= wanted:
            step *= 2
        splits = splits[step - 1::step]
    return sorted(set(float(s) for s in splits))


def band_of(c: Column, splits: list[float]) -> Column:
    """Number of splits at or below the value: an order-preserving band id."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high + 1) // 2
        return F.when(c >= F.lit(splits[middle - 1]), search(middle, high)).otherwise(search(low, middle - 1))
    return search(0, len(splits))


def banded_running_sum(df: DataFrame, order_col: str, value_cols: list[str],
                       group_cols: list[str] | tuple = (), bands: int | None = None,
                       inclusive_ties: bool = False, prefix: str = "running_",
                       splits: list[float] | None = None) -> DataFrame:
    """Add ``running_<v>``: the sum of ``v`` over rows of the same group ordered
    at or before this row by ``order_col``, plus ``total_<v>`` per group.

    With ``inclusive_ties`` rows with equal ``order_col`` all count each other
    (a range frame); otherwise ``order_col`` should be unique per group.
    ``order_col`` must be numeric and non-null.
    """
    group_cols = list(group_cols)
    if splits is None:
        splits = band_splits(df, order_col, bands)
    banded = df.withColumn("_band", band_of(F.col(order_col), splits))

    band_totals = banded.groupBy(*group_cols, "_band").agg(
        *[F.sum(v).alias(f"_band_{v}") for v in value_cols])
    by_group = Window.partitionBy(*group_cols).orderBy("_band")
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = band_totals.select(
        *group_cols, "_band",
        *[F.coalesce(F.sum(f"_band_{v}").over(before), F.lit(0)).alias(f"_offset_{v}")
          for v in value_cols],
        *[F.sum(f"_band_{v}").over(whole).alias(f"total_{v}") for v in value_cols],
    )

    within = Window.partitionBy(*group_cols, "_band").orderBy(order_col)
    frame = (within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
             if inclusive_ties else
             within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keys = [*group_cols, "_band"]
    joined = banded.join(offsets, on=keys, how="inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.sum(v).over(frame) + F.col(f"_offset_{v}")).alias(f"{prefix}{v}")
          for v in value_cols],
        *[F.col(f"total_{v}") for v in value_cols],
    )


def frequency_table(df: DataFrame, value: Column | str, group_cols: list[str] | tuple = (),
                    bucket: str = "bucket", freq: str = "freq",
                    drop_nan: bool = True) -> DataFrame:
    """Rows per exact distinct non-null value (and group).

    Missing values are dropped first, unlike a plain ``groupBy`` which keeps a
    null group. NaN is dropped too when ``drop_nan`` is set.
    """
    v = F.col(value) if isinstance(value, str) else value
    keep = v.isNotNull()
    if drop_nan:
        keep = is_value(v)
    return (df.select(*group_cols, v.alias(bucket)).filter(keep)
            .groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias(freq)))


def cumulative_percent(freq_df: DataFrame, group_cols: list[str] | tuple = (),
                       bucket: str = "bucket", freq: str = "freq",
                       out: str = "cum_pct", bands: int | None = None,
                       keep_counts: bool = False, write_once: bool = False) -> DataFrame:
    """Exact empirical CDF of a frequency table: running frequency over the
    group's total frequency, times 100 (divided first, as the published curves
    are).

    With ``write_once`` the frequency table is first written to the shared
    checkpoint folder, so finding the band splits does not re-run the scan and
    aggregation behind it; worth it when that input is a large table.
    """
    if write_once:
        freq_df = cut_lineage(freq_df)
    run = banded_running_sum(freq_df, bucket, [freq], group_cols, bands)
    cols = [*group_cols, bucket]
    if keep_counts:
        cols += [freq, F.col(f"running_{freq}").alias("cum_freq"), F.col(f"total_{freq}").alias("total")]
    return run.select(
        *cols,
        (F.col(f"running_{freq}").cast("double") / F.col(f"total_{freq}").cast("double")
         * F.lit(100.0)).alias(out),
    )


def empirical_cdf(df: DataFrame, value: Column | str, group_cols: list[str] | tuple = (),
                  bucket: str = "bucket", out: str = "cum_pct",
                  bands: int | None = None) -> DataFrame:
    """One point per distinct value with the percent of rows at or below it."""
    return cumulative_percent(frequency_table(df, value, group_cols, bucket),
                              group_cols, bucket, "freq", out, bands)


def concentration_curve(per_key: DataFrame, value: str, keys_out: str = "keys",
                        bands: int | None = None) -> DataFrame:
    """How concentrated a non-negative total is among keys, read from the top.

    ``per_key`` holds one row per key with its total in ``value``. The result
    has one point per distinct total, from the largest down: the total
    (``value``), the keys holding it (``keys_out``), the percent of all keys at
    or above it (``cum_keys_pct``) and the percent of the grand total they hold
    (``cum_value_pct``, null when the grand total is 0). Keys are first counted
    per distinct total and that table is written once, so the band splits do
    not re-run what built ``per_key``.
    """
    freq = cut_lineage(per_key.groupBy(value).agg(
        F.count(F.lit(1)).alias(keys_out), F.sum(value).alias("_held"))
        .withColumn("_order", -F.col(value)))
    run = banded_running_sum(freq, "_order", [keys_out, "_held"], bands=bands)
    return run.select(
        value, keys_out,
        (F.col(f"running_{keys_out}").cast("double") / F.col(f"total_{keys_out}").cast("double")
         * F.lit(100.0)).alias("cum_keys_pct"),
        (F.try_divide(F.col("running__held").cast("double"), F.col("total__held").cast("double"))
         * F.lit(100.0)).alias("cum_value_pct"))


def first_k(df: DataFrame, k: int, bucket: str = "bucket") -> DataFrame:
    """The k smallest buckets of a finished curve (a top-k, not a value range)."""
    return df.orderBy(F.col(bucket).asc()).limit(k)


def in_range(df: DataFrame, lo, hi, bucket: str = "bucket") -> DataFrame:
    """Curve points with ``lo <= bucket <= hi``."""
    return df.filter(F.col(bucket).between(lo, hi))


def value_shares(df: DataFrame, value: Column | str, bucket: str = "bucket",
                 out: str = "pct") -> DataFrame:
    """Percent of rows per distinct non-null value; missing values are left
    out of the denominator too. The grouped table is as small as the number of
    distinct values, so the total is a window over it."""
    counts = frequency_table(df, value, (), bucket, "n", drop_nan=False)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(bucket, (F.col("n").cast("double") / total.cast("double")
                                  * F.lit(100.0)).alias(out))
