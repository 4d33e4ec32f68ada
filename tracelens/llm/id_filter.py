"""A bit filter of ids with a fixed size, to leave out most other rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.shingles import mix

#: 8 MB at any scale. A fuller filter lets more other rows pass and never drops a listed one.
BITS = 1 << 26


def _bit(ids: np.ndarray) -> np.ndarray:
    return mix(ids.view(np.uint64)) % np.uint64(BITS)


def build_filter(ids: DataFrame) -> np.ndarray:
    """The filter of the one column of ``ids``, which holds no nulls."""
    name = ids.columns[0]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bit = np.unique(_bit(batch[name].to_numpy(np.int64)))
            yield pd.DataFrame({"place": (bit >> np.uint64(6)).astype(np.int64),
                                "bits": (np.uint64(1) << (bit & np.uint64(63))).view(np.int64)})

    rows = ids.mapInPandas(number, "place long, bits long").groupBy("place").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be listed; always true for one that is."""
    bit = _bit(ids)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) == 1
