"""Writers for flat outputs: CSV with a header, tab-separated text, Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Flat records with a header in a fixed column order, overwriting.

    Missing values become empty fields; quotes are doubled; lines end in CRLF;
    values are not trimmed. The output is a folder of part files, written in
    parallel.
    """
    out = df.select(*columns) if columns else df
    (out.write.mode("overwrite")
     .option("header", True)
     .option("lineSep", "\r\n")
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_tsv(df: DataFrame, path: str, order_by: str) -> None:
    """Tab-separated text with a header, overwriting.

    One part file holds all rows, ascending by ``order_by``; use it only for
    tables whose size is bounded, such as a histogram over distinct values.
    """
    out = df.repartition(1).sortWithinPartitions(order_by)
    out.write.mode("overwrite").option("header", True).option("sep", "\t").csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
