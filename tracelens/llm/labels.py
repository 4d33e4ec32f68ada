"""Labels of documents, split into training rows and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, fixed by their checksum, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """(label_id, label) of the ids to learn from, one row per id: where an id is
    labelled twice, 1 wins. Null ids and null labels are left out."""
    known = labels.select(F.col("doc_id").alias("label_id"), F.col(name).cast("int").alias("label"))
    return (known.where("label_id is not null and label is not null").where(~held_out(F.col("label_id")))
            .groupBy("label_id").agg(F.max("label").alias("label")))
