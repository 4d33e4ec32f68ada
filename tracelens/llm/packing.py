"""Packing documents into fixed-length training windows with a set mixture of sources.

Each source is a queue of documents and is owed its target share of every packed token.
Documents are served whole, always from the queue that is owed most, so a queue may run
ahead or behind by a document at most, and that deficit carries over to the next windows.
A queue that runs dry leaves its share to the others. The documents so ordered are one
stream, which is cut every 2,048 tokens: all windows but the last are full, and a shorter
document lies in one window or two.

Serving queues one after another isn't needed for this. A queue is owed its document once
(tokens before it in its source) / (its source's share) tokens are packed, and this due
time orders the documents of all sources. Prefix sums over partitions give the tokens
before a document in its source, and prefix sums over stretches of due time give those
before it in the stream.

Defined results: a null text is empty, and an empty text has its end id only; null and
empty sources are one source; repeated rows are packed each; an empty table gives no
pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.token_ids import default_tokenizer_path, encoder
from tracelens.session import new_work_dir
from tracelens.tables import table_path

WINDOW_TOKENS = 2048
#: Tokens that one call packs.
STRETCH_TOKENS = 1 << 20
#: Share of a source that is to come after all others.
LEAST_SHARE = 1e-9


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(part, source, doc_id, start, n, ids): packed ids of each document, and where they
    begin among the ids of its source in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, codes = TaskContext.get().partitionId(), encoder(tokenizer)
        end, before = np.array([end_id], codes.dtype).tobytes(), {}
        for batch in batches:
            ids = [codes.packed(t) + end for t in batch["text"].to_pylist()]
            size = np.array([len(i) // codes.dtype.itemsize for i in ids], np.int64)
            start = np.zeros(len(ids), np.int64)
            sources = batch["source"].to_pandas()
            for source, mine in sources.groupby(sources).indices.items():
                start[mine] = before.get(source, 0) + np.cumsum(size[mine]) - size[mine]
                before[source] = before.get(source, 0) + int(size[mine].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch["source"], batch["doc_id"], pa.array(start),
                 pa.array(size), pa.array(ids, pa.binary())], ["part", "source", "doc_id", "start", "n", "ids"])

    return docs.select("doc_id", "text", "source").mapInArrow(
        encode, "part int, source string, doc_id long, start long, n long, ids binary")


def source_sums(encoded: DataFrame) -> DataFrame:
    """(source, part, base, total): tokens of each source before each partition, and in all."""
    of_source = Window.partitionBy("source")
    before = of_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return encoded.groupBy("source", "part").agg(F.sum("n").alias("tokens")).select(
        "source", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"),
        F.sum("tokens").over(of_source).alias("total"))


def with_due_times(encoded: DataFrame, sums: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds ``due``, which orders the documents of all sources, and ``stretch``, which cuts
    that order into runs of about ``STRETCH_TOKENS``. ``weights`` are shares by source;
    the others share what is left in proportion to their tokens."""
    named = F.col("source").isin(list(weights))
    # One row for each named source, and one for all others together.
    totals = {r["source"]: r["tokens"] for r in sums.groupBy("source").agg(F.first("total").alias("total"))
              .groupBy(F.when(named, F.col("source")).alias("source")).agg(F.sum("total").alias("tokens")).collect()}
    others, left = totals.pop(None, 0), max(1 - sum(weights.values()), LEAST_SHARE)
    shares = {source: max(weights[source], LEAST_SHARE) for source in totals}
    share = F.coalesce(*[F.when(F.col("source") == s, F.lit(w)) for s, w in shares.items()],
                       left * F.col("total") / F.lit(max(others, 1)))
    # Each source begins at its own point, else all sources of one document would meet.
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    due = (F.col("base") + F.col("start") + shift * F.col("n")) / share
    # What all queues together have served by then.
    served = F.least(F.lit(float(others)), left * F.col("due"))
    for source, w in shares.items():
        served += F.least(F.lit(float(totals[source])), w * F.col("due"))
    return encoded.join(sums, ["source", "part"]).withColumn("due", due).withColumn(
        "stretch", F.floor(served / STRETCH_TOKENS))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, weights: dict[str, float] | None = None,
         text: str = "text", source: str = "source") -> DataFrame:
    """One row per piece of a document: its place in the document (``start``, ``length``)
    and in the packed windows (``sequence_id``, ``offset``), with a checksum of its ids.

    ``weights`` are target shares by source; sources not named share what is left over.
    Without weights, every stretch of windows mirrors the mixture of the whole corpus.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "packing")
    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    encode_documents(docs, tokenizer, end_id).write.parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")
    # Read again from files, tables have a known size: Spark broadcasts only small ones.
    source_sums(encoded).write.parquet(f"{folder}/sums")
    placed = with_due_times(encoded, spark.read.parquet(f"{folder}/sums"), weights or {})
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    placed.groupBy("stretch").agg(F.sum("n").alias("tokens")).select(
        "stretch", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first")).write.parquet(f"{folder}/stretches")

    def cut(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by([(c, "ascending") for c in ("due", "source", "part", "start")])
        n = stretch["n"].to_numpy()
        first = stretch["first"][0].as_py() + np.cumsum(n) - n
        window = first // WINDOW_TOKENS
        spans = (first + n - 1) // WINDOW_TOKENS - window + 1
        doc = np.repeat(np.arange(len(n)), spans)
        window = window[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans)
        begin = np.maximum(window * WINDOW_TOKENS, first[doc])
        length = np.minimum((window + 1) * WINDOW_TOKENS, (first + n)[doc]) - begin
        start, dtype = begin - first[doc], encoder(tokenizer).dtype
        checksums, at = [], 0
        for ids, pieces in zip(stretch["ids"], spans):
            ids = np.frombuffer(ids.as_buffer(), dtype).astype("<u4")
            checksums += [zlib.crc32(ids[s: s + k]) for s, k in zip(start[at: at + pieces], length[at: at + pieces])]
            at += pieces
        return pa.table({"doc_id": stretch["doc_id"].take(pa.array(doc)), "start": start, "length": length,
                         "ids_crc32": pa.array(checksums, pa.int64()), "doc_tokens": n[doc], "sequence_id": window,
                         "offset": begin % WINDOW_TOKENS})

    columns = ["stretch", "first", "due", "source", "part", "start", "doc_id", "n", "ids"]
    return placed.join(spark.read.parquet(f"{folder}/stretches"), "stretch").select(*columns).groupBy("stretch").applyInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in windows that mirror the corpus."""
    return pack(spark.read.parquet(table_path(base_dir, "documents")), default_tokenizer_path())
