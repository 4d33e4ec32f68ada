"""Toxicity scores from two class-conditional word models with Kneser-Ney smoothing.

One model learns the toxic training texts, the other the ordinary ones. A word counts
once per text that holds it. Each model discounts its counts and gives the mass this
frees to the distribution of both classes together, so a word that is rare in either
class speaks weakly, but is never left out; a word that no training text holds speaks for
neither. Toxic texts hold a few telling words among ordinary ones: a text is compared as
if each of its words came from the toxic model with a small chance, else from the other.

The counts are a table with a row per distinct word, which grows with the training texts
and never leaves the executors. Texts meet it in a join: each batch of texts sends every
distinct word once, with the places of the texts that hold it.

Defined results: null and empty texts get the score of a text that favours neither
class; repeated rows each get a score; without labels of both classes every score
is that of the empty text; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType

from tracelens.llm.id_filter import build_filter, may_hold
from tracelens.llm.labels import held_out, training_labels
from tracelens.session import cut_lineage, new_work_dir
from tracelens.tables import table_path

DISCOUNT = 0.9
#: Chance that a word of a toxic text comes from the toxic model.
TELLING = 0.02
#: Labelled texts whose ratios set the scale and the threshold of the scores. The
#: language models themselves count every labelled text.
SCALING_TEXTS = 5_000
#: Places of words that a worker packs at once, which bounds its working memory.
PLACES_AT_ONCE = 1 << 18

#: Runs of letters and digits, and runs of other signs.
_WORD = re.compile(r"\w+|[^\w\s]+")


def read_texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column, of which Python holds a few at a time."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).to_pylist()


def distinct_words(texts: Iterable[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts; the numbers of each text's own distinct words,
    text by text; and how many each text has."""
    number: dict[str, int] = defaultdict()
    number.default_factory = number.__len__
    held, sizes = array("i"), []
    for t in texts:
        found = set(_WORD.findall(t.lower())) if t else ()
        held.extend(map(number.__getitem__, found))
        sizes.append(len(found))
    return list(number), np.array(held, np.int32), np.array(sizes, np.int64)


def pack_places(places: np.ndarray, held_by: np.ndarray) -> list[bytes]:
    """The rising ``places`` of each word, packed as the gaps between them, and ``held_by``
    how many each word has. A gap takes seven bits to a byte; its last byte is below 128."""
    gaps = np.diff(places, prepend=0)
    ends = np.cumsum(held_by)
    firsts = (ends - held_by)[held_by > 0]
    gaps[firsts] = places[firsts]
    size = 1 + sum((gaps >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    at = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for k in range(int(size.max(initial=0))):
        has = size > k
        packed[at[has] + k] = gaps[has] >> 7 * k & 127 | np.where(size[has] > k + 1, 128, 0)
    data, cuts = packed.tobytes(), np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], ends])].tolist()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def unpack_places(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What ``pack_places`` was given."""
    data = np.frombuffer(b"".join(packed), np.uint8)
    lasts = np.flatnonzero(data < 128)
    at = np.concatenate([[0], lasts + 1])[:-1]
    gaps = (data[at] & 127).astype(np.int64)
    for k in range(1, int((lasts - at).max(initial=0)) + 1):
        has = lasts - at >= k
        gaps[has] += (data[at[has] + k] & 127).astype(np.int64) << 7 * k
    ends = np.searchsorted(lasts, np.cumsum([len(p) for p in packed], dtype=np.int64))
    held_by = np.diff(ends, prepend=0)
    sums = np.concatenate([[0], np.cumsum(gaps)])
    return sums[1:] - np.repeat(sums[ends - held_by], held_by), held_by


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n0 to n3): texts of (text, label, half) that hold each word, by
    2 * label + half."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, held, sizes = distinct_words(read_texts(batch["text"]))
        kind = np.repeat((2 * batch["label"].to_numpy() + batch["half"].to_numpy()).astype(np.int8), sizes)
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string())} | {
            f"n{k}": np.bincount(held[kind == k], minlength=len(words)) for k in range(4)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_batch, batches)

    columns = [f"n{k}" for k in range(4)]
    counted = texts.mapInArrow(count, "word string, " + ", ".join(f"{c} long" for c in columns))
    return counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns])


def word_weights(counts: DataFrame) -> DataFrame:
    """(word, both, half0, half1): how far each word speaks for the toxic class, learnt
    from all texts, and for the texts of either half from those of the other half."""
    classes = {"both": (F.col("n2") + F.col("n3"), F.col("n0") + F.col("n1")),
               "half0": (F.col("n3"), F.col("n1")), "half1": (F.col("n2"), F.col("n0"))}
    totals = counts.agg(*[f(n).alias(f"{name}{c}{kind}") for name, pair in classes.items()
                          for c, n in enumerate(pair)
                          for kind, f in (("sum", F.sum), ("met", lambda n: F.count_if(n > 0)))]).first()

    def weight(name: str, pair: tuple[Column, Column]) -> Column:
        size = [totals[f"{name}{c}sum"] or 0 for c in (0, 1)]
        if not all(size):
            return F.lit(0.0)
        shared = (pair[0] + pair[1]) / sum(size)
        toxic, ordinary = ((F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * totals[f"{name}{c}met"] * shared) / size[c]
                           for c, n in enumerate(pair))
        return F.when(shared > 0, F.log(1 - TELLING + TELLING * toxic / ordinary)).otherwise(0.0)

    return counts.select("word", *[weight(*item).alias(item[0]) for item in classes.items()])


def send_batch(batch: pa.RecordBatch, name: int) -> Iterator[pa.RecordBatch]:
    """What a batch of texts (row, text) sends to the words' weights: (batch, word, texts,
    size, row), with the places in the batch of the texts that hold each word, then each
    text's own place, its number of distinct words and its row."""
    words, held, sizes = distinct_words(read_texts(batch["text"]))
    n, rows, names = len(sizes), batch["row"], ["batch", "word", "texts", "size", "row"]
    held_by = np.bincount(held, minlength=len(words))
    places = np.repeat(np.arange(n, dtype=np.int32), sizes)[np.argsort(held, kind="stable")]
    del held
    ends, first = np.cumsum(held_by), 0
    while first < len(words):
        begun = int(ends[first] - held_by[first])
        last = max(first + 1, int(np.searchsorted(ends, begun + PLACES_AT_ONCE, "right")))
        packed = pack_places(places[begun:ends[last - 1]], held_by[first:last])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(last - first, name)), pa.array(words[first:last], pa.string()),
            pa.array(packed, pa.binary()), pa.nulls(last - first, pa.int64()), pa.nulls(last - first, rows.type)], names)
        first = last
    # The rows travel along under names that no word has, as words hold no blanks.
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(n, name)), pa.array([f" {name} {i}" for i in range(n)], pa.string()),
        pa.array(pack_places(np.arange(n), np.ones(n, np.int64)), pa.binary()), pa.array(sizes), rows], names)


def mean_weights(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """(row, mean): the mean weight of the distinct words of each of ``texts`` (row, text);
    0 for an empty one. ``weights`` holds ``word`` and ``weight``."""
    row = StructField("row", texts.schema["row"].dataType)
    split = StructType([StructField("batch", LongType()), StructField("word", StringType()),
                        StructField("texts", BinaryType()), StructField("size", LongType()), row])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(batches):
            yield from send_batch(batch, (TaskContext.get().partitionId() << 32) + k)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, found = np.zeros(0), []
        for batch in batches:
            is_row = pc.is_valid(batch["size"])
            found.append(batch.filter(is_row))
            words = batch.filter(pc.invert(is_row))
            places, held_by = unpack_places(words["texts"].to_pylist())
            more = np.bincount(places, np.repeat(words["weight"].to_numpy(), held_by), len(sums)).astype(float)
            more[:len(sums)] += sums
            sums = more
        rows = pa.Table.from_batches(found)
        own, _ = unpack_places(rows["texts"].to_pylist())
        sums = np.concatenate([sums, np.zeros(len(rows))])  # the last texts may hold no known word
        means = sums[own] / np.maximum(rows["size"].to_numpy(), 1)
        yield from pa.table({"row": rows["row"], "mean": means}).to_batches()

    sent = texts.select("row", "text").mapInArrow(send, split)
    weights = weights.select("word", F.col("weight").cast("float"))
    met = sent.join(weights, "word", "left").where("weight is not null or size is not null")
    return met.select("batch", "texts", "size", "row", "weight").groupBy("batch").applyInArrow(
        gather, StructType([row, StructField("mean", DoubleType())]))


def fit_scale(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from ratios to probabilities."""
    slope, offset = 1.0, 0.0
    if len(set(labels)) < 2:
        return slope, offset
    spread = ratios.std() + 1e-9
    x, ridge = ratios / spread, np.diag([1e-2, 1e-6])
    w = np.zeros(2)
    rows = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge,
                               rows.T @ (labels - p) - ridge @ w)
        w += np.clip(step, -5, 5)
    return max(w[0], 1e-3) / spread, w[1]


def fit(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float, float]:
    """The words' weights, and the slope and offset of the scores.

    ``labels`` holds ``label_id`` and ``label`` (1: toxic). Scaling needs texts that a
    model hasn't counted, so each half of them is read by the model of the other half.
    """
    spark = docs.sparkSession
    known = labels.withColumn("half", (F.xxhash64("label_id") % 2 != 0).cast("int"))
    # Most texts without a label are left out before the join shuffles them.
    listed = spark.sparkContext.broadcast(build_filter(labels.select(F.col("label_id").cast("long"))))

    def own_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch["id"], 0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(may_hold(listed.value, ids)))
            texts = [" ".join(dict.fromkeys(_WORD.findall(t.lower()))) if t else "" for t in read_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    # Of the others, the join moves each distinct word once. One pass does both, as each
    # Python step of a task has a worker process of its own.
    texts = docs.select("doc_id", F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        own_words, StructType([docs.schema["doc_id"], StructField("text", StringType())])).join(
        known, F.col("doc_id") == F.col("label_id"))
    # As Parquet, this long table of short words and small numbers takes little room.
    counts = f"{new_work_dir(spark, 'toxicity')}/counts"
    count_words(texts.select("text", "label", "half")).write.parquet(counts)
    weights = word_weights(spark.read.parquet(counts))

    few = known.orderBy(F.xxhash64("label_id", F.lit(1))).limit(SCALING_TEXTS)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(few), F.col("doc_id") == F.col("label_id"))
                         .select(F.struct("label").alias("row"), "text", "half"))
    seen = pd.concat([mean_weights(sample.where(F.col("half") == h), weights.select("word", F.col(f"half{h}").alias("weight")))
                      .select("row.label", "mean").toPandas() for h in (0, 1)])
    return weights.select("word", F.col("both").alias("weight")), *fit_scale(
        seen["mean"].to_numpy(float), seen["label"].to_numpy(float))


def _score(texts: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, score) of ``texts`` (row, text), learnt from the labelled ones of ``docs``."""
    weights, slope, offset = fit(docs, labels)
    line = F.greatest(F.least(slope * F.col("mean") + offset, F.lit(30.0)), F.lit(-30.0))
    return mean_weights(texts, weights).select("row", (1 / (1 + F.exp(-line))).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, score): every input row with its probability of being toxic."""
    return _score(docs.select(F.struct("*").alias("row"), "text"), docs, labels)


def run_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    labels = training_labels(spark.read.parquet(table_path(base_dir, "labels")), "toxic")
    doc_id = F.col("row.doc_id")
    return _score(docs.select(F.struct("doc_id").alias("row"), "text"), docs, labels).select(
        doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
