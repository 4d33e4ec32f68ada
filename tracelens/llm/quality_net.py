"""Quality scores from a byte-level convolutional network in NumPy.

Learned filters read every run of ``WIDTH`` bytes of a text. Their responses are
max-pooled over overlapping chunks that cover the whole text, each chunk's maxima are
combined into one value, and the mean over the chunks gives one probability. The
network is small (about 20,000 weights), so it is trained on the driver from a bounded
sample of labelled texts and sent to the executors, which score whole texts in blocks.

Defined results: null and empty texts have no bytes and get the probability of
responses of zero; repeated rows each get a score; without labels of both classes every
score is the share of good labels (0.5 with none); an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.labels import held_out, training_labels
from tracelens.tables import table_path

WIDTH = 5
FILTERS = 16
#: A chunk is two steps long and begins in the middle of the one before it.
STEP = 128
#: Labelled texts that the network learns from, and the chunks it sees of each of them,
#: spread evenly over the text. Scoring reads all chunks.
TRAINING_TEXTS = 4_000
TRAINING_CHUNKS = 6
EPOCHS = 14
#: Texts with at least this probability count as good.
GOOD = 0.3


@dataclass
class Network:
    """``taps[k][b]``: what byte b at place k adds to each filter's response."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every place where ``WIDTH`` bytes begin."""
        n = len(data) - WIDTH + 1
        total = self.taps[0][data[:n]]
        for k in range(1, WIDTH):
            total += self.taps[k][data[k: k + n]]
        return total

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is good."""
        logits = np.full(len(texts), self.offset)
        for i, text in enumerate(texts):
            if text:
                logits[i] += float(self.pooled(text.encode("utf-8", "replace")).mean(axis=0) @ self.weights)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def pooled(self, data: bytes, block: int = 256 * STEP) -> np.ndarray:
        """One row of filter maxima for each chunk."""
        codes = np.frombuffer(data + b" " * (WIDTH - 1), np.uint8)
        steps = [np.maximum.reduceat(found, np.arange(0, len(found), STEP), axis=0)
                 for start in range(0, len(data), block)
                 for found in [self.responses(codes[start: start + block + WIDTH - 1])]]
        maxima = np.concatenate(steps)
        if len(maxima) > 1:
            maxima = np.maximum(maxima[:-1], maxima[1:])
        return np.maximum(maxima + self.bias, 0)


def training_chunks(text: str) -> np.ndarray:
    """``TRAINING_CHUNKS`` evenly spread chunks of a text, filled up with spaces."""
    data = text.encode("utf-8", "replace")
    size = 2 * STEP + WIDTH - 1
    last = max(len(data) - size, 0)
    starts = np.linspace(0, last, TRAINING_CHUNKS).astype(int)
    return np.stack([np.frombuffer(data[s: s + size].ljust(size), np.uint8) for s in starts])


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> Network:
    """Adam on the log loss, in batches of 64 texts."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    network = Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.full(FILTERS, 0.1, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32),
                      np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        network.weights[:] = 0
        return network
    chunks = np.stack([training_chunks(t) for t in texts])
    values = [network.taps, network.bias, network.weights, np.array([network.offset], np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(texts)), max(len(texts) // 64, 1)):
            gradients = _gradients(network, chunks[batch], labels[batch], values[3][0])
            step += 1
            rate = 0.01 * (1 - epoch / EPOCHS)
            for v, g, m, s in zip(values, gradients, first, second):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    network.offset = float(values[3][0])
    return network


def _gradients(network: Network, chunks: np.ndarray, labels: np.ndarray, offset: float) -> list[np.ndarray]:
    """Gradients of the mean log loss; only the places of the maxima have any."""
    texts, per_text, size = chunks.shape
    flat = chunks.reshape(-1, size)
    places = size - WIDTH + 1
    total = network.taps[0][flat[:, :places]]
    for k in range(1, WIDTH):
        total += network.taps[k][flat[:, k: k + places]]
    top = total.argmax(axis=1)
    maxima = np.take_along_axis(total, top[:, None], axis=1)[:, 0] + network.bias
    pooled = np.maximum(maxima, 0)
    means = pooled.reshape(texts, per_text, FILTERS).mean(axis=1)
    error = (1 / (1 + np.exp(-np.clip(means @ network.weights + offset, -30, 30))) - labels) / texts
    back = np.repeat(error / per_text, per_text)[:, None] * network.weights * (maxima > 0)
    taps = np.zeros_like(network.taps)
    rows, filters = np.arange(len(flat))[:, None], np.arange(FILTERS)[None]
    for k in range(WIDTH):
        np.add.at(taps[k], (flat[rows, top + k], np.broadcast_to(filters, top.shape)), back)
    return [taps + 1e-5 * network.taps, back.sum(axis=0), means.T @ error, np.array([error.sum()])]


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """``labels`` holds ``label_id`` and ``label`` (1: good)."""
    few = labels.orderBy(F.xxhash64("label_id"), "label_id").limit(TRAINING_TEXTS)
    size = (2 * STEP + WIDTH) * TRAINING_CHUNKS * 4
    # A long text comes to the driver as evenly spread parts.
    text, long = F.coalesce("text", F.lit("")), F.length("text") > size
    parts = F.concat(*[F.substring(text, (F.length(text) * k / TRAINING_CHUNKS).cast("int") + 1,
                                   F.lit(size // TRAINING_CHUNKS)) for k in range(TRAINING_CHUNKS)])
    sample = docs.join(F.broadcast(few), F.col("doc_id") == F.col("label_id")).select(
        "label_id", "label", F.when(long, parts).otherwise(text).alias("text"))
    rows = sample.dropDuplicates(["label_id"]).toPandas().sort_values("label_id")
    return train(rows["text"].tolist(), rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, score): every input row with its probability of being good."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.select(F.struct("*").alias("row"), F.col("text")).select("row", score("text").alias("score"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input rows that score as good, with their columns as they were."""
    return score_quality(docs, training_labels(labels, "quality")).where(F.col("score") >= GOOD).select("row.*")


def run_quality_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    labels = training_labels(spark.read.parquet(table_path(base_dir, "labels")), "quality")
    doc_id = F.col("row.doc_id")
    return score_quality(docs, labels).select(
        doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
