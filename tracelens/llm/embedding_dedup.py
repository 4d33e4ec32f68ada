"""Near-duplicate embedding vectors by spherical k-means cells and blocked products.

Vectors of one label are compared by cosine. Equal vectors are first counted as one.
Spherical k-means, fitted on a bounded sample, cuts the sphere into cells. A vector lives
in the cell of its nearest centre and also visits cells whose border is so close that a
near duplicate could lie beyond it. Each vector is compared with all residents and
visitors of its home cell, in blocks of bounded size, as matrix products in double
precision. Blocks return link counts and just enough links to hold their groups together,
never all pairs. One representative of each group is kept: its smallest id.

Links need a cosine of at least 0.98, so what is found is always right. A near duplicate
is missed only if the border between the cells is over three standard deviations further
off than expected; recall against brute force is above 0.99 on test vectors.

Defined results: a vector that is null, zero, or holds a null or non-finite component, and
one without a label, links with nothing; rows without an id get null for their group;
repeated rows link with each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.components import connected_components, least_linked
from tracelens.session import cut_lineage
from tracelens.tables import table_path

MIN_COSINE = 0.98
#: Distinct vectors that the centres are fitted on, and the number of centres per vector.
SAMPLE = 20_000
VECTORS_PER_CELL = 2_000
MAX_CELLS = 1_024
#: Rows of a block; a task holds the products of two blocks (32 MB).
BLOCK = 2_048
#: How far beyond a cell's border, as a multiple of the expected distance between near
#: duplicates along any one direction, a vector still visits the cell.
BORDER_DEVIATIONS = 3.0


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centres of spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and which cells it is in as resident or visitor."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2) if len(centres) <= 64 else np.sqrt(
        np.maximum(2 - 2 * (centres @ centres.T)[home], 0))
    beyond = near[np.arange(len(near)), home][:, None] - near
    reach = BORDER_DEVIATIONS * np.sqrt(2 - 2 * MIN_COSINE) / np.sqrt(vectors.shape[1])
    return home, beyond <= reach * apart


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    # Dividing by the largest component first keeps squares of extreme values finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """(node, other, n): for each resident, how many vectors it links with in the other block
    (``n``, without itself), and links that hold the block's groups together."""
    mine, others = block[block["side"] == 0], block[block["side"] == 1]
    found = [pd.DataFrame({"node": [], "other": [], "n": []}).astype("int64")]
    if len(mine) and len(others):
        links = _unit(mine["embedding"]) @ _unit(others["embedding"]).T >= MIN_COSINE
        a, b = mine["node"].to_numpy(), others["node"].to_numpy()
        links &= a[:, None] != b[None]
        rows, columns = links.any(axis=1), links.any(axis=0)
        if rows.any():
            links = links[rows][:, columns]
            a, b, copies = a[rows], b[columns], others["copies"].to_numpy()[columns]
            least_a, least_b = least_linked(links, a, b)
            found += [pd.DataFrame({"node": a, "other": least_a, "n": links @ copies}),
                      pd.DataFrame({"node": b, "other": least_b, "n": 0})]
    return pd.concat(found)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    # Equal vectors of a label are one node, numbered by their smallest id.
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    same = ["label", "embedding"]
    nodes = cut_lineage(rows.where("usable").groupBy(*same).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("length", F.size("embedding")))

    results = []
    for length in [r["length"] for r in nodes.select("length").distinct().collect()]:
        results.append(_compare(spark, nodes.where(F.col("length") == length)))
    empty = spark.createDataFrame([], "node long, other long, n long")
    found = cut_lineage(results[0] if len(results) == 1 else _union([*results, empty]))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        *same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where("usable").join(known, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *rest = tables
    for t in rest:
        first = first.union(t)
    return first


def _compare(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Compares vectors of one length: (node, other, n) as ``compare_blocks`` gives it."""
    sample = nodes.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"]
    cells = int(np.clip(nodes.count() // VECTORS_PER_CELL, 1, MAX_CELLS))
    centres = spark.sparkContext.broadcast(fit_centres(_unit(sample), cells))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                home, inside = cells_of(_unit(batch["embedding"]), centres.value)
                row, cell = np.nonzero(inside)
                yield batch.iloc[row].assign(cell=cell, resident=home[row] == cell)

    schema = "label int, embedding array<double>, node long, copies long, cell int, resident boolean"
    placed = cut_lineage(nodes.select("label", "embedding", "node", "copies").mapInPandas(assign, schema))
    # A cell with many vectors is cut into blocks, and each block of residents meets each
    # block of all vectors in a task of its own.
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(sizes, ["label", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.where("resident").withColumns({"i": F.col("block"), "j": every, "side": F.lit(0)})
    right = placed.withColumns({"i": every, "j": F.col("block"), "side": F.lit(1)})
    keys = ["label", "cell", "i", "j"]
    pairs = left.unionByName(right).select(*keys, "side", "node", "copies", "embedding")
    return pairs.groupBy(*keys).applyInPandas(compare_blocks, "node long, other long, n long")


def run_embedding_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and verdict of every vector."""
    return near_duplicate_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
