"""Near-duplicate documents by an exact Jaccard join with partition signatures.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
at least 0.75. Sets of that similarity have close sizes and differ in a bounded number k
of shingles. So sets are put into size bands, and the shingle domain of each band is cut
into more than k parts: two such sets must agree on the whole content of at least one
of any k + 1 parts. The content of each part is a signature, and only sets that share a
signature are compared (``signatures`` has the details and why no link is lost).

A 256-bit min-hash sketch dismisses pairs of one signature that are far below the threshold
(it errs for about one link in a billion). The other pairs tie sets into clusters: first
each set with one set of its signature, then only sets that are still in different
clusters, so that a large group of near copies gives no more pairs than it has members.
Within a cluster all sets are compared shingle by shingle in blocks of bounded size, and
a block returns just enough links to hold its groups together.

Defined results: null, empty and blank texts have no shingles and link with nothing; a
row without an id has no component; copies and repeated rows are one set and share a
component; an empty table gives an empty result; other columns aren't touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.components import connected_components, least_linked
from tracelens.llm.id_filter import build_filter, may_hold
from tracelens.llm.shingles import mix, set_numbers, shingle_sets
from tracelens.session import cut_lineage
from tracelens.tables import table_path

#: Ratio between the ends of a size band, and shingles in a part of the domain.
BAND_RATIO = 1.6
PART_SIZE = 3.0
HASHES = 64
#: Of 64 four-bit min-hashes, sets with a similarity of 0.75 differ in 15 on average,
#: and in over 36 once in a billion times.
MAX_DIFFERENT_HASHES = 36
#: Sets of a block, and shingles compared at once: a matrix of them takes 16 MB.
BLOCK = 1_024
COLUMNS = 4_096


def band_edges(largest: int) -> np.ndarray:
    """First sizes of the bands, to one band beyond the largest size."""
    edges = [1]
    while edges[-1] <= 2 * largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return np.array(edges)


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sorted sets, and the set that each belongs to.

    A set of size s is put in its own band, and in the next one too if a set of that band
    could be similar to it. Similar sets of sizes a and b differ in at most (a + b) / 7
    shingles; k is that bound for the largest partner a set can have in the band. The
    hash domain is cut into n > k parts of equal width, and a set gives the contents of
    its first k + 1 filled parts; if fewer are filled, it gives all parts, empty ones too.

    No link is lost: let x be the set of a similar pair whose parts end first. Among its
    k + 1 filled parts the differing shingles touch at most k, so one part is equal in
    both sets, and the other set gives it as well. The same part serves if only one of
    the two runs out of filled parts; if both do, both give all n > k parts.
    """
    edges = band_edges(int(sizes.max(initial=1)))
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for up in (0, 1):
        band = np.searchsorted(edges, sizes, side="right") - 1 + up
        # Sets of one or two shingles are similar only to copies of themselves.
        sets = np.flatnonzero((sizes >= 3) & ((up == 0) | (4 * sizes >= 3 * edges[np.maximum(band, 0)])))
        if not len(sets):
            continue
        size, low, high = sizes[sets], edges[band[sets]], edges[band[sets] + 1] - 1
        parts = np.maximum(2 * high // 7 + 1, np.ceil((low + high) / 2 / PART_SIZE).astype(int))
        k = (size + np.minimum(4 * size // 3, high)) // 7
        own = np.repeat(np.arange(len(sets)), size)
        h = hashes[np.arange(len(own)) + np.repeat(starts[sets] - (np.cumsum(size) - size), size)]
        part = ((h >> np.uint64(32)) * parts[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        # Sorted hashes lie part by part.
        first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (part[1:] != part[:-1])]))
        content = np.add.reduceat(mix(h), first)
        own, part = own[first], part[first]
        filled = np.bincount(own, minlength=len(sets))
        rank = np.arange(len(own)) - (np.cumsum(filled) - filled)[own]
        few = filled <= k
        given = (rank <= k[own]) | few[own]
        empty_own = np.repeat(np.flatnonzero(few), parts[few])
        empty_part = np.arange(len(empty_own)) - np.repeat(np.cumsum(parts[few]) - parts[few], parts[few])
        taken = np.isin(empty_own * (1 << 32) + empty_part, own * (1 << 32) + part)
        own = np.concatenate([own[given], empty_own[~taken]])
        part = np.concatenate([part[given], empty_part[~taken]])
        content = np.concatenate([content[given], np.zeros((~taken).sum(), np.uint64)])
        place = part.astype(np.uint64) * np.uint64(1_000_003) + band[sets][own].astype(np.uint64)
        found.append(mix(content + mix(place)))
        owners.append(sets[own])
    return np.concatenate(found), np.concatenate(owners)


def sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Four 64-bit words per set, each of 16 min-hashes cut to four bits."""
    words = np.zeros((4, len(sizes)), np.uint64)
    filled = sizes > 0
    if filled.any():
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[filled]
        factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat((hashes ^ factor) * factor, starts)
            words[k // 16, filled] |= (mix(least) & np.uint64(15)) << np.uint64(4 * (k % 16))
    return words


def _different_hashes(a: str, b: str) -> Column:
    """How many of the four-bit min-hashes of two sketches differ."""
    def nibbles(k: int) -> Column:
        x = F.col(f"{a}.w{k}").bitwiseXOR(F.col(f"{b}.w{k}"))
        any_bit = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(any_bit, 2))
        return F.bit_count(any_bit.bitwiseAND(F.lit(0x1111111111111111)))
    return nibbles(0) + nibbles(1) + nibbles(2) + nibbles(3)


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, node, n_shingles, sketch): ``node`` numbers the content of the set."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, sizes = shingle_sets(batch["text"].tolist())
            node, words = set_numbers(hashes, sizes), sketches(hashes, sizes)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "node": node.view(np.int64), "n_shingles": sizes,
                                **{f"w{k}": words[k].view(np.int64) for k in range(4)}})

    return docs.mapInPandas(describe, "doc_id long, node long, n_shingles long, w0 long, w1 long, w2 long, w3 long")


def signature_table(docs: DataFrame) -> DataFrame:
    """(signature, node) of every set; copies within a batch count once."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, sizes = shingle_sets(batch["text"].drop_duplicates().tolist())
            found, own = signatures(hashes, sizes)
            yield pd.DataFrame({"signature": found.view(np.int64),
                                "node": set_numbers(hashes, sizes)[own].view(np.int64)})

    return docs.select("text").mapInPandas(sign, "signature long, node long")


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the documents in ``wanted`` (doc_id). A bit filter of fixed size
    tells most other documents apart before their texts are split again."""

    shared = docs.sparkSession.sparkContext.broadcast(build_filter(wanted))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = may_hold(shared.value, batch["doc_id"].to_numpy(np.int64))
            hashes, sizes = shingle_sets(batch["text"][held].drop_duplicates().tolist())
            sets = np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1]) if len(sizes) else []
            yield pd.DataFrame({"node": set_numbers(hashes, sizes).view(np.int64),
                                "shingles": pd.Series(sets, dtype=object)})

    return docs.select("doc_id", "text").mapInPandas(read, "node long, shingles array<long>")


def _shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``a`` shares with each set of ``b``."""
    columns = np.intersect1d(np.concatenate(a), np.concatenate(b))
    counts = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(columns), COLUMNS):
        some = columns[at: at + COLUMNS]
        held = []
        for sets in (a, b):
            values, own = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            place = np.minimum(np.searchsorted(some, values), len(some) - 1)
            there = some[place] == values
            held.append(np.zeros((len(sets), len(some)), np.float32))
            held[-1][own[there], place[there]] = 1
        counts += held[0] @ held[1].T
    return counts


def compare_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """(a, b): links that hold together the groups of similar sets of two blocks."""
    found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
    for _, rows in block.groupby("cluster"):
        mine, others = rows[rows["block"] == rows["i"]], rows[rows["block"] == rows["j"]]
        if not len(mine) or not len(others):
            continue
        x, y = ([np.asarray(s) for s in part["shingles"]] for part in (mine, others))
        shared = _shared_counts(x, y)
        union = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])[None] - shared
        a, b = mine["node"].to_numpy(), others["node"].to_numpy()
        for nodes, least in zip((a, b), least_linked(100 * shared >= 75 * union, a, b)):
            found.append(pd.DataFrame({"a": nodes, "b": least})[nodes != least])
    return pd.concat(found)


def _links_within(docs: DataFrame, clusters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compares all sets of each cluster (node, component): (a, b)."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    clusters = cut_lineage(clusters.join(sizes, "component"))
    tasks = clusters.where("blocks = 1").count() // BLOCK + 1
    sets = _sets_of(docs, clusters.join(nodes, "node").select("doc_id")).dropDuplicates(["node"])
    # Clusters of one block share tasks; each pair of blocks of a larger one has its own.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = clusters.join(sets, "node").select(
        "node", "shingles", F.col("component").alias("cluster"), block.alias("block"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")).alias("task"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return placed.groupBy("task", "i", "j").applyInPandas(compare_blocks, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = cut_lineage(describe_sets(docs))
    nodes = cut_lineage(described.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(f"w{k}").alias(f"w{k}") for k in range(4)]))

    docs = docs.where("doc_id is not null")
    of_signature = Window.partitionBy("signature")
    shared = cut_lineage(signature_table(docs).withColumns({
        "hub": F.min("node").over(of_signature), "last": F.max("node").over(of_signature)})
        .where("hub <> last").select("signature", "node", "hub").distinct())

    alike = _different_hashes("x", "y") <= MAX_DIFFERENT_HASHES
    pair = [F.col("x.node").alias("a"), F.col("y.node").alias("b")]
    pairs = cut_lineage(shared.where("node <> hub").select("hub", "node").distinct()
                        .join(nodes.alias("x"), F.col("hub") == F.col("x.node"))
                        .join(nodes.alias("y"), F.col("y.node") == shared["node"]).where(alike).select(*pair))
    # Sets of one signature that no hub has brought together.
    apart = cut_lineage(
        shared.select("signature", "node").join(connected_components(pairs), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumns({"low": F.min("component").over(of_signature), "high": F.max("component").over(of_signature)})
        .where("low <> high").select("signature", "node", "component").join(nodes.drop("doc_id"), "node"))
    rest = apart.alias("x").join(
        apart.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component")) & alike).select(*pair).distinct()
    clusters = connected_components(pairs.union(rest))
    components = connected_components(_links_within(docs, clusters, nodes))

    named = nodes.join(components, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The input rows without all but one document of each group; a row repeated under one id
    is kept once, and rows without an id stay."""
    groups = near_duplicate_groups(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")
    repeated = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():  # the usual case, for which no text is moved
        return kept
    same = kept["doc_id"] == repeated["doc_id"]
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def run_jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(base_dir, "documents")))
