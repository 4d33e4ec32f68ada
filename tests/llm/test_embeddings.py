"""Near-duplicate vectors against brute force, over vectors made up for these tests."""

import numpy as np

from tracelens.llm import embedding_dedup
from tracelens.llm.components import connected_components


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 100)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 32))
    near = base[:100].repeat(3, axis=0) + rng.normal(size=(300, 32)) * 0.08
    vectors = np.concatenate([base, near, base[:5]])
    labels = np.arange(len(vectors)) % 2 * 0 + (np.arange(len(vectors)) < 0)
    rows = [(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, []]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    counted = np.array([found[k]["n_links"] for k in range(len(vectors))])
    assert (counted <= true).all() and counted.sum() >= 0.98 * true.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in [*range(1000, 1006), 2000])
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)}
