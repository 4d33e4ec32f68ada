"""Benchmark passages in documents against a brute-force search, over rows made up for these tests."""

import re

import numpy as np

from tracelens.llm.benchmark_overlap import find_passages


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, ids = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(len(own), 10)
        windows = {tuple(own[i: i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words)):
            if tuple(words[i: i + size]) in windows:
                hit |= set(range(i, i + size))
                ids |= {str(item)} - {"None"}
    return len(words), hit, sorted(ids)


def test_passages_match_brute_force(spark):
    rng = np.random.default_rng(4)
    few = lambda n: " ".join(rng.choice(["one", "two", "Three", "é", "É"], n))  # words that repeat by chance
    items = [(1, few(25)), (2, "Alpha beta, gamma; delta epsilon zeta eta theta iota kappa lambda mu"), (10, "short item"),
             (3, "x"), (4, None), (5, ""), (6, "!!"), (None, "an item that has no id"), (1, "seven words are under one window here"),
             (7, "Alpha beta gamma delta epsilon zeta eta theta iota kappa")]
    passage = "ALPHA beta\n\ngamma (delta) epsilon-zeta eta theta iota kappa"
    texts = [None, "", "...", "x", few(3000), items[0][1], f"before {passage} after", f"{passage} lambda {passage}",
             "alpha beta gamma delta epsilon other zeta eta theta iota kappa", "Short\titem short", "Ünder x Short Item",
             "beta gamma delta epsilon zeta eta theta iota kappa lambda", "has no id", "so an item that has no id is here",
             "alpha beta gamma delta epsilon", " ".join([items[0][1]] * 30)]
    texts += texts[5:8]
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, items string, place int")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(docs, table).collect()
    assert sorted(r["row"]["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        n_words, hit, ids = brute_force(r["row"]["text"], items)
        covered = [k for s in r["spans"] for k in range(s["start"], s["start"] + s["length"])]
        assert (r["n_words"], covered, r["items"]) == (n_words, sorted(hit), ids), r["row"]["text"]
    assert find_passages(docs.limit(0), table).count() == 0
    assert all(not r["spans"] and not r["items"] for r in find_passages(docs, table.limit(0)).collect())
