"""Periodic runs against brute force, over words made up for these tests."""

import numpy as np

from tracelens.llm import periodic_runs as P


def brute_force_runs(words, min_words, min_periods):
    runs, n = set(), len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smallest = all(stretch[q:] != stretch[:-q] for q in range(1, period))
            if len(stretch) >= max(min_words, min_periods * period) and smallest:
                runs.add((start, len(stretch), period))
            start = end - period + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        string = rng.integers(1, 4, rng.integers(1, 25)).tolist()
        # The longest Lyndon word ends before the next smaller suffix.
        expected = [next((j for j in range(i + 1, len(string)) if string[j:] < string[i:]), len(string)) - i
                    for i in range(len(string))]
        assert P.lyndon_lengths(np.array([0, *string, 0, *string]))[1:].tolist() == [*expected, 0, *expected]


def test_runs_match_brute_force(monkeypatch):
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(400):
        text = [b"%d" % w for w in rng.integers(0, rng.integers(2, 5), rng.integers(0, 30))]
        for _ in range(rng.integers(0, 3)):
            text += [b"%d" % w for w in rng.integers(0, 9, rng.integers(1, 6))] * int(rng.integers(1, 9))
        texts.append(text)
    for limits in [(2, 2), (6, 4), (10, 3)]:
        found = P.find_runs(texts, *limits)
        assert len(found) == len(texts)
        for text, runs in zip(texts, found):
            assert list(map(tuple, runs.tolist())) == brute_force_runs(text, *limits), text
            kept = [w for k, w in enumerate(text) if not any(s + q <= k < s + n for s, n, q in runs.tolist())]
            assert P.without_repeats(text, runs) == b" ".join(kept)


def test_runs_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(P, "WORDS_PER_BLOCK", 50)
    texts = [None, "", " \n\t", "one two", "é é " * 7, "a b\n" * 4 + "a b a c", "x " * 50_000, "x " * 50_000, "a a a a a",
             "so it is " * 9 + "no no no no no no no"]
    docs = spark.createDataFrame([(k, t, "clash", 3) for k, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, n_words int")
    found = {r["row"]["doc_id"]: r for r in P.with_runs(docs).collect()}
    assert [found[k]["n_words"] for k in range(len(texts))] == [len((t or "").encode().split()) for t in texts]
    runs = {k: [tuple(x) for x in r["runs"]] for k, r in found.items() if r["runs"]}
    assert runs == {4: [(0, 7, 1)], 5: [(0, 11, 2)], 6: [(0, 50_000, 1)], 7: [(0, 50_000, 1)], 9: [(0, 27, 3), (27, 7, 1)]}
    assert found[5]["collapsed"] == "a b c" and found[9]["collapsed"] == "so it is no" and found[0]["collapsed"] == ""
    best = {r["doc_id"]: r for r in P.summarise_runs(P.with_runs(docs)).collect()}
    assert tuple(best[9])[1:6] == (2, 0, 27, 3, 9000) and tuple(best[0])[1:6] == (0, None, None, None, None)
    assert P.with_runs(docs.limit(0)).count() == 0
