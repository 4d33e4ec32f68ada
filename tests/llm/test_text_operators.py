"""Text operators against brute force, over small rows made up for these tests."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracelens.llm import (
    jaccard_join, license_scan, packing, piece_codec, quality_net, quality_rules, token_files, toxicity,
    url_rules,
)
from tracelens.llm.labels import training_labels
from tracelens.llm.shingles import shingle_set
from tracelens.llm.token_ids import default_tokenizer_path, encoder
from tracelens.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string, kept string"
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("etaoinshr"), rng.integers(2, 7))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, long and non-Latin texts."""
    base = words(1, 300)
    changed = base[:150] + ["other"] + base[151:]
    return [None, "", " \n\t ", "one two", "one two", " ".join(base), " ".join(base).upper(), " ".join(changed),
            " ".join(words(2, 40) * 4) + "\nsame line\nsame line\r\n", "Über   die Brücke, 中文 文字 \x00 é",
            "Released under the MIT License. CC BY-NC 4.0; Apache License, Version 2.0!", " ".join(words(3, 20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "en", "xx"][k % 3], [None, "a", "b"][k % 3], "clash", "clash", "clash")
            for k, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + [rows[5], (None, "no id at all", "en", "a", None, None, None)], SCHEMA)


def test_quality_counts(spark, docs):
    for r in quality_rules.judge(docs).collect():
        text = r["row"]["text"] or ""
        split = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        windows = [tuple(split[i: i + 8]) for i in range(len(split) - 7)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)} if len(split) < 1000 else set()
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(split), sum(map(len, split)), len(repeated), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(split) < 20 or 100 * len(repeated) > 30 * len(split))
        assert not (r["kept"] and r["base_failed"])
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() > 0
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_license_places(spark, docs):
    for r in license_scan.find_licenses(docs).collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), r["row"]["text"] or "")
        split = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
        at = [i for i in range(len(split)) for p in license_scan.PHRASES if split[i: i + len(p.split())] == p.split()]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(split), len(at), min(at, default=None), max(at, default=None))
    notice = "some words\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    found = license_scan.find_licenses(spark.createDataFrame([(notice,), ("permission of the software",)], "text string"))
    assert [r["labels"] for r in found.collect()] == ["mit", ""]


def test_near_duplicates_match_brute_force(spark):
    rng, texts = np.random.default_rng(5), odd_texts()
    for k in range(60):  # groups of texts with more and more changed words
        split = words(100 + k // 10, int(rng.integers(6, 200)) if k % 10 == 0 else len(split))
        split = [w if rng.random() > 0.004 * (k % 10) else "changed" for w in split]
        texts.append(" ".join(split))
    sets = [set(shingle_set(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(table).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert jaccard_join.keep_one_of_each(table).count() == len(set(group))


def test_near_duplicates_of_odd_rows(docs):
    found = jaccard_join.near_duplicate_groups(docs)
    assert found.count() == docs.count()
    assert found.where("doc_id is null and component_id is null").count() == 1
    assert jaccard_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(0)
    for size in [3, 4, 5, 8, 13, 30, 77, 200, 1000]:
        for _ in range(40):
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
            gone = int(rng.integers(0, size // 4 + 1))
            new = (3 * (size - gone) - 3 * size * 3 // 4) // 3 if gone == 0 else 0
            b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**63, max(new, 0)).astype(np.uint64)]))
            if 100 * len(np.intersect1d(a, b)) < 75 * len(np.union1d(a, b)) or len(a) == len(b) == len(np.intersect1d(a, b)):
                continue
            found, own = jaccard_join.signatures(np.concatenate([a, b]), np.array([len(a), len(b)]))
            assert set(found[own == 0]) & set(found[own == 1]), (len(a), len(b))


@needs_vocabulary
def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer_path())
    codes = encoder(default_tokenizer_path())
    for text in odd_texts():
        assert np.frombuffer(codes.packed(text), codes.dtype).tolist() == library.encode(text or "", add_special_tokens=False).ids
    folder = new_work_dir(spark, "token-files-test")
    found = token_files.read_token_files(token_files.write_token_files(docs, folder, default_tokenizer_path()), folder).collect()
    expected = []
    for r in docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        expected.append((-1 if r["doc_id"] is None else r["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    found = sorted((r["start"], -1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found)
    assert [f[1] for f in found] == sorted(e[0] for e in expected)
    assert sorted(f[1:] for f in found) == sorted(expected)
    assert [f[0] for f in found] == np.cumsum([0] + [f[2] for f in found])[:-1].tolist()


@needs_vocabulary
def test_packing_covers_every_id_once(spark, docs):
    for weights in (None, {"a": 0.7, "b": 0.1}):
        found = packing.pack(docs, default_tokenizer_path(), weights=weights).toPandas()
        codes = encoder(default_tokenizer_path())
        total = sum(len(codes.packed(r["text"])) // codes.dtype.itemsize + 1 for r in docs.collect())
        assert found["length"].sum() == total
        for number, pieces in found.sort_values("offset").groupby("sequence_id"):
            assert (pieces["offset"].to_numpy() == np.cumsum([0, *pieces["length"]])[:-1]).all()
            assert pieces["length"].sum() == (2048 if number < found["sequence_id"].max() else total % 2048 or 2048)
    assert packing.pack(docs.limit(0), default_tokenizer_path()).count() == 0


@needs_vocabulary
@pytest.mark.parametrize("weights", [None, {"big": 0.3, "late": 0.5}, {"big": 1.0}])
def test_packing_serves_whole_documents_by_share(spark, weights):
    """Made-up texts of three sources. After every window, each source that still has
    documents has been served its share, but for the document at hand."""
    sizes = {"big": 900, "late": 300, "small": 60}
    rows = [(s * 1000 + k, " ".join(words(s * 1000 + k, 20 + k * 37 % 300)), name)
            for s, (name, n) in enumerate(sizes.items()) for k in range(n)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(3)
    found = packing.pack(texts, default_tokenizer_path(), weights=weights).toPandas()
    library = encoder(default_tokenizer_path()).tokenizer
    text_of = {r[0]: r[1] for r in rows}
    for r in found.sample(300, random_state=1).itertuples():
        ids = [*library.encode(text_of[r.doc_id], add_special_tokens=False).ids, 1]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start: r.start + r.length], "<u4"))
    assert found["doc_tokens"].max() < 2048 and found.groupby("doc_id").size().max() <= 2

    source = found["doc_id"] // 1000
    served = found.pivot_table(index="sequence_id", columns=source, values="length", aggfunc="sum", fill_value=0).cumsum()
    total = served.iloc[-1]
    share = total / total.sum() if weights is None else np.array([weights.get(name, 0.0) for name in sizes])
    if weights and len(weights) == 2:
        share[2] = 0.2
    longest = found["doc_tokens"].max()
    all_last = (served < total - longest).all(axis=1)  # no source has run dry
    owed = np.outer(served[all_last].sum(axis=1), share)
    assert all_last.any() and np.abs(served[all_last] - owed).to_numpy().max() <= 3 * longest


@needs_vocabulary
def test_piece_ids_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = piece_codec.default_model_path()
    library = SentencePieceProcessor(model_file=path)
    rows = docs.select("text", piece_codec.encode_column(F.col("text"), path).alias("ids")).withColumn(
        "back", piece_codec.decode_column(F.col("ids"), path)).withColumn(
        "found", piece_codec.verify_column(F.col("text"), path)).collect()
    for r in rows:
        assert tuple(r["found"]) == (len(r["ids"]), zlib.crc32(np.array(r["ids"], "<u4").tobytes()), True)
        assert r["ids"] == library.encode(r["text"] or "") and r["back"] == (r["text"] or "")


def test_url_verdicts(spark):
    cases = {
        "https://www.example.org/en/17?x": ("example.org/en/1", "block"), "http://EXAMPLE.org/es/": ("example.org/es/", "block"),
        "http://notexample.org/es/": ("org/", "allow"), "http://example.org": (None, "allow"), "http://a.com/fr/x": ("com/fr/", "allow"),
        "http://a.com/de/": ("com/de/", "block"), "http://a.com/DE/": (None, "allow"), "https://free-bets.a.net/x": (None, "block"),
        "no scheme": (None, "block"), "": (None, "block"), None: (None, "block"), "http://a.net/?u=http://b.org/": (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    assert {r["row"]["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()} == cases
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every fifth holds invented insults or sign-ridden words."""
    rows = []
    for k in range(600):
        split = words(k, 60)
        if k % 5 == 0:
            split = [w + "$$$" if i % 3 else "zzwug" for i, w in enumerate(split)]
        rows.append((k, " ".join(split), int(k % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, bad int")


@pytest.mark.parametrize("score, flip", [(toxicity.score_toxicity, False), (quality_net.score_quality, True)])
def test_models_on_held_out_texts(labelled, docs, score, flip):
    labels = labelled.select("doc_id", F.when(F.lit(flip), 1 - F.col("bad")).otherwise(F.col("bad")).alias("label_"))
    known = training_labels(labels, "label_")
    rows = score(labelled, known).collect()
    right = [(r["score"] >= 0.5) == ((r["row"]["bad"] == 1) != flip) for r in rows]
    assert np.mean(right) > 0.98
    assert all(0 <= r["score"] <= 1 for r in score(docs, known).collect())
    assert score(docs.limit(0), known.limit(0)).count() == 0


def test_packed_places_round_trip():
    rng = np.random.default_rng(5)
    texts = [np.sort(rng.choice(300_000, n, replace=False)) for n in (1, 0, 7, 40_000, 0, 2)] + [np.array([0]), np.array([299_999])]
    packed = toxicity.pack_places(np.concatenate(texts), np.array([len(t) for t in texts]))
    places, held_by = toxicity.unpack_places(packed)
    assert held_by.tolist() == [len(t) for t in texts] and (places == np.concatenate(texts)).all()
    assert [len(a) for a in toxicity.unpack_places([])] == [0, 0]


def test_sending_words_takes_little_memory():
    """Made-up texts that share all their words: 1.5 million places in a batch."""
    texts = [" ".join(f"w{i}" for i in range(1500))] * 1000
    batch = pa.RecordBatch.from_pydict({"row": range(1000), "text": texts})
    tracemalloc.start()
    held_by = 0
    for part in toxicity.send_batch(batch, 7):
        if part["row"].null_count:
            places, counts = toxicity.unpack_places(part["texts"].to_pylist())
            assert (places.reshape(-1, 1000) == np.arange(1000)).all()
            held_by += counts.sum()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held_by == 1_500_000 and peak < 40 * held_by


def test_toxic_words_differ_by_an_accent(spark):
    """Made-up texts: the insult differs from an ordinary word in one accented letter."""
    rows = [(k, " ".join(words(k, 60) + ["stönerain" if k % 5 == 0 else "stùnerain"]), int(k % 5 == 0))
            for k in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    found = toxicity.score_toxicity(texts, training_labels(texts, "bad")).collect()
    assert len(found) == 600
    assert np.mean([(r["score"] >= 0.5) == (r["row"]["bad"] == 1) for r in found]) > 0.98


def test_urls_fit_rules_however_rare_their_tokens(spark):
    """Made-up urls: every way to write a pattern, with each of its words common elsewhere."""
    fit = ["sports-betting", "sportsbetting", "buy-viagra", "buyviagra", "ads-track", "ads-tracker", "ads-tracking",
           "payday-loan", "payday-loans", "free-bets", "cheap-pills", "spam-farm", "link-farm"]
    for common in ("ads payday sports buy free cheap spam link", "track loans loan betting viagra bets pills farm"):
        urls = [f"http://a.net/{w}" for w in fit] + [f"http://b.net/{w}/{k}" for w in common.split() for k in range(20)]
        rules = url_rules.all_rules()
        pages = spark.createDataFrame([(u,) for u in urls], "url string")
        for r in url_rules.judge_urls(pages).collect():
            fits = any(re.match(rule.pattern, r["host"] + r["path"], re.DOTALL) for rule in rules)
            assert r["verdict"] == ("block" if fits else "allow"), r["row"]["url"]
            assert fits == (r["host"] == "a.net")


def test_short_license_notices(spark):
    texts = {"Some text.\nAll rights reserved.": "all-rights-reserved", "(c) A. Body, all\nrights reserved": "all-rights-reserved",
             "All seats are taken, and the rights to the film stay reserved.": "", "all rights": ""}
    found = license_scan.find_licenses(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["row"]["text"]: r["labels"] for r in found.collect()} == texts


def test_wrapped_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n")
    bsd = (" * Redistribution and use in source and binary forms, with or without\n * modification, are permitted "
           "provided that the following conditions\n * are met:\n")
    apart = " other words here".join(mit.split())
    found = license_scan.find_licenses(spark.createDataFrame([(mit,), (bsd,), (mit + bsd,), (apart,)], "text string"))
    assert [r["labels"] for r in found.collect()] == ["mit", "bsd", "bsd,mit", ""]


def test_related_licenses_are_told_apart(spark):
    terms = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
    licensed = "This work is licensed under {} License."
    texts = {
        "This program " + terms.format("General Public License"): "gpl",
        "This library " + terms.format("Lesser General Public License"): "lgpl",
        "This program " + terms.format("Affero General Public License"): "agpl",
        licensed.format("the GNU Lesser General Public"): "lgpl", licensed.format("the GNU General Public"): "gpl",
        licensed.format("a Creative Commons Attribution 4.0 International"): "cc-by",
        licensed.format("a Creative Commons Attribution-ShareAlike 4.0 International"): "cc-by-sa",
        licensed.format("a Creative Commons Attribution-NonCommercial 4.0 International"): "cc-by-nc",
        licensed.format("the Creative Commons Attribution Public"): ""}
    found = license_scan.find_licenses(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["row"]["text"]: r["labels"] for r in found.collect()} == texts


def test_templates_match_brute_force(spark):
    """Made-up texts from a few words, most of them the template's."""
    rng = np.random.default_rng(13)
    own = "one two three four five two six".split()
    templates = [license_scan.Template("t", " ".join(own), "three", "bad")]
    texts = [" ".join(rng.choice([*own, "x", "y", "bad"], rng.integers(0, 25), p=[0.12] * 7 + [0.06, 0.06, 0.04])) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    labelled = 0
    for r in license_scan.find_licenses(table, templates=templates).collect():
        split = r["row"]["text"].split()
        parts = [set(split[i: i + 9]) for i in range(len(split))]
        most = max((len(p & set(own)) for p in parts if "three" in p and "bad" not in p), default=0)
        assert (r["labels"], r["score"]) == (("t", most / 6) if most >= 5 else ("", 0.0)), r["row"]["text"]
        labelled += most >= 5
    assert 20 < labelled < 280


@needs_vocabulary
def test_packing_spreads_small_sources(spark):
    """Made-up texts of 80 sources, each stored in one run."""
    rows = [(100 * s + k, " ".join(words(100 * s + k, 60)), f"source {s:02}") for s in range(80) for k in range(20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(3)
    found = packing.pack(texts, default_tokenizer_path()).toPandas()
    assert found["length"].sum() == found.groupby("doc_id")["doc_tokens"].first().sum()
    half = found["sequence_id"] < found["sequence_id"].max() / 2
    tokens = found["length"].groupby(found["doc_id"] // 100).sum()
    share = found["length"][half].groupby(found["doc_id"] // 100).sum().reindex(tokens.index, fill_value=0) / tokens
    assert share.between(0.4, 0.6).all()
