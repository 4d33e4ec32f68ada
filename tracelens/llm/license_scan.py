"""License notices in texts: exact phrases, and passages that contain a template.

Two searches share one pass over the words of each text:

* phrases, found wherever their words stand consecutively;
* templates, found by an exact set-similarity join: a text meets a template when a
  window of it holds at least ``MIN_CONTAINMENT`` of the template's distinct words, with
  all those that tell its license from others and none that name another one.
  Windows are ``WINDOW`` times as long as the template and begin at every word, whatever
  the line breaks. All template words are put in one global order, rarest first. A text
  that meets a template must hold one of the template's first words in that order
  (prefix filter), and enough of its words anywhere (length filter); a window can't begin
  where too few of them are left (positional filter). Only windows of text and template
  pairs that pass are compared.

Everything is a DataFrame expression; the templates are few and given by the
caller, and texts are never shuffled.

Defined results: a null or empty text has no words, no places and empty labels;
repeated rows each get their own result; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.tables import table_path

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Template(NamedTuple):
    """A license notice; a passage must hold all words of ``needs`` and none of ``without``."""

    label: str
    text: str
    needs: str = ""
    without: str = ""


#: Opening sentences of common license notices.
TEMPLATES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                    "software and associated documentation files"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use "
                         "this file except in compliance with the License", "apache"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted provided that the following conditions are met"),
    Template("gpl", "This work is licensed under the GNU General Public License", "gnu general", "lesser affero"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
                    "of the GNU General Public License", "gnu general", "lesser affero"),
    Template("lgpl", "This work is licensed under the GNU Lesser General Public License", "gnu lesser"),
    Template("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms "
                     "of the GNU Lesser General Public License", "gnu lesser"),
    Template("agpl", "This program is free software: you can redistribute it and/or modify it under the terms "
                     "of the GNU Affero General Public License", "gnu affero"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
             "creative commons attribution", "sharealike noncommercial noderivatives noderivs"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                         "License", "creative commons sharealike", "noncommercial"),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                         "International License", "creative commons noncommercial"),
    Template("all-rights-reserved", "All rights reserved"),
]
MIN_CONTAINMENT = 0.8
#: Room for words that a notice has besides the template's.
WINDOW = 1.25

_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    """Lower-cased (A to Z only) words of a text in order."""
    ascii_lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(ascii_lower, _GAP + "+"), "")


def _word_list(text: str) -> list[str]:
    import re

    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


class IndexedTemplate(NamedTuple):
    """A template's distinct words, rarest first, how many a window must hold, and its length."""

    template: Template
    words: list[str]
    needed: int
    window: int


def template_prefixes(texts: DataFrame, templates: list[Template], min_containment: float) -> list[IndexedTemplate]:
    """The templates with their words in one global order.

    A word's frequency is the number of texts that hold it. Only template words
    are counted, so the counts are as small as the templates whatever the corpus.
    """
    every = sorted({w for t in templates for w in _word_list(t.text)})
    held = texts.select(F.explode(F.array_intersect(
        _words(F.col("text")), F.array(*map(F.lit, every)))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    found = []
    for t in templates:
        words = sorted(set(_word_list(t.text)), key=lambda w: (counts.get(w, 0), w))
        if words:
            found.append(IndexedTemplate(t, words, math.ceil(min_containment * len(words)),
                                         math.ceil(WINDOW * len(_word_list(t.text)))))
    return found


def _template_hits(words: Column, held: Column, indexed: list[IndexedTemplate]) -> Column:
    """(label, containment) of every template that some window of ``words`` meets; ``held``
    has the distinct template words among them."""
    listed = lambda names: F.array(*map(F.lit, names)).cast("array<string>")
    hits = []
    for template, own, needed, window in indexed:
        needs, without = (listed(text.split()) for text in (template.needs, template.without))
        # The fullest windows include one that begins with a template word.
        starts = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(listed(own), w), i)),
                          lambda i: i.isNotNull())
        # From the last few such places on, too few template words are left.
        starts = F.slice(F.reverse(starts), needed, 1 << 30)

        def shared(i: Column) -> Column:
            part = F.slice(words, i + 1, window)
            fits = (F.size(F.array_except(needs, part)) == 0) & ~F.arrays_overlap(without, part)
            return F.when(fits, F.size(F.array_intersect(part, listed(own))))

        most = F.when(F.size(F.array_intersect(held, listed(own))) >= needed, F.array_max(F.transform(starts, shared)))
        hits.append(F.transform(F.filter(F.array(most), lambda n: n >= needed), lambda n: F.struct(
            F.lit(template.label).alias("label"), (n / len(own)).alias("score"))))
    return F.flatten(F.array(*hits))


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  templates: list[Template] | None = None,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document: ``row`` (the input row), ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (smallest and largest start of a place,
    words counted from 0), ``base_labels``, ``labels`` (templates' too) and ``score``
    (1 with a phrase, else the largest template containment found, else 0)."""
    phrases = {" ".join(_word_list(p)): label for p, label in (phrases or PHRASES).items()}
    base = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    indexed = template_prefixes(base.select("text"), templates or TEMPLATES, min_containment)

    # Places of a phrase: its words joined by any gaps, as whole words.
    pattern = lambda p: rf"(?i)(?<!{_WORD})(?={(_GAP + '+').join(p.split())}(?!{_WORD}))"
    possible = F.col("text").rlike("|".join(f"(?:{pattern(p)})" for p in phrases))
    first_words = sorted({w for t in indexed for w in t.words[: len(t.words) - t.needed + 1]})
    template_words = F.array(*map(F.lit, sorted({w for t in indexed for w in t.words})))
    any_first_word = F.col("text").rlike(rf"(?i)(?<!{_WORD})(?:{'|'.join(first_words)})(?!{_WORD})")
    none = F.array().cast("array<string>")
    found = base.withColumns({
        "n_words": F.regexp_count("text", F.lit(_WORD + "+")).cast("long"),
        "words": F.when(possible | any_first_word, _words(F.col("text"))).otherwise(none),
    })
    found = found.withColumn("held", F.array_intersect("words", template_words))
    starts = lambda p: F.filter(
        F.transform("words", lambda w, i: F.when((w == p.split()[0]) & (F.array_join(
            F.slice("words", i + 1, len(p.split())), " ") == p), i)), lambda i: i.isNotNull())
    labelled = lambda p, label: F.transform(
        starts(p), lambda i: F.struct(i.cast("long").alias("i"), F.lit(label).alias("label")))
    found = found.withColumn("places", F.flatten(F.array(*[labelled(*item) for item in phrases.items()])))
    found = found.withColumn("hits", _template_hits(F.col("words"), F.col("held"), indexed))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    return found.select(
        "row", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.i").alias("first_word"), F.array_max("places.i").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "hits.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("hits.score"), F.lit(0.0))).alias("score"))


def run_license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License places and labels of every document."""
    found = find_licenses(spark.read.parquet(table_path(base_dir, "documents")))
    return found.select(F.col("row.doc_id").alias("doc_id"), *[c for c in found.columns if c != "row"])
