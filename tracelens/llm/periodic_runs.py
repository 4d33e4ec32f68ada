"""Maximal periodic runs of words in texts: the same few words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are the same) that
is at least ``MIN_WORDS`` and ``MIN_PERIODS * q`` words long and that no neighbouring word extends.

Runs are found through Lyndon words. Under one of two opposite orders of the words, the first full
period of a run that is a Lyndon word is also the longest one from its place. The first phase of
Baier's suffix sorting groups suffixes by just that longest Lyndon word, so running it once for each
order gives every candidate root. Each root is then extended to both sides by longest-common-extension
queries, and is a run if it extends far enough.

Only stretches that could hold a run are sorted: each of a run's words stands in it at least
``MIN_PERIODS`` times, so rarer words cut a text into pieces, and again within each piece.

Texts are worked on one by one inside Arrow batches and never shuffled; memory is bounded by a
batch of texts. Defined results: null, empty and blank texts have no words and no runs; repeated
rows each get a result; an empty table gives an empty result; input columns of any name are
carried along in ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
#: Words of texts that are searched together; a longer text is searched alone.
WORDS_PER_BLOCK = 300_000


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place of several strings in a row.

    ``symbols`` holds positive numbers, and 0 before each string. The end of a string is smaller
    than any symbol. Groups of suffixes are taken from the largest to the smallest. All in a group
    begin with the same Lyndon word, the longest from there. For each of them, the nearest place to
    the left in a smaller group has a longer Lyndon word, which this one continues: that place moves
    to a new group just above its old one, the higher the more copies of this word follow it.
    """
    n = len(symbols)
    values, numbers = np.unique(symbols, return_inverse=True)
    order = np.argsort(numbers, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(numbers))[:-1])]
    group_of, taken_group = numbers.tolist(), -1
    below, above = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    size_of, found = [1] * len(values), [0] * n
    left = list(range(-1, n - 1))  # leads to the nearest place on the left that isn't taken yet
    group = len(values) - 1
    while group > 0:  # group 0 has the zeros
        size, copies = size_of[group], {}
        taken = [i for i in members[group] if group_of[i] == group]
        members[group] = None
        for i in taken:
            found[i] = size
            group_of[i] = taken_group
        for i in taken:
            place = left[i]
            while group_of[place] == taken_group:
                place = left[place]
            while left[i] != place:  # later searches jump straight there
                left[i], i = place, left[i]
            copies[place] = copies.get(place, 0) + 1
        new = {}
        for place, times in sorted(copies.items(), key=lambda c: -c[1]):
            old = group_of[place]
            if not old:
                continue
            target = new.get((old, times))
            if target is None:
                target = new[old, times] = len(size_of)
                size_of.append(size_of[old] + times * size)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = above[old] = target
            members[target].append(place)
            group_of[place] = target
        group = below[group]
    return np.array(found, np.int64)


class CommonExtensions:
    """Lengths of equal stretches in an array, from numbers for all stretches of 1, 2, 4, ... symbols."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.numbers = [np.unique(symbols, return_inverse=True)[1]]
        while (width := 1 << len(self.numbers)) <= longest:
            half = self.numbers[-1]
            pairs = half[: len(symbols) - width + 1] * np.int64(len(symbols)) + half[width // 2:]
            self.numbers.append(np.unique(pairs, return_inverse=True)[1])

    def lengths(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How far the symbols from ``a`` and ``b`` on are equal, or those before them; ``a < b``."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.numbers))):
            numbers, width = self.numbers[k], 1 << k
            i, j = (a + length, b + length) if forward else (a - length - width, b - length - width)
            inside = np.flatnonzero((i >= 0) & (j < len(numbers)))
            length[inside[numbers[i[inside]] == numbers[j[inside]]]] += width
        return length


def string_runs(symbols: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, ...]:
    """(start, length, period) of the runs of several strings in a row, each with a 0 before it."""
    gaps = np.flatnonzero(np.append(symbols, 0) == 0)
    apart = np.append(symbols, 0)
    apart[gaps] = -1 - np.arange(len(gaps))  # no two ends are equal
    same = CommonExtensions(apart, int(np.diff(gaps).max(initial=1)))
    runs = []
    for order in (symbols, np.where(symbols > 0, symbols.max(initial=0) + 1 - symbols, 0)):
        period = lyndon_lengths(order)
        root = np.flatnonzero(period)
        period = period[root]
        before = same.lengths(root, root + period, forward=False)
        after = same.lengths(root, root + period, forward=True)
        length = before + period + after
        long_enough = length >= np.maximum(min_words, min_periods * period)
        runs.append(np.stack([root - before, length, period], axis=1)[long_enough])
    return tuple(np.unique(np.concatenate(runs), axis=0).T)


def _could_repeat(at: np.ndarray, number: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Which words may be in a run. Words that are too rare cut the text into pieces, and the pieces
    have rare words of their own; this ends when a round leaves out less than a tenth."""
    left = np.arange(len(at))
    while len(left):
        piece = np.cumsum(np.diff(at[left], prepend=at[0]) != 1)
        keys = piece * np.int64(number.max() + 1) + number[left]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        keep = (counts[which] >= min_periods) & (np.bincount(piece)[piece] >= min_words)
        left, before = left[keep], len(left)
        if len(left) > 0.9 * before:
            break
    return left


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> list[np.ndarray]:
    """Runs of each text, given as its words: rows of (start, length, period) by start, then period."""
    starts = np.cumsum([0, *[len(words) + 1 for words in texts]])  # texts don't touch
    at, number = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for words, start in zip(texts, starts):
        first: dict[bytes, int] = {}
        own = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
        often = np.flatnonzero(np.bincount(own)[own] >= min_periods) if len(own) >= min_words else own[:0]
        at.append(start + often)
        number.append(own[often])
    at, number = np.concatenate(at), np.concatenate(number)
    left = _could_repeat(at, number, min_words, min_periods)
    at, number = at[left], number[left]
    if not len(at):
        return [np.empty((0, 3), np.int64)] * len(texts)
    begins = np.flatnonzero(np.diff(at, prepend=-1) != 1)
    symbols, places = np.insert(number + 1, begins, 0), np.insert(at, begins, -1)
    start, length, period = string_runs(symbols, min_words, min_periods)
    start = places[start]
    order = np.lexsort((period, start))
    owner = np.searchsorted(starts, start, side="right") - 1
    runs = np.stack([start - starts[owner], length, period], axis=1)[order]
    return np.split(runs, np.searchsorted(owner[order], np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of successive texts, in lists of bounded size."""
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if block and size + len(words) > WORDS_PER_BLOCK:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def with_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per document: ``row`` (the input row), ``n_words``, ``runs`` (start, length, period;
    in words, by start, then period) and ``collapsed`` (the text with one period of each run)."""
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, "
                 "collapsed string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, found, collapsed = [], [], []
            for block in _blocks(batch.cast(pa.binary())):
                runs = find_runs(block, min_words, min_periods)
                sizes += map(len, block)
                found += runs
                collapsed += map(without_repeats, block, runs)
            every = np.concatenate([*found, np.empty((0, 3), np.int64)])
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(column) for column in every.T], fields=list(run_type))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    return rows.withColumn("found", search("text")).select("row", "found.*")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document of ``with_runs``: its doc_id, number of runs, the run that repeats most often
    (the first of equals), and checksums of all runs and of the collapsed text."""
    # Compared as fractions: length / period of one against the other.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda b, r: F.when(more(r, b), r).otherwise(b))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(F.col("row.doc_id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
                        best.alias("best"), F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
