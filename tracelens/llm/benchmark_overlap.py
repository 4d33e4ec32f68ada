"""Passages of benchmark items inside documents, for keeping test sets out of training data.

An item is cut into windows of ``WINDOW`` consecutive words (an item with fewer words is one
window). A window occurs where its words stand in a document one after another, whatever the
gaps between them. The search is a prefix-filtered join on shingles of ``SHINGLE`` words:

* the shingles at a window's two ends cover all of its words, so a window occurs exactly where
  both stand at the right distance;
* one pass over the texts finds the places of all item shingles, and how frequent each one is;
* each window is looked up by the rarer of its two shingles only (prefix filter), and not at all
  if one of them stands nowhere;
* a place found that way fixes the place of the other shingle, which must not lie before the
  text (positional bound), and is confirmed there.

Items may be many: Spark broadcasts their shingles only when the stored table is small, and
shuffles otherwise. Texts never leave their rows. Words are compared as 64-bit hashes; a full
window agrees on two of them. Places are kept per distinct text, so copies cost nothing extra.

Defined results: a null or empty text has no words and no spans; a null item text occurs
nowhere; rows of one item id count as one item, an item without an id gives spans but isn't
listed; repeated rows each get a result; an empty table of documents gives an empty result, one
of items no spans; input columns of any name are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.session import new_work_dir
from tracelens.tables import table_path

WINDOW = 10
SHINGLE = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that belong to no word.
_GAPS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Two independent hashes name a text.
_TEXT = ["text_hash", "text_hash_2"]


def split_words(text: Column) -> Column:
    """Words of a text in order, A to Z lower-cased: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(text, _UPPER + _GAPS, _LOWER + " " * len(_GAPS)), " "), "")


def _shingles(hashes: Column, width: int) -> Column:
    """One hash for each ``width`` consecutive word hashes, by the first one's place."""
    return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - width + 1, F.lit(0))), lambda h, i:
                       F.xxhash64(F.lit(width), h, *[F.get(hashes, i + k) for k in range(1, width)]))


def _with_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Adds ``shingles`` to a table with ``words``: one array of hashes per width."""
    texts = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return texts.withColumn("shingles", F.array(*[_shingles(F.col("hashes"), width) for width in widths]))


def item_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Distinct windows of all items: (item, first, last, gap, length), where ``first`` and ``last``
    are the shingles at a window's ends and ``gap`` is the distance between them."""
    words = items.select(F.col(item_id).cast("string").alias("item"), split_words(F.col(text)).alias("words"))
    words = _with_shingles(words.where(F.size("words") > 0), [*range(1, SHINGLE + 1)])
    length = F.least(F.size("words"), F.lit(WINDOW))
    own = F.get("shingles", F.least(length, F.lit(SHINGLE)) - 1)  # of the width that the item has room for
    gap = length - F.least(length, F.lit(SHINGLE))
    starts = words.select("item", own.alias("own"), gap.alias("gap"), length.alias("length"), F.explode_outer(
        F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    return starts.select("item", F.get("own", F.col("start")).alias("first"),
                         F.get("own", F.col("start") + F.col("gap")).alias("last"), "gap", "length").distinct()


def _hashed(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias(_TEXT[0]), F.xxhash64(F.lit(1), text).alias(_TEXT[1])]


def shingle_places(texts: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """Where the listed ``shingle``s stand: (text's hashes, shingle, place), once per distinct text."""
    words = _with_shingles(texts.select(*_hashed(F.col("text")), split_words(F.col("text")).alias("words")), widths)
    # A plain explode would first filter by the arrays' size, and build them a second time for that.
    every = words.select(*_TEXT, F.explode_outer("shingles").alias("row")).select(
        *_TEXT, F.posexplode_outer("row").alias("place", "shingle"))
    return every.join(shingles, "shingle").distinct()


def window_places(places: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: (text's hashes, start, length, item)."""
    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    count_of = lambda name: counts.select(F.col("shingle").alias(name), F.col("n").alias(f"n_{name}"))
    windows = windows.join(count_of("first"), "first").join(count_of("last"), "last")
    by_first = F.col("n_first") <= F.col("n_last")
    windows = windows.select(
        "item", "length", F.when(by_first, F.col("first")).otherwise(F.col("last")).alias("shingle"),
        F.when(by_first, F.col("last")).otherwise(F.col("first")).alias("other"),
        F.when(by_first, F.lit(0)).otherwise(F.col("gap")).alias("before"),
        F.when(by_first, F.col("gap")).otherwise(F.lit(0)).alias("other_before"))
    start = F.col("place") - F.col("before")
    found = places.join(windows, "shingle").where(start >= 0).select(
        *_TEXT, start.alias("start"), "length", "item", F.col("other").alias("shingle"),
        (start + F.col("other_before")).alias("place"))
    return found.join(places, [*_TEXT, "place", "shingle"], "left_semi").select(*_TEXT, "start", "length", "item")


def merged_spans(found: DataFrame) -> DataFrame:
    """Per text, the stretches of words that windows cover: ``spans`` of (start, length)."""
    order = Window.partitionBy(*_TEXT).orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.select(*_TEXT, "start", "length").distinct().withColumn(
        "begins", F.when(F.col("start") <= reached, 0).otherwise(1))
    spans = begins.withColumn("span", F.sum("begins").over(order)).groupBy(*_TEXT, "span").agg(
        F.min("start").cast("long").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
    return spans.groupBy(*_TEXT).agg(F.sort_array(F.collect_list(F.struct(
        "start", (F.col("end") - F.col("start")).alias("length")))).alias("spans"))


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """One row per document: ``row`` (the input row), ``n_words``, ``spans`` (stretches of words that
    item windows cover, as (start, length), words counted from 0) and ``items`` (ids, as sorted strings)."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "benchmark-overlap")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Stored, so that each step runs once and Spark knows how large a table is before it joins it.
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = stored(item_windows(items, item_id, item_text), "windows")
    widths = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    ends = windows.select(F.explode(F.array("first", "last")).alias("shingle")).distinct()
    texts = docs.select(F.col(text).alias("text"))
    places = stored(shingle_places(texts, stored(ends, "shingles"), sorted(widths) or [SHINGLE]), "places")
    found = stored(window_places(places, windows), "found")
    listed = found.groupBy(*_TEXT).agg(F.sort_array(F.collect_set("item")).alias("items"))
    passages = stored(merged_spans(found).join(listed, _TEXT), "passages")

    base = docs.select(F.struct("*").alias("row"), F.size(split_words(F.coalesce(F.col(text), F.lit(""))))
                       .cast("long").alias("n_words"), *_hashed(F.col(text)))
    none = F.array()
    return base.join(passages, _TEXT, "left").select(
        "row", "n_words", F.coalesce("spans", none.cast("array<struct<start:bigint,length:bigint>>")).alias("spans"),
        F.coalesce("items", none.cast("array<string>")).alias("items"))


def run_benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the items that they come from."""
    found = find_passages(spark.read.parquet(table_path(base_dir, "documents")),
                          spark.read.parquet(table_path(base_dir, "benchmark")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
