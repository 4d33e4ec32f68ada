"""Rule-based quality verdicts from counts and distribution divergence.

A document is rejected for one of two reasons:

* its base counts fail: fewer than 20 words, or over 30% of its words lie in
  8-word windows that occur twice or more in the text;
* its make-up is far from what is usual in its language: the Jensen-Shannon
  distance between its character-class histogram, or its common-word histogram,
  and the language's reference exceeds a limit. Short texts have noisy
  histograms, so each comparison asks for a minimum length.

The references are the medians of every document's histogram per language, so
junk or a much-copied text moves them little as long as it is a minority.

Everything is a DataFrame expression; texts are never shuffled.

Defined results: a null text counts as empty and fails the base rules; a null or
unknown language is a language of its own; repeated rows each get a verdict;
an empty table gives an empty result; input columns of any name are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import new_work_dir
from tracelens.tables import table_path

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words below which a histogram is not compared.
MIN_WORDS_FOR_CHARACTERS = 20
MIN_WORDS_FOR_COMMON_WORDS = 100
#: Jensen-Shannon distances (0 to 1) above which a document is rejected.
MAX_CHARACTER_DISTANCE = 0.22
MAX_COMMON_WORD_DISTANCE = 0.25

#: The most frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}

_ANY_COMMON_WORD = sorted({form for words in COMMON_WORDS.values() for w in words
                           for form in (w, w.capitalize(), w.upper())})


def _share_histogram(counts: list[Column], total: Column) -> Column:
    return F.array(*[F.when(total > 0, c / total).otherwise(F.lit(0.0)) for c in counts])


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def with_histograms(docs: DataFrame) -> DataFrame:
    """Adds to (row, text, lang) the words and the two histograms.

    ``characters``: shares of upper-case letters, digits, sentence punctuation,
    other ASCII symbols, and all remaining characters of the words.
    ``common``: shares among all words of each common word of the language, and
    of all other words; an unlisted language has only the latter.
    """
    nothing = F.array().cast("array<string>")
    listed = nothing
    for lang, words in COMMON_WORDS.items():
        listed = F.when(F.col("lang") == lang, F.array(*map(F.lit, words))).otherwise(listed)
    docs = docs.withColumns({
        "words": _split_words(F.col("text")),
        # Upper case, digits and ASCII signs: all that is neither lower case nor space.
        "signs": F.regexp_replace("text", r"[a-z\x00-\x20\x7F-\x{10FFFF}]+", ""),
        "listed": listed,
    })
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        # Most words are in no list: they go before the slower search for a place.
        "places": F.filter(
            F.transform(F.filter("words", lambda w: w.isin(_ANY_COMMON_WORD)),
                        lambda w: F.array_position(F.col("listed"), F.lower(w))),
            lambda p: p > 0),
    })
    count = lambda others: F.length(F.regexp_replace("signs", others, ""))
    upper, digits, stops = count("[^A-Z]+"), count("[^0-9]+"), count(r"""[^.,;:!?'"()\-]+""")
    docs = docs.withColumns({"upper": upper, "digits": digits, "stops": stops,
                             "n_signs": F.length("signs")})
    times = lambda k: F.size(F.filter("places", lambda p: p == k))
    return docs.withColumns({
        "characters": _share_histogram(
            [F.col("upper"), F.col("digits"), F.col("stops"),
             F.col("n_signs") - F.col("upper") - F.col("digits") - F.col("stops"),
             F.greatest(F.col("word_chars") - F.col("n_signs"), F.lit(0))], F.col("word_chars")),
        "common": _share_histogram(
            [*map(times, range(1, 13)), F.col("n_words") - F.size("places")], F.col("n_words")),
    })


def language_references(docs: DataFrame) -> DataFrame:
    """Median histogram bins per language over all documents long enough to compare."""
    long_enough = with_histograms(docs).where(F.col("n_words") >= MIN_WORDS_FOR_COMMON_WORDS)
    middle = lambda name, bins: F.array(*[
        F.percentile_approx(F.col(name)[k], 0.5, 1000) for k in range(bins)])
    return long_enough.groupBy(F.col("lang").alias("ref_lang")).agg(
        middle("characters", 5).alias("ref_characters"), middle("common", 13).alias("ref_common"))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits; q is scaled to sum to 1."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    scaled = F.transform(F.arrays_zip(p.alias("p"), q.alias("q")),
                         lambda z: F.struct(z["p"].alias("p"), (z["q"] / total(q)).alias("q")))
    terms = F.transform(scaled, lambda z: (part(z["p"], (z["p"] + z["q"]) / 2)
                                           + part(z["q"], (z["p"] + z["q"]) / 2)) / 2)
    return F.sqrt(F.greatest(total(terms), F.lit(0.0)))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """``n_repeat_words``: words inside 8-word windows that occur twice or more."""
    docs = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    window = lambda x, i: F.xxhash64(x, *[F.col("hashes")[i + k] for k in range(1, WINDOW)])
    docs = docs.withColumn("windows", F.when(
        F.col("n_words") >= WINDOW,
        F.transform(F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))),
                    window)).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window are sorted.
    docs = docs.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda s, j: F.coalesce(F.get(F.col("ordered"), j)["h"] == s["h"], F.lit(False))
    docs = docs.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda s, i: same(s, i - 1) | same(s, i + 1)), lambda s: s["i"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(WINDOW))).alias("n"),
                              p.alias("last")),
        lambda a: a["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: ``row`` (the whole input row), the counts, the two
    distances (null where the text is too short), ``base_failed`` and ``kept``."""
    base = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.col(lang).alias("lang"))
    # Stored, so that Spark knows how small the references are before it plans the join.
    folder = new_work_dir(docs.sparkSession, "language-references")
    language_references(base.select("text", "lang")).write.parquet(f"{folder}/references")
    references = docs.sparkSession.read.parquet(f"{folder}/references")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = with_histograms(base).withColumns({
        "lines": lines, "n_symbols": F.length(F.regexp_replace("signs", r"[^#*$%&|<>]+", "")).cast("long")})
    found = found.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    found = _with_repeated_words(found.drop("text", "lines", "signs", "places", "listed"))
    found = found.join(references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    far = lambda name, least: F.when(F.col("n_words") >= least, jensen_shannon_distance(
        F.col(name), F.col(f"ref_{name}")))
    found = found.withColumns({
        "character_distance": far("characters", MIN_WORDS_FOR_CHARACTERS),
        "common_word_distance": far("common", MIN_WORDS_FOR_COMMON_WORDS),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})
    usual = (F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE, F.lit(True))
             & F.coalesce(F.col("common_word_distance") <= MAX_COMMON_WORD_DISTANCE, F.lit(True)))
    return found.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "character_distance", "common_word_distance", "base_failed",
                        (~F.col("base_failed") & usual).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The input rows that pass, with their columns as they were."""
    # Spark would copy the long expressions behind ``kept`` into a filter below each step
    # that made them; it doesn't move a filter past a column that isn't deterministic.
    judged = judge(docs).withColumn("position", F.monotonically_increasing_id())
    return judged.where("kept and position >= 0").select("row.*")


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    found = judge(spark.read.parquet(table_path(base_dir, "documents")))
    return found.select(F.col("row.doc_id").alias("doc_id"), *[c for c in found.columns if c != "row"])
