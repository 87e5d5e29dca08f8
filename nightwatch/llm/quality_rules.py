"""Quality rules for documents: counts, repetition and distance from normal language.

Besides simple limits, each document's histograms of character classes and
of common words are compared with those of all documents of its language by
the Jensen-Shannon distance.  Texts of symbols, capitals or bare word lists
lie far from running prose in one of the two.  The few words of a short text
scatter around the shares of its language, so its limit is wider.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.session import store

# The most frequent function words of each supported language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "ein"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una", "para"],
}
SYMBOLS = r"[#*$%&|<>]"
SPACES = r"[\x20\x09-\x0D]"
# Character classes beside the remaining letters and marks.
CHARACTER_CLASSES = {"capitals": r"\p{Lu}", "digits": r"\p{Nd}", "punctuation": r"[.,;:!?'\"()\[\]-]"}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.28
# The squared distance of n words drawn from the reference itself is about
# chi-square / (8 n ln 2) with 16 degrees of freedom, one less than the
# histogram's bins.  One draw in a thousand exceeds this value / n.
WORD_NOISE = 39.3 / (8 * math.log(2))


def _without(text: Column, pattern: str) -> Column:
    """How many characters of a text match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(df: DataFrame, window: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: words inside word windows that occur twice or more in the text.

    Windows of word hashes are sorted with their positions, so equal windows
    are neighbours; each text costs a sort of its own words and no shuffle.
    """
    count = F.greatest(F.size("words") - window + 1, F.lit(0))
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    shifted = [F.slice("hashes", k + 1, count).alias(f"h{k}") for k in range(window)]
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")).alias("place")
    df = df.withColumn("windows", F.sort_array(F.arrays_zip(*shifted, places)))

    def twins(a: Column, b: Column) -> Column:
        same = a["h0"] == b["h0"]
        for k in range(1, window):
            same = same & (a[f"h{k}"] == b[f"h{k}"])
        return F.when(same, F.array(a["place"], b["place"]))

    pairs = F.filter(F.zip_with("windows", F.slice("windows", 2, F.size("windows")), twins), lambda p: p.isNotNull())
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(pairs)), lambda p: F.array(*[p + k for k in range(window)])))
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))


def _only_listed(words: Column, listed: list[str]) -> Column:
    """A text cut down to the listed words, each between two spaces, so that counting one is cheap."""
    return F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(listed)), "  "), F.lit(" "))


def measure(docs: DataFrame) -> DataFrame:
    """The input row as ``document`` and the measures of its text beside it."""
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    language = F.col("document.lang").cast("string")
    spaced, common = F.lit(None).cast("string"), F.lit(None).cast("array<double>")
    for name, listed in COMMON_WORDS.items():
        spaced = F.when(language == name, _only_listed(F.col("words"), listed)).otherwise(spaced)
        counts = [(F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(f" {w} "), F.lit(""))))
                  / (len(w.encode()) + 2) for w in listed]
        common = F.when(language == name, F.array(*counts)).otherwise(common)
    # Small letters and spaces go first: the other classes are counted in what little is left.
    df = docs.select(F.struct("*").alias("document")).withColumn("text", text) \
        .withColumn("words", F.array_remove(F.split("text", SPACES + "+"), "")).withColumn("lines", lines) \
        .withColumn("rare", F.regexp_replace("text", r"[a-z\x20\x09-\x0D\p{Ll}]+", ""))
    df = _repeated_words(df).withColumn("spaced", spaced).withColumn("common", common) \
        .withColumn("n_words", F.size("words").cast("long")) \
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long")) \
        .withColumn("n_symbols", _without(F.col("rare"), SYMBOLS).cast("long")) \
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")) \
        .withColumn("classes", F.array(*[_without(F.col("rare"), p).cast("double") for p in CHARACTER_CLASSES.values()]))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    other = F.col("word_chars") - F.col("n_symbols") - total("classes")
    return df.select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.concat("classes", F.array(F.col("n_symbols").cast("double"), other)).alias("characters"),
        F.concat("common", F.array(F.col("n_words") - total("common"))).alias("common"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.when(total > 0, F.transform(F.arrays_zip(counts.alias("x"), F.array_repeat(total, F.size(counts)).alias("t")),
                                         lambda c: c["x"] / c["t"]))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``text`` and ``lang``; other columns are free).

    Returns the input row as struct ``document``, its counts, the two
    distances, ``base_failed`` and ``kept``.  A null text counts as empty and
    fails.  A null or unlisted language has no common words, and its rows
    pass that comparison.  References are the summed histograms of all rows
    of a language that pass the base limits, one row per listed language.
    """
    measured = store(measure(docs), "measures")
    language = F.when(F.col("document.lang").isin(*COMMON_WORDS), F.col("document.lang")).otherwise("")
    sums = [F.array(*[F.sum(F.col(column)[k]) for k in range(size)]).alias(f"all_{column}")
            for column, size in (("characters", len(CHARACTER_CLASSES) + 2),
                                 ("common", 1 + len(COMMON_WORDS["en"])))]
    # One row per listed language and one for the rest.
    references = measured.where("not base_failed").groupBy(language.alias("language")).agg(*sums)
    judged = measured.withColumn("language", language).join(F.broadcast(references), "language", "left")
    for name, column in (("character_distance", "characters"), ("word_distance", "common")):
        judged = judged.withColumn("p", _shares(F.col(column))).withColumn("q", _shares(F.col(f"all_{column}"))) \
            .withColumn(name, jensen_shannon(F.col("p"), F.col("q")))
    word_limit = F.greatest(F.lit(MAX_WORD_DISTANCE), F.sqrt(WORD_NOISE / F.greatest("n_words", F.lit(1))))
    far = (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE) \
        | (F.coalesce("word_distance", F.lit(0.0)) > word_limit)
    return judged.select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "character_distance", "word_distance", "base_failed",
                         (~F.col("base_failed") & ~far).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_quality(docs)
    return judged.select("document.doc_id", *[c for c in judged.columns if c != "document"])
