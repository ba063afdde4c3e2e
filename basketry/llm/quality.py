"""Quality rules: a table of thresholds compiled into one projection over whole texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import SPACE, WORD, let

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "on",
              "der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "des", "im",
              "de", "la", "que", "el", "en", "los", "se", "del", "las", "un", "por",
              "le", "les", "et", "du", "une", "est", "pour", "dans")

# (rule, measure, least, most, from words): a text of that many words or more fails a rule when
# the measure lies outside the bounds.
RULES = (
    ("too_short", "n_words", 10, None, 0),
    ("word_length", "mean_word_chars", 1.5, 25, 0),
    ("symbols", "symbols_per_word", None, 0.1, 0),
    ("repeated_lines", "dup_line_share", None, 0.4, 0),
    ("repeated_words", "repeat_word_share", None, 0.2, 0),
    ("stop_words", "stop_word_share", 0.02, None, 30),
)
WINDOW = 5


def _repeated_words(words: Column, n: Column) -> Column:
    """Words inside windows of five words that the text holds twice or more.

    Windows are compared by 64-bit hash. Sorting (hash, place) puts equal windows side by side;
    the places of those that have an equal neighbour, in order, then cover their words.
    """
    hashes = F.transform(F.sequence(F.lit(1), n - WINDOW + 1),
                         lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.when(
            k + 1 < F.size(places), F.least(F.lit(WINDOW), F.get(places, k + 1) - p)).otherwise(F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def twins(pairs: Column) -> Column:
        same = lambda p, q: F.coalesce(p["h"] == q["h"], F.lit(False))
        hit = F.filter(pairs, lambda p, k: same(p, F.get(pairs, k + 1)) | same(p, F.get(pairs, k - 1)))
        return let(F.array_sort(F.transform(hit, lambda p: p["i"])), covered)

    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), twins)))
    return F.when(n < WINDOW + 1, F.lit(0)).otherwise(found)


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; a NULL or empty text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    long = lambda c: c.cast("long")
    return let(words, lambda w: let(lines, lambda l: F.struct(
        long(F.size(w)).alias("n_words"),
        long(F.length(F.array_join(w, ""))).alias("word_chars"),
        long(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        long(F.size(l)).alias("n_lines"),
        long(F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines"),
        long(_repeated_words(w, F.size(w))).alias("n_repeat_words"),
        long(F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS)))).alias("n_stop_words"))))


def failed_rules(rules: Sequence[tuple] = RULES) -> Column:
    """Names of the rules that a row of measures fails, from the threshold table."""
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    measures = {"n_words": F.col("n_words"), "mean_word_chars": per("word_chars", "n_words"),
                "symbols_per_word": per("n_symbols", "n_words"), "dup_line_share": per("n_dup_lines", "n_lines"),
                "repeat_word_share": per("n_repeat_words", "n_words"), "stop_word_share": per("n_stop_words", "n_words")}
    checks = []
    for name, measure, least, most, from_words in rules:
        bounds = ([measures[measure] < least] if least is not None else []) + \
                 ([measures[measure] > most] if most is not None else [])
        checks.append(F.when((F.col("n_words") >= from_words) & reduce(lambda a, b: a | b, bounds), F.lit(name)))
    return F.array_compact(F.array(*checks))


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        rules: Sequence[tuple] = RULES) -> DataFrame:
    """Measure every text and name the rules it fails; one row per row of ``docs``.

    Returns the key, the measures, ``failed`` (rule names, empty for a good text) and ``kept``.
    NULL and empty texts have no words and fail ``too_short``. No row is moved: the work is
    one projection over the scan.
    """
    measured = docs.select(F.col(key), text_measures(F.col(text)).alias("m")).select(key, "m.*")
    return measured.withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)
