"""Line dedup: delete runs of lines that already stand earlier in the corpus.

A run counts when it has ``window`` lines or ``words`` words, so a long passage written as a
single line counts too. Every shortest run of that kind is hashed, and each is compared with its
first occurrence. Longer runs are covered by the short ones inside them. No pairs of occurrences
are formed, so a line in a million documents costs a million rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import WORD, let

WINDOW = 3
WORDS = 50


def _windows(text: Column, window: int, words: int) -> Column:
    """Runs of ``window`` lines with words, and shorter ones of ``words`` words: their hash, first and last line."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        F.xxhash64(F.btrim(x)).alias("h"), i.alias("i"), F.regexp_count(x, F.lit(WORD)).alias("n")))

    def cut(full: Column, start: Column, size: int) -> Column:
        own = [F.get(full, start + k) for k in range(size)]
        enough = F.lit(True) if size == window else sum((x["n"] for x in own[1:]), own[0]["n"]) >= words
        return F.when(own[-1].isNotNull() & enough, F.struct(
            F.xxhash64(*[x["h"] for x in own]).alias("run"), own[0]["i"].alias("first"), own[-1]["i"].alias("last")))

    return let(F.filter(lines, lambda x: x["n"] > 0), lambda full: F.filter(F.flatten(F.transform(
        full, lambda _, s: F.array(*[cut(full, s, size) for size in range(1, window + 1)]))), lambda w: w.isNotNull()))


def repeated_line_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, words: int = WORDS) -> DataFrame:
    """Lines to delete per document: rows (key, lines), line numbers from 0.

    A line is listed when it lies in a run that stands earlier, in order of key and line, and has
    ``window`` or more lines or ``words`` or more words. Blank lines do not break or make a run.
    Rows with the same key count as one document. NULL texts repeat nothing.
    """
    found = (docs.select(F.col(key).alias("key"), F.explode(_windows(F.col(text), window, words)).alias("w"))
             .select("key", "w.*"))
    repeated = found.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run")
    matches = found.join(repeated, "run", "left_semi")
    place = F.struct("key", "first")
    earliest = (matches.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                .filter("origin < latest").select("run", "origin"))
    later = matches.join(earliest, "run").filter(place > F.col("origin"))
    runs = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("first", "last")), lambda r: F.sequence(r["first"], r["last"])))))
    return later.groupBy("key").agg(runs.alias("lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, words: int = WORDS) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text``.

    A document that consists of nothing but such runs is dropped; its lines are all kept
    elsewhere. All other rows stay, NULL and empty texts included, with all their columns.
    """
    runs = repeated_line_runs(docs, key, text, window, words).withColumnRenamed("key", "id")
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("k"))
    body = F.col("doc")[text]

    def shorter(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    cleaned = F.when(F.col("lines").isNull(), body).otherwise(let(F.split(body, "\n"), shorter))
    return (rows.join(runs, F.col("k") == F.col("id"), "left").select("doc", "lines", cleaned.alias("text"))
            .filter(F.col("lines").isNull() | F.col("text").rlike(WORD))
            .select(*[F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns]))
