"""Find secrets: assignments, access keys and hex runs by pattern, other keys by randomness tests.

A long run of key characters is tested against what its encoding would give at random: the
frequencies of its characters (chi-squared), the runs above and below the middle of the
alphabet, and the correlation of neighbours. Ordinary long strings fail these tests. Where to
draw the line is decided over the whole corpus, apart for each band of lengths, so that the
share of truly random strings among the rejected ones stays below a set rate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import let, saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# "=" only ends a key, as padding, so in NAME=KEY the key stands by itself.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}=*"
LEAST_VALUE = 6
# A key must carry this many bits if random, or chance alone could write it.
LEAST_BITS = 96
FALSE_DISCOVERY = 0.05

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# (pattern of the whole run, alphabet), narrowest first.
ENCODINGS = (
    (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+=*$", "234567" + _UPPER),
    (r"^[0-9a-z]+$", _DIGITS + _LOWER),
    (r"^[0-9A-Za-z]+$", _DIGITS + _UPPER + _LOWER),
    (r"^[0-9A-Za-z_-]+=*$", "-" + _DIGITS + _UPPER + "_" + _LOWER),
    (r"^[0-9A-Za-z+/]+=*$", "+/" + _DIGITS + _UPPER + _LOWER),
)
_BLOCK = 256


def _running(start: Column, lengths: Column) -> Column:
    """Running sums of an array, each including its own entry."""
    step = lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))
    return F.slice(F.aggregate(lengths, F.array(start.cast("long")), step), 2, F.size(lengths))


def _running_sums(lengths: Column) -> Column:
    """Running sums, block by block, so a text with many matches copies short arrays only."""
    total = lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK))
    return let(blocks, lambda bs: let(_running(F.lit(0), F.transform(bs, total)), lambda ends: F.flatten(
        F.transform(bs, lambda b, i: _running(F.element_at(ends, i + 1) - total(b), b)))))


def match_spans(text: Column, pattern: str, kind: int, value: int = 0) -> Column:
    """Leftmost matches that do not overlap: structs of start, kind, end (exclusive, code points)
    and the text of group ``value``. What stands between the matches gives their places."""
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value))

    def place(m: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern), 1, F.size(m)), m,
                             lambda gap, x: (F.length(gap) + F.length(x)).cast("long"))
        return F.zip_with(let(lengths, _running_sums), F.arrays_zip(m.alias("m"), values.alias("v")), lambda end, x: F.struct(
            (end - F.length(x["m"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["v"].alias("value")))

    return F.when(text.rlike(pattern), let(found, place)).otherwise(nothing)


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (error under 1e-7 times the density's scale)."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    poly = reduce(lambda a, c: a * t + c, [F.lit(1.330274429), -1.821255978, 1.781477937, -0.356563782, 0.319381530]) * t
    upper = F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * poly
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _oddness(key: Column, alphabet: Column) -> Column:
    """Chance that a random string over ``alphabet`` looks as odd as ``key``, by three tests."""
    codes = F.filter(F.transform(F.filter(F.split(key, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c)), lambda v: v > 0)
    k = F.length(alphabet)
    middle, spread = (k + 1) / 2, F.sqrt((k * k - 1) / 12)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def battery(v: Column) -> Column:
        n, free = F.size(v), k - 1
        squares = total(F.transform(F.sequence(F.lit(1), k), lambda j: F.pow(F.size(F.filter(v, lambda x: x == j)), F.lit(2.0))))
        # Wilson and Hilferty: the cube root of chi-squared over its freedom is nearly normal.
        uniform = (F.cbrt((k * squares / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        pairs = F.zip_with(F.slice(v, 1, n - 1), F.slice(v, 2, n - 1), lambda x, y: F.struct(
            ((x > middle) != (y > middle)).cast("double").alias("turn"), ((x - middle) * (y - middle)).alias("product")))
        runs = let(pairs, lambda p: F.greatest(
            F.abs(total(F.transform(p, lambda x: x["turn"])) - (n - 1) / 2) / F.sqrt((n - 1) / 4),
            F.abs(total(F.transform(p, lambda x: x["product"]))) / (spread * spread * F.sqrt(n - 1))))
        return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(runs)))

    return let(codes, battery)


def _candidates(text: Column) -> Column:
    """Long runs of key characters with digits and letters: start, end, length band and oddness class."""
    alphabet = lambda key: F.coalesce(*[F.when(key.rlike(p), F.lit(a)) for p, a in ENCODINGS])
    mixed = F.filter(match_spans(text, CANDIDATE, KINDS.index("random")), lambda s: s["value"].rlike("[0-9]")
                     & s["value"].rlike("[A-Za-z]") & ~s["value"].rlike("^" + HEX + "$"))
    named = F.transform(mixed, lambda s: F.struct(s.alias("s"), alphabet(s["value"]).alias("alphabet")))
    bits = lambda x: F.length(x["s"]["value"]) * F.log2(F.length(x["alphabet"]).cast("double"))
    enough = F.filter(named, lambda x: x["alphabet"].isNotNull() & (bits(x) >= LEAST_BITS))
    # Class c holds chances from 10^(-(c+1)/10) to 10^(-c/10).
    return F.transform(enough, lambda x: F.struct(
        x["s"]["start"].alias("start"), x["s"]["kind"].alias("kind"), x["s"]["end"].alias("end"),
        F.least(F.lit(8), F.floor(F.length(x["s"]["value"]) / 16)).cast("int").alias("band"),
        F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest(_oddness(x["s"]["value"], x["alphabet"]), F.lit(1e-30))))).cast("int").alias("odd")))


def _cuts(found: DataFrame, rate: float) -> DataFrame:
    """One row: a map from each length band to the oddness class from which strings are ordinary.

    Benjamini and Hochberg's rule on a histogram of at most 9 bands by 301 classes.
    """
    bins = found.select(F.explode("candidates").alias("c")).groupBy("c.band", "c.odd").count()
    up = Window.partitionBy("band").orderBy(F.desc("odd"))
    tested = (bins.withColumn("rejected", F.sum("count").over(up))
              .withColumn("all", F.sum("count").over(Window.partitionBy("band")))
              .filter(F.pow(F.lit(10.0), -F.col("odd") / 10) * F.col("all") <= rate * F.col("rejected")))
    cuts = tested.groupBy("band").agg(F.min("odd").alias("cut"))
    return cuts.agg(F.map_from_entries(F.collect_list(F.struct("band", "cut"))).alias("cuts"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: float = FALSE_DISCOVERY) -> DataFrame:
    """Spans of secrets in every whole text; one row per row of ``docs``.

    Returns the key and ``spans``: structs of start, kind (an index into ``KINDS``) and end,
    ordered by start and kind, ends exclusive, in code points. NULL and empty texts have none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    base = F.concat(
        plain(F.filter(match_spans(body, ASSIGN, 0, value=2), lambda s: F.length(s["value"]) >= LEAST_VALUE)),
        plain(match_spans(body, ACCESS, 1)), plain(match_spans(body, HEX, 2)))
    found = saved(docs.select(F.col(key), base.alias("base"), _candidates(body).alias("candidates")), "secrets")
    cut = lambda c: F.coalesce(F.element_at(F.col("cuts"), c["band"]), F.lit(1000))
    random = plain(F.filter("candidates", lambda c: c["odd"] < cut(c)))
    return (found.withColumn("cuts", _cuts(found, rate).scalar())
            .select(key, F.array_sort(F.concat("base", random)).alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
