"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two sets that similar differ in few shingles. Sets are put into size bands; for each band the
universe of shingles is dealt into more segments than a similar pair has differences, so at
least one segment is the same in both. A segment's contents make a key, and documents meet on
equal keys. For small sets, where segments would hold too little to tell documents apart,
fewer and larger segments are used, with a key for each way to leave out one shingle; a cost
estimate decides which.

A pair has at most as many unequal segments as differences, so it must share many keys, not
just one. If each set keeps its smallest keys only, similar sets still share some of those. Sets
that do not are dropped first, so most documents never hand on all their keys. Sets that share too
few of all their keys are dropped next, before any text is compared. What is left is compared exactly: first each set with one likely partner, then, between the
groups so found, every pair that may still be similar by what that comparison told.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import mix64, saved
from basketry.llm.graph import components

WORDS = 5
# Similar means 100 * intersection >= PERCENT * union.
PERCENT = 80
# Segments per possible difference. More of them tell unlike sets apart by more missing keys, at
# the price of more keys.
SPARE = 2.0
# Sets whose keys a task hands on once only, however many copies it reads.
SEEN = 200_000
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    """64-bit hashes of words; keeps those of a bounded number of words per Python worker."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < 500_000:
            self[word] = value
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text, A-Z in lower case.

    A text with one to four words has one shingle, its whole word sequence; one without words has none.
    """
    found = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    words = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    n = min(WORDS, len(words))
    total = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for k in range(n):
        total = total * _ODD + words[k:k + len(total)]
    return np.unique(mix64(total + np.uint64(n)))


def band_of(size: int) -> int:
    """Index of the size band; sets of one band and the next are all that can be similar."""
    return int(np.searchsorted(_band_tops(), size))


@lru_cache(maxsize=1)
def _band_tops() -> np.ndarray:
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // PERCENT))
    return np.array(tops)


@lru_cache(maxsize=None)
def allocation(band: int) -> tuple[int, int, bool]:
    """For pairs whose smaller set lies in ``band``: most differences, segments, and whether one
    shingle may be left out of each. The costs weigh keys against chance matches on small segments."""
    top = int(_band_tops()[band])
    most = top * (100 - PERCENT) // PERCENT
    exact, loose = ceil(SPARE * (most + 1)), ceil((most + 1) / 2)
    chance = lambda agree: 1 + 40 * 0.2 ** agree  # of shingles that must agree for a match
    filled = exact * (1 - exp(-top / exact))
    if (top + loose) * chance(top / loose - 1) < exact * chance(top / exact * max(1, filled - most)):
        return most, loose, True
    return most, exact, False


def set_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Keys of a set for one band, and how many of them it must share with a similar set.

    Empty segments make no key. If that leaves a set with too few segments to be sure of a match, it adds the keys
    of another deal of the shingles, until one suffices. Of two similar sets, the one that stops
    first is sure of a match in its last deal, and the other has dealt that one too.
    """
    most, segments, loose = allocation(band)
    keys, deal = [], 0
    while True:
        dealt = shingles if not deal else np.sort(mix64(shingles + np.uint64(deal)))
        place = (dealt >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        scattered = mix64(dealt ^ _ODD)
        sums, held = np.add.reduceat(scattered, starts), np.diff(np.append(starts, len(dealt)))
        tag = mix64(place[starts] + np.uint64(((band << 8) + deal) << 24)) * _ODD
        if loose:
            useful = held > 1
            sums, tag = sums[useful], tag[useful]
            inside = np.repeat(useful, held)
            left_out = np.repeat(sums, held[useful]) - scattered[inside]
            keys += [mix64(sums + tag), mix64(left_out + np.repeat(tag, held[useful]))]
            enough = 2 * useful.sum() > most
        else:
            keys.append(mix64(sums + tag))
            enough = len(sums) > most
        if enough or deal == 255:
            break
        deal += 1
    # A partner is at most as large as the similarity allows, or as the larger sets of this band.
    size = len(shingles)
    partner = size * 100 // PERCENT if size <= _band_tops()[band] else int(_band_tops()[band])
    own_most = (size + partner) * (100 - PERCENT) // (100 + PERCENT)
    need = 1 if loose or deal else max(1, len(keys[0]) - own_most)
    return np.concatenate(keys), need


def smallest_keys(keys: np.ndarray, need: int) -> tuple[np.ndarray, int]:
    """The smallest of a set's keys, and how many of these it must share with a similar set.

    Without its ``need - n`` largest keys a set still shares ``n`` of those it must share, and both
    sets keep the smallest of the keys they have in common.
    """
    n = 1 + (need - 1) // 4
    return (np.partition(keys, len(keys) - need + n - 1)[:len(keys) - need + n] if n < need else keys), n


def _owned_keys(name: int, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """(owner, keys, need) of a set in its own band and in the band below, where larger partners look."""
    band = band_of(len(shingles))
    for lower in (0, 1) if band else (0,):
        yield name | lower, *set_keys(shingles, band - lower)


def _describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """What one pass over the texts gives: per text its shingle count, and the smallest keys of its set.

    Rows with a ``need`` are keys: (key, owner, need). The others are texts: the id of the shingle
    set (owner) and, in ``about``, its size, the document's key and a hash of the text.
    """
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                owners, needs, keys, counts, sets, sizes = [], [], [], [], [], []
                for shingles in map(shingle_set, part["text"].to_pylist()):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        sets.append(None)
                        continue
                    name = int(mix64(np.array([np.add.reduce(mix64(shingles))]) + np.uint64(len(shingles))).view(np.int64)[0]) & ~1
                    sets.append(name)
                    if name in seen:
                        continue
                    if len(seen) < SEEN:
                        seen.add(name)
                    for owner, own, need in _owned_keys(name, shingles):
                        own, need = smallest_keys(own, need)
                        keys.append(own), counts.append(len(own)), needs.append(need), owners.append(owner)
                n, m = sum(counts), len(part)
                about = pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), part["id"], part["body"]], names=["n_shingles", "id", "body"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([*keys, mix64(part["body"].to_numpy(zero_copy_only=False).view(np.uint64))]).view(np.int64)),
                    pa.concat_arrays([pa.array(np.repeat(np.array(owners, np.int64), counts)), pa.array(sets, pa.int64())]),
                    pa.concat_arrays([pa.array(np.repeat(np.array(needs, np.int32), counts)), pa.nulls(m, pa.int32())]),
                    pa.concat_arrays([pa.nulls(n, about.type), about])], names=["key", "owner", "need", "about"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"key long, owner long, need int, about struct<n_shingles: long, id: {kind}, body: long>")


def _all_keys(texts: DataFrame) -> DataFrame:
    """All keys of the sets of ``texts`` (columns set, text): rows (key, owner, need)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [row for name, text in zip(part["set"].to_pylist(), part["text"].to_pylist())
                         for row in _owned_keys(name, shingle_set(text))]
                if found:
                    owners, keys, needs = zip(*found)
                    counts = [len(own) for own in keys]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(owners, np.int64), counts)),
                        pa.array(np.repeat(np.array(needs, np.int32), counts))], names=["key", "owner", "need"])

    return texts.select("set", "text").mapInArrow(run, "key long, owner long, need int")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids with their sizes, the size of their intersection (both) and the shingles of a only.

    ``texts`` has columns set and text.
    """
    side = lambda c: texts.select(F.col("set").alias(c), F.col("text").alias(f"text_{c}"))
    rows = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, alone = [], []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                x, y = shingle_set(a.as_py()), shingle_set(b.as_py())
                only = np.setdiff1d(x, y, assume_unique=True)
                sizes.append((len(x), len(y), len(x) - len(only)))
                alone.append(only.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], *(pa.array([r[k] for r in sizes], pa.int64()) for k in range(3)), pa.array(alone, pa.list_(pa.int64()))],
                names=["a", "b", "size_a", "size_b", "both", "only_a"])

    return rows.mapInArrow(run, "a long, b long, size_a long, size_b long, both long, only_a array<long>")


def _similar(compared: DataFrame) -> DataFrame:
    """The links among compared pairs."""
    return compared.filter(100 * F.col("both") >= PERCENT * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b")


def _promising(rows: DataFrame, group: str) -> DataFrame:
    """Rows (key, owner, need, ...) of keys held by more than one ``group``, for owners with enough such keys."""
    key, owner = Window.partitionBy("key"), Window.partitionBy("owner")
    return (rows.withColumn("x", F.min(group).over(key)).withColumn("y", F.max(group).over(key)).filter("x <> y")
            .withColumn("n", F.count("*").over(owner)).filter("n >= need").drop("x", "y", "n"))


def _pairs_around_centers(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that may be similar, of sets compared with the same partner.

    That partner is their center. Of what two sets share, the part inside the center is at most the smaller of
    what each shares with it; the rest are shingles that neither shares with it. So two sets either
    have such shingles in common, or one is small enough for the part inside to suffice. A document that nearly
    matches a large group therefore meets few of its members.
    """
    label = lambda key, name: groups.select(F.col("set").alias(key), F.col("component").alias(name))
    rows = (compared.select(F.col("a").alias("set"), F.col("b").alias("center"), F.col("size_a").alias("size"), F.col("both").alias("inside"), "only_a")
            .join(label("set", "component"), "set", "left").withColumn("component", F.coalesce("component", "set"))
            .join(label("center", "home"), "center", "left").withColumn("home", F.coalesce("home", "center")))
    enough = lambda shared: (100 + PERCENT) * shared >= PERCENT * (F.col("size_a") + F.col("size_b"))
    side = lambda rows, s: rows.select("center", *[F.col(c).alias(f"{c}_{s}") for c in rows.columns if c in ("set", "size", "inside", "component", "reach")],
                                       *[c for c in rows.columns if c == "shingle"])

    shingle = Window.partitionBy("center", "shingle")
    outside = (rows.withColumn("shingle", F.explode("only_a")).withColumn("x", F.min("component").over(shingle))
               .withColumn("y", F.max("component").over(shingle)).filter("x <> y"))
    met = (side(outside, "a").join(side(outside, "b"), ["center", "shingle"]).filter("set_a < set_b AND component_a <> component_b")
           .groupBy("set_a", "set_b").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("size_a", "size_b", "inside_a", "inside_b")])
           .filter(enough(F.least("inside_a", "inside_b") + F.col("n"))))

    # ``reach`` is the size up to which a partner may be similar by what lies inside the center alone.
    rows = rows.withColumn("reach", F.floor((100 + PERCENT) * F.col("inside") / PERCENT) - F.col("size"))
    strangers = rows.filter("component <> home")
    most = strangers.groupBy("center").agg(F.max("reach").alias("most"))
    small = rows.join(most, "center").filter("size <= most")
    contained = (side(strangers, "a").join(side(small, "b"), "center")
                 .filter("component_a <> component_b AND size_b <= reach_a AND size_a <= reach_b"))
    return met.select("set_a", "set_b").union(contained.select(F.least("set_a", "set_b"), F.greatest("set_a", "set_b"))).toDF("a", "b").distinct()


def _pairs_between_centers(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components, and with different centers, that share as many keys as similar sets must.

    Sets that share ``need`` keys also share one of those left after each drops its ``need - 1`` most
    frequent keys, so pairs are formed on the rare keys only, then counted on all.
    """
    counts = rows.groupBy("key").agg(F.count("*").alias("frequency"))
    own = Window.partitionBy("owner")
    rare = (rows.join(counts, "key").withColumn("place", F.row_number().over(own.orderBy("frequency", "key")))
            .withColumn("held", F.count("*").over(own)).filter("place <= held - need + 1"))
    side = lambda o, s, c, m: rare.select("key", F.col("owner").alias(o), F.col("set").alias(s), F.col("component").alias(c), F.col("center").alias(m))
    met = (side("o", "a", "c", "x").join(side("p", "b", "d", "y"), "key").filter("a < b AND c <> d AND x <> y AND a <> y AND b <> x")
           .select("a", "b", "o", "p").distinct())
    keys = rows.groupBy("owner").agg(F.collect_list("key").alias("keys"), F.max("need").alias("need"))
    full = lambda o, k, n: keys.select(F.col("owner").alias(o), F.col("keys").alias(k), F.col("need").alias(n))
    return (met.join(full("o", "x", "n"), "o").join(full("p", "y", "m"), "p")
            .filter(F.size(F.array_intersect("x", "y")) >= F.greatest("n", "m")).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate group of every row of ``docs``: key, n_shingles and component_id.

    The component is the least key reachable over links of similar documents, itself included.
    NULL texts and texts without words have no shingles and are linked with nothing. Texts with
    equal sets are handled as one, so copies cost nothing.
    """
    # Owners are set ids; the lowest bit tells the own band's keys from those of the band below.
    per_key = Window.partitionBy("key")
    name = F.when(F.col("need").isNotNull(), F.col("owner").bitwiseAND(F.lit(-2)))
    described = saved(_describe(docs, key, text).repartition("key")
                      .withColumn("x", F.min(name).over(per_key)).withColumn("y", F.max(name).over(per_key))
                      .filter("need IS NULL OR x <> y").drop("x", "y"), "described")
    members = described.filter("need IS NULL").select("about.*", F.col("owner").alias("set"))
    shared = described.filter("need IS NOT NULL").select("key", "owner", "need", name.alias("set")).distinct()
    bodies = members.join(_promising(shared, "set").select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.min("body").alias("body"))
    texts = saved(docs.select(F.xxhash64(text).alias("body"), F.col(text).alias("text")).join(bodies, "body")
                  .groupBy("set").agg(F.first("text").alias("text")), "texts")
    shared = saved(_promising(_all_keys(texts).withColumn("set", F.col("owner").bitwiseAND(F.lit(-2))), "set"), "keys")

    # The partner tried first is the most typical set of a key: the one whose keys are the most common.
    typical = (shared.withColumn("others", F.count("*").over(per_key)).withColumn("score", F.sum("others").over(Window.partitionBy("set")))
               .withColumn("b", F.max(F.struct("score", "set")).over(per_key)["set"]))
    likely = (typical.filter("set <> b").groupBy("set", "b").count()
              .groupBy("set").agg(F.max_by("b", F.struct("count", "b")).alias("b")).withColumnRenamed("set", "a"))
    compared = saved(_compared(likely, texts), "compared")
    links = _similar(compared)
    groups = components(links).withColumnRenamed("node", "set")
    labelled = (shared.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
                .join(compared.select(F.col("a").alias("set"), F.col("b").alias("center")), "set", "left").withColumn("center", F.coalesce("center", "set")))
    between = _pairs_between_centers(saved(_promising(_promising(labelled, "component"), "center"), "keys"))
    left = saved(between.union(_pairs_around_centers(compared, groups)), "pairs")
    groups = components(links.union(_similar(_compared(left, texts)))).withColumnRenamed("node", "set")

    of_set = members.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = of_set.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    return (of_set.join(first, "component", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("first", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least key.

    Rows without words, or with a NULL key, stay; so do all rows that share the least key.
    """
    groups = near_duplicate_groups(docs, key, text).filter(F.col(key) > F.col("component_id")).select(F.col(key).alias("k")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("k"))
    return rows.join(groups, "k", "left_anti").select("doc.*")
