"""Exact dedup: remove every byte that lies in a long string which also starts elsewhere.

Every string of ``LENGTH`` bytes is dealt to the smallest hash of the short grams inside it, its
anchor. Equal strings have equal anchors, and neighbouring strings mostly share one, so a text
is a row of runs, one per anchor. Runs whose anchor occurs once in the corpus are done. Only the
text of the others is gathered, by anchor, where their strings are compared. An anchor with very
many strings is split into parts, and strings that occur once in a part are matched across parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import mix64, saved

LENGTH = 400
GRAM = 50
# Strings compared at once, about; anchors with more are split.
STRINGS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LETTERS = mix64(np.arange(1, 257, dtype=np.uint64))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place, from running sums of scaled letters."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n - length + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * np.cumprod(up), dtype=np.uint64)))
    return mix64((sums[length:] - sums[:n - length + 1]) * np.cumprod(down))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, rest: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window, from running picks within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, rest, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = pick.accumulate(blocks, axis=1).ravel()
    return pick(ahead[:n - width + 1], behind[width - 1:n])


def anchor_runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last string start of each run, and how often its anchor gram occurs in the text."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    grams, width = _string_hashes(data, gram), length - gram + 1
    least = _sliding(grams, width, np.minimum, 2 ** 64 - 1)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    ends = np.append(starts[1:], len(least)) - 1
    edge = np.zeros(width - 1, np.uint64)
    reach = _sliding(np.concatenate((edge, least, edge)), width, np.maximum, 0)
    places, counts = np.unique(grams[reach == grams], return_counts=True)
    return least[starts], starts, ends, counts[np.searchsorted(places, least[starts])]


def _find_runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [anchor_runs(np.frombuffer(t.as_py(), np.uint8)) for t in batch["data"]]
            anchors, starts, ends, times = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
            owner = np.repeat(batch["body"].to_numpy(), [len(p[0]) for p in parts])
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(owner), pa.array(starts), pa.array(ends), pa.array(times)],
                                             names=["anchor", "body", "first", "last", "times"])

    return docs.select("body", "data").mapInArrow(run, "anchor long, body long, first long, last long, times long")


def _repeated(fragments: DataFrame) -> DataFrame:
    """Byte ranges (body, start, end) of repeated strings; ``fragments`` come sorted by anchor.

    An odd anchor marks a part of a split one. Its rows also give each different string's hash and
    count; the range of a string that is single in its part holds only if other parts have it too.
    """
    def flush(anchor: int, group: list) -> pa.RecordBatch:
        hashes = [_string_hashes(np.frombuffer(data, np.uint8), LENGTH) for _, _, _, data in group]
        copies = np.repeat([c for _, _, c, _ in group], [len(h) for h in hashes])
        values, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(inverse, weights=copies, minlength=len(values))
        twice = (counts > 1)[inverse]
        out, at = ([], [], []), 0
        for (body, first, _, _), own in zip(group, hashes):
            edge = np.flatnonzero(np.diff(np.concatenate(([0], twice[at:at + len(own)].astype(np.int8), [0]))))
            at += len(own)
            out[0].extend([body] * (len(edge) // 2)), out[1].extend((edge[::2] + first).tolist())
            out[2].extend((edge[1::2] + first + LENGTH - 1).tolist())
        columns = [*(pa.array(x, pa.int64()) for x in out), *[pa.nulls(len(out[0]), pa.int64())] * 2]
        if anchor % 2:
            places, sizes = np.zeros(len(values), np.int64), [len(h) for h in hashes]
            places[inverse[::-1]] = np.arange(len(inverse))[::-1]
            order = np.argsort(places)
            places = places[order]
            bodies = np.repeat([g[0] for g in group], sizes)[places]
            starts = np.concatenate([g[1] + np.arange(n) for g, n in zip(group, sizes)])[places]
            shared = counts[order] > 1
            more = (pa.array(bodies, pa.int64(), mask=shared), pa.array(starts, pa.int64(), mask=shared), pa.array(starts + LENGTH, pa.int64(), mask=shared),
                    pa.array(values[order].view(np.int64)), pa.array(counts[order].astype(np.int64)))
            columns = [pa.concat_arrays(x) for x in zip(columns, more)]
        return pa.RecordBatch.from_arrays(columns, names=["body", "start", "end", "string", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, current = [], None
        for batch in batches:
            for anchor, *row in zip(*(batch[c].to_pylist() for c in ("anchor", "body", "first", "copies", "data"))):
                if anchor != current and group:
                    yield flush(current, group)
                    group = []
                current = anchor
                group.append(row)
        if group:
            yield flush(current, group)

    found = saved(fragments.mapInArrow(run, "body long, start long, end long, string long, n long"), "ranges")
    place = F.struct("body", "start", "end")
    across = (found.filter("string IS NOT NULL").groupBy("string")
              .agg(F.sum("n").alias("n"), F.collect_list(F.when(F.col("body").isNotNull(), place)).alias("places"))
              .filter("n > 1").select(F.explode("places").alias("p")).select("p.*"))
    return found.filter("string IS NULL").select("body", "start", "end").unionByName(across)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove repeated passages from every text, taken as UTF-8 bytes.

    Returns a row per row of ``docs``: key, n_bytes, ``kept`` (binary, what is left), n_removed and
    n_spans (runs of removed bytes). Strings are judged on the input, so all copies go. Matches
    stay within a document. NULL texts are empty; texts under ``LENGTH`` bytes lose nothing. Equal
    texts are compared once and counted as often as they occur.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data")).withColumn("body", F.xxhash64("data"))
    runs = saved(_find_runs(rows), "runs")
    # Rows of equal texts give equal runs; one of each is kept, with the number of texts.
    runs = runs.groupBy("anchor", "body", "first", "last").agg(F.max("times").alias("times"), F.count("*").alias("copies"))
    repeated = (runs.groupBy("anchor").agg(F.sum(F.col("copies") * F.col("times")).alias("n"), F.sum(F.expr("last - first + 1")).alias("strings"))
                .filter("n > 1").select("anchor", F.ceil(F.col("strings") / STRINGS).alias("parts")))
    part = F.pmod(F.xxhash64("body", "first"), F.col("parts"))
    group = F.when(F.col("parts") > 1, F.xxhash64("anchor", part).bitwiseOR(F.lit(1))).otherwise(F.col("anchor").bitwiseAND(F.lit(-2)))
    wanted = runs.join(repeated, "anchor").groupBy("body", "copies").agg(F.collect_list(F.struct(group.alias("anchor"), "first", "last")).alias("runs"))
    cut = lambda r: F.substring(F.col("data"), (r["first"] + 1).cast("int"), (r["last"] - r["first"] + LENGTH).cast("int"))
    fragments = (rows.select("body", "data").join(wanted, "body").dropDuplicates(["body"])
                 .select("body", "copies", F.explode(F.transform("runs", lambda r: F.struct(r["anchor"].alias("anchor"), r["first"].alias("first"), cut(r).alias("data")))).alias("r"))
                 .select("r.anchor", "body", "r.first", "copies", "r.data"))
    ranges = _repeated(fragments.repartition("anchor").sortWithinPartitions("anchor"))
    spans = saved(ranges.groupBy("body").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, number = [], [], []
            for data, spans in zip(batch["data"], batch["spans"]):
                data, parts, end, n = data.as_py(), [], 0, 0
                for s in spans.as_py() or []:
                    if s["start"] > end or not n:
                        parts.append(data[end:s["start"]])
                        n += 1
                    end = max(end, s["end"])
                kept.append(b"".join([*parts, data[end:]])), removed.append(len(data) - len(kept[-1])), number.append(n)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(map(len, batch["data"].to_pylist()), pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(removed, pa.int64()), pa.array(number, pa.int64())],
                                             names=["id", "n_bytes", "kept", "n_removed", "n_spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(spans, "body", "left").select("id", "data", "spans")
            .mapInArrow(run, f"id {kind}, n_bytes long, kept binary, n_removed long, n_spans long").withColumnRenamed("id", key))
