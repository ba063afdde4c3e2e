"""Near-duplicate vectors, found through an inverted multi-index.

Vectors are scaled to length one and split in halves, each half with its own small codebook; a
cell of the product grid holds the vectors nearest to one codeword in both halves. A vector is
compared with the cells around it, visited in order of the least distance at which they can hold
anything. The visit ends once that distance is more than a link allows, so the target recall is
one: no link is missed. Vectors in the cells visited are then compared exactly. Equal vectors are
merged before all this and counted, so a million copies cost one vector and not a million squared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import saved
from basketry.llm.graph import components

SIMILARITY = 0.98
# The codebooks are fitted on about this many vectors, picked by a hash of their id.
SAMPLE = 10_000
# Vectors per cell to aim at, and the most on either side of one comparison.
PER_CELL, BLOCK = 2000, 2048


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of a sample; the first centres are evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)] if len(points) else np.zeros((1, points.shape[1]))
    centres = np.unique(centres, axis=0)
    for _ in range(rounds if len(points) else 0):
        nearest = (-2 * points @ centres.T + (centres ** 2).sum(1)).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _reach(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword, and for each codeword the least squared distance to anything it holds.

    What a codeword holds lies beyond the plane midway between it and the nearest codeword.
    """
    far = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
    nearest = far.argmin(1)
    gaps = np.sqrt(np.maximum(((centres[:, None] - centres[None]) ** 2).sum(2), 1e-18))[nearest]
    return nearest, (np.maximum(far - far.min(1)[:, None], 0) / (2 * gaps)) ** 2


def visit_cells(first: np.ndarray, second: np.ndarray, limit: float) -> list[int]:
    """Cells in order of the sum of their two bounds, as far as ``limit`` (multi-sequence search)."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue, found = [(first[a[0]] + second[b[0]], 0, 0)], []
    while queue:
        bound, i, j = heapq.heappop(queue)
        if bound > limit:
            break
        found.append(int(a[i]) * len(b) + int(b[j]))
        if j + 1 < len(b):
            heapq.heappush(queue, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(queue, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return found


def _unit(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """Vectors of an Arrow list column, in double precision and scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    return points / np.sqrt((points ** 2).sum(1))[:, None]


def _links(batch: pa.Table, similarity: float) -> pa.Table:
    """Links of one block: per vector looked up its number, and one representative of its group here."""
    stored, asked = (batch.filter(pc.equal(batch["asked"], side)) for side in (False, True))
    if not stored.num_rows or not asked.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("row", "id", "n", "least")})
    (rows_s, ids_s), (rows_a, ids_a) = ((t["row"].to_numpy(), t["id"].to_numpy()) for t in (stored, asked))
    linked = (_unit(asked["vector"], len(rows_a)) @ _unit(stored["vector"], len(rows_s)).T >= similarity) & (rows_a[:, None] != rows_s[None])
    counts, most = np.where(linked, stored["copies"].to_numpy()[None], 0).sum(1), np.iinfo(np.int64).max
    low_a, low_s = ids_a.copy(), ids_s.copy()
    while counts.any():
        new_a = np.minimum(low_a, np.where(linked, low_s[None], most).min(1))
        new_s = np.minimum(low_s, np.where(linked, new_a[:, None], most).min(0))
        if (new_a == low_a).all() and (new_s == low_s).all():
            break
        low_a, low_s = new_a, new_s
    hit, met = counts > 0, linked.any(0)
    return pa.table({"row": np.concatenate((rows_a[hit], rows_s[met])), "id": np.concatenate((ids_a[hit], ids_s[met])),
                     "n": np.concatenate((counts[hit], np.zeros(met.sum(), np.int64))), "least": np.concatenate((low_a[hit], low_s[met]))})


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Links and groups of vectors with a cosine of ``similarity`` or more and equal labels.

    Returns a row per row of ``vectors``: key (whole number), n_links, component_id (least key
    reachable over links) and kept (whether it is the row's own). Vectors that are NULL, zero or
    hold NULL or non-finite numbers, and rows with a NULL key or label, are linked with nothing. Repeated rows are
    vectors of their own. Vectors of different lengths are never linked; each length has its own
    codebooks and cells. A cell with many vectors is compared in blocks.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda a, x: a + x * x))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & (norm > 0) & (norm < float("inf"))
    # Two hashes name a vector where its copies meet again; NULL where it is linked with nothing.
    name = F.when(usable, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), name.alias("name"), F.col(vector).alias("vector"))
    merged = (rows.filter("name IS NOT NULL").groupBy("label", "name", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
              .select(F.monotonically_increasing_id().alias("row"), "id", "label", "name", "copies", "vector"))
    merged = saved(merged, "vectors")
    totals = {r["size"]: r["count"] for r in merged.groupBy(F.size("vector").alias("size")).count().collect()}
    picked = merged.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1e6 * SAMPLE / max(sum(totals.values()), 1)).select("vector").collect()
    samples = {size: [] for size in totals}
    for r in picked:
        point = np.array(r.vector, np.float64)
        samples[len(point)].append(point / np.linalg.norm(point))
    # Per length: both codebooks and the number of its first cell.
    books, cells_before = {}, 0
    for size, sample in samples.items():
        points, codes = np.array(sample, np.float64).reshape(len(sample), size), min(256, max(2, ceil((totals[size] / PER_CELL) ** 0.5)))
        books[size] = fit_codebook(points[:, :size // 2], codes), fit_codebook(points[:, size // 2:], codes), cells_before
        cells_before += len(books[size][0]) * len(books[size][1])

    columns = ["row", "id", "label", "copies", "vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, size in ((b.filter(pc.equal(sizes, n)), n.as_py()) for b in batches
                            for sizes in [pc.list_value_length(b["vector"])] for n in sizes.unique()):
            points, (left, right, before) = _unit(batch["vector"], len(batch)), books[size]
            (i, first), (j, second) = _reach(points[:, :size // 2], left), _reach(points[:, size // 2:], right)
            cells = [[before + c for c in visit_cells(a, b, 2 - 2 * similarity + 1e-9)] for a, b in zip(first, second)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(before + i * len(right) + j),
                                              pa.array(cells, pa.list_(pa.int64()))], names=[*columns, "own", "near"])

    kind, floats = (merged.schema[c].dataType.simpleString() for c in ("label", "vector"))
    placed = merged.select(*columns).mapInArrow(
        place, f"row long, id long, label {kind}, copies long, vector {floats}, own long, near array<long>")
    own = F.array(F.struct(F.col("own").alias("cell"), F.lit(False).alias("asked")))
    near = F.transform("near", lambda c: F.struct(c.alias("cell"), F.lit(True).alias("asked")))
    sides = placed.select(*columns, F.explode(F.concat(own, near)).alias("s")).select(*columns, "s.*")
    sides = saved(sides, "sides")
    blocks = lambda asked: F.ceil(F.count_if(F.col("asked") == asked) / BLOCK).cast("int")
    cells = sides.groupBy("label", "cell").agg(blocks(False).alias("a"), blocks(True).alias("b")).filter("a > 0 AND b > 0")
    mine, other = F.when(F.col("asked"), F.col("b")).otherwise(F.col("a")), F.when(F.col("asked"), F.col("a")).otherwise(F.col("b"))
    dealt = (sides.join(cells, ["label", "cell"]).withColumn("mine", F.pmod(F.xxhash64("row"), mine).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
             .withColumn("block", F.when(F.col("asked"), F.struct(F.col("other").alias("x"), F.col("mine").alias("y")))
                         .otherwise(F.struct(F.col("mine").alias("x"), F.col("other").alias("y"))))
             .select("cell", "block", "asked", *columns))
    links = saved(dealt.groupBy("label", "cell", "block").applyInArrow(lambda t: _links(t, similarity), "row long, id long, n long, least long"), "links")
    counts = links.groupBy("row").agg(F.sum("n").alias("n"))
    counts = merged.join(counts, "row", "left").select("label", "name", "id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = rows.select("id", "label", "name").join(counts.withColumnRenamed("id", "first"), ["label", "name"], "left")
    rows = saved(rows.select("id", "first", "n_links"), "copies")
    groups = components(links.select(F.col("id").alias("a"), F.col("least").alias("b")).union(rows.filter("id <> first").select("id", "first")))
    component = F.coalesce("component", "id")
    return (rows.join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))
