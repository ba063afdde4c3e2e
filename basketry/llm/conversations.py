"""The prefix tree of conversations: every distinct beginning, how many share it, and what sharing saves.

The tree is found by peeling. Starting at the deepest turn, conversations that end there join the
nodes that are left, equal beginnings become one node, every node loses its last turn, and so on up
to the root. Each task peels the conversations it has and hands on one row per node; Spark then adds
up the rows of equal nodes. A second peeling sums the nodes' values over their subtrees.

Turns travel as hashes: a node is named by 128 bits, so texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.common import mix64, saved

# Conversations are peeled together up to this many turns.
PEELED_TURNS = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NODE = ["p", "q"]


def beginnings(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation the names of all its beginnings, from the empty one on: arrays p, q and sizes.

    ``sizes`` holds the UTF-8 bytes of each beginning's last text. NULL roles and texts are empty.
    Turns are sorted with NULL first; turns with one number are sorted by role and content. A repeated
    row is a turn of its own. Conversations of ``ids`` without a turn have the empty beginning only;
    rows with a NULL key are left out.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    one = F.struct(F.col(turn).alias("turn"), said[0].alias("role"), F.xxhash64(*said).alias("a"),
                   F.xxhash64(F.lit(1), *said).alias("b"), F.octet_length(said[1]).cast("long").alias("size"))
    rows = turns.select(F.col(key).alias("key"), one.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(key).alias("key"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    rows = (rows.filter("key IS NOT NULL").groupBy("key").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("key", "turns.a", "turns.b", "turns.size"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["a"].offsets.to_numpy()
            length = np.diff(starts)
            place = np.arange(starts[-1] - starts[0]) - np.repeat(starts[:-1] - starts[0], length)
            # Every conversation gets an empty beginning in front of its turns.
            offsets = np.concatenate(([0], np.cumsum(length + 1)))
            inside = np.delete(np.arange(offsets[-1]), offsets[:-1])
            out = []
            for column in ("a", "b"):
                salted = np.zeros(offsets[-1], np.uint64)
                hashes = batch[column].flatten().to_numpy().view(np.uint64)
                salted[inside] = mix64(hashes + _STEP * (place + 1).astype(np.uint64))
                sums = np.cumsum(salted)
                out.append((sums - np.repeat(sums[offsets[:-1]], length + 1)).view(np.int64))
            sizes = np.zeros(offsets[-1], np.int64)
            sizes[inside] = batch["size"].flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v)) for v in (*out, sizes))],
                names=["key", "p", "q", "sizes"])

    schema = T.StructType([rows.schema["key"], *T._parse_datatype_string("p array<long>, q array<long>, sizes array<long>")])
    return rows.mapInArrow(name, schema)


def peel(names: np.ndarray, starts: np.ndarray, path: np.ndarray, depth: np.ndarray,
         values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sums of ``values`` over subtrees: (depth, place of each node in ``names``, sums), deepest first.

    Conversation i has the names ``names[starts[i]:]``, one per depth. Each entry (path, depth, values)
    ends at that depth of that conversation. A node's place is that of its first conversation.
    """
    order = np.argsort(-depth, kind="stable")
    path, values, depth = path[order], values[order], depth[order]
    ends = np.searchsorted(-depth, -np.arange(depth[0] + 1 if len(depth) else 0), side="right")
    left, sums, taken = path[:0], values[:0], 0
    for d in range(len(ends) - 1, -1, -1):
        left, sums = np.concatenate((left, path[taken:ends[d]])), np.concatenate((sums, values[taken:ends[d]]))
        taken, by_path = ends[d], np.argsort(left, kind="stable")
        left, sums = left[by_path], sums[by_path]
        _, first, node = np.unique(names[starts[left] + d], return_index=True, return_inverse=True)
        added = np.zeros((len(first), values.shape[1]), np.int64)
        np.add.at(added, node, sums)
        left, sums = left[first], added
        yield d, starts[left] + d, sums


def _parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of about ``most`` turns, in order of key: rows, names p and q, and where each row's names start."""
    for batch in batches:
        turns = np.cumsum(np.diff(batch["p"].offsets.to_numpy())) // most
        for at in np.flatnonzero(np.diff(turns, prepend=-1)):
            part = batch.slice(at, np.searchsorted(turns, turns[at], side="right") - at)
            part = part.take(pa.compute.sort_indices(part["key"]))
            yield part, part["p"].flatten().to_numpy(), part["q"].flatten().to_numpy(), part["p"].offsets.to_numpy()[:-1].astype(np.int64)


def _members(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each task's conversations: how many begin so, and the smallest of them."""
    for part, p, q, starts in _parts(batches, most):
        length = np.diff(np.append(starts, len(p))) - 1
        sizes, owner = part["sizes"].flatten().to_numpy(), np.repeat(np.arange(len(part)), length + 1)
        for d, at, sums in peel(p, starts, np.arange(len(part)), length, np.ones((len(part), 1), np.int64)):
            up = np.maximum(at - 1, 0)
            above = [pa.array(x[up], mask=np.full(len(at), d == 0)) for x in (p, q)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(p[at]), pa.array(q[at]), *above, pa.array(np.full(len(at), d, np.int64)), pa.array(sizes[at]),
                 part["key"].take(pa.array(owner[at])), pa.array(sums[:, 0])],
                names=["p", "q", "up_p", "up_q", "depth", "size", "first", "n_convs"])


def _subtrees(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Leaves and savings of each task's nodes, added to all nodes above them."""
    for part, p, q, starts in _parts(batches, most):
        own = part["own"].flatten()
        path = np.repeat(np.arange(len(part)), np.diff(part["own"].offsets.to_numpy()))
        depth, leaf, saving = (own.field(i).to_numpy() for i in range(3))
        for _, at, sums in peel(p, starts, path, depth, np.stack((leaf, saving), axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array(p[at]), pa.array(q[at]), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                             names=["p", "q", "n_leaves", "saved_bytes"])


def prefix_tree(paths: DataFrame, peeled_turns: int = PEELED_TURNS) -> DataFrame:
    """A row per distinct beginning of the conversations in ``paths`` (see :func:`beginnings`).

    Columns: its name (p, q), depth, first (smallest conversation that begins so), up_first (that of
    the node above, NULL at the root), n_convs, n_children, n_leaves (nodes without children in the
    subtree) and saved_bytes (text bytes that need no second encoding, over the subtree). ``paths`` must be
    stored, as it is read twice. No conversations, no nodes.
    """
    key = paths.schema["key"].dataType.simpleString()
    found = paths.mapInArrow(lambda rows: _members(rows, peeled_turns), f"p long, q long, up_p long, up_q long, depth long, size long, first {key}, n_convs long")
    nodes = saved(found.groupBy(*_NODE).agg(
        F.min("up_p").alias("up_p"), F.min("up_q").alias("up_q"), F.min("depth").alias("depth"), F.min("size").alias("size"),
        F.min("first").alias("first"), F.sum("n_convs").alias("n_convs")), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("up_p").alias("p"), F.col("up_q").alias("q")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("first").alias("up_first"))
    nodes = saved(nodes.join(children, _NODE, "left").join(above, ["up_p", "up_q"], "left")
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    # A node's values start at its first conversation, which has the names of all nodes above it.
    own = F.struct("depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saving"))
    owned = nodes.groupBy(F.col("first").alias("key")).agg(F.collect_list(own).alias("own"))
    sums = (paths.join(owned, "key").mapInArrow(lambda rows: _subtrees(rows, peeled_turns), "p long, q long, n_leaves long, saved_bytes long")
            .groupBy(*_NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")))
    return nodes.join(sums, _NODE).select(*_NODE, "depth", "first", "up_first", "n_convs", "n_children", "n_leaves", "saved_bytes")


def list_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, as decimals joined by commas: rows (p, q, sha256).

    ``rows`` has columns p, q and id, an id at most once per node. However many ids a node has, they
    are written as text by many tasks, and the text is hashed as it streams by.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, q = (batch[c].to_numpy() for c in _NODE)
            cuts = np.flatnonzero(np.concatenate(([True], (p[1:] != p[:-1]) | (q[1:] != q[:-1]), [True]))) if len(p) else [0]
            ids = list(map(str, batch["id"].to_pylist()))
            part = batch.take(pa.array(cuts[:-1], pa.int64()))
            yield part.append_column("text", pa.array([",".join(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.string()))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        schema = pa.schema([("p", pa.int64()), ("q", pa.int64()), ("sha256", pa.string())])
        row = lambda: {"p": node[0], "q": node[1], "sha256": state.hexdigest()}
        for batch in batches:
            done = []
            for p, q, text in zip(*(batch[c].to_pylist() for c in (*_NODE, "text"))):
                if (p, q) == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append(row())
                node, state = (p, q), hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node:
            yield pa.RecordBatch.from_pylist([row()], schema)

    ordered = rows.select(*_NODE, "id").repartitionByRange(*_NODE, "id").sortWithinPartitions(*_NODE, "id")
    texts = ordered.mapInArrow(write, T.StructType([*ordered.schema, T.StructField("text", T.StringType())]))
    return texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "id").mapInArrow(digest, "p long, q long, sha256 string")


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None, peeled_turns: int = PEELED_TURNS) -> DataFrame:
    """The prefix tree of conversations (conv_id, turn, role, text), with a digest of who ends at each node."""
    paths = saved(beginnings(turns, ids), "beginnings")
    ends = list_digests(paths.select(F.element_at("p", -1).alias("p"), F.element_at("q", -1).alias("q"), F.col("key").alias("id")))
    return prefix_tree(paths, peeled_turns).join(ends, _NODE, "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("up_first").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
