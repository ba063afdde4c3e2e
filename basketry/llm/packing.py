"""Pack tokenized documents into sequences of one length by minimum bin slack.

What decides a packing is only how many pieces there are of each length: a table of at most
``capacity`` rows, whatever the corpus. The search runs on that table; the pieces then find
their places by their rank among the pieces of their length, in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.common import parts, saved
from basketry.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
# Hash slices per piece length; pieces of one length and slice are ranked in one task.
SLICES = 4096


def cut_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text and ``end_id``, cut into pieces of ``capacity`` if longer.

    Returns key, piece, start, length and ids (binary, little-endian unsigned 32-bit). Only the
    first piece of a cut document is shorter than ``capacity``. NULL texts are empty: one piece
    with the end id.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in parts(batches):
            owner, piece, start, length, ids = [], [], [], [], []
            for i, text_ in enumerate(batch["_text"]):
                tokens = np.append(enc.encode(text_.as_py()), np.uint32(end_id)).astype("<u4")
                first = (len(tokens) - 1) % capacity + 1
                cuts = [0, *range(first, len(tokens) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=[key, "piece", "start", "length", "ids"])

    schema = T.StructType([rows.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(cut, schema)


def fullest(lengths: Counter, room: int) -> Counter:
    """The pieces, of those left, that fill ``room`` best.

    Bit i of ``sums`` says whether some choice adds up to i. Each length enters in groups of 1, 2,
    4... pieces, so any number of them can be chosen.
    """
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in lengths if n <= room), reverse=True):
        many, group = min(lengths[length], room // length), 1
        while many and not sums >> room & 1:
            group = min(group, many)
            steps.append((length, group, sums))
            sums |= sums << length * group & mask
            many, group = many - group, group * 2
    total, chosen = sums.bit_length() - 1, Counter()
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += group
            total -= length * group
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Places for pieces of each length: rows (length, from rank, first sequence, offset).

    Minimum bin slack: the longest piece left opens a sequence, and the best-filling choice of the
    others joins it. That choice stays the best while its pieces last, so it is applied as often
    as they allow at once; each step uses up a length, so there are at most ``capacity`` steps.
    """
    left, used, places, sequence = Counter(counts), Counter(), [], 0
    while left := +left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(+left, capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            for _ in range(chosen[length]):
                places.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            left[length] -= times * chosen[length]
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` must be stored, as its rows are read twice. Ties are broken by a hash of the whole
    row, so only equal rows can trade places. An empty table stays empty.
    """
    identity = F.xxhash64(*[F.col(c) for c in pieces.columns])
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("n"), identity.alias("hash"))
    rows = rows.withColumn("slice", F.pmod("hash", F.lit(SLICES)))
    slices = rows.groupBy("n", "slice").count()
    before = Window.partitionBy("n").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("n", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slice_start"))
    counts = {r.n: r.total for r in slices.groupBy("n").agg(F.sum("count").alias("total")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 4)
    longest_rank = int(max(counts.values(), default=0)) + 1
    keys = plan[:, 0] * longest_rank + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("n", "rank"))
            at = plan[np.searchsorted(keys, n * longest_rank + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])],
                                             names=["row", "sequence_id", "offset"])

    ranked = (rows.withColumn("k", F.row_number().over(Window.partitionBy("n", "slice").orderBy("hash")))
              .join(starts, ["n", "slice"])
              .select("row", "n", (F.col("slice_start") + F.col("k") - 1).alias("rank")))
    schema = T.StructType([ranked.schema["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack whole documents; a row per piece with its ids and its place."""
    return pack_pieces(saved(cut_pieces(docs, tokenizer_path, key, text, capacity), "pieces"), capacity)


def pack_in_blocks(pieces: DataFrame, block: str = "block", capacity: int = CAPACITY) -> DataFrame:
    """Pack the pieces of each block by themselves, so that sequences follow the order of the blocks.

    Adds ``offset`` and ``sequence_id``, the block's number times 2^20 plus one per sequence; ``block`` must hold
    whole numbers below 2^43, and at most 2^20 pieces each. A block is packed in one task, and wastes less than one
    sequence more than the whole table would.
    """
    kept = [c for c in pieces.columns if c != block]

    def place(group: pa.Table) -> pa.Table:
        length = group["length"].to_numpy()
        order = np.argsort(length, kind="stable")
        plan = np.array(sorted(plan_sequences(Counter(length.tolist()), capacity)), np.int64)
        rank = np.arange(len(order)) - np.searchsorted(length[order], length[order])
        at = plan[np.searchsorted(plan[:, 0] << 21 | plan[:, 1], length[order] << 21 | rank, side="right") - 1]
        sequence, offset = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        sequence[order] = (group[block][0].as_py() << 20) + at[:, 2] + rank - at[:, 1]
        offset[order] = at[:, 3]
        return group.select(kept).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = T.StructType([*(pieces.schema[c] for c in kept), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.groupBy(block).applyInArrow(place, schema)
