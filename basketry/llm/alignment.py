"""Link the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. What a token covers is a row of a sparse incidence
matrix; the product of one tokenizer's matrix with the other's, transposed, holds every linked pair of
tokens. Which columns the matrices have decides what a link means: bytes, last bytes or groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.common import parts, saved
from basketry.llm.tokens import encoder

# Documents whose links are scored in one task.
BLOCK = 1 << 11


class PieceEncoder:
    """Encodes texts with a SentencePiece model; ``words`` holds each id's bytes, with a space for U+2581."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        self.words = [self._bytes(i) for i in range(self._model.get_piece_size())]
        self.widths = np.array([len(w) for w in self.words], np.int64)

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.int64)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and file."""
    return PieceEncoder(path)


def row_products(a: tuple[np.ndarray, np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray, np.ndarray],
                 width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Product of two sparse matrices (row starts, columns, values), as (row, column, value) in row order.

    Gustavson's way: row i of the product is the sum of the rows of ``b`` that row i of ``a`` names,
    each times its value. ``width`` is the number of columns of ``b``.
    """
    row = np.repeat(np.arange(len(a[0]) - 1), np.diff(a[0]))
    first, held = b[0][a[1]], np.diff(b[0])[a[1]]
    source = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
    place = np.repeat(row, held) * width + b[1][source]
    value = np.repeat(a[2], held) * b[2][source]
    order = np.argsort(place, kind="stable")
    place, value = place[order], value[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return place[starts] // width, place[starts] % width, np.add.reduceat(value, starts) if len(starts) else value


def link_tokens(a_ends: np.ndarray, b_ends: np.ndarray, links: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs of tokens with the given ends in bytes: positions in A and in B, and what they share.

    ``bytes`` links tokens that overlap, with the bytes they share; ``ends`` those that end on one
    byte; ``groups`` those between the same two neighbouring common ends.
    """
    ones = lambda n: np.ones(n, np.int64)
    if links == "bytes":  # bytes that no end separates are equal columns, so one stands for all, with their number
        cuts = np.union1d(a_ends, b_ends)
        upto_a, upto_b = np.searchsorted(cuts, a_ends) + 1, np.searchsorted(b_ends, cuts)
        return row_products((np.append(0, upto_a), np.arange(len(cuts)), np.diff(cuts, prepend=0)),
                            (np.arange(len(cuts) + 1), upto_b, ones(len(cuts))), len(b_ends))
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    last = np.searchsorted(b_ends, common)
    if links == "ends":
        held = np.isin(a_ends, common, assume_unique=True)
        return row_products((np.append(0, np.cumsum(held)), np.arange(len(common)), ones(len(common))),
                            (np.arange(len(common) + 1), last, ones(len(common))), len(b_ends))
    return row_products((np.arange(len(a_ends) + 1), np.searchsorted(common, a_ends), ones(len(a_ends))),
                        (np.append(0, last + 1), np.arange(len(b_ends)), ones(len(b_ends))), len(b_ends))


def _labels(size: int) -> np.ndarray:
    """Ids as text, with the mark that follows each: within a list, after A's list, after B's."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text",
                 links: str = "ends") -> DataFrame:
    """Tokens of a byte-level BPE (A) and of a SentencePiece model (B) for every text, grouped and linked.

    The piece model puts a space in front of a text, so A encodes the text with one. Places where a
    token of both ends cut the text into groups. Returns key, n_a, n_b, n_groups, ``groups`` (ids
    as ``a1,a2|b1;a3|b2,b3``) and ``pairs`` (the ids of every linked pair, A's times 2^32 plus B's);
    see :func:`link_tokens` for ``links``. Special tokens written out in a text are plain text. Texts that are
    NULL or empty, or that the piece model does not give back byte by byte, have no tokens.
    """
    if links not in ("bytes", "ends", "groups"):
        raise ValueError(f"links must be bytes, ends or groups, got {links}")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_enc, b_enc = encoder(byte_path), piece_encoder(piece_path)
        a_label, b_label = _labels(len(a_enc.words)), _labels(len(b_enc.words))
        for batch in parts(batches):
            found = []
            for value in batch["text"]:
                text_ = value.as_py()
                a, b = a_enc.encode(" " + text_, special=False), b_enc.encode(text_)
                whole = (" " + text_).encode()
                if not text_ or any(b"".join(map(e.words.__getitem__, ids.tolist())) != whole for e, ids in ((a_enc, a), (b_enc, b))):
                    found.append((0, 0, 0, "", np.zeros(0, np.int64)))
                    continue
                a_ends, b_ends = np.cumsum(a_enc.widths[a]), np.cumsum(b_enc.widths[b])
                common = np.intersect1d(a_ends, b_ends, assume_unique=True)
                a_last, b_last = np.searchsorted(a_ends, common), np.searchsorted(b_ends, common)
                # Each group's A ids stand before its B ids.
                marks, joined = (np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)), np.empty(len(a) + len(b), object)
                marks[0][a_last], marks[1][b_last] = 1, 2
                joined[np.arange(len(a)) + np.append(0, b_last + 1)[np.searchsorted(common, a_ends)]] = a_label[marks[0], a]
                joined[np.arange(len(b)) + a_last[np.searchsorted(common, b_ends)] + 1] = b_label[marks[1], b]
                i, j, _ = link_tokens(a_ends, b_ends, links)
                found.append((len(a), len(b), len(common), "".join(joined.tolist())[:-1], a[i].astype(np.int64) << 32 | b[j]))
            counts, texts, pairs = [f[:3] for f in found], [f[3] for f in found], [f[4] for f in found]
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in pairs])))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3)), pa.array(texts, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(pairs or [np.zeros(0, np.int64)])))],
                names=["key", "n_a", "n_b", "n_groups", "groups", "pairs"])

    schema = T._parse_datatype_string("n_a long, n_b long, n_groups long, groups string, pairs array<long>")
    return rows.mapInArrow(align, T.StructType([rows.schema["key"], *schema])).withColumnRenamed("key", key)


def score_links(linked: DataFrame) -> DataFrame:
    """How common each row's linked id pairs are in the whole corpus; ``pairs`` gives way to three columns.

    A pair's count is the number of links that join its two ids. n_links is a row's number of links,
    count_sum the sum of their counts, and n_best the links whose count is the highest that their
    B id reaches. Counts are brought back to blocks of documents, once per different pair of a block.
    """
    rows = saved(linked.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK.bit_length() - 1)), "links")
    found = rows.select(F.col("block").alias("part"), F.explode("pairs").alias("pair")).groupBy("part", "pair").agg(F.count("*").alias("n"))
    counts = found.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    counts = saved(counts, "counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pair, count, best = (known[c].to_numpy() for c in ("pair", "count", "best"))
        pairs = docs["pairs"].combine_chunks()
        ends = np.cumsum(pa.compute.list_value_length(pairs).to_numpy())
        at = np.searchsorted(pair, pairs.flatten().to_numpy())
        per_row = lambda v: pa.array(np.diff(np.append(0, np.cumsum(v[at]))[np.append(0, ends)]), pa.int64())
        columns = {c: docs[c] for c in kept} | {"n_links": pa.array(np.diff(ends, prepend=0)),
                                                "n_best": per_row(best.astype(np.int64)), "count_sum": per_row(count)}
        return pa.table(columns)

    kept = [c for c in linked.columns if c != "pairs"]
    schema = T.StructType([*(linked.schema[c] for c in kept), *T._parse_datatype_string("n_links long, n_best long, count_sum long")])
    return (rows.groupBy("block").cogroup(found.select("part", "pair").join(known, "pair").groupBy("part"))
            .applyInArrow(score, schema))
