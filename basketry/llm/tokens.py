"""Byte-level BPE encoding of whole texts, and token counts per section of a text."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteEncoder:
    """Encodes texts with the vocabulary of a byte-level BPE file of the ``tokenizers`` library.

    Gives the ids that library gives; the merges run in ``tiktoken``, which takes a fifth of
    the time. It cannot split a text with about a million white-space characters in a row, so the library
    itself encodes those. ``words`` holds each id's bytes, ``widths`` their number.
    """

    def __init__(self, path: str):
        import tiktoken
        self._path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items()
                 if word not in special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.words = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for word, i in [*ranks.items(), *((w.encode(), i) for w, i in special.items())]:
            self.words[i] = word
        self.widths = np.array([len(w) for w in self.words], np.int64)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a text. Special tokens written out in it become their ids, or plain text if not ``special``."""
        allowed = "all" if special else set()
        try:
            ids = self._bpe.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            ids = np.array(self._whole(special).encode(text, add_special_tokens=False).ids)
        return ids.astype(np.uint32)

    @lru_cache(maxsize=2)
    def _whole(self, special: bool):
        from tokenizers import Tokenizer
        found = Tokenizer.from_file(self._path)
        found.encode_special_tokens = not special
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder per Python worker and file."""
    return ByteEncoder(path)


def head_and_body(text: Column) -> Column:
    """Sections of a text: its first line, and what follows; offsets in characters, end exclusive."""
    text = F.coalesce(text, F.lit(""))
    head = F.length(F.substring_index(text, "\n", 1))
    section = lambda name, a, b: F.struct(F.lit(name).alias("name"), a.cast("long").alias("start"), b.cast("long").alias("end"))
    return F.array(section("head", F.lit(0), head), section("body", head, F.length(text)))


def count_section_tokens(docs: DataFrame, tokenizer_path: str, sections: Column, key: str = "doc_id",
                         text: str = "text", rule: str = "first") -> DataFrame:
    """Tokens of each section of each text, from one encoding of the whole text.

    ``sections`` is an array of (name, start, end) in characters. A token's span is joined to the
    sections it overlaps. A token that crosses a boundary counts for the section that holds its
    ``first`` character, or its ``last``, by ``rule``; characters that span tokens belong to the token
    that begins them. Tokens outside all sections count for none. Returns a row per row of ``docs``
    and section: key, section, start, end, n_tokens, doc_tokens. NULL texts are empty; their
    sections have no tokens.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be first or last, got {rule}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            sizes, totals = [], []
            for text_, spans in zip(batch["text"], batch["sections"].to_pylist()):
                text_ = text_.as_py() or ""
                ends = np.cumsum(enc.widths[enc.encode(text_)])
                at = ends - 1 if rule == "last" else np.concatenate(([0], ends[:-1])) if len(ends) else ends
                data = np.frombuffer(text_.encode(), np.uint8)
                at = np.cumsum((data & 0xC0) != 0x80)[at] - 1 if len(data) else at
                bounds = np.array([[s["start"], s["end"]] for s in spans or []], np.int64).reshape(-1, 2)
                found = np.searchsorted(at, bounds)
                sizes.append((found[:, 1] - found[:, 0]).tolist())
                totals.append(len(ends))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["sections"], pa.array(sizes, pa.list_(pa.int64())), pa.array(totals, pa.int64())],
                names=["key", "sections", "sizes", "doc_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), sections.alias("sections"))
    schema = T.StructType([rows.schema["key"], rows.schema["sections"],
                           T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("doc_tokens", T.LongType())])
    return (rows.mapInArrow(count, schema)
            .select("key", "doc_tokens", F.explode(F.arrays_zip("sections", "sizes")).alias("s"))
            .select(F.col("key").alias(key), F.col("s.sections.name").alias("section"), F.col("s.sections.start").alias("start"),
                    F.col("s.sections.end").alias("end"), F.col("s.sizes").alias("n_tokens"), "doc_tokens"))
