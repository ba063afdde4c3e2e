"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps. Stages are
written as Parquet and read back, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import jaccard, lines, mixing, packing, toxicity
from basketry.llm.common import saved, table

TOXIC_FROM = 0.7
# Neighbouring documents that are packed together, and room for the blocks of one file in their numbering.
BLOCK = 2048
BLOCKS_PER_FILE = 1 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not take for toxic. NULL and empty texts stay."""
    labels = table(spark, root, "labels")
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), toxicity.fit_toxicity(docs, labels))
    return scored.filter(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus; those of which nothing is left go."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates. Documents without words stay; repeated rows do too."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order. A document without words is taken as often as its source."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, placed in full training sequences that keep the order of ``docs``.

    The order is that of the rows in their files. Documents are packed in blocks of neighbours, so sequences, sorted by
    their id, follow the curriculum.
    """
    docs = docs if docs.inputFiles() else saved(docs, "documents")
    place = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    rows = place.select(F.struct("doc_id", (part * BLOCKS_PER_FILE + F.floor(F.col("row") / BLOCK)).alias("block")).alias("id"), "text")
    pieces = packing.cut_pieces(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), key="id")
    return packing.pack_in_blocks(pieces.select("id.*", "piece", "start", "length", "ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
