"""The text operators applied to the tables of one folder, as (spark, root) functions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import alignment, archives, embeddings, jaccard, lines, packing, passages, quality, secrets, tokens, toxicity
from basketry.llm.common import saved, table


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it passes the rules."""
    rows = quality.apply_quality_rules(table(spark, root, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (F.col("kept") & ~failed).alias("kept"), "n_lines", "n_stop_words", "failed"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the runs of lines that stand earlier in the corpus."""
    return lines.drop_repeated_lines(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.cut_pieces(table(spark, root, "documents"), _tokenizer())
    digest = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(saved(digest, "pieces"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                        F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens in the first line and in the rest of every document."""
    return tokens.count_section_tokens(table(spark, root, "documents"), _tokenizer(), tokens.head_and_body(F.col("text")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, root, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles."""
    return jaccard.near_duplicate_groups(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in long passages that also stand elsewhere."""
    left = passages.drop_repeated_passages(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(table(spark, root, "embeddings"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every web page written to WARC archives and read back: size and digest of its payload, and whether it is a copy."""
    records = archives.read_records(archives.write_archives(table(spark, root, "pages")))
    return records.select("page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    linked = alignment.align_tokens(table(spark, root, "documents"), _tokenizer(), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(linked.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
