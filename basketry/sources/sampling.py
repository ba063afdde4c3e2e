"""User sampling and round-robin splitting of order data.

A user sample keeps whole users whose id falls in one residue class; their
orders, and only those orders' lines, follow.  The splitter deals rows to
numbered batches in key order without ever numbering all rows in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import union_order_lines
from basketry.sources.raw import LOOKUP_INPUTS


def _check_residue(modulus: int, remainder: int) -> None:
    if modulus <= 0 or not 0 <= remainder < modulus:
        raise ValueError("need modulus > 0 and 0 <= remainder < modulus")


def sample_users(orders: DataFrame, modulus: int = 10, remainder: int = 0,
                 key: str = "user_id") -> DataFrame:
    """Order rows whose key has the given non-negative remainder; NULL keys are dropped."""
    _check_residue(modulus, remainder)
    return orders.filter(F.pmod(F.col(key), F.lit(modulus)) == F.lit(remainder))


def sample_order_lines(sampled_orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Prior and train lines of the sampled orders, tagged by source, each stored line once.

    A semi join keeps each line once even if its order row is repeated.
    """
    ids = sampled_orders.select("order_id").filter(F.col("order_id").isNotNull())
    return union_order_lines(prior, train).join(ids, "order_id", "left_semi")


def sample_manifest(sampled_orders: DataFrame, sampled_lines: DataFrame,
                    modulus: int, remainder: int) -> DataFrame:
    """One record describing the sample: parameters and sizes."""
    lines = sampled_lines.agg(F.struct(
        F.count_if(F.col("source_split") == "prior").alias("prior"),
        F.count_if(F.col("source_split") == "train").alias("train"))).scalar()
    orders = sampled_orders.agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        F.countDistinct("order_id").alias("sampled_order_ids"),
        lines.getField("prior").alias("sampled_prior_rows"),
        lines.getField("train").alias("sampled_train_rows"))
    return orders.select(
        F.lit(modulus).cast("int").alias("sample_modulus"),
        F.lit(remainder).cast("int").alias("sample_remainder"),
        "sampled_orders", "sampled_order_ids", "sampled_prior_rows", "sampled_train_rows",
        F.array(*[F.lit(n) for n in LOOKUP_INPUTS]).alias("lookup_files"))


# Rows per key range when numbering rows globally.
ROWS_PER_RANGE = 2_000_000


def global_row_index(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Add ``row_index``: the 0-based position of each row in ascending ``key`` order.

    The key must be unique and not NULL.  Rows are split into key ranges at
    approximate quantiles (by default enough ranges for about
    ``ROWS_PER_RANGE`` rows each); each range is numbered by its own window
    and offset by the sizes of the ranges before it, so no task numbers
    more than one range.  The result depends on the key alone, so a
    recomputed partition gets the same numbers.
    """
    if buckets is None:
        buckets = -(-df.count() // ROWS_PER_RANGE)
    buckets = max(2, buckets)
    probs = [i / buckets for i in range(1, buckets)]
    inner = sorted({float(v) for v in df.approxQuantile(key, probs, 1.0 / (4 * buckets))})
    splits = [-float("inf")] + (inner or [0.0]) + [float("inf")]
    tagged = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket").transform(
        df.withColumn("_k", F.col(key).cast("double")))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key)
    numbered = tagged.withColumn("_pos", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(offsets), "_bucket", "inner")
            .withColumn("row_index", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_k", "_bucket", "_pos", "_offset"))


def split_round_robin(df: DataFrame, order_by: str = "order_id", batches: int = 4) -> DataFrame:
    """Add ``batch_id``: row i in ``order_by`` order goes to batch ``i % batches + 1``."""
    if batches <= 0:
        raise ValueError("batches must be > 0")
    indexed = global_row_index(df, order_by)
    return indexed.withColumn(
        "batch_id", (F.pmod(F.col("row_index"), F.lit(batches)) + 1).cast("int")).drop("row_index")


def batch_counts(split: DataFrame, batches: int) -> DataFrame:
    """Rows per batch 1..batches, empty batches included."""
    spark = split.sparkSession
    ids = spark.range(1, batches + 1).select(F.col("id").cast("int").alias("batch_id"))
    counts = split.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (ids.join(counts, "batch_id", "left")
            .select("batch_id", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("batch_id"))


def write_batches(split: DataFrame, folder: str, batches: int) -> None:
    """Write each batch to ``folder/batch_id=<n>``, one output per batch, empty ones included.

    One partitioned write covers the batches with rows (each task writes its
    share of every batch, so no batch funnels through one task); an empty
    batch gets an output holding only the schema.
    """
    split.write.mode("errorifexists").partitionBy("batch_id").parquet(folder)
    present = {r.batch_id for r in split.select("batch_id").distinct().collect()}
    empty = split.drop("batch_id").limit(0)
    for b in range(1, batches + 1):
        if b not in present:
            empty.write.mode("errorifexists").parquet(f"{folder}/batch_id={b}")
