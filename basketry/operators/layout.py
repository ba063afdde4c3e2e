"""Table layout and workload analysis: benchmark queries, statistics, clustering, timings."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.common import union_all
from basketry.sources.store import WRITE_OPTIONS

# Quantile buckets per clustering column; 2**10 keeps each bucket at about
# 0.1% of the rows and ten interleaved bits per column.
CLUSTER_BITS = 10

# Rows of a file that are sorted at once; a fact line takes about 140 bytes of the task's memory.
SORTED_ROWS = 4_000_000
# Spark merges neighbouring ranges from 1,000 on, and ranges that lie on the same machine below that.
MIN_RANGES = 2000


def department_hour_distribution(fact_items: DataFrame) -> DataFrame:
    """Lines per known department and hour of day (benchmark query 1)."""
    return (fact_items.filter(F.col("department_id").isNotNull())
            .groupBy("department_id", "order_hour_of_day")
            .agg(F.count(F.lit(1)).alias("items_seen")))


def user_basket_summary(fact_orders: DataFrame) -> DataFrame:
    """Mean basket size per user over orders with lines (benchmark query 2)."""
    return fact_orders.groupBy("user_id").agg(
        F.avg(F.col("basket_size").cast("double")).alias("avg_basket_size"))


def table_statistics(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Collect planner statistics (row count and size) for catalog tables and report them.

    ``ANALYZE TABLE ... COMPUTE STATISTICS`` stores the numbers with the
    table so later plans use them; they are read back from the table's
    description.
    """
    frames = []
    for name in tables:
        spark.sql(f"ANALYZE TABLE `{name}` COMPUTE STATISTICS")
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").filter(F.col("col_name") == "Statistics")
        frames.append(desc.select(
            F.lit(name).alias("table_name"),
            F.regexp_extract("data_type", r"(\d+) rows", 1).cast("bigint").alias("row_count"),
            F.regexp_extract("data_type", r"(\d+) bytes", 1).cast("bigint").alias("size_in_bytes")))
    return union_all(frames)


def _interleave(codes: Sequence[Column], bits: int) -> Column:
    """Morton code of non-negative ints below 2**bits; the first column takes the high bit."""
    n = len(codes)
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for i, c in enumerate(codes):
            src = F.shiftright(c.cast("bigint"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(src, bit * n + (n - 1 - i)))
    return z


def cluster_table(df: DataFrame, cols: Sequence[str], path: str, files: int = 16,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rewrite ``df`` at a new ``path`` so near keys share files; returns the rows read back.

    Each column is mapped to approximate quantile buckets (so skewed and
    sparse keys still spread), the bucket numbers are bit-interleaved into
    a Z-order key, and the rows are range-partitioned into ``files`` files
    and sorted within them.  One column reduces to a plain sort.  The
    ``tiebreak`` columns extend the range key so that a single hot key can
    still be split across files.  Rows are unchanged; NULL keys go first.

    A file of many rows is sorted range by range, so no task sorts more than
    its memory holds.  ``df`` should be stored, as it is read several times.
    """
    if files <= 0:
        raise ValueError("files must be > 0")
    spark = df.sparkSession
    if len(cols) == 1:
        key = [F.col(cols[0])]
        laid = df
    else:
        n_buckets = 2 ** CLUSTER_BITS
        probs = [i / n_buckets for i in range(1, n_buckets)]
        quantiles = df.approxQuantile(list(cols), probs, 1.0 / (4 * n_buckets))
        laid = df
        codes = []
        for c, qs in zip(cols, quantiles):
            splits = sorted({float(v) for v in qs})
            splits = [-float("inf")] + splits + [float("inf")]
            laid = Bucketizer(splits=splits, inputCol=f"_d_{c}", outputCol=f"_b_{c}",
                              handleInvalid="keep").transform(
                laid.withColumn(f"_d_{c}", F.col(c).cast("double")))
            # NULL keys get bucket 0 (first); real values shift up by one.
            codes.append(F.when(F.col(c).isNull(), F.lit(0))
                         .otherwise(F.col(f"_b_{c}").cast("int") + 1))
        laid = laid.withColumn("_z", _interleave(codes, CLUSTER_BITS + 1))
        key = [F.col("_z")]
    order = key + [F.col(c) for c in cols] + [F.col(c) for c in tiebreak]
    rows, ranges = df.count(), files
    if rows > files * SORTED_ROWS:
        ranges = files * math.ceil(max(MIN_RANGES, rows / SORTED_ROWS) / files)
    out = (laid.repartitionByRange(ranges, *order).sortWithinPartitions(*order).coalesce(files)
           .select(*df.columns))
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).parquet(path)
    return spark.read.parquet(path)


def file_key_ranges(df: DataFrame, col: str) -> DataFrame:
    """Per stored file: minimum and maximum of ``col`` and the row count."""
    return (df.select(F.input_file_name().alias("file"), F.col(col))
            .groupBy("file").agg(F.min(col).alias("min_key"), F.max(col).alias("max_key"),
                                 F.count(F.lit(1)).alias("rows")))


def time_query(df: DataFrame) -> float:
    """Wall-clock seconds to compute ``df`` in full, without bringing rows to the driver."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def timing_summary(timings: DataFrame) -> DataFrame:
    """Before and after seconds per query side by side, seconds saved and speedup.

    For a stage with several rows the earliest ``measured_at`` wins, then
    the smallest time.  Other stages are ignored.
    """
    def stage(name: str) -> Column:
        picked = F.min(F.when(F.col("run_stage") == name,
                              F.struct("measured_at", "seconds")))
        return picked.getField("seconds").alias(name)

    wide = timings.groupBy("query_name").agg(stage("before_optimize"), stage("after_optimize"))
    before, after = F.col("before_optimize"), F.col("after_optimize")
    return wide.select(
        "query_name", "before_optimize", "after_optimize",
        (before - after).alias("seconds_saved"),
        F.when(after > 0, before / after).alias("speedup_ratio"))
