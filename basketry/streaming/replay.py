"""Order replay: slice, batch files, the streamed slot aggregate and its reconciliation.

The stream reads a folder of order files one file per trigger, keeps a
running aggregate per weekday-hour slot in a checkpointed state store, and
replaces its output with the complete result after every trigger.  A
restart on the same checkpoint resumes after the last committed file, so no
file is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketry.functions.common import null_safe_full_join
from basketry.sources.raw import CSV_OPTIONS, CSV_READ_OPTIONS, input_exists, restore_empty_texts

SLOT_KEYS = ["order_dow", "order_hour_of_day"]
FACT_ORDER_COLS = ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                   "order_hour_of_day", "days_since_prior_order", "basket_size",
                   "reordered_item_count", "distinct_department_count"]

# State partitions of the slot aggregate; slots are a few hundred keys at most
# and the number is fixed by the checkpoint once a stream has started.
STATE_PARTITIONS = 4


class EmptySliceError(ValueError):
    """The replay slice holds no orders."""


class StreamMismatchError(AssertionError):
    """Streamed and batch slot metrics disagree."""


def replay_slice(fact_orders: DataFrame, limit: int = 4000, batches: int = 4) -> DataFrame:
    """The ``limit`` lowest order ids, numbered 1.. with a round-robin ``batch_id``.

    The limit is applied first (a distributed top-k), so only ``limit`` rows
    are ever numbered in one task.
    """
    if batches <= 0:
        raise ValueError("batches must be > 0")
    head = fact_orders.select(*FACT_ORDER_COLS).orderBy("order_id").limit(limit)
    numbered = head.withColumn("row_num", F.row_number().over(Window.orderBy("order_id")).cast("int"))
    return numbered.withColumn(
        "batch_id", (F.pmod(F.col("row_num") - 1, F.lit(batches)) + 1).cast("int"))


def require_rows(df: DataFrame, what: str = "replay slice") -> DataFrame:
    if df.isEmpty():
        raise EmptySliceError(f"the {what} is empty")
    return df


def write_arrival_files(df: DataFrame, folder: str, batch_ids, columns,
                        batch_col: str = "batch_id") -> None:
    """Append each batch into ``folder`` as one headed CSV file, in the order of ``batch_ids``.

    ``folder`` must be new, so it starts empty.  The commit order of the files is the arrival
    order a file stream sees.
    """
    for b in batch_ids:
        (df.filter(F.col(batch_col) == b).select(*columns).coalesce(1)
         .write.mode("append").options(**CSV_OPTIONS).csv(folder))


def land_batches(feeds: Mapping[str, DataFrame], staging: str, drain: Callable[[], object],
                 batch_col: str = "batch_id") -> None:
    """Land each feed in its folder, a key of ``feeds``, batch by batch, calling ``drain`` after each batch.

    A feed is written once to a folder under ``staging``, partitioned by batch, and each batch is then copied
    to a folder of its own in as many files as it has tasks. A stream over ``<folder>/*`` that takes all
    waiting files and is drained before the next batch lands sees exactly one batch per trigger,
    whatever its size. Batches that landed in an earlier run are not landed again, so a stopped run goes on where it was.
    """
    spark = next(iter(feeds.values())).sparkSession
    batches = sorted({row[0] for df in feeds.values() for row in df.select(batch_col).distinct().collect()})
    waiting = [b for b in batches if not all(input_exists(spark, f"{folder}/{b}") for folder in feeds)]
    staged = {}
    for i, (folder, df) in enumerate(feeds.items() if waiting else ()):
        df.write.partitionBy(batch_col).parquet(f"{staging}/{i}")
        staged[folder] = spark.read.schema(df.schema).parquet(f"{staging}/{i}").select(*df.columns)
    for b in waiting:
        for folder, rows in staged.items():
            if not input_exists(spark, f"{folder}/{b}"):
                rows.filter(F.col(batch_col) == b).write.parquet(f"{folder}/{b}")
        drain()
    if not waiting:
        drain()


def export_batches(slice_df: DataFrame, folder: str, batches: int) -> DataFrame:
    """Write each replay batch, in batch order, as one headed CSV file into ``folder``.

    Returns ``batch_id, rows_written``.  A batch holds at most ``limit /
    batches`` orders, so one file per batch is bounded.
    """
    write_arrival_files(slice_df, folder, range(1, batches + 1), FACT_ORDER_COLS)
    return (slice_df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_written"))
            .orderBy("batch_id"))


def read_order_stream(spark: SparkSession, folder: str, schema: StructType | str,
                      files_per_trigger: int | None = 1, fmt: str = "csv") -> DataFrame:
    """A file stream over ``folder`` with a fixed schema.

    Takes ``files_per_trigger`` files at a time, or all that wait when it is None.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "csv":
        return restore_empty_texts(reader.options(**CSV_READ_OPTIONS).csv(folder))
    return reader.format(fmt).load(folder)


def slot_measures(orders: DataFrame, prefix: str) -> DataFrame:
    """Order count, mean basket size and reordered-item sum per slot; NULL keys are a slot."""
    return orders.groupBy(*SLOT_KEYS).agg(
        F.count(F.lit(1)).alias(f"{prefix}_order_count"),
        F.avg(F.col("basket_size").cast("double")).alias(f"{prefix}_avg_basket_size"),
        F.sum(F.col("reordered_item_count").cast("bigint")).alias(f"{prefix}_reordered_items"))


def batch_slot_metrics(orders: DataFrame) -> DataFrame:
    """The slot measures in batch."""
    return slot_measures(orders, "batch")


def stream_slot_metrics(stream: DataFrame, on_result: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run the streamed slot aggregate until the input is drained, then stop.

    ``on_result(result, epoch)`` receives the complete aggregate after each
    trigger and must replace the previous output; replaying an epoch after a
    failure then rewrites the same rows.
    """
    spark = stream.sparkSession
    agg = slot_measures(stream, "stream")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(STATE_PARTITIONS))
    try:
        writer = (agg.writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(on_result)
                  .trigger(availableNow=True))
        if name:
            writer = writer.queryName(name)
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def reconcile_stream(batch: DataFrame, streamed: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Compare both sides slot by slot; missing measures and NULL means count as 0."""
    joined = null_safe_full_join(batch, streamed, SLOT_KEYS)
    filled = joined.select(
        *SLOT_KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("batch_order_count",)],
        F.coalesce(F.col("batch_avg_basket_size"), F.lit(0.0)).alias("batch_avg_basket_size"),
        F.coalesce(F.col("batch_reordered_items"), F.lit(0)).cast("bigint").alias("batch_reordered_items"),
        F.coalesce(F.col("stream_order_count"), F.lit(0)).cast("bigint").alias("stream_order_count"),
        F.coalesce(F.col("stream_avg_basket_size"), F.lit(0.0)).alias("stream_avg_basket_size"),
        F.coalesce(F.col("stream_reordered_items"), F.lit(0)).cast("bigint").alias("stream_reordered_items"))
    return filled.select(
        "*",
        (F.col("batch_order_count") == F.col("stream_order_count")).alias("count_matches"),
        (F.abs(F.col("batch_avg_basket_size") - F.col("stream_avg_basket_size")) < F.lit(tol))
        .alias("avg_basket_matches"),
        (F.col("batch_reordered_items") == F.col("stream_reordered_items")).alias("reordered_matches"))


def mismatch_count(reconciled: DataFrame) -> int:
    all_ok = F.col("count_matches") & F.col("avg_basket_matches") & F.col("reordered_matches")
    return reconciled.filter(~F.coalesce(all_ok, F.lit(False))).count()


def require_match(reconciled: DataFrame) -> None:
    bad = mismatch_count(reconciled)
    if bad:
        raise StreamMismatchError(f"{bad} stream slot(s) disagree with batch")
