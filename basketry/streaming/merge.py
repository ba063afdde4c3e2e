"""Stored tables kept up to date by a file stream, and department demand from two of them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import smallest_row_per_key, union_all
from basketry.sources.store import TableStore

LINE_KEY = ["order_id", "line_number", "product_id"]


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per order: the one received last.

    Ties go to the later file, then to the smallest row. The choice depends on the rows alone, so
    files can be merged in any order, together or twice, with the same result.
    """
    newest_first = [(-F.unix_micros("received_at")).alias("_age"), (-F.col("batch_id")).alias("_file")]
    rest = [c for c in feed.columns if c != "order_id"]
    best = smallest_row_per_key(feed.select("*", *newest_first), "order_id", ["_age", "_file", *rest])
    return best.select(*feed.columns)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Feed lines once each, however often they were sent."""
    return lines.select(*LINE_KEY).distinct()


def _part(name: str, number: int) -> str:
    return f"{name}_part{number}"


def _stored_parts(store: TableStore, name: str) -> list[str]:
    """Names of the parts of a merged table, newest rows first."""
    return list(takewhile(store.exists, (_part(name, number) for number in count())))


def merged_table(store: TableStore, name: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table that :func:`merge_stream` keeps under ``name``, with all of its parts reduced together."""
    return merge(union_all([store.table(part) for part in _stored_parts(store, name)]))


def merge_stream(stream: DataFrame, store: TableStore, name: str,
                 merge: Callable[[DataFrame], DataFrame], checkpoint: str) -> DataFrame:
    """Merge the waiting files of ``stream`` into the stored table ``name`` and return it.

    ``merge`` reduces the stored and the new rows together. It must give the same when rows are
    merged twice: a batch that is repeated after a failure then changes nothing. The checkpoint
    keeps a restart from skipping a file.

    The table is stored in parts. New rows take the first empty part, together with the rows of the
    full parts before it, which are emptied. A row is so rewritten as often as the number of
    triggers can be doubled, and not at every trigger.
    """
    def update(batch: DataFrame, epoch: int) -> None:
        full = []
        for part in _stored_parts(store, name):
            if store.table(part).isEmpty():
                break
            full.append(part)
        merged = store.publish(_part(name, len(full)), merge(union_all([merge(batch), *map(store.table, full)])))
        for part in full:
            store.publish(part, merged.limit(0))

    query = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return merged_table(store, name, merge)


def department_demand(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and orders per weekday, hour and department; NULLs form groups of their own.

    ``lines`` are distinct feed lines and ``orders`` the latest versions of the feed's orders.
    Lines without an order are left out; unknown products have a NULL department.
    """
    slots = orders.select("order_id", "order_dow", "order_hour_of_day")
    known = lines.join(slots, "order_id").join(products.select("product_id", "department_id"), "product_id", "left")
    # Per order first, so that distinct orders are counted without a second shuffle of the lines.
    per_order = (known.groupBy("order_id", "order_dow", "order_hour_of_day", "department_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return per_order.groupBy("order_dow", "order_hour_of_day", "department_id").agg(
        F.sum("n").alias("item_count"), F.count(F.lit(1)).alias("order_count"))


def lines_as_sent(lines: DataFrame, orders: DataFrame, columns: list[str]) -> DataFrame:
    """Each feed line with ``columns`` of its order as last received before the line or together with it.

    Later versions of the order do not count, so a line shows what was known when it came. Lines
    without an earlier version have NULLs. Lines and versions are put in one order of time per order and
    the latest version is carried forward, so no line is paired with more than one version.
    """
    newest = smallest_row_per_key(orders.withColumn("_file", -F.col("batch_id")), ["order_id", "received_at"],
                                  ["_file", *[c for c in orders.columns if c not in ("order_id", "received_at", "batch_id")]])
    version = F.struct(F.col("received_at").alias("version_received_at"), *columns)
    events = (newest.select("order_id", "received_at", version.alias("version"), F.lit(None).cast(lines.schema).alias("line"))
              .union(lines.select("order_id", "received_at", F.lit(None).cast(newest.select(version.alias("v")).schema["v"].dataType),
                                  F.struct(*lines.columns))))
    upto = Window.partitionBy("order_id").orderBy("received_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("known", F.max("version").over(upto)).filter("line IS NOT NULL").select("line.*", "known.*"))
