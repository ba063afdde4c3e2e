"""Live feeds followed order by order: what a resend changed, whether all lines came, and hourly intake.

An order's history is kept as the stream's own state. Rows may arrive in any file, so each trigger
reports the whole current result of every order it touched; the latest report of an order is valid.
A trigger that is repeated after a failure reports the same again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The columns of an order that a resend can correct.
CORRECTED = ["user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
             "basket_size", "reordered_item_count", "distinct_department_count"]
# How long an order's lines may take, and how late a row may arrive at most.
LINES_WITHIN = 3600 * 1_000_000
KEPT = "8 days"


def _drain(frame: DataFrame, mode: str, report: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Take all waiting files, then stop."""
    query = (frame.writeStream.outputMode(mode).foreachBatch(report).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def events(feed: DataFrame, kind: str, values: list[str]) -> DataFrame:
    """Feed rows as events of their order: order_id, received_at and the other values as JSON."""
    body = F.to_json(F.struct(F.lit(kind).alias("kind"), F.unix_micros("received_at").alias("at"), "batch_id", *values), {"ignoreNullFields": "false"})
    return feed.select("order_id", "received_at", body.alias("event"))


def track_orders(stream: DataFrame, add: Callable[[dict, dict], None], result: Callable[[dict], object],
                 log: str, checkpoint: str, kept: str | None = None) -> None:
    """Fold the waiting events of ``stream`` into one history per order and report the orders they touch.

    ``add(history, event)`` takes an event into a history (both plain JSON values) and must not depend on the
    order of events; ``result(history)`` is what the history says now. Reports are appended to ``log``. With
    ``kept``, the history of an order is dropped that long after its last row, by the feed's own clock.
    """
    def follow(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        history = json.loads(state.get[0]) if state.exists else {}
        latest = history.get("latest", 0)
        for part in rows:
            for text in part["event"]:
                event = json.loads(text)
                latest = max(latest, event["at"])
                add(history, event)
        history["latest"] = latest
        state.update((json.dumps(history),))
        if kept:
            state.setTimeoutTimestamp(max(latest // 1000, state.getCurrentWatermarkMs()) + 1)
        yield pd.DataFrame({"order_id": [key[0]], "result": [json.dumps(result(history))]})

    timed = stream.withWatermark("received_at", kept) if kept else stream
    tracked = timed.groupBy("order_id").applyInPandasWithState(
        follow, "order_id bigint, result string", "history string", "update",
        GroupStateTimeout.EventTimeTimeout if kept else GroupStateTimeout.NoTimeout)
    _drain(tracked, "update", lambda batch, epoch: batch.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(log), checkpoint)


def latest_results(log: DataFrame, schema: str) -> DataFrame:
    """The valid report of every order in ``log``: rows (order_id, result)."""
    latest = log.groupBy("order_id").agg(F.max_by("result", "epoch").alias("result"))
    return latest.select("order_id", F.from_json("result", schema).alias("result"))


# -- corrections ------------------------------------------------------------------------------
def _add_version(history: dict, event: dict) -> None:
    """Keep one version per time: of the later file, then the smallest row, NULL first."""
    row = [-event["batch_id"], *(event[c] for c in CORRECTED)]
    order = lambda values: [(v is not None, v) for v in values]
    at, versions = str(event["at"]), history.setdefault("versions", {})
    if at not in versions or order(row) < order(versions[at]):
        versions[at] = row


def _corrections(history: dict) -> list[dict]:
    versions = sorted(((int(at), row[1:]) for at, row in history["versions"].items()), key=lambda v: v[0])
    return [{"at": at, "before": before, "columns": [c for c, x, y in zip(CORRECTED, old, new) if x != y]}
            for (before, old), (at, new) in zip(versions, versions[1:]) if old != new]


def track_corrections(feed: DataFrame, log: str, checkpoint: str) -> None:
    """Follow the versions of every order in a stream of the order feed."""
    track_orders(events(feed, "order", CORRECTED), _add_version, _corrections, log, checkpoint)


def corrections(log: DataFrame) -> DataFrame:
    """A row per version that differs from the one before it, with the names of the changed columns."""
    found = latest_results(log, "array<struct<at: bigint, before: bigint, columns: array<string>>>")
    return found.select("order_id", F.explode("result").alias("r")).select(
        "order_id", F.timestamp_micros("r.at").alias("received_at"), F.timestamp_micros("r.before").alias("previous_received_at"),
        F.col("r.columns").alias("changed_columns"))


# -- completeness -----------------------------------------------------------------------------
def _add_arrival(history: dict, event: dict) -> None:
    if event["kind"] == "order":
        history["first"] = min(history.get("first", event["at"]), event["at"])
        sizes = [s for s in (history.get("expected"), event["basket_size"]) if s is not None]
        history["expected"] = max(sizes, default=None)
        return
    times = history.setdefault("lines", {}).setdefault(f"{event['line_number']}:{event['product_id']}", [])
    if event["at"] not in times:
        times.append(event["at"])


def _arrived(history: dict) -> dict:
    first, lines = history.get("first"), history.get("lines", {})
    in_time = sum(any(first <= at <= first + LINES_WITHIN for at in times) for times in lines.values()) if first is not None else 0
    return {"first": first, "expected": history.get("expected"), "received": in_time, "lines": len(lines)}


def track_completeness(orders: DataFrame, lines: DataFrame, log: str, checkpoint: str) -> None:
    """Follow which lines of every order arrive, from streams of both feeds."""
    track_orders(events(orders, "order", ["basket_size"]).union(events(lines, "line", ["line_number", "product_id"])), _add_arrival, _arrived, log, checkpoint, KEPT)


def completeness(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per order, how many of its expected lines came within the hour; and the orders of which only lines came."""
    found = latest_results(log, "struct<first: bigint, expected: bigint, received: bigint, lines: bigint>").select("order_id", "result.*")
    orders = found.filter(F.col("first").isNotNull()).select(
        "order_id", F.timestamp_micros("first").alias("first_received_at"), F.col("expected").alias("expected_items"),
        F.col("received").alias("received_items"), (F.col("received") >= F.col("expected")).alias("is_complete"))
    return orders, found.filter(F.col("first").isNull()).select("order_id", F.col("lines").alias("line_count"))


# -- hourly intake ----------------------------------------------------------------------------
def _hour(time: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def track_intake(feed: DataFrame, log: str, checkpoint: str, allowed_delay: str = "1 hour") -> None:
    """Count each order's rows per clock hour; an hour's state goes once the feed is ``allowed_delay`` past its end.

    Rows of such an hour are late: the watermark keeps them out of the counts.
    """
    counts = (feed.withWatermark("received_at", allowed_delay).groupBy(F.window("received_at", "1 hour").alias("hour"), "order_id")
              .agg(F.count(F.lit(1)).alias("n")).select("hour.start", "order_id", "n"))
    _drain(counts, "update", lambda batch, epoch: batch.write.mode("append").parquet(log), checkpoint)


def track_arrivals(feed: DataFrame, log: str, checkpoint: str) -> None:
    """Count all rows per file and clock hour, late or not."""
    def report(batch: DataFrame, epoch: int) -> None:
        rows = batch.groupBy(_hour(F.col("received_at")).alias("start")).agg(F.count(F.lit(1)).alias("n"))
        rows.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(log)

    _drain(feed, "append", report, checkpoint)


def hourly_intake(counted: DataFrame, arrived: DataFrame) -> DataFrame:
    """Rows and orders per hour, and the rows that came too late, from the logs of both counts.

    A count only grows, so an order's largest one is valid. A repeated trigger reports its file twice
    with the same epoch.
    """
    per_order = counted.groupBy("start", "order_id").agg(F.max("n").alias("n"))
    hours = per_order.groupBy("start").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("order_count"))
    total = arrived.distinct().groupBy("start").agg(F.sum("n").alias("all_rows"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return total.join(hours, "start", "left").select(
        F.col("start").alias("window_start"), zero("row_count").alias("row_count"), zero("order_count").alias("order_count"),
        (F.col("all_rows") - zero("row_count")).alias("late_row_count"))
