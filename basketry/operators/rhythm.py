"""When customers order: spells of activity between long pauses, and the busiest minutes of each day.

Days are those of UTC. Orders without a time are left out, orders without lines count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import utc_date
from basketry.operators.retention import placed_orders

# The seconds that one task looks over at a time when it counts neighbouring orders.
SLICE_SECONDS = 3600


def shopping_spells(orders: DataFrame, order_times: DataFrame, max_pause: int = 30) -> DataFrame:
    """Each user's spells: runs of orders with no more than ``max_pause`` days from one to the next."""
    days = (placed_orders(orders, order_times).filter(F.col("placed_at").isNotNull())
            .groupBy("user_id", utc_date(F.col("placed_at")).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy("user_id").orderBy("day")
    away = F.datediff("day", F.lag("day").over(by_time))
    starts = F.coalesce(away > max_pause, F.lit(True)).cast("int")
    spells = (days.withColumn("away", away).withColumn("starts", starts).withColumn("spell_number", F.sum("starts").over(by_time).cast("int"))
              .groupBy("user_id", "spell_number"))
    return spells.agg(F.min("day").alias("first_order_date"), F.max("day").alias("last_order_date"), F.sum("n").alias("order_count"),
                      F.max(F.when(F.col("starts") == 1, F.col("away"))).alias("days_away"))


def checkout_load(orders: DataFrame, order_times: DataFrame, span: int = 600) -> DataFrame:
    """Per second with orders: how many were placed in it (n), and within ``span`` seconds up to it (load).

    Orders are first counted per second, so a rush is a few hundred rows, not all of its orders. Time is
    then cut into slices; the last ``span`` seconds of a slice are also given to the next, which so
    counts by itself. No slice holds more rows than it has seconds.
    """
    placed = placed_orders(orders, order_times).filter(F.col("placed_at").isNotNull())
    seconds = placed.groupBy(F.unix_seconds("placed_at").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("second") / SLICE_SECONDS)
    last = F.floor((F.col("second") + span - 1) / SLICE_SECONDS)
    within = Window.partitionBy("slice").orderBy("second").rangeBetween(-(span - 1), 0)
    return (seconds.withColumn("own", own).withColumn("slice", F.explode(F.sequence(own, last)))
            .withColumn("load", F.sum("n").over(within)).filter("slice = own").select("second", "n", "load"))


def checkout_peaks(orders: DataFrame, order_times: DataFrame, span: int = 600) -> DataFrame:
    """Per day its orders, the most that came within ``span`` seconds, and when that was first reached.

    An order exactly ``span`` seconds earlier no longer counts; orders from before midnight do.
    """
    load = checkout_load(orders, order_times, span).withColumn("at", F.timestamp_seconds("second"))
    peak = F.max(F.struct("load", (-F.col("second")).alias("early")))
    return (load.groupBy(utc_date(F.col("at")).alias("order_date")).agg(F.sum("n").alias("order_count"), peak.alias("peak"))
            .select("order_date", "order_count", F.col("peak.load").alias("peak_orders"), F.timestamp_seconds(-F.col("peak.early")).alias("peak_at")))


def products_due(items: DataFrame, orders: DataFrame, order_times: DataFrame, products: DataFrame,
                 as_of: date | None = None, horizon: int = 7) -> DataFrame:
    """Per product the users who are due to buy it again within ``horizon`` days after ``as_of``.

    A user is due one usual gap after their last purchase day; the usual gap is the mean one between their purchase
    days, of which there must be two. ``as_of`` is by default the day of the latest order; later orders are ignored.
    """
    days = (placed_orders(orders.select("order_id"), order_times).filter(F.col("placed_at").isNotNull())
            .select("order_id", utc_date(F.col("placed_at")).alias("day")))
    today = F.lit(as_of) if as_of else days.agg(F.max("day")).scalar()
    bought = (items.select("order_id", "user_id", "product_id").join(days.filter(F.col("day") <= today), "order_id")
              .groupBy("user_id", "product_id", "day").agg(F.count(F.lit(1)).alias("n")))
    habits = (bought.groupBy("user_id", "product_id")
              .agg((F.count(F.lit(1)) - 1).alias("gaps"), F.min("day").alias("first"), F.max("day").alias("last")).filter("gaps > 0"))
    # Days until due, times the number of gaps, so that fractions stay exact.
    left = F.datediff("last", "first") + F.col("gaps") * F.datediff("last", today)
    due = habits.filter((left > 0) & (left <= horizon * F.col("gaps"))).groupBy("product_id").agg(F.count(F.lit(1)).alias("due_users"))
    return due.join(products.select("product_id", "product_name"), "product_id", "left").select("product_id", "product_name", "due_users")
