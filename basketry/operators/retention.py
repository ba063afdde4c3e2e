"""Who comes back: order times, users at risk of leaving and retention of first-order cohorts.

Days, weekdays and months are those of UTC, whatever the session's time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import utc_date


def placed_orders(orders: DataFrame, order_times: DataFrame) -> DataFrame:
    """``orders`` with ``placed_at``, the earliest time logged for each; NULL where none was."""
    earliest = order_times.groupBy("order_id").agg(F.min("placed_at").alias("placed_at"))
    return orders.join(earliest, "order_id", "left")


def user_churn_risk(orders: DataFrame, order_times: DataFrame, as_of: date | None = None) -> DataFrame:
    """Users who have been away for longer than their own mean gap between orders.

    ``as_of`` is the day to count from, by default the day of the latest order of all. Users
    without a timed order or without any gap are left out.
    """
    users = placed_orders(orders, order_times).groupBy("user_id").agg(
        utc_date(F.max("placed_at")).alias("last_order_date"),
        F.avg("days_since_prior_order").alias("typical_gap_days"))
    today = F.lit(as_of) if as_of else users.agg(F.max("last_order_date")).scalar()
    return (users.withColumn("days_since_last_order", F.datediff(today, "last_order_date"))
            .filter(F.col("days_since_last_order") > F.col("typical_gap_days"))
            .select("user_id", "last_order_date", "days_since_last_order", "typical_gap_days"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(orders: DataFrame, order_times: DataFrame) -> DataFrame:
    """Share of the users of each first-order month who order again in the months after.

    Orders without a time are left out. Months in which nobody of a cohort ordered have no row.
    """
    months = (placed_orders(orders, order_times).filter(F.col("placed_at").isNotNull())
              .select("user_id", F.trunc(utc_date(F.col("placed_at")), "month").alias("month")).distinct())
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = _month_number(F.col("month")) - _month_number(F.col("cohort_month"))
    active = (joined.groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_users", size)
            .select("cohort_month", "months_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))
