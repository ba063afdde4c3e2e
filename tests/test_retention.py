"""Churn risk, cohorts, prior-only features and imported timestamps on small hand-made inputs."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from basketry.operators import prior_features, retention, timestamped

ORDERS = ("order_id bigint, user_id bigint, order_number int, order_dow int, order_hour_of_day int, "
          "days_since_prior_order double")
TIMES = "order_id bigint, placed_at timestamp"
FACTS = "order_id bigint, basket_size bigint, reordered_item_count bigint, distinct_department_count bigint"


def test_churn_needs_more_than_the_typical_gap(spark):
    orders = spark.createDataFrame([(1, 1, 1, 0, 8, None), (2, 1, 2, 0, 8, 5.0), (3, 2, 1, 0, 8, 4.0),
                                    (4, 3, 1, 0, 8, None), (5, 4, 1, 0, 8, 1.0)], ORDERS)
    times = spark.createDataFrame([(1, datetime(2026, 1, 1)), (2, datetime(2026, 1, 5)), (2, datetime(2026, 1, 9)),
                                   (3, datetime(2026, 1, 6)), (4, datetime(2026, 1, 10)), (5, None),
                                   (99, datetime(2026, 2, 1))], TIMES)
    assert retention.user_churn_risk(orders, times).count() == 0  # users 1 and 2 are away for exactly their gap
    late = retention.user_churn_risk(orders, times, as_of=date(2026, 1, 11)).orderBy("user_id").collect()
    assert [(r.user_id, r.last_order_date, r.days_since_last_order) for r in late] == [
        (1, date(2026, 1, 5), 6), (2, date(2026, 1, 6), 5)]


def test_days_are_those_of_utc_in_any_session(spark):
    orders = spark.createDataFrame([(1, 1, 1, 0, 8, None)], ORDERS)
    times = spark.range(1).select(F.lit(1).cast("bigint").alias("order_id"),
                                  F.timestamp_seconds(F.lit(1767225600 - 60)).alias("placed_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = timestamped.number_orders(orders, times).first()
        month = retention.cohort_retention(orders, times).first().cohort_month
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.order_dow, row.order_hour_of_day, month) == (3, 23, date(2025, 12, 1))


def test_cohorts_start_whole(spark):
    orders = spark.createDataFrame([(i, u, 1, 0, 8, None) for i, u in enumerate([1, 1, 2, 3, 3, 3])], ORDERS)
    days = [datetime(2025, 12, 31), datetime(2026, 2, 1), datetime(2025, 12, 1), datetime(2026, 1, 1),
            datetime(2026, 1, 2), datetime(2026, 1, 3)]
    times = spark.createDataFrame(list(enumerate(days)) * 2, TIMES)
    got = {(r.cohort_month, r.months_since): (r.cohort_users, r.active_users, r.retention)
           for r in retention.cohort_retention(orders, times).collect()}
    assert got == {(date(2025, 12, 1), 0): (2, 2, 1.0), (date(2025, 12, 1), 2): (2, 1, 0.5),
                   (date(2026, 1, 1), 0): (1, 1, 1.0)}


def test_no_later_order_enters_prior_features(spark):
    orders = [(1, 1, 1, 0, 8, None), (2, 1, 2, 1, 10, 5.0), (3, 1, 2, 2, 11, 6.0), (4, 1, 3, 1, 12, 7.0),
              (5, 1, None, 3, 13, 9.0)]
    facts = [(1, 4, 1, 2), (2, 2, 2, 1), (4, 8, 0, 3), (5, 9, 9, 9)]
    features = lambda o, f: {r.order_id: r for r in prior_features.prior_order_features(
        spark.createDataFrame(o, ORDERS), spark.createDataFrame(f, FACTS)).collect()}
    got = features(orders, facts)
    assert set(got) == {1, 2, 3, 4}
    assert got[1].prior_orders == 0 and got[1].prior_avg_basket_size is None and got[1].prior_active_days == 0
    assert got[2].prior_orders == got[3].prior_orders == 1
    assert got[4].prior_orders == 3 and got[4].prior_active_days == 3
    assert got[4].prior_avg_basket_size == pytest.approx(3) and got[4].prior_avg_reordered_item_rate == pytest.approx(0.625)
    changed = features([*orders[:3], (4, 1, 3, 6, 23, 30.0)], [*facts[:2], (4, 99, 99, 9)])
    prior = lambda r: {k: v for k, v in r.asDict().items() if k.startswith("prior_")}
    assert all(prior(got[i]) == prior(changed[i]) for i in got)


def test_imported_orders_follow_their_times(spark):
    orders = spark.createDataFrame([(1, 1, 9, 0, 0, None), (2, 1, 1, 0, 0, None), (3, 1, 5, 0, 0, None)], ORDERS)
    times = spark.createDataFrame([(2, datetime(2026, 3, 1, 9)), (1, datetime(2026, 3, 8, 23)), (1, datetime(2026, 3, 9)),
                                   (3, None)], TIMES)
    lines = spark.createDataFrame([(2, 7), (2, 7), (1, 7), (1, 8), (3, 7), (50, 7)], "order_id bigint, product_id bigint")
    numbered = timestamped.number_orders(orders, times)
    rows = timestamped.measure_orders(numbered, timestamped.flag_reordered(lines, numbered)).orderBy("order_number").collect()
    assert [tuple(r)[:8] for r in rows] == [(2, 1, 1, 0, 9, None, 2, 0), (1, 1, 2, 0, 23, 7.0, 2, 1)]


def test_reorder_flags_move_orders_to_their_user_instead_of_lines(spark, capsys):
    numbered = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, 1)], "order_id bigint, user_id bigint, order_number int")
    lines = spark.createDataFrame([(1, 7), (1, None), (2, 7), (2, 7), (2, None), (2, 8), (3, 7), (50, 7), (None, 7), (None, 7)],
                                  "order_id bigint, product_id bigint")
    flagged = timestamped.flag_reordered(lines, numbered)
    assert Counter(map(tuple, flagged.collect())) == Counter({(1, 7, 0): 1, (1, None, 0): 1, (2, 7, 1): 2, (2, None, 0): 1, (2, 8, 0): 1, (3, 7, 0): 1})
    flagged.explain()
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert exchanges and not any("product_id" in keys for keys in exchanges)
    assert Counter(map(tuple, timestamped.lines_without_order(lines, numbered).collect())) == Counter({(50, 7): 1, (None, 7): 2})
