"""Loyalty views on small hand-made inputs."""

import pytest

from basketry.operators import loyalty

ITEMS = "user_id bigint, product_id bigint, order_id bigint, order_number int"


def test_repeat_purchase_gaps_and_lower_median(spark):
    rows = [(1, 5, 10, 1), (1, 5, 11, 2), (1, 5, 11, 2), (1, 5, 14, 5), (1, 5, 15, 9),
            (2, 5, 20, 1), (2, 5, 21, 3), (2, 6, 21, 3), (3, 6, 30, None), (3, 6, 31, 4)]
    got = {r.product_id: r for r in loyalty.repeat_purchase_gap(spark.createDataFrame(rows, ITEMS)).collect()}
    assert set(got) == {5}
    r = got[5]
    gaps = sorted([1, 3, 4, 2])
    assert r.repeat_purchases == 4
    assert r.mean_gap == pytest.approx(sum(gaps) / 4)
    assert r.median_gap == gaps[1]
    assert (r.min_gap, r.max_gap) == (1, 4)


def test_basket_size_bands_and_shares(spark):
    sizes = [1, 2, 4, 5, 9, 10, 19, 20, 33]
    df = spark.createDataFrame([("prior", s) for s in sizes] + [("train", 3)],
                               "eval_set string, basket_size bigint")
    got = {(r.eval_set, r.size_band): (r.orders, r.share_of_split)
           for r in loyalty.basket_size_distribution(df).collect()}
    assert got[("prior", "1")] == (1, pytest.approx(1 / 9))
    assert got[("prior", "2-4")][0] == 2 and got[("prior", "20+")][0] == 2
    assert got[("train", "2-4")] == (1, pytest.approx(1.0))


def test_reorder_rate_counts_flags_above_zero(spark):
    items = spark.createDataFrame([(1, 0, 8, 1), (1, 0, 8, 0), (1, 0, 8, 2), (None, 0, 8, 1), (1, None, 8, 1)],
                                  "department_id bigint, order_dow int, order_hour_of_day int, reordered int")
    slots = spark.createDataFrame([(0, 8, "morning")], "order_dow int, order_hour_of_day int, daypart string")
    deps = spark.createDataFrame([(1, "produce")], "department_id bigint, department string")
    got = {r.department_id: r for r in loyalty.reorder_rate_by_department(items, slots, deps).collect()}
    assert got[1].lines == 3 and got[1].reordered_lines == 2 and got[1].department == "produce"
    assert got[None].department == "Unknown" and got[None].reorder_rate == 1.0


def test_department_affinity_matches_hand_counts(spark):
    items = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (4, None), (4, 1)],
        "order_id bigint, department_id bigint")
    deps = spark.createDataFrame([(1, "produce"), (2, "dairy")], "department_id bigint, department string")
    got = {(r.antecedent_department_id, r.consequent_department_id): r
           for r in loyalty.department_affinity(items, deps).collect()}
    # Baskets: {1, 2} and {1, 2, 3}; N = 2.
    assert got[(1, 2)].orders_with_both == 2 and got[(1, 2)].lift == pytest.approx(1.0)
    assert got[(3, 1)].confidence == pytest.approx(1.0) and got[(3, 1)].consequent_department == "produce"
    assert got[(1, 3)].antecedent_department == "produce" and got[(2, 3)].consequent_department == "Unknown"
    assert len(got) == 6
