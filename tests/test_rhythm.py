"""Spells and checkout peaks on small hand-made times, and against a count order by order."""

import random
from datetime import date, datetime, timedelta

from basketry.operators import rhythm

ORDERS, TIMES = "order_id bigint, user_id bigint", "order_id bigint, placed_at timestamp"


def frames(spark, placed):
    orders = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(placed)], ORDERS)
    times = [(i, at) for i, (_, at) in enumerate(placed)]
    return orders, spark.createDataFrame(times + times[:3] + [(99999, datetime(2030, 1, 1))], TIMES)


def test_only_more_than_the_pause_starts_a_spell(spark):
    day = lambda n: datetime(2026, 1, 1, 23, 59) + timedelta(days=n)
    placed = [(1, day(0)), (1, day(30)), (1, day(30)), (1, day(61)), (1, day(90)), (2, day(5)), (3, None)]
    found = rhythm.shopping_spells(*frames(spark, placed)).orderBy("user_id", "spell_number").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, date(2026, 1, 1), date(2026, 1, 31), 3, None), (1, 2, date(2026, 3, 3), date(2026, 4, 1), 2, 31),
        (2, 1, date(2026, 1, 6), date(2026, 1, 6), 1, None)]


def test_peaks_equal_a_count_around_every_order(spark):
    rng = random.Random(6)
    start = datetime(2026, 3, 1, 22, 50)
    times = [start + timedelta(seconds=rng.choice([rng.randrange(8000), 600 * rng.randrange(14)])) for _ in range(300)]
    found = {r.order_date: tuple(r)[1:] for r in rhythm.checkout_peaks(*frames(spark, [(1, t) for t in times])).collect()}
    load = {t: sum(t - timedelta(seconds=600) < x <= t for x in times) for t in times}
    for day in {t.date() for t in times}:
        own = [t for t in times if t.date() == day]
        peak = max(load[t] for t in own)
        assert found.pop(day) == (len(own), peak, min(t for t in own if load[t] == peak))
    assert not found
