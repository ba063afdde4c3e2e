"""User sampling and round-robin splitting."""

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.sources import sampling

ORDERS = "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, " \
         "order_hour_of_day int, days_since_prior_order double"
LINES = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int"


def test_sample_keeps_whole_users_and_their_lines(spark):
    orders = spark.createDataFrame([(1, 10, "prior", 1, 0, 8, None), (2, 11, "prior", 1, 1, 9, None),
                                    (3, 20, "train", 2, 2, 10, 7.0)], ORDERS)
    prior = spark.createDataFrame([(1, 100, 1, 0), (2, 200, 1, 0)], LINES)
    train = spark.createDataFrame([(3, 300, 1, 1), (4, 400, 1, 0)], LINES)
    kept = sampling.sample_users(orders, 10, 0)
    assert sorted(r.order_id for r in kept.collect()) == [1, 3]
    lines = sampling.sample_order_lines(kept, prior, train)
    assert sorted((r.order_id, r.source_split) for r in lines.collect()) == [(1, "prior"), (3, "train")]
    m = sampling.sample_manifest(kept, lines, 10, 0).first()
    assert (m.sampled_orders, m.sampled_order_ids, m.sampled_prior_rows, m.sampled_train_rows) == (2, 2, 1, 1)
    assert m.lookup_files == ["products", "aisles", "departments"]


def test_negative_ids_use_non_negative_remainders(spark):
    orders = spark.createDataFrame([(1, -7, "prior", 1, 0, 8, None), (2, None, "prior", 1, 0, 8, None)], ORDERS)
    assert [r.order_id for r in sampling.sample_users(orders, 10, 3).collect()] == [1]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(modulus=st.integers(1, 5))
def test_residue_classes_partition_users(spark, modulus):
    orders = spark.createDataFrame([(i, (i * 37) % 23 - 11, "prior", 1, 0, 1, None) for i in range(60)], ORDERS)
    total = sum(sampling.sample_users(orders, modulus, r).count() for r in range(modulus))
    assert total == 60


def test_round_robin_matches_positions(spark):
    df = spark.createDataFrame([(i, 100 + i) for i in range(1, 6)], "order_id bigint, user_id bigint")
    split = sampling.split_round_robin(df, "order_id", 2)
    got = {r.order_id: r.batch_id for r in split.collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.sets(st.integers(-10**12, 10**12), min_size=0, max_size=300), batches=st.integers(1, 7))
def test_round_robin_counts_are_balanced(spark, ids, batches):
    df = spark.createDataFrame([(i,) for i in ids], "order_id bigint")
    split = sampling.split_round_robin(df, "order_id", batches)
    counts = [r.row_count for r in sampling.batch_counts(split, batches).collect()]
    assert sum(counts) == len(ids)
    assert max(counts) - min(counts) <= 1
    assert counts == sorted(counts, reverse=True)
    expected = {k: i % batches + 1 for i, k in enumerate(sorted(ids))}
    assert {r.order_id: r.batch_id for r in split.collect()} == expected


def test_write_batches_writes_empty_ones(spark, workdir):
    df = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    split = sampling.split_round_robin(df, "order_id", 4)
    folder = str(workdir / "batches")
    sampling.write_batches(split, folder, 4)
    back = spark.read.parquet(folder)
    assert sorted(r.batch_id for r in back.collect()) == [1, 2]
    for b in (3, 4):
        assert spark.read.parquet(f"{folder}/batch_id={b}").count() == 0
