import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import embeddings
from basketry.llm.embeddings import near_duplicate_vectors


@pytest.mark.parametrize("block", [2048, 16])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "PER_CELL", 10)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base[rng.integers(0, 60, 300)] + rng.normal(size=(300, 16)) * rng.choice([0.05, 0.15, 0.3], (300, 1)), base]).astype(np.float32)
    labels = rng.integers(0, 3, len(points)).tolist()
    rows = [(i, p.tolist(), y) for i, (p, y) in enumerate(zip(points, labels))]
    rows += [(900, [0.0] * 16, 1), (901, None, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 1), (904, [float("inf")] + [1.0] * 15, 1),
             (905, rows[0][1], None), (906, rows[0][1], labels[0]), (906, rows[0][1], labels[0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    good = [(i, np.array(p, np.float64), y) for i, p, y in rows if i < 900 or i == 906]
    unit = np.array([p / np.linalg.norm(p) for _, p, _ in good])
    ids, y = np.array([g[0] for g in good]), np.array([g[2] for g in good])
    linked = (unit @ unit.T >= 0.98) & (y[:, None] == y) & ~np.eye(len(good), dtype=bool)
    group = ids.copy()
    for _ in range(len(ids)):
        group = np.minimum(group, np.where(linked, group, 10 ** 9).min(1))
    want = sorted([(int(i), int(n), int(g)) for i, n, g in zip(ids, linked.sum(1), group)] + [(i, 0, i) for i in range(900, 906)])
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_each_length_is_compared_by_itself(spark):
    rng = np.random.default_rng(5)
    short, long = rng.normal(size=4).tolist(), rng.normal(size=7).tolist()
    rows = [(0, short, 1), (1, short, 1), (2, long, 1), (3, [2.0], 1), (4, [3.0], 1), (5, [-1.0], 1), (6, long + [0.0], 1), (7, long, 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (7, 1, 2)]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_very_many_copies_of_one_vector(spark):
    """Two vectors that link, one with 60,000 copies and one with 40,000, and one that links with neither."""
    vector = F.when(F.col("id") % 5 < 3, F.array(F.lit(1.0), F.lit(0.0), F.lit(-0.0))).otherwise(F.array(F.lit(1.0), F.lit(0.1), F.lit(0.0)))
    rows = spark.range(100_000).select(F.col("id").alias("vec_id"), vector.alias("embedding"), F.lit(1).alias("label"))
    other = spark.createDataFrame([(100_000, [0.0, 1.0, 0.0], 1)], rows.schema)
    found = near_duplicate_vectors(rows.union(other)).groupBy("n_links", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 100_000, 1), (99_999, 0, 100_000)]
