import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def stages(spark, make_docs, tmp_path_factory):
    """Every stage's result over documents with odd rows; the texts are made up for the test."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    words = [f"word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [None, "", " \n ", "x"] + ["\n".join(text(rng.randrange(3, 30)) for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    texts += [texts[50], texts[50] + " end", text(60_000), "\n" * 1_100_000 + "long space", "vile slur " * 40]
    labels = [(i, 1, 0) for i in range(0, 300, 2)] + [(1000 + i, 0, 1) for i in range(60)]
    toxic = [text(8) + " vile slur " + text(8) + " hateful filth" for _ in range(60)]
    docs = make_docs(texts, [None if i % 7 == 0 else "ab"[i % 2] for i in range(len(texts))])
    docs = docs.unionByName(make_docs(toxic, ids=[1000 + i for i in range(60)])).unionByName(docs.filter("doc_id = 60"))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{root}/labels.parquet")
    found, left = {}, spark.read.parquet(f"{root}/documents.parquet")
    found["documents"] = left
    for name, stage in corpus_pipeline.STAGES:
        left = found[name] = corpus_pipeline.saved(stage(spark, left, root), name)
    return found


def ids(df):
    return {r.doc_id for r in df.select("doc_id").distinct().collect()}


def test_filters_drop_what_they_should_and_nothing_else(stages):
    assert all(stages[name].columns == stages["documents"].columns for name in ("toxicity", "line_dedup", "near_duplicates", "source_mixing"))
    clean = ids(stages["toxicity"])
    assert len([i for i in clean if i >= 1000]) <= 3 and len([i for i in range(304) if i not in clean]) <= 3 and {0, 1, 2, 3} <= clean
    kept = ids(stages["near_duplicates"])
    assert 50 in kept and not {304, 305} & kept and {0, 1, 306} <= kept


def test_sequences_are_full_and_follow_the_curriculum(stages):
    packed = stages["packing"]
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.filter("n <> end OR n > 1024").count() == 0
    assert fill.agg(F.avg("n")).first()[0] > 950
    assert ids(packed) == ids(stages["source_mixing"])


def test_order_of_documents_is_kept(spark, make_docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "BLOCK", 50)
    docs = make_docs([f"text {i} " * (i % 37) for i in range(1000)]).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id", "sequence_id").collect()
    order = [r.doc_id for r in sorted(packed, key=lambda r: r.sequence_id)]
    assert max(abs(i - place * 1000 / len(order)) for place, i in enumerate(order)) < 80


def test_an_empty_corpus(spark, make_docs, workdir):
    make_docs([]).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, str(workdir)).count() == 0
