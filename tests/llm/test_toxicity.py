import random

from basketry.llm.toxicity import fit_toxicity, score_toxicity

# The insults and labels here are made up for the test.
BAD = ["grobnik", "vilescum", "dumboxen"]


def corpus(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices(["an", "the", "re", "ion", "est", "ou"], k=rng.randrange(1, 4))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randrange(40, 150)), i % 4 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(BAD))
        texts.append(" ".join(text)), labels.append(int(toxic))
    return texts, labels


def test_held_out_documents_are_told_apart(spark, make_docs):
    texts, y = corpus(900, 1)
    docs = make_docs(texts + [None, "", "🙂"])
    labels = spark.createDataFrame([(i, y[i]) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = {r.doc_id: float(r.score) for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(rows) == 903 and all(0 <= s <= 1 for s in rows.values())
    right = sum((rows[i] >= 0.7) == bool(y[i]) for i in range(600, 900))
    assert right >= 290 and max(rows[900], rows[901], rows[902]) < 0.3


def test_without_labels_or_documents(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = make_docs(["a b", None])
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {0.5}
    assert score_toxicity(make_docs([]), fit_toxicity(make_docs([]), none)).count() == 0
