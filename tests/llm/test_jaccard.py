import random
import re

import numpy as np
import pytest

from basketry.llm.graph import components
from basketry.llm.jaccard import allocation, band_of, drop_near_duplicates, near_duplicate_groups, set_keys, smallest_keys


def brute_sets(texts):
    out = []
    for t in texts:
        t = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        out.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    return out


def brute_groups(sets):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_similar_sets_always_share_enough_keys():
    rng = np.random.default_rng(1)
    for _ in range(4000):
        n = int(rng.choice([4, 5, 6, 8, 9, 11, 14, 20, 33, 60, 150]))
        base = rng.integers(0, 2 ** 64, 2 * n, np.uint64)
        same = int(rng.integers(max(1, int(0.8 * n)), n + 1))
        a, rest = base[:n], n * 100 // 80 - n
        extra = int(rng.integers(0, rest + 1))
        b = np.concatenate([base[:same], base[n:n + extra]])
        if 100 * same < 80 * (n + extra):
            continue
        a, b = np.unique(a), np.unique(b)
        low = min(band_of(len(a)), band_of(len(b)))
        (x, need_x), (y, need_y) = set_keys(a, low), set_keys(b, low)
        assert abs(band_of(len(a)) - band_of(len(b))) <= 1
        assert len(np.intersect1d(x, y)) >= max(need_x, need_y), (len(a), len(b), same, allocation(low))
        (x, need_x), (y, need_y) = smallest_keys(x, need_x), smallest_keys(y, need_y)
        assert len(np.intersect1d(x, y)) >= max(need_x, need_y)


def test_groups_equal_brute_force(make_docs):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "A B c d\te", "a b c d e f"]
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.choice([7, 9, 12, 30, 80, 250]))
        base = base if rng.random() < 0.6 else passage + base
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randrange(2):]))
    texts += [texts[-1]] * 3
    rows = {r.doc_id: r for r in near_duplicate_groups(make_docs(texts)).collect()}
    sets = brute_sets(texts)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(sets)


@pytest.mark.parametrize("words", [30, 90])
def test_texts_near_a_large_group_join_it_only_by_a_similar_member(make_docs, words):
    rng = random.Random(words)
    base, variant = [f"b{i}" for i in range(words)], ["v1", "v2", "v3"]
    texts = []
    for edits in [1] * 60 + [2] * 25 + [3] * 25 + [5] * 10:
        copy = list(base)
        for at in rng.sample(range(words), min(edits, words // 20 + edits // 2)):
            copy[at] = rng.choice(variant)
        cut = rng.choice([0, 0, 0, words // 9, words // 6])
        texts.append(" ".join(copy[:len(copy) - cut]))
    sets = brute_sets(texts)
    groups = brute_groups(sets)
    assert 1 < len(set(groups)) < len(texts)
    rows = {r.doc_id: r.component_id for r in near_duplicate_groups(make_docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == groups


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"t{i}" for i in range(60))
    docs = make_docs([text, text + " more", "other words stand in this text", None, None, text])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]
    assert drop_near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_chains_stars_and_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert found == want
