import random
from collections import Counter

import pytest

from basketry.llm import passages
from basketry.llm.passages import LENGTH, drop_repeated_passages


def brute(texts):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + LENGTH] for b in bodies for i in range(len(b) - LENGTH + 1))
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - LENGTH + 1):
            if seen[body[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        yield bytes(b for b, g in zip(body, gone) if not g), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())


@pytest.mark.parametrize("strings", [passages.STRINGS, 500])
def test_removed_bytes_equal_brute_force(make_docs, monkeypatch, strings):
    monkeypatch.setattr(passages, "STRINGS", strings)
    rng = random.Random(11)
    word = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [word(n) for n in (330, 399, 400, 401, 900)]
    texts = [None, "", "a", "a" * 399, "a" * 400, "b" * 401, "ab" * 700, word(3000)]
    texts += [word(rng.randrange(300)) + rng.choice(shared) + word(rng.randrange(300)) + rng.choice(shared) for _ in range(40)]
    texts += [texts[-1], texts[-2][5:], texts[7]]
    rows = {r.doc_id: r for r in drop_repeated_passages(make_docs(texts)).collect()}
    for i, (kept, removed, spans) in enumerate(brute(texts)):
        r = rows[i]
        assert (bytes(r.kept), r.n_removed, r.n_spans, r.n_bytes) == (kept, removed, spans, len((texts[i] or "").encode())), i


def test_a_common_passage_is_compared_in_parts(make_docs, monkeypatch):
    monkeypatch.setattr(passages, "STRINGS", 2000)
    sizes, compare = [], passages._repeated

    def watched(fragments):
        sizes.extend(r["count"] for r in fragments.groupBy("anchor").count().collect())
        return compare(fragments)

    monkeypatch.setattr(passages, "_repeated", watched)
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = word(600)
    texts = [word(100) + shared + word(100) for _ in range(300)]
    rows = {r.doc_id: r for r in drop_repeated_passages(make_docs(texts)).collect()}
    assert [bytes(rows[i].kept) for i in range(300)] == [kept for kept, _, _ in brute(texts)]
    assert max(sizes) < 150


def test_empty_table(make_docs):
    assert drop_repeated_passages(make_docs([])).count() == 0
