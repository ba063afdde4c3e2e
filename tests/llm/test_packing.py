import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from basketry.llm.packing import fullest, pack_documents, plan_sequences


def test_fullest_choice_equals_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        items, room = [rng.randrange(1, 20) for _ in range(rng.randrange(9))], rng.randrange(1, 40)
        best = max(sum(c) for k in range(len(items) + 1) for c in combinations(items, k) if sum(c) <= room)
        chosen = fullest(Counter(items), room)
        assert sum(n * k for n, k in chosen.items()) == best and all(k <= items.count(n) for n, k in chosen.items())


def test_plan_nearly_reaches_the_least_possible_number():
    rng = random.Random(6)
    counts = Counter(min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(20_000))
    sequences = 1 + max(s for _, _, s, _ in plan_sequences(counts))
    least = -(-sum(n * k for n, k in counts.items()) // 1024)
    assert least <= sequences <= 1.005 * least + 1 and plan_sequences({}) == []


def test_packed_documents_read_back(make_docs, tokenizer):
    rng = random.Random(8)
    texts = [None, "", "a", "<|endoftext|> x", "ünï 🙂 \x00 don't", "   \n\n  x", "y " * 5000]
    texts += ["".join(rng.choice("ab cdé\n1?'s ") for _ in range(rng.randrange(2000))) for _ in range(60)] + ["twin text"] * 20
    rows = pack_documents(make_docs(texts), tokenizer).collect()
    reference, pieces, places = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 1024
        pieces[r.doc_id].append((r.piece, r.start, ids.tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        joined = [t for _, _, ids in own for t in ids]
        assert joined == reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p for p, _, _ in own] == list(range(len(own))) and all(len(ids) == 1024 for _, _, ids in own[1:])
        assert [s for _, s, _ in own] == [sum(len(x[2]) for x in own[:k]) for k in range(len(own))]
    for spots in places.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= -(-sum(r.length for r in rows) // 1024) + 2


def test_empty_table(make_docs, tokenizer):
    assert pack_documents(make_docs([]), tokenizer).count() == 0
