import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketry.llm.alignment import link_tokens
from basketry.llm.queries import token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def brute_rows(texts):
    """The alignment of every text, found token by token with the tokenizers' own libraries."""
    a_model, b_model = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json")), SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    a_bytes = lambda i: bytes(letters[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if text and not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + text).encode():
            a, b = [], []
        ends = [np.cumsum([len(f(i)) for i in ids]).tolist() for f, ids in ((a_bytes, a), (b_bytes, b))]
        groups, links, start = [], [], (0, 0)
        for i, end in enumerate(ends[0]):
            if end in ends[1]:
                j = ends[1].index(end)
                groups.append(",".join(map(str, a[start[0]:i + 1])) + "|" + ",".join(map(str, b[start[1]:j + 1])))
                links.append((a[i], b[j]))
                start = i + 1, j + 1
        counts.update(links)
        docs.append((len(a), len(b), groups, links))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(len_a, len_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if len_a else "") for len_a, len_b, groups, links in docs]


def test_alignment_equals_brute_force(spark, make_docs, workdir):
    rng = random.Random(5)
    words = ["Straße", "the", "tokenizer", "1234567", "naïve", "日本語", "🙂", "don't", "\n\n", "  ", "\t", "<|endoftext|>", "<s>", "</s>", "x" * 40]
    texts = [None, "", " ", "a▁b", "\x00", "\r\n", "é", "ﬁ"] + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]
    texts += [texts[-1]] * 3 + ["word " * 30000]
    make_docs(texts).write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment(spark, str(workdir)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_rows(texts)


@pytest.mark.parametrize("links", ["bytes", "ends", "groups"])
def test_links_equal_dense_matrix_products(links):
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = (np.append(np.flatnonzero(rng.random(30) < 0.4), 30) + 1 for _ in range(2))
        spans = lambda ends: [set(range(s, e)) for s, e in zip([0, *ends], ends)]
        common = sorted(set(a) & set(b))
        columns = {"bytes": lambda s: s, "ends": lambda s: {max(s)}, "groups": lambda s: {sum(max(s) + 1 > c for c in common)}}[links]
        want = [(i, j, len(columns(x) & columns(y))) for i, x in enumerate(spans(a)) for j, y in enumerate(spans(b)) if columns(x) & columns(y)]
        assert list(zip(*(v.tolist() for v in link_tokens(a, b, links)))) == want


def test_no_documents(spark, make_docs, workdir):
    make_docs([]).write.parquet(f"{workdir}/documents.parquet")
    assert token_alignment(spark, str(workdir)).count() == 0
