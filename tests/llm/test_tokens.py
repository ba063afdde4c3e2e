import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.packing import pack_documents
from basketry.llm.tokens import count_section_tokens, encoder, head_and_body


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_equal_the_offsets_of_the_tokenizer(make_docs, tokenizer, rule):
    texts = ["Title here\nBody text, don't stop.\n\n  more", "one line", "", None, "\n\n\nx", "naïve café\nüber ß", "a\n" * 3000]
    rows = count_section_tokens(make_docs(texts), tokenizer, head_and_body(F.col("text")), rule=rule).collect()
    assert len(rows) == 2 * len(texts)
    reference = Tokenizer.from_file(tokenizer)
    for r in rows:
        offsets = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).offsets
        at = [a if rule == "first" else b - 1 for a, b in offsets]
        assert r.n_tokens == sum(r.start <= x < r.end for x in at) and r.doc_tokens == len(offsets)


def test_rule_is_checked(make_docs, tokenizer):
    with pytest.raises(ValueError):
        count_section_tokens(make_docs(["a"]), tokenizer, head_and_body(F.col("text")), rule="middle")


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_is_encoded_whole(make_docs, tokenizer, space):
    text = "start" + space * 1_100_000 + "end <|endoftext|>"
    want = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert encoder(tokenizer).encode(text).tolist() == want
    docs = make_docs([text, "short"])
    counted = count_section_tokens(docs, tokenizer, head_and_body(F.col("text"))).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.doc_id: r.n for r in counted}[0] == len(want)
    assert pack_documents(docs, tokenizer).filter("doc_id = 0").agg(F.sum("length")).first()[0] == len(want) + 1
