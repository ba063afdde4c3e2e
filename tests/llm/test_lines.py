import random

from basketry.llm.lines import drop_repeated_lines, repeated_line_runs


def brute(texts, window=3, words=50):
    """Lines inside runs of ``window`` lines with words, or of ``words`` words, that stand earlier."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        full = [(k, x.strip(" ")) for k, x in enumerate((text or "").split("\n")) if x.strip(" \t\n\r\x0b\x0c")]
        for s, size in ((s, size) for s in range(len(full)) for size in range(1, len(full) - s + 1)):
            run = tuple(x for _, x in full[s:s + size])
            if size < window and sum(len(x.split()) for x in run) < words:
                continue
            if run in seen:
                out.setdefault(i, set()).update(range(full[s][0], full[s + size - 1][0] + 1))
            seen.setdefault(run, (i, s))
    return {i: sorted(x) for i, x in out.items()}


def test_runs_equal_brute_force(make_docs):
    rng = random.Random(9)
    texts = [None, "", "\n\n\n", "a\nb\nc\nd", "x\na\nb\n\nc\ny", "a\nb", "a\na\na\na\na"]
    texts += ["\n".join(rng.choice(["a", "b", "c", "d", " ", ""]) for _ in range(rng.randrange(15))) for _ in range(120)]
    found = {r.key: r.lines for r in repeated_line_runs(make_docs(texts)).collect()}
    assert found == brute(texts)


def test_runs_of_many_words_equal_brute_force(make_docs):
    rng = random.Random(4)
    lines = ["a", "b", "c d", "e f", "g h i", "j k l m n", "", " "]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(9))) for _ in range(80)]
    found = {r.key: r.lines for r in repeated_line_runs(make_docs(texts), words=5).collect()}
    assert found == brute(texts, words=5)


def test_one_long_line_between_different_lines(make_docs):
    long, half = " ".join(f"word{i}" for i in range(60)), " ".join(f"half{i}" for i in range(30))
    texts = [f"one\n{long}\ntwo", f"three\n{long}\nfour", long, f"five\n{half}\n{half}x\nsix", f"{half}\n{half}x\nseven", f"eight\n{half}"]
    left = {r.doc_id: r.text for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert left == {0: texts[0], 1: "three\nfour", 3: texts[3], 4: "seven", 5: texts[5]}


def test_text_keeps_what_is_new(make_docs):
    texts = ["one\ntwo\nthree\nfour", "new\none\ntwo\nthree\nend", "one\ntwo\nthree", "one\ntwo", None, ""]
    docs = make_docs(texts)
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: texts[0], 1: "new\nend", 3: "one\ntwo", 4: None, 5: ""}


def test_very_common_lines_and_empty_table(make_docs):
    texts = [f"start {i}\nlicence\nterms\nend" for i in range(2000)]
    left = {r.doc_id: r.text for r in drop_repeated_lines(make_docs(texts)).collect()}
    assert left[0] == texts[0] and left[1999] == "start 1999"
    assert drop_repeated_lines(make_docs([])).count() == 0
