import random
import re

from basketry.llm.quality import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(make_docs):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a\n a\na\x0b", "x y z w", "# * $ |", "a b c d e " * 7, "ü 🙂 ß", "a b c d e a b c d e f", "a a a a a a"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "#", "\t"]) for _ in range(rng.randrange(120))) for _ in range(150)]
    texts += [texts[-1], "long word " * 20_000]
    rows = {r.doc_id: r for r in apply_quality_rules(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(text), text
    assert rows[len(texts) - 1].n_repeat_words == 40_000


def test_rules_name_what_is_wrong(make_docs):
    prose = "the cat sat on the mat and looked at the rain that fell in the old garden of the house"
    rows = apply_quality_rules(make_docs([prose, "too short", prose + " ###" * 5, None])).orderBy("doc_id").collect()
    assert [r.failed for r in rows] == [[], ["too_short"], ["symbols"], ["too_short", "word_length"]]
    assert [r.kept for r in rows] == [True, False, False, False]


def test_empty_table(make_docs):
    assert apply_quality_rules(make_docs([])).count() == 0
