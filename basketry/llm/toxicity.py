"""Toxicity by compression distance.

zstandard compresses with two dictionaries. That for ordinary text is trained by zstandard; that for toxic text
holds the word parts that toxic texts use far more often, as a dictionary trained on whole toxic texts mostly learns
what all texts have in common. A window of a text is compressed with the ordinary dictionary and again with the toxic one added; the bytes
that the toxic dictionary saves measure how much the window has in common with toxic text
beyond what ordinary text explains. A logistic curve, fitted on labelled texts that the
dictionaries have not seen, turns a text's three most telling windows into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.common import parts

# At most about this many labelled texts of each class are used for the fit, none longer than MOST_CHARS.
SAMPLE = 2500
MOST_CHARS = 20_000
WINDOW, STEP = 64, 48
LEVEL = 6
ORDINARY_BYTES = 16_384
# Characters per run that is compared between the classes, the least ratio of its rates, and the
# least evidence (likelihood ratio statistic, about one chance in 100,000).
RUN, RATIO, EVIDENCE = 5, 4.0, 20.0
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the weights of the logistic curve (constant, then windows)."""
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _runs(word: bytes) -> set[bytes]:
    return {word[i:i + RUN] for i in range(len(word) - RUN + 1)}


def _contexts(texts: Iterable[bytes]) -> tuple[Counter, int]:
    """In how many different contexts (a word and the one before it) each run occurs.

    Contexts, not occurrences: a passage that is copied a hundred times is one context.
    """
    seen = set()
    for text in texts:
        words = _WORD.findall(text)
        seen.update(zip([b"", *words], words))
    counts = Counter()
    for _, word in seen:
        counts.update(_runs(b" " + word + b" "))
    return counts, max(len(seen), 1)


def _evidence(k: int, n: int, j: int, m: int) -> float:
    """Likelihood ratio statistic for k of n against j of m."""
    p = (k + j) / (n + m)
    part = lambda x, e: x * math.log(x / e) if x else 0.0
    return 2 * (part(k, n * p) + part(j, m * p) + part(n - k, n * (1 - p)) + part(m - j, m * (1 - p)))


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionary content for ordinary text, and what toxic text has beyond it."""
    chunks = [t[i:i + 256] for t in ordinary for i in range(0, len(t), 256)]
    try:
        common = zstandard.train_dictionary(ORDINARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: take it as it is
        common = b"".join(chunks)[:ORDINARY_BYTES]
    (a, n), (b, m) = _contexts(toxic), _contexts(ordinary)
    telling = {r for r, k in a.items() if k > 2 and k / n > RATIO * (b[r] + 0.5) / m and _evidence(k, n, b[r], m) > EVIDENCE}
    spans = Counter()
    for text in toxic:
        for word in _WORD.findall(text):
            word = b" " + word + b" "
            if hits := [i for i in range(len(word) - RUN + 1) if word[i:i + RUN] in telling]:
                spans[word[hits[0]:hits[-1] + RUN]] += 1
    # The most frequent spans come last, where zstandard reaches them at the least cost.
    return common, b"".join(s for s, k in sorted(spans.items(), key=lambda x: (x[1], x[0])) if k > 2)


def window_savings(ordinary: bytes, toxic: bytes, texts: list[bytes]) -> np.ndarray:
    """For each text, the bytes saved in its three most telling windows, largest first."""
    out = np.zeros((len(texts), 3))
    if len(toxic) < 8 or not any(texts):
        return out
    starts, widths, owners, base = [], [], [], 0
    for i, text in enumerate(texts):
        at = np.arange(0, max(len(text) - WINDOW + STEP, 1), STEP) if text else np.zeros(0, np.int64)
        starts.append(at + base), widths.append(np.minimum(WINDOW, len(text) - at)), owners.append(np.full(len(at), i))
        base += len(text)
    owner = np.concatenate(owners)
    segments = np.column_stack([np.concatenate(starts), np.concatenate(widths)]).astype(np.uint64)
    buffer = zstandard.BufferWithSegments(b"".join(texts), segments.tobytes())
    sizes = []
    for content in (ordinary, toxic + ordinary):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
        sizes.append(np.fromiter(map(len, packer.multi_compress_to_buffer(buffer, threads=1)), np.int64, len(owner)))
    saved = np.clip(sizes[0] - sizes[1], 0, 12)
    order = np.lexsort((-saved, owner))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    top = place < 3
    out[owner[top], place[top]] = saved[order][top]
    return out


def _design(savings: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(savings)), savings / 4])


def _fit_curve(savings: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton's method, with a slight pull of the slopes to zero."""
    x, w = _design(savings), np.zeros(4)
    pull = np.diag([1e-6, 1e-2, 1e-2, 1e-2]) * weight.sum() / max(len(weight), 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + pull
        w = w + np.clip(np.linalg.solve(hessian, x.T @ (weight * (label - p)) - pull @ w), -4, 4)
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` labelled texts of each class, picked by a hash of the key.

    Rows with a NULL key, label or text, and texts over ``MOST_CHARS`` characters, are not
    learned from. Without texts of both classes every text gets the same score: the share of
    toxic labels, or one half without any labels.
    """
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).filter("k IS NOT NULL AND y IN (0, 1)")
    counts = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    share = F.pmod(F.xxhash64("k", F.lit("toxicity")), F.lit(1_000_000)) / 1e6
    picked = known.filter(F.when(F.col("y") == 1, share < sample / max(counts.get(1, 0), 1))
                          .otherwise(share < sample / max(counts.get(0, 0), 1)))
    rows = (docs.select(F.col(key).alias("k"), F.col(text).alias("text")).filter(F.length("text") <= MOST_CHARS)
            .join(F.broadcast(picked), "k").select("k", "text", "y").collect())  # at most about 2 * sample rows
    rows = sorted({(r.text.lower().encode(), r.y) for r in rows})
    rate = counts.get(1, 0) / total if (total := sum(counts.values())) else 0.5
    constant = (math.log((rate + 1e-6) / (1 - rate + 1e-6)), 0.0, 0.0, 0.0)
    if len({y for _, y in rows}) < 2:
        return ToxicityModel(b"", b"", constant)
    # Every third text, in the order of the texts within a class, is held back for the curve.
    turn = Counter()
    held = []
    for _, y in rows:
        turn[y] += 1
        held.append(turn[y] % 3 == 0)
    part = lambda want, hold: [t for (t, y), h in zip(rows, held) if y == want and h == hold]
    ordinary, toxic = train_dictionaries(part(1, False), part(0, False))
    texts, y = part(0, True) + part(1, True), np.array([0] * len(part(0, True)) + [1] * len(part(1, True)))
    if len(set(y.tolist())) < 2 or len(toxic) < 8:
        return ToxicityModel(ordinary, toxic, constant)
    seen = Counter(y.tolist())
    weight = np.array([counts[v] / total / seen[v] * len(y) for v in y.tolist()])
    return ToxicityModel(ordinary, toxic, _fit_curve(window_savings(ordinary, toxic, texts), y, weight))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.

    All columns and rows stay. NULL and empty texts have no windows and get the score of a text
    without any sign of toxicity.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in parts(batches):
            texts, savings, part, size = batch["text"].to_pylist(), [], [], 0
            for i, value in enumerate(texts):
                part.append(value.lower().encode())
                size += len(part[-1])
                if size > 4_000_000 or i == len(texts) - 1:
                    savings.append(window_savings(model.ordinary, model.toxic, part))
                    part, size = [], 0
            if savings:
                scores = 1 / (1 + np.exp(-np.clip(_design(np.concatenate(savings)) @ weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(scores)], names=["doc", "score"])

    schema = T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())])
    scored = rows.mapInArrow(run, schema)
    return scored.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != score], F.col("score").alias(score))
