"""Toxicity scored by averaged subword embeddings under a linear softmax.

A word is a bag of its character n-grams, hashed to a fixed number of vectors; a
text is the average of its words. Vectors and classifier are trained together, so
a misspelling or compound never seen before shares most n-grams, and thus its
score, with the word it was made from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.batches import as_texts, map_batches

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
EDGE_MARKS = ".,;:!?\"'()[]{}<>*#%$&|-_"
WORDS_REMEMBERED = 400_000


def words_of(text: str) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (x.strip(EDGE_MARKS) for x in text.lower().split()) if w]


def subwords(word: str) -> list[int]:
    """Buckets of the n-grams of a word between boundary marks, and of the word itself."""
    marked = f"<{word}>".encode()
    grams = [crc32(marked[i:i + n]) % BUCKETS for n in SIZES for i in range(len(marked) - n + 1)]
    return [*grams, crc32(marked) % BUCKETS]


def subword_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their weights, which add up to 1; both empty without words."""
    times = Counter(words_of(text))
    total = sum(times.values())
    buckets, weights = [], []
    for word, n in times.items():
        own = subwords(word)
        buckets += own
        weights += [n / total / len(own)] * len(own)
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    found, at = np.unique(np.array(buckets, np.int32), return_inverse=True)
    return found, np.bincount(at, weights).astype(np.float32)


@dataclass
class SubwordClassifier:
    """Per bucket what it adds to the log-odds of label 1: its vector times the softmax weights."""

    evidence: np.ndarray
    base: float

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            value = float(self.evidence[subwords(word)].mean())
            if len(self.known) >= WORDS_REMEMBERED:
                self.known.clear()
            self.known[word] = value
        return value

    def score(self, text: str) -> float:
        words = words_of(text)
        odds = self.base + (sum(map(self.word, words)) / len(words) if words else 0.0)
        return 1 / (1 + float(np.exp(-np.clip(odds, -60, 60))))


def fit_subword_classifier(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 600, size: int = 4,
                           rate: float = 3.0, batch: int = 64, seed: int = 7) -> SubwordClassifier:
    """Train vectors and softmax together by adaptive gradient steps on small batches, at least ``steps`` of them.

    Without rows of both labels every text gets their smoothed share, which is one in three without any: what
    nothing speaks against is not toxic.
    """
    share = (labels.sum() + 1) / (len(labels) + 3)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return SubwordClassifier(np.zeros(BUCKETS, np.float32), prior)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.001, (BUCKETS, size)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (size, 2)).astype(np.float32)
    bias = np.array([0, prior], np.float32)
    seen = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, softmax, bias)]
    usable = np.array([i for i, (b, _) in enumerate(bags) if len(b)])
    epochs = -(-steps * batch // max(1, len(usable)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(usable)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            buckets = np.concatenate([bags[i][0] for i in rows])
            weights = np.concatenate([bags[i][1] for i in rows])[:, None]
            lengths = [len(bags[i][0]) for i in rows]
            starts = np.cumsum([0, *lengths[:-1]])
            means = np.add.reduceat(vectors[buckets] * weights, starts)
            odds = means @ softmax + bias
            chance = np.exp(odds - odds.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), labels[rows].astype(int)] -= 1
            found, where = np.unique(buckets, return_inverse=True)
            spread = np.repeat(chance @ softmax.T, lengths, axis=0) * weights
            moved = np.column_stack([np.bincount(where, x, len(found)) for x in spread.T]).astype(np.float32)
            for value, past, index, slope in ((vectors, seen[0], found, moved), (softmax, seen[1], slice(None), means.T @ chance),
                                              (bias, seen[2], slice(None), chance.sum(0))):
                past[index] += slope**2
                value[index] -= step * slope / np.sqrt(past[index])
    return SubwordClassifier(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8_000, key: str = "doc_id") -> DataFrame:
    """The column ``key`` and ``score`` (0 to 1, higher: label 1 likelier) for every row of ``docs``.

    ``labels`` holds the ``doc_id`` and ``toxic`` (0 or 1) to learn from. The classifier is fitted
    on at most ``sample`` labelled texts, picked by a hash of their id, a quarter of them toxic
    where there are enough; NULL labels are ignored. One task trains on their subword bags, whose size
    is bounded by the number of buckets. Whole texts are scored; a NULL or empty text gets the
    score of a text without evidence, repeated rows are scored each.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = labels.select("doc_id", "toxic")
    clean, toxic = (known.where(F.col("toxic") == label).orderBy(*order).limit(rows)
                    for label, rows in ((0, sample * 3 // 4), (1, sample // 4)))
    texts = docs.select("doc_id", "text").join(F.broadcast(clean.union(toxic)), "doc_id")

    def bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [subword_bag(x) for x in as_texts(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("toxic").cast(pa.int32()), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))],
            ["toxic", "buckets", "weights"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("toxic", pa.int32()), ("buckets", pa.binary()), ("weights", pa.binary())]))
        found = [(np.frombuffer(b.as_buffer(), np.int32), np.frombuffer(w.as_buffer(), np.float32)) for b, w in zip(rows["buckets"], rows["weights"])]
        fitted = fit_subword_classifier(found, rows["toxic"].to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([fitted.evidence.astype(np.float32).tobytes()]), pa.array([fitted.base])], ["evidence", "base"])

    sampled = map_batches(texts, bags, "toxic int, buckets binary, weights binary").repartition(1)
    fitted = sampled.mapInArrow(train, "evidence binary, base double").first()
    # Spark may drop the task when there is no labelled text at all.
    found = SubwordClassifier(np.frombuffer(fitted["evidence"], np.float32), fitted["base"]) if fitted else fit_subword_classifier([], np.zeros(0))
    model = docs.sparkSession.sparkContext.broadcast(found)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [model.value.score(x) for x in as_texts(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores, pa.float64())], [key, "score"])

    return map_batches(docs.select(key, "text"), score, f"{key} {dict(docs.dtypes)[key]}, score double")
