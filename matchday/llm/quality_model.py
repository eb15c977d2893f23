"""Text quality scored by an additive model of lookup tables.

Every statistic of a text is cut into bins. The model holds one table of
additions per statistic and one per chosen pair of statistics; a score is the
logistic of the sum of the additions that a text's bins select. The tables are
learned by cyclic boosting: in each round every statistic in turn gets one
shallow tree fitted to what the model still gets wrong, added to its table at a
low learning rate, and afterwards the pairs that explain most of the remainder
are boosted the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matchday.llm.batches import hashed_sample
from matchday.llm.statistics import with_statistics
from matchday.session import materialize

BINS = 32
PAIR_BINS = 8


def quality_inputs(stats: pd.DataFrame) -> np.ndarray:
    """One row of ratios per text, from its surface statistics; an empty text has only zeros."""
    words = stats["n_words"].clip(lower=1)
    chars = stats["word_chars"].clip(lower=1)
    lines = stats["n_lines"].clip(lower=1)
    return np.column_stack([
        np.log1p(stats["n_words"]), stats["word_chars"] / words, stats["n_symbols"] / words,
        stats["n_dup_lines"] / lines, stats["n_repeat_words"] / words, stats["n_distinct_words"] / words,
        stats["n_upper"] / chars, stats["n_punctuation"] / chars, stats["n_words"] / lines]).astype(float)


def _leaf(gradient, hessian):
    return gradient / (hessian + 1.0)


def _gain(gradient, hessian):
    return gradient**2 / (hessian + 1.0)


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int = 2) -> np.ndarray:
    """The additions of a shallow regression tree over consecutive bins."""
    out = np.full(len(gradient), _leaf(gradient.sum(), hessian.sum()))
    if depth and len(gradient) > 1:
        g, h = gradient.cumsum(), hessian.cumsum()
        gains = _gain(g[:-1], h[:-1]) + _gain(g[-1] - g[:-1], h[-1] - h[:-1])
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g[-1], h[-1]) + 1e-9:
            out[:cut] = _tree(gradient[:cut], hessian[:cut], depth - 1)
            out[cut:] = _tree(gradient[cut:], hessian[cut:], depth - 1)
    return out


def _quadrants(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """The best single cut of both axes of a grid: its gain, and the additions of its four leaves."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h = np.pad(hessian.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    best, table = -1.0, np.zeros_like(gradient)
    inner = (slice(1, -1), slice(1, -1))
    corners = []
    for s in (g, h):
        low, top, left, whole = s[inner], s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
        corners.append((low, top - low, left - low, whole - top - left + low))
    gains = sum(_gain(a, b) for a, b in zip(*corners))
    if gains.size:
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        best = float(gains[i, j])
        leaves = [float(np.broadcast_to(_leaf(a, b), gains.shape)[i, j]) for a, b in zip(*corners)]
        rows, cols = np.arange(len(table)) > i, np.arange(table.shape[1]) > j
        table = np.array(leaves)[2 * rows[:, None] + cols]
    return best, table


@dataclass
class AdditiveModel:
    """Lookup tables per input and per pair of inputs; ``score`` gives the chance of label 1."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, inputs: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, inputs[:, i], side="right") for i, e in enumerate(self.edges)])

    def coarse(self, bins: np.ndarray) -> np.ndarray:
        sizes = np.array([len(e) + 1 for e in self.edges])
        return bins * np.minimum(PAIR_BINS, sizes) // sizes

    def score(self, inputs: np.ndarray) -> np.ndarray:
        bins = self.bins(inputs)
        coarse = self.coarse(bins)
        total = np.full(len(inputs), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(inputs: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables from labelled rows; without rows of both labels the score is their smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in inputs.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(inputs)
    coarse = model.coarse(bins)
    total = np.full(len(labels), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = residual()
            step = rate * _tree(np.bincount(bins[:, i], g, len(table)), np.bincount(bins[:, i], h, len(table)))
            table += step
            total += step[bins[:, i]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = tuple(min(PAIR_BINS, len(edges[k]) + 1) for k in (i, j))
        cell = coarse[:, i] * shape[1] + coarse[:, j]
        g, h = (np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in residual())
        return _quadrants(g, h)

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -grid(*p)[0])
    model.pairs = {p: np.zeros([min(PAIR_BINS, len(edges[k]) + 1) for k in p]) for p in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) for every row of ``docs``.

    ``labels`` holds the ``doc_id`` and ``quality`` (0 or 1) to learn from. The model is fitted on
    about ``sample`` of these rows, picked by a hash of their id; NULL labels are ignored. Only
    statistics of the texts are inputs. A NULL text scores as an empty one, repeated rows are
    scored each, and without labels every text scores 0.5.
    """
    stats = materialize(with_statistics(docs), "text-statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rows = hashed_sample(stats.join(known, "doc_id"), "doc_id", sample).toPandas().sort_values("doc_id", ignore_index=True)
    model = fit_additive_model(quality_inputs(rows), rows["quality"].to_numpy(float))

    def score(frames):
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(quality_inputs(frame))})

    return stats.mapInPandas(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
