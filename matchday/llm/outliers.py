"""Quality rules: fixed limits first, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics. For every language and source the centre and
covariance are estimated from the least outlying three quarters of its texts (the minimum covariance
determinant, found by concentration steps from medians and median deviations), so that the junk among
them cannot shift the estimate. A text is rejected by its Mahalanobis distance from its own group.

Every step is an aggregation with partial sums, so a source of any size is never gathered in one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.statistics import with_statistics
from matchday.session import materialize

GROUP = ("lang_group", "source_group")
AXES = ("x0", "x1", "x2", "x3")
# Differences below these are no evidence: they keep the covariance of a statistic that never varies invertible.
TOLERANCES = (0.05, 0.02, 0.03, 0.03)
TRIANGLE = [(i, j) for i in range(len(AXES)) for j in range(i, len(AXES))]
KEPT_SHARE = 0.75
# The covariance of the inner 75 % of a normal distribution in four dimensions, made whole.
CONSISTENCY = 1.485


def base_rules(stats: DataFrame, min_words: int = 50, max_repeated: int = 50) -> Column:
    """True for texts that are too short or repeat themselves in over ``max_repeated`` percent of their words."""
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeated * stats["n_words"])


def _transformed(stats: DataFrame, min_rows: int) -> DataFrame:
    """Adds the vector and the group; sources with fewer than ``min_rows`` usable texts share their language's rest."""
    chars = F.greatest("word_chars", F.lit(1))
    vectors = (F.log((F.col("word_chars") + 1) / F.greatest("n_words", F.lit(1))), F.sqrt(F.col("n_symbols") / chars),
               F.sqrt(F.col("n_upper") / chars), F.sqrt(F.col("n_punctuation") / chars))
    named = stats.withColumns({
        "lang_group": F.coalesce("lang", F.lit("")), "source_group": F.coalesce("source", F.lit("")),
        **dict(zip(AXES, vectors))})
    large = (named.where(~F.col("base_failed")).groupBy(*GROUP).count().where(F.col("count") >= min_rows)
             .select(*GROUP, F.lit(True).alias("is_large")))
    return (named.join(large, [*GROUP], "left")
            .withColumn("source_group", F.when(F.col("is_large"), F.concat(F.lit("="), "source_group")).otherwise(""))
            .drop("is_large"))


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's centre ``m*`` under its inverse covariance ``p*``."""
    away = [F.col(x) - F.col(f"m{i}") for i, x in enumerate(AXES)]
    return reduce(lambda a, b: a + b, (F.col(f"p{i}{j}") * away[i] * away[j] * (1 if i == j else 2) for i, j in TRIANGLE))


def _inverted(frames):
    for frame in frames:
        moments = frame[[f"m{i}" for i in range(len(AXES))]].to_numpy()
        square = np.zeros((len(frame), len(AXES), len(AXES)))
        for i, j in TRIANGLE:
            square[:, i, j] = square[:, j, i] = frame[f"s{i}{j}"] - moments[:, i] * moments[:, j]
        inverse = np.linalg.inv(CONSISTENCY * square + np.diag(np.square(TOLERANCES))) if len(frame) else square
        yield pd.concat([frame[[*GROUP, *(f"m{i}" for i in range(len(AXES)))]],
                         pd.DataFrame({f"p{i}{j}": inverse[:, i, j] for i, j in TRIANGLE}, index=frame.index)], axis=1)


ESTIMATE = ", ".join([*(f"{g} string" for g in GROUP), *(f"m{i} double" for i in range(len(AXES))), *(f"p{i}{j} double" for i, j in TRIANGLE)])


def robust_estimates(vectors: DataFrame, steps: int = 4) -> DataFrame:
    """Centre and inverse covariance per group, from ``steps`` concentration steps over all its vectors."""
    centre = vectors.groupBy(*GROUP).agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(AXES)))
    spread = (vectors.join(centre, [*GROUP]).groupBy(*GROUP)
              .agg(*(F.first(f"m{i}").alias(f"m{i}") for i in range(len(AXES))),
                   *(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000).alias(f"d{i}") for i, x in enumerate(AXES))))
    estimate = materialize(spread.select(*GROUP, *(f"m{i}" for i in range(len(AXES))), *(
        (F.pow(1.4826 * F.col(f"d{i}") + TOLERANCES[i], F.lit(-2.0)) if i == j else F.lit(0.0)).alias(f"p{i}{j}") for i, j in TRIANGLE)),
        "outlier-estimate")
    for _ in range(steps):
        measured = vectors.join(estimate, [*GROUP]).select(*GROUP, *AXES, _distance().alias("distance"))
        limits = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("limit"))
        inner = measured.join(limits, [*GROUP]).where("distance <= limit")
        moments = inner.groupBy(*GROUP).agg(*(F.avg(x).alias(f"m{i}") for i, x in enumerate(AXES)),
                                            *(F.avg(F.col(AXES[i]) * F.col(AXES[j])).alias(f"s{i}{j}") for i, j in TRIANGLE))
        estimate = materialize(moments.mapInPandas(_inverted, ESTIMATE), "outlier-estimate")
    return estimate


def apply_quality_rules(docs: DataFrame, cutoff: float = 50.0, min_rows: int = 100) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Adds ``base_failed``, the squared ``distance`` from the row's group (NULL where ``base_failed``,
    as such texts are in no group) and ``kept``. ``cutoff`` is the squared distance beyond which a
    normal text falls about once in a billion. A NULL text counts as empty and fails the base rules;
    NULL languages and sources form groups of their own; repeated rows are judged each.
    """
    stats = with_statistics(docs, ("lang", "source"))
    stats = materialize(stats.withColumn("base_failed", base_rules(stats)), "text-statistics")
    vectors = materialize(_transformed(stats, min_rows), "text-vectors")
    estimate = robust_estimates(vectors.where(~F.col("base_failed")))
    distance = F.when(~F.col("base_failed"), _distance())
    return (vectors.join(estimate, [*GROUP], "left").withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
            .select(*stats.columns, "distance", "kept"))
