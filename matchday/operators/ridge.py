"""Ridge regression with one effect per key, solved in place: effects stay distributed however many keys there are."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import materialize


def shared_effects(shares: DataFrame, outcomes: DataFrame, case: str, key: str, penalty: float, tolerance: float = 1e-4) -> DataFrame:
    """Explain each case's outcome by a common constant and the effects of the keys that took part in it.

    ``shares`` has one ``weight`` per ``case`` and ``key``; ``outcomes`` has one ``outcome`` per case, for the same cases.
    The returned ``effect`` of every key minimises the squared errors plus ``penalty`` times the squared effects; the
    constant is free. No effect is further than ``tolerance`` from the exact solution.

    Conjugate gradients need only sums over cases and over keys, so a step is two joins, each followed by an
    aggregation that combines before it shuffles. Each key's residual is scaled by its own weights, so that the
    number of steps doesn't grow with the cases of the most frequent key. The error is at most the residual's length
    divided by the penalty, which tells when to stop. Each step's state is written, so a lost executor repeats one
    step at most.
    """
    total = outcomes.agg(F.count("*").alias("cases"), F.avg("outcome").alias("mean")).first()
    if not total["cases"]:
        return shares.select(key, F.lit(0.0).alias("effect")).limit(0)
    start = shares.join(outcomes, case).groupBy(key).agg(
        F.sum("weight").alias("reach"), F.sum(F.col("weight") ** 2).alias("squares"),
        F.sum(F.col("weight") * (F.col("outcome") - total["mean"])).alias("residual"))
    # The diagonal of the equations, from which the constant takes up the mean over all cases.
    scale = F.col("squares") - F.col("reach") ** 2 / total["cases"] + penalty
    state = materialize(start.select(key, "reach", scale.alias("scale"), F.lit(0.0).alias("effect"), "residual",
                                     (F.col("residual") / scale).alias("step")), "effects")
    first = state.agg(F.sum(F.col("residual") ** 2).alias("length"), F.sum(F.col("reach") * F.col("step")).alias("moved")).first()
    length, moved = first["length"], first["moved"]

    while math.sqrt(length) > penalty * tolerance:
        by_case = shares.join(state.select(key, "step"), key).groupBy(case).agg(F.sum(F.col("weight") * F.col("step")).alias("moved"))
        by_key = shares.join(by_case, case).groupBy(key).agg(F.sum(F.col("weight") * F.col("moved")).alias("image"))
        image = F.col("image") - moved / total["cases"] * F.col("reach") + penalty * F.col("step")
        state = materialize(state.join(by_key, key).withColumn("image", image), "effects")
        scaled = {"scaled_residual": F.col("residual") / F.col("scale"), "scaled_image": F.col("image") / F.col("scale")}
        pairs = [("residual", "residual"), ("residual", "image"), ("image", "image"), ("step", "image"), ("step", "reach"),
                 ("residual", "scaled_residual"), ("residual", "scaled_image"), ("image", "scaled_image"),
                 ("reach", "scaled_residual"), ("reach", "scaled_image")]
        products = state.withColumns(scaled).agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs)).first()

        before = products["residual_scaled_residual"]
        size = before / products["step_image"]
        length = max(0.0, products["residual_residual"] - 2 * size * products["residual_image"] + size**2 * products["image_image"])
        after = max(0.0, before - 2 * size * products["residual_scaled_image"] + size**2 * products["image_scaled_image"])
        turn = after / before
        residual = F.col("residual") - size * F.col("image")
        state = state.select(key, "reach", "scale", (F.col("effect") + size * F.col("step")).alias("effect"), residual.alias("residual"),
                             (residual / F.col("scale") + turn * F.col("step")).alias("step"))
        moved = products["reach_scaled_residual"] - size * products["reach_scaled_image"] + turn * products["step_reach"]
    return state.select(key, "effect")
