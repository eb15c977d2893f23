"""What players should be worth, learned from the market values of others with similar careers."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.timeline import as_of, running_sums
from matchday.plans.careers import POSITIONS, latest_appearances
from matchday.session import materialize
from matchday.sources.raw import read_raw

FIGURES = ("appearances", "goals", "assists", "minutes")


def valuation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each positive market value with what was known of the player on that day.

    One row per player and date: market_value, age in years (NULL without a birth date), position (the alphabetically
    first of several), and appearances, goals, assists and minutes, each of the whole career so far and of the 365 days
    up to that date.
    """
    values = (read_raw(spark, base_dir, "raw_player_valuations").groupBy("player_id", "date")
              .agg(F.max("market_value_in_eur").alias("market_value")).where("market_value > 0"))
    played = latest_appearances(read_raw(spark, base_dir, "raw_appearances"), "date", "goals", "assists", "minutes_played")
    daily = played.where("date IS NOT NULL").groupBy("player_id", F.col("date").alias("day")).agg(
        F.count("*").alias("appearances"), *(F.sum(F.coalesce(c, F.lit(0))).alias(n) for c, n in
                                             (("goals", "goals"), ("assists", "assists"), ("minutes_played", "minutes"))))
    ends = F.explode(F.array(F.struct(F.lit(True).alias("now"), F.col("date").alias("day")),
                             F.struct(F.lit(False).alias("now"), F.date_sub("date", 365).alias("day"))))
    asked = values.select("player_id", "date", "market_value", ends.alias("end")).select("player_id", "date", "market_value", "end.*")
    found = as_of(asked, running_sums(daily, "player_id", "day", list(FIGURES)), "player_id", "day", "career")

    def total(figure: str, now: bool) -> Column:
        return F.coalesce(F.max(F.when(F.col("now") == now, F.col(f"career.{figure}"))), F.lit(0))

    careers = found.groupBy("player_id", "date", "market_value").agg(
        *(total(f, True).alias(f"career_{f}") for f in FIGURES), *((total(f, True) - total(f, False)).alias(f"recent_{f}") for f in FIGURES))
    position = F.initcap("position")
    players = read_raw(spark, base_dir, "raw_players").groupBy("player_id").agg(
        F.min("date_of_birth").alias("born"), F.min(F.when(position.isin(*POSITIONS), position)).alias("position"))
    return careers.join(players, "player_id", "left").withColumn("age", F.datediff("date", "born") / 365.25).drop("born")


def _features() -> dict[str, Column]:
    """Model inputs; none is NULL. Effects of age and of scoring differ by position."""
    decades = F.coalesce((F.col("age") - 25) / 10, F.lit(0.0))
    inputs = {"age_unknown": F.col("age").isNull().cast("double"), "year": (F.year("date") - 2015) / 10}
    for span in ("career", "recent"):
        # One season's worth of minutes is added, so that a goal in few minutes doesn't make a top scorer.
        inputs |= {f"{span}_{f}_rate": F.col(f"{span}_{f}") * 90 / (F.col(f"{span}_minutes") + 900) for f in ("goals", "assists")}
        inputs[f"{span}_minutes"] = F.log1p(F.col(f"{span}_minutes") / 90)
    for position in POSITIONS:
        here = F.coalesce((F.col("position") == position).cast("double"), F.lit(0.0))
        inputs |= {position: here, f"{position}_age": here * decades, f"{position}_age_squared": here * decades * decades,
                   f"{position}_goals": here * inputs["career_goals_rate"]}
    return inputs | {"age": decades, "age_squared": decades * decades}


def estimate_values(history: DataFrame, folds: int = 4) -> DataFrame:
    """Add ``fair_value`` to every row of :func:`valuation_history`.

    It estimates the median market value of players with that age, position and career. A player's own values never take
    part in their estimate: players are split into ``folds`` parts, and each part is estimated by a linear model
    of log values fitted to the others. Spark sums the models' equations in the tasks that hold the rows. Where
    the other parts hold no player, the estimate is NULL.
    """
    inputs = _features()
    fold = F.pmod(F.xxhash64("player_id"), F.lit(folds))
    prepared = history.select("*", fold.alias("_fold"), F.log(F.col("market_value").cast("double")).alias("_log_value"),
                              *(c.cast("double").alias(f"_{n}") for n, c in inputs.items()))
    rows = materialize(VectorAssembler(inputCols=[f"_{n}" for n in inputs], outputCol="_inputs").transform(prepared)
                       .select(*history.columns, "_fold", "_log_value", "_inputs"), "valuations")
    regression = LinearRegression(featuresCol="_inputs", labelCol="_log_value", predictionCol="_estimate", regParam=1e-3, solver="normal")
    estimated = None
    for part in range(folds):
        own, others = rows.where(F.col("_fold") == part), rows.where(F.col("_fold") != part)
        found = own.withColumn("_estimate", F.lit(None).cast("double")) if others.isEmpty() else regression.fit(others).transform(own)
        estimated = found if estimated is None else estimated.unionByName(found)
    return estimated.select(*history.columns, F.exp("_estimate").alias("fair_value"))


def player_fair_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's latest market value next to what players with such a career are worth.

    ``value_ratio`` is the market value divided by the fair value: below 1, the player looks cheap.
    """
    estimated = estimate_values(valuation_history(spark, base_dir))
    columns = ["date", "position", "age", "market_value", "fair_value"]
    latest = estimated.groupBy("player_id").agg(F.max_by(F.struct(*columns), "date").alias("last"))
    return latest.select("player_id", F.col("last.date").alias("valuation_date"), *(f"last.{c}" for c in columns[1:]),
                         (F.col("last.market_value").cast("double") / F.col("last.fair_value")).alias("value_ratio"))
