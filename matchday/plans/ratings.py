"""Ratings of players by what happens while they play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.ridge import shared_effects
from matchday.plans.careers import latest_appearances
from matchday.session import materialize
from matchday.sources.raw import read_raw


def player_impact_ratings(spark: SparkSession, base_dir: str, penalty: float = 100.0) -> DataFrame:
    """How much 90 minutes of a player move the goal difference in favour of their club, team-mates and opponents accounted for.

    All players are rated together, next to a home advantage common to all games. ``penalty`` draws the ratings of
    players with few minutes towards 0. Corrected appearances count as last loaded; games without a score, and appearances
    for neither or both of the game's clubs, don't count.
    """
    played = latest_appearances(read_raw(spark, base_dir, "raw_appearances"), "game_id", "player_club_id", "minutes_played")
    games = read_raw(spark, base_dir, "raw_games").select(
        "game_id", "home_club_id", "away_club_id", (F.col("home_club_goals") - F.col("away_club_goals")).cast("double").alias("outcome"))
    at_home = F.coalesce(F.col("player_club_id") == F.col("home_club_id"), F.lit(False))
    away = F.coalesce(F.col("player_club_id") == F.col("away_club_id"), F.lit(False))
    counted = played.where("minutes_played > 0").join(games.where("outcome IS NOT NULL"), "game_id").where(at_home != away)
    minutes = F.col("minutes_played")
    shares = materialize(counted.groupBy("game_id", "player_id").agg(
        F.sum(minutes).alias("minutes"), F.sum(F.when(at_home, minutes).otherwise(-minutes) / 90).alias("weight"), F.first("outcome").alias("outcome")), "shares")
    outcomes = shares.groupBy("game_id").agg(F.first("outcome").alias("outcome"))
    effects = shared_effects(shares.select("game_id", "player_id", "weight"), outcomes, "game_id", "player_id", penalty)
    return shares.groupBy("player_id").agg(F.count("*").alias("games"), F.sum("minutes").alias("minutes")).join(effects, "player_id").select(
        "player_id", "games", "minutes", F.col("effect").alias("impact"))
