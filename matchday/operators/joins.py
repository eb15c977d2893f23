"""Existence joins.

Join strategy is left to Spark: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast (a size check done by the
planner), anything larger is shuffled, and adaptive execution re-plans from
the real stage sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def semi_join_key(df: DataFrame, key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``df`` whose key expression equals some ``parent_key`` value.

    A left semi join never repeats a row, however many parent rows match, and a
    NULL key never matches.
    """
    p = parent.select(F.col(parent_key).alias("__parent_key"))
    return df.join(p, key == p["__parent_key"], "left_semi")


def keep_known_club(df: DataFrame, club_key: Column, clubs: DataFrame) -> DataFrame:
    """Rows whose club expression names a club in ``clubs`` (column ``club_id``)."""
    return semi_join_key(df, club_key, clubs, "club_id")


def keep_games_with_known_clubs(games: DataFrame, clubs: DataFrame) -> DataFrame:
    """Games whose home and away club both exist among ``clubs``."""
    return keep_known_club(keep_known_club(games, F.col("home_club_id"), clubs), F.col("away_club_id"), clubs)


def keep_known_player(df: DataFrame, players: DataFrame) -> DataFrame:
    """Rows whose ``player_id`` exists among ``players``."""
    return semi_join_key(df, F.col("player_id"), players, "player_id")
