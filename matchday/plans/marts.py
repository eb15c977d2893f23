"""Gold models: dimensions, the transfer calendar and the two facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import date_key, round_ratio_half_away, season_label, surrogate_key
from matchday.operators.incremental import BROADCAST_KEYS, Change
from matchday.session import materialize

# What the performance fact has one row for.
GROUP_KEYS = ("player_id", "club_id", "season", "competition_name")

CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_players(int_players: DataFrame) -> DataFrame:
    return int_players.select(
        "player_sk", "player_id", "player_name", "nationality", "sub_position", "foot", "age_in_years",
        "last_season", "loaded_timestamp",
    )


def dim_clubs(int_clubs: DataFrame) -> DataFrame:
    return int_clubs.select("club_sk", "club_id", "name", "loaded_timestamp")


def dim_competitions(int_competitions: DataFrame) -> DataFrame:
    return int_competitions.select(
        "competition_sk", "competition_id", "name", "type", "sub_type", "country_name", "loaded_timestamp"
    )


def transfer_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: integer key, the day and its season label.

    Generated from a day count with ``range`` so the rows are produced in
    parallel rather than built on the driver.
    """
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    return d.select(date_key("date_day").alias("date_key"), "date_day", season_label("date_day").alias("transfer_season"))


def performance_fact(appearances: DataFrame) -> DataFrame:
    """Per (player, current club, season, competition name): totals, two rates and win/loss/draw counts.

    Rows without a season are ignored; groups whose total minutes is NULL or 0
    are dropped; competitions sharing a name merge, and an unknown competition
    forms a NULL-named group. Rates use exact decimal rounding, halves away
    from zero. The aggregation is partial on the map side, so a player with a
    huge share of appearances is combined before the shuffle.
    """
    a = appearances.where(F.col("season").isNotNull())
    g = a.groupBy("player_id", "club_id", "season", "competition_name").agg(
        F.count(F.lit(1)).alias("total_appearances"),
        F.sum("yellow_cards").cast("bigint").alias("total_yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("total_red_cards"),
        F.sum("goals").cast("bigint").alias("total_goals"),
        F.sum("assists").cast("bigint").alias("total_assists"),
        F.sum("minutes_played").cast("bigint").alias("total_minutes_played"),
        F.count_if(F.col("player_win_loss") == "player_win").alias("games_won"),
        F.count_if(F.col("player_win_loss") == "player_loss").alias("games_lost"),
        F.count_if(F.col("player_win_loss") == "draw").alias("games_drawn"),
        F.min("appearance_loaded_timestamp").alias("first_appearance_loaded_timestamp"),
    ).where(F.col("total_minutes_played") > 0)
    return g.select(
        surrogate_key("player_id", "club_id", "season", "competition_name").alias("player_performance_sk"),
        "player_id", "club_id", "season", "competition_name",
        "total_appearances", "total_yellow_cards", "total_red_cards", "total_goals", "total_assists",
        "total_minutes_played",
        round_ratio_half_away("total_minutes_played", "total_appearances", 0, 10).alias("avg_mins_per_appearance"),
        round_ratio_half_away(F.col("total_goals") * 90, "total_minutes_played", 1, 10).alias("avg_goals_per_90_mins"),
        "games_won", "games_lost", "games_drawn", "first_appearance_loaded_timestamp",
    )


def changed_totals(appearances: DataFrame, touched: DataFrame) -> Change:
    """The change of the performance fact when ``appearances`` has new, lost or corrected rows in the groups of ``touched``.

    Only these groups are computed again, from the whole table. They may repeat in ``touched``, and hold NULLs,
    such as an unknown competition.
    """
    groups = materialize(touched.select(*GROUP_KEYS).distinct(), "touched-groups")
    named = groups.select(*(F.col(c).alias(f"__{c}") for c in GROUP_KEYS))
    if groups.count() <= BROADCAST_KEYS:
        named = F.broadcast(named)
    scope = appearances.join(named, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in GROUP_KEYS], "left_semi")
    return Change(performance_fact(scope), groups)


def transfer_fact(enriched_transfers: DataFrame) -> DataFrame:
    """One row per enriched transfer: ids, integer date key, money in whole euros, source season text."""
    return enriched_transfers.select(
        "player_transfer_sk", "player_id", "from_club_id", "to_club_id",
        date_key("transfer_date").alias("transfer_date_key"),
        "transfer_date",
        F.round("transfer_fee", 0).cast("decimal(38,0)").alias("transfer_fee"),
        F.round("market_value_in_eur", 0).cast("decimal(38,0)").alias("market_value_in_eur"),
        "transfer_season", "transfer_loaded_timestamp",
    )
