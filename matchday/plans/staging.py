"""Staging models: clean, rename and key each raw table. No model deduplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import age_as_of, null_default, surrogate_key
from matchday.operators.joins import keep_games_with_known_clubs, keep_known_club, keep_known_player

DEFAULT_AS_OF = dt.date(2024, 6, 30)


def stage_players(raw_players: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One row per raw player row (repeats kept): key, renames, 'Unknown' foot, age on ``as_of``."""
    p = raw_players
    return p.select(
        surrogate_key("player_id").alias("player_sk"),
        F.col("player_id"),
        F.col("current_club_id"),
        F.col("name").alias("player_name"),
        F.col("country_of_citizenship").alias("nationality"),
        F.col("position"),
        F.col("sub_position"),
        null_default("foot", "Unknown").alias("foot"),
        F.col("height_in_cm"),
        F.col("date_of_birth").cast("date").alias("date_of_birth"),
        age_as_of(F.col("date_of_birth").cast("date"), as_of).alias("age_in_years"),
        F.col("last_season"),
        F.col("loaded_timestamp"),
        F.col("source_file"),
    )


def stage_clubs(raw_clubs: DataFrame) -> DataFrame:
    """One row per raw club: key and 'Unknown' coach; money-like text stays unparsed."""
    return raw_clubs.select(
        surrogate_key("club_id").alias("club_sk"),
        "club_id", "domestic_competition_id", "name", "total_market_value", "squad_size", "average_age",
        "foreigners_number", "foreigners_percentage", "national_team_players", "stadium_name", "stadium_seats",
        "net_transfer_record",
        null_default("coach_name", "Unknown").alias("coach_name"),
        "last_season", "loaded_timestamp", "source_file", "url",
    )


def stage_competitions(raw_competitions: DataFrame) -> DataFrame:
    """One row per raw competition with its key; competitions sharing a name stay separate."""
    return raw_competitions.select(
        surrogate_key("competition_id").alias("competition_sk"),
        "competition_id", "country_id", "domestic_league_code", "name", "type", "sub_type", "country_name",
        "confederation", "is_major_national_league", "loaded_timestamp", "source_file", "url",
    )


def stage_games(raw_games: DataFrame, raw_clubs: DataFrame) -> DataFrame:
    """Raw games whose home and away clubs both exist; NULL scores are kept."""
    g = keep_games_with_known_clubs(raw_games, raw_clubs)
    return g.select(
        surrogate_key("game_id").alias("game_sk"),
        "game_id", "competition_id", "home_club_id", "away_club_id", "season",
        F.col("date").cast("date").alias("game_date"),
        "home_club_goals", "away_club_goals", "loaded_timestamp", "source_file",
    )


def stage_appearances(
    raw_appearances: DataFrame,
    raw_clubs: DataFrame,
    raw_players: DataFrame | None,
) -> DataFrame:
    """Raw appearances whose club (NULL read as club 0) and player exist; repeats and resends all stay.

    Pass ``raw_players=None`` only when the caller inner-joins the result with
    the players anyway (as the enrichment does); that join implies the player
    filter, so skipping it saves one pass over the largest table.
    """
    club = F.coalesce(F.col("player_club_id"), F.lit(0).cast("bigint"))
    a = keep_known_club(raw_appearances, club, raw_clubs)
    if raw_players is not None:
        a = keep_known_player(a, raw_players)
    return a.select(
        surrogate_key("appearance_id", "game_id", "player_id").alias("appearance_player_sk"),
        "appearance_id", "game_id", "player_id",
        club.alias("player_club_id"),
        "competition_id", "player_name",
        F.col("date").cast("date").alias("appearance_date"),
        "yellow_cards", "red_cards", "goals", "assists", "minutes_played", "loaded_timestamp", "source_file",
    )


def stage_transfers(raw_transfers: DataFrame) -> DataFrame:
    """Every raw transfer with its key (player, date, buying club); nothing is filtered."""
    t = raw_transfers.withColumn("transfer_date", F.col("transfer_date").cast("date"))
    return t.select(
        surrogate_key("player_id", "transfer_date", "to_club_id").alias("player_transfer_sk"),
        "player_id", "from_club_id", "to_club_id", "transfer_date", "transfer_season", "transfer_fee",
        "market_value_in_eur", "loaded_timestamp", "source_file",
    )


def stage_valuations(raw_valuations: DataFrame) -> DataFrame:
    """Every raw market valuation keyed by (player, date); repeated pairs stay separate rows."""
    v = raw_valuations.withColumn("date", F.col("date").cast("date"))
    return v.select(
        surrogate_key("player_id", "date").alias("player_valuation_sk"),
        "player_id", "current_club_id",
        F.col("date").alias("valuation_date"),
        "market_value_in_eur", "loaded_timestamp", "source_file",
    )
