"""Intermediate models: pass-throughs and the two enriched tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import home_away, match_outcome, null_default, player_result, surrogate_key, year_diff
from matchday.schemas import MODEL_CONTRACTS


def _contract_columns(name: str) -> list[str]:
    return [c for c, _ in MODEL_CONTRACTS[name]]


def int_players(stg_players: DataFrame) -> DataFrame:
    return stg_players.select(*_contract_columns("int_players"))


def int_clubs(stg_clubs: DataFrame) -> DataFrame:
    return stg_clubs.select(*_contract_columns("int_clubs"))


def int_competitions(stg_competitions: DataFrame) -> DataFrame:
    return stg_competitions.select(*_contract_columns("int_competitions"))


def enrich_appearances(
    stg_players: DataFrame,
    stg_appearances: DataFrame,
    stg_clubs: DataFrame,
    stg_competitions: DataFrame,
    stg_games: DataFrame,
) -> DataFrame:
    """One row per (staged player row, staged appearance row) sharing player_id, with a non-NULL appearance id.

    Club, competition and game are looked up by the appearance's ids; a miss
    gives NULLs (club name 'Unknown'). Two deliberate quirks are kept:
    ``club_id`` is the player's *current* club while ``club_name`` and the side
    use the club played for, so downstream facts credit a whole career to the
    current club; and a missing game or score falls into the 'away'/'draw'
    branches. A player_id repeated among players repeats its appearances.

    Plan: appearances are filtered to known clubs (broadcast, the club table
    is small), joined to games on game_id and to players on player_id (shuffles;
    adaptive execution splits the partition of a player holding a large share of
    rows), then to clubs and competitions (broadcast). The shuffles come first,
    while rows are narrow: names and keys are added after them.
    """
    ap = stg_appearances.where(F.col("appearance_id").isNotNull()).select(
        "appearance_id", F.col("game_id").alias("ap_game_id"), F.col("player_id").alias("ap_player_id"),
        "player_club_id", "competition_id", "appearance_date", "yellow_cards", "red_cards", "goals", "assists",
        "minutes_played", F.col("loaded_timestamp").alias("appearance_loaded_timestamp"),
    )
    pl = stg_players.select("player_id", "player_name", "date_of_birth", F.col("current_club_id").alias("club_id"))
    cl = stg_clubs.select(F.col("club_id").alias("cl_club_id"), F.col("name").alias("cl_name"))
    co = stg_competitions.select(
        F.col("competition_id").alias("co_competition_id"),
        F.col("name").alias("competition_name"),
        F.col("type").alias("competition_type"),
    )
    gm = stg_games.select(
        "game_id", "season", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals",
    )
    j = (
        ap.join(gm, F.col("ap_game_id") == gm["game_id"], "left")
        .join(pl, ap["ap_player_id"] == pl["player_id"], "inner")
        .join(cl, F.col("player_club_id") == cl["cl_club_id"], "left")
        .join(co, F.col("competition_id") == co["co_competition_id"], "left")
    )
    side = home_away("player_club_id", "home_club_id")
    outcome = match_outcome("home_club_goals", "away_club_goals")
    return j.select(
        surrogate_key("player_id", "appearance_id").alias("player_appearance_sk"),
        "player_name",
        null_default("cl_name", "Unknown").alias("club_name"),
        "date_of_birth",
        "appearance_date",
        year_diff("date_of_birth", "appearance_date").alias("appearance_age_in_years"),
        "season", "yellow_cards", "red_cards", "goals", "assists", "minutes_played",
        "home_club_goals", "away_club_goals",
        side.alias("home_away"),
        outcome.alias("outcome"),
        player_result(side, outcome).alias("player_win_loss"),
        "competition_name", "competition_type",
        "player_id", "club_id", "game_id", "appearance_id", "home_club_id", "away_club_id",
        "appearance_loaded_timestamp",
    )


def enrich_transfers(stg_transfers: DataFrame, stg_players: DataFrame, stg_clubs: DataFrame) -> DataFrame:
    """Each staged transfer with nine player attributes and both club names.

    Unknown players give NULL player fields; unknown or NULL clubs give NULL
    names (no 'Unknown' default here). A repeated player_id repeats the transfer.
    """
    t = stg_transfers.select(
        "player_transfer_sk", F.col("player_id").alias("t_player_id"), "from_club_id", "to_club_id",
        "transfer_date", "transfer_season", "transfer_fee", "market_value_in_eur",
        F.col("loaded_timestamp").alias("transfer_loaded_timestamp"),
        F.col("source_file").alias("transfer_source_file"),
    )
    pl = stg_players.select(
        F.col("player_id").alias("p_player_id"), "player_name", "nationality", "position", "sub_position", "foot",
        "height_in_cm", "date_of_birth", "age_in_years", "last_season",
    )
    seller = stg_clubs.select(F.col("club_id").alias("from_id"), F.col("name").alias("from_club_name"))
    buyer = stg_clubs.select(F.col("club_id").alias("to_id"), F.col("name").alias("to_club_name"))
    j = (
        t.join(pl, t["t_player_id"] == pl["p_player_id"], "left")
        .join(seller, F.col("from_club_id") == seller["from_id"], "left")
        .join(buyer, F.col("to_club_id") == buyer["to_id"], "left")
    )
    return j.select(
        "player_transfer_sk", "from_club_name", "to_club_name", "transfer_date", "transfer_season",
        "transfer_fee", "market_value_in_eur", "player_name", "nationality", "position", "sub_position", "foot",
        "height_in_cm", "date_of_birth", "age_in_years", "last_season",
        F.col("t_player_id").alias("player_id"), "from_club_id", "to_club_id",
        "transfer_loaded_timestamp", "transfer_source_file",
    )
