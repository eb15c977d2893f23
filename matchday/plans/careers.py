"""Careers over time: what transfers brought, where players were when, and how they rank among their peers.

Each query takes a Spark session and the folder holding the raw tables.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.sequences import running_totals
from matchday.operators.timeline import as_of, running_sums, spells
from matchday.schemas import RAW_DATA_COLUMNS
from matchday.sources.raw import read_raw

# Positions that players are compared within.
POSITIONS = ("Attack", "Defender", "Goalkeeper", "Midfield")

_SQL = Path(__file__).with_name("careers.sql").read_text().split("-- next query\n")
TRANSFER_BEFORE_AFTER_SQL, CLUB_HISTORY_SQL, SCOUTING_PERCENTILES_SQL = _SQL


def latest_appearances(appearances: DataFrame, *columns: str) -> DataFrame:
    """One row per player and appearance, from the rows of its latest load alone; each column is its largest value there.

    Corrections sent later replace what was loaded before, and repeated rows count once. Both steps combine
    before they shuffle. The columns are numbers or dates, picked one by one: a struct of them would have every row sorted.
    """
    by_load = appearances.where("appearance_id is not null").groupBy("player_id", "appearance_id", "loaded_timestamp").agg(
        *(F.max(c).alias(c) for c in columns))
    return by_load.groupBy("player_id", "appearance_id").agg(*(F.max_by(c, "loaded_timestamp").alias(c) for c in columns))


def transfer_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appearances, goals, minutes and market value in the 365 days before each transfer and in the 365 days from it on.

    One row per player and transfer date. Corrected appearances count as last loaded. The market value before is the
    latest known one, however old; the value after must date from the year after the transfer.
    """
    data = [c for c, _ in RAW_DATA_COLUMNS["raw_transfers"]]
    transfers = (read_raw(spark, base_dir, "raw_transfers").where("transfer_date is not null").select(*data).distinct()
                 .groupBy("player_id", "transfer_date").agg(F.sum("transfer_fee").cast("decimal(38,2)").alias("total_fee")))
    played = latest_appearances(read_raw(spark, base_dir, "raw_appearances"), "date", "goals", "minutes_played")
    played = played.where("date is not null").groupBy("player_id", F.col("date").alias("day")).agg(
        F.count("*").alias("appearances"), F.sum(F.coalesce("goals", F.lit(0))).alias("goals"),
        F.sum(F.coalesce("minutes_played", F.lit(0))).alias("minutes"))
    figures = ["appearances", "goals", "minutes"]
    values = (read_raw(spark, base_dir, "raw_player_valuations").groupBy("player_id", F.col("date").alias("day"))
              .agg(F.max("market_value_in_eur").alias("value")).where("value is not null"))

    # Sums over a range of days are differences of sums up to its ends.
    ends = {"a_year_before": -366, "before": -1, "after": 364}
    asked = transfers.select("player_id", "transfer_date", F.explode(F.create_map(*(
        x for name, days in ends.items() for x in (F.lit(name), F.date_add("transfer_date", days))))).alias("end", "day"))
    found = as_of(as_of(asked, running_sums(played, "player_id", "day", figures), "player_id", "day", "played"), values, "player_id", "day", "valued")

    def at(end: str, field: str):
        return F.max(F.when(F.col("end") == end, F.col(field)))

    def total(end: str, figure: str):
        return F.coalesce(at(end, f"played.{figure}"), F.lit(0))

    recent = F.when((F.col("end") == "after") & (F.col("valued.day") >= F.col("transfer_date")), F.col("valued.value"))
    periods = found.groupBy("player_id", "transfer_date").agg(
        *(x for f in figures for x in ((total("before", f) - total("a_year_before", f)).alias(f"{f}_before"),
                                       (total("after", f) - total("before", f)).alias(f"{f}_after"))),
        at("before", "valued.value").alias("value_before"), F.max(recent).alias("value_after"))
    return transfers.join(periods, ["player_id", "transfer_date"]).select(
        "player_id", "transfer_date", "total_fee", *(f"{f}_{side}" for f in figures for side in ("before", "after")),
        "value_before", "value_after", (F.col("value_after") - F.col("value_before")).alias("value_change"))


def player_club_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's clubs with the days from and to which they were theirs, as market valuations name them.

    Where a day names several clubs, the smallest id counts.
    """
    named = read_raw(spark, base_dir, "raw_player_valuations").where("current_club_id is not null")
    daily = named.groupBy("player_id", "date").agg(F.min("current_club_id").alias("club_id"))
    clubs = read_raw(spark, base_dir, "raw_clubs").select("club_id", F.col("name").alias("club_name"))
    return spells(daily, "player_id", "date", "club_id").join(clubs, "club_id", "left").select(
        "player_id", "spell_number", "club_id", "club_name", "valid_from", "valid_to", "is_current")


def _percentile(rows: DataFrame, rate: str, name: str) -> DataFrame:
    """Add the percentage of a row's peers whose ``rate`` is equal or lower.

    Only counts per distinct rate are put in order, and these in slices of a hundredth, so no task sorts all peers.
    """
    counts = rows.groupBy("peers", rate).agg(F.count("*").alias("n"))
    ranked = running_totals(counts, "peers", F.floor(F.col(rate) * 100), [F.col(rate)], {"reached": F.col("n")})
    everyone = counts.groupBy("peers").agg(F.sum("n").alias("everyone"))
    shares = ranked.join(everyone, "peers").select("peers", rate, (100 * F.col("reached") / F.col("everyone")).alias(name))
    return rows.join(shares, ["peers", rate])


def scouting_percentiles(spark: SparkSession, base_dir: str, min_minutes: int = 270) -> DataFrame:
    """Goals and assists per 90 minutes of each player and season, ranked among players of the same position.

    Players with fewer than ``min_minutes`` in a season are left out of it, and those listed under several
    positions are ranked in each.
    """
    figures = ["goals", "assists", "minutes_played"]
    played = latest_appearances(read_raw(spark, base_dir, "raw_appearances"), "game_id", *figures)
    games = read_raw(spark, base_dir, "raw_games").where("season is not null").select("game_id", "season")
    seasons = played.join(games, "game_id").groupBy("player_id", "season").agg(
        *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in figures)).where(F.col("minutes_played") >= max(1, min_minutes))
    players = read_raw(spark, base_dir, "raw_players").select("player_id", F.initcap("position").alias("position"))
    ranked = seasons.join(players.where(F.col("position").isin(*POSITIONS)).distinct(), "player_id").select(
        "player_id", "season", "position", F.col("minutes_played").alias("minutes"), F.struct("season", "position").alias("peers"),
        *((F.col(c) * 90 / F.col("minutes_played")).alias(f"{c}_per_90") for c in ("goals", "assists")))
    ranked = _percentile(_percentile(ranked, "goals_per_90", "goals_percentile"), "assists_per_90", "assists_percentile")
    return ranked.select("player_id", "season", "position", "minutes", "goals_per_90", "assists_per_90", "goals_percentile", "assists_percentile")
