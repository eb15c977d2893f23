"""The enriched appearances and the performance fact worked out row by row in plain Python.

They state independently what the Spark models must give, and serve the SQL comparisons as tables.
"""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchday.schemas import MODEL_CONTRACTS, struct

FACT = "fct_player_performance_per_season_competition"


def _key(*values):
    return md5("-".join("_dbt_utils_surrogate_key_null_" if v is None else str(v) for v in values).encode()).hexdigest()


def _by(rows, column):
    found = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            found[row[column]].append(row)
    return found


def _side(home_goals, away_goals):
    if home_goals is None or away_goals is None or home_goals == away_goals:
        return "draw"
    return "home" if home_goals > away_goals else "away"


def enriched_appearances(base_dir):
    raw = {t: pq.read_table(f"{base_dir}/raw_{t}.parquet").to_pylist() for t in ("players", "clubs", "competitions", "games", "appearances")}
    players, clubs, competitions = _by(raw["players"], "player_id"), _by(raw["clubs"], "club_id"), _by(raw["competitions"], "competition_id")
    games = _by([g for g in raw["games"] if g["home_club_id"] in clubs and g["away_club_id"] in clubs], "game_id")
    for a in raw["appearances"]:
        played_for = a["player_club_id"] or 0
        if a["appearance_id"] is None or played_for not in clubs:
            continue
        for player in players.get(a["player_id"], []):
            for club in clubs[played_for]:
                for competition in competitions.get(a["competition_id"], [{}]):
                    for game in games.get(a["game_id"], [{}]):
                        day, born = a["date"], player["date_of_birth"]
                        side = "home" if game and game["home_club_id"] == played_for else "away"
                        outcome = _side(game.get("home_club_goals"), game.get("away_club_goals"))
                        yield {
                            "player_appearance_sk": _key(a["player_id"], a["appearance_id"]), "player_name": player["name"], "club_name": club["name"] or "Unknown",
                            "date_of_birth": born, "appearance_date": day, "appearance_age_in_years": day.year - born.year if day and born else None,
                            **{c: a[c] for c in ("yellow_cards", "red_cards", "goals", "assists", "minutes_played", "player_id", "appearance_id")},
                            **{c: game.get(c) for c in ("season", "home_club_goals", "away_club_goals", "game_id", "home_club_id", "away_club_id")},
                            "home_away": side, "outcome": outcome,
                            "player_win_loss": "draw" if outcome == "draw" else "player_win" if side == outcome else "player_loss",
                            "competition_name": competition.get("name"), "competition_type": competition.get("type"),
                            "club_id": player["current_club_id"], "appearance_loaded_timestamp": a["loaded_timestamp"]}


def performance_fact(appearances):
    groups = defaultdict(list)
    for a in appearances:
        if a["season"] is not None:
            groups[a["player_id"], a["club_id"], a["season"], a["competition_name"]].append(a)

    def total(rows, column):
        values = [r[column] for r in rows if r[column] is not None]
        return sum(values) if values else None

    for key, rows in groups.items():
        minutes, goals = total(rows, "minutes_played"), total(rows, "goals")
        if minutes:
            results = [r["player_win_loss"] for r in rows]
            yield {
                "player_performance_sk": _key(*key), **dict(zip(("player_id", "club_id", "season", "competition_name"), key)),
                "total_appearances": len(rows), "total_goals": goals, "total_minutes_played": minutes,
                **{f"total_{c}": total(rows, c) for c in ("yellow_cards", "red_cards", "assists")},
                "avg_mins_per_appearance": (Decimal(minutes) / len(rows)).quantize(Decimal(1), ROUND_HALF_UP),
                "avg_goals_per_90_mins": None if goals is None else (Decimal(goals * 90) / minutes).quantize(Decimal("0.1"), ROUND_HALF_UP),
                "games_won": results.count("player_win"), "games_lost": results.count("player_loss"), "games_drawn": results.count("draw"),
                "first_appearance_loaded_timestamp": min((r["appearance_loaded_timestamp"] for r in rows if r["appearance_loaded_timestamp"]), default=None)}


def plain_tables(base_dir):
    """Both tables under the names that the SQL statements use."""
    appearances = list(enriched_appearances(base_dir))
    return {name: pa.Table.from_pylist(rows, to_arrow_schema(struct(MODEL_CONTRACTS[model]))) for name, model, rows in (
        ("int_player_appearances", "int_player_appearances", appearances), ("fct_performance", FACT, list(performance_fact(appearances))))}
