"""Raw and model schemas, column descriptions and the declared data tests, as data.

Types are Spark SQL type names (``simpleString``), so a contract can be
compared with ``DataFrame.schema`` without building objects, and printed as-is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

Columns = tuple[tuple[str, str], ...]


def _cols(spec: str) -> Columns:
    """Parse 'name type, name type, ...' (types may contain commas inside parentheses)."""
    out = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, typ = part.strip().split(None, 1)
        out.append((name, typ.strip()))
    return tuple(out)


_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark ``DataType`` for a type name used in this module."""
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def struct(columns: Columns) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


LINEAGE = _cols("loaded_timestamp timestamp_ntz, source_file string")

# Data columns of each raw table in landed-file order; every raw table ends with LINEAGE.
RAW_DATA_COLUMNS: dict[str, Columns] = {
    "raw_players": _cols(
        "player_id bigint, current_club_id bigint, name string, country_of_citizenship string, "
        "position string, sub_position string, foot string, height_in_cm int, date_of_birth date, last_season int"
    ),
    "raw_clubs": _cols(
        "club_id bigint, domestic_competition_id string, name string, total_market_value string, squad_size int, "
        "average_age double, foreigners_number int, foreigners_percentage double, national_team_players int, "
        "stadium_name string, stadium_seats int, net_transfer_record string, coach_name string, last_season int, url string"
    ),
    "raw_competitions": _cols(
        "competition_id string, country_id bigint, domestic_league_code string, name string, type string, "
        "sub_type string, country_name string, confederation string, is_major_national_league boolean, url string"
    ),
    "raw_games": _cols(
        "game_id bigint, competition_id string, home_club_id bigint, away_club_id bigint, season int, date date, "
        "home_club_goals int, away_club_goals int"
    ),
    "raw_appearances": _cols(
        "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, competition_id string, "
        "player_name string, date date, yellow_cards int, red_cards int, goals int, assists int, minutes_played int"
    ),
    "raw_transfers": _cols(
        "player_id bigint, from_club_id bigint, to_club_id bigint, transfer_date date, transfer_season string, "
        "transfer_fee decimal(18,2), market_value_in_eur decimal(18,2)"
    ),
    "raw_player_valuations": _cols(
        "player_id bigint, current_club_id bigint, date date, market_value_in_eur decimal(18,2)"
    ),
}

RAW_SCHEMAS: dict[str, Columns] = {name: cols + LINEAGE for name, cols in RAW_DATA_COLUMNS.items()}

# File name a raw table is landed under: the table name without 'raw_', plus '.csv'.
LANDED_FILE_NAMES = {name: name.removeprefix("raw_") + ".csv" for name in RAW_SCHEMAS}

_STAGE_PLAYERS = _cols(
    "player_sk string, player_id bigint, current_club_id bigint, player_name string, nationality string, "
    "position string, sub_position string, foot string, height_in_cm int, date_of_birth date, age_in_years int, "
    "last_season int, loaded_timestamp timestamp_ntz, source_file string"
)
_STAGE_CLUBS = _cols(
    "club_sk string, club_id bigint, domestic_competition_id string, name string, total_market_value string, "
    "squad_size int, average_age double, foreigners_number int, foreigners_percentage double, "
    "national_team_players int, stadium_name string, stadium_seats int, net_transfer_record string, "
    "coach_name string, last_season int, loaded_timestamp timestamp_ntz, source_file string, url string"
)
_STAGE_COMPETITIONS = _cols(
    "competition_sk string, competition_id string, country_id bigint, domestic_league_code string, name string, "
    "type string, sub_type string, country_name string, confederation string, is_major_national_league boolean, "
    "loaded_timestamp timestamp_ntz, source_file string, url string"
)
_APPEARANCES = _cols(
    "player_appearance_sk string, player_name string, club_name string, date_of_birth date, appearance_date date, "
    "appearance_age_in_years int, season int, yellow_cards int, red_cards int, goals int, assists int, "
    "minutes_played int, home_club_goals int, away_club_goals int, home_away string, outcome string, "
    "player_win_loss string, competition_name string, competition_type string, player_id bigint, club_id bigint, "
    "game_id bigint, appearance_id string, home_club_id bigint, away_club_id bigint, "
    "appearance_loaded_timestamp timestamp_ntz"
)
_PERFORMANCE = _cols(
    "player_performance_sk string, player_id bigint, club_id bigint, season int, competition_name string, "
    "total_appearances bigint, total_yellow_cards bigint, total_red_cards bigint, total_goals bigint, "
    "total_assists bigint, total_minutes_played bigint, avg_mins_per_appearance decimal(10,0), "
    "avg_goals_per_90_mins decimal(10,1), games_won bigint, games_lost bigint, games_drawn bigint, "
    "first_appearance_loaded_timestamp timestamp_ntz"
)

# Column contracts of every model, in published column order. Keyed by the
# table name each model is published under.
MODEL_CONTRACTS: dict[str, Columns] = {
    "stg_players": _STAGE_PLAYERS,
    "stg_clubs": _STAGE_CLUBS,
    "stg_competitions": _STAGE_COMPETITIONS,
    "stg_games": _cols(
        "game_sk string, game_id bigint, competition_id string, home_club_id bigint, away_club_id bigint, "
        "season int, game_date date, home_club_goals int, away_club_goals int, loaded_timestamp timestamp_ntz, "
        "source_file string"
    ),
    "stg_appearances": _cols(
        "appearance_player_sk string, appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, "
        "competition_id string, player_name string, appearance_date date, yellow_cards int, red_cards int, "
        "goals int, assists int, minutes_played int, loaded_timestamp timestamp_ntz, source_file string"
    ),
    "stg_transfers": _cols(
        "player_transfer_sk string, player_id bigint, from_club_id bigint, to_club_id bigint, transfer_date date, "
        "transfer_season string, transfer_fee decimal(18,2), market_value_in_eur decimal(18,2), "
        "loaded_timestamp timestamp_ntz, source_file string"
    ),
    "stg_player_valuations": _cols(
        "player_valuation_sk string, player_id bigint, current_club_id bigint, valuation_date date, "
        "market_value_in_eur decimal(18,2), loaded_timestamp timestamp_ntz, source_file string"
    ),
    "int_players": _STAGE_PLAYERS,
    "int_clubs": _STAGE_CLUBS,
    "int_competitions": _STAGE_COMPETITIONS,
    "int_player_appearances": _APPEARANCES,
    "int_player_transfers": _cols(
        "player_transfer_sk string, from_club_name string, to_club_name string, transfer_date date, "
        "transfer_season string, transfer_fee decimal(18,2), market_value_in_eur decimal(18,2), player_name string, "
        "nationality string, position string, sub_position string, foot string, height_in_cm int, "
        "date_of_birth date, age_in_years int, last_season int, player_id bigint, from_club_id bigint, "
        "to_club_id bigint, transfer_loaded_timestamp timestamp_ntz, transfer_source_file string"
    ),
    "dim_players": _cols(
        "player_sk string, player_id bigint, player_name string, nationality string, sub_position string, "
        "foot string, age_in_years int, last_season int, loaded_timestamp timestamp_ntz"
    ),
    "dim_clubs": _cols("club_sk string, club_id bigint, name string, loaded_timestamp timestamp_ntz"),
    "dim_competitions": _cols(
        "competition_sk string, competition_id string, name string, type string, sub_type string, "
        "country_name string, loaded_timestamp timestamp_ntz"
    ),
    "dim_transfer_date": _cols("date_key int, date_day date, transfer_season string"),
    "fct_player_performance_per_season_competition": _PERFORMANCE,
    "fct_player_transfers": _cols(
        "player_transfer_sk string, player_id bigint, from_club_id bigint, to_club_id bigint, "
        "transfer_date_key int, transfer_date date, transfer_fee decimal(38,0), market_value_in_eur decimal(38,0), "
        "transfer_season string, transfer_loaded_timestamp timestamp_ntz"
    ),
}

# Landed files whose texts people typed in, so that a quoted value may hold a line break. Spark reads such a
# file in one task; it splits all others, the large ones among them.
FILES_WITH_LINE_BREAKS = frozenset({"players.csv", "clubs.csv", "competitions.csv"})

# What users see beside the name of each gold table.
TABLE_DESCRIPTIONS: dict[str, str] = {
    "dim_players": "Players: one row per scraped player row, with current age.",
    "dim_clubs": "Clubs by id and name.",
    "dim_competitions": "Competitions with their type and country.",
    "dim_transfer_date": "Calendar of all days from 1990 to 2030 for transfers.",
    "fct_player_performance_per_season_competition":
        "Appearances, goals, cards, minutes and results of each player per current club, season and competition name.",
    "fct_player_transfers": "One row per transfer with its fee and the player's market value.",
}

# Column descriptions written into the published tables' schemas.
DESCRIPTIONS: dict[str, dict[str, str]] = {
    "int_players": {
        "player_sk": "Surrogate key: MD5 of player_id.",
        "player_id": "Natural player id.",
        "current_club_id": "Club the player is currently registered with.",
        "player_name": "Player name as scraped.",
        "nationality": "Country of citizenship.",
        "foot": "Preferred foot; 'Unknown' when not recorded.",
        "age_in_years": "Calendar-year difference between the build's as-of day and the birth date.",
        "loaded_timestamp": "When the raw file holding the row was loaded.",
    },
    "int_clubs": {
        "club_sk": "Surrogate key: MD5 of club_id.",
        "club_id": "Natural club id.",
        "coach_name": "Head coach; 'Unknown' when not recorded.",
        "total_market_value": "Squad market value as source text, unparsed.",
        "net_transfer_record": "Net transfer balance as source text, unparsed.",
    },
    "int_competitions": {
        "competition_sk": "Surrogate key: MD5 of competition_id.",
        "competition_id": "Short competition code.",
        "name": "Competition name; several competitions can share one.",
    },
    "int_player_appearances": {
        "player_appearance_sk": "Merge key: MD5 of player_id and appearance_id.",
        "club_name": "Club the player played for in this game; 'Unknown' when not a known club.",
        "appearance_age_in_years": "year(appearance_date) - year(date_of_birth).",
        "season": "Season start year of the game; NULL when the game is unknown.",
        "home_away": "'home' when the club played for is the home club, else 'away'.",
        "outcome": "Winning side, 'home' or 'away', or 'draw' (also for missing scores).",
        "player_win_loss": "'player_win', 'player_loss' or 'draw' from the player's side.",
        "club_id": "The player's current club, not the club played for.",
        "appearance_loaded_timestamp": "Load time of the raw appearance row; drives incremental updates.",
    },
    "int_player_transfers": {
        "player_transfer_sk": "MD5 of player_id, transfer_date and to_club_id; can collide when only the selling club differs.",
        "from_club_name": "Selling club name; NULL when the club is unknown.",
        "to_club_name": "Buying club name; NULL when the club is unknown.",
        "transfer_loaded_timestamp": "Load time of the raw transfer row.",
        "transfer_source_file": "Landed file of the raw transfer row.",
    },
    "dim_players": {
        "player_sk": "Surrogate key: MD5 of player_id.",
        "player_id": "Natural player id.",
        "player_name": "Player name.",
        "nationality": "Country of citizenship.",
        "sub_position": "Detailed playing position.",
        "foot": "Preferred foot; 'Unknown' when not recorded.",
        "age_in_years": "Age in calendar years on the build's as-of day.",
        "last_season": "Last season the player was active.",
        "loaded_timestamp": "When the player row was loaded.",
    },
    "dim_clubs": {
        "club_sk": "Surrogate key: MD5 of club_id.",
        "club_id": "Natural club id.",
        "name": "Club name.",
        "loaded_timestamp": "When the club row was loaded.",
    },
    "dim_competitions": {
        "competition_sk": "Surrogate key: MD5 of competition_id.",
        "competition_id": "Short competition code.",
        "name": "Competition name.",
        "type": "domestic_league, domestic_cup or international_cup.",
        "sub_type": "Finer competition category.",
        "country_name": "Country; NULL for international competitions.",
        "loaded_timestamp": "When the competition row was loaded.",
    },
    "dim_transfer_date": {
        "date_key": "Date as integer yyyyMMdd.",
        "date_day": "Calendar day.",
        "transfer_season": "Season label 'Y/Y+1'; June to December open a season.",
    },
    "fct_player_performance_per_season_competition": {
        "player_performance_sk": "MD5 of player_id, club_id, season and competition_name.",
        "player_id": "Player.",
        "club_id": "The player's current club (credited with the whole career).",
        "season": "Season start year.",
        "competition_name": "Competition name; competitions sharing a name are merged.",
        "total_appearances": "Appearances in the group.",
        "total_yellow_cards": "Sum of yellow cards.",
        "total_red_cards": "Sum of red cards.",
        "total_goals": "Sum of goals; NULL when no goal count is known.",
        "total_assists": "Sum of assists.",
        "total_minutes_played": "Sum of minutes; groups without minutes are left out.",
        "avg_mins_per_appearance": "Minutes per appearance, rounded half away from zero.",
        "avg_goals_per_90_mins": "Goals per 90 minutes to one decimal, rounded half away from zero.",
        "games_won": "Appearances the player's side won.",
        "games_lost": "Appearances the player's side lost.",
        "games_drawn": "Drawn appearances, including games with a missing score.",
        "first_appearance_loaded_timestamp": "Earliest load time of the group's appearances.",
    },
    "fct_player_transfers": {
        "player_transfer_sk": "MD5 of player_id, transfer_date and to_club_id.",
        "player_id": "Transferred player.",
        "from_club_id": "Selling club.",
        "to_club_id": "Buying club.",
        "transfer_date_key": "Transfer date as integer yyyyMMdd; joins dim_transfer_date.",
        "transfer_date": "Transfer date.",
        "transfer_fee": "Fee in whole euros; NULL when undisclosed, 0 for a free transfer.",
        "market_value_in_eur": "Player market value at the time, in whole euros.",
        "transfer_season": "Season text as given by the source.",
        "transfer_loaded_timestamp": "Load time of the raw transfer row.",
    },
}


@dataclass(frozen=True)
class Rule:
    """One declared data test: ``kind`` is not_null, unique, relationships, accepted_values or non_negative."""

    layer: str
    model: str
    column: str
    kind: str
    arg: tuple = ()


def _rules() -> tuple[Rule, ...]:
    r: list[Rule] = []

    def nn(layer, model, *cols):
        r.extend(Rule(layer, model, c, "not_null") for c in cols)

    def un(layer, model, *cols):
        r.extend(Rule(layer, model, c, "unique") for c in cols)

    def rel(layer, model, col, parent, field):
        r.append(Rule(layer, model, col, "relationships", (parent, field)))

    def acc(layer, model, col, values):
        r.append(Rule(layer, model, col, "accepted_values", tuple(values)))

    # Sources: the first column is never NULL; unique except transfers and valuations.
    for t, c in [("raw_players", "player_id"), ("raw_clubs", "club_id"), ("raw_competitions", "competition_id"),
                 ("raw_games", "game_id"), ("raw_appearances", "appearance_id"), ("raw_transfers", "player_id"),
                 ("raw_player_valuations", "player_id")]:
        nn("source", t, c)
    for t, c in [("raw_players", "player_id"), ("raw_clubs", "club_id"), ("raw_competitions", "competition_id"),
                 ("raw_games", "game_id"), ("raw_appearances", "appearance_id")]:
        un("source", t, c)

    s = "staging"
    nn(s, "stg_appearances", "appearance_player_sk", "game_id", "player_id", "player_club_id")
    un(s, "stg_appearances", "appearance_player_sk")
    rel(s, "stg_appearances", "player_id", "stg_players", "player_id")
    rel(s, "stg_appearances", "player_club_id", "stg_clubs", "club_id")
    rel(s, "stg_appearances", "competition_id", "stg_competitions", "competition_id")
    nn(s, "stg_clubs", "club_sk", "club_id")
    un(s, "stg_clubs", "club_sk", "club_id")
    nn(s, "stg_competitions", "competition_sk", "competition_id")
    un(s, "stg_competitions", "competition_sk", "competition_id")
    nn(s, "stg_games", "game_sk", "game_id")
    un(s, "stg_games", "game_sk", "game_id")
    rel(s, "stg_games", "competition_id", "stg_competitions", "competition_id")
    rel(s, "stg_games", "home_club_id", "stg_clubs", "club_id")
    rel(s, "stg_games", "away_club_id", "stg_clubs", "club_id")
    nn(s, "stg_player_valuations", "player_valuation_sk", "player_id", "current_club_id")
    un(s, "stg_player_valuations", "player_valuation_sk")
    rel(s, "stg_player_valuations", "player_id", "stg_players", "player_id")
    rel(s, "stg_player_valuations", "current_club_id", "stg_clubs", "club_id")
    nn(s, "stg_players", "player_sk", "player_id", "current_club_id")
    un(s, "stg_players", "player_sk", "player_id")
    rel(s, "stg_players", "current_club_id", "stg_clubs", "club_id")
    acc(s, "stg_players", "position", ["Attack", "Defender", "Goalkeeper", "Midfield", "Missing"])
    acc(s, "stg_players", "foot", ["Unknown", "both", "left", "right"])
    nn(s, "stg_transfers", "player_transfer_sk", "player_id")
    un(s, "stg_transfers", "player_transfer_sk")
    rel(s, "stg_transfers", "player_id", "stg_players", "player_id")

    i = "intermediate"
    nn(i, "int_clubs", "club_sk", "club_id")
    un(i, "int_clubs", "club_sk", "club_id")
    nn(i, "int_competitions", "competition_sk")
    un(i, "int_competitions", "competition_sk")
    nn(i, "int_player_appearances", "player_appearance_sk")
    un(i, "int_player_appearances", "player_appearance_sk")
    acc(i, "int_player_appearances", "home_away", ["home", "away"])
    acc(i, "int_player_appearances", "outcome", ["home", "away", "draw"])
    acc(i, "int_player_appearances", "player_win_loss", ["player_win", "player_loss", "draw"])
    nn(i, "int_player_transfers", "player_transfer_sk")
    un(i, "int_player_transfers", "player_transfer_sk")
    nn(i, "int_players", "player_sk")
    un(i, "int_players", "player_sk")

    g = "gold"
    nn(g, "dim_clubs", "club_sk", "club_id", "name")
    un(g, "dim_clubs", "club_sk", "club_id")
    nn(g, "dim_competitions", "competition_sk", "competition_id")
    un(g, "dim_competitions", "competition_sk", "competition_id")
    nn(g, "dim_players", "player_sk", "player_id", "player_name")
    un(g, "dim_players", "player_sk", "player_id")
    f = "fct_player_performance_per_season_competition"
    nn(g, f, "player_performance_sk", "player_id", "club_id", "season", "competition_name",
       "first_appearance_loaded_timestamp")
    un(g, f, "player_performance_sk")
    rel(g, f, "player_id", "dim_players", "player_id")
    rel(g, f, "club_id", "dim_clubs", "club_id")
    r.append(Rule(g, f, "total_appearances,total_goals,total_assists", "non_negative"))
    t = "fct_player_transfers"
    nn(g, t, "player_transfer_sk", "player_id", "transfer_date_key", "transfer_date")
    un(g, t, "player_transfer_sk")
    rel(g, t, "player_id", "dim_players", "player_id")
    rel(g, t, "transfer_date_key", "dim_transfer_date", "date_key")

    nn("seed", "dim_transfer_date", "date_key", "date_day")
    un("seed", "dim_transfer_date", "date_key", "date_day")
    return tuple(r)


QUALITY_RULES: tuple[Rule, ...] = _rules()
