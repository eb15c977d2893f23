"""Small hand-built raw tables shared by the tests."""

import datetime as dt
from decimal import Decimal

from matchday.schemas import RAW_SCHEMAS, struct

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)
D = dt.date(2021, 1, 1)


def raw_table(spark, name, rows):
    cols = [c for c, _ in RAW_SCHEMAS[name]]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, struct(RAW_SCHEMAS[name]))


def worked_example_tables(spark):
    """Raw tables of the hand-worked example: every awkward case of the models in a few rows."""
    lin = {"loaded_timestamp": T1, "source_file": "x.csv"}
    clubs = [dict(club_id=1, name="Alpha", **lin), dict(club_id=2, name="Beta", coach_name="C", **lin),
             dict(club_id=3, name="Gamma", coach_name="D", **lin)]
    comps = [dict(competition_id="L1", name="league", type="domestic_league", **lin),
             dict(competition_id="L2", name="league", type="domestic_league", **lin),
             dict(competition_id="K1", name="cup", type="domestic_cup", **lin)]
    players = [dict(player_id=10, current_club_id=3, name="Ten", date_of_birth=dt.date(2000, 12, 31), **lin),
               dict(player_id=11, current_club_id=2, name="Eleven", foot="left", **lin),
               dict(player_id=12, current_club_id=1, name="Twelve", foot="right", **lin)]
    games = [dict(game_id=100, competition_id="L1", home_club_id=1, away_club_id=2, season=2020, home_club_goals=2, away_club_goals=1, **lin),
             dict(game_id=101, competition_id="L2", home_club_id=2, away_club_id=1, season=2020, home_club_goals=3, away_club_goals=0, **lin),
             dict(game_id=102, competition_id="L1", home_club_id=1, away_club_id=2, season=2020, **lin),
             dict(game_id=103, competition_id="L1", home_club_id=1, away_club_id=99, season=2020, home_club_goals=1, away_club_goals=0, **lin),
             dict(game_id=104, competition_id="K1", home_club_id=2, away_club_id=1, season=2020, home_club_goals=0, away_club_goals=1, **lin)]

    def ap(aid, game, player, club, comp, goals, minutes):
        return dict(appearance_id=aid, game_id=game, player_id=player, player_club_id=club, competition_id=comp,
                    date=D, goals=goals, minutes_played=minutes, yellow_cards=0, red_cards=0, assists=0, **lin)

    apps = [ap("a1", 100, 10, 1, "L1", 1, 90), ap("a2", 101, 10, 1, "L2", 0, 90), ap("a3", 102, 10, 1, "L1", 0, 20),
            ap("a4", 103, 10, 1, "L1", 1, 90), ap("a5", 104, 11, 2, "K1", 0, 0), ap("a6", 102, 11, None, "L1", 0, 90),
            ap("a7", 100, 77, 1, "L1", 0, 90), ap("a8", 100, 11, 2, "L1", None, 45), ap("a9", 101, 11, 2, "L2", None, 44)]
    transfers = [dict(player_id=10, from_club_id=99, to_club_id=3, transfer_date=dt.date(2024, 3, 15),
                      transfer_fee=Decimal("1000000.50"), **lin)]
    return {
        "raw_clubs": raw_table(spark, "raw_clubs", clubs),
        "raw_competitions": raw_table(spark, "raw_competitions", comps),
        "raw_players": raw_table(spark, "raw_players", players),
        "raw_games": raw_table(spark, "raw_games", games),
        "raw_appearances": raw_table(spark, "raw_appearances", apps),
        "raw_transfers": raw_table(spark, "raw_transfers", transfers),
        "raw_player_valuations": raw_table(spark, "raw_player_valuations", []),
    }
