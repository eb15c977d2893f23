"""Impact ratings against the exact solution, on invented games with corrections, missing scores and odd clubs."""

import datetime as dt
import random
import tempfile

import numpy as np
from example_tables import raw_table

from matchday.operators import ridge
from matchday.plans.ratings import player_impact_ratings
from matchday.schemas import RAW_SCHEMAS


def _write(spark, games, appearances):
    path = tempfile.mkdtemp(prefix="ratings-")
    for name in RAW_SCHEMAS:
        raw_table(spark, name, {"raw_games": games, "raw_appearances": appearances}.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return path


def test_ratings_solve_the_least_squares(spark):
    rng = random.Random(8)
    games = [dict(game_id=g, home_club_id=g % 4, away_club_id=(g + 1 + g % 3) % 4 if g % 50 else g % 4, home_club_goals=rng.choice([None, 0, 1, 2, 3, 4]) if g % 9 == 0 else rng.randint(0, 5),
                  away_club_goals=rng.randint(0, 3)) for g in range(300)]
    rows = []
    for g in games:
        for club in (g["home_club_id"], g["away_club_id"], 9):
            for player in rng.sample(range(10), 6 if club != 9 else 1):
                # The second load corrects the first one's minutes.
                rows += [dict(appearance_id=f"{g['game_id']}-{club}-{player}", game_id=g["game_id"], player_id=club * 10 + player, player_club_id=club,
                              minutes_played=rng.choice([None, 0, 30, 90]), loaded_timestamp=dt.datetime(2024, 1, day)) for day in (1, 2)]
    rows += [dict(rows[0], appearance_id=None), dict(rows[1], appearance_id="elsewhere", game_id=9999)]

    known = {g["game_id"]: g for g in games if g["home_club_goals"] is not None and g["home_club_id"] != g["away_club_id"]}
    latest = {r["appearance_id"]: r for r in rows if r["appearance_id"]}
    counted = [r for r in latest.values() if r["minutes_played"] and r["game_id"] in known and r["player_club_id"] != 9]
    players, played = sorted({r["player_id"] for r in counted}), sorted({r["game_id"] for r in counted})
    x = np.zeros((len(played), len(players) + 1))
    x[:, -1] = 1
    for r in counted:
        side = 1 if r["player_club_id"] == known[r["game_id"]]["home_club_id"] else -1
        x[played.index(r["game_id"]), players.index(r["player_id"])] += side * r["minutes_played"] / 90
    y = np.array([known[g]["home_club_goals"] - known[g]["away_club_goals"] for g in played])
    exact = np.linalg.solve(x.T @ x + 100 * np.diag([1.0] * len(players) + [0]), x.T @ y)

    found = {r.player_id: r for r in player_impact_ratings(spark, _write(spark, games, rows)).collect()}
    assert sorted(found) == players and max(abs(exact[:-1])) > 0.1
    assert max(abs(found[p].impact - e) for p, e in zip(players, exact)) < 1e-4
    for p in players:
        own = [r for r in counted if r["player_id"] == p]
        assert (found[p].games, found[p].minutes) == (len({r["game_id"] for r in own}), sum(r["minutes_played"] for r in own))


def test_no_games(spark):
    assert player_impact_ratings(spark, _write(spark, [], [])).isEmpty()


def test_a_player_in_most_games_costs_no_more_steps(spark, monkeypatch):
    rng = random.Random(3)
    plays = [(g, p, rng.choice([-1.0, 1.0]) * rng.randint(1, 90) / 90) for g in range(20000) for p in {0, *(int(5000 * rng.random() ** 3) + 1 for _ in range(5))}]
    shares = spark.createDataFrame(plays, "game int, player int, weight double")
    outcomes = spark.createDataFrame([(g, float(rng.randint(-4, 4))) for g in range(20000)], "game int, outcome double")
    steps = []
    written = ridge.materialize
    monkeypatch.setattr(ridge, "materialize", lambda df, label: steps.append(label) or written(df, label))
    ridge.shared_effects(shares, outcomes, "game", "player", 100.0)
    assert len(steps) <= 12
