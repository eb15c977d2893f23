"""Careers over time against plain Python, on invented rows with one very busy player."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from example_tables import raw_table

from matchday.plans.careers import player_club_history, scouting_percentiles, transfer_before_after
from matchday.schemas import RAW_SCHEMAS

START = dt.date(2018, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """Player 7 has most of the rows; loads overlap, days repeat and some cells are missing."""
    rng = random.Random(11)

    def day(span=1400):
        return START + dt.timedelta(days=rng.randrange(span))

    def some(value):
        return None if rng.random() < 0.1 else value

    def player():
        return 7 if rng.random() < 0.6 else rng.randint(1, 12)

    appearances = [dict(appearance_id=some(f"a{rng.randint(1, 900)}"), player_id=player(), game_id=rng.randint(1, 60), date=some(day()),
                        goals=some(rng.randint(0, 3)), assists=some(rng.randint(0, 2)), minutes_played=some(rng.randint(0, 90)),
                        loaded_timestamp=dt.datetime(2024, 1, rng.randint(1, 3))) for _ in range(1500)]
    transfers = [dict(player_id=player(), transfer_date=some(day()), to_club_id=rng.randint(1, 2),
                      transfer_fee=some(Decimal(rng.randint(0, 3)))) for _ in range(80)]
    valuations = [dict(player_id=player(), date=day(), current_club_id=some(rng.randint(1, 3)),
                       market_value_in_eur=some(Decimal(rng.randint(1, 9)))) for _ in range(600)]
    games = [dict(game_id=i, season=some(2018 + i % 3)) for i in range(1, 50)]
    players = [dict(player_id=i, position=p) for i, p in [(7, "Attack"), (7, "attack"), (7, "Midfield"), (3, "defender"), (4, "Missing"),
                                                           *((i, "Midfield") for i in (1, 2, 5, 6, 8, 9, 10))]]
    return {"raw_appearances": appearances, "raw_transfers": transfers, "raw_player_valuations": valuations, "raw_games": games,
            "raw_players": players, "raw_clubs": [dict(club_id=1, name="Alpha"), dict(club_id=2, name="Beta")]}


@pytest.fixture(scope="module")
def folder(spark, rows):
    path = tempfile.mkdtemp(prefix="careers-")
    for name in RAW_SCHEMAS:
        raw_table(spark, name, rows.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return path


def _latest(appearances):
    """Per player and appearance the rows of the latest load."""
    found = {}
    for r in appearances:
        if r["appearance_id"]:
            found.setdefault((r["player_id"], r["appearance_id"]), []).append(r)
    for (player, _), own in found.items():
        last = max(r["loaded_timestamp"] for r in own)
        kept = [r for r in own if r["loaded_timestamp"] == last]
        yield player, lambda column, kept=kept: max((r[column] for r in kept if r[column] is not None), default=None)


def test_transfers_before_and_after(spark, folder, rows):
    latest = list(_latest(rows["raw_appearances"]))
    want = set()
    for player, day in {(t["player_id"], t["transfer_date"]) for t in rows["raw_transfers"] if t["transfer_date"]}:
        own = {tuple(sorted(t.items(), key=str)) for t in rows["raw_transfers"] if (t["player_id"], t["transfer_date"]) == (player, day)}
        fees = [dict(t)["transfer_fee"] for t in own if dict(t)["transfer_fee"] is not None]
        figures = []
        for column in (None, "goals", "minutes_played"):
            for first, last in ((-365, -1), (0, 364)):
                games = [of for p, of in latest if p == player and of("date") and first <= (of("date") - day).days <= last]
                figures.append(sum(of(column) or 0 for of in games) if column else len(games))
        values = {}
        for v in rows["raw_player_valuations"]:
            if v["player_id"] == player and v["market_value_in_eur"] is not None:
                values[v["date"]] = max(values.get(v["date"], 0), v["market_value_in_eur"])
        before = max((d for d in values if d < day), default=None)
        after = max((d for d in values if 0 <= (d - day).days <= 364), default=None)
        before, after = values.get(before), values.get(after)
        want.add((player, day, sum(fees) if fees else None, *figures, before, after, None if None in (before, after) else after - before))
    assert {tuple(r) for r in transfer_before_after(spark, folder).collect()} == want and len(want) > 40


def test_club_history(spark, folder, rows):
    clubs = {}
    for v in rows["raw_player_valuations"]:
        if v["current_club_id"] is not None:
            own = clubs.setdefault(v["player_id"], {})
            own[v["date"]] = min(own.get(v["date"], 99), v["current_club_id"])
    want = set()
    for player, own in clubs.items():
        starts = [(d, own[d]) for i, d in enumerate(sorted(own)) if i == 0 or own[d] != own[sorted(own)[i - 1]]]
        ends = [d - dt.timedelta(days=1) for d, _ in starts[1:]] + [None]
        want |= {(player, n, club, {1: "Alpha", 2: "Beta"}.get(club), day, end, end is None) for n, ((day, club), end) in enumerate(zip(starts, ends), 1)}
    assert {tuple(r) for r in player_club_history(spark, folder).collect()} == want


def test_scouting_percentiles(spark, folder, rows):
    seasons = {g["game_id"]: g["season"] for g in rows["raw_games"]}
    positions = {(p["player_id"], p["position"].capitalize()) for p in rows["raw_players"] if p["position"] != "Missing"}
    totals = {}
    for player, of in _latest(rows["raw_appearances"]):
        season = seasons.get(of("game_id"))
        for p, position in positions if season else ():
            if p == player:
                sums = totals.setdefault((player, season, position), [0, 0, 0])
                for i, column in enumerate(("minutes_played", "goals", "assists")):
                    sums[i] += of(column) or 0
    rates = {k: (m, g * 90 / m, a * 90 / m) for k, (m, g, a) in totals.items() if m >= 100}
    found = {(r.player_id, r.season, r.position): r for r in scouting_percentiles(spark, folder, min_minutes=100).collect()}
    assert set(found) == set(rates) and (7, 2018, "Attack") in found and (7, 2018, "Midfield") in found
    for key, (minutes, *both) in rates.items():
        peers = [r for k, r in rates.items() if k[1:] == key[1:]]
        shares = [100 * sum(p[i] <= rate for p in peers) / len(peers) for i, rate in enumerate(both, 1)]
        assert tuple(found[key])[3:] == pytest.approx((minutes, *both, *shares))
