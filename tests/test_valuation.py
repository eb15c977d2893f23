"""Fair values on invented players whose market value follows from age, position and goals."""

import datetime as dt
import math
import random
import statistics
import tempfile
from decimal import Decimal

import pytest
from example_tables import raw_table

from matchday.plans.valuation import estimate_values, player_fair_value, valuation_history
from matchday.schemas import RAW_SCHEMAS

FIRST = dt.date(2016, 1, 1)


def _write(spark, rows):
    path = tempfile.mkdtemp(prefix="valuation-")
    for name in RAW_SCHEMAS:
        raw_table(spark, name, rows.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(3)
    players, appearances, valuations = [], [], []
    for player in range(1, 241):
        position = rng.choice(["Attack", "Defender", "Midfield"])
        born = FIRST - dt.timedelta(days=rng.randint(17 * 365, 33 * 365))
        talent = rng.random()
        players.append(dict(player_id=player, position=position, date_of_birth=born))
        for game in range(40):
            appearances.append(dict(appearance_id=f"{player}-{game}", player_id=player, date=FIRST + dt.timedelta(days=game * 20), minutes_played=90,
                                    goals=int(rng.random() < talent), assists=0, loaded_timestamp=dt.datetime(2024, 1, 1)))
        for day in (300, 600, 850):
            date = FIRST + dt.timedelta(days=day)
            age = (date - born).days / 365.25
            log_value = 13 + 3 * talent * (position == "Attack") + talent - ((age - 26) / 6) ** 2 + rng.gauss(0, 0.2)
            valuations.append(dict(player_id=player, date=date, market_value_in_eur=Decimal(round(math.exp(log_value)))))
    return _write(spark, {"raw_players": players, "raw_appearances": appearances, "raw_player_valuations": valuations})


def test_estimates_beat_the_median_of_position_and_age(spark, folder):
    rows = estimate_values(valuation_history(spark, folder)).collect()
    assert len(rows) == 720
    peers = {}
    for r in rows:
        peers.setdefault((r.position, int(r.age) // 3), []).append(math.log(r.market_value))
    by_peers = statistics.mean(abs(math.log(r.market_value) - statistics.median(peers[r.position, int(r.age) // 3])) for r in rows)
    by_model = statistics.mean(abs(math.log(r.market_value / Decimal(r.fair_value))) for r in rows)
    assert by_model < 0.6 * by_peers


def test_only_what_was_known_on_the_day_counts(spark, folder):
    history = {(r.player_id, (r.date - FIRST).days): r for r in valuation_history(spark, folder).where("player_id < 5").collect()}
    assert [history[1, d].career_appearances for d in (300, 600, 850)] == [16, 31, 40]
    # The year before day 600 begins after day 235.
    assert history[1, 600].recent_appearances == 31 - 12 and history[1, 600].recent_minutes == 19 * 90


def test_players_without_career_birth_date_or_position(spark):
    day = dt.date(2020, 1, 1)
    rows = [dict(player_id=p, date=day, market_value_in_eur=v) for p, v in ((1, Decimal(5)), (1, None), (2, Decimal(0)), (3, Decimal(7)), (4, Decimal(9)), (5, Decimal(9)))]
    found = player_fair_value(spark, _write(spark, {"raw_player_valuations": rows, "raw_players": [dict(player_id=3)]})).collect()
    assert sorted(r.player_id for r in found) == [1, 3, 4, 5] and all(r.fair_value > 0 for r in found)
    assert player_fair_value(spark, _write(spark, {})).isEmpty()
