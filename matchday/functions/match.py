"""Match side, outcome and the player's result.

NULL comparisons fall through to the ELSE branch on purpose: an unknown game
gives side 'away' and outcome 'draw', and a known game with a missing score
counts as a draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def home_away(club_id: str | Column, home_club_id: str | Column) -> Column:
    """'home' when the club played for is the home club, otherwise 'away'."""
    return F.when(_c(club_id) == _c(home_club_id), F.lit("home")).otherwise(F.lit("away"))


def match_outcome(home_goals: str | Column, away_goals: str | Column) -> Column:
    """'home' or 'away' for the side with more goals, otherwise (ties and NULLs) 'draw'."""
    h, a = _c(home_goals), _c(away_goals)
    return F.when(h > a, F.lit("home")).when(h < a, F.lit("away")).otherwise(F.lit("draw"))


def player_result(side: str | Column, outcome: str | Column) -> Column:
    """'draw' for a drawn game, 'player_win' when the player's side won, else 'player_loss'.

    'error' is kept for a NULL side or outcome, which the two functions above never produce.
    """
    s, o = _c(side), _c(outcome)
    return (
        F.when(o == "draw", F.lit("draw"))
        .when(s == o, F.lit("player_win"))
        .when(s != o, F.lit("player_loss"))
        .otherwise(F.lit("error"))
    )
