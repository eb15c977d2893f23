"""Column-level building blocks shared by every model.

All functions return ``pyspark.sql.Column`` expressions built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from matchday.functions.keys import KEY_NULL_SENTINEL, surrogate_key
from matchday.functions.dates import age_as_of, date_key, season_label, year_diff
from matchday.functions.match import home_away, match_outcome, player_result
from matchday.functions.numeric import null_default, round_ratio_half_away

__all__ = [
    "KEY_NULL_SENTINEL",
    "surrogate_key",
    "age_as_of",
    "date_key",
    "season_label",
    "year_diff",
    "home_away",
    "match_outcome",
    "player_result",
    "null_default",
    "round_ratio_half_away",
]
