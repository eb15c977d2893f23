"""All models wired together lazily from the raw tables.

Nothing here reads data: each property returns a DataFrame whose plan Spark
optimises as a whole when an action or a write runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchday.plans import intermediate, marts, staging
from matchday.sources.raw import read_raw_tables


# Models exposed as views: the staging and intermediate layers.
VIEW_MODELS = (
    "stg_players", "stg_clubs", "stg_competitions", "stg_games", "stg_appearances", "stg_transfers",
    "stg_player_valuations", "int_players", "int_clubs", "int_competitions", "int_player_appearances",
    "int_player_transfers",
)


class ModelSet:
    """Staging, intermediate and gold models over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], as_of: dt.date | str | None = staging.DEFAULT_AS_OF):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, as_of: dt.date | str | None = staging.DEFAULT_AS_OF) -> "ModelSet":
        return cls(spark, read_raw_tables(spark, base_dir), as_of)

    # staging
    @cached_property
    def stg_players(self) -> DataFrame:
        return staging.stage_players(self.raw["raw_players"], self.as_of)

    @cached_property
    def stg_clubs(self) -> DataFrame:
        return staging.stage_clubs(self.raw["raw_clubs"])

    @cached_property
    def stg_competitions(self) -> DataFrame:
        return staging.stage_competitions(self.raw["raw_competitions"])

    @cached_property
    def stg_games(self) -> DataFrame:
        return staging.stage_games(self.raw["raw_games"], self.raw["raw_clubs"])

    @cached_property
    def stg_appearances(self) -> DataFrame:
        return staging.stage_appearances(self.raw["raw_appearances"], self.raw["raw_clubs"], self.raw["raw_players"])

    @cached_property
    def stg_transfers(self) -> DataFrame:
        return staging.stage_transfers(self.raw["raw_transfers"])

    @cached_property
    def stg_player_valuations(self) -> DataFrame:
        return staging.stage_valuations(self.raw["raw_player_valuations"])

    # intermediate
    @cached_property
    def int_players(self) -> DataFrame:
        return intermediate.int_players(self.stg_players)

    @cached_property
    def int_clubs(self) -> DataFrame:
        return intermediate.int_clubs(self.stg_clubs)

    @cached_property
    def int_competitions(self) -> DataFrame:
        return intermediate.int_competitions(self.stg_competitions)

    def appearances_from(self, raw_appearances: DataFrame) -> DataFrame:
        """Enriched appearances for a given slice of raw appearances (e.g. an incremental batch)."""
        staged = staging.stage_appearances(raw_appearances, self.raw["raw_clubs"], None)
        return intermediate.enrich_appearances(
            self.stg_players, staged, self.stg_clubs, self.stg_competitions, self.stg_games
        )

    @cached_property
    def int_player_appearances(self) -> DataFrame:
        return self.appearances_from(self.raw["raw_appearances"])

    @cached_property
    def int_player_transfers(self) -> DataFrame:
        return intermediate.enrich_transfers(self.stg_transfers, self.stg_players, self.stg_clubs)

    # gold
    @cached_property
    def dim_players(self) -> DataFrame:
        return marts.dim_players(self.int_players)

    @cached_property
    def dim_clubs(self) -> DataFrame:
        return marts.dim_clubs(self.int_clubs)

    @cached_property
    def dim_competitions(self) -> DataFrame:
        return marts.dim_competitions(self.int_competitions)

    @cached_property
    def dim_transfer_date(self) -> DataFrame:
        return marts.transfer_calendar(self.spark)

    @cached_property
    def fct_player_performance_per_season_competition(self) -> DataFrame:
        return marts.performance_fact(self.int_player_appearances)

    @cached_property
    def fct_player_transfers(self) -> DataFrame:
        return marts.transfer_fact(self.int_player_transfers)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self, names: tuple[str, ...] = VIEW_MODELS) -> None:
        """Expose models as temporary views under their table names, recomputed on every read.

        Lets analysts query the staging and intermediate layers with ``spark.sql``;
        Catalyst inlines each view into the querying plan.
        """
        for name in names:
            self.model(name).createOrReplaceTempView(name)
