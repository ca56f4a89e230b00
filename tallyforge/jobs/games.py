"""Final scores of ball games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import concat_with_separator
from tallyforge.sources.tables import read_table


def game_results(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] = ("Kelpwrights", "Emberlarks"),
    team_pattern: str = "Nat%",
    note: str = "this is a test",
) -> DataFrame:
    """Return games whose winner is in ``teams`` or matches the LIKE pattern, with title, score and a note.

    The winner defaults to the away team if the game is tied or either score is null.
    """
    home_won = F.col("home_final_runs") > F.col("away_final_runs")
    winner = F.when(home_won, F.col("home_team_name")).otherwise(
        F.col("away_team_name")
    )
    matching_games = read_table(spark, data_dir, "games").filter(
        winner.like(team_pattern) | winner.isin(*teams)
    )
    return matching_games.select(
        "game_id",
        winner.alias("game_winner"),
        concat_with_separator(" vs. ", "home_team_name", "away_team_name").alias(
            "game_title"
        ),
        concat_with_separator(":", "home_final_runs", "away_final_runs").alias(
            "score_text"
        ),
        F.lit(note).alias("test_column"),
    )
