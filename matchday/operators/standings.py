"""Standings messages to dated snapshots and team metrics.

A snapshot holds each team's newest valid standing per competition,
``(country, league, season, team)`` compared as exact text.  Team metrics
are row-by-row ratios of the supplied totals; a team with no matches gets
null ratios instead of a division error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.calendar import utc_date
from matchday.operators.ordering import newest_per_key
from matchday.operators.sql_common import DEDUP_STANDINGS, RUN_DATE_SQL, RUN_TS_SQL
from matchday.schemas import STANDING_FIELDS, STANDING_KEY, names

STANDING_VALUES = [n for n in names(STANDING_FIELDS) if n not in STANDING_KEY]
DEDUP_STANDING_COLUMNS = [*STANDING_KEY, *STANDING_VALUES, "partition", "offset"]
METRIC_COLUMNS = ["form_last5", "win_rate", "avg_goals_scored", "avg_goals_conceded", "total_matches"]


def dedup_standings(valid: DataFrame) -> DataFrame:
    """One row per team and competition: the newest valid message."""
    newest = newest_per_key(valid, list(STANDING_KEY), ["offset", "partition"], STANDING_VALUES)
    return newest.select(*DEDUP_STANDING_COLUMNS)


def with_team_metrics(standings: DataFrame) -> DataFrame:
    """Add matches played, win rate and goals per match (null for zero matches)."""
    total = F.col("wins") + F.col("draws") + F.col("losses")
    return standings.select(
        "*",
        F.col("form").alias("form_last5"),
        F.try_divide(F.col("wins"), total).cast("double").alias("win_rate"),
        F.try_divide(F.col("goals_for"), total).cast("double").alias("avg_goals_scored"),
        F.try_divide(F.col("goals_against"), total).cast("double").alias("avg_goals_conceded"),
        total.cast("int").alias("total_matches"),
    )


def stamp_snapshot(df: DataFrame, run_ts) -> DataFrame:
    """Date rows with the run's UTC date and audit time (one value per run)."""
    ts = F.lit(run_ts).cast("timestamp")
    return df.withColumn("computed_date", utc_date(ts)).withColumn("ingested_at", ts)


# Reference SQL (DuckDB over the stored tables).
DEDUP_STANDINGS_SQL = f"""WITH {DEDUP_STANDINGS}
SELECT * FROM dedup"""

COMPUTE_TEAM_METRICS_SQL = f"""WITH {DEDUP_STANDINGS}
SELECT country, league, season, team, form AS form_last5,
       wins / NULLIF(wins + draws + losses, 0) AS win_rate,
       goals_for / NULLIF(wins + draws + losses, 0) AS avg_goals_scored,
       goals_against / NULLIF(wins + draws + losses, 0) AS avg_goals_conceded,
       CAST(wins + draws + losses AS INTEGER) AS total_matches
FROM dedup"""

STAMP_SNAPSHOT_SQL = f"""WITH {DEDUP_STANDINGS}
SELECT country, league, season, team, {RUN_DATE_SQL} AS computed_date, {RUN_TS_SQL} AS ingested_at
FROM dedup"""
