"""Reading and analysing the stored snapshot tables.

"Latest" is one date for a whole table: its greatest ``computed_date``,
found separately for ``standings`` and ``team_metrics``.  It is applied as a
scalar subquery, which becomes a partition filter on a table partitioned
by ``computed_date``.

A clean snapshot resolves teams stored twice on one date: per
``(computed_date, country, league, season, team)`` it keeps the row with the
most matches played, then the most points, then the most goals scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.operators.sql_common import CLEAN_SNAPSHOT
from matchday.schemas import STANDING_KEY

SNAPSHOT_KEY = ["computed_date", *STANDING_KEY]
_STANDING_VALUES = ["rank", "points", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff"]


def latest_date(table: DataFrame) -> F.Column:
    """Scalar subquery: the table's greatest computed_date (null when empty)."""
    return table.select(F.max("computed_date")).scalar()


def latest_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("computed_date") == latest_date(table))


def latest_standings(standings: DataFrame) -> DataFrame:
    """Standings rows of the newest date, repeats and versions included."""
    return latest_rows(standings).select("team", "league", "country", "points", "rank")


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """team_metrics rows of that table's own newest date."""
    return latest_rows(metrics).select(
        "team", "league", "form_last5", "avg_goals_scored", "avg_goals_conceded"
    )


def latest_snapshot_date(spark: SparkSession, standings: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row: the newest date of each snapshot table."""
    return spark.range(1).select(
        latest_date(standings).alias("standings_date"),
        latest_date(metrics).alias("metrics_date"),
    )


def clean_snapshot(standings: DataFrame) -> DataFrame:
    """One row per team and date: most played, then points, then goals for."""
    played = F.col("wins") + F.col("draws") + F.col("losses")
    packed = F.struct(
        played.alias("_played"), F.col("points").alias("_points"), F.col("goals_for").alias("_gf"),
        *[F.col(c) for c in _STANDING_VALUES],
    )
    best = standings.groupBy(*SNAPSHOT_KEY).agg(F.max(packed).alias("_best"))
    return best.select(*SNAPSHOT_KEY, *[F.col(f"_best.{c}").alias(c) for c in _STANDING_VALUES])


def league_table_per_league(standings: DataFrame) -> DataFrame:
    """Teams ranked within each competition on the newest date."""
    clean = clean_snapshot(standings)
    latest = clean.where(F.col("computed_date") == latest_date(standings))
    w = Window.partitionBy("country", "league", "season").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("team").asc()
    )
    return latest.select(
        "country", "league", "season", "team", "points", "goal_diff", "rank",
        F.row_number().over(w).cast("int").alias("position"),
    )


def snapshot_rank_changes(standings: DataFrame) -> DataFrame:
    """Rank and points movement of each team since its previous snapshot."""
    clean = clean_snapshot(standings)
    w = Window.partitionBy(*STANDING_KEY).orderBy("computed_date")
    return clean.select(
        "computed_date", "country", "league", "season", "team", "rank", "points",
        F.lag("computed_date").over(w).alias("prev_date"),
        (F.lag("rank").over(w) - F.col("rank")).cast("int").alias("rank_change"),
        (F.col("points") - F.lag("points").over(w)).cast("int").alias("points_change"),
    )


def league_leaders_history(standings: DataFrame) -> DataFrame:
    """The leader of every competition on every date, with the lead over second."""
    clean = clean_snapshot(standings)
    group = ["computed_date", "country", "league", "season"]
    w = Window.partitionBy(*group).orderBy(F.col("rank").asc(), F.col("points").desc(), F.col("team").asc())
    top2 = clean.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 2)
    pair = top2.groupBy(*group).agg(
        F.max(F.when(F.col("_pos") == 1, F.col("team"))).alias("leader"),
        F.max(F.when(F.col("_pos") == 1, F.col("points"))).alias("points"),
        F.max(F.when(F.col("_pos") == 2, F.col("points"))).alias("_second"),
    )
    return pair.select(*group, "leader", "points", (F.col("points") - F.col("_second")).cast("int").alias("lead"))


def metrics_trend(metrics: DataFrame) -> DataFrame:
    """Goals per match smoothed over each team's last three metric snapshots."""
    key = ["computed_date", "league", "team"]
    packed = F.struct(F.col("total_matches").alias("_tm"), F.col("avg_goals_scored"))
    kept = metrics.groupBy(*key).agg(F.max(packed).alias("_k")).select(*key, "_k.avg_goals_scored")
    w = Window.partitionBy("league", "team").orderBy("computed_date").rowsBetween(-2, 0)
    return kept.select(*key, "avg_goals_scored", F.avg("avg_goals_scored").over(w).alias("rolling_avg3"))


# Reference SQL (DuckDB over the stored tables).
LATEST_STANDINGS_SQL = """SELECT team, league, country, points, rank FROM standings
WHERE computed_date = (SELECT max(computed_date) FROM standings)"""

LATEST_METRICS_SQL = """SELECT team, league, form_last5, avg_goals_scored, avg_goals_conceded FROM team_metrics
WHERE computed_date = (SELECT max(computed_date) FROM team_metrics)"""

LATEST_SNAPSHOT_DATE_SQL = """SELECT (SELECT max(computed_date) FROM standings) AS standings_date,
       (SELECT max(computed_date) FROM team_metrics) AS metrics_date"""

SCAN_TABLE_SQL = "SELECT team, league, country, points, rank, computed_date FROM standings"

LEAGUE_TABLE_PER_LEAGUE_SQL = f"""WITH {CLEAN_SNAPSHOT}
SELECT country, league, season, team, points, goal_diff, rank,
       CAST(row_number() OVER (PARTITION BY country, league, season ORDER BY points DESC, goal_diff DESC, team) AS INTEGER) AS position
FROM clean WHERE computed_date = (SELECT max(computed_date) FROM standings)"""

SNAPSHOT_RANK_CHANGES_SQL = f"""WITH {CLEAN_SNAPSHOT}
SELECT computed_date, country, league, season, team, rank, points,
       lag(computed_date) OVER w AS prev_date,
       CAST(lag(rank) OVER w - rank AS INTEGER) AS rank_change,
       CAST(points - lag(points) OVER w AS INTEGER) AS points_change
FROM clean
WINDOW w AS (PARTITION BY country, league, season, team ORDER BY computed_date)"""

LEAGUE_LEADERS_HISTORY_SQL = f"""WITH {CLEAN_SNAPSHOT},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY computed_date, country, league, season ORDER BY rank, points DESC, team) AS pos
  FROM clean
)
SELECT computed_date, country, league, season,
       max(team) FILTER (WHERE pos = 1) AS leader, max(points) FILTER (WHERE pos = 1) AS points,
       CAST(max(points) FILTER (WHERE pos = 1) - max(points) FILTER (WHERE pos = 2) AS INTEGER) AS lead
FROM ordered GROUP BY ALL"""

METRICS_TREND_SQL = """WITH kept AS (
  SELECT computed_date, league, team, avg_goals_scored FROM team_metrics
  QUALIFY row_number() OVER (PARTITION BY computed_date, league, team
                             ORDER BY total_matches DESC, avg_goals_scored DESC NULLS LAST) = 1
)
SELECT computed_date, league, team, avg_goals_scored,
       avg(avg_goals_scored) OVER (PARTITION BY league, team ORDER BY computed_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg3
FROM kept"""
