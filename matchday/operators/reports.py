"""The report's datasets: league table, top scoring teams and form grid.

All three read the newest snapshots.  The league table is ordered across
all leagues together by points; the top scoring teams and the form grid
take the teams with the most goals per match (nulls last, ties broken by
league and team).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.config import FORM_GRID_K, FORM_SLOT_NAMES, TOP_SCORING_K
from matchday.functions.form import form_labels, form_points
from matchday.operators.ordering import with_global_position
from matchday.operators.snapshots import latest_metrics, latest_standings


def league_table(standings: DataFrame) -> DataFrame:
    """Newest standings ordered by points, then league, rank and team."""
    # The last key only makes ties in the four report columns deterministic.
    order = [F.col("points").desc(), F.col("league").asc(), F.col("rank").asc(), F.col("team").asc(),
             F.col("country").asc_nulls_first()]
    ranked = with_global_position(latest_standings(standings), order)
    return ranked.select("position", "team", "league", "country", "points", "rank")


def team_point_totals(standings: DataFrame) -> DataFrame:
    """Points summed per team name on the newest date, for the chart axis."""
    totals = latest_standings(standings).groupBy("team").agg(F.sum("points").cast("bigint").alias("total_points"))
    ranked = with_global_position(totals, [F.col("total_points").desc(), F.col("team").asc()], "place")
    return ranked.select("team", "total_points", "place")


def _top_scoring(metrics: DataFrame, k: int) -> DataFrame:
    # Form and goals conceded only make ties between versions of one team
    # deterministic.
    order = [F.col("avg_goals_scored").desc_nulls_last(), F.col("league").asc(), F.col("team").asc(),
             F.col("form_last5").asc_nulls_first(), F.col("avg_goals_conceded").asc_nulls_first()]
    top = latest_metrics(metrics).orderBy(*order).limit(k)
    return top.withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_scoring_teams(metrics: DataFrame, k: int = TOP_SCORING_K) -> DataFrame:
    """The k teams with the most goals per match in the newest metrics."""
    return _top_scoring(metrics, k).select(
        "place", "team", "league", "form_last5", "avg_goals_scored", "avg_goals_conceded"
    )


def top_form_teams(metrics: DataFrame, k: int = FORM_GRID_K) -> DataFrame:
    """The teams of the form grid: chosen by goals per match, with their form."""
    return _top_scoring(metrics, k).select("place", "team", "league", "form_last5")


def form_points_table(metrics: DataFrame) -> DataFrame:
    """Five points values for each distinct form string (null included)."""
    forms = metrics.select("form_last5").distinct()
    return forms.select("form_last5", form_points(F.col("form_last5")).alias("points"))


def form_labels_table(metrics: DataFrame) -> DataFrame:
    """Five text labels for each distinct form string (null included)."""
    forms = metrics.select("form_last5").distinct()
    return forms.select("form_last5", form_labels(F.col("form_last5")).alias("labels"))


def form_grid(metrics: DataFrame, k: int = FORM_GRID_K) -> DataFrame:
    """Heatmap cells: the chosen teams by five slots, oldest first, ``Latest`` last."""
    teams = top_form_teams(metrics, k)
    names = F.array(*[F.lit(n) for n in FORM_SLOT_NAMES])
    cells = teams.select(
        "place", "team", "league",
        F.posexplode(F.arrays_zip(
            form_points(F.col("form_last5")).alias("points"),
            form_labels(F.col("form_last5")).alias("label"),
        )).alias("_i", "_cell"),
    )
    return cells.select(
        "place",
        (F.col("_i") + 1).cast("int").alias("slot"),
        "team",
        "league",
        F.element_at(names, F.col("_i") + 1).alias("slot_name"),
        F.col("_cell.label").alias("label"),
        F.col("_cell.points").cast("int").alias("points"),
    )


# Reference SQL (DuckDB over the stored tables).
_LATEST_METRICS_CTE = """latest AS (
  SELECT team, league, form_last5, avg_goals_scored, avg_goals_conceded FROM team_metrics
  WHERE computed_date = (SELECT max(computed_date) FROM team_metrics)
)"""

LEAGUE_TABLE_SQL = """SELECT CAST(row_number() OVER (ORDER BY points DESC, league, rank, team, country NULLS FIRST) AS INTEGER) AS position,
       team, league, country, points, rank
FROM standings WHERE computed_date = (SELECT max(computed_date) FROM standings)"""

TEAM_POINT_TOTALS_SQL = """WITH t AS (
  SELECT team, CAST(sum(points) AS BIGINT) AS total_points FROM standings
  WHERE computed_date = (SELECT max(computed_date) FROM standings) GROUP BY team
)
SELECT team, total_points, CAST(row_number() OVER (ORDER BY total_points DESC, team) AS INTEGER) AS place FROM t"""

TOP_SCORING_TEAMS_SQL = f"""WITH {_LATEST_METRICS_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_goals_scored DESC NULLS LAST, league, team,
                                 form_last5 NULLS FIRST, avg_goals_conceded NULLS FIRST) AS INTEGER) AS place,
       team, league, form_last5, avg_goals_scored, avg_goals_conceded
FROM latest QUALIFY place <= 10"""

TOP_FORM_TEAMS_SQL = f"""WITH {_LATEST_METRICS_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_goals_scored DESC NULLS LAST, league, team,
                                 form_last5 NULLS FIRST, avg_goals_conceded NULLS FIRST) AS INTEGER) AS place,
       team, league, form_last5
FROM latest QUALIFY place <= 15"""

_SLOTS = "(SELECT unnest(range(1, 6)) AS slot)"

FORM_POINTS_SQL = f"""WITH forms AS (SELECT DISTINCT form_last5 FROM team_metrics)
SELECT form_last5, list(CAST(CASE substr(COALESCE(form_last5, ''), slot, 1) WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER)
                        ORDER BY slot) AS points
FROM forms, {_SLOTS} s GROUP BY form_last5"""

FORM_LABELS_SQL = f"""WITH forms AS (SELECT DISTINCT form_last5 FROM team_metrics)
SELECT form_last5, list(CASE WHEN slot <= length(COALESCE(form_last5, '')) THEN substr(form_last5, slot, 1) ELSE '-' END
                        ORDER BY slot) AS labels
FROM forms, {_SLOTS} s GROUP BY form_last5"""

FORM_GRID_SQL = f"""WITH top AS ({TOP_FORM_TEAMS_SQL})
SELECT place, CAST(slot AS INTEGER) AS slot, team, league,
       ['Match -4', 'Match -3', 'Match -2', 'Match -1', 'Latest'][slot] AS slot_name,
       CASE WHEN slot <= length(COALESCE(form_last5, '')) THEN substr(form_last5, slot, 1) ELSE '-' END AS label,
       CAST(CASE substr(COALESCE(form_last5, ''), slot, 1) WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER) AS points
FROM top, {_SLOTS} s"""
