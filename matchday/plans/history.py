"""Rebuilding standings snapshots for past days from the standings topic.

For every day on which valid standings messages were published, the
snapshot holds each team's newest message (greatest offset, then
partition) among those published on or before that day, so teams carry
forward unchanged.  The work is: newest message per team and day, a
running maximum over each team's days (a few hundred rows per team), and
an equi-join with the calendar of message days, which is bounded by the
number of days in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.calendar import utc_date
from matchday.operators.ordering import newest_per_key
from matchday.operators.sql_common import VALID_STANDINGS
from matchday.schemas import STANDING_KEY
from matchday.sources.storage import replace_partitions

HISTORY_VALUES = ["rank", "points", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff"]
HISTORY_COLUMNS = ["computed_date", *STANDING_KEY, *HISTORY_VALUES]


def snapshot_history(valid: DataFrame) -> DataFrame:
    """One row per (day, team) for every message day, carried forward."""
    dated = valid.withColumn("day", utc_date(F.col("timestamp")))
    # The calendar has one row per distinct day of the log (bounded by the
    # calendar, not by the data volume), so numbering and broadcasting it
    # is safe.
    calendar = dated.select("day").distinct().withColumn(
        "_idx", F.row_number().over(Window.orderBy("day"))
    )
    days_after_last = calendar.select(F.max("_idx") + 1).scalar()
    per_day = newest_per_key(dated, [*STANDING_KEY, "day"], ["offset", "partition"], HISTORY_VALUES)
    per_day = per_day.join(F.broadcast(calendar), "day")
    packed = F.struct("offset", "partition", *HISTORY_VALUES)
    team_days = Window.partitionBy(*STANDING_KEY).orderBy("_idx")
    running = per_day.select(
        *STANDING_KEY,
        "_idx",
        F.max(packed).over(team_days.rowsBetween(Window.unboundedPreceding, 0)).alias("_s"),
        F.coalesce(F.lead("_idx").over(team_days), days_after_last).alias("_until"),
    )
    spread = running.select(
        "*", F.explode(F.sequence(F.col("_idx"), F.col("_until") - 1)).alias("_day_idx")
    )
    dates = calendar.select(F.col("_idx").alias("_day_idx"), F.col("day").alias("computed_date"))
    spans = spread.join(F.broadcast(dates), "_day_idx")
    return spans.select("computed_date", *STANDING_KEY, *[F.col(f"_s.{c}").alias(c) for c in HISTORY_VALUES])


def rebuild_snapshot_history(valid: DataFrame, standings_path: str, run_ts) -> DataFrame:
    """Write the rebuilt history partitioned by date, replacing each date whole."""
    rows = snapshot_history(valid).withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))
    replace_partitions(rows, standings_path)
    return valid.sparkSession.read.schema(rows.schema).parquet(standings_path).select(*HISTORY_COLUMNS)


# Reference SQL (DuckDB over the stored tables).
REBUILD_SNAPSHOT_HISTORY_SQL = f"""WITH {VALID_STANDINGS},
dated AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM valid),
days AS (SELECT DISTINCT day AS computed_date FROM dated),
ranked AS (
  SELECT d.computed_date, v.country, v.league, v.season, v.team, v.rank, v.points, v.wins, v.draws, v.losses,
         v.goals_for, v.goals_against, v.goal_diff,
         row_number() OVER (PARTITION BY d.computed_date, v.country, v.league, v.season, v.team
                            ORDER BY v."offset" DESC, v."partition" DESC) AS rn
  FROM days d JOIN dated v ON v.day <= d.computed_date
)
SELECT computed_date, country, league, season, team, rank, points, wins, draws, losses, goals_for,
       goals_against, goal_diff
FROM ranked WHERE rn = 1"""
