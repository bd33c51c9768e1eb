"""The feed's form strings against form computed from stored results, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.calendar import utc_date
from matchday.operators.ordering import newest_per_key
from matchday.operators.results import TEAM_SIDES, result_letter, team_results
from matchday.operators.sql_common import VALID_STANDINGS
from matchday.schemas import STANDING_KEY


def standings_form_consistency(valid: DataFrame, matches: DataFrame, last: int = 5) -> DataFrame:
    """Each day's newest standing message per team beside the team's form before that day.

    The two meet in one ordered history per team and season: a message looks back to the form after
    the last match before it.  Matches of the message's own day come later, as loads run at midnight.
    """
    dated = valid.withColumn("computed_date", utc_date(F.col("timestamp")))
    feed = newest_per_key(dated, ["computed_date", *STANDING_KEY], ["offset", "partition"], ["form"])
    feed = feed.select(
        *STANDING_KEY, F.col("computed_date").alias("day"), F.lit(True).alias("sent"), F.lit(None).cast("long").alias("match_id"),
        F.col("form").alias("feed_form"), F.lit(None).cast("string").alias("letter"),
    )
    played = team_results(matches).select(
        *STANDING_KEY, F.col("match_date").alias("day"), F.lit(False).alias("sent"), "match_id",
        F.lit(None).cast("string").alias("feed_form"), result_letter(F.col("gf"), F.col("ga")).alias("letter"),
    )
    season = Window.partitionBy(*STANDING_KEY)
    # Letters are numbered, so that the last few before a message are found by their numbers.
    history = season.orderBy("day", F.desc("sent"), "match_id")
    recent = F.collect_list("letter").over(history.rowsBetween(1 - last, 0))
    results = played.withColumn("after", F.array_join(recent, ""))
    known = results.unionByName(feed, allowMissingColumns=True)
    known = known.withColumn("results_form", F.coalesce(F.last("after", ignorenulls=True).over(history), F.lit("")))
    status = (
        F.when(F.col("feed_form") == F.col("results_form"), "match")
        .when(F.coalesce("feed_form", F.lit("")) == "", "missing")
        .when(F.col("results_form") == "", "no_results")
        .otherwise("mismatch")
    )
    return known.where("sent").select(
        F.col("day").alias("computed_date"), *STANDING_KEY, "feed_form", "results_form", status.alias("status")
    )


# Reference SQL (DuckDB over the stored tables).
STANDINGS_FORM_CONSISTENCY_SQL = f"""WITH {VALID_STANDINGS}, {TEAM_SIDES},
feed AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS computed_date, country, league, season, team, form AS feed_form
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY computed_date, country, league, season, team ORDER BY "offset" DESC, "partition" DESC) = 1
),
forms AS (
  SELECT f.computed_date, f.country, f.league, f.season, f.team, f.feed_form,
         coalesce(array_to_string((
           list(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END ORDER BY match_date, match_id)
             FILTER (WHERE match_id IS NOT NULL))[-5:], ''), '') AS results_form
  FROM feed f LEFT JOIN sides s
    ON s.country = f.country AND s.league = f.league AND s.season = f.season AND s.team = f.team AND s.match_date < f.computed_date
  GROUP BY ALL
)
SELECT *, CASE WHEN feed_form = results_form THEN 'match' WHEN coalesce(feed_form, '') = '' THEN 'missing'
               WHEN results_form = '' THEN 'no_results' ELSE 'mismatch' END AS status
FROM forms"""
