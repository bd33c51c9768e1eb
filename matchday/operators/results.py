"""Analytics over stored match results.

Finished matches are those with status exactly ``FT`` and both scores
known.  A match belongs to the season that starts in July of its year (or
of the year before, for January to June).  Each operator here is one
grouped aggregation or one bounded window, keyed by league and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.config import LAST_FINISHED_K
from matchday.functions.calendar import season_of
from matchday.functions.form import result_letter
from matchday.operators.sql_common import CLEAN_SNAPSHOT, FINISHED, TEAM_SIDES
from matchday.schemas import STANDING_KEY

LEAGUE = ["country", "league"]
LEAGUE_SEASON = ["country", "league", "season"]


def finished_matches(matches: DataFrame) -> DataFrame:
    """Matches with status FT and both scores, with their season."""
    return matches.where(
        (F.col("status") == "FT") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    ).withColumn("season", season_of(F.col("match_date")))


def team_results(matches: DataFrame) -> DataFrame:
    """Each finished match twice: once from each team's side."""
    fin = finished_matches(matches)
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("gf"), F.col("away_score").alias("ga")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("gf"), F.col("home_score").alias("ga")),
    )
    return fin.select(*LEAGUE_SEASON, "match_id", "match_date", F.explode(sides).alias("s")).select(
        *LEAGUE_SEASON, "match_id", "match_date", "s.team", "s.gf", "s.ga"
    )


def last_finished_matches(matches: DataFrame, k: int = LAST_FINISHED_K) -> DataFrame:
    """The last k matches with status FT of each league and season."""
    ft = matches.where(F.col("status") == "FT").withColumn("season", season_of(F.col("match_date")))
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    return ft.withColumn("slot", F.row_number().over(w).cast("int")).where(F.col("slot") <= k).select(
        *LEAGUE_SEASON, "slot", "match_id", "home_team", "away_team", "home_score", "away_score", "match_date"
    )


def biggest_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k most one-sided finished matches."""
    fin = finished_matches(matches).withColumn(
        "margin", F.abs(F.col("home_score") - F.col("away_score")).cast("int")
    ).withColumn("_total", F.col("home_score") + F.col("away_score"))
    order = [F.col("margin").desc(), F.col("_total").desc(), F.col("match_id").asc()]
    top = fin.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
        "match_id", "home_team", "away_team", "home_score", "away_score", "league", "country",
        "match_date", "margin",
    )


def goal_distribution(matches: DataFrame) -> DataFrame:
    """Matches per total number of goals, per league and season."""
    fin = finished_matches(matches).withColumn(
        "total_goals", (F.col("home_score") + F.col("away_score")).cast("int")
    )
    return fin.groupBy(*LEAGUE_SEASON, "total_goals").agg(F.count(F.lit(1)).alias("matches"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of teams that met in a league, seasons pooled."""
    fin = finished_matches(matches)
    home_is_a = F.col("home_team") <= F.col("away_team")
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = fin.select(
        *LEAGUE,
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_goals.alias("ag"),
        b_goals.alias("bg"),
    )
    return pairs.groupBy(*LEAGUE, "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("ag") > F.col("bg"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("ag") < F.col("bg"), 1)).alias("team_b_wins"),
        F.count(F.when(F.col("ag") == F.col("bg"), 1)).alias("draws"),
        F.sum("ag").cast("bigint").alias("team_a_goals"),
        F.sum("bg").cast("bigint").alias("team_b_goals"),
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Home and away results and goals per league and season."""
    fin = finished_matches(matches)
    return fin.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.when(F.col("home_score") > F.col("away_score"), 1.0).otherwise(0.0)).alias("home_win_rate"),
        F.avg(F.when(F.col("home_score") == F.col("away_score"), 1.0).otherwise(0.0)).alias("draw_rate"),
        F.avg(F.when(F.col("home_score") < F.col("away_score"), 1.0).otherwise(0.0)).alias("away_win_rate"),
        F.avg(F.col("home_score").cast("double")).alias("avg_home_goals"),
        F.avg(F.col("away_score").cast("double")).alias("avg_away_goals"),
    )


def results_per_matchday(matches: DataFrame) -> DataFrame:
    """Matches, goals and results per league and match date."""
    fin = finished_matches(matches)
    return fin.groupBy(*LEAGUE, "match_date").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_score") + F.col("away_score")).cast("bigint").alias("goals"),
        F.count(F.when(F.col("home_score") > F.col("away_score"), 1)).alias("home_wins"),
        F.count(F.when(F.col("home_score") == F.col("away_score"), 1)).alias("draws"),
        F.count(F.when(F.col("home_score") < F.col("away_score"), 1)).alias("away_wins"),
    )


def season_summary(matches: DataFrame) -> DataFrame:
    """Matches, goals, teams and date range per league and season."""
    fin = finished_matches(matches)
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(1).alias("home")),
        F.struct(F.col("away_team").alias("team"), F.lit(0).alias("home")),
    )
    rows = fin.select(
        *LEAGUE_SEASON, "match_date",
        (F.col("home_score") + F.col("away_score")).alias("_goals"),
        F.explode(sides).alias("s"),
    )
    home = F.col("s.home") == 1
    return rows.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.when(home, 1)).alias("matches"),
        F.sum(F.when(home, F.col("_goals"))).cast("bigint").alias("goals"),
        (F.sum(F.when(home, F.col("_goals"))) / F.count(F.when(home, 1))).cast("double").alias("avg_goals"),
        F.count_distinct(F.col("s.team")).alias("teams"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def standings_from_matches(matches: DataFrame) -> DataFrame:
    """League tables recomputed from finished matches."""
    side = team_results(matches)
    table = side.groupBy(*STANDING_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.count(F.when(F.col("gf") > F.col("ga"), 1)).cast("int").alias("wins"),
        F.count(F.when(F.col("gf") == F.col("ga"), 1)).cast("int").alias("draws"),
        F.count(F.when(F.col("gf") < F.col("ga"), 1)).cast("int").alias("losses"),
        F.sum("gf").cast("int").alias("goals_for"),
        F.sum("ga").cast("int").alias("goals_against"),
    )
    table = table.withColumn("goal_diff", (F.col("goals_for") - F.col("goals_against")).cast("int")).withColumn(
        "points", (F.col("wins") * 3 + F.col("draws")).cast("int")
    )
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("team").asc()
    )
    return table.withColumn("position", F.row_number().over(w).cast("int")).select(
        *STANDING_KEY, "played", "wins", "draws", "losses", "goals_for", "goals_against",
        "goal_diff", "points", "position",
    )


def form_from_matches(matches: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last five results (W/D/L), oldest first."""
    side = team_results(matches).withColumn("letter", result_letter(F.col("gf"), F.col("ga")))
    w = Window.partitionBy(*STANDING_KEY).orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    recent = side.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= last)
    grouped = recent.groupBy(*STANDING_KEY).agg(
        F.array_sort(F.collect_list(F.struct("match_date", "match_id", "letter"))).alias("_r")
    )
    return grouped.select(*STANDING_KEY, F.array_join(F.transform("_r", lambda x: x["letter"]), "").alias("form"))


def team_streaks(matches: DataFrame) -> DataFrame:
    """Each team's longest runs of wins, of matches without defeat and of defeats in a season."""
    side = team_results(matches.where("home_team <> away_team"))
    order = Window.partitionBy(*STANDING_KEY).orderBy("match_date", "match_id")
    kinds = {
        "longest_wins": F.col("gf") > F.col("ga"),
        "longest_unbeaten": F.col("gf") >= F.col("ga"),
        "longest_losses": F.col("gf") < F.col("ga"),
    }
    numbered = side.withColumn("_n", F.row_number().over(order))
    # A run's length so far is the distance to the last match that broke it.
    runs = numbered.select(
        *STANDING_KEY,
        *[(F.col("_n") - F.coalesce(F.max(F.when(~c, F.col("_n"))).over(order), F.lit(0))).alias(k) for k, c in kinds.items()],
    )
    return runs.groupBy(*STANDING_KEY).agg(*[F.max(k).alias(k) for k in kinds])


def reconcile_standings(standings_latest_clean: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Full comparison of feed standings with tables recomputed from matches."""
    s = standings_latest_clean.select(
        *STANDING_KEY, *[F.col(c).alias(f"s_{c}") for c in ("wins", "draws", "losses", "goals_for", "goals_against", "points")],
        F.lit(True).alias("_in_s"),
    )
    m = recomputed.select(
        *STANDING_KEY, *[F.col(c).alias(f"m_{c}") for c in ("wins", "draws", "losses", "goals_for", "goals_against", "points")],
        F.lit(True).alias("_in_m"),
    )
    j = s.join(m, list(STANDING_KEY), "full_outer")
    same = F.lit(True)
    for c in ("wins", "draws", "losses", "goals_for", "goals_against"):
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"m_{c}"))
    status = (
        F.when(F.col("_in_s").isNull(), F.lit("only_matches"))
        .when(F.col("_in_m").isNull(), F.lit("only_snapshot"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        *STANDING_KEY, F.col("s_points").alias("snapshot_points"), F.col("m_points").alias("matches_points"),
        status.alias("status"),
    )


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of goals per finished match."""
    fin = finished_matches(matches).withColumn("_g", (F.col("home_score") + F.col("away_score")).cast("int"))
    q = fin.groupBy(*LEAGUE_SEASON).agg(
        F.percentile_approx("_g", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select(*LEAGUE_SEASON, F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


# Reference SQL (DuckDB over the stored tables).
LAST_FINISHED_MATCHES_SQL = """WITH ft AS (
  SELECT *, CAST(CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END AS INTEGER) AS season
  FROM matches WHERE status = 'FT'
)
SELECT country, league, season,
       CAST(row_number() OVER (PARTITION BY country, league, season ORDER BY match_date DESC, match_id DESC) AS INTEGER) AS slot,
       match_id, home_team, away_team, home_score, away_score, match_date
FROM ft
QUALIFY slot <= 10"""

BIGGEST_WINS_SQL = f"""WITH {FINISHED}
SELECT CAST(row_number() OVER (ORDER BY abs(home_score - away_score) DESC, home_score + away_score DESC, match_id) AS INTEGER) AS place,
       match_id, home_team, away_team, home_score, away_score, league, country, match_date,
       CAST(abs(home_score - away_score) AS INTEGER) AS margin
FROM finished
QUALIFY place <= 10"""

GOAL_DISTRIBUTION_SQL = f"""WITH {FINISHED}
SELECT country, league, season, CAST(home_score + away_score AS INTEGER) AS total_goals, count(*) AS matches
FROM finished GROUP BY ALL"""

HEAD_TO_HEAD_SQL = f"""WITH {FINISHED},
pairs AS (
  SELECT country, league, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
         CASE WHEN home_team <= away_team THEN home_score ELSE away_score END AS ag,
         CASE WHEN home_team <= away_team THEN away_score ELSE home_score END AS bg
  FROM finished
)
SELECT country, league, team_a, team_b, count(*) AS played,
       count(*) FILTER (WHERE ag > bg) AS team_a_wins, count(*) FILTER (WHERE ag < bg) AS team_b_wins,
       count(*) FILTER (WHERE ag = bg) AS draws, CAST(sum(ag) AS BIGINT) AS team_a_goals, CAST(sum(bg) AS BIGINT) AS team_b_goals
FROM pairs GROUP BY ALL"""

HOME_ADVANTAGE_SQL = f"""WITH {FINISHED}
SELECT country, league, season, count(*) AS matches,
       avg(CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END) AS home_win_rate,
       avg(CASE WHEN home_score = away_score THEN 1.0 ELSE 0.0 END) AS draw_rate,
       avg(CASE WHEN home_score < away_score THEN 1.0 ELSE 0.0 END) AS away_win_rate,
       avg(CAST(home_score AS DOUBLE)) AS avg_home_goals, avg(CAST(away_score AS DOUBLE)) AS avg_away_goals
FROM finished GROUP BY ALL"""

RESULTS_PER_MATCHDAY_SQL = f"""WITH {FINISHED}
SELECT country, league, match_date, count(*) AS matches, CAST(sum(home_score + away_score) AS BIGINT) AS goals,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins
FROM finished GROUP BY ALL"""

SEASON_SUMMARY_SQL = f"""WITH {FINISHED},
teams AS (
  SELECT country, league, season, count(DISTINCT team) AS teams FROM (
    SELECT country, league, season, home_team AS team FROM finished
    UNION ALL SELECT country, league, season, away_team FROM finished) GROUP BY ALL
)
SELECT f.country, f.league, f.season, count(*) AS matches, CAST(sum(home_score + away_score) AS BIGINT) AS goals,
       sum(home_score + away_score) / count(*) AS avg_goals, any_value(t.teams) AS teams,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM finished f JOIN teams t USING (country, league, season)
GROUP BY f.country, f.league, f.season"""

STANDINGS_FROM_MATCHES_SQL = f"""WITH {TEAM_SIDES},
tab AS (
  SELECT country, league, season, team, CAST(count(*) AS INTEGER) AS played,
         CAST(count(*) FILTER (WHERE gf > ga) AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE gf = ga) AS INTEGER) AS draws,
         CAST(count(*) FILTER (WHERE gf < ga) AS INTEGER) AS losses,
         CAST(sum(gf) AS INTEGER) AS goals_for, CAST(sum(ga) AS INTEGER) AS goals_against
  FROM sides GROUP BY ALL
)
SELECT country, league, season, team, played, wins, draws, losses, goals_for, goals_against,
       goals_for - goals_against AS goal_diff, 3 * wins + draws AS points,
       CAST(row_number() OVER (PARTITION BY country, league, season
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, team) AS INTEGER) AS position
FROM tab"""

FORM_FROM_MATCHES_SQL = f"""WITH {TEAM_SIDES},
recent AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS letter
  FROM sides
  QUALIFY row_number() OVER (PARTITION BY country, league, season, team ORDER BY match_date DESC, match_id DESC) <= 5
)
SELECT country, league, season, team, string_agg(letter, '' ORDER BY match_date, match_id) AS form
FROM recent GROUP BY ALL"""

TEAM_STREAKS_SQL = f"""WITH {TEAM_SIDES},
played AS (
  SELECT *, row_number() OVER (PARTITION BY country, league, season, team ORDER BY match_date, match_id) AS n
  FROM sides WHERE match_id NOT IN (SELECT match_id FROM matches WHERE home_team = away_team)
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY country, league, season, team, gf > ga ORDER BY n) AS w,
         n - row_number() OVER (PARTITION BY country, league, season, team, gf >= ga ORDER BY n) AS u
  FROM played
),
lengths AS (
  SELECT country, league, season, team, count(*) AS len, 'w' AS kind FROM runs WHERE gf > ga GROUP BY country, league, season, team, w
  UNION ALL SELECT country, league, season, team, count(*), 'u' FROM runs WHERE gf >= ga GROUP BY country, league, season, team, u
  UNION ALL SELECT country, league, season, team, count(*), 'l' FROM runs WHERE gf < ga GROUP BY country, league, season, team, u
)
SELECT p.country, p.league, p.season, p.team,
       CAST(COALESCE(max(len) FILTER (kind = 'w'), 0) AS INTEGER) AS longest_wins,
       CAST(COALESCE(max(len) FILTER (kind = 'u'), 0) AS INTEGER) AS longest_unbeaten,
       CAST(COALESCE(max(len) FILTER (kind = 'l'), 0) AS INTEGER) AS longest_losses
FROM (SELECT DISTINCT country, league, season, team FROM played) p LEFT JOIN lengths USING (country, league, season, team)
GROUP BY ALL"""

RECONCILE_STANDINGS_SQL = f"""WITH {CLEAN_SNAPSHOT},
s AS (SELECT * FROM clean WHERE computed_date = (SELECT max(computed_date) FROM standings)),
m AS ({STANDINGS_FROM_MATCHES_SQL.replace("WITH ", "WITH ", 1)})
SELECT COALESCE(s.country, m.country) AS country, COALESCE(s.league, m.league) AS league,
       COALESCE(s.season, m.season) AS season, COALESCE(s.team, m.team) AS team,
       s.points AS snapshot_points, m.points AS matches_points,
       CASE WHEN s.team IS NULL THEN 'only_matches' WHEN m.team IS NULL THEN 'only_snapshot'
            WHEN s.wins = m.wins AND s.draws = m.draws AND s.losses = m.losses
             AND s.goals_for = m.goals_for AND s.goals_against = m.goals_against THEN 'match'
            ELSE 'mismatch' END AS status
FROM s FULL OUTER JOIN m ON s.country = m.country AND s.league = m.league AND s.season = m.season AND s.team = m.team"""
