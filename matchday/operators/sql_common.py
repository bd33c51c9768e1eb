"""Shared fragments of the reference SQL statements.

The statements restate what each query returns in plain SQL over the
stored tables (registered as views under their names), for DuckDB.  Tests
run them next to the Spark queries and compare the rows.
"""

from __future__ import annotations

from matchday.schemas import MATCH_FIELDS, STANDING_FIELDS


def _int_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(j, {path}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string(j, {path}) AS INTEGER) END"
    )


def _bad_int(name: str) -> str:
    path = f"'$.{name}'"
    return f"(json_type(j, {path}) IS NOT NULL AND json_type(j, {path}) <> 'NULL' AND ({_int_field(name)}) IS NULL)"


def decoded_cte(table: str, fields) -> str:
    """CTEs ``rec`` (distinct records) and ``dec`` (typed fields and corrupt)."""
    cols = []
    bad = []
    for name, typ in fields:
        if typ == "int":
            cols.append(f"{_int_field(name)} AS {name}")
            bad.append(_bad_int(name))
        else:
            cols.append(f"json_extract_string(j, '$.{name}') AS {name}")
    corrupt = "j IS NULL OR (" + " OR ".join(bad) + ")"
    return f"""rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", "value"
  FROM {table}
),
txt AS (
  SELECT *, CASE WHEN "value" IS NOT NULL THEN decode("value") END AS t FROM rec
),
valid_json AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS vj FROM txt
),
obj AS (
  SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j FROM valid_json
),
dec AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value",
    {", ".join(cols)},
    COALESCE({corrupt}, false) AS corrupt
  FROM obj
)"""


def rule_list(rules: list[tuple[str, str]]) -> str:
    """SQL list of broken rule names, ascending."""
    items = ", ".join(f"CASE WHEN COALESCE({cond}, false) THEN '{name}' END" for name, cond in sorted(rules))
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


def _required(fields, nullable) -> list[tuple[str, str]]:
    return [("corrupt", "corrupt")] + [(f"{n}_null", f"{n} IS NULL") for n, _ in fields if n not in nullable]


MATCH_RULES_SQL = _required(MATCH_FIELDS, ("home_score", "away_score"))
STANDING_RULES_SQL = _required(STANDING_FIELDS, ("form",))
MATCH_TABLE_RULES_SQL = [
    ("home_team_too_long", "length(home_team) > 100"),
    ("away_team_too_long", "length(away_team) > 100"),
    ("league_too_long", "length(league) > 100"),
    ("country_too_long", "length(country) > 100"),
    ("status_too_long", "length(status) > 50"),
    ("match_date_invalid",
     "match_date IS NOT NULL AND NOT (regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
     "AND try_strptime(match_date, '%Y-%m-%d') IS NOT NULL)"),
]
SNAPSHOT_TABLE_RULES_SQL = [
    ("team_too_long", "length(team) > 100"),
    ("league_too_long", "length(league) > 100"),
    ("country_too_long", "length(country) > 100"),
    ("form_too_long", "length(form) > 5"),
]

DECODED_MATCHES = decoded_cte("match_messages", MATCH_FIELDS)
DECODED_STANDINGS = decoded_cte("standing_messages", STANDING_FIELDS)

VALID_MATCHES = DECODED_MATCHES + f""",
chk AS (SELECT *, {rule_list(MATCH_RULES_SQL + MATCH_TABLE_RULES_SQL)} AS violations FROM dec),
valid AS (SELECT * FROM chk WHERE len(violations) = 0)"""

VALID_STANDINGS = DECODED_STANDINGS + f""",
chk AS (SELECT *, {rule_list(STANDING_RULES_SQL + SNAPSHOT_TABLE_RULES_SQL)} AS violations FROM dec),
valid AS (SELECT * FROM chk WHERE len(violations) = 0)"""

DEDUP_MATCHES = VALID_MATCHES + """,
dedup AS (
  SELECT match_id, home_team, away_team, home_score, away_score, league, country,
         CAST(match_date AS DATE) AS match_date, status, "partition", "offset"
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

DEDUP_STANDINGS = VALID_STANDINGS + """,
dedup AS (
  SELECT country, league, season, team, rank, points, wins, draws, losses, goals_for,
         goals_against, goal_diff, form, "partition", "offset"
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY country, league, season, team
                             ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

RUN_TS_SQL = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
RUN_DATE_SQL = "DATE '2025-07-01'"

MERGED_MATCHES = """
merged AS (
  SELECT COALESCE(t.match_id, CAST(b.match_id AS BIGINT)) AS match_id,
    CASE WHEN t.match_id IS NOT NULL THEN t.home_team ELSE b.home_team END AS home_team,
    CASE WHEN t.match_id IS NOT NULL THEN t.away_team ELSE b.away_team END AS away_team,
    CASE WHEN b.match_id IS NOT NULL THEN b.home_score ELSE t.home_score END AS home_score,
    CASE WHEN b.match_id IS NOT NULL THEN b.away_score ELSE t.away_score END AS away_score,
    CASE WHEN t.match_id IS NOT NULL THEN t.league ELSE b.league END AS league,
    CASE WHEN t.match_id IS NOT NULL THEN t.country ELSE b.country END AS country,
    CASE WHEN t.match_id IS NOT NULL THEN t.match_date ELSE b.match_date END AS match_date,
    CASE WHEN b.match_id IS NOT NULL THEN b.status ELSE t.status END AS status,
    CASE WHEN b.match_id IS NOT NULL THEN RUN_TS ELSE t.ingested_at END AS ingested_at
  FROM matches t FULL OUTER JOIN dedup b ON t.match_id = b.match_id
)""".replace("RUN_TS", RUN_TS_SQL)

FINISHED = """finished AS (
  SELECT *, CAST(CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END AS INTEGER) AS season
  FROM matches
  WHERE status = 'FT' AND home_score IS NOT NULL AND away_score IS NOT NULL
)"""

TEAM_SIDES = FINISHED + """,
sides AS (
  SELECT country, league, season, match_id, match_date, home_team AS team, home_score AS gf, away_score AS ga FROM finished
  UNION ALL
  SELECT country, league, season, match_id, match_date, away_team AS team, away_score AS gf, home_score AS ga FROM finished
)"""

CLEAN_SNAPSHOT = """clean AS (
  SELECT DISTINCT computed_date, country, league, season, team, rank, points, wins, draws, losses,
         goals_for, goals_against, goal_diff
  FROM standings
  QUALIFY row_number() OVER (PARTITION BY computed_date, country, league, season, team
      ORDER BY wins + draws + losses DESC, points DESC, goals_for DESC,
               rank DESC, wins DESC, draws DESC, losses DESC, goals_against DESC, goal_diff DESC) = 1
)"""
