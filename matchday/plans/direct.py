"""Loading fixture responses straight into the matches table.

Fixture records of the configured scope that pass the publishing rules and
fit the stored table are merged as the topic load would merge them.  When a
match appears in several responses, the record of the newest response wins
(greatest ``fetched_at``, then greatest ``response_id``, then the first
position within it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.config import CONFIGURED_LEAGUES, CONFIGURED_SEASON
from matchday.functions.calendar import strict_date
from matchday.operators.matches import MATCH_VALUES, staged_batch
from matchday.operators.ordering import newest_per_key
from matchday.operators.quality import match_table_rules, rule_array
from matchday.operators.responses import match_record_rules
from matchday.plans.ingest import fixture_records_checked
from matchday.plans.loads import upsert_matches
from matchday.sources.storage import VersionedTable, replace_partitions


def checked_fixture_records(responses: DataFrame, leagues=CONFIGURED_LEAGUES, season=CONFIGURED_SEASON) -> DataFrame:
    records = fixture_records_checked(responses, leagues, season)
    return records.withColumn(
        "violations",
        rule_array(match_record_rules(F.col("_e")) + match_table_rules()),
    )


def newest_fixture_records(valid: DataFrame) -> DataFrame:
    """One record per match_id from the newest response that carried it."""
    ordered = valid.withColumn("_neg_position", -F.col("position"))
    newest = newest_per_key(ordered, ["match_id"], ["fetched_at", "response_id", "_neg_position"], MATCH_VALUES)
    return newest.withColumn("match_date", strict_date(F.col("match_date")))


def responses_to_matches(
    responses: DataFrame,
    matches: VersionedTable,
    run_ts,
    quarantine_path: str | None = None,
    leagues=CONFIGURED_LEAGUES,
    season=CONFIGURED_SEASON,
) -> DataFrame:
    checked = checked_fixture_records(responses, leagues, season)
    if quarantine_path is not None:
        bad = checked.where(F.size("violations") > 0).select("response_id", "position", "violations")
        replace_partitions(bad.withColumn("run_id", F.lit(run_ts.strftime("%Y%m%dT%H%M%S"))), quarantine_path, "run_id")
    batch = newest_fixture_records(checked.where(F.size("violations") == 0))
    upsert_matches(matches, staged_batch(batch, run_ts), run_ts)
    return matches.read()


def _responses_to_matches_sql() -> str:
    from matchday.operators.responses import FLATTEN_FIXTURES_SQL, VALIDATE_MATCH_RECORDS_SQL
    from matchday.operators.sql_common import MATCH_TABLE_RULES_SQL, MERGED_MATCHES, rule_list

    return f"""WITH flat AS ({FLATTEN_FIXTURES_SQL.replace("WHERE outcome IN", "WHERE league_id IN (39, 140, 135) AND season = 2024 AND outcome IN")}),
rules AS ({VALIDATE_MATCH_RECORDS_SQL.replace("WHERE outcome IN", "WHERE league_id IN (39, 140, 135) AND season = 2024 AND outcome IN")}),
fetched AS (SELECT response_id, fetched_at FROM api_responses),
checked AS (
  SELECT f.*, fe.fetched_at, list_sort(list_concat(r.violations, {rule_list(MATCH_TABLE_RULES_SQL)})) AS violations
  FROM flat f JOIN rules r USING (response_id, position) JOIN fetched fe USING (response_id)
),
dedup AS (
  SELECT match_id, home_team, away_team, home_score, away_score, league, country,
         CAST(match_date AS DATE) AS match_date, status
  FROM checked WHERE len(violations) = 0
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, response_id DESC, position) = 1
), {MERGED_MATCHES}
SELECT * FROM merged"""


# Reference SQL (DuckDB over the stored tables), run timestamp 2025-07-01 00:00 UTC.
RESPONSES_TO_MATCHES_SQL = _responses_to_matches_sql()
