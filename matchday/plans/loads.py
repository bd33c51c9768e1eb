"""Loading the topics into the stored tables.

``load_matches``: decode every message, validate, set invalid messages aside
(or fail), keep each match's newest valid message and merge it into the
matches table, published as a new table version.

``load_standings``: decode, validate, keep the newest message per team and
competition, then write one dated standings snapshot (without form) and one
team_metrics snapshot with the same date and audit time.  A rerun of the
same date replaces that date only.

Empty batches write nothing and return an empty frame of the usual shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.calendar import utc_date
from matchday.operators.matches import (
    dedup_matches,
    merge_matches,
    newer_than_applied,
    positioned_batch,
    staged_batch,
)
from matchday.operators.messages import decode_match_log, decode_standing_log
from matchday.operators.quality import (
    enforce,
    invalid_rows,
    quarantine_rows,
    valid_rows,
    with_match_violations,
    with_standing_violations,
)
from matchday.operators.standings import dedup_standings, stamp_snapshot, with_team_metrics
from matchday.schemas import (
    MATCHES_STATE_DDL,
    MATCHES_TABLE_DDL,
    STANDINGS_TABLE_COLUMNS,
    STANDINGS_TABLE_DDL,
    TEAM_METRICS_TABLE_COLUMNS,
)
from matchday.operators.sql_common import (
    DEDUP_MATCHES,
    DEDUP_STANDINGS,
    MERGED_MATCHES,
    RUN_DATE_SQL,
    RUN_TS_SQL,
)
from matchday.sources.postgres import PostgresTable
from matchday.sources.storage import VersionedTable, replace_partitions, write_once

LOAD_STANDINGS_COLUMNS = [
    "team", "league", "country", "season", "rank", "points", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "form_last5", "total_matches", "win_rate",
    "avg_goals_scored", "avg_goals_conceded", "computed_date",
]
LOAD_STANDINGS_DDL = (
    "team string, league string, country string, season int, rank int, points int, wins int, "
    "draws int, losses int, goals_for int, goals_against int, goal_diff int, form_last5 string, "
    "total_matches int, win_rate double, avg_goals_scored double, avg_goals_conceded double, "
    "computed_date date"
)


@dataclass
class LoadResult:
    """What a load wrote: row counts and the resulting frame."""

    rows: DataFrame
    written: int
    quarantined: int


def run_id(run_ts) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S")


def write_quarantine(checked: DataFrame, path: str | None, run_id: str) -> int:
    """Write invalid records to the quarantine table, one folder per run; a rerun replaces its own."""
    bad = quarantine_rows(checked)
    if path is None:
        return bad.count()
    stamped = bad.withColumn("run_id", F.lit(run_id))
    replace_partitions(stamped, path, "run_id")
    return checked.sparkSession.read.schema(stamped.schema).parquet(path).where(F.col("run_id") == run_id).count()


def _validated(decoded: DataFrame, on_invalid: str, quarantine_path, run_id: str, what: str):
    if on_invalid == "fail":
        enforce(decoded, what)
        return decoded, 0
    if on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    quarantined = write_quarantine(decoded, quarantine_path, run_id)
    return valid_rows(decoded), quarantined


def upsert_matches(matches: VersionedTable | PostgresTable, batch: DataFrame, run_ts, stream: str | None = None, batch_id: int | None = None) -> None:
    """Merge a staged batch into the stored matches, writing only the parts of the table that it touches.

    In a ``stream`` a message is left out if a later one of its match was applied before.
    """

    def merge(stored: DataFrame, staged: DataFrame) -> DataFrame:
        return merge_matches(stored, staged if stream is None else newer_than_applied(staged, stored), run_ts)

    matches.upsert(write_once(batch, "matches-batch"), merge, MATCHES_STATE_DDL, stream, batch_id)


def load_matches(
    log: DataFrame,
    matches: VersionedTable | PostgresTable,
    run_ts,
    quarantine_path: str | None = None,
    on_invalid: str = "quarantine",
    stream: str | None = None,
    batch_id: int | None = None,
) -> LoadResult:
    """Load a matches-topic batch into the stored matches, in Parquet or in PostgreSQL.

    A batch of a ``stream`` may come after newer ones, so there a message only
    counts if the table has not applied a later one of its match.
    """
    spark = log.sparkSession
    if log.isEmpty():
        return LoadResult(matches.read(), 0, 0)
    # Copies of a record are identical, so the newest-per-key step does not
    # need them removed; quarantine de-duplicates its own rows.
    checked = write_once(with_match_violations(decode_match_log(log, distinct=False)), "checked-matches")
    run = run_id(run_ts) if stream is None else f"{stream}-{batch_id}"
    valid, quarantined = _validated(checked, on_invalid, quarantine_path, run, "matches batch")
    upsert_matches(matches, positioned_batch(dedup_matches(valid), run_ts), run_ts, stream, batch_id)
    result = matches.read()
    return LoadResult(result, result.count(), quarantined)


def _empty_standings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOAD_STANDINGS_DDL)


def standings_batch(valid: DataFrame, run_ts) -> DataFrame:
    """Newest valid standing per team with metrics, dated by the run."""
    kept = with_team_metrics(dedup_standings(valid))
    return stamp_snapshot(kept, run_ts)


def replace_dates(rows: DataFrame, table: str | PostgresTable) -> None:
    """Put ``rows`` in place of what the table holds for their dates."""
    if isinstance(table, str):
        replace_partitions(rows, table)
    else:
        table.replace(rows)


def load_standings(
    log: DataFrame,
    standings: str | PostgresTable,
    metrics: str | PostgresTable,
    run_ts,
    quarantine_path: str | None = None,
    on_invalid: str = "quarantine",
) -> LoadResult:
    """Load a standings-topic batch into dated standings and team_metrics snapshots.

    Each of the two tables is a folder with one part for each date, or a table in PostgreSQL.
    """
    spark = log.sparkSession
    if log.isEmpty():
        return LoadResult(_empty_standings(spark), 0, 0)
    checked = write_once(with_standing_violations(decode_standing_log(log, distinct=False)), "checked-standings")
    valid, quarantined = _validated(checked, on_invalid, quarantine_path, run_id(run_ts), "standings batch")
    snapshot = write_once(standings_batch(valid, run_ts), "standings-snapshot")
    replace_dates(snapshot.select(*STANDINGS_TABLE_COLUMNS), standings)
    replace_dates(snapshot.withColumn("created_at", F.col("ingested_at")).select(*TEAM_METRICS_TABLE_COLUMNS), metrics)
    return LoadResult(snapshot.select(*LOAD_STANDINGS_COLUMNS), snapshot.count(), quarantined)


def overwrite_staging(log: DataFrame, staging_path: str, run_ts) -> DataFrame:
    """Replace the staging table with the valid, deduplicated matches batch."""
    checked = with_match_violations(decode_match_log(log, distinct=False))
    staged = staged_batch(dedup_matches(valid_rows(checked)), run_ts)
    staged.write.mode("overwrite").parquet(staging_path)
    return log.sparkSession.read.schema(MATCHES_TABLE_DDL).parquet(staging_path)


def upsert_staged(staging: DataFrame, matches: VersionedTable | PostgresTable, run_ts) -> DataFrame:
    """Merge the staged batch into matches as one new, atomically published version."""
    upsert_matches(matches, staging, run_ts)
    return matches.read()


def append_carried_snapshot(spark: SparkSession, standings_path: str, run_ts) -> DataFrame:
    """Carry the newest standings snapshot forward to the run date.

    Rows of the newest date N are copied with ``computed_date`` = the run's
    UTC date D and ``ingested_at`` = ``run_ts``; only D is replaced, and when
    N is already D nothing is written.
    """
    table = spark.read.schema(STANDINGS_TABLE_DDL).parquet(standings_path)
    ts = F.lit(run_ts).cast("timestamp")
    newest = table.agg(F.max("computed_date").alias("n")).first().n
    run_day = spark.range(1).select(utc_date(ts).alias("day")).first().day
    if newest is not None and newest != run_day:
        carried = table.where(F.col("computed_date") == F.lit(newest)).withColumn(
            "computed_date", utc_date(ts)
        ).withColumn("ingested_at", ts)
        replace_partitions(carried.select(*STANDINGS_TABLE_COLUMNS), standings_path)
    return spark.read.schema(STANDINGS_TABLE_DDL).parquet(standings_path).select(*STANDINGS_TABLE_COLUMNS)


__all__ = [
    "LoadResult", "load_matches", "load_standings", "overwrite_staging", "upsert_staged",
    "append_carried_snapshot", "standings_batch", "invalid_rows",
]


# Reference SQL (DuckDB over the stored tables), for the catalog's run
# timestamp 2025-07-01 00:00 UTC.
LOAD_MATCHES_SQL = f"""WITH {DEDUP_MATCHES}, {MERGED_MATCHES}
SELECT * FROM merged"""

UPSERT_TABLE_SQL = LOAD_MATCHES_SQL

OVERWRITE_TABLE_SQL = f"""WITH {DEDUP_MATCHES}
SELECT CAST(match_id AS BIGINT) AS match_id, home_team, away_team, home_score, away_score, league, country,
       match_date, status, {RUN_TS_SQL} AS ingested_at
FROM dedup"""

LOAD_STANDINGS_SQL = f"""WITH {DEDUP_STANDINGS}
SELECT team, league, country, season, rank, points, wins, draws, losses, goals_for, goals_against, goal_diff,
       form AS form_last5, CAST(wins + draws + losses AS INTEGER) AS total_matches,
       wins / NULLIF(wins + draws + losses, 0) AS win_rate,
       goals_for / NULLIF(wins + draws + losses, 0) AS avg_goals_scored,
       goals_against / NULLIF(wins + draws + losses, 0) AS avg_goals_conceded,
       {RUN_DATE_SQL} AS computed_date
FROM dedup"""

SKIP_EMPTY_BATCH_SQL = f"SELECT * FROM ({LOAD_STANDINGS_SQL}) WHERE false"

APPEND_TABLE_SQL = f"""WITH n AS (SELECT max(computed_date) AS d FROM standings)
SELECT team, league, country, rank, points, wins, draws, losses, goals_for, goals_against, goal_diff, season,
       computed_date, ingested_at
FROM standings WHERE computed_date <> {RUN_DATE_SQL}
UNION ALL
SELECT team, league, country, rank, points, wins, draws, losses, goals_for, goals_against, goal_diff, season,
       {RUN_DATE_SQL}, {RUN_TS_SQL}
FROM standings WHERE computed_date = (SELECT d FROM n) AND (SELECT d FROM n) <> {RUN_DATE_SQL}
UNION ALL
SELECT team, league, country, rank, points, wins, draws, losses, goals_for, goals_against, goal_diff, season,
       computed_date, ingested_at
FROM standings WHERE computed_date = {RUN_DATE_SQL} AND (SELECT d FROM n) = {RUN_DATE_SQL}"""

COUNT_ROWS_SQL = f"""WITH {DEDUP_MATCHES}
SELECT 'matches-raw' AS topic, (SELECT count(*) FROM match_messages) AS landed, (SELECT count(*) FROM dec) AS records,
       (SELECT count(*) FROM valid) AS valid, (SELECT count(*) FROM dedup) AS kept
UNION ALL
(WITH {DEDUP_STANDINGS}
SELECT 'standings-raw', (SELECT count(*) FROM standing_messages), (SELECT count(*) FROM dec),
       (SELECT count(*) FROM valid), (SELECT count(*) FROM dedup))"""
