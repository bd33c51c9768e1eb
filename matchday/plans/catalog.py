"""Named queries over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``api_responses``, ``match_messages``, ``standing_messages``, ``matches``,
``standings``, ``team_metrics``, each as ``<name>.parquet``) and returns a
DataFrame.  Jobs that write tables do so below the session's shared folder
(``spark.checkpoint.dir``) in a fresh run folder, then return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import FORM_GRID_K, MATCHES_TOPIC, STANDINGS_TOPIC
from matchday.operators import messages as msg
from matchday.operators import (
    backfill,
    form_check,
    quality,
    ratings,
    reports,
    responses,
    results,
    snapshots,
    team_directory,
    topic_stats,
)
from matchday.operators.matches import dedup_matches, merge_matches, staged_batch
from matchday.operators.names import team_name_variants as name_variants
from matchday.operators.standings import dedup_standings as dedup_standing_rows
from matchday.operators.standings import stamp_snapshot as stamp
from matchday.operators.standings import with_team_metrics
from matchday.plans import changes, daily, direct, history, ingest, loads, replay, report
from matchday.plans.runs import CATALOG_RUN_TS
from matchday.schemas import MATCHES_TABLE_DDL, STANDING_KEY
from matchday.sources.storage import VersionedTable, new_run_dir, read_table, replace_partitions, table_path, write_once
from matchday.sources.topics import ParquetTopicLog
from matchday.sources.topics import scan_topic as scan_log
from matchday.streaming import loads as streams


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- topic messages ---------------------------------------------------------

def valid_match_messages(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded match messages with no broken rule."""
    log = _t(spark, tables_dir, "match_messages")
    checked = quality.with_match_violations(msg.decode_match_log(log, distinct=distinct))
    return quality.valid_rows(checked)


def valid_standing_messages(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    log = _t(spark, tables_dir, "standing_messages")
    checked = quality.with_standing_violations(msg.decode_standing_log(log, distinct=distinct))
    return quality.valid_rows(checked)


def scan_topic(spark, tables_dir):
    """The matches topic read whole, each record once, bytes as text."""
    return scan_log(_t(spark, tables_dir, "match_messages"))


def decode_matches(spark, tables_dir):
    return msg.decode_matches(_t(spark, tables_dir, "match_messages"))


def decode_standings(spark, tables_dir):
    return msg.decode_standings(_t(spark, tables_dir, "standing_messages"))


def _rule_check(decoded: DataFrame, rules) -> DataFrame:
    return quality.with_violations(decoded, rules).select("partition", "offset", "violations")


def validate_matches(spark, tables_dir):
    return _rule_check(msg.decode_matches(_t(spark, tables_dir, "match_messages")), quality.match_rules())


def validate_standings(spark, tables_dir):
    return _rule_check(msg.decode_standings(_t(spark, tables_dir, "standing_messages")), quality.standing_rules())


def conform_matches(spark, tables_dir):
    return _rule_check(msg.decode_matches(_t(spark, tables_dir, "match_messages")), quality.match_table_rules())


def conform_snapshot(spark, tables_dir):
    return _rule_check(
        msg.decode_standings(_t(spark, tables_dir, "standing_messages")), quality.snapshot_table_rules()
    )


def quarantine_bad_messages(spark, tables_dir):
    """Every invalid match message with its broken rules, written to a table of its own."""
    log = _t(spark, tables_dir, "match_messages")
    return write_once(quality.quarantine_rows(quality.with_match_violations(msg.decode_match_log(log, distinct=False))), "quarantine")


def quarantine_summary(spark, tables_dir):
    return quality.quarantine_summary(_t(spark, tables_dir, "quarantine"))


def dedup_matches_query(spark, tables_dir):
    """Newest valid message per match (copies need no removal for a max)."""
    return dedup_matches(valid_match_messages(spark, tables_dir, distinct=False))


def dedup_standings_query(spark, tables_dir):
    return dedup_standing_rows(valid_standing_messages(spark, tables_dir, distinct=False))


def compute_team_metrics(spark, tables_dir):
    kept = with_team_metrics(dedup_standings_query(spark, tables_dir))
    return kept.select("country", "league", "season", "team", "form_last5", "win_rate",
                       "avg_goals_scored", "avg_goals_conceded", "total_matches")


def stamp_snapshot(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    stamped = stamp(dedup_standings_query(spark, tables_dir), run_ts)
    return stamped.select("country", "league", "season", "team", "computed_date", "ingested_at")


def merge_matches_query(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The matches table after merging the newest valid messages."""
    batch = staged_batch(dedup_matches_query(spark, tables_dir), run_ts)
    return merge_matches(_t(spark, tables_dir, "matches"), batch, run_ts)


def encode_match_messages(spark, tables_dir):
    return msg.encode_match_messages(_t(spark, tables_dir, "matches"))


def count_rows(spark, tables_dir):
    """Rows landed, distinct, valid and kept for each topic load."""
    matches = quality.with_match_violations(msg.decode_match_log(_t(spark, tables_dir, "match_messages"), distinct=False))
    standings = quality.with_standing_violations(msg.decode_standing_log(_t(spark, tables_dir, "standing_messages"), distinct=False))
    return quality.stage_counts(matches, MATCHES_TOPIC, ["match_id"]).unionByName(
        quality.stage_counts(standings, STANDINGS_TOPIC, STANDING_KEY)
    )


def message_delivery_stats(spark, tables_dir):
    both = _t(spark, tables_dir, "match_messages").unionByName(_t(spark, tables_dir, "standing_messages"))
    return topic_stats.message_delivery_stats(both)


def hot_message_keys(spark, tables_dir):
    return topic_stats.hot_message_keys(_t(spark, tables_dir, "match_messages"))


def approx_hot_message_keys(spark, tables_dir):
    return topic_stats.approx_hot_message_keys(_t(spark, tables_dir, "match_messages"))


def approx_distinct_matches(spark, tables_dir):
    """Estimated distinct matches per league among valid messages."""
    valid = valid_match_messages(spark, tables_dir, distinct=False)
    return valid.groupBy("country", "league").agg(
        F.approx_count_distinct("match_id", 0.01).cast("double").alias("est_matches")
    )


def late_messages(spark, tables_dir):
    return topic_stats.late_messages(valid_match_messages(spark, tables_dir))


def match_corrections(spark, tables_dir):
    return topic_stats.match_corrections(valid_match_messages(spark, tables_dir))


def match_status_timeline(spark, tables_dir):
    """First and last sending of each status of each match, from valid messages."""
    return topic_stats.match_status_timeline(valid_match_messages(spark, tables_dir))


def team_name_variants(spark, tables_dir):
    matches = _t(spark, tables_dir, "matches")
    standings = msg.decode_standings(_t(spark, tables_dir, "standing_messages"))
    names = (
        matches.select(F.col("home_team").alias("name"))
        .unionByName(matches.select(F.col("away_team").alias("name")))
        .unionByName(standings.select(F.col("team").alias("name")))
    )
    return name_variants(names).select("normalized", "variants", "n_variants")


# -- API responses ----------------------------------------------------------

def scan_api_responses(spark, tables_dir):
    return responses.scan_api_responses(_t(spark, tables_dir, "api_responses"))


def triage_responses(spark, tables_dir):
    return responses.triage_responses(_t(spark, tables_dir, "api_responses"))


def filter_scope(spark, tables_dir):
    scoped = responses.filter_scope(_t(spark, tables_dir, "api_responses"))
    return scoped.select("response_id", "endpoint", "league_id", "season", "http_status", "fetched_at")


def drop_empty_responses(spark, tables_dir):
    return responses.drop_empty_responses(_t(spark, tables_dir, "api_responses"))


def response_outcome_summary(spark, tables_dir):
    return responses.response_outcome_summary(_t(spark, tables_dir, "api_responses"))


def _fixture_records(spark, tables_dir):
    return responses.flatten_fixture_records(responses.kept_responses(_t(spark, tables_dir, "api_responses")))


def flatten_fixtures(spark, tables_dir):
    return _fixture_records(spark, tables_dir).select(
        "response_id", "position", "match_id", "home_team", "away_team", "home_score", "away_score",
        "league", "country", "match_date", "status",
    )


def validate_match_records(spark, tables_dir):
    return responses.validate_match_records(_fixture_records(spark, tables_dir)).select(
        "response_id", "position", "violations"
    )


def flatten_standings(spark, tables_dir):
    return responses.flatten_standing_records(responses.kept_responses(_t(spark, tables_dir, "api_responses")))


def encode_standing_messages(spark, tables_dir):
    enc = msg.encode_standing_records(flatten_standings(spark, tables_dir))
    return enc.select("response_id", "position", "key", "value")


# -- stored snapshots and reports -------------------------------------------

def scan_table(spark, tables_dir):
    return _t(spark, tables_dir, "standings").select("team", "league", "country", "points", "rank", "computed_date")


def latest_standings(spark, tables_dir):
    return snapshots.latest_standings(_t(spark, tables_dir, "standings"))


def latest_metrics(spark, tables_dir):
    return snapshots.latest_metrics(_t(spark, tables_dir, "team_metrics"))


def latest_snapshot_date(spark, tables_dir):
    return snapshots.latest_snapshot_date(spark, _t(spark, tables_dir, "standings"), _t(spark, tables_dir, "team_metrics"))


def league_table(spark, tables_dir):
    return reports.league_table(_t(spark, tables_dir, "standings"))


def team_point_totals(spark, tables_dir):
    return reports.team_point_totals(_t(spark, tables_dir, "standings"))


def top_scoring_teams(spark, tables_dir):
    return reports.top_scoring_teams(_t(spark, tables_dir, "team_metrics"))


def top_form_teams(spark, tables_dir):
    return reports.top_form_teams(_t(spark, tables_dir, "team_metrics"), FORM_GRID_K)


def form_points(spark, tables_dir):
    return reports.form_points_table(_t(spark, tables_dir, "team_metrics"))


def form_labels(spark, tables_dir):
    return reports.form_labels_table(_t(spark, tables_dir, "team_metrics"))


def form_grid(spark, tables_dir):
    return reports.form_grid(_t(spark, tables_dir, "team_metrics"))


def league_table_per_league(spark, tables_dir):
    return snapshots.league_table_per_league(_t(spark, tables_dir, "standings"))


def snapshot_rank_changes(spark, tables_dir):
    return snapshots.snapshot_rank_changes(_t(spark, tables_dir, "standings"))


def league_leaders_history(spark, tables_dir):
    return snapshots.league_leaders_history(_t(spark, tables_dir, "standings"))


def metrics_trend(spark, tables_dir):
    return snapshots.metrics_trend(_t(spark, tables_dir, "team_metrics"))


# -- stored matches ---------------------------------------------------------

def last_finished_matches(spark, tables_dir):
    return results.last_finished_matches(_t(spark, tables_dir, "matches"))


def biggest_wins(spark, tables_dir):
    return results.biggest_wins(_t(spark, tables_dir, "matches"))


def goal_distribution(spark, tables_dir):
    return results.goal_distribution(_t(spark, tables_dir, "matches"))


def head_to_head(spark, tables_dir):
    return results.head_to_head(_t(spark, tables_dir, "matches"))


def home_advantage(spark, tables_dir):
    return results.home_advantage(_t(spark, tables_dir, "matches"))


def results_per_matchday(spark, tables_dir):
    return results.results_per_matchday(_t(spark, tables_dir, "matches"))


def season_summary(spark, tables_dir):
    return results.season_summary(_t(spark, tables_dir, "matches"))


def standings_from_matches(spark, tables_dir):
    return results.standings_from_matches(_t(spark, tables_dir, "matches"))


def form_from_matches(spark, tables_dir):
    return results.form_from_matches(_t(spark, tables_dir, "matches"))


def team_streaks(spark, tables_dir):
    return results.team_streaks(_t(spark, tables_dir, "matches"))


def team_elo_ratings(spark, tables_dir):
    return ratings.team_elo_ratings(_t(spark, tables_dir, "matches"))


def standings_form_consistency(spark, tables_dir):
    valid = valid_standing_messages(spark, tables_dir, distinct=False)
    return form_check.standings_form_consistency(valid, _t(spark, tables_dir, "matches"))


def build_team_directory(spark, tables_dir):
    return team_directory.build_team_directory(_t(spark, tables_dir, "api_responses"))


def plan_backfill(spark, tables_dir):
    return backfill.plan_backfill(_t(spark, tables_dir, "api_responses"))


def reconcile_standings(spark, tables_dir):
    standings = _t(spark, tables_dir, "standings")
    clean = snapshots.clean_snapshot(standings)
    latest = clean.where(F.col("computed_date") == snapshots.latest_date(standings))
    recomputed = results.standings_from_matches(_t(spark, tables_dir, "matches"))
    return results.reconcile_standings(latest, recomputed)


def approx_goal_quantiles(spark, tables_dir):
    return results.approx_goal_quantiles(_t(spark, tables_dir, "matches"))


# -- jobs that write tables ------------------------------------------------

def _matches_table(spark, tables_dir, work):
    return VersionedTable(spark, f"{work}/matches", MATCHES_TABLE_DDL, "match_id").adopt(table_path(tables_dir, "matches"))


def load_matches(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The matches table after loading the whole matches topic."""
    work = new_run_dir(spark, "load-matches")
    table = _matches_table(spark, tables_dir, work)
    result = loads.load_matches(_t(spark, tables_dir, "match_messages"), table, run_ts, f"{work}/quarantine")
    return result.rows


def publish_match_changes(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The matches that a load of the matches topic adds or changes, each sent as a message."""
    work = new_run_dir(spark, "match-changes")
    table = _matches_table(spark, tables_dir, work)
    before = table.read()
    after = loads.load_matches(_t(spark, tables_dir, "match_messages"), table, run_ts, f"{work}/quarantine").rows
    return changes.publish_match_changes(before, after, ParquetTopicLog(spark, f"{work}/changes", "match-changes"), run_ts)


def replay_quarantine(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """What became of every invalid match message after its numbers were repaired."""
    work = new_run_dir(spark, "replay")
    table = _matches_table(spark, tables_dir, work)
    return replay.replay_quarantine(_t(spark, tables_dir, "match_messages"), table, run_ts, f"{work}/quarantine")


def load_standings(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The dated standings and team_metrics snapshot loaded from the standings topic."""
    work = new_run_dir(spark, "load-standings")
    result = loads.load_standings(
        _t(spark, tables_dir, "standing_messages"), f"{work}/standings", f"{work}/team_metrics",
        run_ts, f"{work}/quarantine",
    )
    return result.rows


def skip_empty_batch(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The standings load on a batch with nothing newer than the log: no writes."""
    log = _t(spark, tables_dir, "standing_messages")
    batch = log.where(F.col("timestamp") > log.select(F.max("timestamp")).scalar())
    work = new_run_dir(spark, "skip-empty")
    result = loads.load_standings(batch, f"{work}/standings", f"{work}/team_metrics", run_ts)
    return result.rows


def overwrite_table(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The matches staging table replaced by the current valid batch."""
    work = new_run_dir(spark, "staging")
    return loads.overwrite_staging(_t(spark, tables_dir, "match_messages"), f"{work}/matches_staging", run_ts)


def upsert_table(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """The staged batch applied to matches as one new table version."""
    work = new_run_dir(spark, "upsert")
    staging = loads.overwrite_staging(_t(spark, tables_dir, "match_messages"), f"{work}/matches_staging", run_ts)
    return loads.upsert_staged(staging, _matches_table(spark, tables_dir, work), run_ts)


def append_table(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """Standings with the newest snapshot carried forward to the run date."""
    work = new_run_dir(spark, "append")
    path = f"{work}/standings"
    replace_partitions(_t(spark, tables_dir, "standings"), path)
    return loads.append_carried_snapshot(spark, path, run_ts)


def publish_topic(spark, tables_dir):
    """Every stored match published to a matches topic log, read back."""
    work = new_run_dir(spark, "publish")
    log = ParquetTopicLog(spark, f"{work}/{MATCHES_TOPIC}", MATCHES_TOPIC)
    return log.publish(msg.encode_match_messages(_t(spark, tables_dir, "matches")))


def ingest_responses(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """Landed responses turned into messages on both topics."""
    work = new_run_dir(spark, "ingest")
    matches_log = ParquetTopicLog(spark, f"{work}/{MATCHES_TOPIC}", MATCHES_TOPIC)
    standings_log = ParquetTopicLog(spark, f"{work}/{STANDINGS_TOPIC}", STANDINGS_TOPIC, partitions=3)
    return ingest.ingest_responses(
        _t(spark, tables_dir, "api_responses"), matches_log, standings_log, run_ts, f"{work}/quarantine"
    )


def responses_to_matches(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """Fixture responses loaded straight into matches, without a topic."""
    work = new_run_dir(spark, "responses-to-matches")
    table = _matches_table(spark, tables_dir, work)
    return direct.responses_to_matches(
        _t(spark, tables_dir, "api_responses"), table, run_ts, f"{work}/quarantine"
    )


def build_report(spark, tables_dir):
    """The report's three datasets written to a folder."""
    work = new_run_dir(spark, "report")
    return report.build_report(spark, _t(spark, tables_dir, "standings"), _t(spark, tables_dir, "team_metrics"), work)


def daily_refresh(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """Ingest, load both topics and build the report with one run timestamp."""
    return daily.daily_refresh(spark, tables_dir, new_run_dir(spark, "daily"), run_ts)


def rebuild_snapshot_history(spark, tables_dir, run_ts=CATALOG_RUN_TS):
    """A standings snapshot for every past message day, from the standings topic."""
    work = new_run_dir(spark, "history")
    return history.rebuild_snapshot_history(valid_standing_messages(spark, tables_dir, distinct=False), f"{work}/standings", run_ts)


# -- streaming ----------------------------------------------------------------

def incremental_load(spark, tables_dir):
    """The matches table kept current by reading the matches topic as a stream."""
    work = new_run_dir(spark, "incremental")
    table = _matches_table(spark, tables_dir, work)
    return streams.incremental_load(
        spark, table_path(tables_dir, "match_messages"), table, f"{work}/checkpoint", f"{work}/quarantine"
    )


def streaming_standings_snapshot(spark, tables_dir):
    work = new_run_dir(spark, "standings-stream")
    return streams.streaming_standings_snapshot(
        spark, table_path(tables_dir, "standing_messages"), work, f"{work}/checkpoint"
    )


def streaming_violation_counts(spark, tables_dir):
    work = new_run_dir(spark, "violation-stream")
    return streams.streaming_violation_counts(
        spark, table_path(tables_dir, "match_messages"), f"{work}/counts", f"{work}/checkpoint"
    )


def streaming_message_counts(spark, tables_dir):
    work = new_run_dir(spark, "message-count-stream")
    return streams.streaming_message_counts(
        spark,
        [table_path(tables_dir, "match_messages"), table_path(tables_dir, "standing_messages")],
        f"{work}/counts",
        f"{work}/checkpoint",
    )
