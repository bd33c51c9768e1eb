"""Loads of clean, invalid and late batches, restarts and reruns. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from matchday.operators import messages, quality
from matchday.operators.quality import ValidationError
from matchday.plans import catalog, changes, history, loads
from matchday.schemas import MATCHES_TABLE_DDL, STANDINGS_TABLE_DDL, TOPIC_LOG_DDL
from matchday.sources.storage import VersionedTable, replace_partitions
from matchday.sources.topics import ParquetTopicLog
from matchday.streaming import loads as streams

RUN_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def match(offset, match_id=1, score=0, value=None):
    body = {"match_id": match_id, "home_team": "Nordhavn", "away_team": "Vale", "home_score": score, "away_score": 0,
            "league": "Liga", "country": "Utopia", "match_date": "2025-05-01", "status": "FT"}
    return (str(match_id).encode(), (value or json.dumps(body)).encode(), "matches-raw", 0, offset, RUN_TS)


def standing(offset, team="Vale", value=None):
    body = {"team": team, "league": "Liga", "country": "Utopia", "rank": 1, "points": 3, "wins": 1, "draws": 0, "losses": 0,
            "goals_for": 2, "goals_against": 1, "goal_diff": 1, "season": 2024, "form": "W"}
    return (team.encode(), (value or json.dumps(body)).encode(), "standings-raw", 0, offset, RUN_TS)


def log(spark, *rows):
    return spark.createDataFrame(list(rows), TOPIC_LOG_DDL)


def folder():
    return tempfile.mkdtemp(prefix="restarts-")


@pytest.mark.parametrize(("rows", "written", "bad"), [([match(1), match(2, 2)], 2, 0), ([match(1, value="{")], 0, 1), ([], 0, 0)])
def test_match_batches_of_any_kind_load(spark, rows, written, bad):
    work = folder()
    table = VersionedTable(spark, f"{work}/matches", MATCHES_TABLE_DDL, "match_id")
    result = loads.load_matches(log(spark, *rows), table, RUN_TS, f"{work}/quarantine")
    assert (result.written, result.quarantined) == (written, bad)


@pytest.mark.parametrize(("rows", "written", "bad"), [([standing(1), standing(2, "Ost")], 2, 0), ([standing(1, value="{")], 0, 1)])
def test_standing_batches_of_any_kind_load(spark, rows, written, bad):
    work = folder()
    result = loads.load_standings(log(spark, *rows), f"{work}/s", f"{work}/m", RUN_TS, f"{work}/quarantine")
    assert (result.written, result.quarantined, result.rows.count()) == (written, bad, written)


def test_a_strict_load_fails_on_an_invalid_message(spark):
    table = VersionedTable(spark, folder(), MATCHES_TABLE_DDL, "match_id")
    with pytest.raises(ValidationError, match="corrupt=1"):
        loads.load_matches(log(spark, match(1), match(2, value="{")), table, RUN_TS, on_invalid="fail")
    assert table.current_version() is None


def test_late_files_and_new_checkpoints_keep_the_newest_message(spark):
    work = folder()
    table = VersionedTable(spark, f"{work}/matches", MATCHES_TABLE_DDL, "match_id")

    def arrive(checkpoint, *rows):
        log(spark, *rows).coalesce(1).write.mode("append").parquet(f"{work}/log")
        result = streams.incremental_load(spark, f"{work}/log", table, f"{work}/{checkpoint}", f"{work}/quarantine")
        return {r.match_id: r.home_score for r in result.collect()}

    assert arrive("a", match(10, score=5), match(11, value="{")) == {1: 5}
    assert arrive("a", match(3, score=1), match(4, value="{")) == {1: 5}
    assert arrive("b", match(12, 2, 7)) == {1: 5, 2: 7}
    assert arrive("b", match(13, score=6)) == {1: 6, 2: 7}
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert {r.offset for r in quarantined.collect()} == {4, 11}


def test_a_stopped_snapshot_batch_is_repeated(spark, monkeypatch):
    work = folder()
    log(spark, standing(1)).write.parquet(f"{work}/log")
    write, calls = streams.replace_partitions, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped between the two tables")
        write(*args)

    monkeypatch.setattr(streams, "replace_partitions", fail_once)
    with pytest.raises(Exception, match="stopped between"):
        streams.streaming_standings_snapshot(spark, f"{work}/log", work, f"{work}/checkpoint")
    rows = streams.streaming_standings_snapshot(spark, f"{work}/log", work, f"{work}/checkpoint").collect()
    assert [r.team for r in rows] == ["Vale"] and spark.read.parquet(f"{work}/team_metrics").count() == 1


def test_carried_snapshot_uses_the_utc_day(spark):
    path = f"{folder()}/standings"
    row = ("Vale", "Liga", "Utopia", 1, 3, 1, 0, 0, 2, 1, 1, 2024, dt.date(2025, 6, 30), RUN_TS)
    replace_partitions(spark.createDataFrame([row], STANDINGS_TABLE_DDL), path)
    east = dt.datetime(2025, 7, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=5)))  # still June 30 in UTC
    (kept,) = loads.append_carried_snapshot(spark, path, east).select("computed_date", F.unix_seconds("ingested_at")).collect()
    assert tuple(kept) == (dt.date(2025, 6, 30), int(RUN_TS.timestamp()))


def test_published_messages_carry_the_publish_time(spark, small_dir):
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    rows = catalog.publish_topic(spark, small_dir).select(F.unix_seconds("timestamp").alias("t"), "offset").collect()
    assert min(r.t for r in rows) >= int(before) and len({r.offset for r in rows}) == len(rows)


def test_a_daily_rerun_replaces_its_own_date(spark, small_dir):
    newest = catalog.latest_snapshot_date(spark, small_dir).collect()[0]
    day = next(v for v in newest if isinstance(v, dt.date))
    stored = {r.step: r.rows for r in catalog.daily_refresh(spark, small_dir, dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)).collect()}
    assert stored["report:league_table"] == stored["load_standings"]
    assert stored["report:top_scoring_teams"] == 10 and stored["ingest_responses"] > 0


def test_a_batch_leaves_the_files_of_other_parts(spark):
    table = VersionedTable(spark, f"{folder()}/matches", MATCHES_TABLE_DDL, "match_id", parts=8)
    loads.load_matches(log(spark, *[match(i, i) for i in range(40)]), table, RUN_TS)
    before = table.folders()
    assert len(before) == 8 and all(before)
    result = loads.load_matches(log(spark, match(50, 7, score=3), match(51, 100)), table, RUN_TS)
    after = table.folders()
    assert 1 <= sum(a != b for a, b in zip(before, after)) <= 2
    assert {r.match_id: r.home_score for r in result.rows.collect()} == {i: 3 * (i == 7) for i in [*range(40), 100]}


def test_a_whole_table_is_split_by_its_first_batch(spark):
    table = VersionedTable(spark, f"{folder()}/matches", MATCHES_TABLE_DDL, "match_id", parts=4)
    loads.load_matches(log(spark, match(1), match(2, 2)), table, RUN_TS)
    whole = VersionedTable(spark, f"{folder()}/copy", MATCHES_TABLE_DDL, "match_id", parts=4)
    whole.commit(table.read())
    assert len(whole.folders()) == 1
    loads.load_matches(log(spark, match(3, 2, score=4)), whole, RUN_TS)
    assert len(whole.folders()) == 4 and {r.match_id: r.home_score for r in whole.read().collect()} == {1: 0, 2: 4}


def test_late_copies_count_once_and_state_grows_by_blocks(spark):
    work = folder()

    def arrive(*rows):
        log(spark, *rows).coalesce(1).write.mode("append").parquet(f"{work}/log")
        return [r.records for r in streams.streaming_message_counts(spark, [f"{work}/log"], f"{work}/out", f"{work}/state").collect()]

    assert arrive(*[match(i) for i in range(300)], match(5)) == [300]
    assert arrive(match(7), match(299), match(300), match(40_000)) == [302]
    assert streams.seen_offsets(spark.read.parquet(f"{work}/log")).count() == 2


def test_empty_tables_get_empty_snapshots(spark):
    path = f"{folder()}/standings"
    replace_partitions(spark.createDataFrame([], STANDINGS_TABLE_DDL), path)
    assert loads.append_carried_snapshot(spark, path, RUN_TS).count() == 0
    checked = quality.with_standing_violations(messages.decode_standing_log(log(spark)))
    assert history.rebuild_snapshot_history(quality.valid_rows(checked), f"{folder()}/history", RUN_TS).count() == 0


def test_an_empty_batch_has_the_usual_columns(spark, small_dir):
    empty = catalog.skip_empty_batch(spark, small_dir)
    assert empty.count() == 0 and len(empty.columns) == 18 and empty.columns == catalog.load_standings(spark, small_dir).columns


def test_a_repeated_load_publishes_no_change(spark):
    work = folder()
    table = VersionedTable(spark, f"{work}/matches", MATCHES_TABLE_DDL, "match_id")
    topic = ParquetTopicLog(spark, f"{work}/changes", "match-changes")

    def load(*rows):
        before = table.read()
        after = loads.load_matches(log(spark, *rows), table, RUN_TS).rows
        return {r.match_id: (r.change, r.prev_home_score, r.home_score) for r in changes.publish_match_changes(before, after, topic, RUN_TS).collect()}

    assert load(match(1), match(2, 2)) == {1: ("insert", None, 0), 2: ("insert", None, 0)}
    assert load(match(1), match(2, 2)) == {}
    assert load(match(3, score=1), match(4, score=2)) == {1: ("update", 0, 2)}
    assert [r.key for r in topic.read().collect()].count(b"1") == 2
