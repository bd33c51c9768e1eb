"""Jobs, approximate queries and streaming loads on the bundled tables.

Approximate results are checked against exact answers; streaming loads are
checked for restarts (a second run adds nothing) against the batch load.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchday.plans import catalog, loads
from matchday.schemas import MATCHES_TABLE_DDL
from matchday.sources.storage import VersionedTable, table_path
from matchday.streaming import loads as streams

RUN_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_distinct_matches_within_five_percent(spark, folder):
    est = {(r.country, r.league): r.est_matches for r in catalog.approx_distinct_matches(spark, folder).collect()}
    valid = catalog.valid_match_messages(spark, folder)
    exact = {(r.country, r.league): r.n for r in valid.groupBy("country", "league").agg(F.count_distinct("match_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_goal_quantiles_positions(spark, folder):
    got = {(r.country, r.league, r.season): (r.p50, r.p90) for r in catalog.approx_goal_quantiles(spark, folder).collect()}
    fin = catalog.results.finished_matches(catalog._t(spark, folder, "matches"))
    groups = {}
    for r in fin.select("country", "league", "season", (F.col("home_score") + F.col("away_score")).alias("g")).collect():
        groups.setdefault((r.country, r.league, r.season), []).append(r.g)
    assert got.keys() == groups.keys()
    for k, xs in groups.items():
        xs.sort()
        n = len(xs)
        for q, value in zip((0.5, 0.9), got[k]):
            positions = [i + 1 for i, x in enumerate(xs) if x == value]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_approx_hot_keys_meet_the_bounds(spark, folder):
    got = {r.key: r.est_records for r in catalog.approx_hot_message_keys(spark, folder).collect()}
    exact_df = catalog.topic_stats.key_counts(catalog._t(spark, folder, "match_messages"))
    exact = {r.key: r.records for r in exact_df.collect()}
    n = sum(exact.values())
    for key, count in exact.items():
        if key is None:
            continue
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_load_standings_rerun_replaces_the_date(spark, small_dir):
    work = tempfile.mkdtemp(prefix="standings-")
    log = catalog._t(spark, small_dir, "standing_messages")
    first = loads.load_standings(log, f"{work}/s", f"{work}/m", RUN_TS)
    again = loads.load_standings(log, f"{work}/s", f"{work}/m", RUN_TS)
    assert first.written == again.written == spark.read.parquet(f"{work}/s").count()
    s = spark.read.parquet(f"{work}/s").select("computed_date", "ingested_at").distinct().collect()
    m = spark.read.parquet(f"{work}/m").select("computed_date", "created_at").distinct().collect()
    assert len(s) == len(m) == 1 and tuple(s[0]) == tuple(m[0])
    assert "form" not in spark.read.parquet(f"{work}/s").columns


def test_empty_batch_writes_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="empty-")
    log = catalog._t(spark, small_dir, "standing_messages").limit(0)
    result = loads.load_standings(log, f"{work}/s", f"{work}/m", RUN_TS)
    assert result.written == 0 and result.rows.count() == 0
    assert not os.path.exists(f"{work}/s")


def _split_log(source: str, parts: int) -> list[str]:
    """Copy a topic log into several files, ordered by offset, in a new folder."""
    table = pq.read_table(source).sort_by([("offset", "ascending"), ("partition", "ascending")])
    folder = tempfile.mkdtemp(prefix="log-")
    files = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def test_incremental_load_restarts_and_matches_batch(spark, small_dir):
    folder, files = _split_log(table_path(small_dir, "match_messages"), 4)
    work = tempfile.mkdtemp(prefix="incremental-")
    table = VersionedTable(spark, f"{work}/matches", MATCHES_TABLE_DDL, "match_id").adopt(table_path(small_dir, "matches"))
    staged = tempfile.mkdtemp(prefix="staged-")
    # First run sees half of the files, the second run the rest.
    for f in files[:2]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    streams.incremental_load(spark, staged, table, f"{work}/cp", max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    result = streams.incremental_load(spark, staged, table, f"{work}/cp", max_files_per_trigger=1)
    versions = table.current_version()[0]
    again = streams.incremental_load(spark, staged, table, f"{work}/cp", max_files_per_trigger=1)
    assert table.current_version()[0] == versions
    batch = catalog.load_matches(spark, small_dir)
    cols = ["match_id", "home_score", "away_score", "status"]
    assert sorted(result.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert sorted(again.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_streaming_counts_equal_batch_counts(spark, small_dir):
    folder, _ = _split_log(table_path(small_dir, "match_messages"), 3)
    work = tempfile.mkdtemp(prefix="counts-")
    got = streams.streaming_violation_counts(spark, folder, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    got = {r.rule: r.records for r in got.collect()}
    checked = catalog.quality.with_match_violations(catalog.msg.decode_match_log(catalog._t(spark, small_dir, "match_messages")))
    want = {r.rule: r.records for r in catalog.quality.rule_counts(checked).collect()}
    assert got == want
    again = streams.streaming_violation_counts(spark, folder, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    assert {r.rule: r.records for r in again.collect()} == want


def test_streaming_message_counts_equal_distinct_records(spark, small_dir):
    work = tempfile.mkdtemp(prefix="msgcounts-")
    paths = [table_path(small_dir, "match_messages"), table_path(small_dir, "standing_messages")]
    got = streams.streaming_message_counts(spark, paths, f"{work}/out", f"{work}/cp")
    total = sum(r.records for r in got.collect())
    exact = sum(catalog._t(spark, small_dir, n).dropDuplicates(["topic", "partition", "offset"]).count()
                for n in ("match_messages", "standing_messages"))
    assert total == exact


def test_streaming_snapshot_equals_batch_dedup(spark, small_dir):
    folder, _ = _split_log(table_path(small_dir, "standing_messages"), 3)
    work = tempfile.mkdtemp(prefix="snap-")
    got = streams.streaming_standings_snapshot(spark, folder, work, f"{work}/cp", max_files_per_trigger=1)
    want = catalog.compute_team_metrics(spark, small_dir)
    key = ["country", "league", "season", "team", "win_rate"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())
