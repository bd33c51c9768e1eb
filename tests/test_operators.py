"""Operator behaviour on small rows built here, including odd ones.

All team names, scores and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from matchday.operators import messages, quality, reports
from matchday.operators.ordering import chunked_previous, chunked_running_max, with_global_position
from matchday.operators.standings import with_team_metrics
from matchday.schemas import MATCHES_TABLE_DDL, TOPIC_LOG_DDL

RUN_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _log(spark, values, topic="matches-raw"):
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), topic, p, o,
         dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
        for (k, v, p, o) in values
    ]
    return spark.createDataFrame(rows, TOPIC_LOG_DDL)


def _match(mid, hs, as_, date="2024-01-01", status="FT", home="Alpha FC", away="Beta FC"):
    return json.dumps({"match_id": mid, "home_team": home, "away_team": away, "home_score": hs,
                       "away_score": as_, "league": "Test League", "country": "Testland",
                       "match_date": date, "status": status})


def test_decode_flags_wrong_types_and_keeps_other_fields(spark):
    log = _log(spark, [
        ("1", _match(1, 2, 1), 0, 0),
        ("2", _match(2, "2", 1), 0, 1),
        ("3", _match(3, 2.5, 1), 0, 2),
        ("4", _match(3_000_000_000, 1, 1), 0, 3),
        ("5", "", 0, 4),
        (None, None, 0, 5),
        ("6", "[1, 2]", 0, 6),
        ("7", '{"match_id": 7, "home_team"', 0, 7),
        ("8", _match(8, None, None), 0, 8),
        ("8", _match(8, None, None), 0, 8),
    ])
    out = {r.offset: r for r in messages.decode_matches(log).collect()}
    assert len(out) == 9
    assert out[0].home_score == 2 and not out[0].corrupt
    assert out[1].home_score is None and out[1].away_score == 1 and out[1].corrupt
    assert out[2].home_score is None and out[2].corrupt
    assert out[3].match_id is None and out[3].home_team == "Alpha FC" and out[3].corrupt
    for o in (4, 5, 6, 7):
        assert out[o].corrupt and out[o].match_id is None and out[o].home_team is None
    assert out[8].home_score is None and not out[8].corrupt


def test_validation_rules_sorted_and_named(spark):
    long_name = "X" * 101
    log = _log(spark, [
        ("1", _match(1, None, None), 0, 0),
        ("2", _match(2, 1, 0, date="2024-02-30", home=long_name), 0, 1),
        ("3", _match(3, 1, 0, date="2024"), 0, 2),
        ("4", json.dumps({"match_id": 4}), 0, 3),
    ])
    checked = quality.with_match_violations(messages.decode_match_log(log))
    got = {r.offset: r.violations for r in checked.collect()}
    assert got[0] == []
    assert got[1] == ["home_team_too_long", "match_date_invalid"]
    assert got[2] == ["match_date_invalid"]
    assert got[3] == sorted(["away_team_null", "country_null", "home_team_null", "league_null",
                             "match_date_null", "status_null"])


def test_encode_then_decode_is_identity(spark):
    stored = spark.createDataFrame(
        [(5, "Zeta é FC", "Eta FC", None, 2, "Líga", "Testland", dt.date(2024, 2, 29), "AWD",
          dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))],
        MATCHES_TABLE_DDL,
    )
    enc = messages.encode_match_messages(stored)
    as_log = enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("matches-raw").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = messages.decode_matches(as_log).first()
    assert not back.corrupt
    assert (back.match_id, back.home_team, back.home_score, back.away_score, back.match_date, back.status) == (
        5, "Zeta é FC", None, 2, "2024-02-29", "AWD")
    assert json.loads(enc.first().value)["home_score"] is None


def test_form_points_and_labels(spark):
    df = spark.createDataFrame([("WWDLW",), ("WD",), (None,), ("",), ("w?L",), ("WDLWDLW",)], "form_last5 string")
    pts = {r.form_last5: r.points for r in reports.form_points_table(df).collect()}
    labels = {r.form_last5: r.labels for r in reports.form_labels_table(df).collect()}
    assert pts["WWDLW"] == [3, 3, 1, 0, 3]
    assert pts["WD"] == [3, 1, 0, 0, 0] and labels["WD"] == ["W", "D", "-", "-", "-"]
    assert pts[None] == [0] * 5 and labels[None] == ["-"] * 5 and labels[""] == ["-"] * 5
    assert pts["w?L"] == [0] * 5 and labels["w?L"] == ["w", "?", "L", "-", "-"]
    assert pts["WDLWDLW"] == [3, 1, 0, 3, 1]


def test_team_metrics_null_for_zero_matches(spark):
    df = spark.createDataFrame([(3, 4, 1, 10, 12, "DDLWD"), (0, 0, 0, 0, 0, None)],
                               "wins int, draws int, losses int, goals_for int, goals_against int, form string")
    rows = with_team_metrics(df).collect()
    assert rows[0].total_matches == 8 and rows[0].win_rate == 0.375
    assert rows[0].avg_goals_scored == 1.25 and rows[0].avg_goals_conceded == 1.5
    assert rows[1].total_matches == 0 and rows[1].win_rate is None and rows[1].avg_goals_scored is None


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, ep, 39, 2024, st, body, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) for i, (ep, st, body) in enumerate(rows)],
        "response_id bigint, endpoint string, league_id int, season int, http_status int, body string, fetched_at timestamp",
    )


def test_chunked_helpers_equal_plain_windows(spark):
    from pyspark.sql import Window

    rows = [(k, o, (o * 7919) % 100) for k in ("hot", "a", "b") for o in range(0, 300 if k == "hot" else 20, 3)]
    df = spark.createDataFrame(rows, "k string, offset long, v int").withColumn("partition", F.lit(0))
    small = chunked_previous(df, "k", ["offset", "partition"], ["v"], chunk=8)
    w = Window.partitionBy("k").orderBy("offset")
    plain = df.withColumn("prev_v", F.lag("v").over(w))
    assert sorted((r.k, r.offset, r.prev_v) for r in small.collect()) == sorted(
        (r.k, r.offset, r.prev_v) for r in plain.collect())
    run = chunked_running_max(df, ["k"], "offset", "v", "m", chunk=8)
    plain_max = df.withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted((r.k, r.offset, r.m) for r in run.collect()) == sorted(
        (r.k, r.offset, r.m) for r in plain_max.collect())


def test_global_position_is_a_total_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 37) % 101).alias("x"), F.col("id"))
    ranked = with_global_position(df, [F.col("x").desc(), F.col("id").asc()], partitions=5).collect()
    expected = sorted(((r.x, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    by_pos = [(r.x, r.id) for r in sorted(ranked, key=lambda r: r.position)]
    assert by_pos == expected and sorted(r.position for r in ranked) == list(range(1, 501))
