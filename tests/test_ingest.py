"""Messages and report rows compared with hand-written ones. All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
from matchday.plans import ingest, report
from matchday.schemas import STANDINGS_TABLE_DDL, TEAM_METRICS_TABLE_DDL
from matchday.sources.topics import ParquetTopicLog
from tests.test_restarts import RUN_TS, folder

DDL = "response_id long, endpoint string, league_id int, season int, http_status int, body string, fetched_at timestamp"
LEAGUE = {"id": 39, "name": "Liga", "country": "Utopia", "season": 2024}


def fixture(match_id, home, goals):
    return {
        "fixture": {"id": match_id, "date": "2025-05-01T23:30:00-05:00", "status": {"short": "FT"}}, "league": LEAGUE,
        "teams": {"home": {"id": 1, "name": home}, "away": {"id": 2, "name": "Vale"}}, "goals": {"home": goals, "away": 1},
    }


def standing(team, **more):
    played = {"win": 2, "draw": 1, "lose": 0, "goals": {"for": 5, "against": 2}}
    return {"rank": 1, "team": {"id": 1, "name": team}, "points": 7, "goalsDiff": 3, "all": played, **more}


def landed(spark):
    bodies = [
        ("fixtures", 39, [fixture(123, "Nordhavn", None), fixture(124, None, 2), fixture("125", "Ost", 2)]),
        ("standings", 39, [{"league": LEAGUE | {"standings": [[standing("Arsenal", form="WDW"), standing("Ünder")], [standing("Second group")]]}}]),
        ("fixtures", 999, [fixture(500, "Elsewhere", 1)]),
    ]
    rows = [(i, e, league, 2024, 200, json.dumps({"errors": [], "response": r}), RUN_TS) for i, (e, league, r) in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, DDL)


MATCH = {
    "match_id": 123, "home_team": "Nordhavn", "away_team": "Vale", "home_score": 0, "away_score": 1,
    "league": "Liga", "country": "Utopia", "match_date": "2025-05-01", "status": "FT",
}
STANDING = {
    "team": "Arsenal", "league": "Liga", "country": "Utopia", "rank": 1, "points": 7, "wins": 2, "draws": 1, "losses": 0,
    "goals_for": 5, "goals_against": 2, "goal_diff": 3, "season": 2024, "form": "WDW",
}


def test_both_topics_get_the_expected_messages(spark):
    work = folder()
    logs = [ParquetTopicLog(spark, f"{work}/{topic}", topic) for topic in ("matches-raw", "standings-raw")]
    produced = ingest.ingest_responses(landed(spark), *logs, RUN_TS, f"{work}/quarantine").collect()
    assert sorted((r.response_id, r.position, r.topic) for r in produced) == [(1, 0, "matches-raw"), (2, 0, "standings-raw"), (2, 1, "standings-raw")]
    matches, standings = ({r.key.decode(): json.loads(r.value) for r in log.read().collect()} for log in logs)
    assert matches == {"123": MATCH}
    assert standings == {"Arsenal": STANDING, "Ünder": STANDING | {"team": "Ünder", "form": ""}}
    rejected = {r.position: r.violations for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert set(rejected) == {1, 2} and all(rejected.values())


def test_the_report_holds_its_three_datasets(spark):
    day = dt.date(2025, 6, 30)
    standings = [(team, "Liga", "Utopia", i, 9 - i, 1, 0, 0, 2, 1, 1, 2024, day, RUN_TS) for i, team in enumerate(["Ost", "Vale"], 1)]
    metrics = [(team, "Liga", "WD", 0.5, goals, 1.0, 2, day, RUN_TS) for team, goals in [("Ost", 1.0), ("Vale", 3.0)]]
    work = folder()
    tables = spark.createDataFrame(standings, STANDINGS_TABLE_DDL), spark.createDataFrame(metrics, TEAM_METRICS_TABLE_DDL)
    counts = {r.dataset: r.rows for r in report.build_report(spark, *tables, work).collect()}
    assert counts == {"league_table": 2, "top_scoring_teams": 2, "form_grid": 10}
    written = {name: spark.read.parquet(f"{work}/{name}").collect() for name in counts}
    assert [r.team for r in sorted(written["league_table"], key=lambda r: -r.points)] == ["Ost", "Vale"]
    assert {r.team for r in written["top_scoring_teams"]} == {"Ost", "Vale"}
    assert {r.team for r in written["form_grid"]} == {"Ost", "Vale"}
