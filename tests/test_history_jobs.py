"""Ratings, the team directory and the replay of quarantined messages. All records are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from matchday.operators import ratings
from matchday.operators.team_directory import build_team_directory
from matchday.plans import catalog
from matchday.schemas import MATCHES_TABLE_DDL
from tests.test_restarts import RUN_TS, log, match


def plain_ratings(rows):
    """Every match in turn, with one dictionary for all leagues."""
    rating, played, last = {}, {}, {}
    counted = [r for r in rows if r.status == "FT" and None not in (r.home_score, r.away_score) and r.home_team != r.away_team]
    for r in sorted(counted, key=lambda r: (r.match_date, r.match_id)):
        home, away = (r.country, r.league, r.home_team), (r.country, r.league, r.away_team)
        h, a = rating.get(home, 1500.0), rating.get(away, 1500.0)
        s = 1 if r.home_score > r.away_score else 0.5 if r.home_score == r.away_score else 0
        change = 20 * (s - 1 / (1 + 10 ** ((a - h) / 400)))
        rating[home], rating[away] = h + change, a - change
        for team in (home, away):
            played[team], last[team] = played.get(team, 0) + 1, r.match_date
    return {team: (pytest.approx(r, abs=1e-9), played[team], last[team]) for team, r in rating.items()}


def test_ratings_equal_a_plain_loop(spark, small_dir):
    got = {(r.country, r.league, r.team): (r.rating, r.matches, r.last_date) for r in catalog.team_elo_ratings(spark, small_dir).collect()}
    assert got == plain_ratings(spark.read.parquet(f"{small_dir}/matches.parquet").collect()) and got


def test_leagues_average_1500(spark):
    rng = random.Random(6)
    day = dt.date(2024, 1, 1)
    rows = [(i, *rng.sample("ABCDE", 2), rng.randrange(4), rng.randrange(4), "L", "X", day + dt.timedelta(i // 3), "FT", RUN_TS) for i in range(200)]
    rows += [(900, "A", "A", 1, 0, "L", "X", day, "FT", RUN_TS), (901, "A", "B", None, 0, "L", "X", day, "FT", RUN_TS), (902, "A", "F", 1, 0, "L", "X", day, "2H", RUN_TS)]
    matches = spark.createDataFrame(rows, MATCHES_TABLE_DDL)
    got = ratings.team_elo_ratings(matches).collect()
    assert len(got) == 5 and sum(r.rating for r in got) / 5 == pytest.approx(1500)
    assert sum(r.matches for r in got) == 400
    assert ratings.team_elo_ratings(matches.limit(0)).count() == 0


def test_directory_tells_renamed_and_same_named_clubs_apart(spark):
    def fixture(home, away, country="Utopia"):
        return {"fixture": {"id": 1}, "league": {"name": "Liga", "country": country}, "teams": {"home": home, "away": away}}

    def team(i, name):
        return {"id": i, "name": name}

    def landed(i, endpoint, day, *elements):
        body = json.dumps({"errors": [], "response": list(elements)})
        return (i, endpoint, 39, 2024, 200, body, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))

    table = {"league": {"name": "Liga", "country": "Utopia", "standings": [[{"team": team(1, "Vale City")}], [{"team": team(5, "Ost")}]]}}
    rows = [
        landed(1, "fixtures", 1, fixture(team(1, "Vale"), team(2, "Nord")), fixture(team("3", "No id"), team(2.5, "Half"))),
        landed(2, "standings", 3, table),
        landed(3, "fixtures", 2, fixture(team(4, "Vale"), team(2, None), "Elsewhere")),
    ]
    ddl = "response_id long, endpoint string, league_id int, season int, http_status int, body string, fetched_at timestamp"
    got = {r.team_id: r for r in build_team_directory(spark.createDataFrame(rows, ddl)).collect()}
    assert {i: (r.team, r.country, r.names) for i, r in got.items()} == {
        1: ("Vale City", "Utopia", ["Vale", "Vale City"]),
        2: (None, "Elsewhere", ["Nord"]),
        4: ("Vale", "Elsewhere", ["Vale"]),
        5: ("Ost", "Utopia", ["Ost"]),
    }
    assert got[1].last_seen - got[1].first_seen == dt.timedelta(days=2)


def changed(offset, match_id, **fields):
    key, value, *rest = match(offset)
    return (key, json.dumps(json.loads(value) | {"match_id": match_id} | fields).encode(), *rest)
