"""Elo ratings: team strength from the full history of results, one match after another.

A match changes the ratings that the next one starts from, so a league is read in order.  Spark
brings each league's matches together, sorted; a task then folds them as they pass and holds only
the ratings of the league at hand, however long its history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = 1500.0
STEP = 20.0
SCALE = 400.0

RATINGS = pa.schema([
    ("country", pa.string()), ("league", pa.string()), ("team", pa.string()),
    ("rating", pa.float64()), ("matches", pa.int64()), ("last_date", pa.date32()),
])


def rate_league(teams: dict[str, list], home: str, away: str, score: float, date) -> None:
    """Apply one match to ``[rating, matches, last_date]`` of its two teams; ``score`` is 1, 0.5 or 0."""
    h, a = (teams.setdefault(team, [START, 0, date]) for team in (home, away))
    gain = STEP * (score - 1 / (1 + 10 ** ((a[0] - h[0]) / SCALE)))
    h[:] = h[0] + gain, h[1] + 1, date
    a[:] = a[0] - gain, a[1] + 1, date


def team_elo_ratings(matches: DataFrame) -> DataFrame:
    """Each team's rating in its league after its last match.

    Finished matches of two different teams with both scores count, all seasons of a league together,
    by date and then id.  What one team gains the other loses, so every league averages 1500.
    """
    counted = matches.where((F.col("status") == "FT") & (F.col("home_team") != F.col("away_team")))
    difference = F.signum(F.col("home_score") - F.col("away_score"))
    results = counted.select(
        "country", "league", "match_date", "match_id", "home_team", "away_team", ((difference + 1) / 2).alias("score")
    ).where("score is not null")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league, teams = None, {}

        def rated() -> pa.RecordBatch:
            rows = [(*league, team, *state) for team, state in teams.items()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RATINGS.types)], schema=RATINGS)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("country", "league", "home_team", "away_team", "score", "match_date"))
            for country, name, home, away, score, date in zip(*columns):
                if (country, name) != league:
                    if teams:
                        yield rated()
                    league, teams = (country, name), {}
                rate_league(teams, home, away, score, date)
        if teams:
            yield rated()

    ordered = results.repartition("country", "league").sortWithinPartitions("country", "league", "match_date", "match_id")
    schema = "country string, league string, team string, rating double, matches long, last_date date"
    return ordered.mapInArrow(fold, schema)
