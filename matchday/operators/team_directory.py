"""A directory of teams by the feed's own team id.

Names change and clubs of different countries share them; the id stays.  Every fixture and every
standings row that names a team is a mention of it at the time its response was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.json_fields import json_string, json_whole_number, json_text, variant_at
from matchday.operators.responses import kept_responses


def _elements(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def team_mentions(responses: DataFrame) -> DataFrame:
    """``team_id, team, league, country, fetched_at, response_id`` for each team named in a usable response."""
    elements = kept_responses(responses).select(
        "response_id", "fetched_at", "endpoint", F.explode(_elements(F.col("_body"), "$.response")).alias("_e")
    )
    e = F.col("_e")
    groups = F.transform(_elements(e, "$.league.standings"), lambda group: F.coalesce(_elements(group, "$"), F.array()))
    ranked = F.transform(F.flatten(groups), lambda row: variant_at(row, "$.team"))
    playing = F.array(variant_at(e, "$.teams.home"), variant_at(e, "$.teams.away"))
    teams = F.when(F.col("endpoint") == "fixtures", playing).when(F.col("endpoint") == "standings", ranked)
    named = elements.select(
        "response_id", "fetched_at", json_text(e, "$.league.name").alias("league"), json_text(e, "$.league.country").alias("country"),
        F.explode(teams).alias("_t"),
    )
    t = F.col("_t")
    mentions = named.select(
        json_whole_number(t, "$.id").alias("team_id"), json_string(t, "$.name").alias("team"), "league", "country", "fetched_at", "response_id"
    )
    return mentions.where("team_id is not null")


def build_team_directory(responses: DataFrame) -> DataFrame:
    """One row per team id: its newest name, league and country, all its names, and when it was seen.

    Of mentions fetched at once the one of the greatest ``response_id`` counts, then the first by name,
    league and country.
    """
    described = [c for name in ("team", "league", "country") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    newest = F.struct((-F.unix_micros("fetched_at")).alias("age"), (-F.col("response_id")).alias("response"), *described)
    teams = team_mentions(responses).groupBy("team_id").agg(
        F.min(newest).alias("newest"),
        F.array_sort(F.collect_set("team")).alias("names"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return teams.select("team_id", "newest.team", "newest.league", "newest.country", "names", "first_seen", "last_seen")
