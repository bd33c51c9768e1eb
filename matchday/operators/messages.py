"""Message encoding and decoding for the two topics.

Decoding keeps the record identity (``topic, partition, offset``), the
producer ``timestamp`` and the raw ``key`` and ``value`` next to the typed
fields, so validation, quarantine and ordering work on one frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.json_fields import decode_record, is_corrupt, record_field
from matchday.operators.sql_common import DECODED_MATCHES, DECODED_STANDINGS
from matchday.schemas import MATCH_FIELDS, STANDING_FIELDS, names
from matchday.sources.topics import distinct_records

MATCH_DECODED_COLUMNS = ["partition", "offset", *names(MATCH_FIELDS), "corrupt"]
STANDING_DECODED_COLUMNS = ["partition", "offset", *names(STANDING_FIELDS), "corrupt"]


def _decode(log: DataFrame, fields, distinct: bool) -> DataFrame:
    records = distinct_records(log) if distinct else log
    text = F.col("value").cast("string")
    record = decode_record(text, fields)
    # Parse once into a struct column.  The one-element ``inline`` keeps
    # later filters on the decoded fields above the parse, so the optimizer
    # cannot copy the parse into each condition that reads a field.
    parsed = records.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        F.inline(F.array(F.struct(record.alias("_record")))),
    )
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        *[record_field(F.col("_record"), name).alias(name) for name, _ in fields],
        is_corrupt(F.col("_record")).alias("corrupt"),
    )


def decode_match_log(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Matches-topic records with the nine typed match fields and ``corrupt``.

    With ``distinct=False`` landed copies are kept; callers that only take
    the newest message per key can skip the de-duplication shuffle.
    """
    return _decode(log, MATCH_FIELDS, distinct)


def decode_standing_log(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Standings-topic records with the thirteen typed fields and ``corrupt``."""
    return _decode(log, STANDING_FIELDS, distinct)


def decode_matches(log: DataFrame) -> DataFrame:
    return decode_match_log(log).select(*MATCH_DECODED_COLUMNS)


def decode_standings(log: DataFrame) -> DataFrame:
    return decode_standing_log(log).select(*STANDING_DECODED_COLUMNS)


def _json_object(fields) -> F.Column:
    return F.to_json(
        F.struct(*[F.col(name) for name, _ in fields]), {"ignoreNullFields": "false"}
    )


def encode_match_messages(matches: DataFrame) -> DataFrame:
    """Stored matches as keyed JSON messages; null columns written as null.

    The key is the match id as decimal text; ``match_date`` is written as
    ``yyyy-MM-dd`` text, as on the topic.
    """
    typed = matches.select(
        F.col("match_id").cast("bigint").alias("_id"),
        *[
            (F.date_format("match_date", "yyyy-MM-dd") if name == "match_date" else F.col(name)).alias(name)
            for name, _ in MATCH_FIELDS
        ],
    )
    return typed.select(
        F.col("_id").alias("match_id"),
        F.col("_id").cast("string").alias("key"),
        _json_object(MATCH_FIELDS).alias("value"),
    )


def encode_standing_records(standings: DataFrame) -> DataFrame:
    """Standing records as keyed JSON messages: key is the team name as sent."""
    return standings.select(
        "*",
        F.col("team").alias("key"),
        _json_object(STANDING_FIELDS).alias("value"),
    )


# Reference SQL (DuckDB over the stored tables) of the decoding queries.

DECODE_MATCHES_SQL = f"""WITH {DECODED_MATCHES}
SELECT "partition", "offset", match_id, home_team, away_team, home_score, away_score,
       league, country, match_date, status, corrupt
FROM dec"""

DECODE_STANDINGS_SQL = f"""WITH {DECODED_STANDINGS}
SELECT "partition", "offset", team, league, country, rank, points, wins, draws, losses,
       goals_for, goals_against, goal_diff, season, form, corrupt
FROM dec"""

SCAN_TOPIC_SQL = """SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN "key" IS NOT NULL THEN decode("key") END AS "key",
       CASE WHEN "value" IS NOT NULL THEN decode("value") END AS "value",
       "timestamp"
FROM match_messages"""
