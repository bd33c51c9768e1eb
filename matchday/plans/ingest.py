"""Responses to topic messages.

Landed responses of the configured leagues and season are triaged; usable
responses that carry rows are flattened.  Fixture records are checked
before publishing (records failing a rule go to quarantine, not to the
topic), then both record kinds are serialised as keyed JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.config import CONFIGURED_LEAGUES, CONFIGURED_SEASON, MATCHES_TOPIC, STANDINGS_TOPIC
from matchday.operators.messages import encode_standing_records
from matchday.operators.responses import (
    filter_scope,
    flatten_fixture_records,
    flatten_standing_records,
    kept_responses,
    validate_match_records,
)
from matchday.schemas import MATCH_FIELDS
from matchday.sources.storage import replace_partitions, write_once
from matchday.sources.topics import KafkaTopic, ParquetTopicLog

MESSAGE_COLUMNS = ["response_id", "position", "topic", "key", "value"]


def fixture_records_checked(responses: DataFrame, leagues=CONFIGURED_LEAGUES, season=CONFIGURED_SEASON) -> DataFrame:
    kept = kept_responses(filter_scope(responses, leagues, season))
    return validate_match_records(flatten_fixture_records(kept))


def match_messages_from_records(records: DataFrame) -> DataFrame:
    """A message for each valid record; an invalid one has its ``violations`` and no key or value."""
    valid = F.size("violations") == 0
    value = F.to_json(F.struct(*[F.col(n) for n, _ in MATCH_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(
        "response_id", "position", F.lit(MATCHES_TOPIC).alias("topic"),
        F.when(valid, F.col("match_id").cast("string")).alias("key"), F.when(valid, value).alias("value"), "violations",
    )


def standing_messages(responses: DataFrame, leagues=CONFIGURED_LEAGUES, season=CONFIGURED_SEASON) -> DataFrame:
    kept = kept_responses(filter_scope(responses, leagues, season))
    enc = encode_standing_records(flatten_standing_records(kept))
    return enc.select("response_id", "position", F.lit(STANDINGS_TOPIC).alias("topic"), "key", "value")


def ingest_messages(responses: DataFrame, leagues=CONFIGURED_LEAGUES, season=CONFIGURED_SEASON) -> DataFrame:
    """The messages of both topics, with the rejected records among them told by their ``violations``."""
    matches = match_messages_from_records(fixture_records_checked(responses, leagues, season))
    standings = standing_messages(responses, leagues, season).withColumn("violations", F.expr("cast(array() as array<string>)"))
    return matches.unionByName(standings)


def ingest_responses(
    responses: DataFrame,
    matches_log: ParquetTopicLog | KafkaTopic,
    standings_log: ParquetTopicLog | KafkaTopic,
    run_ts,
    quarantine_path: str | None = None,
    leagues=CONFIGURED_LEAGUES,
    season=CONFIGURED_SEASON,
) -> DataFrame:
    """Publish the messages of the landed responses to both topics.

    Returns the produced messages (``response_id, position, topic, key,
    value``).
    """
    # Written once, so that no body is parsed again for the other topic, the quarantine or the result.
    checked = write_once(ingest_messages(responses, leagues, season), "ingested-messages")
    messages = checked.where(F.size("violations") == 0)
    if quarantine_path is not None:
        quarantined = checked.where(F.size("violations") > 0).select("response_id", "position", "violations")
        run_id = run_ts.strftime("%Y%m%dT%H%M%S")
        replace_partitions(quarantined.withColumn("run_id", F.lit(run_id)), quarantine_path, "run_id")
    for log in (matches_log, standings_log):
        log.publish(messages.where(F.col("topic") == log.topic).select("key", "value"), run_ts)
    return messages.select(*MESSAGE_COLUMNS)
