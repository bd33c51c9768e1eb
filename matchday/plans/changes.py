"""Publish what a load changed, so that consumers can follow the stored matches without reading them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.sql_common import DEDUP_MATCHES, MERGED_MATCHES
from matchday.schemas import MATCHES_TABLE_COLUMNS, MERGE_UPDATED
from matchday.sources.storage import write_once
from matchday.sources.topics import KafkaTopic, ParquetTopicLog


def match_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """New matches, and those whose scores or status differ, with the values they had ``before``."""
    old = before.select("match_id", F.lit(True).alias("_known"), *(F.col(c).alias(f"prev_{c}") for c in MERGE_UPDATED))
    both = after.join(old, "match_id", "left")
    same = F.lit(True)
    for c in MERGE_UPDATED:
        same &= F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    change = F.when(F.col("_known").isNull(), "insert").when(~same, "update")
    return both.withColumn("change", change).where("change is not null").select(
        "match_id", "change", *(f"prev_{c}" for c in MERGE_UPDATED), *MATCHES_TABLE_COLUMNS[1:-1]
    )


def publish_match_changes(before: DataFrame, after: DataFrame, topic: ParquetTopicLog | KafkaTopic, run_ts) -> DataFrame:
    """Send one message for each change, keyed by match id, and return the changes."""
    changes = write_once(match_changes(before, after), "match-changes")
    value = F.to_json(F.struct(*changes.columns), {"ignoreNullFields": "false"})
    topic.publish(changes.select(F.col("match_id").cast("string").alias("key"), value.alias("value")), run_ts)
    return changes


# Reference SQL (DuckDB over the stored tables).
PUBLISH_MATCH_CHANGES_SQL = f"""WITH {DEDUP_MATCHES}, {MERGED_MATCHES}
SELECT n.match_id, CASE WHEN o.match_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.home_score AS prev_home_score, o.away_score AS prev_away_score, o.status AS prev_status,
       n.home_team, n.away_team, n.home_score, n.away_score, n.league, n.country, n.match_date, n.status
FROM merged n LEFT JOIN matches o ON o.match_id = n.match_id
WHERE o.match_id IS NULL OR (n.home_score, n.away_score, n.status) IS DISTINCT FROM (o.home_score, o.away_score, o.status)"""
