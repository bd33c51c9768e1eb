"""Health and content checks over the topic logs.

Records are distinct ``(topic, partition, offset)``.  Per-partition
statistics use grouped aggregation with map-side combine; order-dependent
ones ("behind", "previous message") use the chunked window helpers, so no
single partition or hot key has to be processed by one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.calendar import utc_date
from matchday.operators.ordering import DEFAULT_OFFSET_CHUNK, chunked_previous, chunked_running_max
from matchday.operators.sql_common import VALID_MATCHES
from matchday.sources.topics import distinct_records


def message_delivery_stats(log: DataFrame, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Volume, redeliveries, offsets, keys and lagging timestamps per partition."""
    part = ["topic", "partition"]
    landed = log.groupBy(*part).agg(F.count(F.lit(1)).alias("landed"))
    records = distinct_records(log).select(*part, "offset", "key", "timestamp")
    behind = chunked_running_max(records, part, "offset", "timestamp", "_prior_max", chunk)
    stats = behind.groupBy(*part).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("timestamp") < F.col("_prior_max"), 1)).alias("behind"),
    )
    return stats.join(landed, part).select(
        *part, "landed", "records", (F.col("landed") - F.col("records")).alias("redelivered"),
        "min_offset", "max_offset", "distinct_keys", "null_keys", "first_ts", "last_ts", "behind",
    )


def key_counts(log: DataFrame) -> DataFrame:
    """Records per key (as text); the null key is kept as its own row."""
    return distinct_records(log).groupBy(F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("records")
    )


def hot_message_keys(log: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with the most records, with their share of all records."""
    counts = key_counts(log)
    total = counts.select(F.sum("records")).scalar()
    order = [F.col("records").desc(), F.col("key").asc()]
    top = counts.where(F.col("key").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
        "key", "records", (F.col("records") / total).cast("double").alias("share"),
    )


def _misra_gries(counters: int):
    """Per-task frequent-key summary with at most ``counters`` entries.

    Each kept count undercounts its key by at most n / (counters + 1),
    where n is the number of rows the task saw.
    """

    def summarise(batches):
        kept: dict = {}
        for batch in batches:
            keys = batch["key"].dropna()
            for key, n in keys.value_counts(sort=False).items():
                kept[key] = kept.get(key, 0) + int(n)
            if len(kept) > counters:
                values = sorted(kept.values(), reverse=True)
                cut = values[counters]
                kept = {key: n - cut for key, n in kept.items() if n > cut}
        yield pd.DataFrame({"key": list(kept.keys()), "est": list(kept.values())}, columns=["key", "est"])

    return summarise


def approx_hot_message_keys(log: DataFrame, counters: int = 2000,
                            report_share: float = 0.01, floor_share: float = 0.009) -> DataFrame:
    """Heavy-hitter keys from per-task bounded summaries, merged by key.

    Each task keeps at most ``counters`` counters (Misra-Gries), so memory is
    bounded whatever the key skew.  Summed undercounts stay below
    N / (counters + 1); a key is reported when its estimate reaches the
    midpoint of ``floor_share`` and ``report_share``, so every key at or
    above ``report_share`` is reported and none below ``floor_share``.
    """
    records = distinct_records(log).select(F.col("key").cast("string").alias("key"))
    total = records.select(F.count(F.lit(1))).scalar()
    summaries = records.mapInPandas(_misra_gries(counters), "key string, est long")
    merged = summaries.groupBy("key").agg(F.sum("est").cast("bigint").alias("est_records"))
    threshold = total * F.lit((report_share + floor_share) / 2)
    return merged.where(F.col("est_records") >= threshold).select("key", "est_records")


def late_messages(valid: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Valid match messages published more than ``max_lag_days`` after the match."""
    dated = valid.select(
        "partition", "offset", "match_id",
        F.to_date("match_date").alias("match_date"), "timestamp", "status",
    ).withColumn("lag_days", F.datediff(utc_date(F.col("timestamp")), F.col("match_date")).cast("int"))
    return dated.where(F.col("lag_days") > max_lag_days).select(
        "partition", "offset", "match_id", "match_date", "timestamp", "lag_days", "status"
    )


def match_corrections(valid: DataFrame, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Messages whose scores or status differ from the match's previous valid message."""
    values = ["home_score", "away_score", "status"]
    base = valid.select("partition", "offset", "match_id", "timestamp", *values)
    prev = chunked_previous(base, "match_id", ["offset", "partition"], values, chunk)
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"prev_{v}"))
    return prev.where(F.col("has_prev") & ~same).select(
        "partition", "offset", "match_id", "timestamp",
        "prev_home_score", "prev_away_score", "prev_status", "home_score", "away_score", "status",
    )


# Reference SQL (DuckDB over the stored tables).
MESSAGE_DELIVERY_STATS_SQL = """WITH logs AS (
  SELECT * FROM match_messages UNION ALL SELECT * FROM standing_messages
),
landed AS (SELECT topic, "partition", count(*) AS landed FROM logs GROUP BY ALL),
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "timestamp" FROM logs),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM rec
),
stats AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
         count(DISTINCT "key") AS distinct_keys, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts,
         count(*) FILTER (WHERE "timestamp" < prior_max) AS behind
  FROM prior GROUP BY ALL
)
SELECT s.topic, s."partition", l.landed, s.records, l.landed - s.records AS redelivered, min_offset, max_offset,
       distinct_keys, null_keys, first_ts, last_ts, behind
FROM stats s JOIN landed l USING (topic, "partition")"""

HOT_MESSAGE_KEYS_SQL = """WITH rec AS (SELECT DISTINCT ON ("partition", "offset") "key" FROM match_messages),
counts AS (SELECT decode("key") AS "key", count(*) AS records FROM rec WHERE "key" IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY records DESC, "key") AS INTEGER) AS place, "key", records,
       records / (SELECT count(*) FROM rec) AS share
FROM counts QUALIFY place <= 20"""

LATE_MESSAGES_SQL = f"""WITH {VALID_MATCHES}
SELECT "partition", "offset", match_id, CAST(match_date AS DATE) AS match_date, "timestamp",
       CAST(date_diff('day', CAST(match_date AS DATE), CAST(timezone('UTC', "timestamp") AS DATE)) AS INTEGER) AS lag_days,
       status
FROM valid
WHERE date_diff('day', CAST(match_date AS DATE), CAST(timezone('UTC', "timestamp") AS DATE)) > 30"""

MATCH_CORRECTIONS_SQL = f"""WITH {VALID_MATCHES},
ordered AS (
  SELECT "partition", "offset", match_id, "timestamp", home_score, away_score, status,
         lag(home_score) OVER w AS prev_home_score, lag(away_score) OVER w AS prev_away_score,
         lag(status) OVER w AS prev_status, row_number() OVER w AS n
  FROM valid WINDOW w AS (PARTITION BY match_id ORDER BY "offset", "partition")
)
SELECT "partition", "offset", match_id, "timestamp", prev_home_score, prev_away_score, prev_status,
       home_score, away_score, status
FROM ordered
WHERE n > 1 AND (home_score IS DISTINCT FROM prev_home_score OR away_score IS DISTINCT FROM prev_away_score
                 OR status IS DISTINCT FROM prev_status)"""


def match_status_timeline(valid: DataFrame) -> DataFrame:
    """Per match and status seen on the topic: when it was first and last sent.

    One row per (match_id, status) among valid messages, with the first and
    last offset and publish time and the number of records, to audit
    fixtures republished while in play.  A grouped aggregation, combined on
    the map side, so a looping fixture does not load one task.
    """
    return valid.groupBy("match_id", "status").agg(
        F.min(F.struct("offset", "partition")).alias("_first"),
        F.max(F.struct("offset", "partition")).alias("_last"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("records"),
    ).select(
        "match_id", "status",
        F.col("_first.offset").alias("first_offset"),
        F.col("_last.offset").alias("last_offset"),
        "first_ts", "last_ts", "records",
    )


MATCH_STATUS_TIMELINE_SQL = f"""WITH {VALID_MATCHES}
SELECT match_id, status, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS records
FROM valid GROUP BY match_id, status"""
