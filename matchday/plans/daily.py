"""The daily run: ingest responses, load both topics, build the report.

All steps share one run timestamp, so the standings and team_metrics
snapshots carry the same date and audit time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import MATCHES_TOPIC, STANDINGS_TOPIC
from matchday.functions.calendar import utc_date
from matchday.plans import ingest, loads, report
from matchday.schemas import (
    MATCHES_TABLE_DDL,
    STANDINGS_TABLE_COLUMNS,
    STANDINGS_TABLE_DDL,
    TEAM_METRICS_TABLE_COLUMNS,
    TEAM_METRICS_TABLE_DDL,
)
from matchday.sources.storage import VersionedTable, read_table, table_path
from matchday.sources.topics import ParquetTopicLog


def daily_refresh(spark: SparkSession, tables_dir: str, work_dir: str, run_ts) -> DataFrame:
    """Run the whole day over the stored tables; new data goes below ``work_dir``.

    The existing topic logs and tables are read in place; new messages,
    the new matches version, the new snapshot date and the report are
    written below ``work_dir``.  Returns one row per step with its row count.
    """
    matches_log = ParquetTopicLog(
        spark, f"{work_dir}/{MATCHES_TOPIC}", MATCHES_TOPIC,
        earlier=read_table(spark, tables_dir, "match_messages"),
    )
    standings_log = ParquetTopicLog(
        spark, f"{work_dir}/{STANDINGS_TOPIC}", STANDINGS_TOPIC, partitions=3,
        earlier=read_table(spark, tables_dir, "standing_messages"),
    )
    published = ingest.ingest_responses(
        read_table(spark, tables_dir, "api_responses"), matches_log, standings_log, run_ts,
        f"{work_dir}/quarantine/responses",
    )
    steps = [("ingest_responses", published.count())]

    matches = VersionedTable(spark, f"{work_dir}/matches", MATCHES_TABLE_DDL, "match_id").adopt(table_path(tables_dir, "matches"))
    loaded = loads.load_matches(matches_log.read(), matches, run_ts, f"{work_dir}/quarantine/matches")
    steps.append(("load_matches", loaded.written))

    snap = loads.load_standings(
        standings_log.read(), f"{work_dir}/standings", f"{work_dir}/team_metrics", run_ts,
        f"{work_dir}/quarantine/standings",
    )
    steps.append(("load_standings", snap.written))

    # A rerun replaces what is stored for its own date.
    other_day = F.col("computed_date") != utc_date(F.lit(run_ts).cast("timestamp"))
    standings = read_table(spark, tables_dir, "standings").where(other_day).select(*STANDINGS_TABLE_COLUMNS).unionByName(
        spark.read.schema(STANDINGS_TABLE_DDL).parquet(f"{work_dir}/standings").select(*STANDINGS_TABLE_COLUMNS)
    )
    metrics = read_table(spark, tables_dir, "team_metrics").where(other_day).select(*TEAM_METRICS_TABLE_COLUMNS).unionByName(
        spark.read.schema(TEAM_METRICS_TABLE_DDL).parquet(f"{work_dir}/team_metrics").select(*TEAM_METRICS_TABLE_COLUMNS)
    )
    built = report.build_report(spark, standings, metrics, f"{work_dir}/report")
    steps += [(f"report:{r.dataset}", r.rows) for r in built.collect()]
    return spark.createDataFrame(steps, "step string, rows bigint").withColumn(
        "run_ts", F.lit(run_ts).cast("timestamp")
    )
