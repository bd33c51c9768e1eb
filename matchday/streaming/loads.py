"""Streaming versions of the topic loads.

Topics are read as streams with a checkpoint of consumed input, so a
restart re-reads nothing already committed.  Each micro-batch runs the same
batch load as the daily job (``foreachBatch``) with its own run timestamp.
Table writes are idempotent per batch: a version records the stream batch
id that produced it, and a replayed batch whose version already exists is
skipped.  Empty micro-batches write nothing.
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.calendar import utc_date
from matchday.operators.messages import decode_match_log, decode_standing_log
from matchday.operators.quality import (
    invalid_rows,
    rule_counts,
    valid_rows,
    with_match_violations,
    with_standing_violations,
)
from matchday.operators.ordering import newest_per_key
from matchday.operators.standings import DEDUP_STANDING_COLUMNS, dedup_standings, stamp_snapshot, with_team_metrics
from matchday.plans.loads import load_matches, write_quarantine
from matchday.plans.runs import now_utc
from matchday.schemas import (
    STANDING_KEY,
    STANDINGS_TABLE_COLUMNS,
    STANDINGS_TABLE_DDL,
    TEAM_METRICS_TABLE_COLUMNS,
    TOPIC_LOG_DDL,
)
from matchday.sources.postgres import PostgresTable
from matchday.sources.storage import VersionedTable, replace_partitions, write_once
from matchday.sources.topics import RECORD_ID

# As many as one of Spark's bitmaps has bits.
OFFSETS_IN_A_BLOCK = 1 << 15


def _is_folder(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when its checkpoint was made.

    Batch numbers start afresh with every new checkpoint, so they only tell
    batches of one stream apart.
    """
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet topic log (a folder, or a single ``.parquet`` file) as a stream."""
    reader = spark.readStream.schema(TOPIC_LOG_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run_stream(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _records(spark: SparkSession, log: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    return read_log_stream(spark, log, max_files_per_trigger) if isinstance(log, str) else log


def incremental_load(
    spark: SparkSession,
    log: str | DataFrame,
    matches: VersionedTable | PostgresTable,
    checkpoint: str,
    quarantine_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the matches table up to date with the unread part of the matches topic.

    ``log`` is the path of a Parquet topic log or any stream of records, such as ``KafkaTopic.stream()``.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if not matches.has_batch(stream, batch_id):
            load_matches(batch, matches, now_utc(), quarantine_path, stream=stream, batch_id=batch_id)

    _run_stream(_records(spark, log, max_files_per_trigger), load_batch, checkpoint)
    return matches.read()


SNAPSHOT_DDL = (
    "country string, league string, season int, team string, rank int, points int, wins int, "
    "draws int, losses int, goals_for int, goals_against int, goal_diff int, form string, "
    "partition int, offset bigint"
)


def fold_snapshot(previous: DataFrame, batch_kept: DataFrame) -> DataFrame:
    """Previous snapshot updated with a batch: newest message per team wins.

    Teams absent from the batch are carried over unchanged.
    """
    both = previous.select(*DEDUP_STANDING_COLUMNS).unionByName(batch_kept.select(*DEDUP_STANDING_COLUMNS))
    values = [c for c in DEDUP_STANDING_COLUMNS if c not in STANDING_KEY and c not in ("partition", "offset")]
    return newest_per_key(both, list(STANDING_KEY), ["offset", "partition"], values).select(*DEDUP_STANDING_COLUMNS)


def streaming_standings_snapshot(
    spark: SparkSession,
    log_path: str,
    work_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current standings snapshot, writing dated snapshots per batch."""
    snapshot = VersionedTable(spark, f"{work_dir}/current_snapshot", SNAPSHOT_DDL)
    standings_path = f"{work_dir}/standings"
    metrics_path = f"{work_dir}/team_metrics"
    quarantine_path = f"{work_dir}/quarantine"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        if snapshot.has_batch(stream, batch_id) or batch.isEmpty():
            return
        run_ts = now_utc()
        checked = write_once(with_standing_violations(decode_standing_log(batch, distinct=False)), "checked-standings")
        write_quarantine(checked, quarantine_path, f"{stream}-{batch_id}")
        folded = write_once(fold_snapshot(snapshot.read(), dedup_standings(valid_rows(checked))), "folded-standings")
        dated = stamp_snapshot(with_team_metrics(folded), run_ts)
        replace_partitions(dated.select(*STANDINGS_TABLE_COLUMNS), standings_path)
        metrics = dated.withColumn("created_at", F.col("ingested_at")).select(*TEAM_METRICS_TABLE_COLUMNS)
        replace_partitions(metrics, metrics_path)
        # Published last: a run that stops before this line repeats the batch whole.
        snapshot.commit(folded, stream=stream, batch_id=batch_id)

    _run_stream(read_log_stream(spark, log_path, max_files_per_trigger), load_batch, checkpoint)
    current = with_team_metrics(snapshot.read())
    latest = F.lit(None).cast("date")
    if snapshot.current_version():
        latest = spark.read.schema(STANDINGS_TABLE_DDL).parquet(standings_path).select(F.max("computed_date")).scalar()
    return current.select(
        *STANDING_KEY, "rank", "points", "wins", "draws", "losses", "goals_for", "goals_against",
        "goal_diff", "form_last5", "win_rate", latest.alias("computed_date"),
    )


def _complete_to_table(path: str):
    """A foreachBatch sink that replaces a small result table with the latest totals."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _exact_once(stream: DataFrame) -> DataFrame:
    # Landed copies share topic, partition and offset; the stream state
    # remembers every record seen so a copy in a later batch is not counted
    # again (no watermark, so no record is ever dropped as late).
    return stream.dropDuplicates(list(RECORD_ID))


def streaming_violation_counts(
    spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of records per broken rule over the matches topic."""
    records = read_log_stream(spark, log_path, max_files_per_trigger)
    checked = with_match_violations(decode_match_log(records, distinct=False))
    # Only invalid records need to be remembered to count their copies once.
    counts = rule_counts(_exact_once(invalid_rows(checked)))
    _run_stream(counts, _complete_to_table(out_path), checkpoint, "complete")
    return spark.read.parquet(out_path)


def seen_offsets(records: DataFrame) -> DataFrame:
    """The offsets seen per topic, partition and UTC publish day, as one bitmap for each block of offsets.

    A copy of a record sets a bit that is set already, so it never counts twice, however late it comes.
    """
    block = F.floor(F.col("offset") / OFFSETS_IN_A_BLOCK).alias("block")
    place = F.pmod("offset", F.lit(OFFSETS_IN_A_BLOCK))
    keys = ["topic", "partition", utc_date(F.col("timestamp")).alias("day"), block]
    return records.groupBy(*keys).agg(F.bitmap_construct_agg(place).alias("seen"))


def count_seen(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("topic", "partition", "day").agg(F.sum(F.bitmap_count("seen")).alias("records"))


def streaming_message_counts(
    spark: SparkSession, logs: list[str | DataFrame], out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running records per topic, partition and UTC publish day over several topics.

    The stream's state holds 4 KB for each block of offsets and day instead of an entry for each record.
    """
    records = functools.reduce(DataFrame.unionByName, (_records(spark, log, max_files_per_trigger) for log in logs))

    def write(blocks: DataFrame, batch_id: int) -> None:
        count_seen(blocks).write.mode("overwrite").parquet(out_path)

    _run_stream(seen_offsets(records), write, checkpoint, "complete")
    return spark.read.parquet(out_path)
