"""Kafka and PostgreSQL in the jobs. No server is needed: the connectors are stood in for."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchday.plans import loads
from matchday.sources.storage import VersionedTable
from matchday.sources.topics import RECORD_COLUMNS, KafkaTopic
from matchday.schemas import MATCHES_TABLE_DDL
from matchday.streaming import loads as streams
from tests.test_restarts import folder, log, match


class Recorder:
    """Stands in for a session: keeps the options that a source is given."""

    def __init__(self):
        self.seen = {}
        self.read = self.readStream = self

    def format(self, name):
        self.seen["format"] = name
        return self

    def options(self, **options):
        self.seen |= options
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def load(self):
        return self

    def select(self, *columns):
        self.seen["columns"] = columns
        return self


def test_kafka_streams_start_at_the_earliest_offset():
    session = Recorder()
    # The server's name is made up for this test.
    KafkaTopic(session, "broker:9092", "matches-raw").stream(max_offsets_per_trigger=500)
    assert session.seen == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "matches-raw", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "500", "columns": RECORD_COLUMNS,
    }


def test_any_stream_of_records_can_be_loaded(spark):
    work = folder()
    log(spark, match(1), match(2, 2, 3)).select("*", F.lit("x").alias("headers")).write.json(f"{work}/other-source")
    stream = spark.readStream.schema("key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    table = VersionedTable(spark, f"{work}/matches", MATCHES_TABLE_DDL, "match_id")
    rows = streams.incremental_load(spark, stream.json(f"{work}/other-source"), table, f"{work}/checkpoint").collect()
    assert {r.match_id: r.home_score for r in rows} == {1: 0, 2: 3}
