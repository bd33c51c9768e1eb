"""Topic logs: reading and publishing keyed messages.

A topic is read as a bounded batch from the earliest offset.  Two backends
share one record shape (``key, value, topic, partition, offset,
timestamp``): a Kafka topic through Spark's Kafka connector, and a Parquet
log of the same columns, which is what the tests and the bundled tables
use.  A record is identified by ``(topic, partition, offset)``; a record
delivered twice lands as two identical rows and counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.schemas import TOPIC_LOG_DDL
from matchday.sources.storage import path_exists

RECORD_ID = ("topic", "partition", "offset")


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet topic log, with the Kafka record columns."""
    return spark.read.schema(TOPIC_LOG_DDL).parquet(path)


RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def distinct_records(log: DataFrame) -> DataFrame:
    """Each record once: landed copies share topic, partition and offset."""
    return log.dropDuplicates(list(RECORD_ID))


def scan_topic(log: DataFrame) -> DataFrame:
    """Whole topic, each record once, key and value decoded as UTF-8 text."""
    return distinct_records(log).select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def assign_partition(key: F.Column, partitions: int) -> F.Column:
    """A fixed partition per key, so one key's messages stay in order."""
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


class ParquetTopicLog:
    """An append-only Parquet log with Kafka's record shape.

    Publishing assigns each message the partition of its key and an offset
    above every offset already in the log.  Offsets come from
    ``monotonically_increasing_id``, which is unique and increasing within a
    batch without moving rows between tasks; gaps between offsets are
    allowed, as in Kafka.
    """

    def __init__(self, spark: SparkSession, path: str, topic: str, partitions: int = 6,
                 earlier: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.topic = topic
        self.partitions = partitions
        # Records already in the topic that live elsewhere (read-only).
        self.earlier = earlier

    def read(self) -> DataFrame:
        own = (
            read_topic_log(self.spark, self.path)
            if path_exists(self.spark, self.path)
            else self.spark.createDataFrame([], TOPIC_LOG_DDL)
        )
        return own if self.earlier is None else self.earlier.select(*own.columns).unionByName(own)

    def next_offset(self) -> int:
        row = self.read().agg(F.max("offset").alias("m")).first()
        return 0 if row is None or row.m is None else int(row.m) + 1

    def publish(self, messages: DataFrame, publish_ts=None) -> DataFrame:
        """Append ``messages`` (string or binary ``key`` and ``value``).

        Returns the appended records as written.
        """
        base = self.next_offset()
        ts = F.current_timestamp() if publish_ts is None else F.lit(publish_ts).cast("timestamp")
        records = messages.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            assign_partition(F.col("key"), self.partitions).alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            ts.alias("timestamp"),
        )
        records.write.mode("append").parquet(self.path)
        return self.read().where(F.col("offset") >= base)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the reading and publishing of ``ParquetTopicLog``.

    Needs Spark's Kafka connector on the session's class path (``spark.jars.packages``).
    """

    spark: SparkSession
    servers: str
    topic: str

    def read(self, starting_offsets: str = "earliest") -> DataFrame:
        """The topic as one bounded batch."""
        reader = self.spark.read.format("kafka").options(**self._source(starting_offsets), endingOffsets="latest")
        return reader.load().select(*RECORD_COLUMNS)

    def stream(self, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream; the checkpoint of the query that reads it keeps the consumed offsets.

        Messages that the broker drops before they are read fail the query, so none is lost unseen.
        """
        reader = self.spark.readStream.format("kafka").options(**self._source("earliest"), failOnDataLoss="true")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*RECORD_COLUMNS)

    def publish(self, messages: DataFrame, publish_ts=None) -> None:
        """Publish keyed messages, acknowledged by all replicas with retries; the broker sets their times."""
        rows = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        target = {"kafka.bootstrap.servers": self.servers, "topic": self.topic, "kafka.acks": "all", "kafka.retries": "3"}
        rows.write.format("kafka").options(**target).save()

    def _source(self, starting_offsets: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic, "startingOffsets": starting_offsets}
