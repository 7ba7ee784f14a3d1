"""Streaming sources for Kafka topics and for Parquet files arriving in a directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.times import from_instant
from churnlens.sources.files import escape_glob
from churnlens.tables import Table

# A message ID packs the Kafka offset into this many low bits, and the partition into the bits above.
_OFFSET_BITS = 48


def stream_files(
    spark: SparkSession, path: str, table: Table, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a directory recursively. Each file is read once, oldest first."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Spark treats a literal path as a directory, but a glob pattern can also match a single file.
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream new messages as ``event_messages`` rows, skipping offsets deleted by retention."""
        return messages_from_records(
            spark.readStream.load(format="kafka", **self._reading(spark, "latest"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch of ``event_messages`` rows."""
        return messages_from_records(
            spark.read.load(format="kafka", **self._reading(spark, "earliest"))
        )

    def send(self, messages: DataFrame) -> None:
        """Publish (``msg_key``, ``payload``) rows with at-least-once delivery."""
        writer_options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        messages.selectExpr("msg_key AS key", "payload AS value").write.save(
            format="kafka", **writer_options
        )

    def _reading(self, spark: SparkSession, starting_offsets: str) -> dict:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            # Messages are keyed by customer, so split partitions skewed by high-volume customers across tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.options,
        }


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``event_messages`` rows. Invalid UTF-8 bytes become replacement characters."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        from_instant(F.col("timestamp")).alias("received_at"),
    )
