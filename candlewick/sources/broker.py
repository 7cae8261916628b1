"""Kafka source and sink for the trade feed. Spark's Kafka connector must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.times import from_epoch_ms


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the landed trade feed schema."""
    return records.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_epoch_ms(F.unix_millis("timestamp")).alias("received_at"),
    )


def to_kafka_records(frames: DataFrame) -> DataFrame:
    """Convert routed frames to Kafka records keyed by symbol, with the source partition and offset as headers."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("msg_partition", "msg_offset")
    ]
    return frames.select(
        F.col("route_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers).alias("headers"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options`, such as TLS settings or rate limits, are passed to the connector unchanged."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic as a trade feed, starting from the earliest offsets."""
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return from_kafka_records(reader.options(**self._connection()).load())

    def publish_batch(self, frames: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch of routed frames. Retries produce duplicates, identifiable by their headers."""
        to_kafka_records(frames).write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
