"""Message sources and sinks, backed by one folder per topic or by a Kafka cluster."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from candlelake import market
from candlelake.functions import times
from candlelake.sources.tables import Table

OUTGOING_SCHEMA = (
    StructType()
    .add("topic", "string")
    .add("message_key", "string")
    .add("payload", "string")
)


def get_topics_table(spark: SparkSession, path: str) -> Table:
    """Return a table of message keys and payloads, partitioned by topic."""
    return Table(spark, path, OUTGOING_SCHEMA, partition_by=("topic",))


def read_topics_stream(table: Table) -> DataFrame:
    """Read a table returned by `get_topics_table` as a stream of messages."""
    return table.spark.readStream.schema(table.schema).parquet(table.path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the landing message log schema, with timestamps in exchange-local time."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        times.to_exchange_time("timestamp").alias("kafka_timestamp"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka source and sink. Requires the spark-sql-kafka connector on the classpath."""

    spark: SparkSession
    servers: str

    def append(self, messages: DataFrame) -> int:
        """Publish each message to its `topic` and return the message count."""
        observation = Observation()
        records = messages.selectExpr("topic", "message_key AS key", "payload AS value")
        writer = records.observe(observation, count("*").alias("rows")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()
        return observation.get["rows"]

    def read_stream(
        self,
        topics: Sequence[str] = market.TOPICS,
        start: str = "latest",
        messages_per_batch: int = 50_000_000,
    ) -> DataFrame:
        """Subscribe to `topics`, starting from the `latest` or `earliest` offsets."""
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.options(subscribe=",".join(topics), startingOffsets=start)
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", messages_per_batch).load()
        )
