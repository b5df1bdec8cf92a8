"""Streaming feeds of log lines.

A feed is a stream of ``(topic, partition_no, msg_offset, arrived_at, line)``. The first three
columns identify a message, ``arrived_at`` is the broker's timestamp, and ``line`` is null for a
message without a value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import stream_table

MESSAGE_ID_COLUMNS = ["topic", "partition_no", "msg_offset"]
MESSAGE_ID_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"

RECORDED_PREFIX = "recorded:"

# Kafka's timestampType value for broker-assigned timestamps.
_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class Subscription:
    """A consumer ``group``'s subscription to a comma-separated list of ``topics``.

    ``brokers`` lists Kafka bootstrap servers as ``host:port``, which requires the ``spark-sql-kafka``
    package. Alternatively, ``recorded:<folder>`` replays a dataset's ``log_messages`` table.
    Only in replay mode can ``topics`` be omitted to read all topics.

    The first run starts at the earliest offset, and later runs resume from the job's checkpoint.
    ``batch_limit`` caps the messages (or files, in replay mode) per micro-batch, splitting up any
    backlog. ``min_tasks`` lets multiple tasks read a high-volume Kafka partition.

    ``group`` is a prefix to which Spark appends a per-run suffix, unless ``fixed_group`` makes it the
    exact group ID. Topics must use broker timestamps (``message.timestamp.type=LogAppendTime``) so that
    log shippers cannot control which interval a line falls in; ``trust_shipper_time`` disables this check.
    """

    brokers: str
    topics: str | None = None
    group: str = "footfall"
    batch_limit: int | None = None
    min_tasks: int | None = None
    fixed_group: bool = False
    trust_shipper_time: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the feed as a streaming DataFrame, without message keys."""
        if not self.brokers.startswith(RECORDED_PREFIX):
            records = spark.readStream.load(format="kafka", **self.kafka_options())
            return from_kafka_records(records, self.trust_shipper_time)
        dataset_dir = self.brokers.removeprefix(RECORDED_PREFIX)
        messages = stream_table(spark, dataset_dir, "log_messages", self.batch_limit)
        if self.topics is not None:
            messages = messages.filter(F.col("topic").isin(self.topic_names()))
        return messages.select(*MESSAGE_ID_COLUMNS, "arrived_at", "line")

    def topic_names(self) -> list[str]:
        """Parse ``topics`` into a deduplicated list of names."""
        names = [
            name.strip() for name in (self.topics or "").split(",") if name.strip()
        ]
        if not names:
            raise ValueError("name at least one topic")
        return list(dict.fromkeys(names))

    def kafka_options(self) -> dict[str, str]:
        """Build the Spark Kafka source options for this subscription."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.topic_names()),
            "kafka.group.id" if self.fixed_group else "groupIdPrefix": self.group,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.batch_limit,
            "minPartitions": self.min_tasks,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


def from_kafka_records(
    records: DataFrame, trust_shipper_time: bool = False
) -> DataFrame:
    """Convert Kafka source records to the feed schema, decoding values as UTF-8.

    A record without a broker-assigned timestamp fails the job unless ``trust_shipper_time`` is set.
    """
    error_message = F.concat(
        F.lit("topic "),
        "topic",
        F.lit(" needs LogAppendTime, or trust the shipper's time"),
    )
    is_trusted = F.lit(trust_shipper_time) | (
        F.col("timestampType") == _LOG_APPEND_TIME
    )
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.when(is_trusted, F.col("timestamp"))
        .otherwise(F.raise_error(error_message))
        .alias("arrived_at"),
        F.col("value").cast("string").alias("line"),
    )
