"""Kafka topics in the message envelope of the topic folders.

The jobs read ``msg_seq, topic_partition, topic_offset, ingest_ts, msg_key,
msg_value``; these helpers map a Kafka source onto that envelope and write wire
JSON back. They need the ``spark-sql-kafka`` package on the classpath, which is
not bundled.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# msg_seq packs (partition, offset): offsets stay below 2**40 per partition.
_OFFSET_BITS = 40


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of envelope rows, from 'earliest', 'latest' (which skips
    what is already in the topic) or a UTC time. A restart goes on from the checkpoint."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    if starting_offsets in ("earliest", "latest"):
        reader = reader.option("startingOffsets", starting_offsets)
    else:
        moment = datetime.fromisoformat(starting_offsets).replace(tzinfo=timezone.utc)
        reader = (reader.option("startingTimestamp", str(int(moment.timestamp() * 1000)))
                  .option("startingOffsetsByTimestampStrategy", "latest"))
    raw = reader.load()
    return envelope(raw)


def envelope(raw: DataFrame) -> DataFrame:
    """Kafka source columns to the message envelope."""
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")).alias("msg_seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def write_kafka_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                       every: str = "5 seconds") -> StreamingQuery:
    """Appends ``msg_key`` / ``msg_value`` rows to a Kafka topic (a null key sends
    the message unkeyed)."""
    return (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every)
            .start())


def kafka_records(records: DataFrame) -> DataFrame:
    """Published records as Kafka rows, with the record id as a header."""
    header = F.struct(F.lit("record_id").alias("key"), F.col("record_id").cast("binary").alias("value"))
    return records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), F.array(header).alias("headers"))


def record_id(headers: str = "headers") -> Column:
    """The record id among the headers of a Kafka row read with ``includeHeaders``."""
    return F.filter(headers, lambda h: h["key"] == "record_id")[0]["value"].cast("string")


def kafka_writer(bootstrap_servers: str, prefix: str = "") -> Callable[[DataFrame, str, int], None]:
    """Writes each batch of records to the Kafka topic of that name, for
    :func:`txnwatch.streaming.publishing.start_publishing`. A batch that is written again
    leaves repeats; readers drop them by :func:`record_id`."""
    def write(records: DataFrame, topic: str, batch_id: int) -> None:
        (kafka_records(records).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", prefix + topic).save())
    return write
