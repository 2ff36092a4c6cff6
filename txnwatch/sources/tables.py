"""Batch and streaming readers for the Parquet tables of one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.schemas import TOPIC_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet``; naming columns keeps the scan narrow."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_topic_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a topic table with the message envelope schema; see :func:`read_table_stream`."""
    return read_table_stream(spark, base_dir, name, TOPIC_SCHEMA, max_files_per_trigger)


def topic_messages(spark: SparkSession, source: str | DataFrame, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of topic ``name`` as a stream: ``source`` itself when it is one
    already, such as :func:`txnwatch.sources.kafka.read_kafka_stream` gives, else the
    topic's table below that folder."""
    if isinstance(source, DataFrame):
        return source
    return read_topic_stream(spark, source, name, max_files_per_trigger)


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a table of ``base_dir``: everything named ``<name>.parquet`` or
    ``<name>-*.parquet`` (later arrivals), each a file or a folder of part files."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")
