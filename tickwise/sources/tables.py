"""Batch readers for the landed tables, each with its declared schema.

Reading with an explicit schema keeps types stable (a partition column is
never re-inferred) and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.functions.schemas import (
    ASSET_STORE_SCHEMA,
    EXCHANGE_STORE_SCHEMA,
    MESSAGE_SCHEMA,
    POLL_LOG_SCHEMA,
    REFRESH_LOG_SCHEMA,
)

SCHEMAS: dict[str, T.StructType] = {
    "poll_log": POLL_LOG_SCHEMA,
    "asset_messages": MESSAGE_SCHEMA,
    "exchange_messages": MESSAGE_SCHEMA,
    "asset_store": ASSET_STORE_SCHEMA,
    "exchange_store": EXCHANGE_STORE_SCHEMA,
    "refresh_log": REFRESH_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poll_log")


def asset_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_messages")


def exchange_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_messages")


def messages(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_messages" if feed_name == "assets" else "exchange_messages")


def asset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_store")


def exchange_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_store")


def store(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_store" if feed_name == "assets" else "exchange_store")


def refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refresh_log")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A written Parquet table, or an empty one with ``schema`` when nothing was written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
