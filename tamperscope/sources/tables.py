"""Readers for the monitor's tables.

Each table is one Parquet dataset under a folder, named ``<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into the Parquet reader when the caller selects and filters.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE = "tx_archive"
MESSAGES = "tx_messages"
KPI_HISTORY = "kpi_history"
LATENCY = "latency_obs"
GAUGES = "gauge_updates"
PROGRESS = "stream_progress"

#: Rows a task is given where each row grows wide: with 20 doubles a row under 100 MB.
ROWS_PER_PART = 500_000

#: The eight fields a transaction message carries.
TRANSACTION_FIELDS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_poisoned", T.BooleanType()),
    T.StructField("attack_type", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_poisoned", T.BooleanType()),
    T.StructField("attack_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

KPI_HISTORY_SCHEMA = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("computed_at", T.TimestampType()),
    T.StructField("kpi_name", T.StringType()),
    T.StructField("kpi_value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("processing_start", T.TimestampType()),
    T.StructField("processing_end", T.TimestampType()),
])

SCHEMAS = {
    ARCHIVE: ARCHIVE_SCHEMA,
    MESSAGES: MESSAGE_SCHEMA,
    KPI_HISTORY: KPI_HISTORY_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one table of the folder."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any Hadoop file system is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_numbers(spark: SparkSession, table: str, column: str) -> list[int]:
    """The values that a numeric first partition column has in a table; none if there is no table."""
    if not path_exists(spark, table):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [int(name.removeprefix(f"{column}=")) for name in names if name.startswith(f"{column}=")]


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table of the folder.

    A dataset stored as a folder of files is streamed file by file. A dataset
    stored as a single file is streamed through a one-file pattern, because
    the file source needs a folder as its base path.
    """
    path = table_path(folder, name)
    schema = SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    base, file_name = os.path.split(path)
    pattern = file_name[:-1] + "[" + file_name[-1] + "]"
    return reader.option("basePath", base).parquet(os.path.join(base, pattern))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (JSON parsing, hashing) all cores.

    A table stored as a few large files scans into fewer partitions than the
    cluster has cores; then the rows are spread round-robin first. A large
    table already scans into many partitions and is returned as it is, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_parts(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over tasks of at most about ``ROWS_PER_PART`` rows.

    The number of tasks grows with the table, so that what one of them holds does not,
    however the table is split into files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(df.count() / ROWS_PER_PART)))
