"""Connectors to a message broker and to a relational database.

The broker connector needs Spark's Kafka package on the classpath and the
database connector a JDBC driver; neither ships with PySpark, so callers add
them (for example with ``spark.jars.packages``). Both return or take the
same column layout the rest of the package uses, so the file-based sources
used in tests and the live sources are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic as (msg_offset, topic_partition, msg_timestamp, value).

    Starts from ``starting`` offsets and tolerates data lost to retention.
    ``max_offsets_per_trigger`` caps the size of one micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("msg_timestamp"), F.col("value").cast("string").alias("value"))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of keyless messages (a ``value`` column of JSON text)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table. JDBC appends are at-least-once, so
    rows carry their storage key and readers deduplicate on it."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a database table; filters on the result are pushed to the database.

    With a numeric ``partition_column`` and its bounds, the read is split
    into ``partitions`` parallel range queries.
    """
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
