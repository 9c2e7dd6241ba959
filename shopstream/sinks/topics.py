"""Publishing lines to topics chosen per row, without keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_topics_kafka(df: DataFrame, bootstrap_servers: str, topic_col: str = "topic",
                       value_col: str = "line") -> None:
    """Send each row's ``value_col`` to the topic named in ``topic_col``.

    Needs the Kafka connector on the classpath.
    """
    (df.selectExpr(f"`{topic_col}` AS topic", f"CAST(`{value_col}` AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows of a result."""
    df.show(rows, truncate=False)


def console_stream(df: DataFrame, output_mode: str = "update") -> StreamingQuery:
    """Print every micro-batch of a streaming result."""
    return df.writeStream.format("console").outputMode(output_mode).start()
