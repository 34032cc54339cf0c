"""Writers at the edge of the batch and stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tremor.session import run_dir


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rebuild a table in full at ``path``."""
    df.write.format(fmt).mode("overwrite").save(path)


def rebuilt(table: DataFrame, name: str) -> DataFrame:
    """``table`` written in full to a new folder of this run, and read back."""
    spark = table.sparkSession
    path = run_dir(spark, name)
    overwrite_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


#: Row groups this small let several tasks read one file.
SHARED_FILES = {"parquet.block.size": str(16 << 20)}


def divided(table: DataFrame, column: str, name: str) -> DataFrame:
    """``table`` written to a new folder of this run, divided by ``column``, and read back.

    A filter on ``column`` then reads only the rows it asks for.
    """
    spark = table.sparkSession
    path = run_dir(spark, name)
    table.hint("rebalance", column).write.options(**SHARED_FILES).partitionBy(column).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.removeprefix("file:").rstrip("/")
    return norm(a) == norm(b)


def write_derived_table(df: DataFrame, path: str, *inputs: str, fmt: str = "parquet") -> None:
    """Write a table derived from ``inputs`` to ``path``, replacing an earlier run's output.

    A retried run rewrites its own output, so reruns are harmless; writing over a
    table that the same plan reads is refused.
    """
    if any(_same_location(path, src) for src in inputs):
        raise ValueError(f"refusing to overwrite {path}: the job reads it; choose a new location")
    df.write.format(fmt).mode("overwrite").save(path)


def publish_messages(messages: DataFrame, target: str, topic: str | None = None,
                     kafka_servers: str | None = None) -> None:
    """Publish one message per row of ``value`` bytes, with no key.

    With ``kafka_servers`` and ``topic`` the rows go to a Kafka topic (the Kafka
    connector must be on the classpath); otherwise they land as Parquet files in
    ``target``, one row per message, for a downstream stream to pick up.
    """
    if kafka_servers and topic:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(target)
