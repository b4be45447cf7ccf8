"""Structured Streaming variants: each arriving row goes through the same batch operators.

Outputs are written per micro-batch with ``foreachBatch`` into folders named
by the batch id, overwritten on replay. Together with the checkpoint this
makes every stream exactly-once: a batch replayed after a stop rewrites the
same folder instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_sink(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A foreachBatch function writing each named output to ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for _, (path, build) in outputs.items():
                build(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_stream(stream: DataFrame, outputs: dict, checkpoint: str, available_now: bool = True,
               name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_sink(outputs)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a stream has written to one output (all batches)."""
    from pyspark.sql.utils import AnalysisException
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    try:
        return spark.read.schema(schema).parquet(path).select(*names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


LANDED_SCHEMA = "path string, landed_at timestamp, body string"


def table_stream(spark: SparkSession, source: str, schema, max_files: int = 200) -> DataFrame:
    """Rows of a Parquet table as they arrive in new files under ``source`` (a folder or a glob).

    ``max_files`` bounds each micro-batch, so a backlog is worked off in
    batches of similar size rather than all at once. Files count however old
    they are; by default a stream skips those a week older than the newest.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", "36500d").parquet(source))


def landed_stream(spark: SparkSession, source: str, max_files: int = 200) -> DataFrame:
    """Landed files (path, landed_at, body) arriving as Parquet parts under ``source``."""
    return table_stream(spark, source, LANDED_SCHEMA, max_files)
