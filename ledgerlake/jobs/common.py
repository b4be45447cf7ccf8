"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_folder


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet (optionally partitioned) and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, job: str, sort=None, partition_by=None) -> DataFrame:
    """Write a job's result under a new run folder and return the stored table.

    The written table is the job's product; reading it back also cuts the
    lineage, so callers never recompute the plan. ``sort`` orders the result
    as the report defines.
    """
    path = write_table(df, run_folder(spark, job), partition_by=partition_by)
    out = spark.read.parquet(path)
    return out.orderBy(*sort) if sort else out
