"""Gapless positions of rows within their key, however many rows one key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_rows(spark: SparkSession, rows: DataFrame, key: str, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``position`` (from 0 within ``key``, by ``order``) and ``held`` (rows of the key).

    Rows are dealt by range and written to ``path``, so a key with most of the rows fills many
    tasks; what is summed up afterwards is one row per key and task. ``key`` holds no nulls; nulls
    in ``order`` come first. Rows equal in all of ``order`` are numbered in any order.
    """
    (rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    runs = stored.groupBy(key, "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    of_key = Window.partitionBy(key)
    before = F.coalesce(F.sum("n").over(of_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select(key, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(of_key).alias("held"))
    return (stored.join(starts, [key, "part"])
            .select(*rows.columns, (F.col("place") + F.col("shift")).alias("position"), "held"))
