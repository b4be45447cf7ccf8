"""Shards of nearly equal size that never part documents with equal texts, by longest-processing-time scheduling."""

from __future__ import annotations

from heapq import heapify, heapreplace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.positions import number_rows

SHARDS = 40
ROW_BYTES = 16
BUNDLES_PER_SHARD = 400


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size, in the given order: always the one with the least so far, the lowest of several."""
    heap, out = [(0, shard) for shard in range(shards)], []
    heapify(heap)
    for size in sizes:
        load, shard = heap[0]
        out.append(shard)
        heapreplace(heap, (load + size, shard))
    return out


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Place all documents into ``shards`` shards: doc_id, size, text_crc32, shard and slot.

    A document's size is its text's UTF-8 bytes and ROW_BYTES for the row. Documents with equal texts
    form a group and stay together; a null text equals an empty one. Groups go from the largest to the
    smallest to the shard with the fewest bytes. A group under an average bundle's size first joins a
    bundle by its digest, so at most 2 * BUNDLES_PER_SHARD * shards items are scheduled, whatever
    the number of documents, and every larger group is an item of its own. Slots count from 0 in
    each shard by doc_id, nulls first. An empty table gives no rows. Only doc_id and text are read;
    intermediate tables are written to ``folder``.
    """
    text = F.coalesce("text", F.lit(""))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"),
                F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bundles = BUNDLES_PER_SHARD * shards
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string")

    def schedule(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["size", "item"], ascending=[False, True])
        return pd.DataFrame({"item": items["item"], "shard": least_loaded(items["size"].tolist(), shards)})

    groups = sizes.groupBy("group").agg(F.sum("size").alias("size"))
    items = (groups.groupBy(F.when(F.col("size") * bundles >= total, F.col("group")).otherwise(bundle).alias("item"))
             .agg(F.sum("size").alias("size")))
    items.groupBy().applyInPandas(schedule, "item string, shard int").write.parquet(f"{folder}/items")
    # At most two items per bundle: small enough for every task.
    placed = F.broadcast(spark.read.parquet(f"{folder}/items"))
    alone, together = placed.toDF("group", "own_shard"), placed.toDF("bundle", "bundle_shard")
    rows = (sizes.withColumn("bundle", bundle).join(alone, "group", "left").join(together, "bundle", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return (number_rows(spark, rows, "shard", ["doc_id", "text_crc32"], f"{folder}/rows")
            .select("doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot")))
