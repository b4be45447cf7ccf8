"""Register XML read from files in storage, cut into records without holding a file whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_xml_records(spark: SparkSession, paths, tag: str = "ABR") -> DataFrame:
    """One row per ``<tag ...>...</tag>`` record across XML files, read in parallel splits.

    Files are read as text with the closing tag as the line separator, so a large file is split across
    tasks, and the task in whose split a record begins reads on to the record's end, through as many
    further splits as it takes. A record runs from the first ``<tag`` after the previous closing tag
    through the next closing tag. One that the file's end cuts off stays as it is, which the record
    parser then reports as malformed. Returns (path, block_start, position, raw); ``block_start``
    and ``position`` order the records of a file.
    """
    close = f"</{tag}>"
    meta = F.col("_metadata")
    chunks = spark.read.option("lineSep", close).text(paths).select(
        meta["file_path"].alias("path"), meta["file_size"].alias("_size"), meta["file_block_start"].alias("block_start"),
        F.monotonically_increasing_id().alias("position"), "value")
    # Every chunk has lost a closing tag, but for the last one of a file that ends without: there the
    # chunks and their tags add up to more than the file. One small row per file tells.
    files = chunks.groupBy("path").agg(
        (F.sum(F.octet_length("value") + F.lit(len(close))) > F.max("_size")).alias("_open"),
        F.max(F.struct("block_start", "position")).alias("_last"))
    start = F.instr(F.col("value"), f"<{tag}")
    body = F.substring(F.col("value"), start, F.length("value"))
    cut_off = F.col("_open") & (F.struct("block_start", "position") == F.col("_last"))
    return (chunks.where(start > 0).join(files, "path")
            .select("path", "block_start", "position", F.when(cut_off, body).otherwise(F.concat(body, F.lit(close))).alias("raw")))
