"""The landing area: raw files stored as rows of (path, landed_at, body).

Files are selected by path prefix (pushed to the Parquet scan as a
starts-with filter) and split into lines or records with built-in string
functions, so each file is handled inside the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTORY_EXPORTS = "directory_export/"
DIRECTORY_PAGES = "directory_pages/"
INVOICE_MESSAGES = "invoice_messages/"
REGISTER_FULL = "register/full/"
REGISTER_SUMMARY = "register/summary/"


def landed_under(landed: DataFrame, prefix: str) -> DataFrame:
    """Landed files whose path starts with ``prefix``."""
    return landed.where(F.col("path").startswith(prefix))


def body_lines(files: DataFrame, keep=("path",)) -> DataFrame:
    """One row per non-empty line of each body, with its 0-based ``line_no``."""
    exploded = files.select(*keep, F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("line_no", "line"))
    return exploded.where(F.trim(F.col("line")) != "")


def read_landed_files(spark, paths, recursive: bool = True) -> DataFrame:
    """Files from storage as (path, landed_at, body), the same shape as the landed table."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(paths))
    return df.select(F.col("path"), F.col("modificationTime").alias("landed_at"),
                     F.decode(F.col("content"), "UTF-8").alias("body"))
