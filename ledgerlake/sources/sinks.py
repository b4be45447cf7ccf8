"""Writers for exports: CSV, CSV per source file, JSON lines and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# UTF-8 CSV that keeps values exactly: quotes escaped by doubling, empty strings
# written as empty fields, surrounding spaces kept.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV export; ``mode`` is overwrite or append.

    The header line is a file of its own, ``header.csv``, written once when the export is created. It
    sorts before the part files, which have none, so all files in order make one CSV document.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).option("header", "false").csv(path)
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path, "header.csv")
    store = file.getFileSystem(conf)
    if not store.exists(file):
        out = store.create(file, False)
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        out.close()


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of an export."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("header", "false").option("pathGlobFilter", "part-*").csv(path)


def write_csv_by_source(df: DataFrame, path: str, path_col: str = "path") -> None:
    """One CSV output per input file, in a folder named by its whole path: ``source=<path>/``."""
    df.withColumn("source", F.col(path_col)).write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("source").csv(path)


def write_json(df: DataFrame, path: str, key: str) -> None:
    """One JSON document per row, each in a folder named by its ``key``: ``document=<key>/``.

    Fields without a value are written as null, so that every document shows all there is to fill in.
    """
    documents = df.withColumn("document", F.col(key)).repartition("document")
    documents.write.partitionBy("document").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The documents under a folder, in any layout and with or without line breaks: one per file."""
    return spark.read.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Parquet table; nested map, array and struct columns are stored natively."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Map, array and struct columns turned into JSON text, for targets that store plain text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType))
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)
