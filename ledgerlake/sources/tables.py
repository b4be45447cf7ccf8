"""Named Parquet tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Lake:
    """Reads ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def names(self) -> list[str]:
        """Every table under the root, in order of name."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files = [f.getPath().getName() for f in store.listStatus(folder)]
        return sorted(f[:-len(".parquet")] for f in files if f.endswith(".parquet") and not f.startswith((".", "_")))

    def stream_path(self, name: str) -> str:
        """The table as a one-name glob: a file stream then accepts a single file as well as a folder."""
        return f"{self.root}/{{{name}.parquet}}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

