"""Lasting tables that change together.

A folder holds the tables' files and numbered manifests, each naming the files of every table. Readers
take the newest manifest, so they see all of a change or none of it. A change is written to files of
its own first and then published as the next manifest. The file system lets only one writer create
that, as it does for the commits of a stream; a writer that comes second starts over from what the
first one published.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark._jvm
        self._fs = jvm.org.apache.hadoop.fs
        self._files = self._fs.FileContext.getFileContext(
            self._path(self.root).toUri(), spark._jsc.hadoopConfiguration())
        self._keep_existing = spark.sparkContext._gateway.new_array(self._fs.Options.Rename, 0)

    def _path(self, *parts: str):
        return self._fs.Path("/".join(parts))

    def _manifest(self, version: int):
        return self._path(self.root, "manifests", f"{version:09d}.json")

    def version(self) -> int:
        """The newest manifest's number; 0 if nothing was published yet."""
        folder = self._path(self.root, "manifests")
        if not self._files.util().exists(folder):
            return 0
        names = [f.getPath().getName() for f in self._files.util().listStatus(folder)]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def files(self, version: int) -> dict[str, list[str]]:
        """The folders of each table at a version."""
        if not version:
            return {}
        text = self.spark.read.text(self._manifest(version).toString(), wholetext=True).first().value
        return {name: [f"{self.root}/{p}" for p in paths] for name, paths in json.loads(text).items()}

    def tables(self) -> dict[str, DataFrame]:
        """All tables as the newest manifest has them."""
        return {name: self.spark.read.parquet(*paths) for name, paths in self.files(self.version()).items()}

    def read(self, name: str, schema: str) -> DataFrame:
        """One table, empty if it was never published."""
        paths = self.files(self.version()).get(name)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, version: int, files: dict[str, list[str]]) -> bool:
        """Create the manifest of a version; False if another writer did so first."""
        jvm = self.spark._jvm
        text = json.dumps({name: [p[len(self.root) + 1:] for p in paths] for name, paths in files.items()}, indent=1)
        draft = self._path(self.root, "manifests", f".{uuid.uuid4().hex}")
        flags = jvm.java.util.EnumSet.of(self._fs.CreateFlag.CREATE)
        parents = self.spark.sparkContext._gateway.new_array(self._fs.Options.CreateOpts, 1)
        parents[0] = self._fs.Options.CreateOpts.createParent()
        out = self._files.create(draft, flags, parents)
        out.write(bytearray(text.encode()))
        out.close()
        try:
            # A rename without an option to overwrite fails if the target exists.
            self._files.rename(draft, self._manifest(version), self._keep_existing)
        except Exception:
            self._files.delete(draft, False)
            if self.version() < version:
                raise
            return False
        return True

    def update(self, build: Callable[[dict[str, DataFrame]], dict[str, DataFrame]], append: bool = False) -> dict[str, DataFrame]:
        """Publish what ``build`` makes of the current tables, and return all tables.

        ``build`` gives the tables to replace, or with ``append`` the rows to add to them. It is called
        again if another writer published in the meantime. Nothing is published if it gives no tables.
        """
        while True:
            version = self.version()
            files = self.files(version)
            made = build({name: self.spark.read.parquet(*paths) for name, paths in files.items()})
            if not made:
                return self.tables()
            folder = f"{self.root}/data/{uuid.uuid4().hex}"
            for name, rows in made.items():
                rows.write.parquet(f"{folder}/{name}")
                files[name] = [*(files.get(name, []) if append else []), f"{folder}/{name}"]
            if self.publish(version + 1, files):
                return self.tables()
