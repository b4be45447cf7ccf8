"""Incremental and reversible removal of lines that many documents repeat.

An index folder keeps three tables: every reference of a document to a long line, the exact
state of the lines that enough documents hold, and a cuckoo filter of those lines per shard.
Documents can be added and removed; a removed document's references are taken back, so its
lines count no more and lines that fall below the threshold return to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.cuckoo import CuckooFilter
from ledgerlake.llm.texts import LOWER, WHITE_SPACE, byte_set, span_hashes, text_chunks, word_spans
from ledgerlake.sources.published import PublishedTables

LEAST_DOCS, LEAST_CHARACTERS, SHARDS, SALTS = 5, 40, 64, 8
_CONTINUATION = byte_set((0x80, 0xBF))
SCHEMAS = {
    "references": "line long, bytes long, doc_id long, change int",
    "state": "line long, bytes long, n_docs long, last_doc long",
    "filters": "shard int, filter binary",
}


def line_keys(data: np.ndarray, offsets: np.ndarray, least: int):
    """(text, line number in it, key hash, key bytes) of every line whose key has ``least`` characters or more.

    A key is the line without white space at both ends and with A-Z lower-cased.
    """
    feed = np.flatnonzero(data == 10)
    # A line begins where a text begins and after each line feed.
    begin = np.sort(np.concatenate([offsets[:-1], feed + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], feed]), kind="stable")
    first_line = np.arange(len(offsets) - 1) + np.searchsorted(feed, offsets[:-1])
    row = np.searchsorted(first_line, np.arange(len(begin)), "right") - 1
    start, end, _ = word_spans(data, offsets, WHITE_SPACE)
    low, high = np.searchsorted(start, begin), np.searchsorted(end, ends, "right")
    some = np.flatnonzero(low < high)
    start, end = start[low[some]], end[high[some] - 1]
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~_CONTINUATION[data], out=characters[1:])
    long = characters[end] - characters[start] >= least
    some, start, end = some[long], start[long], end[long]
    return row[some], some - first_line[row[some]], span_hashes(LOWER[data], start, end).view(np.int64), end - start


def references(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """(line, bytes, doc_id): every long line that a document holds, once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                row, _, line, size = line_keys(data, offsets, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line), pa.array(size), batch.column("doc_id").take(pa.array(row + at))], ["line", "bytes", "doc_id"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(find, "line long, bytes long, doc_id long").distinct())


class LineIndex:
    """The lines of all documents added so far, in ``path``.

    Every change publishes its references, state and filters at once. A change that stops midway
    leaves the index as it was and can simply be made again.
    """

    def __init__(self, spark: SparkSession, path: str, least_docs: int = LEAST_DOCS, least_characters: int = LEAST_CHARACTERS):
        self.spark, self.store = spark, PublishedTables(spark, path)
        self.least_docs, self.least_characters = least_docs, least_characters

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, SCHEMAS[name])

    def add(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take back documents as they were added."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, change: int) -> None:
        """Publish the index after a change; only lines of these documents are counted again."""
        published = False
        while not published:
            version = self.store.version()
            files = self.store.files(version)
            folder = f"{self.store.root}/data/{uuid4().hex}"
            references(docs, self.least_characters).withColumn("change", F.lit(change)).write.parquet(f"{folder}/references")
            known, state = files.get("references", []), self.table("state")
            files["references"] = [*known, f"{folder}/references"]
            rows = self.spark.read.schema(SCHEMAS["references"]).parquet(*files["references"])
            if known:
                changed = self.spark.read.parquet(f"{folder}/references").select("line", "bytes")
                rows = rows.join(changed, ["line", "bytes"], "left_semi")
                unchanged = state.join(changed, ["line", "bytes"], "left_anti")
            # Grouped by document first: a line of very many documents is counted in parts.
            live = rows.groupBy("line", "bytes", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
            counted = (live.groupBy("line", "bytes").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
                       .where(F.col("n_docs") >= self.least_docs))
            (counted.unionByName(unchanged) if known else counted).write.parquet(f"{folder}/state")
            self._filters(self.spark.read.schema(SCHEMAS["state"]).parquet(f"{folder}/state"), state).write.parquet(f"{folder}/filters")
            files |= {name: [f"{folder}/{name}"] for name in ("state", "filters")}
            published = self.store.publish(version + 1, files)

    def _filters(self, after: DataFrame, before: DataFrame) -> DataFrame:
        """The filters brought from one state of the lines to the next."""
        keys = ["line", "bytes"]
        lines = (after.select(*keys, F.lit(True).alias("held"))
                 .join(before.select(*keys, F.lit(True).alias("known")), keys, "full")
                 .select(shard_of("line"), "line", F.coalesce("held", F.lit(False)).alias("held"), F.coalesce("known", F.lit(False)).alias("known")))

        def update(lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            held = lines.line[lines.held].to_numpy()
            kept = CuckooFilter.load(old["filter"][0]) if len(old) else CuckooFilter.sized(len(held))
            kept.remove(lines.line[~lines.held].to_numpy())
            if not kept.add(lines.line[lines.held & ~lines.known].to_numpy()):
                kept = CuckooFilter.sized(2 * len(held))
                kept.add(held)
            shard = lines.shard[0] if len(lines) else old.shard[0]
            return pd.DataFrame({"shard": [shard], "filter": [kept.dump()]})

        return lines.groupBy("shard").cogroup(self.table("filters").groupBy("shard")).applyInPandas(update, SCHEMAS["filters"])

    def surplus(self, lines: DataFrame) -> DataFrame:
        """(line, doc_id) of those references (line, bytes, doc_id) that have to go.

        The filters turn away lines that no state row can match; the exact state decides on the
        rest. Every document loses a repeated line but the one with the largest doc_id.
        """
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
        none = F.lit(None)
        # A shard's filter goes before its lines into each of the shard's parts.
        streams = (self.table("filters").select("shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "filter",
                                         *[none.cast("long").alias(c) for c in ("line", "bytes", "doc_id")])
                   .union(lines.select(shard_of("line"), salt, none.cast("binary"), "line", "bytes", "doc_id"))
                   .repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("filter").isNull()))
        names = ["line", "bytes", "doc_id"]

        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place, current = None, None
            for batch in batches:
                line = batch.column("line").fill_null(0).to_numpy()
                spot = batch.column("shard").to_numpy().astype(np.int64) * SALTS + batch.column("salt").to_numpy()
                filters = batch.column("filter")
                heads = np.flatnonzero(filters.is_valid().to_numpy(zero_copy_only=False))
                cuts = np.unique(np.concatenate([[0], heads, np.flatnonzero(np.diff(spot)) + 1, [len(line)]]))
                maybe = np.zeros(len(line), bool)
                for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                    if filters[a].is_valid:
                        place, current = spot[a], CuckooFilter.load(filters[a].as_py())
                        a += 1
                    if current is not None and a < b and spot[a] == place:
                        maybe[a:b] = current.contains(line[a:b])
                yield batch.select(names).filter(pa.array(maybe))

        maybe = streams.mapInArrow(test, "line long, bytes long, doc_id long")
        return (maybe.join(self.table("state"), ["line", "bytes"])
                .where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).select("line", "doc_id"))

    def strip(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """``docs`` without surplus lines, plus ``n_lines`` (before) and ``n_dropped``.

        ``lines`` are the documents' references, if they are at hand. A null text is one empty
        line and stays null. Rows that share a doc_id count as one document.
        """
        lines = references(docs, self.least_characters) if lines is None else lines
        gone = self.surplus(lines).groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line").alias("gone"))
        names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        joined = docs.select(*names).join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left").select(*names, "gone")
        schema = docs.select(*names).schema.add("n_lines", "long").add("n_dropped", "long")
        return joined.mapInArrow(_stripper(names, self.least_characters), schema)


def _stripper(names: list[str], least: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(at, len(offsets) - 1)
                feeds = np.zeros(len(data) + 1, np.int64)
                np.cumsum(data == 10, out=feeds[1:])
                n_lines, n_dropped, text = np.diff(feeds[offsets]) + 1, np.zeros(len(part), np.int64), part.column("text")
                marked = np.flatnonzero(part.column("gone").is_valid().to_numpy(zero_copy_only=False))
                if len(marked):
                    row, number, line, _ = line_keys(data, offsets, least)
                    texts = text.to_pylist()
                    for i in marked.tolist():
                        low, high = np.searchsorted(row, [i, i + 1])
                        drop = set(number[low:high][np.isin(line[low:high], part.column("gone")[i].as_py())].tolist())
                        if drop:
                            texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in drop)
                            n_dropped[i] = len(drop)
                    text = pa.array(texts, text.type)
                yield pa.RecordBatch.from_arrays(
                    [text if c == "text" else part.column(c) for c in names] + [pa.array(n_lines), pa.array(n_dropped)],
                    [*names, "n_lines", "n_dropped"])
    return strip


def shard_of(line: str) -> Column:
    return F.pmod(F.col(line), F.lit(SHARDS)).cast("int").alias("shard")
