"""Benchmark decontamination: find and cut passages of test items in training texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.phrase_index import SYMBOL_BITS, PhraseIndex
from ledgerlake.llm.texts import LOWER, NOT_ALPHANUMERIC, span_hashes, text_chunks, window_hashes, word_spans
from ledgerlake.session import run_folder

WINDOW = 10
SHARD_BYTES = 2 << 20
SPAN = "first_word int, end_word int, first_byte int, end_byte int"
FOUND = {"n_words": "long", "spans": f"array<struct<{SPAN.replace(' int', ':int')}>>", "items": "array<string>"}
SPAN_ARROW = pa.list_(pa.struct([(x.split()[0], pa.int32()) for x in SPAN.split(", ")]))


def words(data: np.ndarray, offsets: np.ndarray):
    """Word hashes, their bytes and each text's first word; A-Z are lower-cased."""
    data = LOWER[data]
    start, end, first = word_spans(data, offsets, NOT_ALPHANUMERIC)
    return span_hashes(data, start, end), start, end, first


class TestPhrases:
    """All windows of a block of test items, by length.

    Only the items' word hashes travel to the tasks; the windows are made from them there.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.names, self.window = [item for item, _ in items], window
        found = [words(data, offsets) for _, data, offsets in text_chunks(pa.array([text for _, text in items], pa.string()))]
        self.hashes = np.concatenate([hashes for hashes, *_ in found])
        self.counts = np.concatenate([np.diff(first) for *_, first in found])

    @cached_property
    def by_length(self) -> list[tuple[np.ndarray, Callable[[int], set[str]]]]:
        """For each window length: the different windows as rows of word hashes, and the items that hold the n-th."""
        first, out = np.cumsum(self.counts) - self.counts, []
        sizes = np.minimum(self.counts, self.window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            windows = self.counts[items] - size + 1
            owner = np.repeat(items, windows)
            start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            _, one, same = np.unique(window_hashes(self.hashes, size)[start], return_index=True, return_inverse=True)
            order = np.argsort(same, kind="stable")
            cuts = np.append(np.searchsorted(same[order], np.arange(len(one))), len(order))
            out.append((self.hashes[start[one][:, None] + np.arange(size)], partial(self._holders, owner[order], cuts)))
        return out

    def _holders(self, owner: np.ndarray, cuts: np.ndarray, n: int) -> set[str]:
        return {self.names[k] for k in owner[cuts[n]:cuts[n + 1]].tolist()}


def symbols(hashes: np.ndarray) -> np.ndarray:
    """A symbol from 2 up for each word; 1 separates texts and is in no phrase."""
    return (hashes % np.uint64((1 << SYMBOL_BITS) - 2) + np.uint64(2)).astype(np.uint16)


def search(hashes: np.ndarray, first: np.ndarray, phrases: TestPhrases) -> Iterator[tuple[np.ndarray, np.ndarray, int, Callable[[int], set[str]]]]:
    """(phrase, first word, words, items of each phrase) for all occurrences in a shard of texts."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    # One separator after each text, so that no phrase runs from one text into the next.
    text = np.ones(len(hashes) + n, np.uint16)
    text[np.arange(len(hashes)) + row] = symbols(hashes)
    index = PhraseIndex(text)
    for wanted, items in phrases.by_length:
        who, place = index.find(symbols(wanted))
        place = place - np.searchsorted(first[1:] + np.arange(n), place, "right")
        # Different words may share a symbol, so the words themselves decide.
        same = np.ones(len(who), bool)
        for k in range(wanted.shape[1]):
            same &= hashes[np.minimum(place + k, len(hashes) - 1)] == wanted[who, k]
        yield who[same], place[same], wanted.shape[1], items


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def item_blocks(benchmark: DataFrame, characters: int) -> Iterator[list[tuple[str, str]]]:
    """The test items in blocks of a bounded size, so that no task holds a benchmark whole."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((item or "", text))
        size += len(text)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_characters: int = 8 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items``: where test items occur in each text.

    A passage is any run of ``window`` words of an item (columns item_id and text), or the whole
    item if it has fewer. Overlapping passages merge into one span of words and of UTF-8 bytes.
    Null texts have no words, items without words match nothing, and an item_id that is null
    counts as an empty one. Each block of items is searched in all documents; an index covers
    the texts of one shard and lives no longer than its task.
    """
    names = [c for c in docs.columns if c not in FOUND]
    docs = docs.select(*names, F.lit(0).cast("long").alias("n_words"),
                       *[F.expr(f"cast(array() as {FOUND[c]})").alias(c) for c in ("spans", "items")])
    path = run_folder(docs.sparkSession, "benchmark_passages")
    for k, block in enumerate(item_blocks(benchmark, block_characters) if benchmark is not None else []):
        if k:
            # What is found so far is stored, so that a task never holds more than one block of items.
            docs.write.parquet(f"{path}/{k}")
            docs = docs.sparkSession.read.parquet(f"{path}/{k}")
        docs = docs.mapInArrow(_finder(TestPhrases(block, window), names), docs.schema)
    return docs


def _finder(phrases: TestPhrases, names: list[str]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text"), SHARD_BYTES):
                hashes, start, end, first = words(data, offsets)
                part = batch.slice(at, len(offsets) - 1)
                spans, items = defaultdict(list), defaultdict(set)
                for who, place, size, owners in search(hashes, first, phrases) if len(hashes) else []:
                    rows = np.searchsorted(first, place, "right") - 1
                    for row, p, w in zip(rows.tolist(), place.tolist(), who.tolist()):
                        spans[row].append((p, p + size))
                        items[row].update(owners(w))
                old_spans, old_items = part.column("spans"), part.column("items")
                new_spans, new_items = [], []
                if spans:
                    for row in range(len(part)):
                        if row not in spans:
                            new_spans.append(old_spans[row].as_py())
                            new_items.append(old_items[row].as_py())
                            continue
                        begin = int(first[row])
                        known = [(x["first_word"] + begin, x["end_word"] + begin) for x in old_spans[row].as_py()]
                        new_spans.append([{"first_word": a - begin, "end_word": b - begin, "first_byte": int(start[a] - offsets[row]),
                                           "end_byte": int(end[b - 1] - offsets[row])} for a, b in merge(known + spans[row])])
                        new_items.append(sorted(items[row].union(old_items[row].as_py())))
                    old_spans, old_items = pa.array(new_spans, SPAN_ARROW), pa.array(new_items, pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(np.diff(first)), old_spans, old_items], [*names, *FOUND])
    return find


def hit_words(spans: str = "spans") -> Column:
    """Words that lie inside any passage."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x.end_word - x.first_word)


def without_passages(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span cut out; texts without spans stay as they are."""
    spans = F.col(spans)

    def kept(data: Column) -> Column:
        """The parts before each span and after the last; parts begin and end between characters."""
        def part(k: Column) -> Column:
            start = F.coalesce(F.get(spans, k - 1)["end_byte"], F.lit(0))
            return F.decode(F.substring(data, start + 1, F.coalesce(F.get(spans, k)["first_byte"], F.octet_length(data)) - start), "UTF-8")
        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), part), "")

    # As an array's only element the text is encoded once and not for every part.
    cut = F.get(F.transform(F.array(F.encode(F.col(text), "UTF-8")), kept), 0)
    return F.when(F.size(spans) > 0, cut).otherwise(F.col(text))
