"""Document quality rules whose thresholds follow the corpus, per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import (
    WHITE_SPACE, byte_set, scramble, span_hashes, sums_by_row, text_chunks, window_hashes, word_spans)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words"]
WINDOW = 5
_SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_CONTINUATION = byte_set((0x80, 0xBF))
_NEW_LINE = byte_set((10, 10))


def repeated(codes: np.ndarray) -> np.ndarray:
    """True where a code occurs more than once."""
    ordered = np.sort(codes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(codes), bool)
    return twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of every text of a chunk."""
    start, end, first = word_spans(data, offsets, WHITE_SPACE)
    n_words = np.diff(first)
    inside = ~WHITE_SPACE[data]
    chars = sums_by_row(inside & ~_CONTINUATION[data], offsets)

    # Lines with a word that equal an earlier line of their text.
    line_start, line_end, first_line = word_spans(data, offsets, _NEW_LINE)
    row = np.repeat(np.arange(len(n_words)), np.diff(first_line))
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    salt = scramble(np.arange(1, len(n_words) + 1, dtype=np.uint64))
    codes, row = (span_hashes(data, line_start, line_end) ^ salt[row])[worded], row[worded]
    later = np.ones(len(codes), bool)
    later[np.unique(codes, return_index=True)[1]] = False
    dup_lines = np.bincount(row[later], minlength=len(n_words))

    # Words covered by a window of consecutive words that occurs again in the text.
    word_row = np.repeat(np.arange(len(n_words)), n_words)
    words = span_hashes(data, start, end)
    echoes = np.zeros(len(words), bool)
    echoes[1:] = (words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])
    windows = window_hashes(words, WINDOW)
    if len(windows):
        whole = np.flatnonzero(word_row[:len(windows)] == word_row[WINDOW - 1:])
        at = whole[repeated(windows[whole] ^ salt[word_row[whole]])]
        cover = np.zeros(len(start) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)
        repeat_words = sums_by_row(np.cumsum(cover)[:-1] > 0, first)
    else:
        repeat_words = np.zeros(len(n_words), np.int64)
    return [n_words, chars, sums_by_row(_SYMBOLS[data], offsets), dup_lines, repeat_words,
            sums_by_row(echoes, first)]


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its COUNTS; a null text has no words."""
    names = [c for c in docs.columns if c not in (text, *COUNTS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(text)):
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(x.astype(np.int64)) for x in text_counts(data, offsets)],
                    names + COUNTS)

    schema = docs.select(*names).schema
    for c in COUNTS:
        schema = schema.add(c, "long")
    return docs.select(*names, text).mapInArrow(count, schema)


class Signal:
    """A ratio that marks unusual text: how many spreads from the median are still usual,
    and the least spread, for groups whose documents hardly differ."""

    def __init__(self, ratio: Column, spread: float, low: bool = False, times: float = 5.0):
        self.ratio, self.spread, self.low, self.times = ratio, spread, low, times


def signals() -> dict[str, Signal]:
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbols": Signal(F.col("n_symbols") / words, 0.05),
        "echoes": Signal(F.col("n_echo_words") / words, 0.05),
        "word_length": Signal(F.col("word_chars") / words, 1.0, low=True),
    }


def base_failed() -> Column:
    """Under 10 words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def group_sketches(counts: DataFrame, by: list[str]) -> DataFrame:
    """One mergeable quantile sketch per signal and group, over the documents that pass the base rules.

    Sketches of several runs can be united and merged, so new data needs no second look at the old.
    """
    usual = counts.where(~base_failed())
    return usual.groupBy(*by).agg(
        F.count("*").alias("n_docs"),
        *[F.kll_sketch_agg_double(s.ratio.cast("double"), F.lit(400)).alias(name) for name, s in signals().items()])


def merge_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    return sketches.groupBy(*by).agg(
        F.sum("n_docs").alias("n_docs"), *[F.kll_merge_agg_double(name).alias(name) for name in signals()])


def limits(sketches: DataFrame) -> DataFrame:
    """Replace each sketch by the lowest and highest usual value of its signal."""
    for name, s in signals().items():
        low, middle, high = [F.when(F.col("n_docs") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (0.25, 0.5, 0.75)]
        reach = s.times * F.greatest(high - low, F.lit(s.spread))
        sketches = sketches.withColumn(name, F.struct(
            (middle - reach if s.low else F.lit(float("-inf"))).alias("low"), (middle + reach).alias("high")))
    return sketches


def judge(spark: SparkSession, counts: DataFrame, weight_docs: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a written table of counts with columns lang and source.

    A document is kept if it passes the base rules and every signal lies within the limits of
    its language and source. Those are a mean of the group's own limits and the language's, which
    count as much as ``weight_docs`` documents do; so the larger a group, the more its own limits
    matter. A language's limits are likewise a mean with the corpus's. Null languages and sources
    are groups of their own, and a group whose documents all fail the base rules has no say.
    """
    names = list(signals())
    groups = group_sketches(counts, ["lang", "source"])
    languages = merge_sketches(groups, ["lang"])
    corpus = limits(merge_sketches(languages, [])).first()
    own = limits(groups).alias("g").join(limits(languages).alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))

    def overall(name: str, end: str) -> Column:
        return F.lit(corpus[name][end] if corpus[name] else None).cast("double")

    def mean(group: str, name: str, end: str, wider: Column) -> Column:
        share = F.col(f"{group}.n_docs") / (F.col(f"{group}.n_docs") + weight_docs)
        return F.coalesce(share * F.col(f"{group}.{name}.{end}") + (1 - share) * wider, wider)

    table = own.select(
        F.col("g.lang").alias("group_lang"), F.col("g.source").alias("group_source"),
        *[F.struct(*[mean("g", n, end, mean("l", n, end, overall(n, end))).alias(end) for end in ("low", "high")]).alias(f"limits_{n}")
          for n in names])
    usual = F.lit(True)
    for name, s in signals().items():
        usual &= s.ratio.between(F.col(f"limits_{name}.low"), F.col(f"limits_{name}.high"))
    judged = counts.join(table, counts.lang.eqNullSafe(F.col("group_lang")) & counts.source.eqNullSafe(F.col("group_source")), "left")
    return (judged.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
            .drop("group_lang", "group_source", *[f"limits_{n}" for n in names]))
