"""Fill-in-the-middle texts: the middle of a text moves behind its end, so that a model learns to fill gaps.

Cuts are found in UTF-8 bytes. Only characters of several bytes make bytes and code points differ, so
an index of these alone, their positions and excess bytes, converts between both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import CHUNK_BYTES, byte_set, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
_CONTINUATION = byte_set((0x80, 0xBF))


def _multibyte(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By stretch of the text: where characters of several bytes begin, and the excess bytes before each and in all."""
    for low in range(0, len(data), CHUNK_BYTES):
        part = data[low:low + CHUNK_BYTES]
        at = np.flatnonzero(part >= 0xC0)
        excess = np.zeros(len(at) + 1, np.int64)
        np.cumsum(1 + (part[at] >= 0xE0) + (part[at] >= 0xF0), out=excess[1:])
        yield at + low, excess


def chars_before(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Code points before each byte position; positions lie between characters."""
    chars = cuts.copy()
    for at, excess in _multibyte(data):
        chars -= excess[np.searchsorted(at, cuts)]
    return chars


def bytes_before(data: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Bytes before each code-point position."""
    cuts, earlier = chars.copy(), 0
    for at, excess in _multibyte(data):
        cuts += excess[np.searchsorted(at - excess[:-1] - earlier, chars)]
        earlier += excess[-1]
    return cuts


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """By stretch of the text: first bytes of words of A-Z and a-z, and of all other characters."""
    for low in range(0, len(data), CHUNK_BYTES):
        part = data[low:low + CHUNK_BYTES]
        letter = _LETTERS[part]
        start = ~_CONTINUATION[part]
        start[1:] &= ~(letter[1:] & letter[:-1])
        if low and letter[0] and _LETTERS[data[low - 1]]:
            start[0] = False
        begins = offsets[:-1][(offsets[:-1] >= low) & (offsets[:-1] < low + len(part))]
        start[begins - low] = True
        yield np.flatnonzero(start) + low


def _word_cuts(data: np.ndarray, offsets: np.ndarray, first_draw: np.ndarray, second_draw: np.ndarray):
    """Units of each text, and the bytes before the earlier and the later of two drawn cuts."""
    before = np.zeros(len(offsets), np.int64)
    for starts in _unit_starts(data, offsets):
        before += np.searchsorted(starts, offsets)
    n = np.diff(before)
    draws = np.sort([first_draw % (n + 1), second_draw % (n + 1)], axis=0)
    # A cut after the last unit is the end of the text.
    cuts = np.where(draws == n, offsets[1:], -1)
    ranks, passed = before[:-1] + draws, 0
    for starts in _unit_starts(data, offsets):
        here = (cuts < 0) & (ranks < passed + len(starts))
        cuts[here] = starts[ranks[here] - passed]
        passed += len(starts)
    return n, *cuts


def _character_cuts(data: np.ndarray, offsets: np.ndarray, first_draw: np.ndarray, second_draw: np.ndarray):
    """The same with single characters as units."""
    before = chars_before(data, offsets)
    n = np.diff(before)
    low, high = np.sort([first_draw % (n + 1), second_draw % (n + 1)], axis=0)
    return n, bytes_before(data, before[:-1] + low), bytes_before(data, before[:-1] + high)


def _draw(seed: str, key: Column, k: int) -> Column:
    """The k-th of eight numbers below 2**32 that depend on the seed and the key alone."""
    digits = F.sha2(F.concat(F.lit(seed), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: str = "1:", plain_percent: int = 10, suffix_first_percent: int = 20,
                   whole_words: bool = True) -> DataFrame:
    """Cut every whole text into prefix, middle and suffix, and put the middle last.

    Returns ``document`` (a struct of all columns of ``docs`` but the text, as they are, so no name can
    clash), n (units of the text), form, prefix_chars, middle_chars (code points) and output. Forms:
    ``psm`` (prefix, suffix, middle, each after its marker), ``spm`` (suffix first) and ``plain`` (the
    text as it is; no lengths): empty texts, texts that hold a marker, and ``plain_percent`` of all.
    Units are words of A-Z and a-z and single other characters, or with ``whole_words`` off all
    characters. Cuts depend on seed and doc_id alone, so rows that share a doc_id draw alike and a null
    doc_id draws as an empty one. A null text is an empty one, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    chance = [_draw(seed, F.col("doc_id"), k) for k in range(4)]
    form = (F.when((text == "") | text.rlike(_MARKER) | (chance[2] % 100 >= 100 - plain_percent), "plain")
            .when(chance[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    others = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select(others.alias("document"), form.alias("form"), chance[0].alias("first"), chance[1].alias("second"), text.alias("text"))
    cut = _word_cuts if whole_words else _character_cuts

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                n, low, high = cut(data, offsets, part.column("first").to_numpy(), part.column("second").to_numpy())
                begin, middle, end = chars_before(data, np.concatenate([offsets[:-1], low, high])).reshape(3, -1)
                forms, raw, out = part.column("form").to_pylist(), data.tobytes(), []
                for name, a, b, c, d in zip(forms, offsets.tolist(), low.tolist(), high.tolist(), offsets[1:].tolist()):
                    if name == "plain":
                        out.append(raw[a:d])
                    elif name == "psm":
                        out.append(b"<P>%b<S>%b<M>%b" % (raw[a:b], raw[c:d], raw[b:c]))
                    else:
                        out.append(b"<S>%b<P>%b<M>%b" % (raw[c:d], raw[a:b], raw[b:c]))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays([
                    part.column("document"), pa.array(n), part.column("form"), pa.array(middle - begin, mask=plain),
                    pa.array(end - middle, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                    ["document", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = (rows.select("document").schema.add("n", "long").add("form", "string").add("prefix_chars", "long")
              .add("middle_chars", "long").add("output", "string"))
    return rows.mapInArrow(move, schema)


def restored(output: Column, form: Column) -> Column:
    """The text before its middle was moved. No part holds a marker, so the markers found are the ones put in."""
    parts = F.split(output, _MARKER)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
