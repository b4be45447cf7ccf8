"""Packing documents into fixed-length training sequences by shortest-pack-first over a length histogram."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import string_runs
from ledgerlake.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, part_rank long"


def pack_lengths(histogram: dict[int, int], size: int) -> np.ndarray:
    """Slots for every piece of a length histogram: rows of (length, first rank, count, first sequence, offset).

    Lengths are placed longest first, each into the pack with the most room left. Packs with
    the same contents are one group with a count, so the work depends on the number of
    lengths and not on the number of pieces. Pieces ``first rank`` and after of that length go to
    ``first sequence`` and after, one each, at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (first sequence, count)
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        # Packs that just took a piece are tried again until none has room for the length.
        while left and (free := max(room, default=0)) >= length:
            groups = room.pop(free)
            while groups and left:
                first, count = groups.pop()
                used = min(count, left)
                slots.append((length, rank, used, first, size - free))
                room[free - length].append((first, used))
                if used < count:
                    groups.append((first + used, count - used))
                left, rank = left - used, rank + used
            if groups:
                room[free] = groups
        while left:
            # Pieces of this length also fill up the packs that they open.
            each = max(1, size // length)
            packs = max(1, left // each)
            here = min(each, left)
            for k in range(here):
                slots.append((length, rank, packs, sequences, k * length))
                rank += packs
            left -= here * packs
            room[size - here * length].append((sequences, packs))
            sequences += packs
    return np.array(slots, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut it into pieces of at most ``size`` ids.

    One row per piece: doc_id, start (ids of its document before it), length, doc_tokens, ids
    (unsigned 32-bit, little-endian), and its rank among the pieces of that length in its
    partition. A null text is an empty one and gives one piece that holds ``end_id``.
    """
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, ranks = encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for row, run in string_runs(batch.column("text")):
                out = []
                for key, coded in zip(keys[row:row + len(run)], ids.encode(run)):
                    coded += end
                    n = len(coded) // 4
                    for start in range(0, n, size):
                        length = min(size, n - start)
                        out.append((key, start, length, n, coded[4 * start:4 * (start + length)], part, ranks[length]))
                        ranks[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), PIECE_ARROW.types)], schema=PIECE_ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                         ("ids", pa.binary()), ("part", pa.int32()), ("part_rank", pa.int64())])


def place_pieces(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (columns length, part and part_rank; others are kept).

    ``pieces`` must be a written table, since it is read twice and ranks have to agree.
    """
    # At most one row per length: the histogram is bounded by the sequence length.
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("held"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("held").alias("n")).collect()}
    slots = pack_lengths(histogram, size)
    order = np.lexsort((slots[:, 1], slots[:, 0]))
    slots = slots[order]
    firsts = (slots[:, 0] << 48) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = slots[np.searchsorted(firsts, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 3] + rank.to_numpy() - slot[:, 1], "offset": slot[:, 4]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first_rank"))
    return (pieces.join(first, ["part", "length"])
            .withColumn("place", place("length", F.col("first_rank") + F.col("part_rank")))
            .select(*[c for c in pieces.columns if c not in ("part", "part_rank")], "place.*"))
