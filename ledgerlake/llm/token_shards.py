"""Token files: a corpus as ids in document order, grammar-compressed shard by shard.

Each shard holds whole documents. Re-Pair replaces frequent pairs of neighbouring ids by
new ids (nonterminals), again and again; the shard stores the remaining sequence, the pair
behind every new id, and how many ids it expands to. With those lengths a reader finds any
position of a shard without decoding what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import string_runs
from ledgerlake.llm.tokens import encoder

SHARD_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "base long, rules binary, expansions binary, sequence binary")
SHARD_TOKENS = 1 << 20
RULE_BYTES = 12


def frequent_pairs(seq: np.ndarray, live: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that occur ``least`` times or more without overlap: all their places, the pairs, and how many places each has.

    Places of one pair stand together, in ascending order. Only pairs at ``live`` places count; afterwards
    these are the places of frequent pairs and of equal ids.
    """
    # In a run of equal ids, every second pair overlaps the one before.
    same = np.flatnonzero(seq[1:] == seq[:-1])
    fresh = np.ones(len(same), bool)
    fresh[1:] = np.diff(same) != 1
    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(same)), 0))
    live[same[(np.arange(len(same)) - begin) % 2 == 1]] = False
    at = np.flatnonzero(live)
    width, place = int(seq.max()).bit_length(), len(seq).bit_length()
    pair = seq[at].astype(np.uint64) << np.uint64(width) | seq[at + 1]
    if 2 * width + place <= 64:
        # One sort of pairs with their places is faster than sorting places by pair.
        both = np.sort(pair << np.uint64(place) | at.astype(np.uint64))
        pair, at = both >> np.uint64(place), (both & np.uint64((1 << place) - 1)).astype(np.int64)
    else:
        order = np.argsort(pair, kind="stable")
        pair, at = pair[order], at[order]
    begin = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    sizes = np.diff(np.append(begin, len(pair)))
    often = sizes >= least
    at, pair, sizes = at[np.repeat(often, sizes)], pair[begin[often]], sizes[often]
    live[:] = False
    live[same] = live[at] = True
    return at, np.stack([pair >> np.uint64(width), pair & np.uint64((1 << width) - 1)], 1).astype(np.uint32), sizes


def compress(ids: np.ndarray, base: int, rounds: int | None = None, least: int | None = None):
    """(pairs, expansion lengths, sequence) of a run of ids, all below ``base``.

    A round counts pairs and replaces each where it is more frequent than the pairs that
    overlap it. Rounds go on until no pair occurs ``least`` times, or up to ``rounds``; by default,
    until none saves more bytes than its rule takes. New ids count up from ``base``. Once they fill two
    bytes, more rules make every id of the sequence wider, so the smaller of both results is taken.

    Replacing ids never makes a rare pair of different ids frequent, nor the pairs that later stand in
    its place. So each round counts only where the last one found frequent pairs or equal ids.
    """
    def result():
        return np.concatenate(pairs), lengths.astype(np.uint32), seq.astype(np.uint16 if base + len(lengths) <= 1 << 16 else np.uint32)

    seq, narrow, pays = ids.astype(np.uint32), None, least or RULE_BYTES // 2 + 1
    pairs, lengths = [np.zeros((0, 2), np.uint32)], np.ones(0, np.int64)
    live = np.ones(max(len(seq) - 1, 0), bool)
    while len(seq) > 1 and len(pairs) - 1 != rounds:
        room = (1 << 16) - base - len(lengths)
        if room <= 0 and narrow is None:
            narrow, pays = result(), least or RULE_BYTES // 4 + 1
            live[:] = True
        at, both, sizes = frequent_pairs(seq, live, pays)
        # Ids that no live place joins stay apart for good, which bounds the size of a wider result.
        if not len(at) or narrow and (
                4 * np.count_nonzero(~live) + RULE_BYTES * len(lengths) >= sum(part.nbytes for part in narrow)):
            break
        # Equally frequent pairs are ranked by a hash, so that a repeated passage folds up evenly.
        mixed = (both[:, 0] * np.uint32(0x9E3779B1) ^ both[:, 1] * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
        rank = np.zeros(len(seq) + 1, np.uint64)
        rank[at + 1] = np.repeat(sizes.astype(np.uint64) << np.uint64(32) | mixed, sizes)
        won = ((rank[1:-1] >= rank[:-2]) & (rank[1:-1] > rank[2:]))[at]
        taken = np.add.reduceat(won, np.cumsum(sizes) - sizes, dtype=np.int64)
        keep = taken >= pays
        if not keep.any():
            break
        if narrow is None and keep.sum() > room:
            keep[np.argsort(-taken, kind="stable")[room:]] = False
        at, both = at[won & np.repeat(keep, sizes)], both[keep]
        sizes = np.ones(both.shape, np.int64)
        old = both >= base
        sizes[old] = lengths[both[old] - np.uint32(base)]
        seq[at] = base + len(lengths) + np.repeat(np.arange(len(both)), taken[keep])
        pairs.append(both)
        lengths = np.concatenate([lengths, sizes.sum(1)])
        # A replaced pair loses its second id and the place between both.
        stay = np.ones(len(seq), bool)
        stay[at] = False
        live = live[stay[:-1]]
        stay[at], stay[at + 1] = True, False
        seq = seq[stay]
    return min((x for x in (narrow, result()) if x), key=lambda x: sum(part.nbytes for part in x))


def expand(pairs: np.ndarray, lengths: np.ndarray, seq: np.ndarray, base: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a compressed run; only what covers them is expanded."""
    seq = seq.astype(np.int64)
    size = np.concatenate([np.ones(base, np.int64), lengths.astype(np.int64)])
    ends = np.cumsum(size[seq])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skip = start - (int(ends[low - 1]) if low else 0)
    seq = seq[low:high]
    ends = np.cumsum(size[seq])
    ids, at = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32), ends - size[seq]
    # Each step writes the ids that are done and splits the others into their pairs.
    while len(seq):
        new = seq >= base
        ids[at[~new]] = seq[~new]
        left, right = pairs[seq[new] - base].astype(np.int64).T
        seq, at = np.concatenate([left, right]), np.concatenate([at[new], at[new] + size[left]])
    return ids[skip:skip + stop - start]


def write_shards(docs: DataFrame, path: str, tokenizer: str, base: int, end_id: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, add ``end_id`` to each document and write the shards to ``path``.

    ``base`` is the number of ids of the vocabulary. Documents stand in ascending ``doc_id``
    order, nulls first, and rows with equal ids by text; a null text is an empty one. An empty
    table gives no shard.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The second key lets rows of one repeated id lie in several partitions.
    ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    end = np.uint32(end_id).tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, first = encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def shard() -> pa.RecordBatch:
            pairs, lengths, seq = compress(np.frombuffer(b"".join(held), np.uint32), base)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first_token": first, "n_tokens": size, "doc_ids": keys,
                "doc_tokens": [len(x) // 4 for x in held], "base": base, "rules": pairs.tobytes(),
                "expansions": lengths.tobytes(), "sequence": seq.tobytes()}], SHARD_ARROW)
        for batch in batches:
            numbers = batch.column("doc_id").to_pylist()
            for row, run in string_runs(batch.column("text")):
                for key, coded in zip(numbers[row:row + len(run)], ids.encode(run)):
                    keys.append(key)
                    held.append(coded + end)
                    size += len(held[-1]) // 4
                    if size >= shard_tokens:
                        yield shard()
                        first, keys, held, size = first + size, [], [], 0
        if held:
            yield shard()

    ordered.mapInArrow(build, SHARD_SCHEMA).write.parquet(path)


SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("base", pa.int64()), ("rules", pa.binary()), ("expansions", pa.binary()),
    ("sequence", pa.binary())])


def shard_ids(row: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one stored shard row."""
    width = np.uint16 if row["base"] + len(row["rules"]) // 8 <= 1 << 16 else np.uint32
    return expand(np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.frombuffer(row["expansions"], np.uint32),
                  np.frombuffer(row["sequence"], width), row["base"], start, stop)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit, little-endian)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, n = shard_ids(row).tobytes(), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first_token"] + ends - n), pa.array(n),
                    pa.array([ids[a:b] for a, b in zip((4 * (ends - n)).tolist(), (4 * ends).tolist())], pa.binary()),
                ], ["part", "doc_id", "start", "n_tokens", "ids"])

    # One row per partition of the writer: small enough to sum up and to send to every task.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    decoded = shards.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return (decoded.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
