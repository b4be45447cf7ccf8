"""Near-duplicate classes by consistent weighted sampling over TF-IDF shingles.

Every text becomes a weighted set of five-word shingles. Improved consistent weighted
sampling draws signature values that two sets share with a probability equal to their
weighted Jaccard similarity; texts that agree on a whole band of values meet in a bucket, and
there their similarity is computed exactly. Linked texts form classes.

Shingle weights need the number of documents that hold each shingle. Those are counted over
the whole corpus in a table of fixed size, indexed by shingle hash, which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import LOWER, WHITE_SPACE, free_name, scramble, span_hashes, text_chunks, window_hashes, word_spans
from ledgerlake.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 miss each other in all bands once in about 5,000 times.
BANDS, ROWS = 12, 3
TABLE_BITS = 18
# What copies share is common in a large group of them, and what was edited is rare. With so small a
# difference in weight, a plain similarity of 0.81 reaches 0.8 in groups of any size.
RARE_EXTRA = 0.05
BLOCK_SHINGLES = 1 << 20


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a chunk, sorted within each text, and each text's first shingle.

    Words are lower-cased and cut at white space. A text of fewer words is one shingle, and one
    without words has none.
    """
    data = LOWER[data]
    start, end, first = word_spans(data, offsets, WHITE_SPACE)
    words, n = span_hashes(data, start, end), np.diff(first)
    row = np.repeat(np.arange(len(n)), n)
    codes = window_hashes(words, SHINGLE_WORDS)
    at = np.flatnonzero(row[:len(codes)] == row[SHINGLE_WORDS - 1:]) if len(codes) else np.zeros(0, np.int64)
    codes, row = codes[at], row[at]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        whole = np.array([window_hashes(words[first[i]:first[i + 1]], n[i])[0] for i in short], np.uint64)
        codes, row = np.concatenate([codes, whole]), np.concatenate([row, short])
    order = np.lexsort((codes, row))
    return codes[order], np.searchsorted(row[order], np.arange(len(n) + 1))


def weighted(codes: np.ndarray, first: np.ndarray, idf: np.ndarray):
    """Distinct shingles of each text with their weights, and each text's first."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(codes)))
    return codes[at], times * idf[codes[at] >> np.uint64(64 - TABLE_BITS)], np.searchsorted(row[at], np.arange(len(first)))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """For each hash slot, the number of documents with a shingle there, over the whole table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                codes, first = shingles(data, offsets)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
                slots = np.unique(row << np.uint64(TABLE_BITS) | codes >> np.uint64(64 - TABLE_BITS))
                total += np.bincount((slots & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64), minlength=len(total))
        # Slots leave in blocks, so that no task receives more than its share of them.
        for k, block in enumerate(np.split(total, 64)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([block.tobytes()], pa.binary())], ["block", "held"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for k, held in zip(batch.column("block").to_pylist(), batch.column("held").to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(held, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "held"])

    schema = "block long, held binary"
    total = np.zeros((64, (1 << TABLE_BITS) // 64), np.int64)
    for block, held in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        total[block] += np.frombuffer(held, np.int64)
    return total.ravel()


def rarity(held: np.ndarray, documents: int) -> np.ndarray:
    """Damped inverse document frequencies, from 1 for common shingles to 1 + RARE_EXTRA for those of one document."""
    n = max(1, documents)
    return 1 + RARE_EXTRA * np.log1p(n / np.maximum(held, 1)) / np.log1p(n)


def _draws(size: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampling variables of a shingle, for each value of 16 bits of its hash."""
    random = np.random.default_rng(20110401)
    return (random.gamma(2, 1, size).astype(np.float32), np.log(random.gamma(2, 1, size)).astype(np.float32),
            random.random(size).astype(np.float32))


def signatures(codes: np.ndarray, weights: np.ndarray, first: np.ndarray, draws) -> np.ndarray:
    """BANDS codes for each text that has shingles (``first`` has no empty span)."""
    r, log_c, beta = draws
    log_w = np.log(weights).astype(np.float32)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.zeros((len(first) - 1, BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        slot = (codes * np.uint64(scramble(np.array([k + 1], np.uint64))[0] | np.uint64(1)) >> np.uint64(48)).astype(np.int32)
        rate = r[slot]
        step = np.floor(log_w / rate + beta[slot])
        score = log_c[slot] - rate * (step - beta[slot] + 1)
        least = np.minimum.reduceat(score, first[:-1])
        at = np.flatnonzero(score == least[row])
        at = at[np.unique(row[at], return_index=True)[1]]
        drawn = scramble(codes[at] + step[at].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        out[:, k // ROWS] = scramble(out[:, k // ROWS] + drawn + np.uint64(k))
    return out


def link_block(keys: np.ndarray, sets: list[np.ndarray], idf: np.ndarray, similarity: float, classes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all texts of a block whose weighted Jaccard similarity reaches the threshold.

    ``classes`` tells which texts earlier links have joined already.

    The text that shares most with the others is compared first. Whatever it links is one
    class already; every pair outside that class is compared, unless links join it by then. So
    the classes are those that all pairs would give.
    """
    n = len(keys)
    codes, row = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(codes))) * idf[codes[at] >> np.uint32(32 - TABLE_BITS)]
    values, codes = np.unique(codes[at], return_inverse=True)
    row = row[at]
    first = np.searchsorted(row, np.arange(n))
    total = np.add.reduceat(weight, first)
    of = np.arange(n) if classes is None else np.unique(classes, return_inverse=True)[1]
    links, mine = [], np.zeros(len(values))

    def compare(x: int) -> None:
        own = slice(first[x], first[x + 1] if x + 1 < n else None)
        mine[codes[own]] = weight[own]
        common = np.add.reduceat(np.minimum(mine[codes], weight), first)
        mine[codes[own]] = 0
        for y in np.flatnonzero((common >= similarity * (total[x] + total - common) - 1e-9) & (of != of[x])):
            if of[y] != of[x]:
                links.append((int(keys[x]), int(keys[y])))
                of[of == of[y]] = of[x]

    center = int(np.argmax(np.add.reduceat(np.bincount(codes)[codes], first) / total))
    compare(center)
    for x in np.flatnonzero(of != of[center]):
        if (of == of[x]).all():
            break
        compare(x)
    return links


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), where root is the least node that links lead to.

    Alternates large and small stars: each pass hangs neighbours below their least neighbour,
    so long chains shorten to half and no step gathers a class in one task.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        state = now


def part_of(node: str, parts: str) -> Column:
    """One of a number of parts, by a hash of the node."""
    return F.pmod(F.xxhash64(node, F.lit(1)), F.col(parts)).cast("int")


def _left_over(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Blocks in which the members of large buckets that their lead's class lacks meet all other members.

    Most members of a large group of near copies are in that class by now, so the others fill few
    parts, and the work grows with the group and not with its square.
    """
    found = classes.groupBy("node").agg(F.min("root").alias("class"))
    leads = found.toDF("lead", "lead_class")
    known = (members.join(found, "node", "left").join(leads, "lead", "left").withColumn("class", F.coalesce("class", "node"))
             .withColumn("outside", F.col("class") != F.coalesce("lead_class", "lead")))
    rest = known.where("outside").groupBy("bucket").agg(F.ceil(F.sum("bytes") / (2 * BLOCK_SHINGLES)).cast("int").alias("rest_parts"))
    known = known.join(rest, "bucket")
    every = known.select("node", "class", "bucket", F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)).alias("rest"), "part")
    outside = known.where("outside").select("node", "class", "bucket", part_of("node", "rest_parts").alias("rest"),
                                            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return every.union(outside).select("node", "class", F.xxhash64("bucket", "rest", "part").alias("block")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_hash, class_id, class_size, kept) for every row of ``docs``.

    A class holds all documents that links of the given weighted Jaccard similarity join;
    ``class_id`` is its smallest doc_id, and one row with that id is ``kept``. Copies count as links. A document without any word is a
    class of its own: its class_id is its doc_id. Null and repeated ids are kept as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    held = document_frequencies(docs)
    idf = rarity(held, docs.count())
    table = run_folder(spark, "near_duplicates")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws, row_id = _draws(), TaskContext.get().partitionId() << 36
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                codes, first = shingles(data, offsets)
                n = len(first) - 1
                some = np.flatnonzero(np.diff(first))
                kept, weights, begin = weighted(codes, first, idf)
                bands: list = [None] * n
                if len(some):
                    drawn = signatures(kept, weights, np.append(begin[some], begin[-1]), draws).astype(np.int64)
                    for i, x in zip(some.tolist(), drawn):
                        bands[i] = x
                packed, cuts = (codes >> np.uint64(32)).astype(np.uint32).tobytes(), (4 * first).tolist()
                sets = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row_id, row_id + n)), batch.column("doc_id").slice(row, n), batch.column("text_hash").slice(row, n),
                    pa.array([blake2b(x, digest_size=16).digest() if x else None for x in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())], SKETCH)
                row_id += n

    docs.mapInArrow(sketch, "row long, doc_id long, text_hash long, digest binary, bands array<long>, shingles binary").write.parquet(f"{table}/sketches")
    sketches = spark.read.parquet(f"{table}/sketches")

    # Equal texts are one node, the first row that holds them.
    nodes = sketches.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("least"), F.count("*").alias("copies"))
    banded = (sketches.select("row", "bands", F.octet_length("shingles").alias("bytes"))
              .join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
              .select(F.col("row").alias("node"), F.explode("bands").alias("bucket"), "bytes"))
    # Buckets with the same members need one look only. A large one is cut into parts; its least node leads it.
    (banded.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("bytes").alias("held"), F.min("node").alias("lead"))
     .where("n > 1").groupBy("n", "who").agg(F.min_by(F.struct("bucket", "held", "lead"), "bucket").alias("b"))
     .select("b.bucket", "b.lead", F.ceil(F.col("b.held") / (2 * BLOCK_SHINGLES)).cast("int").alias("parts")).write.parquet(f"{table}/buckets"))
    shared = spark.read.parquet(f"{table}/buckets")
    members = banded.join(shared, "bucket").withColumn("part", part_of("node", "parts"))

    def linked(blocks: DataFrame, name: str) -> DataFrame:
        """The links within blocks of (node, class, block), as a written table."""
        rows = blocks.join(sketches.select(F.col("row").alias("node"), "shingles"), "node").repartition("block").sortWithinPartitions("block")
        rows.mapInArrow(link, "a long, b long").write.parquet(f"{table}/{name}")
        return spark.read.parquet(f"{table}/{name}")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*[batch.column(c).to_pylist() for c in ("block", "node", "class")], batch.column("shingles"))
        for _, block in groupby(rows(), key=itemgetter(0)):
            _, keys, known, sets = zip(*block)
            found = link_block(np.array(keys), [np.frombuffer(x.as_buffer(), np.uint32) for x in sets], idf, similarity, np.array(known))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    # Each part is compared within itself and with the bucket's lead.
    spots = F.when(F.col("node") == F.col("lead"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    links = linked(members.select("node", F.col("node").alias("class"), "bucket", F.explode(spots).alias("part"))
                   .select("node", "class", F.xxhash64("bucket", "part").alias("block")), "first_links")
    if not shared.where("parts > 1").isEmpty():
        links = links.union(linked(_left_over(members.where("parts > 1"), connected(links)), "more_links"))
    classes = connected(links)
    joined = nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    whole = joined.groupBy("root").agg(F.min("least").alias("least"), F.sum("copies").alias("class_size"))
    of_text = joined.select("digest", "root").join(whole, "root").select("digest", "least", "class_size")
    return sketches.select("row", "doc_id", "text_hash", "digest").join(of_text, "digest", "left").select(
        "doc_id", "text_hash", F.coalesce("least.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce(F.col("least.row") == F.col("row"), F.lit(True)).alias("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest doc_id.

    Rows that repeat both id and text count once, also among documents without words.
    """
    found = near_duplicates(spark, docs, similarity).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    path = run_folder(spark, "near_duplicates/extra_rows")
    found.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").write.parquet(path)
    # A written table has a known size: while it is small, Spark sends it to the texts instead of moving them.
    extra, names = spark.read.parquet(path), docs.columns
    text_hash = free_name("text_hash", docs)
    docs = docs.withColumn(text_hash, F.xxhash64("text"))
    same = docs["doc_id"].eqNullSafe(extra["found_id"]) & (docs[text_hash] == extra["found_hash"])
    repeated = docs.join(extra.where("kept"), same, "left_semi").dropDuplicates(["doc_id", text_hash])
    return docs.join(extra, same, "left_anti").union(repeated).select(*names)


SKETCH = ["row", "doc_id", "text_hash", "digest", "bands", "shingles"]
