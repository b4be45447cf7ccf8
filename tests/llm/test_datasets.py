"""Manifest, fill-in-the-middle and shards on small rows that the tests make up, odd ones included."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm import balanced_shards, infill, merkle
from ledgerlake.llm.positions import number_rows

# Made-up rows: null, empty, blank, repeated and without an id.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (4, "One two"), (None, "no id"), (None, None), (5, "a <S> b"), (6, "é" * 50_000)]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


def test_positions_are_gapless_in_every_key(spark, folder):
    rows = spark.range(2000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("key"),
                                    (-F.col("id")).alias("n"))
    found = defaultdict(list)
    for r in number_rows(spark, rows, "key", ["n"], folder).collect():
        found[r.key].append((r.position, r.n, r.held))
    assert sum(map(len, found.values())) == 2000
    for held in found.values():
        held.sort()
        assert [x[0] for x in held] == list(range(len(held))) and {x[2] for x in held} == {len(held)}
        assert [x[1] for x in held] == sorted(x[1] for x in held)


def test_manifest_over_many_superblocks(spark, folder):
    """One source above three levels of documents, and more sources than one superblock holds."""
    large, sources = 4_200, 40
    leaf = F.sha2(F.col("id").cast("string"), 256)
    rows = spark.range(large + sources).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < large, "a").otherwise(F.format_string("b%05d", "id")).alias("source"),
        leaf.alias("leaf"), F.when(F.col("id") % 1000 == 7, F.sha2(F.lit("changed"), 256)).otherwise(leaf).alias("claimed"))
    got = merkle.manifest(spark, rows, folder, height=1).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).drop("proof").collect()
    leaves = [sha(str(k)) for k in range(large + sources)]
    subroots = [root_of(leaves[:large]), *leaves[large:]]
    assert len(got) == large + sources and {r.root for r in got} == {root_of(subroots)} == {r.again for r in got}
    for r in got:
        assert r.leaf == leaves[r.doc_id] and r.subroot == subroots[max(0, r.doc_id - large + 1)]
        assert (r.folded_root == r.root) == (r.doc_id % 1000 != 7)


def test_manifest_of_odd_rows(spark, texts, folder):
    rows = texts(ODD).select("doc_id", F.lit(None).cast("string").alias("source"), F.lit("x").alias("tree"), F.lit(1).alias("position"),
                             merkle.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    rows = rows.withColumn("claimed", F.col("leaf"))
    got = merkle.manifest(spark, rows, folder).collect()
    assert len(got) == len(ODD) and all(r.folded_root == r.root == r.subroot for r in got)
    one = merkle.manifest(spark, rows.where("doc_id = 3"), folder + "_one").first()
    assert one.leaf == one.subroot == one.root == sha("1:33: \n\t") and one.proof == []
    assert merkle.manifest(spark, rows.limit(0), folder + "_none").count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab é€😀\n"), max_size=30))
def test_bytes_and_code_points_convert(text):
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.arange(len(text) + 1)
    cuts = np.array([len(text[:k].encode()) for k in chars])
    assert infill.bytes_before(data, chars).tolist() == cuts.tolist()
    assert infill.chars_before(data, cuts).tolist() == chars.tolist()


@pytest.mark.parametrize("whole_words", [True, False])
def test_infill_keeps_odd_and_long_texts(spark, whole_words):
    """Texts beyond one stretch of work, and columns named like those of the result."""
    long = "añb €c 😀 word\n" * 120_000
    rows = [(d, t, "mine", d) for d, t in [*ODD, (7, long), (8, "a" * 1_500_000), (9, long), (10, "x" + long)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    got = infill.fill_in_middle(docs, plain_percent=0, whole_words=whole_words).withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.document.doc_id, r.again) for r in got) == Counter((d, t or "") for d, t, *_ in rows)
    assert all(r.document.form == "mine" and r.document.n == r.document.doc_id for r in got)
    for r in got:
        assert (r.form == "plain") == (r.again == "" or "<S>" in r.again) == (r.prefix_chars is None)
        if r.form == "psm":
            assert r.output[3 + r.prefix_chars:][:3] == "<S>" and r.output[-3 - r.middle_chars:][:3] == "<M>"
        if not whole_words:
            assert r.n == len(r.again)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_least_loaded_shard_takes_the_next():
    assert balanced_shards.least_loaded([9, 7, 6, 5, 4, 1], 3) == [0, 1, 2, 2, 1, 0]


def test_shards_of_odd_rows_and_a_hot_text(spark, texts, folder):
    """A third of the rows share one text; the others are spread over the remaining shards."""
    rows = ODD + [(100 + k, "the same words" if k % 3 == 0 else f"text {k}") for k in range(3000)]
    got = balanced_shards.assign_shards(spark, texts(rows), folder, shards=8).collect()
    assert Counter(r.doc_id for r in got) == Counter(d for d, _ in rows)
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r["size"]].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and all(len(x) == 1 for x in homes.values())
    # The text of 100,000 bytes and the hot text fill a shard each.
    others = sorted(loads.values())[:6]
    assert max(others) - min(others) <= 30
    assert balanced_shards.assign_shards(spark, texts([]), folder + "_none").count() == 0
