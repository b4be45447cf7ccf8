"""A Merkle tree over a dataset, with a proof for every document.

The documents of each source are the leaves of a tree, in ascending order of their ids, and the
trees' roots are the leaves of one more. Any copy of a document can be checked against the
dataset's root with nothing but its proof.

A proof is a list of levels from the leaf upwards. Each level is the text that its parent is the
digest of, with ``OWN`` in place of the digest on the document's own way up. So a check is one
replacement and one digest per level; see ``folded``.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.positions import number_rows

FANOUT = 16
# Levels that a superblock spans: its up to 4,096 nodes are reduced, proved and folded in one place.
LEVELS = 3
DIGEST_CHARS = 64
OWN = "*"


def leaf_digest(*columns: Column) -> Column:
    """The hex sha256 of a row: each value as its number of UTF-8 bytes, a colon and its text; nulls as ``-``."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(OWN), digest), 256))


def proof_digest(proof: Column) -> Column:
    """The hex sha256 of all sibling digests of a proof, from the leaf upwards and left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(digests: list[str], held: int, height: int) -> tuple[list[list[str]], str]:
    """The runs of every level of a superblock, and the digest at its top.

    ``held`` is the number of nodes of the whole tree at this level. A tree that fits into the block
    ends where one node is left; others go up all ``height`` levels, so that their tops lie on one level.
    """
    levels = []
    while len(digests) > 1 if held <= FANOUT ** height else len(levels) < height:
        levels.append(["".join(digests[k:k + FANOUT]) for k in range(0, len(digests), FANOUT)])
        digests = list(map(_digest, levels[-1]))
    return levels, digests[0]


def _sibling_levels(levels: list[list[str]], place: int) -> Iterator[str]:
    for runs in levels:
        run, at = runs[place // FANOUT], place % FANOUT * DIGEST_CHARS
        yield run[:at] + OWN + run[at + DIGEST_CHARS:]
        place //= FANOUT


def _block_tops(nodes: DataFrame, height: int) -> DataFrame:
    """One row per superblock: its tree, its position among the tree's superblocks, their number and its top."""
    size = FANOUT ** height

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        held = int(block.held.iloc[0])
        return pd.DataFrame({"tree": block.tree.iloc[:1], "position": block.position.iloc[:1] // size, "held": -(-held // size),
                             "digest": reduce_block(block.digest.tolist(), held, height)[1]})

    return nodes.select("tree", "position", "held", "digest").groupBy("tree", F.expr(f"position div {size}")).applyInPandas(
        top, "tree string, position long, held long, digest string")


def _prove(nodes: DataFrame, outer: DataFrame, height: int, columns: str) -> DataFrame:
    """Cogroup nodes with the outer nodes of their superblock, and finish their proofs.

    ``outer`` has one row per superblock: below_tree, below_block, subroot, root and the proof of its
    top. ``columns`` lists the columns of the result, some of ``nodes`` and some made here.
    """
    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), outer.iloc[0]
        levels, top = reduce_block(block.digest.tolist(), int(block.held.iloc[0]), height)
        upper, roots = list(above.proof), {}
        proofs, folds = [], []
        for place, digest in enumerate(block.claimed):
            local = list(_sibling_levels(levels, place))
            for level in local:
                digest = _digest(level.replace(OWN, digest))
            # Unchanged leaves meet in the same top, which is folded once.
            if digest not in roots:
                end = digest
                for level in upper:
                    end = _digest(level.replace(OWN, end))
                roots[digest] = end
            proofs.append(local + upper)
            folds.append(roots[digest])
        return block.assign(proof=proofs, folded_root=folds, root=above.root, subroot=above.subroot)[names]

    names, size = [c.split()[0] for c in columns.split(", ")], FANOUT ** height
    return (nodes.groupBy("tree", F.expr(f"position div {size}"))
            .cogroup(outer.groupBy("below_tree", "below_block")).applyInPandas(prove, columns))


def manifest(spark: SparkSession, leaves: DataFrame, folder: str, height: int = LEVELS) -> DataFrame:
    """The dataset's root and each document's proof, from rows of doc_id, source, leaf and claimed.

    ``leaf`` is the digest of the document as the dataset holds it, ``claimed`` that of the copy to be
    checked. Returns doc_id, leaf, subroot (its source's root), root, proof, and folded_root, which
    equals ``root`` if the copy is unchanged. Sources are ordered bytewise, the null source first.
    Rows with one doc_id are ordered by their leaf; a null doc_id comes first. An empty table has no
    rows and no root. Intermediate tables are written to ``folder``; other columns are not read.
    Superblocks of FANOUT ** ``height`` nodes are the unit of work and don't change the result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "claimed")
    # Dealing rows by range reads them twice, so the texts' digests are written first.
    rows.write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    nodes, floors, joined = number_rows(spark, rows, "tree", ["doc_id", "digest"], f"{folder}/leaves"), [], False
    # Each turn leaves one node of every superblock.
    while True:
        floors.append(nodes)
        path = f"{folder}/tops_{len(floors)}"
        _block_tops(nodes, height).write.parquet(path)
        tops = spark.read.parquet(path)
        below = tops.select("tree", "position", "held", "digest", F.col("digest").alias("claimed"),
                            F.col("tree").alias("below_tree"), F.col("position").alias("below_block"))
        if (tops.agg(F.max("held")).first()[0] or 0) > 1:
            nodes = below
        elif not joined:
            joined = True
            subroots = below.drop("position", "held").withColumn("tree", F.lit(""))
            nodes = number_rows(spark, subroots, "tree", ["below_tree"], f"{folder}/subroots")
            first_joined = len(floors)
        else:
            break
    outer = below.select("below_tree", "below_block", F.lit(None).cast("string").alias("subroot"),
                         F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    for k in range(len(floors) - 1, 0, -1):
        outer = _prove(floors[k], outer, height, "below_tree string, below_block long, digest string, subroot string, root string, proof array<string>")
        if k == first_joined:
            outer = outer.withColumn("subroot", F.col("digest"))
    return _prove(floors[0].withColumn("leaf", F.col("digest")), outer, height,
                  "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string")
