"""Runnable corpus jobs over a folder of tables, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    balanced_shards, decontaminate, infill, language, license_scan, line_dedup, merkle, near_duplicates, packing, pseudonyms, quality,
    token_counts, token_shards)
from ledgerlake.llm.tokens import tokenizer_file
from ledgerlake.session import run_folder, work_root

BYTE_TOKENIZER, BYTE_IDS = "byte_bpe_50k.json", 50257
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pseudonym_key() -> str:
    """The secret key of all pseudonyms, from the variable PSEUDONYM_KEY.

    Without it, a run draws a key of its own: its pseudonyms are linked with each other, but not with
    those of other runs, and nobody can map them back.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as compressed token shards, read them back, and list each document's place and checksum."""
    path = run_folder(spark, "token_files")
    token_shards.write_shards(documents(spark, root), path, tokenizer_file(BYTE_TOKENIZER), BYTE_IDS)
    return token_shards.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def taught(doc_id: str = "doc_id") -> Column:
    """Documents that language models may learn from: three quarters, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 != 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by models that never saw a quarter of them."""
    docs = documents(spark, root)
    work_root(spark)
    model = language.LanguageModel.fit(spark, docs.where(taught()))
    found = language.identify(docs.select("doc_id", "text", (~taught()).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_tokens(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, counted through a digest cache.

    Runs that name the same ``cache`` folder encode only texts that none of them has counted; without it, the cache is new.
    """
    counted = token_counts.count_tokens(
        spark, documents(spark, root).select("doc_id", "text"), tokenizer_file(BYTE_TOKENIZER),
        cache or run_folder(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    path = run_folder(spark, "quality_counts")
    quality.with_counts(documents(spark, root).select("doc_id", "lang", "source", "text")).write.parquet(path)
    return quality.judge(spark, spark.read.parquet(path)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_echo_words")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(spark, documents(spark, root)).select("doc_id", "class_id", "class_size", "kept")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    path = run_folder(spark, "pieces")
    pieces = packing.cut_documents(documents(spark, root), tokenizer_file(WORD_TOKENIZER))
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return packing.place_pieces(spark, spark.read.parquet(path)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines before, and its text after lines that many documents repeat are gone."""
    docs = documents(spark, root).select("doc_id", "text")
    index = line_dedup.LineIndex(spark, run_folder(spark, "line_index"))
    index.add(docs)
    kept = index.strip(docs, index.table("references").select("line", "bytes", "doc_id"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = license_scan.scan_licenses(documents(spark, root).select("doc_id", "text"))
    base = F.transform("base", lambda x: x["label"])
    starts = F.transform("base", lambda x: x["first"].cast("long"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.array_max(F.transform("detections", lambda x: x["priority"])) / 100
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("detections", lambda x: x["label"]))).alias("labels"),
        F.coalesce(best, F.when(F.size("base") > 0, 0.5), F.lit(0.0)).alias("score"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words and test items that it shares with the benchmark."""
    found = decontaminate.find_passages(documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = decontaminate.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, dates and addresses."""
    return pseudonyms.pseudonymize(documents(spark, root).select("doc_id", "text"), pseudonym_key())


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in the dataset's Merkle tree, checked on a copy that partly has its capitals lost.

    The copy differs in texts whose ids have a checksum divisible by 5: their A-Z are lower-cased.
    """
    docs = documents(spark, root)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & F.col("text").rlike("[A-Z]")
    leaves = docs.select("doc_id", "source", merkle.leaf_digest(*others, F.col("text")).alias("leaf"),
                         F.when(altered, merkle.leaf_digest(*others, F.translate("text", capitals, small))).alias("altered"))
    found = merkle.manifest(spark, leaves.withColumn("claimed", F.coalesce("altered", "leaf")), run_folder(spark, "manifest"))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with checksums of the new and the restored text."""
    moved = infill.fill_in_middle(documents(spark, root).select("doc_id", "text"))
    return moved.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard and slot of every document; shards have nearly equal bytes and equal texts share one."""
    placed = balanced_shards.assign_shards(spark, documents(spark, root), run_folder(spark, "document_shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
