"""Token counts through a digest cache: texts that were counted before are never encoded again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import string_runs
from ledgerlake.llm.tokens import encoder

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_version(path: str) -> str:
    """Digest of a vocabulary file: a changed file never reuses old counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def open_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, one row per content digest and tokenizer version; creates an empty table."""
    empty = spark.createDataFrame([], CACHE_SCHEMA)
    empty.write.partitionBy("tokenizer").mode("ignore").parquet(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, cache: str,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without its text, plus ``n_bytes`` (UTF-8) and ``n_tokens`` (no special tokens added).

    ``tokenizer`` is a vocabulary file and ``cache`` the folder of stored counts. Texts whose
    digest has no count yet are encoded once each and appended to the cache; a job that dies
    before the append leaves it as it was, and jobs that append the same text at once do no harm. Content is normalised only as far as it cannot
    change a count: a null text is an empty one. Repeated rows are kept, and ``key`` may be
    null or repeated; it only spreads the texts that need encoding over the tasks. Columns of
    ``docs`` named ``n_bytes``, ``n_tokens`` or ``content_digest`` are replaced.
    """
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.drop("n_bytes", "n_tokens", "content_digest").withColumn(
        "content_digest", F.unhex(F.sha2(content, 256)))
    stored = open_cache(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    # One row stands for each missing text, so the texts are dealt out by row and not by
    # content: a text that fills a third of the corpus is encoded once, in one small task.
    missing = (docs.select("content_digest", F.col(key).alias("owner"))
               .groupBy("content_digest").agg(F.min("owner").alias("owner"))
               .join(stored.select(F.col("digest").alias("content_digest")), "content_digest", "left_anti"))
    texts = docs.select(F.col("content_digest").alias("digest"), F.col(key).alias("row_key"), content.alias("content"))
    misses = texts.join(missing, (texts.digest == missing.content_digest)
                        & texts.row_key.eqNullSafe(missing.owner), "left_semi").select("digest", "content")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer)
        for batch in batches:
            counts = [len(x) // 4 for _, run in string_runs(batch.column("content")) for x in ids.encode(run)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    (misses.mapInArrow(encode, "digest binary, n_tokens long").dropDuplicates(["digest"])
     .withColumn("tokenizer", F.lit(version)).write.partitionBy("tokenizer").mode("append").parquet(cache))
    counts = open_cache(spark, cache).where(F.col("tokenizer") == version).select(
        F.col("digest").alias("content_digest"), "n_tokens").dropDuplicates(["content_digest"])
    return (docs.withColumn("n_bytes", F.octet_length(content).cast("long")).drop(text)
            .join(counts, "content_digest", "left").drop("content_digest"))
