"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` is the folder of tables.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, language, line_dedup, near_duplicates, packing
from ledgerlake.llm.jobs import WORD_TOKENIZER, taught
from ledgerlake.llm.tokens import tokenizer_file
from ledgerlake.session import run_folder, work_root


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with the length of a changed text brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in no language, and fill in the language where it is unknown."""
    work_root(spark)
    model = language.LanguageModel.fit(spark, docs.where(taught()))
    if not model.families:
        return docs
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave each long line that many documents share in one of them."""
    index = line_dedup.LineIndex(spark, run_folder(spark, "line_index"))
    index.add(docs)
    return with_text(index.strip(docs, index.table("references").select("line", "bytes", "doc_id")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(spark, docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of test items out of the texts."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return with_text(found.withColumn("text", decontaminate.without_passages()), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every piece with its place in the training sequences."""
    path = run_folder(spark, "pieces")
    packing.cut_documents(docs, tokenizer_file(WORD_TOKENIZER)).write.parquet(path)
    return packing.place_pieces(spark, spark.read.parquet(path))


STAGES = [
    ("language", identify_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is a written table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
