"""Comparison of two systems' exported catalogs and records, before and after an upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import write_table
from ledgerlake.plans import catalog as C
from ledgerlake.session import run_folder
from ledgerlake.sources.sinks import read_json, write_csv, write_json
from ledgerlake.sources.tables import Lake

# Catalog names of an object's table, name and definition, by kind.
OBJECT_COLUMNS = {
    "index": ("tablename", "indexname", "indexdef"),
    "foreign_key": ("table_name", "constraint_name", "definition"),
    "trigger": ("event_object_table", "trigger_name", "action_statement"),
}


def snapshot(spark: SparkSession, root: str, system: str) -> C.Catalog:
    """One system's catalog; of an object listed more than once, the latest entry counts."""
    held = F.struct("definition", "is_nullable", "column_default")
    latest = (Lake(spark, root)["catalog_object"].where(F.col("system") == system)
              .groupBy("kind", "table_name", "object_name").agg(F.max_by(held, "id").alias("o")))
    db = F.lit("erp").alias("db")

    def of(kind: str) -> DataFrame:
        return latest.where(F.col("kind") == kind)

    def objects(kind: str) -> DataFrame:
        table, name, text = OBJECT_COLUMNS[kind]
        return of(kind).select(db, F.col("table_name").alias(table), F.col("object_name").alias(name), F.col("o.definition").alias(text))

    columns = of("column").select(db, "table_name", F.col("object_name").alias("column_name"), F.col("o.definition").alias("data_type"),
                                  "o.is_nullable", "o.column_default")
    views = of("view").select(db, F.col("object_name").alias("table_name"), F.col("o.definition").alias("view_definition"))
    sequences = of("sequence").select(db, F.col("object_name").alias("sequence_name"))
    return C.Catalog(columns, objects("index"), objects("foreign_key"), views, sequences, objects("trigger"))


def _snapshots(spark: SparkSession, root: str) -> tuple[C.Catalog, C.Catalog]:
    return snapshot(spark, root, "old"), snapshot(spark, root, "new")


def records(spark: SparkSession, root: str, system: str, kind: str) -> DataFrame:
    return Lake(spark, root)["system_record"].where((F.col("system") == system) & (F.col("kind") == kind))


def diff_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table with whether it was added, removed, modified or left unchanged."""
    old, new = _snapshots(spark, root)
    return C.diff_tables(old.columns, new.columns)


def diff_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns added to, removed from or retyped in tables that both systems have."""
    old, new = _snapshots(spark, root)
    return C.diff_columns(old.columns, new.columns)


def diff_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Indexes that differ by name or definition."""
    old, new = _snapshots(spark, root)
    return C.diff_indexes(old.indexes, new.indexes)


def diff_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys that differ, with their cardinality and target."""
    old, new = _snapshots(spark, root)
    return C.diff_foreign_keys(old.fks, new.fks)


def diff_views(spark: SparkSession, root: str) -> DataFrame:
    """Database views that differ by their exact text."""
    old, new = _snapshots(spark, root)
    return C.diff_views(old.views, new.views)


def diff_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences that only one system has."""
    old, new = _snapshots(spark, root)
    return C.diff_sequences(old.sequences, new.sequences)


def diff_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Triggers that differ by their action."""
    old, new = _snapshots(spark, root)
    return C.diff_triggers(old.triggers, new.triggers)


def schema_diff_report(spark: SparkSession, root: str) -> DataFrame:
    """Write table counts by status and one combined list of column and key changes, as tables and CSV."""
    old, new = _snapshots(spark, root)
    base = run_folder(spark, "schema_diff_report")
    counts, changes = C.diff_report(C.diff_tables(old.columns, new.columns), C.diff_columns(old.columns, new.columns),
                                    C.diff_foreign_keys(old.fks, new.fks))
    write_table(counts, f"{base}/table_counts")
    write_table(changes, f"{base}/changes")
    report = spark.read.parquet(f"{base}/changes")
    write_csv(report, f"{base}/changes_csv")
    write_csv(spark.read.parquet(f"{base}/table_counts"), f"{base}/table_counts_csv")
    return report


def classify_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Local columns and target of every key of the new system; tables with two keys are bridges."""
    return C.classify_foreign_keys(snapshot(spark, root, "new").fks)


def relationship_edges(spark: SparkSession, root: str) -> DataFrame:
    """Relationships between the new system's tables."""
    return C.relationship_edges(snapshot(spark, root, "new").fks)


def table_modules(spark: SparkSession, root: str) -> DataFrame:
    """The module that owns each of the new system's tables."""
    models = records(spark, root, "new", "model").select("id", F.col("name").alias("model"))
    return C.table_modules(models, records(spark, root, "new", "model_data").select("res_id", "model", "module"))


def migration_mapping(spark: SparkSession, root: str) -> DataFrame:
    """How each shared table's fields and relations carry over to the new system, as one JSON document per table."""
    old, new = _snapshots(spark, root)
    mapping = C.migration_mapping(old.columns, new.columns, new.fks, table_modules(spark, root))
    path = run_folder(spark, "migration_mapping")
    write_json(mapping, path, "table_name")
    return read_json(spark, path, mapping.schema)


def missing_modules(spark: SparkSession, root: str) -> DataFrame:
    """Modules in use on the old system that the new one lacks."""
    return C.missing_modules(records(spark, root, "old", "module").select("name", "state"), records(spark, root, "new", "module").select("name"))


def diff_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Source files, folders and modules that only one system has."""
    old, new = [C.manifest(records(spark, root, s, "file").select(F.col("name").alias("path")).distinct()) for s in ("old", "new")]
    return C.diff_manifests(old, new)
