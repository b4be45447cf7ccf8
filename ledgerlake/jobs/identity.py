"""Directory snapshot and user reconciliation jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import write_table
from ledgerlake.plans import identity as I
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import Lake


def _directory(spark: SparkSession, root: str):
    return I.load_directory(Lake(spark, root)["landed_file"])


def directory_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot (entries and per-configuration completeness) and return its entries."""
    entries, configs = _directory(spark, root)
    base = run_folder(spark, "directory_snapshot")
    write_table(entries, f"{base}/entries", partition_by="config_id")
    write_table(configs, f"{base}/configs")
    stored = spark.read.parquet(f"{base}/entries")
    # The partition folder names carry config_id; read it back as the long it was written as.
    return stored.select(F.col("config_id").cast("bigint"), "dn", "attributes", "member_of", "complete")


def reconcile_presence(spark: SparkSession, root: str) -> DataFrame:
    """Users linked to a complete directory snapshot, marked failed when their entry is missing."""
    entries, configs = _directory(spark, root)
    return I.reconcile_presence(Lake(spark, root)["res_users"], entries, configs)


def reconcile_active_flag(spark: SparkSession, root: str) -> DataFrame:
    """Found users whose active flag equals the directory's disabled flag."""
    entries, configs = _directory(spark, root)
    return I.reconcile_active_flag(Lake(spark, root)["res_users"], entries, configs)


def reconcile_groups(spark: SparkSession, root: str) -> DataFrame:
    """Found users whose group memberships differ from the directory's."""
    entries, configs = _directory(spark, root)
    return I.reconcile_groups(Lake(spark, root)["res_users"], entries, configs)


def reconcile_users(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile, store status and discrepancies on the user records, return the per-user result."""
    users = Lake(spark, root)["res_users"]
    entries, configs = _directory(spark, root)
    base = run_folder(spark, "reconcile_users")
    write_table(I.reconcile_users(users, entries, configs), f"{base}/result")
    result = spark.read.parquet(f"{base}/result")
    write_table(I.write_back_reconciliation(users, result), f"{base}/res_users")
    return result.select("user_id", "status", "discrepancy_fields", "error")


def archive_orphan_users(spark: SparkSession, root: str) -> DataFrame:
    """Archive users missing from a complete snapshot; write users, contacts and the login list."""
    t = Lake(spark, root)
    entries, configs = _directory(spark, root)
    base = run_folder(spark, "archive_orphan_users")
    write_table(I.archive_orphans(t["res_users"], entries, configs), f"{base}/archived")
    archived = spark.read.parquet(f"{base}/archived")
    users, partners, logins = I.apply_archive(t["res_users"], t["res_partner"], archived)
    write_table(users, f"{base}/res_users")
    write_table(partners, f"{base}/res_partner")
    write_table(logins.select(F.col("login")), f"{base}/archived_logins")
    return archived
