"""Reconcile application users with directory (LDAP) snapshots.

A directory export is loaded into a snapshot table keyed by
(configuration, DN) instead of searching the directory once per user. Only
configurations whose every export file ends with a completion marker are
acted on; users of other configurations are left untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.landed import DIRECTORY_EXPORTS, body_lines, landed_under

EXPORT_LINE_SCHEMA = "dn string, attributes map<string,string>, memberOf array<string>, export_complete boolean"
NOT_FOUND_ERROR = "User not found in LDAP. DN: "
# Default for an absent disabled flag: mixed case, so it never equals TRUE or FALSE.
ABSENT_DISABLED_FLAG = "False"
DISABLED_ATTRIBUTE = "loginDisabled"
# Application user field <- directory attribute.
DEFAULT_FIELD_MAP = (("name", "displayName"), ("login", "mail"))


def load_directory(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directory exports as (entries, configurations).

    entries: config_id, dn, attributes, member_of, complete, path, line_no
    configurations: config_id, complete (every file ends with the marker line)
    """
    files = landed_under(landed, DIRECTORY_EXPORTS).withColumn(
        "config_id", F.regexp_extract("path", r"^directory_export/config_([0-9]+)/", 1).cast("bigint"))
    files = files.where(F.col("config_id").isNotNull())
    lines = body_lines(files, keep=("path", "config_id")).withColumn(
        "j", F.from_json("line", EXPORT_LINE_SCHEMA))
    per_file = lines.groupBy("path", "config_id").agg(
        F.max_by(F.col("j.export_complete"), F.col("line_no")).alias("_last_marker"))
    # A file without any line has no marker either, so its configuration is incomplete.
    per_file = files.select("path", "config_id").distinct().join(per_file, ["path", "config_id"], "left")
    configs = per_file.groupBy("config_id").agg(
        F.bool_and(F.coalesce(F.col("_last_marker"), F.lit(False))).alias("complete"))
    entries = lines.where(F.col("j.dn").isNotNull()).select(
        "config_id", F.col("j.dn").alias("dn"), F.col("j.attributes").alias("attributes"),
        F.coalesce(F.col("j.memberOf"), F.array().cast("array<string>")).alias("member_of"), "path", "line_no")
    return entries.join(configs, "config_id", "left"), configs


def first_entries(entries: DataFrame) -> DataFrame:
    """One entry per (config_id, dn): the first by path, then line."""
    best = F.min_by(F.struct("attributes", "member_of"), F.struct("path", "line_no"))
    return entries.groupBy("config_id", "dn").agg(best.alias("_e")).select(
        "config_id", "dn", F.col("_e.attributes").alias("attributes"), F.col("_e.member_of").alias("member_of"))


def matched_users(users: DataFrame, entries: DataFrame, configs: DataFrame) -> DataFrame:
    """Users in scope (DN and configuration set, configuration complete) with their entry.

    Adds ``found``, ``_attrs`` and ``_groups``.
    """
    scope = users.where(F.col("ldap_dn").isNotNull() & F.col("ldap_config_id").isNotNull())
    complete = configs.where(F.col("complete")).select(F.col("config_id").alias("ldap_config_id"))
    scope = scope.join(complete, "ldap_config_id", "left_semi")
    first = first_entries(entries).select(
        F.col("config_id").alias("ldap_config_id"), F.col("dn").alias("ldap_dn"),
        F.col("attributes").alias("_attrs"), F.col("member_of").alias("_groups"), F.lit(True).alias("_hit"))
    joined = scope.join(first, ["ldap_config_id", "ldap_dn"], "left")
    return joined.withColumn("found", F.col("_hit").isNotNull()).drop("_hit")


def _error() -> Column:
    return F.when(~F.col("found"), F.concat(F.lit(NOT_FOUND_ERROR), F.col("ldap_dn")))


def reconcile_presence(users, entries, configs) -> DataFrame:
    m = matched_users(users, entries, configs)
    return m.select(F.col("id").alias("user_id"), "found", _error().alias("error"),
                    F.when(~F.col("found"), F.lit("failed")).alias("status"))


def _active_values(m: DataFrame) -> DataFrame:
    local = F.when(F.col("active"), "TRUE").otherwise("FALSE")
    present = F.map_contains_key(F.col("_attrs"), DISABLED_ATTRIBUTE)
    directory = F.when(F.coalesce(present, F.lit(False)),
                       F.upper(F.coalesce(F.col("_attrs")[DISABLED_ATTRIBUTE], F.lit("None")))
                       ).otherwise(F.lit(ABSENT_DISABLED_FLAG))
    return m.withColumn("local_value", local).withColumn("directory_value", directory).withColumn(
        "flagged", F.col("local_value") == F.col("directory_value"))


def reconcile_active_flag(users, entries, configs) -> DataFrame:
    m = _active_values(matched_users(users, entries, configs).where(F.col("found")))
    return m.select(F.col("id").alias("user_id"), "local_value", "directory_value", "flagged")


def _groups(m: DataFrame) -> DataFrame:
    clean = lambda c: F.array_sort(F.array_distinct(F.filter(F.coalesce(c, F.array().cast("array<string>")),
                                                              lambda x: x.isNotNull() & (x != ""))))
    return (m.withColumn("local_groups", clean(F.col("category_dns")))
             .withColumn("directory_groups", F.array_sort(F.array_distinct(
                 F.filter(F.col("_groups"), lambda x: x.isNotNull()))))
             .withColumn("differs", F.col("local_groups") != F.col("directory_groups")))


def reconcile_groups(users, entries, configs) -> DataFrame:
    m = _groups(matched_users(users, entries, configs).where(F.col("found")))
    return m.select(F.col("id").alias("user_id"), "local_groups", "directory_groups", "differs")


def _discrepancy(field: str, reason: str, local: Column, directory: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"),
                    local.cast("string").alias("local_value"), directory.cast("string").alias("directory_value"))


def reconcile_users(users, entries, configs, field_map=DEFAULT_FIELD_MAP) -> DataFrame:
    """Per user in scope: discrepancies in a fixed order, the error, and success or failed.

    ``field_map`` pairs application columns with directory attributes; equal
    NULLs agree and text compares case-sensitively.
    """
    m = _groups(_active_values(matched_users(users, entries, configs)))
    checks = [
        (F.col("flagged"), _discrepancy("active", "active flag equals directory disabled flag",
                                        F.col("local_value"), F.col("directory_value"))),
        (F.col("differs"), _discrepancy("category_id", "group memberships differ",
                                        F.array_join("local_groups", "; "), F.array_join("directory_groups", "; "))),
    ]
    for local_col, attribute in field_map:
        directory = F.col("_attrs")[attribute]
        checks.append((~F.col(local_col).eqNullSafe(directory),
                       _discrepancy(local_col, "value differs", F.col(local_col), directory)))
    found = F.col("found")
    details = F.filter(F.array(*[F.when(found & F.coalesce(c, F.lit(False)), d) for c, d in checks]),
                       lambda x: x.isNotNull())
    m = m.withColumn("discrepancies", details)
    status = F.when(~found | (F.size("discrepancies") > 0), "failed").otherwise("success")
    return m.select(F.col("id").alias("user_id"), status.alias("status"),
                    F.transform("discrepancies", lambda d: d["field"]).alias("discrepancy_fields"),
                    _error().alias("error"), "discrepancies")


def write_back_reconciliation(users: DataFrame, result: DataFrame) -> DataFrame:
    """Users with the discrepancy list (JSON) and status stored on reconciled rows; others unchanged."""
    r = result.select(F.col("user_id").alias("id"),
                      F.to_json(F.struct(F.col("error"), F.col("discrepancies"))).alias("_detail"),
                      F.col("status").alias("_status"))
    j = users.join(r, "id", "left")
    touched = F.col("_status").isNotNull()
    return j.withColumn("custom_1", F.when(touched, F.col("_detail")).otherwise(F.col("custom_1"))) \
            .withColumn("custom_2", F.when(touched, F.col("_status")).otherwise(F.col("custom_2"))) \
            .drop("_detail", "_status").select(*users.columns)


def archive_orphans(users, entries, configs) -> DataFrame:
    """Users in scope but missing from their complete snapshot, with the values they are archived to."""
    m = matched_users(users, entries, configs).where(~F.col("found"))
    return m.select(F.col("id").alias("user_id"), "login", F.lit(None).cast("string").alias("ldap_dn"),
                    F.lit("local").alias("user_source"), F.lit(False).alias("active"), "partner_id")


def apply_archive(users: DataFrame, partners: DataFrame, archived: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(updated users, updated partners, archived logins) after archiving orphans."""
    a = archived.select(F.col("user_id").alias("id"), F.lit(True).alias("_archived"))
    u = users.join(a, "id", "left")
    hit = F.col("_archived").isNotNull()
    u = (u.withColumn("ldap_dn", F.when(hit, F.lit(None).cast("string")).otherwise(F.col("ldap_dn")))
          .withColumn("user_source", F.when(hit, F.lit("local")).otherwise(F.col("user_source")))
          .withColumn("active", F.when(hit, F.lit(False)).otherwise(F.col("active")))
          .drop("_archived").select(*users.columns))
    contacts = archived.where(F.col("partner_id").isNotNull()).select(
        F.col("partner_id").alias("id")).distinct().withColumn("_archived", F.lit(True))
    p = partners.join(contacts, "id", "left")
    p = p.withColumn("active", F.when(F.col("_archived").isNotNull(), F.lit(False)).otherwise(F.col("active"))) \
         .drop("_archived").select(*partners.columns)
    logins = archived.select("user_id", "login")
    return u, p, logins
