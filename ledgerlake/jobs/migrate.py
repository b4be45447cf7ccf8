"""Migration and bulk-rewrite jobs over the tables stored under ``root``."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ntz_lit
from ledgerlake.jobs.common import write_table
from ledgerlake.operators.relational import delete_where as delete_rows
from ledgerlake.operators.relational import next_ids as high_water_marks
from ledgerlake.plans import migrate as M
from ledgerlake.session import run_folder
from ledgerlake.sources.published import PublishedTables
from ledgerlake.sources.sinks import nested_as_json
from ledgerlake.sources.tables import Lake

LOADED_TABLES = ("as4_incoming_sbd", "as4_documents_logs", "as4_message_delivery", "document_delivery_logs", "invoice",
                 "account_move", "invoicescan_voucher", "res_partner", "res_users", "hr_employee")
CUT_OVER = datetime(2025, 7, 1)
ENVELOPE_COLUMNS = ["id", "legal_entity_id", "message_state", "sender_value", "created_date_time",
                    "offset_date_time", "event_date"]


def envelope_event_date_load(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes written partitioned by UTC event date; time-window reports then prune partitions."""
    # REBALANCE lets AQE gather each date's rows into few tasks and split a hot date,
    # so the write produces neither a file per task and date nor one huge task.
    rows = M.with_event_date(Lake(spark, root)["as4_incoming_sbd"]).hint("rebalance", "event_date")
    path = write_table(rows, run_folder(spark, "envelope_event_date_load"), partition_by="event_date")
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def next_ids(spark: SparkSession, root: str) -> DataFrame:
    """Id high-water mark, sequence value and next id of each loaded table."""
    lake = Lake(spark, root)
    return high_water_marks({name: lake[name] for name in LOADED_TABLES})


def fk_to_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Move account_move.partner_id into a (move_id, partner_id) bridge; write both tables."""
    base = run_folder(spark, "fk_to_bridge")
    bridge, moves = M.fk_to_bridge(Lake(spark, root)["account_move"], "partner_id", "move_id", "partner_id")
    write_table(bridge, f"{base}/account_move_res_partner_rel")
    write_table(moves, f"{base}/account_move")
    return spark.read.parquet(f"{base}/account_move_res_partner_rel")


def vendor_id_map(partners: DataFrame) -> DataFrame:
    """Duplicate vendors (same tax id) mapped to the lowest id sharing it."""
    keep = partners.where(F.col("sanitized_vat").isNotNull()).groupBy("sanitized_vat").agg(
        F.min("id").alias("new_id"))
    return (partners.join(keep, "sanitized_vat", "inner").where(F.col("id") != F.col("new_id"))
            .select(F.col("id").alias("old_id"), "new_id"))


def remap_ids(spark: SparkSession, root: str) -> DataFrame:
    """Point ledger moves at the surviving vendor after duplicate vendors are merged."""
    lake = Lake(spark, root)
    moves = lake["account_move"].select("id", "partner_id")
    return M.remap_ids(moves, "partner_id", vendor_id_map(lake["res_partner"]))


# The ledger-move mapping into the new schema: renamed columns, a static
# marker, and vendor ids carried through the merged-vendor id map.
MOVE_MAPPING = M.TableMapping(
    table="account_move",
    normal_mapping={"company_id": "company_id", "ref": "name", "invoice_date": "invoice_date",
                    "move_type": "move_type", "state": "state", "payment_state": "payment_state",
                    "amount_total": "amount_total_signed", "currency_name": "currency_code"},
    static_values={"erp_state": "migrated"},
    many2one_mapping={"partner_id": "res_partner"},
    filter_by_company=False,
)
PARTNER_MAPPING = M.TableMapping(
    table="res_partner",
    normal_mapping={"name": "name", "sanitized_vat": "vat", "email": "email", "company_id": "company_id",
                    "active": "active"},
)


def apply_mapping(spark: SparkSession, root: str) -> DataFrame:
    """One table's mapping applied: company 1 only, renames, ids kept, static values win."""
    mapping = M.TableMapping(**{**MOVE_MAPPING.__dict__, "filter_by_company": True})
    return M.apply_mapping(Lake(spark, root)["account_move"], mapping, company_id=1)


MOVE_BRIDGES = {"partner_id": ("account_move_res_partner_rel", "move_id", "partner_id")}


def migrate_tables(spark: SparkSession, root: str, state_dir: str | None = None, mapping_dir: str | None = None) -> DataFrame:
    """Vendors, then ledger moves (vendor ids remapped, vendor key moved to a bridge), then sequence reset.

    The mappings are read from the JSON documents in ``mapping_dir``; by default the built-in ones are
    written there first. Tables are upserted into those published in ``state_dir``, all at once, so a
    load that stops midway changes nothing for readers. The first load into an empty folder takes all
    vendors and the moves created before the cut-over; every run then takes what was written or created
    since a week before it, so changed rows replace their first copies.
    """
    partners, moves = Lake(spark, root)["res_partner"], Lake(spark, root)["account_move"]
    if mapping_dir is None:
        mapping_dir = run_folder(spark, "table_mappings")
        M.save_mappings(spark, [PARTNER_MAPPING, replace(MOVE_MAPPING, bridges=MOVE_BRIDGES)], mapping_dir)
    mappings, id_maps = M.load_mappings(spark, mapping_dir), {"res_partner": vendor_id_map(partners)}
    store = PublishedTables(spark, state_dir or run_folder(spark, "migrate_tables"))

    def load(partners: DataFrame, moves: DataFrame) -> dict[str, DataFrame]:
        def merged(published: dict[str, DataFrame]) -> dict[str, DataFrame]:
            out = M.migrate_tables({"res_partner": partners, "account_move": moves}, published, mappings, id_maps)
            return {name.lstrip("_"): df for name, df in out.items()}
        return store.update(merged)

    if not store.version():
        load(partners, moves.where(F.coalesce(F.col("create_date") < ntz_lit(CUT_OVER), F.lit(True))))
    since = ntz_lit(CUT_OVER - timedelta(days=7))
    loaded = load(partners.where(F.col("write_date").cast("timestamp_ntz") >= since), moves.where(F.col("create_date") >= since))
    return loaded["next_ids"]


RETIRED_COLUMNS = ["custom_1"]
RENAMED_COLUMNS = {"additionl_fields_extracted": "additional_fields_extracted"}


def evolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Drop a legacy column from every table having it and fix a misspelt name, across all tables of the folder.

    Tables with such a column are written anew. The result lists every table with its columns after
    the change, its rows, and whether it changed.
    """
    lake = Lake(spark, root)
    base = run_folder(spark, "evolve_columns")
    tables = {name: lake[name] for name in lake.names()}
    changed = {name: df for name, df in tables.items() if {*RETIRED_COLUMNS, *RENAMED_COLUMNS} & set(df.columns)}
    for name, df in M.evolve_columns(changed, RETIRED_COLUMNS, RENAMED_COLUMNS).items():
        tables[name] = spark.read.parquet(write_table(df, f"{base}/{name}"))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in df.columns]).alias("columns"), "row_count",
            F.lit(name in changed).alias("changed")) for name, df in tables.items()])


# Rewrite rules per column, applied in order: document kinds spelt as the
# ledger spells them, and the vendor key inside extracted fields renamed.
REWRITE_RULES = {
    "document_type": [M.Rule("exact", "CreditNote", "Credit Note")],
    "currency_code": [M.Rule("exact", "aud", "AUD"), M.Rule("exact", "nzd", "NZD")],
}
LOG_RULES = {"additionl_fields_extracted": [M.Rule("substring", '"supplier', '"vendor'),
                                            M.Rule("substring", '"abn"', '"tax_id"')]}

# Screens of the new system call a tree a list. The markup stands in JSON by locale and as plain text.
TREE_RULES = [M.Rule("substring", "<tree", "<list"), M.Rule("substring", "tree>", "list>"), M.Rule("substring", "/tree", "/list")]
VIEW_RULES = {"arch_db": TREE_RULES, "arch_prev": TREE_RULES}


def _views(spark: SparkSession, root: str) -> DataFrame:
    """Screen definitions of the upgraded system."""
    return Lake(spark, root)["system_record"].where("kind = 'view'").select("id", "name", "model", "inherit_id", "arch_db", "arch_prev")


def rewrite_values(spark: SparkSession, root: str) -> DataFrame:
    """Screen, invoice and receive-log values after the ordered per-column rewrite rules."""
    lake = Lake(spark, root)
    invoices = M.rewrite_values(lake["invoice"].select("id", "document_type", "currency_code"), REWRITE_RULES)
    logs = M.rewrite_values(lake["as4_documents_logs"].select("id", "additionl_fields_extracted"), LOG_RULES)
    views = M.rewrite_values(_views(spark, root), VIEW_RULES).select(
        F.lit("system_record").alias("table_name"), "id", F.to_json(F.struct("arch_db", "arch_prev")).alias("new_values"))
    invoices = invoices.select(
        F.lit("invoice").alias("table_name"), "id", F.to_json(F.struct("document_type", "currency_code")).alias("new_values"))
    logs = logs.select(
        F.lit("as4_documents_logs").alias("table_name"), "id", F.col("additionl_fields_extracted").alias("new_values"))
    return views.unionByName(invoices).unionByName(logs)


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Drop screens whose earlier markup shows a retired field; screens without earlier markup are kept."""
    return delete_rows(_views(spark, root), F.col("arch_prev").contains("detailed_type"))


def rewrite_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Rename the e-invoicing network's name (three case variants) across landed JSON and XML files."""
    files = Lake(spark, root)["landed_file"].select("path", "body")
    out = M.rewrite_corpus(files, M.product_name_pairs("peppol", "einvoicing"), [".json", ".jsonl", ".xml"])
    path = write_table(nested_as_json(out), run_folder(spark, "rewrite_corpus"))
    return spark.read.parquet(path)


def _coded_accounts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Accounts with the first company that uses them, and every account with each of its companies."""
    accounts = Lake(spark, root)["account_account"]
    bridge = accounts.select(F.col("id").alias("account_id"), F.explode("company_ids").alias("company_id")).where("company_id is not null")
    return accounts.select("id", "name", "code", F.get("company_ids", F.lit(0)).alias("company_id")), bridge


def wrap_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Account codes as JSON objects with the company as their key."""
    return M.wrap_as_json(_coded_accounts(spark, root)[0], "code", "company_id")


def rekey_json(spark: SparkSession, root: str) -> DataFrame:
    """Codes kept under company 1, moved to the lowest company that uses the account."""
    accounts, bridge = _coded_accounts(spark, root)
    return M.rekey_json(M.wrap_as_json(accounts.withColumn("company_id", F.lit(1)), "code", "company_id"), bridge, old_key="1")


def find_dependent_views(spark: SparkSession, root: str, term: str = "active") -> DataFrame:
    """Screens whose markup holds a term, and two levels of screens that inherit from them."""
    return M.find_dependents(_views(spark, root), ["arch_db", "arch_prev"], term)
