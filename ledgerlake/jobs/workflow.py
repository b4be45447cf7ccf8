"""Voucher workflow jobs over the tables under ``root``, as of the start of 2026."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import write_and_reload, write_table
from ledgerlake.plans import workflow as W
from ledgerlake.session import run_folder, work_root
from ledgerlake.sources.published import PublishedTables
from ledgerlake.sources.tables import Lake
from ledgerlake.streaming.jobs import read_output, run_stream, table_stream

VOUCHER_RULE_SCHEMA = "id bigint, order_number string, type_of_match string"

AS_OF = datetime(2026, 1, 1)


def stale_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Contract vouchers waiting two days or more for approval and not yet escalated."""
    return W.stale_approval_rows(Lake(spark, root)["invoicescan_voucher"], AS_OF)


def route_to_manager(spark: SparkSession, root: str) -> DataFrame:
    """For each stale voucher, the owner's manager's address or the reason it is skipped."""
    t = Lake(spark, root)
    stale = W.stale_approval_rows(t["invoicescan_voucher"], AS_OF)
    return W.route_to_manager(stale, t["res_users"], t["hr_employee"], t["res_partner"])


def route_to_owner(spark: SparkSession, root: str) -> DataFrame:
    """For each stale voucher, the owner's own address for a claim request or why it is skipped."""
    t = Lake(spark, root)
    stale = W.stale_approval_rows(t["invoicescan_voucher"], AS_OF)
    return W.route_to_owner(stale, t["res_users"], t["res_partner"])


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Escalation e-mails to managers and claim requests to owners, written to an outbox table."""
    t = Lake(spark, root)
    vouchers = t["invoicescan_voucher"]
    stale = W.stale_approval_rows(vouchers, AS_OF)
    to_manager = W.route_to_manager(stale, t["res_users"], t["hr_employee"], t["res_partner"])
    to_owner = W.route_to_owner(stale, t["res_users"], t["res_partner"])
    outbox = W.notification_outbox(to_manager, vouchers, "escalation", W.SENT_TO_MANAGER).unionByName(
        W.notification_outbox(to_owner, vouchers, "claim_request", "sent"))
    path = write_table(outbox, run_folder(spark, "notification_outbox"))
    return spark.read.parquet(path)


def escalate_sweep(spark: SparkSession, tables: Lake, state_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """One repeatable sweep: route vouchers that have no outcome yet, and publish what follows from it.

    Skips are outcomes too and are never retried. The new outcomes, their outbox messages and the
    vouchers with their markers are published together. So a sweep that stops midway leaves nothing
    behind that counts, and of two sweeps at once the second starts over without the first one's vouchers.
    """
    vouchers = tables["invoicescan_voucher"]

    def new_outcomes(published: dict[str, DataFrame]) -> dict[str, DataFrame]:
        todo = W.stale_approval_rows(vouchers, as_of)
        if "outcomes" in published:
            todo = todo.join(published["outcomes"], "voucher_id", "left_anti")
        routed = W.route_to_manager(todo, tables["res_users"], tables["hr_employee"], tables["res_partner"])
        # Everything below follows from one reading of the tables.
        routed = write_and_reload(spark, routed, "escalation_batch")
        if routed.isEmpty() and published:
            return {}
        changed = vouchers.join(routed, vouchers.id == routed.voucher_id, "left_semi")
        return {"outcomes": routed, "outbox": W.notification_outbox(routed, vouchers, "escalation", W.SENT_TO_MANAGER),
                "marked_vouchers": W.mark_vouchers(changed, routed)}

    return PublishedTables(spark, state_dir).update(new_outcomes, append=True)["outcomes"]


def escalate_once(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One sweep over all vouchers; the outcomes of every voucher escalated so far.

    With a stable ``state_dir`` later runs keep the outcome table, so no voucher is escalated twice.
    """
    return escalate_sweep(spark, Lake(spark, root), state_dir or run_folder(spark, "escalate_once"))


def backfill_order_number(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers with an empty order number filled from their reference and marked as contract matches."""
    out = W.backfill_order_number(Lake(spark, root)["invoicescan_voucher"])
    return out.select("id", "order_number", "type_of_match")


def copy_vendor_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Ledger moves with their vendor's custom field copied over."""
    t = Lake(spark, root)
    out = W.copy_vendor_attribute(t["account_move"].select("id", "partner_id"), t["res_partner"])
    return out.select("id", "custom_1")


def voucher_rule_outputs(base: str) -> dict:
    def backfilled(batch: DataFrame) -> DataFrame:
        return W.backfill_order_number(batch).select("id", "order_number", "type_of_match")

    return {"vouchers": (f"{base}/vouchers", backfilled)}


def stream_record_rules(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Apply the voucher record rules to vouchers as they are inserted, exactly once per voucher."""
    lake = Lake(spark, root)
    base = base or run_folder(spark, "stream_record_rules")
    stream = table_stream(spark, lake.stream_path("invoicescan_voucher"), lake["invoicescan_voucher"].schema)
    run_stream(stream, voucher_rule_outputs(base), f"{base}/checkpoint").awaitTermination()
    return read_output(spark, f"{base}/vouchers", VOUCHER_RULE_SCHEMA)


ROUTING_SCHEMA = "voucher_id bigint, manager_id bigint, email_to string, outcome string"
CLAIM_SCHEMA = "voucher_id bigint, email_to string, outcome string"


def routing_outputs(base: str, tables: Lake, as_of: datetime = AS_OF) -> dict:
    """Per arriving batch: stale vouchers routed to managers and owners through stream-static joins, plus their outbox."""
    def routed(batch: DataFrame) -> DataFrame:
        stale = W.stale_approval_rows(batch, as_of)
        return W.route_to_manager(stale, tables["res_users"], tables["hr_employee"], tables["res_partner"])

    def claims(batch: DataFrame) -> DataFrame:
        return W.route_to_owner(W.stale_approval_rows(batch, as_of), tables["res_users"], tables["res_partner"])

    def outbox(batch: DataFrame) -> DataFrame:
        return W.notification_outbox(routed(batch), batch, "escalation", W.SENT_TO_MANAGER).unionByName(
            W.notification_outbox(claims(batch), batch, "claim_request", "sent"))

    return {"routed": (f"{base}/routed", routed), "claims": (f"{base}/claims", claims), "outbox": (f"{base}/outbox", outbox)}


def stream_voucher_routing(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Route stale vouchers to their owners' managers as vouchers arrive.

    Claim requests to the owners and an outbox of all messages are written beside the result.
    """
    lake = Lake(spark, root)
    base = base or run_folder(spark, "stream_voucher_routing")
    stream = table_stream(spark, lake.stream_path("invoicescan_voucher"), lake["invoicescan_voucher"].schema)
    run_stream(stream, routing_outputs(base, lake), f"{base}/checkpoint").awaitTermination()
    return read_output(spark, f"{base}/routed", ROUTING_SCHEMA)


def owner_routing_outputs(base: str, tables: Lake, as_of: datetime = AS_OF) -> dict:
    """Per arriving batch: stale vouchers routed to their owners, and one claim request per voucher that has an address."""
    def claims(batch: DataFrame) -> DataFrame:
        return W.route_to_owner(W.stale_approval_rows(batch, as_of), tables["res_users"], tables["res_partner"])

    def outbox(batch: DataFrame) -> DataFrame:
        return W.notification_outbox(claims(batch), batch, "claim_request", "sent")

    return {"claims": (f"{base}/claims", claims), "outbox": (f"{base}/outbox", outbox)}


def stream_owner_routing(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Route stale vouchers to their owners for a claim request as vouchers arrive.

    The messages are written to an outbox beside the result. A later run with the same ``base`` goes
    on where the last one stopped.
    """
    lake = Lake(spark, root)
    base = base or run_folder(spark, "stream_owner_routing")
    stream = table_stream(spark, lake.stream_path("invoicescan_voucher"), lake["invoicescan_voucher"].schema)
    run_stream(stream, owner_routing_outputs(base, lake), f"{base}/checkpoint").awaitTermination()
    return read_output(spark, f"{base}/claims", CLAIM_SCHEMA)


def approval_backlog_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers waiting for approval below every manager, rolled up the whole reporting line."""
    t = Lake(spark, root)
    work_root(spark)
    return W.approval_backlog_by_manager(t["invoicescan_voucher"], t["hr_employee"])


def component_violations(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a line whose first component is not the parent of its second."""
    tables = Lake(spark, root)
    lines = tables["purchase_order_line"].where(F.col("order_id").isNotNull())
    accounts = tables["account_account"].select("id", "parent_id").dropDuplicates(["id"])
    return W.component_violations(lines.select(F.col("order_id").alias("id")).distinct(), lines, accounts)
