"""E-invoice dashboard reports and late-payment interest.

Every report takes DataFrames and a :class:`ReportParams`. Counts are of
joined rows, not of documents: a document with two receive logs or two
deliveries counts twice, exactly as the drill-down lists it.

The count tiles never materialise the fan-out. Child tables are first
reduced to the envelopes in scope and then to one count per join key, so the
joined-row count of an envelope is a product of small numbers. This keeps a
hot document or a hot vendor from multiplying rows in one task, and history
outside the report's window from being grouped at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    MICROS_PER_DAY,
    localized,
    ntz_lit,
    participant_id,
    to_local_time,
    utc_instant,
    whole_days_between,
)
from ledgerlake.operators.relational import expand_days, latest_per_key, overlap_rate_join

INVOICE_KINDS = {"Invoice": ("in_invoice", "out_invoice"), "CreditNote": ("in_refund", "out_refund")}
LEDGER_SOURCES = ("e-invoice", "ocr")
# Days from voucher receipt to the due date, by invoice source.
DUE_DAYS = {"e-invoice": 5, "ocr": 20}
AGEING_OVERDUE_LONG = "Overdue > 5 days"
AGEING_OVERDUE = "Overdue"
AGEING_OTHER = "Upcoming / Paid"


@dataclass(frozen=True)
class ReportParams:
    """Dashboard parameters.

    ``vendor_tax_ids``, ``vendor_names`` and ``po_numbers`` set to ``None``
    mean "All": every non-null value known to the vendor or voucher table.
    """

    start: date
    end: date
    as_of: date
    entity_id: int = 1
    vendor_tax_ids: tuple | None = None
    vendor_names: tuple | None = None
    document_types: tuple = ("Invoice", "CreditNote")
    po_numbers: tuple | None = None
    annual_rate: Decimal = Decimal("0.10")
    grace_days: int = 5
    zone: str = "Australia/ACT"
    session_zone: str = "UTC"


def _event_time() -> Column:
    return F.coalesce(F.col("offset_date_time"), F.col("created_date_time"))


def utc_window(start, end) -> Column:
    """coalesce(offset, created) in [start, end) as instants.

    Written as an OR of plain column ranges so Parquet row groups can be
    skipped on either column; it is exactly the coalesce test.
    """
    s, e = utc_instant(start), utc_instant(end)
    o, c = F.col("offset_date_time"), F.col("created_date_time")
    return ((o >= F.lit(s)) & (o < F.lit(e))) | (o.isNull() & (c >= F.lit(s)) & (c < F.lit(e)))


def local_window(start, end, zone: str, session_zone: str) -> Column:
    """coalesce(offset, created) as ``zone`` wall-clock time in [start, end).

    A one-day-wider instant range (any zone is within 18 hours of UTC) is
    added first so the scan can still skip row groups; the exact wall-clock
    test follows.
    """
    wide = utc_window(utc_instant(start) - timedelta(days=1), utc_instant(end) + timedelta(days=1))
    local = to_local_time(_event_time(), zone, session_zone)
    return wide & (local >= ntz_lit(start)) & (local < ntz_lit(end))


def event_date_range(start, end) -> Column:
    """Partition filter for envelopes stored by UTC event date: the window widened by a day each side.

    Every envelope of either window rule lies inside it, so reading only these
    partitions never loses a row.
    """
    lo = (utc_instant(start) - timedelta(days=1)).date()
    hi = (utc_instant(end) + timedelta(days=1)).date()
    return (F.col("event_date") >= F.lit(lo)) & (F.col("event_date") <= F.lit(hi))


def known_vendor_ids(partners: DataFrame) -> DataFrame:
    return (partners.where(F.col("sanitized_vat").isNotNull())
            .select(F.col("sanitized_vat").alias("_sender_id")))


def envelope_scope(envelopes: DataFrame, partners: DataFrame, p: ReportParams, states=None,
                   local: bool = False, entity: bool = True) -> DataFrame:
    """The envelope filter: entity, sender tax id in the vendor list, and time window.

    Adds ``_sender_id``. ``local`` selects the wall-clock window rule.
    """
    e = envelopes
    if entity:
        e = e.where(F.col("legal_entity_id") == F.lit(p.entity_id))
    if states:
        e = e.where(F.col("message_state").isin(list(states)))
    e = e.where(local_window(p.start, p.end, p.zone, p.session_zone) if local else utc_window(p.start, p.end))
    if "event_date" in e.columns:
        e = e.where(event_date_range(p.start, p.end))
    e = e.withColumn("_sender_id", participant_id("sender_value"))
    if p.vendor_tax_ids is None:
        return e.join(known_vendor_ids(partners), "_sender_id", "left_semi")
    return e.where(F.col("_sender_id").isin(list(p.vendor_tax_ids)))


def _type_ok(c: Column, p: ReportParams) -> Column:
    return c.isNull() | c.isin(list(p.document_types))


def _invoice_factor(invoices: DataFrame, p: ReportParams) -> DataFrame:
    """1 for invoices that pass the document-type rule, else 0 (an envelope without one keeps factor 1).

    Not grouped by id, so Spark can split the join where very many envelopes share an id or have none.
    """
    return invoices.select(F.col("id").alias("attached_invoice_id"),
                           _type_ok(F.col("document_type"), p).cast("int").alias("_n_inv_ok"))


def _inv_rows() -> Column:
    return F.coalesce(F.col("_n_inv_ok"), F.lit(1)).cast("bigint")


def _of_scope(children: DataFrame, key: str, scope: DataFrame, scope_key: str) -> DataFrame:
    """The child rows of the rows in scope, under the name of the scope's key."""
    return children.withColumnRenamed(key, scope_key).join(scope.select(scope_key), scope_key, "left_semi")


def _log_counts(logs: DataFrame, envelopes: DataFrame) -> DataFrame:
    rows = _of_scope(logs.select("doc_id"), "doc_id", envelopes, "document_id")
    return rows.groupBy("document_id").agg(F.count(F.lit(1)).alias("_n_logs"))


def _delivery_counts(deliveries: DataFrame, envelopes: DataFrame) -> DataFrame:
    rows = _of_scope(deliveries.select("document_id", "delivered"), "document_id", envelopes, "id")
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n_del"),
                                  F.count_if(F.col("delivered") == F.lit(False)).alias("_n_failed"))


def _at_least_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("bigint")


def _row_counts(envelopes, logs, deliveries, invoices, p: ReportParams) -> DataFrame:
    """Per envelope: the joined-row count of each tile (invoice type rule included)."""
    e = (envelopes.join(_log_counts(logs, envelopes), "document_id", "left")
         .join(_delivery_counts(deliveries, envelopes), "id", "left")
         .join(_invoice_factor(invoices, p), "attached_invoice_id", "left"))
    return (e.withColumn("_acc_rows", _at_least_one("_n_logs") * _inv_rows())
             .withColumn("_rej_rows", _at_least_one("_n_logs") * _at_least_one("_n_del") * _inv_rows())
             .withColumn("_fail_rows", F.coalesce(F.col("_n_failed"), F.lit(0)).cast("bigint") * _inv_rows()))


def _sum_or_zero(c: Column, name: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)


def accepted_count(envelopes, logs, invoices, partners, p: ReportParams) -> DataFrame:
    e = envelope_scope(envelopes, partners, p, states=("ACCEPTED",))
    e = (e.join(_log_counts(logs, e), "document_id", "left")
         .join(_invoice_factor(invoices, p), "attached_invoice_id", "left"))
    return e.agg(_sum_or_zero(_at_least_one("_n_logs") * _inv_rows(), "accepted_count"))


def rejected_count(envelopes, logs, deliveries, invoices, partners, p: ReportParams) -> DataFrame:
    e = envelope_scope(envelopes, partners, p, states=("REJECTED",))
    e = (e.join(_log_counts(logs, e), "document_id", "left")
         .join(_delivery_counts(deliveries, e), "id", "left")
         .join(_invoice_factor(invoices, p), "attached_invoice_id", "left"))
    return e.agg(_sum_or_zero(_at_least_one("_n_logs") * _at_least_one("_n_del") * _inv_rows(), "rejected_count"))


def delivery_failed_count(envelopes, deliveries, invoices, partners, p: ReportParams) -> DataFrame:
    e = envelope_scope(envelopes, partners, p)
    failed = deliveries.where(F.col("delivered") == F.lit(False)).select("document_id")
    failed = _of_scope(failed, "document_id", e, "id").groupBy("id").agg(F.count(F.lit(1)).alias("_n_failed"))
    e = (e.join(failed, "id", "inner")
         .join(_invoice_factor(invoices, p), "attached_invoice_id", "left"))
    return e.agg(_sum_or_zero(F.col("_n_failed") * _inv_rows(), "failed_count"))


def status_counts_by_entity(envelopes, logs, deliveries, invoices, partners, p: ReportParams) -> DataFrame:
    """The three tiles for every legal entity in one pass over the envelopes.

    The window reaches the scan; entities without any envelope in it are added with zeros.
    """
    e = envelope_scope(envelopes, partners, p, entity=False).where(F.col("legal_entity_id").isNotNull())
    e = _row_counts(e, logs, deliveries, invoices, p)
    state = F.col("message_state")
    pick = lambda cond, c: F.when(cond, F.col(c)).otherwise(F.lit(0))
    counts = e.groupBy("legal_entity_id").agg(
        _sum_or_zero(pick(state == "ACCEPTED", "_acc_rows"), "accepted_count"),
        _sum_or_zero(pick(state == "REJECTED", "_rej_rows"), "rejected_count"),
        _sum_or_zero(F.col("_fail_rows"), "failed_count"))
    entities = envelopes.where(F.col("legal_entity_id").isNotNull()).select("legal_entity_id").distinct()
    return entities.join(counts, "legal_entity_id", "left").na.fill(0, ["accepted_count", "rejected_count", "failed_count"])


def _logs_cols(logs: DataFrame) -> DataFrame:
    return logs.select(F.col("doc_id").alias("document_id"), "sender_party_name", "additionl_fields_extracted")


def _delivery_cols(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(F.col("id").alias("_delivery_id"), F.col("document_id").alias("id"), "delivered",
                             "deliverydate", "pushed_to_erp", "tries", "erp_tries", "updated_date_time", "processed")


def _invoice_cols(invoices: DataFrame) -> DataFrame:
    return invoices.select(F.col("id").alias("attached_invoice_id"), F.col("document_type").alias("_inv_type"),
                           "invoice_number", "invoice_external_id", "access_point_received_date",
                           "payment_due_date", "amount_without_tax", "tax_amount", "total_invoice_amount",
                           "currency_code", "approved_status", "paid_status", "erp_date_approved", "erp_date_paid")


def _detail_columns() -> list:
    return [
        F.col("created_date_time").alias("created_date"), F.col("sender_value").alias("sender_id"),
        F.col("receiver_value").alias("receiver_id"), F.col("message_state").alias("message_status"),
        F.col("sender_party_name").alias("vendor_name"), F.col("_inv_type").alias("document_type"), "delivered",
        F.col("deliverydate").alias("delivery_date"), "pushed_to_erp", F.col("tries").alias("delivery_tries"),
        "erp_tries", "invoice_number", "invoice_external_id",
        F.col("access_point_received_date").alias("invoice_received_date"), "amount_without_tax", "tax_amount",
        "total_invoice_amount", F.col("currency_code").alias("currency"),
        F.col("approved_status").alias("approval_status"), F.col("paid_status").alias("payment_status"),
        "erp_date_approved", "erp_date_paid", F.col("document_id").alias("peppol_document_id"),
    ]


def _envelope_detail(envelopes, logs, deliveries, invoices, partners, p, states) -> DataFrame:
    e = envelope_scope(envelopes, partners, p, states=states)
    return (e.join(_logs_cols(logs), "document_id", "left")
            .join(_delivery_cols(deliveries), "id", "left")
            .join(_invoice_cols(invoices), "attached_invoice_id", "left")
            .where(_type_ok(F.col("_inv_type"), p)))


def accepted_detail(envelopes, logs, deliveries, invoices, partners, p: ReportParams) -> DataFrame:
    rows = _envelope_detail(envelopes, logs, deliveries, invoices, partners, p, ("ACCEPTED",))
    return rows.select(*_detail_columns())


def einvoice_log(envelopes, logs, deliveries, invoices, partners, p: ReportParams) -> DataFrame:
    rows = _envelope_detail(envelopes, logs, deliveries, invoices, partners, p, None)
    return rows.select(*_detail_columns(), "rejected_reason",
                       F.col("additionl_fields_extracted").alias("key_values"))


def rejected_detail(envelopes, logs, deliveries, partners, p: ReportParams) -> DataFrame:
    e = envelope_scope(envelopes, partners, p, states=("REJECTED",), local=True)
    e = e.where(_type_ok(F.col("type_"), p))
    rows = e.join(_logs_cols(logs), "document_id", "left").join(_delivery_cols(deliveries), "id", "left")
    return rows.select(
        to_local_time("created_date_time", p.zone, p.session_zone).alias("created_date"),
        F.col("sender_value").alias("sender_id"), F.col("receiver_value").alias("receiver_id"),
        F.col("sender_party_name").alias("vendor_name"), F.col("message_state").alias("message_status"),
        "rejected_reason", "pushed_to_erp")


def latest_delivery_response(delivery_logs: DataFrame) -> DataFrame:
    """Newest log row (highest id) per delivery, even if its response is NULL."""
    latest = latest_per_key(delivery_logs, "id_message_del", "id", ["response"])
    return latest.select("id_message_del", F.col("id").alias("latest_log_id"), "response",
                         F.col("_n").alias("attempts"))


def delivery_failed_detail(envelopes, logs, deliveries, delivery_logs, invoices, partners, p: ReportParams) -> DataFrame:
    e = envelope_scope(envelopes, partners, p, local=True)
    failed = _delivery_cols(deliveries).where(F.col("delivered") == F.lit(False))
    reported = _of_scope(delivery_logs.select("id_message_del", "id", "response"), "id_message_del",
                         failed.join(e.select("id"), "id", "left_semi"), "_delivery_id")
    latest = latest_per_key(reported, "_delivery_id", "id", ["response"]).select(
        "_delivery_id", F.col("response").alias("delivery_response"))
    rows = (e.join(failed, "id", "inner")
            .join(_invoice_cols(invoices), "attached_invoice_id", "left")
            .where(_type_ok(F.col("_inv_type"), p))
            .join(_logs_cols(logs), "document_id", "left")
            .join(latest, "_delivery_id", "left"))
    lt = lambda c: to_local_time(c, p.zone, p.session_zone)
    return rows.select(
        lt("created_date_time").alias("created_date"), F.col("sender_party_name").alias("vendor_name"),
        "invoice_number", "delivery_response", "delivered", F.col("_inv_type").alias("document_type"),
        lt("deliverydate").alias("delivery_date"), "pushed_to_erp", F.col("tries").alias("delivery_tries"),
        "erp_tries", F.col("sender_value").alias("sender_id"), F.col("receiver_value").alias("receiver_id"),
        lt("updated_date_time").alias("last_attempted_on"), F.col("processed").alias("marked_processed"))


def sender_participant_ids(envelopes: DataFrame) -> DataFrame:
    return (envelopes.withColumn("sender_id", participant_id("sender_value"))
            .groupBy("sender_id").agg(F.count(F.lit(1)).alias("envelope_count"),
                                      F.min("created_date_time").alias("first_seen"),
                                      F.max("created_date_time").alias("last_seen")))


# ---------------------------------------------------------------- payment ageing

def _ageing_rows(envelopes, invoices, partners, p: ReportParams) -> DataFrame:
    e = envelope_scope(envelopes, partners, p, local=True)
    inv = _invoice_cols(invoices).where(
        F.col("paid_status").isNotNull() & F.col("payment_due_date").isNotNull()
        & F.col("access_point_received_date").isNotNull())
    rows = e.join(inv, "attached_invoice_id", "inner").where(_type_ok(F.col("_inv_type"), p))
    as_of = F.lit(p.as_of)
    unpaid = F.col("paid_status") != F.lit("Paid")
    due = F.col("payment_due_date")
    bucket = (F.when(unpaid & (due < F.date_sub(as_of, p.grace_days)), AGEING_OVERDUE_LONG)
              .when(unpaid & (due < as_of), AGEING_OVERDUE).otherwise(AGEING_OTHER))
    return rows.withColumn("payment_status_category", bucket)


def payment_ageing_summary(envelopes, invoices, partners, p: ReportParams) -> DataFrame:
    rows = _ageing_rows(envelopes, invoices, partners, p)
    return rows.groupBy("payment_status_category").agg(F.count(F.lit(1)).alias("invoice_count"))


def payment_penalty_flat(envelopes, invoices, partners, p: ReportParams) -> DataFrame:
    """Days late after the grace period, counted from receipt, and a flat annual-rate penalty."""
    rows = _ageing_rows(envelopes, invoices, partners, p)
    received = F.col("access_point_received_date")
    end = F.coalesce(F.col("erp_date_paid"), F.lit(utc_instant(p.as_of)))
    late = F.unix_micros(end) > F.unix_micros(received) + F.lit(p.grace_days * MICROS_PER_DAY)
    delay = whole_days_between(received, end) - F.lit(p.grace_days)
    rate = F.lit(p.annual_rate).cast("decimal(9,6)")
    penalty = F.round(F.col("total_invoice_amount") * rate * delay.cast("decimal(7,0)")
                      / F.lit(365).cast("decimal(3,0)"), 2).cast("decimal(18,2)")
    lt = lambda c: to_local_time(c, p.zone, p.session_zone)
    return rows.select(
        "payment_status_category", F.col("_sender_id").alias("tax_id"), "invoice_number", "invoice_external_id",
        F.when(late, delay).cast("bigint").alias("delay_days"),
        F.when(late, penalty).alias("estimated_penalty"),
        lt("access_point_received_date").alias("invoice_received_date"), "payment_due_date",
        F.col("erp_date_paid").alias("paid_date"), "amount_without_tax", "total_invoice_amount",
        F.col("currency_code").alias("currency"), "paid_status", lt("created_date_time").alias("created_date"))


# ---------------------------------------------------------------- ledger reports

def filter_document_kind(kinds) -> list[str]:
    """Ledger move types for the chosen document kinds."""
    return [t for k in kinds for t in INVOICE_KINDS[k]]


def _partner_cols(partners: DataFrame) -> DataFrame:
    return partners.select(F.col("id").alias("partner_id"), F.col("name").alias("vendor_name"),
                           F.col("vat").alias("vendor_abn"))


def _vendor_ok(p: ReportParams) -> Column:
    if p.vendor_names is None:
        return F.col("vendor_name").isNotNull()
    return F.col("vendor_name").isin(list(p.vendor_names))


def ledger_invoice_log(moves, vouchers, partners, users, p: ReportParams) -> DataFrame:
    m = moves.where((F.col("company_id") == F.lit(p.entity_id))
                    & (F.col("invoice_date") >= F.lit(p.start)) & (F.col("invoice_date") < F.lit(p.end))
                    & F.col("invoice_type_e_invoice").isin(list(LEDGER_SOURCES))
                    & F.col("move_type").isin(filter_document_kind(p.document_types)))
    v = vouchers.select(F.col("id").alias("voucher_id"), F.col("payment_date").alias("due_date"), "po_number",
                        F.col("create_date").alias("received_on"))
    u = users.select(F.col("id").alias("invoice_owner"), F.col("name").alias("owner_name"))
    rows = (m.join(_partner_cols(partners), "partner_id", "left").where(_vendor_ok(p))
            .join(v, "voucher_id", "left").join(u, "invoice_owner", "left"))
    kind = (F.when(F.col("move_type").isin(*INVOICE_KINDS["Invoice"]), "Invoice")
            .when(F.col("move_type").isin(*INVOICE_KINDS["CreditNote"]), "Credit Note"))
    return rows.select(
        "voucher_document_id", F.col("invoice_type_e_invoice").alias("invoice_source"),
        F.col("ref").alias("invoice_reference"), "invoice_date", "due_date", "vendor_name", "vendor_abn",
        F.col("amount_total").alias("total_amount"), F.col("currency_name").alias("currency"), "po_number",
        F.col("owner_name").alias("invoice_owner"), kind.alias("document_type"),
        F.col("state").alias("ledger_state"), "payment_state", "external_payment_date", "erp_state",
        "erp_response", "received_on", F.col("create_date").alias("processed_on"))


def overdue_moves(moves, vouchers, partners, p: ReportParams, scoped: bool = True) -> DataFrame:
    """Posted, not fully paid e-invoice and OCR moves with their due date and late-day span.

    ``scoped`` applies the company, invoice-date, vendor and PO filters.
    Adds ``effective_due_date``, ``_first`` and ``_last`` (the late days).
    """
    m = moves.where((F.col("state") == "posted") & F.col("payment_state").isNotNull()
                    & (F.col("payment_state") != "paid")
                    & F.col("invoice_type_e_invoice").isin(list(LEDGER_SOURCES))
                    & F.col("move_type").isin(filter_document_kind(p.document_types)))
    if scoped:
        m = m.where((F.col("company_id") == F.lit(p.entity_id))
                    & (F.col("invoice_date") >= F.lit(p.start)) & (F.col("invoice_date") < F.lit(p.end)))
    v = vouchers.where(F.col("create_date").isNotNull()).select(
        F.col("id").alias("voucher_id"), F.col("create_date").alias("received_date"), "po_number")
    rows = m.join(v, "voucher_id", "inner")
    if scoped and p.po_numbers is not None:
        rows = rows.where(F.col("po_number").isNull() | F.col("po_number").isin(list(p.po_numbers)))
    if scoped:
        rows = rows.join(_partner_cols(partners), "partner_id", "left").where(_vendor_ok(p))
    grace = F.when(F.col("invoice_type_e_invoice") == "e-invoice", F.lit(DUE_DAYS["e-invoice"])) \
             .otherwise(F.lit(DUE_DAYS["ocr"]))
    due = F.date_add(F.to_date(F.col("received_date")), grace)
    return (rows.withColumn("effective_due_date", due)
            .withColumn("_first", F.date_add(F.col("effective_due_date"), 1))
            .withColumn("_last", F.coalesce(F.col("external_payment_date"), F.lit(p.as_of))))


_PENALTY_CARRY = ["ref", "vendor_name", "vendor_abn", "invoice_type_e_invoice", "po_number", "invoice_date",
                  "received_date", "effective_due_date", "external_payment_date", "amount_total", "currency_name",
                  "erp_state", "create_date", "company_id"]


def daily_interest(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Per move: late days matched to a rate (``delay_days``) and interest rounded once."""
    pairs = overlap_rate_join(spans, rates, "_first", "_last")
    rate_days = F.sum(F.col("_rate") * F.col("_days")).cast("decimal(18,10)")
    agg = pairs.groupBy("id").agg(
        F.sum("_days").cast("bigint").alias("delay_days"), rate_days.alias("_rate_days"),
        *[F.any_value(c).alias(c) for c in _PENALTY_CARRY if c in spans.columns])
    return agg.withColumn("estimated_penalty",
                          F.round(F.col("amount_total") * F.col("_rate_days"), 2).cast("decimal(18,2)"))


def payment_penalty_daily(moves, vouchers, partners, rates, p: ReportParams) -> DataFrame:
    """Interest on overdue ledger invoices at the rate in force on each late day."""
    per_move = daily_interest(overdue_moves(moves, vouchers, partners, p), rates)
    return per_move.select(
        F.col("ref").alias("invoice_reference"), "vendor_name", "vendor_abn",
        F.col("invoice_type_e_invoice").alias("invoice_source"), "po_number", "invoice_date", "received_date",
        "effective_due_date", F.col("external_payment_date").alias("paid_date"), "delay_days",
        "estimated_penalty", F.col("amount_total").alias("total_amount"), F.col("currency_name").alias("currency"),
        F.lit("unpaid").alias("payment_state"), "erp_state", F.col("create_date").alias("processed_on"))


def interest_exposure_by_company(moves, vouchers, partners, rates, p: ReportParams) -> DataFrame:
    """Interest exposure for every company and due month, from per-move rounded penalties."""
    per_move = daily_interest(overdue_moves(moves, vouchers, partners, p, scoped=False), rates)
    return per_move.groupBy("company_id", F.trunc("effective_due_date", "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("delay_days").cast("bigint").alias("delay_days"),
        F.sum("estimated_penalty").cast("decimal(28,2)").alias("estimated_penalty"))


def daily_interest_accrual(moves, vouchers, partners, rates, p: ReportParams) -> DataFrame:
    """Interest accrued per company on each day with a rate, and in total up to that day, unrounded.

    Moves with the same late days are summed up before they are expanded into days, so the rows
    in between depend on the calendar and not on the number of moves.
    """
    spans = overdue_moves(moves, vouchers, partners, p, scoped=False).groupBy("company_id", "_first", "_last").agg(
        F.count(F.lit(1)).alias("_moves"), F.sum("amount_total").cast("decimal(24,2)").alias("_amount"))
    # A day in two rate periods earns both rates.
    day_rates = expand_days(rates, "start_date", "end_date").groupBy("day").agg(
        F.sum("daily_rate").cast("decimal(13,10)").alias("_rate"))
    per_day = expand_days(spans, "_first", "_last").join(day_rates, "day").groupBy("company_id", "day").agg(
        F.sum("_moves").alias("overdue_moves"), F.sum(F.col("_amount") * F.col("_rate")).cast("decimal(38,12)").alias("interest"))
    so_far = Window.partitionBy("company_id").orderBy("day")
    return per_day.withColumn("accrued_interest", F.sum("interest").over(so_far).cast("decimal(38,12)"))


# ---------------------------------------------------------------- vendor tags

def _tagged(partners: DataFrame, tag: str, p: ReportParams) -> DataFrame:
    rows = partners.where((F.col("company_id") == F.lit(p.entity_id)) & F.array_contains("tags", tag))
    if p.vendor_tax_ids is None:
        return rows.where(F.col("sanitized_vat").isNotNull())
    return rows.where(F.col("sanitized_vat").isin(list(p.vendor_tax_ids)))


def tagged_vendor_count(partners: DataFrame, tag: str, p: ReportParams) -> DataFrame:
    rows = _tagged(partners, tag, p)
    rows = rows.where(F.col("name").isNotNull() if p.vendor_names is None else F.col("name").isin(list(p.vendor_names)))
    return rows.agg(F.count_distinct("id").cast("bigint").alias("vendor_count"))


def tagged_vendor_detail(partners: DataFrame, tag: str, p: ReportParams) -> DataFrame:
    rows = _tagged(partners, tag, p)
    rows = rows.withColumn("tag", F.explode(F.filter("tags", lambda t: t == F.lit(tag))))
    return rows.select(F.col("name").alias("vendor"), F.col("vat").alias("tax_id"), "email", "phone", "tag",
                       localized("country_name").alias("country"))


def changed_suppliers(partners: DataFrame, start, end) -> DataFrame:
    """Suppliers whose write time lies in [start, end), as a supplier-sync request fetches them."""
    s, e = utc_instant(start), utc_instant(end)
    return (partners.where((F.col("write_date") >= F.lit(s)) & (F.col("write_date") < F.lit(e)))
            .select("id", "name", "sanitized_vat", "write_date"))
