"""Dashboard report jobs over the tables stored under ``root``.

The parameters are the dashboard's defaults: legal entity / company 1, every
known vendor, invoices and credit notes, calendar year 2024, as of the start
of 2026, and the Australian Capital Territory wall clock for local times.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import write_and_reload
from ledgerlake.operators.relational import sort_rows
from ledgerlake.plans import reports as R
from ledgerlake.session import session_zone
from ledgerlake.sources.tables import Lake

INACTIVE_TAX_ID_TAG = "ABN Not Active"


def dashboard_params(spark: SparkSession, **overrides) -> R.ReportParams:
    base = dict(start=date(2024, 1, 1), end=date(2025, 1, 1), as_of=date(2026, 1, 1),
                session_zone=session_zone(spark))
    base.update(overrides)
    return R.ReportParams(**base)


def accepted_invoice_count(spark: SparkSession, root: str) -> DataFrame:
    """Joined-row count of accepted envelopes for the dashboard tile."""
    t = Lake(spark, root)
    return R.accepted_count(t["as4_incoming_sbd"], t["as4_documents_logs"], t["invoice"], t["res_partner"],
                            dashboard_params(spark))


def accepted_invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    """Accepted envelopes with sender, delivery, amounts and statuses, newest first."""
    t = Lake(spark, root)
    out = R.accepted_detail(t["as4_incoming_sbd"], t["as4_documents_logs"], t["as4_message_delivery"],
                            t["invoice"], t["res_partner"], dashboard_params(spark))
    return sort_rows(out, "-created_date")


def rejected_invoice_count(spark: SparkSession, root: str) -> DataFrame:
    """Joined-row count of rejected envelopes for the dashboard tile."""
    t = Lake(spark, root)
    return R.rejected_count(t["as4_incoming_sbd"], t["as4_documents_logs"], t["as4_message_delivery"],
                            t["invoice"], t["res_partner"], dashboard_params(spark))


def rejected_invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    """Rejected envelopes with the rejection reason, in local time, newest first."""
    t = Lake(spark, root)
    out = R.rejected_detail(t["as4_incoming_sbd"], t["as4_documents_logs"], t["as4_message_delivery"],
                            t["res_partner"], dashboard_params(spark))
    return sort_rows(out, "-created_date")


def delivery_failed_count(spark: SparkSession, root: str) -> DataFrame:
    """Joined-row count of deliveries that explicitly failed."""
    t = Lake(spark, root)
    return R.delivery_failed_count(t["as4_incoming_sbd"], t["as4_message_delivery"], t["invoice"],
                                   t["res_partner"], dashboard_params(spark))


def delivery_failed_detail(spark: SparkSession, root: str) -> DataFrame:
    """Failed deliveries with retry counts and the latest logged response, in local time."""
    t = Lake(spark, root)
    out = R.delivery_failed_detail(t["as4_incoming_sbd"], t["as4_documents_logs"], t["as4_message_delivery"],
                                   t["document_delivery_logs"], t["invoice"], t["res_partner"],
                                   dashboard_params(spark))
    return sort_rows(out, "-created_date")


def einvoice_log(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes in every state with delivery, invoice, rejection reason and extracted fields."""
    t = Lake(spark, root)
    out = R.einvoice_log(t["as4_incoming_sbd"], t["as4_documents_logs"], t["as4_message_delivery"],
                         t["invoice"], t["res_partner"], dashboard_params(spark))
    return sort_rows(out, "-created_date")


def einvoice_status_counts_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, rejected and failed-delivery tiles for every legal entity in one pass."""
    t = Lake(spark, root)
    return R.status_counts_by_entity(t["as4_incoming_sbd"], t["as4_documents_logs"], t["as4_message_delivery"],
                                     t["invoice"], t["res_partner"], dashboard_params(spark))


def latest_delivery_response(spark: SparkSession, root: str) -> DataFrame:
    """Newest logged response and attempt count of every delivery."""
    return R.latest_delivery_response(Lake(spark, root)["document_delivery_logs"])


def sender_participant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Vendor tax id behind each envelope sender, with envelope counts and first and last receipt."""
    return R.sender_participant_ids(Lake(spark, root)["as4_incoming_sbd"])


def payment_ageing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Access-point invoices counted in three payment-ageing buckets."""
    t = Lake(spark, root)
    out = R.payment_ageing_summary(t["as4_incoming_sbd"], t["invoice"], t["res_partner"], dashboard_params(spark))
    return out.orderBy("payment_status_category")


def payment_penalty_flat(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: ageing bucket, days late after the grace period, and a flat-rate penalty."""
    t = Lake(spark, root)
    out = R.payment_penalty_flat(t["as4_incoming_sbd"], t["invoice"], t["res_partner"], dashboard_params(spark))
    return sort_rows(out, "-invoice_received_date")


def ledger_invoice_log(spark: SparkSession, root: str) -> DataFrame:
    """E-invoice and OCR ledger moves with vendor, purchase order, owner, sync state and kind."""
    t = Lake(spark, root)
    out = R.ledger_invoice_log(t["account_move"], t["invoicescan_voucher"], t["res_partner"], t["res_users"],
                               dashboard_params(spark))
    return sort_rows(out, "-invoice_date")


def payment_penalty_daily(spark: SparkSession, root: str) -> DataFrame:
    """The interest report, written as a table and returned newest due date first."""
    t = Lake(spark, root)
    out = R.payment_penalty_daily(t["account_move"], t["invoicescan_voucher"], t["res_partner"],
                                  t["ato_gic_rate"], dashboard_params(spark))
    return write_and_reload(spark, out, "payment_penalty_daily",
                            sort=[F.col("effective_due_date").desc_nulls_first()])


def interest_exposure_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Daily-rate interest exposure per company and month of due date."""
    t = Lake(spark, root)
    return R.interest_exposure_by_company(t["account_move"], t["invoicescan_voucher"], t["res_partner"],
                                          t["ato_gic_rate"], dashboard_params(spark))


def daily_interest_accrual(spark: SparkSession, root: str) -> DataFrame:
    """Late-payment interest per company and day, and accrued so far, for booking at any closing date."""
    t = Lake(spark, root)
    return R.daily_interest_accrual(t["account_move"], t["invoicescan_voucher"], t["res_partner"], t["ato_gic_rate"],
                                    dashboard_params(spark))


def tagged_vendor_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors carrying the inactive-tax-id tag."""
    return R.tagged_vendor_count(Lake(spark, root)["res_partner"], INACTIVE_TAX_ID_TAG, dashboard_params(spark))


def tagged_vendor_detail(spark: SparkSession, root: str) -> DataFrame:
    """Contact details and localized country of vendors carrying the inactive-tax-id tag."""
    out = R.tagged_vendor_detail(Lake(spark, root)["res_partner"], INACTIVE_TAX_ID_TAG, dashboard_params(spark))
    return sort_rows(out, "vendor", "tag")


def changed_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers updated in June 2025, as a supplier-sync request fetches them."""
    return R.changed_suppliers(Lake(spark, root)["res_partner"], date(2025, 6, 1), date(2025, 7, 1))
