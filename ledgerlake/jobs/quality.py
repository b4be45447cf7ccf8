"""Data-quality jobs over the access-point tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import quality as Q
from ledgerlake.sources.tables import Lake


def invoice_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose total differs from the amount without tax plus tax."""
    return Q.invoice_total_mismatches(Lake(spark, root)["invoice"])


def resent_documents(spark: SparkSession, root: str) -> DataFrame:
    """Network documents received in more than one envelope."""
    return Q.resent_documents(Lake(spark, root)["as4_incoming_sbd"])


def late_arriving_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes whose document time lies a day or more before receipt."""
    return Q.late_arriving_envelopes(Lake(spark, root)["as4_incoming_sbd"])


def vendor_payment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Paid invoices per sender tax id, how many on time, and mean days to pay."""
    lake = Lake(spark, root)
    return Q.vendor_payment_performance(lake["as4_incoming_sbd"], lake["invoice"])


def delivery_outcomes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per legal entity and month by state and by latest-response category."""
    lake = Lake(spark, root)
    return Q.delivery_outcomes_by_month(lake["as4_incoming_sbd"], lake["as4_message_delivery"],
                                        lake["document_delivery_logs"])


def duplicate_vendor_bills(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bills entered more than once under the same number, so that none is paid twice."""
    return Q.duplicate_vendor_bills(Lake(spark, root)["account_move"])


def documents_missing_in_erp(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents that never reached the ERP, with their attempts and the latest response."""
    lake = Lake(spark, root)
    return Q.documents_missing_in_erp(lake["as4_incoming_sbd"], lake["as4_message_delivery"], lake["document_delivery_logs"])
