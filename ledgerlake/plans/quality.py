"""Data-quality checks on access-point data, for the teams that repair it.

Each check is a filter or a grouped aggregate with partial aggregation, so a
resent document or a hot sender never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import utc_date, whole_days_between


def invoice_total_mismatches(invoices: DataFrame) -> DataFrame:
    """Invoices whose total differs from the amount without tax plus the tax (a missing tax counts as 0)."""
    expected = F.col("amount_without_tax") + F.coalesce(F.col("tax_amount"), F.lit(0).cast("decimal(18,2)"))
    diff = (F.col("total_invoice_amount") - expected).cast("decimal(19,2)")
    return invoices.where(F.col("total_invoice_amount") != expected).select(
        "id", "invoice_number", "document_type", "amount_without_tax", "tax_amount", "total_invoice_amount",
        diff.alias("difference"))


def resent_documents(envelopes: DataFrame) -> DataFrame:
    """Network documents received in more than one envelope, with how often and when."""
    per_doc = envelopes.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("envelope_count"), F.count_distinct("legal_entity_id").alias("entity_count"),
        F.min("created_date_time").alias("first_received"), F.max("created_date_time").alias("last_received"),
        F.count_if(F.col("message_state") == "ACCEPTED").alias("accepted_count"))
    return per_doc.where(F.col("envelope_count") > 1)


def late_arriving_envelopes(envelopes: DataFrame, min_days: int = 1) -> DataFrame:
    """Envelopes whose document time lies at least ``min_days`` whole days before receipt."""
    lag = whole_days_between("offset_date_time", "created_date_time")
    return envelopes.where(F.col("offset_date_time").isNotNull()).withColumn("lag_days", lag).where(
        F.col("lag_days") >= min_days).select("id", "document_id", "legal_entity_id", "created_date_time",
                                              "offset_date_time", "lag_days")


def vendor_payment_performance(envelopes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per sender tax id: paid invoices, how many were paid by their due date, and mean days to pay.

    Days to pay run from access-point receipt to the ERP payment time, in whole days.
    """
    from ledgerlake.functions.columns import participant_id
    inv = invoices.where(F.col("erp_date_paid").isNotNull() & (F.col("paid_status") == "Paid")).select(
        F.col("id").alias("attached_invoice_id"), "payment_due_date",
        whole_days_between("access_point_received_date", "erp_date_paid").alias("_days"),
        utc_date("erp_date_paid").alias("_paid_on"))
    e = envelopes.where(F.col("attached_invoice_id").isNotNull()).select(
        participant_id("sender_value").alias("tax_id"), "attached_invoice_id").distinct()
    rows = e.join(inv, "attached_invoice_id", "inner")
    return rows.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.count_if(F.col("_paid_on") <= F.col("payment_due_date")).alias("paid_on_time"),
        F.round(F.avg("_days"), 2).alias("mean_days_to_pay"))


def duplicate_vendor_bills(moves: DataFrame) -> DataFrame:
    """Vendor bills entered more than once under the same number, in any company or channel.

    Numbers are compared by their letters and digits alone, in lower case; leading zeros count.
    """
    number = F.regexp_replace(F.lower("ref"), r"[^\p{L}\p{Nd}]", "")
    bills = moves.where((F.col("move_type") == "in_invoice") & ~F.col("state").eqNullSafe("cancel") & F.col("partner_id").isNotNull())
    return bills.withColumn("bill_number", number).where(F.col("bill_number") != "").groupBy("partner_id", "bill_number").agg(
        F.count(F.lit(1)).alias("bill_count"), F.sort_array(F.collect_list("id")).alias("move_ids"),
        F.sum("amount_total").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(~F.col("payment_state").eqNullSafe("paid")).alias("unpaid_count")).where(F.col("bill_count") > 1)


def documents_missing_in_erp(envelopes: DataFrame, deliveries: DataFrame, delivery_logs: DataFrame) -> DataFrame:
    """Documents with an accepted envelope that no delivery of any of their envelopes brought into the ERP.

    ``last_response`` is that of the newest log entry among all deliveries of the document, even if NULL.
    """
    documents = envelopes.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("envelope_count"), F.min("created_date_time").alias("first_received"),
        F.bool_or(F.col("message_state") == "ACCEPTED").alias("_accepted"))
    d = deliveries.select(F.col("id").alias("_delivery_id"), F.col("document_id").alias("id"), "pushed_to_erp", "updated_date_time")
    d = d.join(envelopes.select("id", "document_id"), "id")
    attempts = d.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("delivery_count"), F.max("updated_date_time").alias("last_attempt"),
        F.bool_or(F.coalesce("pushed_to_erp", F.lit(False))).alias("_pushed"))
    missing = documents.where("_accepted").join(attempts, "document_id", "left").where(~F.coalesce("_pushed", F.lit(False)))
    # A delivery that was pushed never belongs to a missing document, so its log is not read.
    unpushed = d.where(~F.coalesce("pushed_to_erp", F.lit(False))).select("_delivery_id", "document_id")
    logs = delivery_logs.select(F.col("id_message_del").alias("_delivery_id"), F.col("id").alias("_log_id"), "response")
    latest = logs.join(unpushed, "_delivery_id").groupBy("document_id").agg(
        F.max(F.struct("_log_id", "response")).alias("_latest"))
    return missing.join(latest, "document_id", "left").select(
        "document_id", "envelope_count", "first_received", F.coalesce("delivery_count", F.lit(0)).alias("delivery_count"),
        "last_attempt", F.col("_latest.response").alias("last_response"))


# Categories of a delivery's latest logged response, tested in this order.
RESPONSE_CATEGORIES = (("ok", r"HTTP 2\d\d"), ("timeout", r"(?i)timed out"), ("http_error", r"HTTP [45]\d\d"))


def response_category(response) -> F.Column:
    """ok, timeout, http_error, other, or none when no response was logged."""
    c = F.col(response) if isinstance(response, str) else response
    out = F.when(c.isNull(), F.lit("none"))
    for name, pattern in RESPONSE_CATEGORIES:
        out = out.when(c.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def delivery_outcomes_by_month(envelopes: DataFrame, deliveries: DataFrame, delivery_logs: DataFrame) -> DataFrame:
    """Per legal entity and month of the last update: deliveries by state and by latest-response category."""
    from ledgerlake.operators.relational import latest_per_key
    latest = latest_per_key(delivery_logs, "id_message_del", "id", ["response"]).select(
        F.col("id_message_del").alias("delivery_id"), response_category("response").alias("category"),
        F.col("_n").alias("attempts"))
    d = deliveries.select(F.col("id").alias("delivery_id"), F.col("document_id").alias("envelope_id"), "delivered",
                          F.trunc(utc_date("updated_date_time"), "month").alias("month"))
    e = envelopes.select(F.col("id").alias("envelope_id"), "legal_entity_id")
    rows = d.join(e, "envelope_id", "left").join(latest, "delivery_id", "left")
    cat = lambda name: F.count_if(F.col("category") == name).alias(f"latest_{name}")
    return rows.groupBy("legal_entity_id", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivered") == F.lit(True)).alias("delivered"),
        F.count_if(F.col("delivered") == F.lit(False)).alias("failed"),
        F.count_if(F.col("delivered").isNull()).alias("unknown"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("logged_attempts"),
        cat("ok"), cat("timeout"), cat("http_error"), cat("other"),
        F.count_if(F.col("category").isNull() | (F.col("category") == "none")).alias("latest_none"))
