"""Vendors checked against the business register and the participant directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import participant_id, utc_date

INACTIVE_TAX_ID = "ABN Not Active"
ON_NETWORK = "Peppol Registered"
ACTIVE = "ACT"


def latest_registration(register: DataFrame, order: list[str]) -> DataFrame:
    """The register record of each tax id that is highest by ``order`` (code point order, NULL lowest)."""
    return (register.where(F.col("abn").isNotNull()).groupBy(F.col("abn").alias("tax_id"))
            .agg(F.max(F.struct(*order)).alias("_r")).select("tax_id", "_r.*"))


def _set_tag(tags: Column, tag: str, present: Column) -> Column:
    """``tags`` with or without ``tag``; left as they are where ``present`` is NULL."""
    return F.when(present, F.array_union(tags, F.array(F.lit(tag)))).when(~present, F.array_remove(tags, tag)).otherwise(tags)


def check_vendors(partners: DataFrame, register: DataFrame, directory: DataFrame) -> DataFrame:
    """Vendors with refreshed ``tags``, and what the register and the directory say about their tax ids.

    Adds ``register_status`` (NULL if the register lacks the id) and ``on_network``. The inactive tag
    follows the register where it knows the id. The network tag is only ever added, since a missing
    directory page looks like a missing vendor. Tags come out once each, in code point order.
    """
    status = latest_registration(register, ["abr_last_updated", "abn_status"]).select(
        F.col("tax_id").alias("sanitized_vat"), F.col("abn_status").alias("register_status"))
    listed = directory.select(F.col("abn").alias("sanitized_vat"), F.lit(True).alias("_listed")).distinct()
    rows = (partners.join(status, "sanitized_vat", "left").join(listed, "sanitized_vat", "left")
            .withColumn("on_network", F.coalesce("_listed", F.lit(False))))
    tags = F.array_distinct(F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda t: t.isNotNull()))
    tags = _set_tag(tags, ON_NETWORK, F.when(F.col("on_network"), True))
    tags = _set_tag(tags, INACTIVE_TAX_ID, F.col("register_status") != ACTIVE)
    return rows.withColumn("tags", F.sort_array(tags)).select(*partners.columns, "register_status", "on_network")


def unregistered_gst_charges(invoices: DataFrame, envelopes: DataFrame, register: DataFrame) -> DataFrame:
    """Invoices that charge GST although the register shows their sender unregistered for it on that day.

    The day is the UTC date of the invoice's receipt, or else of its first envelope from that sender.
    A sender that the register does not list is unknown and is not reported.
    """
    charged = invoices.where(F.col("tax_amount") > 0).select(
        F.col("id").alias("invoice_id"), "tax_amount", "access_point_received_date")
    senders = envelopes.select(F.col("attached_invoice_id").alias("invoice_id"), participant_id("sender_value").alias("tax_id"),
                               "created_date_time")
    senders = senders.join(charged.select("invoice_id"), "invoice_id", "left_semi").groupBy("invoice_id", "tax_id").agg(
        F.min("created_date_time").alias("_first_seen"))
    status = latest_registration(register, ["abr_last_updated", "gst_from", "gst_status"])
    rows = senders.join(charged, "invoice_id").join(status, "tax_id").withColumn(
        "invoice_day", utc_date(F.coalesce("access_point_received_date", "_first_seen")))
    day, since, state = F.date_format("invoice_day", "yyyyMMdd"), F.col("gst_from"), F.col("gst_status")
    reason = (F.when(state.isNull(), "never registered")
              .when((state == ACTIVE) & (since > day), "not yet registered")
              .when((state != ACTIVE) & (since.isNull() | (since <= day)), "cancelled"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "invoice_id", "tax_id", "invoice_day", "tax_amount", "gst_status", "gst_from", "reason")
