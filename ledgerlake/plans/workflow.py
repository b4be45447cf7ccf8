"""Approval-workflow rules on vouchers and orders.

Record-by-record navigation (voucher -> owner -> employee -> manager ->
user -> contact) becomes a chain of left joins; side effects become rows of
an outcome or outbox table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import blank_to_null, html_escape, money_text, ntz_lit

WAITING_STATES = ("reviewing", "waiting_for_1st_approval")
CONTRACT_MATCH = "contract"
STALE_AFTER = timedelta(days=2)

# Outcome texts stored on the voucher marker; the dashes are en dashes.
NO_OWNER = "No Invoice Owner – e-mail skipped"
NO_MANAGER = "Owner has no manager – e-mail skipped"
NO_MANAGER_EMAIL = "Manager has no work_email or partner e-mail – skipped"
SENT_TO_MANAGER = "Email sent to manager"


def stale_approvals(vouchers: DataFrame, as_of: datetime, companies=(1,)) -> DataFrame:
    """Unmatched contract vouchers waiting two days or more that carry no outcome marker."""
    bound = ntz_lit(as_of - STALE_AFTER)
    return vouchers.where(
        F.col("company_id").isin(list(companies)) & F.col("state").isin(list(WAITING_STATES))
        & ~F.coalesce(F.col("contract_claim_matched"), F.lit(False))
        & F.col("invoice_owner").isNotNull() & (F.col("type_of_match") == CONTRACT_MATCH)
        & F.col("custom_10").isNull() & (F.col("next_approver_assigned_date") <= bound))


def stale_approval_rows(vouchers: DataFrame, as_of: datetime, companies=(1,)) -> DataFrame:
    return stale_approvals(vouchers, as_of, companies).select(
        F.col("id").alias("voucher_id"), "invoice_owner", "next_approver_assigned_date", "display_name")


def _partner_email(partners: DataFrame, key: str, name: str) -> DataFrame:
    return partners.select(F.col("id").alias(key), F.col("email").alias(name))


def route_to_manager(stale: DataFrame, users, employees, partners) -> DataFrame:
    """The owner's manager's address, or the reason the escalation is skipped.

    Address order: the manager's work e-mail; if blank, the contact of the
    manager's user when the manager has one, otherwise the manager's own
    contact. It is not a three-way fallback.
    """
    owners = users.select(F.col("id").alias("invoice_owner"), F.lit(True).alias("_owner"))
    emp = employees.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("invoice_owner")).agg(
        F.min(F.struct("id", "parent_id")).alias("_emp"))
    managers = employees.select(F.col("id").alias("manager_id"), F.col("work_email").alias("_work_email"),
                                F.col("user_id").alias("_mgr_user"), F.col("partner_id").alias("_mgr_partner"))
    mgr_users = users.select(F.col("id").alias("_mgr_user"), F.col("partner_id").alias("_mgr_user_partner"))
    rows = (stale.join(owners, "invoice_owner", "left").join(emp, "invoice_owner", "left")
            .withColumn("_parent", F.col("_emp.parent_id"))
            .join(managers, F.col("_parent") == F.col("manager_id"), "left")
            .join(mgr_users, "_mgr_user", "left")
            .join(_partner_email(partners, "_mgr_user_partner", "_user_email"), "_mgr_user_partner", "left")
            .join(_partner_email(partners, "_mgr_partner", "_own_email"), "_mgr_partner", "left"))
    fallback = F.when(F.col("_mgr_user").isNotNull(), blank_to_null("_user_email")).otherwise(blank_to_null("_own_email"))
    address = F.coalesce(blank_to_null("_work_email"), fallback)
    outcome = (F.when(F.col("_owner").isNull(), NO_OWNER)
               .when(F.col("manager_id").isNull(), NO_MANAGER)
               .when(address.isNull(), NO_MANAGER_EMAIL)
               .otherwise(SENT_TO_MANAGER))
    return rows.select("voucher_id", F.when(F.col("_owner").isNotNull(), F.col("manager_id")).alias("manager_id"),
                       F.when(outcome == SENT_TO_MANAGER, address).alias("email_to"), outcome.alias("outcome"))


def route_to_owner(stale: DataFrame, users, partners) -> DataFrame:
    """The owner's own contact address for a claim request, or why it is skipped."""
    owners = users.select(F.col("id").alias("invoice_owner"), F.col("partner_id").alias("_partner"),
                          F.lit(True).alias("_owner"))
    contacts = partners.select(F.col("id").alias("_partner"), F.col("email").alias("_email"),
                               F.lit(True).alias("_contact"))
    rows = stale.join(owners, "invoice_owner", "left").join(contacts, "_partner", "left")
    address = blank_to_null("_email")
    outcome = (F.when(F.col("_owner").isNull(), "no_owner").when(F.col("_contact").isNull(), "no_partner")
               .when(address.isNull(), "no_email").otherwise("sent"))
    return rows.select("voucher_id", F.when(outcome == "sent", address).alias("email_to"), outcome.alias("outcome"))


def managers_above(staff: DataFrame, employees: DataFrame) -> DataFrame:
    """(employee_id, manager_id) for every manager above the given staff, at any depth.

    A line ends where ``parent_id`` is NULL or names no employee. In a loop everybody is a manager
    of everybody, themselves included. Each pass goes up one level and keeps what is new, so the
    number of passes is the depth of the organisation.
    """
    known = employees.select("id", "parent_id").join(employees.select(F.col("id").alias("parent_id")).distinct(), "parent_id", "left_semi")
    steps = known.select(F.col("id").alias("_at"), F.col("parent_id").alias("manager_id"))
    found = level = staff.select("employee_id", F.col("employee_id").alias("_at")).join(steps, "_at").select(
        "employee_id", "manager_id").distinct().checkpoint()
    while not level.isEmpty():
        above = level.withColumnRenamed("manager_id", "_at").join(steps, "_at").select("employee_id", "manager_id").distinct()
        level = above.join(found, ["employee_id", "manager_id"], "left_anti").checkpoint()
        found = found.union(level)
    return found


def approval_backlog_by_manager(vouchers: DataFrame, employees: DataFrame) -> DataFrame:
    """Vouchers waiting for approval below every manager, of direct reports and of the whole line.

    Vouchers are summed up per employee first, so only the staff with a backlog is followed upwards.
    """
    owners = employees.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("invoice_owner")).agg(F.min("id").alias("employee_id"))
    waiting = vouchers.where(F.col("state").isin(list(WAITING_STATES))).join(owners, "invoice_owner")
    backlog = waiting.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("_count"), F.coalesce(F.sum("total_amount_incl_vat"), F.lit(0)).alias("_amount"),
        F.min("next_approver_assigned_date").alias("_since"))
    direct = employees.select(F.col("id").alias("employee_id"), F.col("parent_id").alias("_parent"))
    rows = managers_above(backlog, employees).join(backlog, "employee_id").join(direct, "employee_id")
    return rows.groupBy("manager_id").agg(
        F.sum(F.when(F.col("_parent") == F.col("manager_id"), F.col("_count")).otherwise(0)).alias("direct_count"),
        F.sum("_count").alias("voucher_count"), F.sum("_amount").cast("decimal(28,2)").alias("total_amount"),
        F.min("_since").alias("waiting_since"))


def _na(c: Column) -> Column:
    return F.coalesce(html_escape(blank_to_null(c)), F.lit("N/A"))


def notification_outbox(routed: DataFrame, vouchers: DataFrame, kind: str, sent_outcome: str,
                        base_url: str = "https://ap.example/vouchers/") -> DataFrame:
    """Subject and HTML body per sent message, with amount, contract and a link.

    ``kind`` is ``escalation`` (to the manager) or ``claim_request`` (to the
    owner). Values placed in HTML are escaped; a missing contract or document
    id reads ``N/A``.
    """
    v = vouchers.select(F.col("id").alias("voucher_id"), "display_name", "total_amount_incl_vat", "document_id",
                        "contract_name", "contract_external_ref")
    rows = routed.where(F.col("outcome") == sent_outcome).join(v, "voucher_id", "left")
    name = html_escape(F.coalesce(F.col("display_name"), F.lit("")))
    amount = F.coalesce(money_text("total_amount_incl_vat"), F.lit("N/A"))
    link = F.concat(F.lit(base_url), F.col("voucher_id").cast("string"))
    if kind == "escalation":
        subject = F.concat(F.lit("Approval overdue: "), F.coalesce(F.col("display_name"), F.lit("")))
        intro = F.lit("<p>The voucher below has waited two days or more for approval.</p>")
        contract = _na("contract_external_ref")
    else:
        subject = F.concat(F.lit("Contract claim needed: "), F.coalesce(F.col("display_name"), F.lit("")))
        intro = F.lit("<p>Please match the voucher below to its contract claim.</p>")
        contract = _na("contract_name")
    body = F.concat(F.lit("<html><body>"), intro, F.lit("<ul><li>Voucher: "), name,
                    F.lit("</li><li>Amount (incl. GST): "), amount, F.lit("</li><li>Contract: "), contract,
                    F.lit("</li><li>Document: "), _na("document_id"), F.lit('</li></ul><p><a href="'), link,
                    F.lit('">Open the voucher</a></p></body></html>'))
    return rows.select("voucher_id", F.lit(kind).alias("kind"), "email_to", subject.alias("subject"),
                       body.alias("body_html"))


def mark_vouchers(vouchers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Vouchers with the escalation outcome stored as their marker (``custom_10``)."""
    o = outcomes.select(F.col("voucher_id").alias("id"), F.col("outcome").alias("_outcome"))
    j = vouchers.join(o, "id", "left")
    return j.withColumn("custom_10", F.coalesce(F.col("_outcome"), F.col("custom_10"))).drop("_outcome") \
            .select(*vouchers.columns)


def backfill_order_number(vouchers: DataFrame) -> DataFrame:
    """Copy the reference into an empty order number and mark the match as a contract match.

    Only NULL or '' counts as empty; a blank such as ' ' is kept. Idempotent.
    """
    empty = F.col("order_number").isNull() | (F.col("order_number") == "")
    has_ref = F.col("reference").isNotNull() & (F.col("reference") != "")
    rule = empty & has_ref
    return vouchers.withColumns({
        "order_number": F.when(rule, F.col("reference")).otherwise(F.col("order_number")),
        "type_of_match": F.when(rule, F.lit(CONTRACT_MATCH)).otherwise(F.col("type_of_match")),
    })


def copy_vendor_attribute(docs: DataFrame, partners: DataFrame, column: str = "custom_1",
                          key: str = "partner_id") -> DataFrame:
    """Overwrite ``column`` with the vendor's value; '' when the document has no vendor."""
    p = partners.select(F.col("id").alias(key), F.col(column).alias("_vendor_value"))
    j = docs.drop(column).join(p, key, "left") if column in docs.columns else docs.join(p, key, "left")
    value = F.when(F.col(key).isNull(), F.lit("")).otherwise(F.col("_vendor_value"))
    return j.withColumn(column, value).drop("_vendor_value")


def component_violations(orders: DataFrame, lines: DataFrame, components: DataFrame,
                         order_key: str = "id") -> DataFrame:
    """Per order: whether any line's first component is not the parent of its second.

    Two empty values agree (NULL-safe comparison); an order without lines is
    not in violation.
    """
    parents = components.select(F.col("id").alias("component_2"), F.col("parent_id").alias("_parent"))
    checked = lines.join(parents, "component_2", "left").groupBy(F.col("order_id").alias(order_key)).agg(
        F.bool_or(~F.col("component_1").eqNullSafe(F.col("_parent"))).alias("_bad"))
    return orders.select(order_key).join(checked, order_key, "left").select(
        order_key, F.coalesce(F.col("_bad"), F.lit(False)).alias("has_violation"))
