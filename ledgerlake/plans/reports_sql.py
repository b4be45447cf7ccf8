"""Reference SQL (DuckDB dialect) stating what each report returns.

Written independently of the Spark plans, in the plain join-and-filter form:
fan-out rows are materialised, interest is summed day by day, and penalties
are computed in integer cents. Tables are views named as stored. The session
time zone is UTC.
"""

_SENDER_ID = "CASE WHEN position(':' IN e.sender_value) > 0 THEN split_part(e.sender_value, ':', 2) ELSE e.sender_value END"
_KNOWN_VENDOR = f"({_SENDER_ID}) IN (SELECT sanitized_vat FROM res_partner WHERE sanitized_vat IS NOT NULL)"
_UTC_WINDOW = ("coalesce(e.offset_date_time, e.created_date_time) >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
               "AND coalesce(e.offset_date_time, e.created_date_time) < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
_LOCAL_WINDOW = ("timezone('Australia/ACT', coalesce(e.offset_date_time, e.created_date_time)) >= TIMESTAMP '2024-01-01 00:00:00' "
                 "AND timezone('Australia/ACT', coalesce(e.offset_date_time, e.created_date_time)) < TIMESTAMP '2025-01-01 00:00:00'")
_INV_TYPE_OK = "(i.document_type IS NULL OR i.document_type IN ('Invoice', 'CreditNote'))"

ACCEPTED_INVOICE_COUNT = f"""
SELECT count(*) AS accepted_count
FROM as4_incoming_sbd e
LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
LEFT JOIN invoice i ON i.id = e.attached_invoice_id
WHERE e.message_state = 'ACCEPTED' AND e.legal_entity_id = 1 AND {_KNOWN_VENDOR}
  AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
"""

_DETAIL_SELECT = """
  e.created_date_time AS created_date, e.sender_value AS sender_id, e.receiver_value AS receiver_id,
  e.message_state AS message_status, l.sender_party_name AS vendor_name, i.document_type AS document_type,
  d.delivered, d.deliverydate AS delivery_date, d.pushed_to_erp, d.tries AS delivery_tries, d.erp_tries,
  i.invoice_number, i.invoice_external_id, i.access_point_received_date AS invoice_received_date,
  i.amount_without_tax, i.tax_amount, i.total_invoice_amount, i.currency_code AS currency,
  i.approved_status AS approval_status, i.paid_status AS payment_status, i.erp_date_approved, i.erp_date_paid,
  e.document_id AS peppol_document_id"""

ACCEPTED_INVOICE_DETAIL = f"""
SELECT {_DETAIL_SELECT}
FROM as4_incoming_sbd e
LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
LEFT JOIN as4_message_delivery d ON d.document_id = e.id
LEFT JOIN invoice i ON i.id = e.attached_invoice_id
WHERE e.message_state = 'ACCEPTED' AND e.legal_entity_id = 1 AND {_KNOWN_VENDOR}
  AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
ORDER BY created_date DESC
"""

EINVOICE_LOG = f"""
SELECT {_DETAIL_SELECT}, e.rejected_reason, l.additionl_fields_extracted AS key_values
FROM as4_incoming_sbd e
LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
LEFT JOIN as4_message_delivery d ON d.document_id = e.id
LEFT JOIN invoice i ON i.id = e.attached_invoice_id
WHERE e.legal_entity_id = 1 AND {_KNOWN_VENDOR} AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
ORDER BY created_date DESC
"""

REJECTED_INVOICE_COUNT = f"""
SELECT count(*) AS rejected_count
FROM as4_incoming_sbd e
LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
LEFT JOIN as4_message_delivery d ON d.document_id = e.id
LEFT JOIN invoice i ON i.id = e.attached_invoice_id
WHERE e.message_state = 'REJECTED' AND e.legal_entity_id = 1 AND {_KNOWN_VENDOR}
  AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
"""

REJECTED_INVOICE_DETAIL = f"""
SELECT timezone('Australia/ACT', e.created_date_time) AS created_date, e.sender_value AS sender_id,
       e.receiver_value AS receiver_id, l.sender_party_name AS vendor_name, e.message_state AS message_status,
       e.rejected_reason, d.pushed_to_erp
FROM as4_incoming_sbd e
LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
LEFT JOIN as4_message_delivery d ON d.document_id = e.id
WHERE e.message_state = 'REJECTED' AND e.legal_entity_id = 1 AND {_KNOWN_VENDOR}
  AND (e.type_ IS NULL OR e.type_ IN ('Invoice', 'CreditNote')) AND {_LOCAL_WINDOW}
ORDER BY created_date DESC
"""

DELIVERY_FAILED_COUNT = f"""
SELECT count(*) AS failed_count
FROM as4_incoming_sbd e
JOIN as4_message_delivery d ON d.document_id = e.id
LEFT JOIN invoice i ON i.id = e.attached_invoice_id
WHERE d.delivered = false AND e.legal_entity_id = 1 AND {_KNOWN_VENDOR}
  AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
"""

LATEST_DELIVERY_RESPONSE = """
SELECT id_message_del, id AS latest_log_id, response, attempts
FROM (SELECT id_message_del, id, response, count(*) OVER (PARTITION BY id_message_del) AS attempts,
             row_number() OVER (PARTITION BY id_message_del ORDER BY id DESC) AS rn
      FROM document_delivery_logs) t
WHERE rn = 1
"""

DELIVERY_FAILED_DETAIL = f"""
WITH latest AS (
  SELECT DISTINCT ON (id_message_del) id_message_del, response
  FROM document_delivery_logs ORDER BY id_message_del, id DESC
)
SELECT timezone('Australia/ACT', e.created_date_time) AS created_date, l.sender_party_name AS vendor_name,
       i.invoice_number, z.response AS delivery_response, d.delivered, i.document_type,
       timezone('Australia/ACT', d.deliverydate) AS delivery_date, d.pushed_to_erp, d.tries AS delivery_tries,
       d.erp_tries, e.sender_value AS sender_id, e.receiver_value AS receiver_id,
       timezone('Australia/ACT', d.updated_date_time) AS last_attempted_on, d.processed AS marked_processed
FROM as4_incoming_sbd e
JOIN as4_message_delivery d ON d.document_id = e.id
LEFT JOIN invoice i ON i.id = e.attached_invoice_id
LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
LEFT JOIN latest z ON z.id_message_del = d.id
WHERE d.delivered = false AND e.legal_entity_id = 1 AND {_KNOWN_VENDOR}
  AND {_INV_TYPE_OK} AND {_LOCAL_WINDOW}
ORDER BY created_date DESC
"""

EINVOICE_STATUS_COUNTS_BY_ENTITY = f"""
WITH ent AS (SELECT DISTINCT legal_entity_id FROM as4_incoming_sbd WHERE legal_entity_id IS NOT NULL),
acc AS (
  SELECT e.legal_entity_id, count(*) AS n FROM as4_incoming_sbd e
  LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
  LEFT JOIN invoice i ON i.id = e.attached_invoice_id
  WHERE e.message_state = 'ACCEPTED' AND {_KNOWN_VENDOR} AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
  GROUP BY 1),
rej AS (
  SELECT e.legal_entity_id, count(*) AS n FROM as4_incoming_sbd e
  LEFT JOIN as4_documents_logs l ON l.doc_id = e.document_id
  LEFT JOIN as4_message_delivery d ON d.document_id = e.id
  LEFT JOIN invoice i ON i.id = e.attached_invoice_id
  WHERE e.message_state = 'REJECTED' AND {_KNOWN_VENDOR} AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
  GROUP BY 1),
fail AS (
  SELECT e.legal_entity_id, count(*) AS n FROM as4_incoming_sbd e
  JOIN as4_message_delivery d ON d.document_id = e.id
  LEFT JOIN invoice i ON i.id = e.attached_invoice_id
  WHERE d.delivered = false AND {_KNOWN_VENDOR} AND {_INV_TYPE_OK} AND {_UTC_WINDOW}
  GROUP BY 1)
SELECT ent.legal_entity_id, coalesce(acc.n, 0) AS accepted_count, coalesce(rej.n, 0) AS rejected_count,
       coalesce(fail.n, 0) AS failed_count
FROM ent LEFT JOIN acc USING (legal_entity_id) LEFT JOIN rej USING (legal_entity_id)
LEFT JOIN fail USING (legal_entity_id)
"""

SENDER_PARTICIPANT_IDS = f"""
SELECT {_SENDER_ID} AS sender_id, count(*) AS envelope_count, min(e.created_date_time) AS first_seen,
       max(e.created_date_time) AS last_seen
FROM as4_incoming_sbd e GROUP BY 1
"""

_AGEING_BASE = f"""
SELECT e.*, i.*, {_SENDER_ID} AS tax_id_,
  CASE WHEN i.paid_status <> 'Paid' AND i.payment_due_date < DATE '2025-12-27' THEN 'Overdue > 5 days'
       WHEN i.paid_status <> 'Paid' AND i.payment_due_date < DATE '2026-01-01' THEN 'Overdue'
       ELSE 'Upcoming / Paid' END AS payment_status_category
FROM as4_incoming_sbd e JOIN invoice i ON i.id = e.attached_invoice_id
WHERE e.legal_entity_id = 1 AND i.paid_status IS NOT NULL AND i.payment_due_date IS NOT NULL
  AND i.access_point_received_date IS NOT NULL AND {_KNOWN_VENDOR} AND {_INV_TYPE_OK} AND {_LOCAL_WINDOW}
"""

PAYMENT_AGEING_SUMMARY = f"""
SELECT payment_status_category, count(*) AS invoice_count FROM ({_AGEING_BASE}) b GROUP BY 1 ORDER BY 1
"""

PAYMENT_PENALTY_FLAT = f"""
WITH b AS ({_AGEING_BASE}),
t AS (
  SELECT b.*, coalesce(b.erp_date_paid, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS end_,
         CAST(round(b.total_invoice_amount * 100) AS HUGEINT) AS total_cents
  FROM b),
u AS (
  SELECT t.*, (epoch_us(end_) - epoch_us(access_point_received_date)) > 5 * 86400000000 AS late,
         (epoch_us(end_) - epoch_us(access_point_received_date)) // 86400000000 - 5 AS delay
  FROM t)
SELECT payment_status_category, tax_id_ AS tax_id, invoice_number, invoice_external_id,
       CASE WHEN late THEN delay END AS delay_days,
       CASE WHEN late THEN CAST(sign(total_cents * delay) * ((abs(total_cents * delay) * 2 + 3650) // 7300) AS DECIMAL(38,0)) / 100 END AS estimated_penalty,
       timezone('Australia/ACT', access_point_received_date) AS invoice_received_date, payment_due_date,
       erp_date_paid AS paid_date, amount_without_tax, total_invoice_amount, currency_code AS currency, paid_status,
       timezone('Australia/ACT', created_date_time) AS created_date
FROM u ORDER BY invoice_received_date DESC
"""

LEDGER_INVOICE_LOG = """
SELECT m.voucher_document_id, m.invoice_type_e_invoice AS invoice_source, m.ref AS invoice_reference,
       m.invoice_date, v.payment_date AS due_date, p.name AS vendor_name, p.vat AS vendor_abn,
       m.amount_total AS total_amount, m.currency_name AS currency, v.po_number, u.name AS invoice_owner,
       CASE WHEN m.move_type IN ('in_invoice', 'out_invoice') THEN 'Invoice'
            WHEN m.move_type IN ('in_refund', 'out_refund') THEN 'Credit Note' END AS document_type,
       m.state AS ledger_state, m.payment_state, m.external_payment_date, m.erp_state, m.erp_response,
       v.create_date AS received_on, m.create_date AS processed_on
FROM account_move m
LEFT JOIN res_partner p ON p.id = m.partner_id
LEFT JOIN invoicescan_voucher v ON v.id = m.voucher_id
LEFT JOIN res_users u ON u.id = m.invoice_owner
WHERE m.company_id = 1 AND m.invoice_date >= DATE '2024-01-01' AND m.invoice_date < DATE '2025-01-01'
  AND p.name IN (SELECT name FROM res_partner WHERE name IS NOT NULL)
  AND m.invoice_type_e_invoice IN ('e-invoice', 'ocr')
  AND m.move_type IN ('in_invoice', 'out_invoice', 'in_refund', 'out_refund')
ORDER BY m.invoice_date DESC
"""


def _interest_sql(scoped: bool) -> str:
    scope = """
      AND m.company_id = 1 AND m.invoice_date >= DATE '2024-01-01' AND m.invoice_date < DATE '2025-01-01'
      AND p.name IN (SELECT name FROM res_partner WHERE name IS NOT NULL)
      AND (v.po_number IS NULL OR v.po_number IN (SELECT po_number FROM invoicescan_voucher WHERE po_number IS NOT NULL))
    """ if scoped else ""
    return f"""
WITH base AS (
  SELECT m.id, m.company_id, m.ref, p.name AS vendor_name, p.vat AS vendor_abn, m.invoice_type_e_invoice,
         v.po_number, m.invoice_date, v.create_date AS received_date,
         CAST(v.create_date AS DATE) + CASE WHEN m.invoice_type_e_invoice = 'e-invoice' THEN 5 ELSE 20 END AS due,
         m.external_payment_date, m.amount_total, m.currency_name, m.erp_state, m.create_date
  FROM account_move m
  JOIN invoicescan_voucher v ON v.id = m.voucher_id
  LEFT JOIN res_partner p ON p.id = m.partner_id
  WHERE m.state = 'posted' AND m.payment_state IS NOT NULL AND m.payment_state <> 'paid'
    AND m.invoice_type_e_invoice IN ('e-invoice', 'ocr')
    AND m.move_type IN ('in_invoice', 'out_invoice', 'in_refund', 'out_refund')
    AND v.create_date IS NOT NULL {scope}
),
days AS (
  SELECT b.*, CAST(g.d AS DATE) AS day
  FROM base b, LATERAL generate_series(CAST(b.due + 1 AS TIMESTAMP),
       CAST(coalesce(b.external_payment_date, DATE '2026-01-01') AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
),
per_move AS (
  SELECT id, company_id, ref, vendor_name, vendor_abn, invoice_type_e_invoice, po_number, invoice_date,
         received_date, due, external_payment_date, amount_total, currency_name, erp_state, create_date,
         count(*) AS delay_days,
         CAST(round(amount_total * CAST(sum(r.daily_rate) AS DECIMAL(18,10)), 2) AS DECIMAL(18,2)) AS estimated_penalty
  FROM days JOIN ato_gic_rate r ON days.day BETWEEN r.start_date AND r.end_date
  GROUP BY id, company_id, ref, vendor_name, vendor_abn, invoice_type_e_invoice, po_number, invoice_date,
           received_date, due, external_payment_date, amount_total, currency_name, erp_state, create_date
)
"""


PAYMENT_PENALTY_DAILY = _interest_sql(True) + """
SELECT ref AS invoice_reference, vendor_name, vendor_abn, invoice_type_e_invoice AS invoice_source, po_number,
       invoice_date, received_date, due AS effective_due_date, external_payment_date AS paid_date, delay_days,
       estimated_penalty, amount_total AS total_amount, currency_name AS currency, 'unpaid' AS payment_state,
       erp_state, create_date AS processed_on
FROM per_move ORDER BY effective_due_date DESC
"""

INTEREST_EXPOSURE_BY_COMPANY = _interest_sql(False) + """
SELECT company_id, CAST(date_trunc('month', due) AS DATE) AS due_month, count(*) AS invoice_count,
       sum(delay_days) AS delay_days, CAST(sum(estimated_penalty) AS DECIMAL(28,2)) AS estimated_penalty
FROM per_move GROUP BY 1, 2
"""

DAILY_INTEREST_ACCRUAL = _interest_sql(False) + """,
per_day AS (
  SELECT company_id, day, count(DISTINCT id) AS overdue_moves,
         CAST(sum(CAST(amount_total * r.daily_rate AS DECIMAL(38,12))) AS DECIMAL(38,12)) AS interest
  FROM days JOIN ato_gic_rate r ON days.day BETWEEN r.start_date AND r.end_date
  GROUP BY company_id, day
)
SELECT company_id, day, overdue_moves, interest,
       CAST(sum(interest) OVER (PARTITION BY company_id ORDER BY day) AS DECIMAL(38,12)) AS accrued_interest
FROM per_day
"""

TAGGED_VENDOR_COUNT = """
SELECT count(DISTINCT id) AS vendor_count FROM res_partner
WHERE company_id = 1 AND list_contains(tags, 'ABN Not Active')
  AND sanitized_vat IN (SELECT sanitized_vat FROM res_partner WHERE sanitized_vat IS NOT NULL)
  AND name IN (SELECT name FROM res_partner WHERE name IS NOT NULL)
"""

TAGGED_VENDOR_DETAIL = """
SELECT name AS vendor, vat AS tax_id, email, phone, tag,
       coalesce(country_name['en_US'], country_name['en_AU'], country_name['en_GB'], country_name['en']) AS country
FROM (SELECT *, unnest(tags) AS tag FROM res_partner) p
WHERE company_id = 1 AND tag = 'ABN Not Active'
  AND sanitized_vat IN (SELECT sanitized_vat FROM res_partner WHERE sanitized_vat IS NOT NULL)
ORDER BY vendor, tag
"""

CHANGED_SUPPLIERS = """
SELECT id, name, sanitized_vat, write_date FROM res_partner
WHERE write_date >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND write_date < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

REPORT_SQL = {
    "accepted_invoice_count": ACCEPTED_INVOICE_COUNT,
    "accepted_invoice_detail": ACCEPTED_INVOICE_DETAIL,
    "rejected_invoice_count": REJECTED_INVOICE_COUNT,
    "rejected_invoice_detail": REJECTED_INVOICE_DETAIL,
    "delivery_failed_count": DELIVERY_FAILED_COUNT,
    "delivery_failed_detail": DELIVERY_FAILED_DETAIL,
    "einvoice_log": EINVOICE_LOG,
    "einvoice_status_counts_by_entity": EINVOICE_STATUS_COUNTS_BY_ENTITY,
    "latest_delivery_response": LATEST_DELIVERY_RESPONSE,
    "sender_participant_ids": SENDER_PARTICIPANT_IDS,
    "payment_ageing_summary": PAYMENT_AGEING_SUMMARY,
    "payment_penalty_flat": PAYMENT_PENALTY_FLAT,
    "ledger_invoice_log": LEDGER_INVOICE_LOG,
    "payment_penalty_daily": PAYMENT_PENALTY_DAILY,
    "interest_exposure_by_company": INTEREST_EXPOSURE_BY_COMPANY,
    "daily_interest_accrual": DAILY_INTEREST_ACCRUAL,
    "tagged_vendor_count": TAGGED_VENDOR_COUNT,
    "tagged_vendor_detail": TAGGED_VENDOR_DETAIL,
    "changed_suppliers": CHANGED_SUPPLIERS,
}
