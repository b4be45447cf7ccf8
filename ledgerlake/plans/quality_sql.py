"""Reference SQL (DuckDB dialect) for the data-quality checks."""

INVOICE_TOTAL_MISMATCHES = """
SELECT id, invoice_number, document_type, amount_without_tax, tax_amount, total_invoice_amount,
       total_invoice_amount - (amount_without_tax + coalesce(tax_amount, 0)) AS difference
FROM invoice WHERE total_invoice_amount <> amount_without_tax + coalesce(tax_amount, 0)
"""

RESENT_DOCUMENTS = """
SELECT document_id, count(*) AS envelope_count, count(DISTINCT legal_entity_id) AS entity_count,
       min(created_date_time) AS first_received, max(created_date_time) AS last_received,
       count(*) FILTER (WHERE message_state = 'ACCEPTED') AS accepted_count
FROM as4_incoming_sbd GROUP BY document_id HAVING count(*) > 1
"""

LATE_ARRIVING_ENVELOPES = """
SELECT id, document_id, legal_entity_id, created_date_time, offset_date_time,
       (epoch_us(created_date_time) - epoch_us(offset_date_time)) // 86400000000 AS lag_days
FROM as4_incoming_sbd
WHERE offset_date_time IS NOT NULL
  AND floor((epoch_us(created_date_time) - epoch_us(offset_date_time)) / 86400000000) >= 1
"""

QUALITY_SQL = {
    "invoice_total_mismatches": INVOICE_TOTAL_MISMATCHES,
    "resent_documents": RESENT_DOCUMENTS,
    "late_arriving_envelopes": LATE_ARRIVING_ENVELOPES,
}

VENDOR_PAYMENT_PERFORMANCE = """
WITH e AS (
  SELECT DISTINCT CASE WHEN position(':' IN sender_value) > 0 THEN split_part(sender_value, ':', 2)
                       ELSE sender_value END AS tax_id, attached_invoice_id
  FROM as4_incoming_sbd WHERE attached_invoice_id IS NOT NULL
)
SELECT e.tax_id, count(*) AS paid_invoices,
       count(*) FILTER (WHERE CAST(timezone('UTC', i.erp_date_paid) AS DATE) <= i.payment_due_date) AS paid_on_time,
       round(avg(floor((epoch_us(i.erp_date_paid) - epoch_us(i.access_point_received_date)) / 86400000000)), 2)
         AS mean_days_to_pay
FROM e JOIN invoice i ON i.id = e.attached_invoice_id
WHERE i.erp_date_paid IS NOT NULL AND i.paid_status = 'Paid'
GROUP BY e.tax_id
"""

QUALITY_SQL["vendor_payment_performance"] = VENDOR_PAYMENT_PERFORMANCE

DELIVERY_OUTCOMES_BY_MONTH = """
WITH latest AS (
  SELECT id_message_del, response, attempts FROM (
    SELECT id_message_del, response, count(*) OVER (PARTITION BY id_message_del) AS attempts,
           row_number() OVER (PARTITION BY id_message_del ORDER BY id DESC) AS rn
    FROM document_delivery_logs) t WHERE rn = 1
),
rows AS (
  SELECT e.legal_entity_id, CAST(date_trunc('month', timezone('UTC', d.updated_date_time)) AS DATE) AS month,
         d.delivered, l.attempts,
         CASE WHEN l.id_message_del IS NULL OR l.response IS NULL THEN 'none'
              WHEN regexp_matches(l.response, 'HTTP 2[0-9][0-9]') THEN 'ok'
              WHEN regexp_matches(l.response, '(?i)timed out') THEN 'timeout'
              WHEN regexp_matches(l.response, 'HTTP [45][0-9][0-9]') THEN 'http_error'
              ELSE 'other' END AS category
  FROM as4_message_delivery d
  LEFT JOIN as4_incoming_sbd e ON e.id = d.document_id
  LEFT JOIN latest l ON l.id_message_del = d.id
)
SELECT legal_entity_id, month, count(*) AS deliveries,
       count(*) FILTER (WHERE delivered = true) AS delivered,
       count(*) FILTER (WHERE delivered = false) AS failed,
       count(*) FILTER (WHERE delivered IS NULL) AS unknown,
       coalesce(sum(attempts), 0) AS logged_attempts,
       count(*) FILTER (WHERE category = 'ok') AS latest_ok,
       count(*) FILTER (WHERE category = 'timeout') AS latest_timeout,
       count(*) FILTER (WHERE category = 'http_error') AS latest_http_error,
       count(*) FILTER (WHERE category = 'other') AS latest_other,
       count(*) FILTER (WHERE category = 'none') AS latest_none
FROM rows GROUP BY legal_entity_id, month
"""

QUALITY_SQL["delivery_outcomes_by_month"] = DELIVERY_OUTCOMES_BY_MONTH

DUPLICATE_VENDOR_BILLS = r"""
WITH bills AS (
  SELECT *, regexp_replace(lower(ref), '[^\p{L}\p{Nd}]', '', 'g') AS bill_number FROM account_move
  WHERE move_type = 'in_invoice' AND state IS DISTINCT FROM 'cancel' AND partner_id IS NOT NULL AND ref IS NOT NULL
)
SELECT partner_id, bill_number, count(*) AS bill_count, list_sort(list(id)) AS move_ids,
       CAST(sum(amount_total) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE payment_state IS DISTINCT FROM 'paid') AS unpaid_count
FROM bills WHERE bill_number <> '' GROUP BY partner_id, bill_number HAVING count(*) > 1
"""

DOCUMENTS_MISSING_IN_ERP = """
WITH d AS (
  SELECT e.document_id, m.id, m.pushed_to_erp, m.updated_date_time
  FROM as4_incoming_sbd e JOIN as4_message_delivery m ON m.document_id = e.id
)
SELECT e.document_id, count(*) AS envelope_count, min(e.created_date_time) AS first_received,
       (SELECT count(*) FROM d WHERE d.document_id = e.document_id) AS delivery_count,
       (SELECT max(updated_date_time) FROM d WHERE d.document_id = e.document_id) AS last_attempt,
       (SELECT arg_max_null(l.response, l.id) FROM d JOIN document_delivery_logs l ON l.id_message_del = d.id
        WHERE d.document_id = e.document_id) AS last_response
FROM as4_incoming_sbd e
WHERE e.document_id NOT IN (SELECT document_id FROM d WHERE pushed_to_erp)
GROUP BY e.document_id HAVING bool_or(e.message_state = 'ACCEPTED')
"""

QUALITY_SQL["documents_missing_in_erp"] = DOCUMENTS_MISSING_IN_ERP
