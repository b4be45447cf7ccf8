"""Reference SQL (DuckDB dialect) for the voucher workflow rules, as of 2026-01-01 00:00.

trim_ws strips the same white space as the jobs: Unicode spaces and the
separator controls.
"""

# White space as Python's str.strip() sees it (ASCII, separator controls, Unicode spaces).
_WS_CHARS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0" + "".join(
    chr(c) for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_WS = "'" + _WS_CHARS + "'"


def _strip(c: str) -> str:
    return f"nullif(trim({c}, {_WS}), '')"


STALE_APPROVALS = """
SELECT id AS voucher_id, invoice_owner, next_approver_assigned_date, display_name
FROM invoicescan_voucher
WHERE company_id IN (1) AND state IN ('reviewing', 'waiting_for_1st_approval')
  AND (contract_claim_matched IS NULL OR contract_claim_matched = false)
  AND invoice_owner IS NOT NULL AND type_of_match = 'contract' AND custom_10 IS NULL
  AND next_approver_assigned_date <= TIMESTAMP '2025-12-30 00:00:00'
"""

ROUTE_TO_MANAGER = f"""
WITH stale AS ({STALE_APPROVALS}),
emp AS (
  SELECT DISTINCT ON (user_id) user_id, id, parent_id FROM hr_employee WHERE user_id IS NOT NULL
  ORDER BY user_id, id
),
r AS (
  SELECT s.voucher_id, u.id AS owner_id, m.id AS manager_id,
         coalesce({_strip('m.work_email')},
                  CASE WHEN m.user_id IS NOT NULL THEN {_strip('up.email')} ELSE {_strip('mp.email')} END) AS address
  FROM stale s
  LEFT JOIN res_users u ON u.id = s.invoice_owner
  LEFT JOIN emp e ON e.user_id = s.invoice_owner
  LEFT JOIN hr_employee m ON m.id = e.parent_id
  LEFT JOIN res_users mu ON mu.id = m.user_id
  LEFT JOIN res_partner up ON up.id = mu.partner_id
  LEFT JOIN res_partner mp ON mp.id = m.partner_id
)
SELECT voucher_id, CASE WHEN owner_id IS NOT NULL THEN manager_id END AS manager_id,
       CASE WHEN owner_id IS NOT NULL AND manager_id IS NOT NULL THEN address END AS email_to,
       CASE WHEN owner_id IS NULL THEN 'No Invoice Owner – e-mail skipped'
            WHEN manager_id IS NULL THEN 'Owner has no manager – e-mail skipped'
            WHEN address IS NULL THEN 'Manager has no work_email or partner e-mail – skipped'
            ELSE 'Email sent to manager' END AS outcome
FROM r
"""

ROUTE_TO_OWNER = f"""
WITH stale AS ({STALE_APPROVALS})
SELECT s.voucher_id,
       CASE WHEN u.id IS NOT NULL AND p.id IS NOT NULL THEN {_strip('p.email')} END AS email_to,
       CASE WHEN u.id IS NULL THEN 'no_owner' WHEN p.id IS NULL THEN 'no_partner'
            WHEN {_strip('p.email')} IS NULL THEN 'no_email' ELSE 'sent' END AS outcome
FROM stale s LEFT JOIN res_users u ON u.id = s.invoice_owner LEFT JOIN res_partner p ON p.id = u.partner_id
"""

BACKFILL_ORDER_NUMBER = """
SELECT id,
       CASE WHEN (order_number IS NULL OR order_number = '') AND reference IS NOT NULL AND reference <> ''
            THEN reference ELSE order_number END AS order_number,
       CASE WHEN (order_number IS NULL OR order_number = '') AND reference IS NOT NULL AND reference <> ''
            THEN 'contract' ELSE type_of_match END AS type_of_match
FROM invoicescan_voucher
"""

COPY_VENDOR_ATTRIBUTE = """
SELECT m.id, CASE WHEN m.partner_id IS NULL THEN '' ELSE p.custom_1 END AS custom_1
FROM account_move m LEFT JOIN res_partner p ON p.id = m.partner_id
"""

APPROVAL_BACKLOG_BY_MANAGER = """
WITH RECURSIVE up(employee, manager) AS (
  SELECT e.id, p.id FROM hr_employee e JOIN hr_employee p ON p.id = e.parent_id
  UNION
  SELECT up.employee, p.id FROM up JOIN hr_employee e ON e.id = up.manager JOIN hr_employee p ON p.id = e.parent_id
),
waiting AS (
  SELECT o.id AS employee, o.parent_id, v.total_amount_incl_vat, v.next_approver_assigned_date
  FROM invoicescan_voucher v
  JOIN (SELECT DISTINCT ON (user_id) * FROM hr_employee WHERE user_id IS NOT NULL ORDER BY user_id, id) o ON o.user_id = v.invoice_owner
  WHERE v.state IN ('reviewing', 'waiting_for_1st_approval')
)
SELECT manager AS manager_id, count(*) FILTER (WHERE parent_id = manager) AS direct_count, count(*) AS voucher_count,
       CAST(sum(coalesce(total_amount_incl_vat, 0)) AS DECIMAL(28,2)) AS total_amount,
       min(next_approver_assigned_date) AS waiting_since
FROM waiting JOIN up USING (employee) GROUP BY manager
"""

WORKFLOW_SQL = {
    "approval_backlog_by_manager": APPROVAL_BACKLOG_BY_MANAGER,
    "stale_approvals": STALE_APPROVALS,
    "route_to_manager": ROUTE_TO_MANAGER,
    "escalate_once": ROUTE_TO_MANAGER,
    "route_to_owner": ROUTE_TO_OWNER,
    "stream_owner_routing": ROUTE_TO_OWNER,
    "backfill_order_number": BACKFILL_ORDER_NUMBER,
    "stream_record_rules": BACKFILL_ORDER_NUMBER,
    "copy_vendor_attribute": COPY_VENDOR_ATTRIBUTE,
}
