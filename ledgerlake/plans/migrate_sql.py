"""Reference SQL (DuckDB dialect) for the migration jobs with fixed results."""

from ledgerlake.jobs.migrate import LOADED_TABLES

ENVELOPE_EVENT_DATE_LOAD = """
SELECT id, legal_entity_id, message_state, sender_value, created_date_time, offset_date_time,
       CAST(timezone('UTC', coalesce(offset_date_time, created_date_time)) AS DATE) AS event_date
FROM as4_incoming_sbd
"""

NEXT_IDS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, coalesce(max(id), 0) AS max_id, coalesce(max(id), 0) + 1 AS sequence_value, "
    f"coalesce(max(id), 0) + 2 AS next_id FROM {t}" for t in LOADED_TABLES)

FK_TO_BRIDGE = """
SELECT id AS move_id, partner_id FROM account_move WHERE partner_id IS NOT NULL
"""

MIGRATE_SQL = {
    "envelope_event_date_load": ENVELOPE_EVENT_DATE_LOAD,
    "next_ids": NEXT_IDS,
    "fk_to_bridge": FK_TO_BRIDGE,
}
