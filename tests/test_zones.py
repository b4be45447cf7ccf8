"""Results do not depend on the session time zone."""

import os

import pytest

from ledgerlake.jobs import migrate, quality, reports
from ledgerlake.plans.migrate_sql import MIGRATE_SQL
from ledgerlake.plans.quality_sql import QUALITY_SQL
from ledgerlake.plans.reports_sql import REPORT_SQL
from tests.oracle import assert_same, duck

CASES = [(reports, "payment_penalty_flat", REPORT_SQL), (reports, "rejected_invoice_detail", REPORT_SQL),
         (reports, "accepted_invoice_count", REPORT_SQL), (quality, "delivery_outcomes_by_month", QUALITY_SQL),
         (quality, "vendor_payment_performance", QUALITY_SQL), (migrate, "envelope_event_date_load", MIGRATE_SQL)]


@pytest.mark.parametrize("module,name,sqls", CASES, ids=[c[1] for c in CASES])
def test_same_result_in_another_session_zone(spark, module, name, sqls):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert assert_same(getattr(module, name)(spark, root), duck(root), sqls[name]) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
