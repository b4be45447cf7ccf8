import pytest

from ledgerlake.jobs import reports as jobs
from ledgerlake.plans.reports_sql import REPORT_SQL
from tests.oracle import assert_same, duck

JSON_COLS = {"einvoice_log": ("key_values",)}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, root)
    n = assert_same(df, duck(root), REPORT_SQL[name], JSON_COLS.get(name, ()))
    assert n > 0


def test_accrued_interest_is_the_moves_interest_before_rounding(spark, sf001):
    from decimal import Decimal
    from ledgerlake.plans import reports as R
    from ledgerlake.sources.tables import Lake
    t = Lake(spark, sf001)
    spans = R.overdue_moves(t["account_move"], t["invoicescan_voucher"], t["res_partner"], jobs.dashboard_params(spark), scoped=False)
    want = {}
    for r in R.daily_interest(spans, t["ato_gic_rate"]).select("company_id", "amount_total", "_rate_days").collect():
        want[r.company_id] = want.get(r.company_id, Decimal(0)) + r.amount_total * r._rate_days
    last = {}
    for r in jobs.daily_interest_accrual(spark, sf001).orderBy("day").collect():
        last[r.company_id] = r.accrued_interest
    assert last == want and len(last) > 1


def test_days_of_open_and_reversed_spans(spark):
    from datetime import date
    from ledgerlake.operators.relational import expand_days
    # Made-up spans: two days, one day, reversed, and without an end.
    rows = [(1, date(2024, 2, 28), date(2024, 2, 29)), (2, date(2024, 3, 1), date(2024, 3, 1)),
            (3, date(2024, 3, 2), date(2024, 3, 1)), (4, date(2024, 3, 1), None)]
    got = expand_days(spark.createDataFrame(rows, "id long, a date, b date"), "a", "b").collect()
    assert sorted((r.id, r.day) for r in got) == [(1, date(2024, 2, 28)), (1, date(2024, 2, 29)), (2, date(2024, 3, 1))]
