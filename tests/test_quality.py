import os

import pytest

from ledgerlake.jobs import quality as jobs
from ledgerlake.plans.quality_sql import DUPLICATE_VENDOR_BILLS, QUALITY_SQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_checks_match_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(getattr(jobs, name)(spark, root), duck(root), QUALITY_SQL[name]) > 0


def test_duplicate_bills_match_reference_sql(spark, sf001, tmp_path):
    """Made-up copies of real bills: other case and punctuation, another company, a leading zero, cancelled, a refund."""
    from pyspark.sql import functions as F
    bills = spark.read.parquet(f"{sf001}/account_move.parquet")
    bills = bills.where("move_type = 'in_invoice' and state = 'posted' and partner_id is not null and ref is not null")
    copies = [
        {"ref": F.concat(F.lit(" #"), F.lower("ref"), F.lit("/"))}, {"company_id": F.lit(9), "payment_state": F.lit(None).cast("string")},
        {"ref": F.concat(F.lit("0"), "ref")}, {"state": F.lit("cancel")}, {"move_type": F.lit("in_refund")}, {"ref": F.lit(" - ")}]
    rows = bills
    for k, change in enumerate(copies, 1):
        rows = rows.unionByName(bills.where(F.col("id") % 7 < k).withColumns({**change, "id": F.col("id") + F.lit(k * 10**12)}))
    rows.coalesce(1).write.parquet(str(tmp_path / "moves"))
    part = next((tmp_path / "moves").glob("part-*.parquet"))
    part.rename(tmp_path / "account_move.parquet")
    got = jobs.duplicate_vendor_bills(spark, str(tmp_path))
    assert assert_same(got, duck(str(tmp_path)), DUPLICATE_VENDOR_BILLS) > 100
    assert {r.bill_count for r in got.collect()} == {2, 3}
