"""Physical-plan checks over every job: built-in expressions only, no cartesian products, filters at the scan."""

import os
import re

import pytest

from ledgerlake.__main__ import available_jobs

JOBS = available_jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(JOBS[name](spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_report_windows_reach_the_scan(spark, sf001):
    from ledgerlake.jobs.reports import dashboard_params
    from ledgerlake.plans import reports as R
    from ledgerlake.sources.tables import Lake
    lake = Lake(spark, sf001)
    df = R.accepted_count(lake["as4_incoming_sbd"], lake["as4_documents_logs"], lake["invoice"],
                          lake["res_partner"], dashboard_params(spark))
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "PushedFilters: [IsNotNull(legal_entity_id), IsNotNull(message_state), EqualTo(legal_entity_id,1)" in plan
    assert "GreaterThanOrEqual(offset_date_time" in plan and "LessThan(created_date_time" in plan
    assert "ReadSchema: struct<document_id:string,legal_entity_id:bigint,attached_invoice_id:bigint," in plan


@pytest.mark.parametrize("name", ["accepted_invoice_count", "rejected_invoice_count", "delivery_failed_count",
                                  "einvoice_status_counts_by_entity", "delivery_failed_detail"])
def test_children_are_reduced_to_the_scope_before_they_are_grouped(spark, sf001, name):
    """Every aggregate over a table of logs or deliveries has a semi join with the envelopes below it."""
    lines = JOBS[name](spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    checked = 0
    for k, line in enumerate(lines):
        if re.match(r"[ :+-]*Aggregate \[(document_id|id|_delivery_id)#", line):
            below = next((j for j in range(k + 1, len(lines)) if depth[j] <= depth[k]), len(lines))
            assert any("Join LeftSemi" in x for x in lines[k + 1:below]), line
            checked += 1
    assert checked
