import os

import pytest

from ledgerlake.jobs import workflow as jobs
from ledgerlake.plans.workflow_sql import WORKFLOW_SQL
from tests.oracle import assert_same, duck

NAMES = ["stale_approvals", "route_to_manager", "route_to_owner", "backfill_order_number",
         "copy_vendor_attribute", "escalate_once", "stream_owner_routing",
         "approval_backlog_by_manager"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_workflow_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, root)
    assert assert_same(df, duck(root), WORKFLOW_SQL[name]) > 0


def test_backfill_is_idempotent(spark):
    from ledgerlake.plans.workflow import backfill_order_number
    # Made-up vouchers for the test: empty, blank and filled order numbers.
    rows = [(1, None, "REF1", "x"), (2, "", "REF2", None), (3, " ", "REF3", "y"), (4, None, "", "z"),
            (5, "ORD", "REF5", "w"), (6, None, None, None)]
    df = spark.createDataFrame(rows, "id long, order_number string, reference string, type_of_match string")
    once = backfill_order_number(df)
    twice = backfill_order_number(once)
    got = {r.id: (r.order_number, r.type_of_match) for r in once.collect()}
    assert got == {1: ("REF1", "contract"), 2: ("REF2", "contract"), 3: (" ", "y"), 4: (None, "z"),
                   5: ("ORD", "w"), 6: (None, None)}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_manager_fallback_is_not_a_three_way_coalesce(spark):
    from ledgerlake.plans.workflow import NO_MANAGER_EMAIL, SENT_TO_MANAGER, route_to_manager
    # Made-up vouchers, users, staff and contacts for the test.
    stale = spark.createDataFrame([(10, 1), (11, 2)], "voucher_id long, invoice_owner long")
    users = spark.createDataFrame([(1, 100), (2, 100), (3, 101)], "id long, partner_id long")
    # Manager 21 has a user (3) whose contact has no e-mail, and an own contact with one: skipped.
    # Manager 22 has no user, so its own contact's address is used.
    employees = spark.createDataFrame(
        [(20, 21, None, 1, None), (23, 22, "", 2, None), (21, None, "  ", 3, 102), (22, None, None, None, 102)],
        "id long, parent_id long, work_email string, user_id long, partner_id long")
    partners = spark.createDataFrame([(100, "o@x"), (101, " \t"), (102, " m@x ")], "id long, email string")
    got = {r.voucher_id: (r.email_to, r.outcome) for r in route_to_manager(stale, users, employees, partners).collect()}
    assert got == {10: (None, NO_MANAGER_EMAIL), 11: ("m@x", SENT_TO_MANAGER)}


def published(spark, state):
    """The outcomes, messages and marked vouchers of a folder of escalations, each checked to name a voucher once."""
    from ledgerlake.sources.published import PublishedTables
    t = PublishedTables(spark, state).tables()
    outcomes = {r.voucher_id: (r.manager_id, r.email_to, r.outcome) for r in t["outcomes"].collect()}
    posted = {r.voucher_id: r.email_to for r in t["outbox"].collect()}
    marked = {r.id: r.custom_10 for r in t["marked_vouchers"].collect()}
    assert (t["outcomes"].count(), t["outbox"].count(), t["marked_vouchers"].count()) == (len(outcomes), len(posted), len(marked))
    return outcomes, posted, marked


def assert_complete(spark, root, state):
    """Every stale voucher has the outcome of the routing, its marker, and one message if it was sent."""
    from ledgerlake.plans.workflow import SENT_TO_MANAGER
    outcomes, posted, marked = published(spark, state)
    assert outcomes == {r.voucher_id: tuple(r)[1:] for r in jobs.route_to_manager(spark, root).collect()} and outcomes
    assert posted == {k: v[1] for k, v in outcomes.items() if v[2] == SENT_TO_MANAGER} and posted
    assert marked == {k: v[2] for k, v in outcomes.items()}


def test_escalation_sweep_never_repeats(spark, sf001, tmp_path):
    from ledgerlake.jobs.workflow import escalate_sweep
    from ledgerlake.sources.tables import Lake
    state = str(tmp_path / "state")
    first = {tuple(r) for r in escalate_sweep(spark, Lake(spark, sf001), state).collect()}
    again = {tuple(r) for r in escalate_sweep(spark, Lake(spark, sf001), state).collect()}
    assert first == again
    assert_complete(spark, sf001, state)


def test_a_sweep_stopped_before_it_is_published_leaves_nothing(spark, sf001, tmp_path, monkeypatch):
    from ledgerlake.jobs.workflow import escalate_sweep
    from ledgerlake.sources.published import PublishedTables
    from ledgerlake.sources.tables import Lake
    state = str(tmp_path / "state")

    def stop(self, version, files):
        raise KeyboardInterrupt
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(PublishedTables, "publish", stop)
        escalate_sweep(spark, Lake(spark, sf001), state)
    assert PublishedTables(spark, state).tables() == {}
    escalate_sweep(spark, Lake(spark, sf001), state)
    assert_complete(spark, sf001, state)


def test_overlapping_sweeps_post_each_message_once(spark, sf001, tmp_path, monkeypatch):
    """A second sweep runs whole while the first is about to publish; half of the vouchers are its own."""
    from ledgerlake.jobs.workflow import escalate_sweep
    from ledgerlake.sources.published import PublishedTables
    from ledgerlake.sources.tables import Lake
    state, publish, tried = str(tmp_path / "state"), PublishedTables.publish, []

    class Half(Lake):
        def table(self, name):
            return super().table(name).where("id % 2 = 0") if name == "invoicescan_voucher" else super().table(name)

    def overlapped(self, version, files):
        if not tried:
            tried.append(None)
            escalate_sweep(spark, Half(spark, sf001), state)
        won = publish(self, version, files)
        tried.append(won)
        return won
    monkeypatch.setattr(PublishedTables, "publish", overlapped)
    escalate_sweep(spark, Lake(spark, sf001), state)
    assert tried == [None, True, False, True]
    assert_complete(spark, sf001, state)


def test_notification_bodies_escape_values(spark):
    from ledgerlake.plans.workflow import SENT_TO_MANAGER, notification_outbox
    # Made-up routed voucher and voucher row for the test, with markup in its name.
    routed = spark.createDataFrame([(1, 5, "m@x", SENT_TO_MANAGER), (2, None, None, "skipped")],
                                   "voucher_id long, manager_id long, email_to string, outcome string")
    vouchers = spark.createDataFrame(
        [(1, "<b>V&1</b>", 1234.5, None, None, "  "), (2, "V2", 1.0, "d", "c", "r")],
        "id long, display_name string, total_amount_incl_vat double, document_id string, contract_name string, "
        "contract_external_ref string")
    rows = notification_outbox(routed, vouchers, "escalation", SENT_TO_MANAGER).collect()
    assert len(rows) == 1
    body = rows[0].body_html
    assert "&lt;b&gt;V&amp;1&lt;/b&gt;" in body and "<b>V&1" not in body
    assert "1,234.50" in body and "Contract: N/A" in body and "Document: N/A" in body


def test_everybody_in_a_loop_is_a_manager_of_everybody(spark):
    from ledgerlake.plans.workflow import managers_above
    # Made-up staff: 1 and 2 manage each other, 3 reports to 2, 4 to a missing row, 5 to nobody, 6 to itself.
    staff = spark.createDataFrame([(1, 2), (2, 1), (3, 2), (4, 99), (5, None), (6, 6)], "id long, parent_id long")
    got = {tuple(r) for r in managers_above(staff.selectExpr("id as employee_id"), staff).collect()}
    assert got == {(a, b) for a in (1, 2, 3) for b in (1, 2)} | {(6, 6)}
