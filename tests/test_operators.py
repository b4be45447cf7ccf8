"""Operator cases computed by hand, plus properties, on small inputs built here.

Every input in this file (amounts, ids, paths, names) is made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.columns import participant_id, strip_ws
from ledgerlake.operators.relational import overlap_rate_join, upsert_by_id
from ledgerlake.plans import catalog as C
from ledgerlake.plans import migrate as M
from ledgerlake.plans import reports as R
from ledgerlake.plans import workflow as W

RATES = "start_date date, end_date date, daily_rate decimal(12,10)"


def test_participant_id(spark):
    df = spark.createDataFrame([("0151:123",), ("123",), ("a:b:c",), ("0151:",), (None,)], "s string")
    assert [r[0] for r in df.select(participant_id("s")).collect()] == ["123", "123", "b", "", None]


def test_strip_matches_python(spark):
    values = [" a ", "\t\nb\x1f", " c ", "d", "  ", ""]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(strip_ws("s")).collect()]
    assert got == [v.strip() for v in values]


def _spans(spark, rows):
    return spark.createDataFrame(rows, "id long, _first date, _last date")


def test_daily_interest_hand_cases(spark):
    # 1,000.00 e-invoice received 25 March, due 30 March, paid 3 April.
    rates = spark.createDataFrame([(date(2024, 1, 1), date(2024, 3, 31), Decimal("0.0003")),
                                   (date(2024, 4, 1), date(2024, 6, 30), Decimal("0.0004"))], RATES)
    spans = _spans(spark, [(1, date(2024, 3, 31), date(2024, 4, 3))]).withColumns({
        "amount_total": F.lit(Decimal("1000.00")).cast("decimal(18,2)"),
        **{c: F.lit(None).cast("string") for c in ["ref", "vendor_name", "vendor_abn", "invoice_type_e_invoice",
                                                    "po_number", "currency_name", "erp_state"]},
        "invoice_date": F.lit(None).cast("date"), "received_date": F.lit(None).cast("timestamp_ntz"),
        "effective_due_date": F.lit(date(2024, 3, 30)), "external_payment_date": F.lit(date(2024, 4, 3)),
        "create_date": F.lit(None).cast("timestamp_ntz"), "company_id": F.lit(1).cast("bigint")})
    r = R.daily_interest(spans, rates).collect()[0]
    assert (r.delay_days, r.estimated_penalty) == (4, Decimal("1.50"))
    r = R.daily_interest(spans, rates.where(F.col("start_date") < date(2024, 4, 1))).collect()[0]
    assert (r.delay_days, r.estimated_penalty) == (1, Decimal("0.30"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(-5, 120)), min_size=1, max_size=6),
       st.lists(st.tuples(st.integers(0, 450), st.integers(-10, 100), st.integers(1, 9999)), min_size=1, max_size=6))
def test_overlap_equals_day_by_day(spark, spans, rates):
    base = date(2024, 1, 1)
    span_rows = [(i, base + timedelta(a), base + timedelta(a + n)) for i, (a, n) in enumerate(spans)]
    rate_rows = [(base + timedelta(s), base + timedelta(s + n), Decimal(r) / Decimal(10 ** 7)) for s, n, r in rates]
    want = {}
    for i, f, l in span_rows:
        d = f
        while d <= l:
            for s, e, r in rate_rows:
                if s <= d <= e:
                    days, total = want.get(i, (0, Decimal(0)))
                    want[i] = (days + 1, total + r)
            d += timedelta(1)
    rdf = spark.createDataFrame(rate_rows, RATES)
    pairs = overlap_rate_join(_spans(spark, span_rows), rdf, "_first", "_last")
    got = {r.id: (r.d, r.t) for r in pairs.groupBy("id").agg(
        F.sum("_days").alias("d"), F.sum(F.col("_rate") * F.col("_days")).alias("t")).collect()}
    assert got == want


def _flat_case(spark, received, paid, total="1000.00"):
    p = R.ReportParams(start=date(2024, 1, 1), end=date(2025, 1, 1), as_of=date(2026, 1, 1),
                       vendor_tax_ids=("1",), document_types=("Invoice",))
    env = spark.createDataFrame([(1, "e1", 1, 7, "1", received, None)],
                                "id long, document_id string, legal_entity_id long, attached_invoice_id long, "
                                "sender_value string, created_date_time timestamp, offset_date_time timestamp")
    inv = spark.createDataFrame([(7, "Invoice", "N1", "X1", received, date(2024, 7, 1), Decimal("1.00"),
                                  Decimal(total), "AUD", "Paid", paid)],
                                "id long, document_type string, invoice_number string, invoice_external_id string, "
                                "access_point_received_date timestamp, payment_due_date date, "
                                "amount_without_tax decimal(18,2), total_invoice_amount decimal(18,2), "
                                "currency_code string, paid_status string, erp_date_paid timestamp")
    inv = inv.withColumns({"tax_amount": F.lit(None).cast("decimal(18,2)"), "approved_status": F.lit(None).cast("string"),
                           "erp_date_approved": F.lit(None).cast("timestamp")})
    r = R.payment_penalty_flat(env, inv, None, p).collect()[0]
    return r.delay_days, r.estimated_penalty


def test_flat_penalty_hand_cases(spark):
    t = datetime(2024, 6, 1, 3, 0, tzinfo=timezone.utc)
    assert _flat_case(spark, t, t + timedelta(days=5)) == (None, None)
    assert _flat_case(spark, t, t + timedelta(days=5, hours=1)) == (0, Decimal("0.00"))
    assert _flat_case(spark, t, t + timedelta(days=15)) == (10, Decimal("2.74"))


def test_ageing_buckets(spark):
    p = R.ReportParams(start=date(2024, 1, 1), end=date(2025, 1, 1), as_of=date(2026, 1, 1))
    df = spark.createDataFrame([("Unpaid", date(2025, 12, 26)), ("Unpaid", date(2025, 12, 27)),
                                ("Unpaid", date(2026, 1, 1)), ("Paid", date(2020, 1, 1)), ("paid", date(2020, 1, 1))],
                               "paid_status string, payment_due_date date")
    as_of = F.lit(p.as_of)
    unpaid = F.col("paid_status") != "Paid"
    due = F.col("payment_due_date")
    bucket = (F.when(unpaid & (due < F.date_sub(as_of, p.grace_days)), R.AGEING_OVERDUE_LONG)
              .when(unpaid & (due < as_of), R.AGEING_OVERDUE).otherwise(R.AGEING_OTHER))
    assert [r[0] for r in df.select(bucket).collect()] == [
        "Overdue > 5 days", "Overdue", "Upcoming / Paid", "Upcoming / Paid", "Overdue > 5 days"]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old", "a"), (2, "old", "b")], "id long, state string, note string")
    incoming = spark.createDataFrame([(2, "new", None), (3, "new", "c")], "id long, state string, note string")
    once = upsert_by_id(target, incoming)
    assert sorted(map(tuple, once.collect())) == [(1, "old", "a"), (2, "new", None), (3, "new", "c")]
    assert sorted(map(tuple, upsert_by_id(once, incoming).collect())) == sorted(map(tuple, once.collect()))


def _idx(spark, rows):
    return spark.createDataFrame(rows, "db string, tablename string, indexname string, indexdef string")


def test_dropping_a_tables_only_index_is_reported(spark):
    old = _idx(spark, [("d", "t1", "i1", "x"), ("d", "t2", "i2", "y"), ("d", "t2", "i3", "z")])
    new = _idx(spark, [("d", "t2", "i2", "y")])
    some = C.diff_indexes(old, new, report_all_removals=False)
    assert [(r.table_name, r.name, r.status) for r in some.collect()] == [("t2", "i3", "Removed")]
    assert sorted((r.table_name, r.status) for r in C.diff_indexes(old, new).collect()) == [
        ("t1", "Removed"), ("t2", "Removed")]


def test_snapshot_diffed_with_itself_is_empty(spark, sf001):
    from ledgerlake.jobs.catalog import snapshot
    cols = snapshot(spark, sf001, "old").columns
    assert C.diff_columns(cols, cols).count() == 0
    assert {r.status for r in C.diff_tables(cols, cols).collect()} == {"Unchanged"}


def test_bridge_tables_and_edges(spark):
    fks = spark.createDataFrame([
        ("d", "rel", "a_fk", "FOREIGN KEY (left_id) REFERENCES left_t(id)"),
        ("d", "rel", "b_fk", "FOREIGN KEY (right_id) REFERENCES right_t(id) ON DELETE CASCADE"),
        ("d", "line", "c_fk", "FOREIGN KEY (order_id) REFERENCES orders(id)"),
    ], "db string, table_name string, constraint_name string, definition string")
    edges = {tuple(r) for r in C.relationship_edges(fks).drop("db").collect()}
    assert edges == {("many2one", "rel", "left_id", "left_t", "id", "N/A", "a_fk"),
                     ("many2one", "rel", "right_id", "right_t", "id", "N/A", "b_fk"),
                     ("many2one", "line", "order_id", "orders", "id", "N/A", "c_fk"),
                     ("one2many", "orders", "id", "line", "order_id", "N/A", "c_fk"),
                     ("many2many", "left_t", "left_id", "right_t", "right_id", "rel", "N/A")}


def test_manifest_missing_folder_hides_only_whole_segments(spark):
    a = spark.createDataFrame([("addons/sale/a.py",), ("addons/sale_stock/x.py",), ("addons/web/tests/t.py",), ("addons/sale_stock/latests.py",)], "path string")
    b = spark.createDataFrame([("addons/sale_stock/x.py",)], "path string")
    got = {(r.missing_in, r.kind, r.path) for r in C.diff_manifests(C.manifest(a), C.manifest(b)).collect()}
    assert ("b", "folder", "addons/sale") in got and ("b", "module", "addons/sale") in got
    assert ("b", "file", "addons/sale/a.py") not in got
    assert [p for _, _, p in got if p.startswith("addons/sale_stock")] == ["addons/sale_stock/latests.py"]
    assert not any("/tests" in p for _, _, p in got)


def test_module_is_the_folder_after_addons(spark):
    paths = ["odd/addons/base/sale.py", "addons/web/models/x.py", "addons/readme.txt", "myaddons/one/y.py", "server/core/z.py"]
    # Each folder also holds a file that both sides have, so that no missing folder hides a file.
    both = [p.rsplit("/", 1)[0] + "/both.py" for p in paths]
    frame = lambda rows: C.manifest(spark.createDataFrame([(p,) for p in rows], "path string"))
    got = {r.path: r.module for r in C.diff_manifests(frame(both), frame(both + paths)).collect()}
    assert got == dict(zip(paths, ["base", "web", None, None, None]))
    modules = C.diff_manifests(frame([]), frame(paths)).where("kind = 'module'").collect()
    assert {(r.path, r.module) for r in modules} == {("odd/addons/base", "base"), ("addons/web", "web")}


def test_component_violations(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    lines = spark.createDataFrame([(1, 10, 100), (1, 11, 101), (2, None, 102)],
                                  "order_id long, component_1 long, component_2 long")
    comps = spark.createDataFrame([(100, 10), (101, 99), (102, None)], "id long, parent_id long")
    got = {r.id: r.has_violation for r in W.component_violations(orders, lines, comps).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_find_dependents_three_levels(spark):
    views = spark.createDataFrame([(1, None, "base sale"), (2, 1, "x"), (3, 2, "y"), (4, 3, "z"), (5, None, "other")],
                                  "id long, inherit_id long, arch string")
    got = {r.id: r.level for r in M.find_dependents(views, ["arch"], "sale", depth=2).collect()}
    assert got == {1: 0, 2: 1, 3: 2}


def test_rewrite_corpus_whole_words_and_accents(spark):
    # Made-up product name for the test.
    docs = spark.createDataFrame([("a.py", "zorbo Zorbo ZORBO zorboé zorbo_x x.zorbo"), ("b.txt", "zorbo")],
                                 "path string, body string")
    out = {r.path: r.body for r in M.rewrite_corpus(docs, M.product_name_pairs("zorbo", "acme"), [".py"]).collect()}
    assert out == {"a.py": "acme Acme ACME zorboé zorbo_x x.acme", "b.txt": "zorbo"}


def test_rekey_picks_lowest_bridged_company(spark):
    accounts = spark.createDataFrame([(1, 1, "A1"), (2, 1, "A2"), (3, 2, "A3")], "id long, company_id long, code string")
    wrapped = M.wrap_as_json(accounts, "code")
    bridge = spark.createDataFrame([(1, 5), (1, 3), (3, 4)], "account_id long, company_id long")
    got = {r.id: r.code_store for r in M.rekey_json(wrapped, bridge, old_key="1").collect()}
    assert got == {1: '{"3":"A1"}', 2: '{"1":"A2"}', 3: '{"2":"A3"}'}


def test_small_building_blocks(spark):
    from ledgerlake.operators.relational import any_by, collect_by, join_update, sort_rows, sum_rounded
    df = spark.createDataFrame([(1, "b", Decimal("0.005")), (2, None, Decimal("0.005")), (3, "a", None)],
                               "id long, name string, amount decimal(18,3)")
    assert [r.name for r in sort_rows(df, "name").collect()] == ["a", "b", None]
    assert [r.name for r in sort_rows(df, "-name").collect()] == [None, "b", "a"]
    upd = spark.createDataFrame([(1, "z")], "id long, new_name string")
    got = {r.id: r.name for r in join_update(df, upd, "id", {"name": F.col("_u_new_name")}).collect()}
    assert got == {1: "z", 2: None, 3: "a"}
    kids = spark.createDataFrame([(1, "y"), (1, "x"), (2, "w")], "k long, v string")
    assert {r.k: r.v for r in collect_by(kids, "k", "v", ", ").collect()} == {1: "x, y", 2: "w"}
    assert {r.k: r.any_match for r in any_by(kids, "k", F.col("v") == "x").collect()} == {1: True, 2: False}
    assert sum_rounded(df.withColumn("g", F.lit(1)), "g", F.col("amount")).collect()[0].total == Decimal("0.01")


def test_top_k_keeps_the_highest_ids(spark):
    from ledgerlake.operators.relational import filter_contains, top_k
    views = spark.createDataFrame([(i, f"arch {'sale' if i % 2 else 'stock'}") for i in range(1, 301)], "id long, arch string")
    got = [r.id for r in top_k(filter_contains(views, ["arch"], "sale"), "id", 100).collect()]
    assert got == list(range(299, 99, -2))
    plan = top_k(views, "id", 100)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab:0151 \t  \x1fé")), max_size=12), min_size=1,
                max_size=25))
def test_sender_id_and_strip_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(participant_id("s").alias("p"), strip_ws("s").alias("w")).collect()
    want_p = [v.split(":")[1] if ":" in v else v for v in values]
    assert [r.p for r in got] == want_p
    assert [r.w for r in got] == [v.strip() for v in values]
