import os

import pytest

from ledgerlake.jobs import migrate as jobs
from ledgerlake.plans.migrate_sql import MIGRATE_SQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", sorted(MIGRATE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_migration_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(getattr(jobs, name)(spark, root), duck(root), MIGRATE_SQL[name]) > 0


def test_event_date_table_prunes_partitions(spark, sf001):
    df = jobs.envelope_event_date_load(spark, sf001)
    plan = df.where("event_date = date'2024-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-03-01" in plan


def test_migrated_tables_keep_ids_and_move_vendor_keys(spark, sf001):
    from ledgerlake.sources.tables import Lake
    out = jobs.migrate_tables(spark, sf001)
    got = {r.table_name: (r.max_id, r.next_id) for r in out.collect()}
    lake = Lake(spark, sf001)
    for name in ("res_partner", "account_move"):
        top = lake[name].agg({"id": "max"}).collect()[0][0]
        assert got[name] == (top, top + 2)
    remapped = jobs.remap_ids(spark, sf001)
    dupes = jobs.vendor_id_map(lake["res_partner"])
    assert remapped.join(dupes.withColumnRenamed("old_id", "partner_id"), "partner_id", "left_semi").count() == 0


def test_reports_prune_event_date_partitions(spark, sf001):
    from ledgerlake.jobs.reports import dashboard_params
    from ledgerlake.plans import reports as R
    from ledgerlake.sources.tables import Lake
    lake = Lake(spark, sf001)
    stored = jobs.envelope_event_date_load(spark, sf001)
    table = spark.read.parquet(stored.inputFiles()[0].split("/event_date=")[0])
    p = dashboard_params(spark)
    args = (lake["as4_documents_logs"], lake["as4_message_delivery"], lake["res_partner"], p)
    pruned = R.rejected_detail(table, *args)
    plain = R.rejected_detail(lake["as4_incoming_sbd"], *args)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, plain.collect()))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_from_two_snapshots_to_merged_tables(spark):
    """A mapping built from catalogs drives the load: target rows are kept, replaced or new."""
    from ledgerlake.plans import catalog as C
    from ledgerlake.plans import migrate as M
    # Made-up catalogs and tables for the test.
    shape = "db string, table_name string, column_name string, data_type string, is_nullable string, column_default string"
    old = [("d", "bill", c, t, "YES", None) for c, t in (("id", "bigint"), ("name", "text"), ("vendor", "bigint"), ("gone", "text"))]
    new = [("d", "bill", c, t, "YES", None) for c, t in (("id", "bigint"), ("name", "text"), ("vendor", "bigint"), ("note", "text"))]
    new.append(("d", "bill", "state", "text", "NO", None))
    fks = spark.createDataFrame([("d", "bill", "k", "FOREIGN KEY (vendor) REFERENCES partner(id)")],
                                "db string, table_name string, constraint_name string, definition string")
    mappings = M.table_mappings(C.migration_mapping(spark.createDataFrame(old, shape), spark.createDataFrame(new, shape), fks))
    assert [m.table for m in mappings] == ["bill"] and mappings[0].many2one_mapping == {"vendor": "partner"}
    source = spark.createDataFrame([(2, "b2", 7, "x"), (3, "c", 8, "y")], "id long, name string, vendor long, gone string")
    target = spark.createDataFrame([(1, "a", 5, "kept", "s"), (2, "b", 5, "lost", "s")], "id long, name string, vendor long, note string, state string")
    ids = spark.createDataFrame([(7, 70)], "old_id long, new_id long")
    out = M.migrate_tables({"bill": source}, {"bill": target}, mappings, {"partner": ids})
    got = {r.id: (r.name, r.vendor, r.note, r.state) for r in out["bill"].collect()}
    assert got == {1: ("a", 5, "kept", "s"), 2: ("b2", 70, None, ""), 3: ("c", 8, None, "")}
    assert out["_next_ids"].first().max_id == 3


def test_bridge_only_columns_replace_earlier_links(spark):
    from ledgerlake.plans import migrate as M
    # Made-up tables for the test; the vendor column appears in no other mapping.
    mapping = M.TableMapping("bill", {"name": "name"}, bridges={"vendor": ("bill_vendor", "bill_id", "vendor_id")})
    source = spark.createDataFrame([(1, "a", 7), (2, "b", None)], "id long, name string, vendor long")
    target = {"bill": spark.createDataFrame([(1, "old"), (9, "kept")], "id long, name string"),
              "bill_vendor": spark.createDataFrame([(1, 3), (9, 4)], "bill_id long, vendor_id long")}
    out = M.migrate_tables({"bill": source}, target, [mapping])
    assert {tuple(r) for r in out["bill"].collect()} == {(1, "a"), (2, "b"), (9, "kept")}
    assert {tuple(r) for r in out["bill_vendor"].collect()} == {(1, 7), (9, 4)}


def test_mapping_documents_drive_the_load(spark, tmp_path):
    """Documents are written, one is edited by hand with line breaks, and both are read back in their order."""
    import json
    from ledgerlake.plans import migrate as M
    path = str(tmp_path / "mappings")
    saved = [M.TableMapping("z/ bill", {"a": "b"}, {"state": "new"}, {"v": "partner"}, {"w": ("rel", "x", "y")}, True, "bills"), M.TableMapping("item", {"n": "n"})]
    M.save_mappings(spark, saved, path)
    assert M.load_mappings(spark, path) == saved
    document = next((tmp_path / "mappings" / "document=item").glob("part-*.json"))
    (tmp_path / "mappings" / "extra.json").write_text(json.dumps({"table": "first", "position": -1, "normal_mapping": {"p": "q"}}, indent=2))
    assert json.loads(document.read_text())["static_values"] == {}
    assert M.load_mappings(spark, path) == [M.TableMapping("first", {"p": "q"}), *saved]


def test_second_migration_upserts_into_the_first(spark, sf001, tmp_path, monkeypatch):
    """A run stopped before it is published changes nothing; a later one replaces and adds rows in the same tables."""
    from pyspark.sql import functions as F
    from ledgerlake.sources.published import PublishedTables
    from ledgerlake.sources.tables import Lake
    state, store = str(tmp_path / "state"), PublishedTables(spark, str(tmp_path / "state"))
    jobs.migrate_tables(spark, sf001, state)
    first = {name: sorted(map(str, df.collect())) for name, df in store.tables().items()}
    assert set(first) == {"res_partner", "account_move", "account_move_res_partner_rel", "next_ids"}
    later = Lake(spark, sf001)["account_move"].where("create_date >= timestamp_ntz'2025-07-01'")
    assert later.count() > 0
    changed = tmp_path / "changed"
    later.withColumn("ref", F.lit("changed")).limit(5).unionByName(later.limit(1).withColumn("id", F.lit(10**15))).write.parquet(str(changed / "account_move.parquet"))
    Lake(spark, sf001)["res_partner"].write.parquet(str(changed / "res_partner.parquet"))
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(PublishedTables, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        jobs.migrate_tables(spark, str(changed), state)
    assert {name: sorted(map(str, df.collect())) for name, df in store.tables().items()} == first
    ids = {r.table_name: r.max_id for r in jobs.migrate_tables(spark, str(changed), state).collect()}
    moves = store.tables()["account_move"]
    assert ids["account_move"] == 10**15 and moves.count() == len(first["account_move"]) + 1 and moves.where("name = 'changed'").count() == 5


def test_columns_evolve_in_tables_nobody_listed(spark, tmp_path):
    spark.createDataFrame([(1, "x"), (2, "y")], "id long, custom_1 string").write.parquet(str(tmp_path / "brand_new.parquet"))
    spark.createDataFrame([(1, "{}")], "id long, additionl_fields_extracted string").write.parquet(str(tmp_path / "logs.parquet"))
    spark.createDataFrame([(1,)], "id long").write.parquet(str(tmp_path / "plain.parquet"))
    got = {r.table_name: (r.columns, r.row_count, r.changed) for r in jobs.evolve_columns(spark, str(tmp_path)).collect()}
    assert got == {"brand_new": (["id"], 2, True), "logs": (["id", "additional_fields_extracted"], 1, True), "plain": (["id"], 1, False)}


def test_screens_are_rewritten_and_deleted(spark, sf001):
    import json
    before = {r.id: r for r in spark.read.parquet(f"{sf001}/system_record.parquet").where("kind = 'view'").collect()}
    rows = jobs.rewrite_values(spark, sf001).where("table_name = 'system_record'").collect()
    assert len(rows) == len(before) > 0
    for r in rows:
        new, old = json.loads(r.new_values), before[r.id]
        for column in ("arch_db", "arch_prev"):
            want = old[column]
            for a, b in (("<tree", "<list"), ("tree>", "list>"), ("/tree", "/list")):
                want = want and want.replace(a, b)
            assert new.get(column) == want
        assert "tree>" not in r.new_values
    kept = {r.id for r in jobs.delete_where(spark, sf001).collect()}
    assert kept == {k for k, r in before.items() if "detailed_type" not in (r.arch_prev or "")} and len(kept) < len(before)
