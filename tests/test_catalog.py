"""Catalog jobs over the exported objects and records of two systems."""

from ledgerlake.jobs import catalog, migrate, workflow
from ledgerlake.plans import catalog as C


def test_every_status_and_relation_occurs(spark, sf001):
    assert {r.status for r in catalog.diff_tables(spark, sf001).collect()} == {"Added", "Removed", "Modified", "Unchanged"}
    assert {r.status for r in catalog.diff_foreign_keys(spark, sf001).collect()} >= {"Added", "Removed"}
    assert {r.relationship_type for r in catalog.relationship_edges(spark, sf001).collect()} == {"many2one", "one2many", "many2many"}
    keys = catalog.classify_foreign_keys(spark, sf001).collect()
    assert keys and all(r.target_table and r.local_columns for r in keys)
    assert {r.has_violation for r in workflow.component_violations(spark, sf001).collect()} == {True, False}
    assert {r.level for r in migrate.find_dependent_views(spark, sf001).collect()} >= {0, 1}


def test_mapping_has_all_relations(spark, sf001):
    rows = catalog.migration_mapping(spark, sf001).collect()
    assert any(r.many2one_mapping for r in rows) and any(r.one2many_mapping for r in rows) and any(r.many2many_mapping for r in rows)


def test_quoted_and_qualified_keys(spark):
    keys = spark.createDataFrame([("d", "t", "k", 'FOREIGN KEY ("Order Id", b) REFERENCES public."Orders"(id, b) ON DELETE CASCADE')],
                                 "db string, table_name string, constraint_name string, definition string")
    row = C.classify_foreign_keys(keys).first()
    assert (row.local_columns, row.target_table, row.target_column) == (["Order Id", "b"], "Orders", "id, b")


# Made-up keys: one over two columns, two between the same tables, one column with two keys, and a bridge.
KEYS = [("d", "sale", "k1", "FOREIGN KEY (buyer) REFERENCES users(id)"), ("d", "sale", "k2", "FOREIGN KEY (seller) REFERENCES users(id)"),
        ("d", "sale", "k3", "FOREIGN KEY (item, line) REFERENCES item(id, sequence)"), ("d", "sale", "k4", "FOREIGN KEY (buyer) REFERENCES partner"),
        ("d", "rel", "k5", "FOREIGN KEY (sale_id) REFERENCES sale(id)"), ("d", "rel", "k6", "FOREIGN KEY (tag_id) REFERENCES tag(id)")]
KEY_SHAPE = "db string, table_name string, constraint_name string, definition string"


def test_every_pair_of_columns_is_an_edge(spark):
    rows = C.relationship_edges(spark.createDataFrame(KEYS, KEY_SHAPE)).where("table_a = 'sale' or table_b = 'sale'").collect()
    pairs = {("buyer", "users", "id", "k1"), ("seller", "users", "id", "k2"), ("item", "item", "id", "k3"), ("line", "item", "sequence", "k3"),
             ("buyer", "partner", None, "k4")}
    assert {(r.column_a, r.table_b, r.column_b, r.constraint_name) for r in rows if r.relationship_type == "many2one" and r.table_a == "sale"} == pairs
    assert {(r.column_b, r.table_a, r.column_a, r.constraint_name) for r in rows if r.relationship_type == "one2many"} == pairs


def test_mapping_keeps_every_relation(spark):
    from ledgerlake.plans.migrate import table_mappings
    columns = {"sale": ["id", "buyer", "seller", "item", "line", "note"], "rel": ["sale_id", "tag_id"], "users": ["id"], "item": ["id"]}
    rows = [("d", t, c, "text" if c == "note" else "bigint", "YES", None) for t, cs in columns.items() for c in cs]
    both = spark.createDataFrame(rows, "db string, table_name string, column_name string, data_type string, is_nullable string, column_default string")
    mapping = C.migration_mapping(both, both, spark.createDataFrame(KEYS, KEY_SHAPE))
    got = {r.table_name: r for r in mapping.collect()}
    referred = {c: [tuple(x) for x in v] for c, v in got["sale"].many2one_mapping.items()}
    assert referred == {"buyer": [("partner", None), ("users", "id")], "seller": [("users", "id")], "item": [("item", "id")], "line": [("item", "sequence")]}
    assert got["users"].one2many_mapping == {"sale": [["buyer"], ["seller"]]} and got["item"].one2many_mapping == {"sale": [["item", "line"]]}
    assert [tuple(x) for x in got["rel"].many2many_mapping] == [("sale", ["sale_id"]), ("tag", ["tag_id"])]
    assert got["sale"].many2many_mapping is None and got["rel"].normal_mapping == {"sale_id": "sale_id", "tag_id": "tag_id"}
    sale = {m.table: m for m in table_mappings(mapping)}["sale"]
    assert sale.many2one_mapping == {"buyer": "partner", "seller": "users", "item": "item"} and set(sale.normal_mapping) == {"id", "line", "note"}
