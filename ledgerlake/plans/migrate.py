"""Table migration and bulk rewrites.

In-place UPDATE, DELETE and ALTER statements become transformations that
return a new snapshot; loads are anti-join-and-union upserts written once per
table. Only a table's small mapping document is read on the driver, where it
becomes one ``select``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import replace_literals, replace_words, utc_date
from ledgerlake.operators.relational import delete_where, filter_contains, next_ids, remap_ids, upsert_by_id
from ledgerlake.sources.sinks import read_json, write_json


@dataclass
class TableMapping:
    """How one table moves to the new schema.

    ``normal_mapping`` renames old columns to new ones; ``static_values``
    override mapped values; ``many2one_mapping`` names the target table of
    integer foreign keys whose ids are remapped; ``bridges`` moves a foreign
    key column into a bridge table (column -> (bridge, local key, target key)).
    """

    table: str
    normal_mapping: dict[str, str]
    static_values: dict[str, object] = field(default_factory=dict)
    many2one_mapping: dict[str, str] = field(default_factory=dict)
    bridges: dict[str, tuple[str, str, str]] = field(default_factory=dict)
    filter_by_company: bool = False
    target: str | None = None


def apply_mapping(df: DataFrame, m: TableMapping, company_id=None) -> DataFrame:
    """Optional company filter, renames, ``id`` kept if there is one, static values overriding mapped ones."""
    if m.filter_by_company and company_id is not None:
        df = df.where(F.col("company_id") == F.lit(company_id))
    out = {"id": F.col("id")} if "id" in df.columns else {}
    for old, new in m.normal_mapping.items():
        if old != "id":
            out[new] = F.col(old)
    for col in [*m.many2one_mapping, *m.bridges]:
        out.setdefault(col, F.col(col))
    for col, value in m.static_values.items():
        out[col] = F.lit(value)
    return df.select(*[c.alias(n) for n, c in out.items()])


def fk_to_bridge(df: DataFrame, column: str, local_key: str = "move_id", target_key: str | None = None,
                 key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(bridge of (local id, target id) for non-null keys, the table without the column)."""
    bridge = df.where(F.col(column).isNotNull()).select(F.col(key).alias(local_key),
                                                         F.col(column).alias(target_key or column))
    return bridge, df.drop(column)


def migrate_tables(source: dict[str, DataFrame], target: dict[str, DataFrame], mappings: list[TableMapping],
                   id_maps: dict[str, DataFrame] | None = None, company_id=None) -> dict[str, DataFrame]:
    """Apply mappings, id remaps, bridges and upserts to an ordered list of tables.

    Rows of ``target`` stay with all their columns unless a loaded row has their id; loaded values
    take the target's column types. A reloaded row's earlier links leave the bridge. Tables without
    an id gain the rows that they lack. Returns every loaded table (and bridge) by name plus
    ``_next_ids``, the sequence reset for the loaded tables. Each result is written once by the
    caller; nothing is collected.
    """
    id_maps = id_maps or {}
    out: dict[str, DataFrame] = {}
    for m in mappings:
        df = apply_mapping(source[m.table], m, company_id)
        for col, ref in m.many2one_mapping.items():
            if ref in id_maps:
                df = remap_ids(df, col, id_maps[ref])
        for col, (bridge, local_key, target_key) in m.bridges.items():
            pairs, df = fk_to_bridge(df, col, local_key, target_key)
            if bridge in out:
                pairs = out[bridge].unionByName(pairs)
            elif bridge in target:
                loaded = df.select(F.col("id").alias(local_key))
                pairs = target[bridge].join(loaded, local_key, "left_anti").unionByName(pairs)
            out[bridge] = pairs
        name = m.target or m.table
        existing = target.get(name)
        if existing is not None:
            types = {f.name: f.dataType for f in existing.schema}
            df = df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
            df = upsert_by_id(existing, df) if "id" in df.columns else existing.unionByName(df, allowMissingColumns=True).distinct()
        out[name] = df
    numbered = {m.target or m.table: out[m.target or m.table] for m in mappings}
    numbered = {name: df for name, df in numbered.items() if "id" in df.columns}
    if numbered:
        out["_next_ids"] = next_ids(numbered)
    return out


def table_mappings(mapping: DataFrame) -> list[TableMapping]:
    """The stored migration mapping (one row per table of the schema) in the form that ``migrate_tables`` takes.

    Fields on both sides keep their names. Keys that refer to an id are remapped, by the first of their
    tables if there are several; keys to other columns keep their values. New required fields get their
    default; one without a default is left out, for the caller to add to ``static_values``.
    """
    out = []
    rows = mapping.select("table_name", "normal_mapping", "many2one_mapping", "default_field_mapping")
    for r in rows.orderBy("table_name").collect():
        ids = {c: [t.table for t in targets if t.column in (None, "id")] for c, targets in r.many2one_mapping.items()}
        out.append(TableMapping(
            table=r.table_name, normal_mapping=dict(r.normal_mapping) | {c: c for c, tables in ids.items() if not tables},
            static_values={c: value for c, value in r.default_field_mapping.items() if value is not None},
            many2one_mapping={c: tables[0] for c, tables in ids.items() if tables}))
    return out


MAPPING_DOCUMENT = (
    "table string, position int, target string, filter_by_company boolean, normal_mapping map<string,string>, "
    "static_values map<string,string>, many2one_mapping map<string,string>, "
    "bridges map<string,struct<bridge string, local_key string, target_key string>>")


def save_mappings(spark: SparkSession, mappings: list[TableMapping], path: str) -> None:
    """Write each table's mapping as a JSON document of its own, to be reviewed and edited before the load.

    ``position`` orders the load. Static values are written as text and take their column's type when loaded.
    """
    rows = [(m.table, k, m.target, m.filter_by_company, m.normal_mapping, {c: str(v) for c, v in m.static_values.items()},
             m.many2one_mapping, m.bridges) for k, m in enumerate(mappings)]
    write_json(spark.createDataFrame(rows, MAPPING_DOCUMENT), path, "table")


def load_mappings(spark: SparkSession, path: str) -> list[TableMapping]:
    """The mapping documents under a folder, in the order of the load; fields left out are empty."""
    return [TableMapping(
        table=r.table, normal_mapping=r.normal_mapping or {}, static_values=r.static_values or {}, many2one_mapping=r.many2one_mapping or {},
        bridges={c: tuple(b) for c, b in (r.bridges or {}).items()}, filter_by_company=bool(r.filter_by_company), target=r.target)
        for r in read_json(spark, path, MAPPING_DOCUMENT).orderBy("position", "table").collect()]


def wrap_as_json(df: DataFrame, column: str, key_col: str = "company_id", new_column: str = "code_store") -> DataFrame:
    """Replace ``column`` by a one-key JSON object keyed by ``key_col``."""
    obj = F.to_json(F.create_map(F.col(key_col).cast("string"), F.col(column)))
    return df.withColumn(new_column, F.when(F.col(key_col).isNotNull(), obj)).drop(column)


def rekey_json(df: DataFrame, bridge: DataFrame, old_key: str, json_col: str = "code_store", key: str = "id",
               bridge_key: str = "account_id", bridge_company: str = "company_id") -> DataFrame:
    """Re-key the object by the lowest bridged company where ``old_key`` is present; others unchanged."""
    lowest = bridge.groupBy(F.col(bridge_key).alias(key)).agg(F.min(bridge_company).alias("_company"))
    m = F.from_json(F.col(json_col), "map<string,string>")
    j = df.join(lowest, key, "left")
    present = F.coalesce(F.map_contains_key(m, F.lit(old_key)), F.lit(False)) & F.col("_company").isNotNull()
    rekeyed = F.to_json(F.create_map(F.col("_company").cast("string"), F.element_at(m, F.lit(old_key))))
    return j.withColumn(json_col, F.when(present, rekeyed).otherwise(F.col(json_col))).drop("_company")


def evolve_columns(tables: dict[str, DataFrame], drop=(), rename: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Drop columns from every table that has them and rename columns, across a schema."""
    rename = rename or {}
    out = {}
    for name, df in tables.items():
        df = df.drop(*[c for c in drop if c in df.columns])
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
        out[name] = df
    return out


@dataclass(frozen=True)
class Rule:
    """One rewrite: ``exact`` replaces a whole value equal to ``old``; ``substring`` replaces occurrences."""

    kind: str
    old: str
    new: str


def rewrite_values(df: DataFrame, rules: dict[str, list[Rule]]) -> DataFrame:
    """Ordered per-column rewrite rules on text (and JSON-as-text) columns."""
    cols = {}
    for col, col_rules in rules.items():
        c = F.col(col)
        for r in col_rules:
            if r.kind == "exact":
                c = F.when(c == F.lit(r.old), F.lit(r.new)).otherwise(c)
            else:
                c = replace_literals(c, [(r.old, r.new)])
        cols[col] = c
    return df.withColumns(cols)


def find_dependents(views: DataFrame, text_cols, needle: str, depth: int = 2, key: str = "id",
                    parent: str = "inherit_id") -> DataFrame:
    """Rows whose text contains ``needle``, then their children, grandchildren and so on to ``depth``.

    One semi join per level; adds ``level`` (0 for direct matches).
    """
    level = filter_contains(views, text_cols, needle).withColumn("level", F.lit(0))
    found = [level]
    for d in range(1, depth + 1):
        ids = level.select(F.col(key).alias(parent)).distinct()
        level = views.join(ids, parent, "left_semi").withColumn("level", F.lit(d))
        found.append(level)
    levels = reduce(DataFrame.unionByName, [f.select(key, "level") for f in found])
    nearest = levels.groupBy(key).agg(F.min("level").alias("level"))
    return views.join(nearest, key, "inner")


def product_name_pairs(old: str, new: str) -> list[tuple[str, str]]:
    """The lower-case, capitalised and upper-case variants of a name and their replacements."""
    return [(old.lower(), new.lower()), (old.capitalize(), new.capitalize()), (old.upper(), new.upper())]


def rewrite_corpus(docs: DataFrame, pairs, extensions, path_col: str = "path", text_col: str = "body") -> DataFrame:
    """Whole-word replacements in the text of files with the given extensions.

    Returns every file with ``changed`` set where the text differs.
    """
    ext = reduce(lambda a, b: a | b, [F.lower(F.col(path_col)).endswith(e.lower()) for e in extensions])
    new_text = F.when(ext, replace_words(F.col(text_col), pairs)).otherwise(F.col(text_col))
    out = docs.withColumn("_new", new_text)
    return out.withColumn("changed", F.col("_new") != F.col(text_col)).withColumn(text_col, F.col("_new")).drop("_new")


def event_date_column(ts: Column) -> Column:
    """UTC calendar date used to partition envelopes for pruning."""
    return utc_date(ts)


def with_event_date(envelopes: DataFrame) -> DataFrame:
    return envelopes.withColumn("event_date", event_date_column(
        F.coalesce(F.col("offset_date_time"), F.col("created_date_time"))))


__all__ = ["TableMapping", "Rule", "apply_mapping", "fk_to_bridge", "migrate_tables", "table_mappings", "save_mappings", "load_mappings", "wrap_as_json", "rekey_json",
           "evolve_columns", "rewrite_values", "find_dependents", "rewrite_corpus", "product_name_pairs",
           "with_event_date", "delete_where", "next_ids", "remap_ids", "upsert_by_id"]
