"""Catalog comparison between two database snapshots, and source-tree manifests.

Snapshots are long tables keyed by ``db`` and object name, so one job compares
any number of databases. Every comparison is a keyed full outer join; nothing
is collected to the driver.

Snapshot shapes (all text unless noted):
  columns:   db, table_name, column_name, data_type, is_nullable ('YES'/'NO'), column_default
  indexes:   db, tablename, indexname, indexdef
  fks:       db, table_name, constraint_name, definition
  views:     db, table_name, view_definition
  sequences: db, sequence_name
  triggers:  db, event_object_table, trigger_name, action_statement
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.relational import join_diff

# A legacy column present on every old table, ignored when comparing.
DEFAULT_IGNORED_COLUMNS = ("message_main_attachment_id",)
# A key definition: FOREIGN KEY (column, ...) REFERENCES [schema.]table [(column, ...)] options. Names
# are plain or stand in double quotes.
_NAME = r'(?:"(?:[^"]|"")+"|\w[\w$]*)'
_LIST = rf"\(\s*({_NAME}(?:\s*,\s*{_NAME})*)\s*\)"
FOREIGN_KEY = rf"(?i)^\s*FOREIGN\s+KEY\s*{_LIST}\s*REFERENCES\s+(?:{_NAME}\.)?({_NAME})\s*(?:{_LIST})?"
NA = "N/A"


@dataclass
class Catalog:
    columns: DataFrame
    indexes: DataFrame | None = None
    fks: DataFrame | None = None
    views: DataFrame | None = None
    sequences: DataFrame | None = None
    triggers: DataFrame | None = None


def _cols(df: DataFrame, ignore) -> DataFrame:
    return df.where(~F.col("column_name").isin(list(ignore))) if ignore else df


def diff_tables(old: DataFrame, new: DataFrame, ignore=DEFAULT_IGNORED_COLUMNS) -> DataFrame:
    """Each table Added, Removed, Modified (a column added, removed or retyped) or Unchanged.

    A table exists on a side when it has a column there, so one keyed join of
    the column snapshots and one grouping decide every table. Ignored columns
    still mark a table present but are never compared.
    """
    def masked(df: DataFrame) -> DataFrame:
        name = F.when(~F.col("column_name").isin(list(ignore)), F.col("column_name"))
        return df.select("db", "table_name", name.alias("column_name"), "data_type")

    cols = join_diff(masked(old), masked(new), ["db", "table_name", "column_name"], "data_type", presence=True)
    compared = F.col("column_name").isNotNull()
    per_table = cols.groupBy("db", "table_name").agg(
        F.bool_or("in_old").alias("_o"), F.bool_or("in_new").alias("_n"),
        F.bool_or(compared & (F.col("status") != "Unchanged")).alias("_changed"))
    status = (F.when(~F.col("_o"), "Added").when(~F.col("_n"), "Removed")
              .when(F.col("_changed"), "Modified").otherwise("Unchanged"))
    return per_table.select("db", "table_name", status.alias("status"))


def _shared_tables(old: DataFrame, new: DataFrame, table_col: str = "table_name") -> DataFrame:
    return (old.select("db", F.col(table_col).alias("table_name")).distinct()
            .join(new.select("db", F.col(table_col).alias("table_name")).distinct(), ["db", "table_name"], "inner"))


def diff_columns(old: DataFrame, new: DataFrame, ignore=DEFAULT_IGNORED_COLUMNS) -> DataFrame:
    """Added, removed and retyped columns of tables present on both sides."""
    shared = _shared_tables(old, new)
    d = join_diff(_cols(old, ignore), _cols(new, ignore), ["db", "table_name", "column_name"], "data_type")
    d = d.join(shared, ["db", "table_name"], "left_semi").where(F.col("status") != "Unchanged")
    details = (F.when(F.col("status") == "Added", F.concat(F.lit("type "), F.col("new_value")))
               .when(F.col("status") == "Removed", F.concat(F.lit("type "), F.col("old_value")))
               .otherwise(F.concat(F.lit("type "), F.col("old_value"), F.lit(" -> "), F.col("new_value"))))
    status = F.when(F.col("status") == "Modified", "Changed").otherwise(F.col("status"))
    return d.select("db", "table_name", F.col("column_name").alias("field_name"),
                    F.lit("Column").alias("change_type"), details.alias("details"), status.alias("status"))


def _object_diff(old, new, table_col, name_col, value_col, report_all_removals: bool) -> DataFrame:
    """Keyed diff of named objects.

    Without ``report_all_removals``, a removal is left out if its table has no such object any more.
    """
    o = old.select("db", F.col(table_col).alias("table_name"), F.col(name_col).alias("name"), F.col(value_col).alias("v"))
    n = new.select("db", F.col(table_col).alias("table_name"), F.col(name_col).alias("name"), F.col(value_col).alias("v"))
    d = join_diff(o, n, ["db", "table_name", "name"], "v").where(F.col("status") != "Unchanged")
    if not report_all_removals:
        still = n.select("db", "table_name").distinct().withColumn("_has", F.lit(True))
        d = d.join(still, ["db", "table_name"], "left").where(
            (F.col("status") != "Removed") | F.col("_has").isNotNull()).drop("_has")
    return d.select("db", "table_name", "name", F.col("old_value").alias("old_definition"),
                    F.col("new_value").alias("new_definition"), "status")


def diff_indexes(old: DataFrame, new: DataFrame, report_all_removals: bool = True) -> DataFrame:
    return _object_diff(old, new, "tablename", "indexname", "indexdef", report_all_removals)


def diff_triggers(old: DataFrame, new: DataFrame, report_all_removals: bool = True) -> DataFrame:
    return _object_diff(old, new, "event_object_table", "trigger_name", "action_statement", report_all_removals)


def diff_views(old: DataFrame, new: DataFrame) -> DataFrame:
    d = join_diff(old, new, ["db", "table_name"], "view_definition").where(F.col("status") != "Unchanged")
    return d.select("db", F.col("table_name").alias("view_name"), F.col("old_value").alias("old_definition"),
                    F.col("new_value").alias("new_definition"), "status")


def diff_sequences(old: DataFrame, new: DataFrame) -> DataFrame:
    added = new.join(old, ["db", "sequence_name"], "left_anti").withColumn("status", F.lit("Added"))
    removed = old.join(new, ["db", "sequence_name"], "left_anti").withColumn("status", F.lit("Removed"))
    return added.select("db", "sequence_name", "status").unionByName(removed.select("db", "sequence_name", "status"))


def classify_foreign_keys(fks: DataFrame) -> DataFrame:
    """Local columns, target table and column of each key; a table with exactly two keys is a bridge."""
    per_table = Window.partitionBy("db", "table_name")

    def part(n: int) -> Column:
        return F.nullif(F.trim(F.replace(F.regexp_extract("definition", FOREIGN_KEY, n), F.lit('"'), F.lit(""))), F.lit(""))

    return fks.select(
        "db", "table_name", "constraint_name", "definition",
        F.coalesce(F.split(part(1), r"\s*,\s*"), F.array().cast("array<string>")).alias("local_columns"),
        part(2).alias("target_table"), part(3).alias("target_column"),
        (F.count(F.lit(1)).over(per_table) == 2).alias("is_bridge"))


def key_pairs(keys: DataFrame) -> DataFrame:
    """One row per local column of each classified key, with the ``column`` of the target that it refers to.

    The target's column is NULL where the definition doesn't name it.
    """
    targets = F.coalesce(F.split("target_column", r"\s*,\s*"), F.array().cast("array<string>"))
    pair = F.explode(F.arrays_zip(F.col("local_columns").alias("local"), targets.alias("target")))
    return keys.withColumn("_p", pair).withColumns({"local": F.col("_p.local"), "target": F.col("_p.target")}).drop("_p")


def diff_foreign_keys(old: DataFrame, new: DataFrame, report_all_removals: bool = True) -> DataFrame:
    """Key changes labelled with cardinality (many-to-many if either side is a bridge) and target."""
    d = _object_diff(old, new, "table_name", "constraint_name", "definition", report_all_removals)
    co, cn = classify_foreign_keys(old), classify_foreign_keys(new)
    pick = lambda c, s: c.select("db", "table_name", F.col("constraint_name").alias("name"),
                                 F.col("is_bridge").alias(f"_bridge_{s}"), F.col("target_table").alias(f"_target_{s}"),
                                 F.col("local_columns").alias(f"_local_{s}"))
    j = d.join(pick(co, "o"), ["db", "table_name", "name"], "left").join(pick(cn, "n"), ["db", "table_name", "name"], "left")
    m2m = F.coalesce(F.col("_bridge_o"), F.lit(False)) | F.coalesce(F.col("_bridge_n"), F.lit(False))
    target = F.coalesce(F.col("_target_n"), F.col("_target_o"))
    local = F.array_join(F.coalesce(F.col("_local_n"), F.col("_local_o")), ", ")
    kind = F.when(m2m, "many2many").otherwise("many2one")
    details = F.concat(kind, F.lit(" "), F.coalesce(local, F.lit("?")), F.lit(" -> "), F.coalesce(target, F.lit("?")))
    status = F.when(F.col("status") == "Removed", "Removed").when(F.col("status") == "Added", "Added").otherwise("Modified")
    return j.select("db", "table_name", F.col("name").alias("field_name"), F.lit("Foreign Key").alias("change_type"),
                    details.alias("details"), status.alias("status"))


def relationship_edges(fks: DataFrame) -> DataFrame:
    """Many-to-one for every key, one-to-many outside bridges, many-to-many across each bridge.

    A key over several columns gives one edge per pair of columns; ``constraint_name`` holds them
    together and tells several keys between the same tables apart.
    """
    keys = classify_foreign_keys(fks)
    c = key_pairs(keys).withColumn("target_column", F.col("target"))
    m2o = c.select("db", F.lit("many2one").alias("relationship_type"), F.col("table_name").alias("table_a"),
                   F.col("local").alias("column_a"), F.col("target_table").alias("table_b"),
                   F.col("target_column").alias("column_b"), F.lit(NA).alias("bridge_table"), "constraint_name")
    o2m = c.where(~F.col("is_bridge")).select(
        "db", F.lit("one2many").alias("relationship_type"), F.col("target_table").alias("table_a"),
        F.col("target_column").alias("column_a"), F.col("table_name").alias("table_b"),
        F.col("local").alias("column_b"), F.lit(NA).alias("bridge_table"), "constraint_name")
    ends = F.struct("target_table", F.array_join("local_columns", ", ").alias("local"))
    bridges = keys.where("is_bridge").groupBy("db", "table_name").agg(
        F.min_by(ends, F.col("constraint_name")).alias("a"), F.max_by(ends, F.col("constraint_name")).alias("b"))
    m2m = bridges.select("db", F.lit("many2many").alias("relationship_type"), F.col("a.target_table").alias("table_a"),
                         F.col("a.local").alias("column_a"), F.col("b.target_table").alias("table_b"),
                         F.col("b.local").alias("column_b"), F.col("table_name").alias("bridge_table"),
                         F.lit(NA).alias("constraint_name"))
    return m2o.unionByName(o2m).unionByName(m2m)


def table_modules(models: DataFrame, model_data: DataFrame) -> DataFrame:
    """Owning module of each model's table (dots become underscores); one module per table."""
    owners = model_data.where(F.col("model") == "ir.model").select(F.col("res_id").alias("id"), "module")
    j = models.join(owners, "id", "left")
    return j.groupBy(F.replace(F.col("model"), F.lit("."), F.lit("_")).alias("table_name")).agg(
        F.coalesce(F.max("module"), F.lit("unknown")).alias("module"))


def diff_report(table_diff: DataFrame, column_changes: DataFrame, key_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table counts by status with zeros included, one combined list of column and key changes)."""
    counts = table_diff.agg(*[F.count_if(F.col("status") == s).alias(s.lower())
                              for s in ("Added", "Removed", "Modified", "Unchanged")])
    counts = counts.select(F.explode(F.array(*[F.struct(F.lit(s).alias("status"), F.col(s.lower()).alias("tables"))
                                               for s in ("Added", "Removed", "Modified", "Unchanged")])).alias("x")
                           ).select("x.*")
    return counts, column_changes.unionByName(key_changes)


def _typed_default(data_type) -> F.Column:
    t = F.lower(data_type)
    return (F.when(t.rlike("char|text|string"), F.lit(""))
            .when(t.rlike("int|numeric|decimal|double|real|float|long|short"), F.lit("0"))
            .when(t.rlike("bool"), F.lit("false")))


def migration_mapping(old: DataFrame, new: DataFrame, fks_new: DataFrame, modules: DataFrame | None = None,
                      ignore=DEFAULT_IGNORED_COLUMNS) -> DataFrame:
    """Per shared table: field lists, relation mappings and required defaults.

    Every relation is kept. ``many2one_mapping`` lists, per integer column with
    keys, each table and column that it refers to; ``one2many_mapping`` lists,
    per table that points here, the columns of each of its keys; a bridge has
    only ``many2many_mapping``, its two ends. All other fields on both sides are
    in ``normal_mapping``. New NOT NULL columns without a default get a default
    of their own type ('' for text, 0 for numbers, false for booleans; NULL
    marks one the caller must supply).
    """
    shared = _shared_tables(old, new)
    d = join_diff(_cols(old, ignore), _cols(new, ignore), ["db", "table_name", "column_name"], "data_type")
    d = d.join(shared, ["db", "table_name"], "left_semi")
    keys = classify_foreign_keys(fks_new)
    referred = F.struct(F.col("target_table").alias("table"), F.col("target").alias("column"))
    fk = key_pairs(keys.where(~F.col("is_bridge") & F.col("target_table").isNotNull())).groupBy(
        "db", "table_name", F.col("local").alias("column_name")).agg(F.sort_array(F.collect_set(referred)).alias("_referred"))
    d = d.join(fk, ["db", "table_name", "column_name"], "left")
    req = new.where((F.col("is_nullable") == "NO") & F.col("column_default").isNull()).select(
        "db", "table_name", "column_name", F.col("data_type").alias("_new_type"))
    d = d.join(req, ["db", "table_name", "column_name"], "left")
    # Only whole numbers can hold the ids that change between systems.
    is_fk = F.col("_referred").isNotNull() & F.lower("new_value").rlike("int|long|short|serial")
    names = lambda cond: F.sort_array(F.collect_list(F.when(cond, F.col("column_name"))))
    entries = lambda cond, value: F.map_from_entries(F.filter(
        F.collect_list(F.when(cond, F.struct(F.col("column_name"), value))), lambda x: x.isNotNull()))
    kept = F.col("status").isin("Unchanged", "Modified")
    out = d.groupBy("db", "table_name").agg(
        names(F.col("status") == "Unchanged").alias("unchanged_fields"),
        names(F.col("status") == "Modified").alias("changed_fields"),
        names(F.col("status") == "Added").alias("added_fields"),
        names(F.col("status") == "Removed").alias("removed_fields"),
        entries(kept & ~is_fk, F.col("column_name")).alias("normal_mapping"),
        entries(kept & is_fk, F.col("_referred")).alias("many2one_mapping"),
        entries(F.col("status").isin("Added") & F.col("_new_type").isNotNull(),
                _typed_default(F.col("_new_type"))).alias("default_field_mapping"))
    end = F.struct(F.col("target_table").alias("table"), F.col("local_columns").alias("columns"))
    bridges = keys.where("is_bridge").groupBy("db", "table_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("constraint_name", end.alias("end")))), lambda k: k["end"]).alias("many2many_mapping"))
    # Tables that point here, with the columns of each key that does.
    many = keys.where(~F.col("is_bridge") & F.col("target_table").isNotNull()).groupBy(
        "db", F.col("target_table").alias("table_name"), F.col("table_name").alias("many")).agg(
        F.sort_array(F.collect_list("local_columns")).alias("columns")).groupBy("db", "table_name").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("many", "columns")))).alias("one2many_mapping"))
    out = out.join(bridges, ["db", "table_name"], "left").join(many, ["db", "table_name"], "left").withColumn(
        "one2many_mapping", F.coalesce("one2many_mapping", F.create_map().cast("map<string,array<array<string>>>")))
    if modules is not None:
        out = out.join(modules, "table_name", "left")
    else:
        out = out.withColumn("module", F.lit(None).cast("string"))
    return out.withColumn("module", F.coalesce("module", F.lit("unknown")))


def missing_modules(old: DataFrame, new: DataFrame, states=("installed", "to install", "to upgrade")) -> DataFrame:
    """Module names installed or pending on the old side and absent on the new side, sorted."""
    o = old.where(F.col("state").isin(list(states))).select("name") if "state" in old.columns else old.select("name")
    return o.subtract(new.select("name")).orderBy("name")


# ---------------------------------------------------------------- manifests

EXCLUDED_DIRS = (".venv", ".git", ".idea", ".vscode", "__pycache__", "i18n", "tests")


def manifest(paths: DataFrame, exclude_dirs=EXCLUDED_DIRS) -> DataFrame:
    """Files and their ancestor folders from file paths, skipping anything under an excluded folder.

    Returns (path, is_dir, is_module): a module is a folder directly under ``addons``.
    """
    parts = F.split(F.col("path"), "/")
    files = paths.select("path").where(~F.arrays_overlap(F.slice(parts, 1, F.size(parts) - 1),
                                                         F.array(*[F.lit(d) for d in exclude_dirs])))
    dirs = files.select(F.explode(F.sequence(F.lit(1), F.size(F.split("path", "/")) - 1)).alias("n"),
                        F.split("path", "/").alias("p")).select(
        F.array_join(F.slice("p", 1, F.col("n")), "/").alias("path"),
        (F.when(F.col("n") >= 2, F.element_at("p", F.col("n") - 1)) == "addons").alias("is_module")).distinct()
    return files.select("path", F.lit(False).alias("is_dir"), F.lit(False).alias("is_module")).unionByName(
        dirs.select("path", F.lit(True).alias("is_dir"), F.coalesce("is_module", F.lit(False)).alias("is_module")))


def module_of(parts: Column) -> Column:
    """The folder after the first ``addons`` of a file's path; NULL for files outside of one."""
    at = F.array_position(parts, "addons").cast("int")
    return F.when((at > 0) & (at < F.size(parts) - 1), F.get(parts, at))


def diff_manifests(a: DataFrame, b: DataFrame) -> DataFrame:
    """Files, folders and modules missing on each side.

    A missing file under a missing folder (whole path segments) is hidden.
    Files are grouped by module, the folder after 'addons' at any depth.
    Returns (missing_in, kind, path, module).
    """
    def one_side(have: DataFrame, other: DataFrame, label: str) -> DataFrame:
        missing = other.join(have.select("path", "is_dir"), ["path", "is_dir"], "left_anti")
        folders = missing.where("is_dir").select(F.col("path").alias("folder"))
        files = missing.where(~F.col("is_dir"))
        parts = F.split(F.col("path"), "/")
        anc = files.select("path", F.explode(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))).alias("n"),
                           parts.alias("p")).where(F.size("p") > 1).select(
            "path", F.array_join(F.slice("p", 1, F.col("n")), "/").alias("folder"))
        hidden = anc.join(folders, "folder", "left_semi").select("path").distinct()
        files = files.join(hidden, "path", "left_anti")
        out_files = files.select(F.lit(label).alias("missing_in"), F.lit("file").alias("kind"), "path",
                                 module_of(parts).alias("module"))
        out_dirs = missing.where("is_dir").select(
            F.lit(label).alias("missing_in"), F.lit("folder").alias("kind"), "path",
            F.lit(None).cast("string").alias("module"))
        out_modules = missing.where("is_module").select(
            F.lit(label).alias("missing_in"), F.lit("module").alias("kind"), "path",
            F.element_at(parts, -1).alias("module"))
        return out_files.unionByName(out_dirs).unionByName(out_modules)

    return one_side(a, b, "a").unionByName(one_side(b, a, "b"))

