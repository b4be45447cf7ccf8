"""Relational building blocks composed by the jobs.

Each is a plain DataFrame transformation; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, value_cols) -> DataFrame:
    """Row with the highest ``order`` for each ``key`` (ties cannot occur on a unique id).

    Expressed as ``max(struct(order, values...))``: a partial aggregate on each
    map task, so a key with many rows never gathers them in one place.
    """
    packed = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in value_cols])).alias("_m")
    return df.groupBy(key).agg(packed, F.count(F.lit(1)).alias("_n")).select(
        key, F.col("_m._o").alias(order), *[F.col(f"_m.{c}").alias(c) for c in value_cols], "_n")


def overlap_rate_join(spans: DataFrame, rates: DataFrame, first: str, last: str,
                      start: str = "start_date", end: str = "end_date", rate: str = "daily_rate") -> DataFrame:
    """Join each span [first, last] to every rate period [start, end] it overlaps, month by month.

    Adds ``_days`` (days of the span inside the period and month) and ``_rate``. Summing
    ``_days`` over a span equals counting (day, period) pairs day by day: gaps
    add nothing and overlapping periods count twice. Periods whose start lies
    after their end cover no day and are dropped.
    """
    r = rates.where(F.col(start) <= F.col(end)).select(
        F.col(start).alias("_rs"), F.col(end).alias("_re"), F.col(rate).alias("_rate"))
    s = spans.where(F.col(first) <= F.col(last))
    month_seq = lambda a, b: F.sequence(F.trunc(a, "month"), F.trunc(b, "month"), F.expr("interval 1 month"))
    rm = r.withColumn("_month", F.explode(month_seq(F.col("_rs"), F.col("_re"))))
    sm = s.withColumn("_month", F.explode(month_seq(F.col(first), F.col(last))))
    joined = sm.join(rm, "_month", "inner")
    month_end = F.last_day(F.col("_month"))
    lo = F.greatest(F.col(first), F.col("_rs"), F.col("_month"))
    hi = F.least(F.col(last), F.col("_re"), month_end)
    return (joined.withColumn("_days", F.datediff(hi, lo) + 1).where(F.col("_days") > 0)
            .drop("_rs", "_re", "_month"))


def expand_days(df: DataFrame, first: str, last: str, day: str = "day") -> DataFrame:
    """One row per calendar day of each span [first, last]; a reversed or open span has none."""
    first, last = F.col(first), F.col(last)
    return df.withColumn(day, F.explode(F.when(first <= last, F.sequence(first, last))))


def join_diff(old: DataFrame, new: DataFrame, keys, value: str | None = None, presence: bool = False) -> DataFrame:
    """Full outer comparison by key: ``status`` is Added, Removed, Modified or Unchanged.

    ``value`` (compared NULL-safely) decides Modified; without it matched keys
    are Unchanged. Returns the keys, ``old_value``, ``new_value`` and ``status``,
    plus ``in_old`` and ``in_new`` when ``presence`` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    o = old.select(*keys, *( [F.col(value).alias("old_value")] if value else []), F.lit(True).alias("_in_old"))
    n = new.select(*keys, *( [F.col(value).alias("new_value")] if value else []), F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full")
    modified = (~F.col("old_value").eqNullSafe(F.col("new_value"))) if value else F.lit(False)
    status = (F.when(F.col("_in_old").isNull(), "Added")
              .when(F.col("_in_new").isNull(), "Removed")
              .when(modified, "Modified").otherwise("Unchanged"))
    cols = keys + (["old_value", "new_value"] if value else [])
    flags = [F.col("_in_old").isNotNull().alias("in_old"), F.col("_in_new").isNotNull().alias("in_new")] if presence else []
    return j.select(*cols, status.alias("status"), *flags)


def upsert_by_id(target: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Incoming rows replace whole target rows sharing ``key``; other target rows stay.

    Target columns missing from ``incoming`` become NULL for replaced rows,
    as a delete followed by an insert leaves them, and stay as they are for the others.
    """
    kept = target.join(incoming.select(key).distinct(), key, "left_anti")
    merged = incoming.unionByName(kept, allowMissingColumns=True)
    return merged.select(*incoming.columns, *[c for c in target.columns if c not in incoming.columns])


def remap_ids(df: DataFrame, column: str, id_map: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Replace ``column`` by the mapped new id, keeping the old id when unmapped. Old ids are unique in ``id_map``."""
    m = id_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = df.join(m, df[column] == F.col("_old"), "left")
    return joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_old", "_new")


def max_or_zero(df: DataFrame, column: str = "id") -> Column:
    return F.coalesce(F.max(column), F.lit(0).cast("bigint"))


def next_ids(tables: dict[str, DataFrame], column: str = "id") -> DataFrame:
    """High-water mark of each table, the sequence value set after a load, and the next id handed out."""
    parts = [df.agg(max_or_zero(df, column).cast("bigint").alias("max_id"))
               .select(F.lit(name).alias("table_name"), "max_id") for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "max_id", (F.col("max_id") + 1).alias("sequence_value"),
                      (F.col("max_id") + 2).alias("next_id"))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows not matching ``predicate``; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def filter_contains(df: DataFrame, cols, needle: str) -> DataFrame:
    """Rows where any column contains ``needle`` (case-sensitive)."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).cast("string").contains(needle), F.lit(False)) for c in cols])
    return df.where(cond)


def sort_rows(df: DataFrame, *keys) -> DataFrame:
    """Order as PostgreSQL does: NULL sorts as the largest value.

    Each key is a column name, optionally prefixed with '-' for descending.
    """
    order = [F.col(k[1:]).desc_nulls_first() if k.startswith("-") else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def join_update(df: DataFrame, other: DataFrame, on: str, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET ... FROM other WHERE df.on = other.on``: matched rows get the assignments.

    ``assignments`` are expressions over ``other``'s columns (prefixed ``_u_``);
    unmatched rows are unchanged. ``other`` must have one row per key.
    """
    renamed = other.select(*[F.col(c).alias(c if c == on else f"_u_{c}") for c in other.columns],
                           F.lit(True).alias("_u_hit"))
    j = df.join(renamed, on, "left")
    hit = F.col("_u_hit").isNotNull()
    j = j.withColumns({c: F.when(hit, expr).otherwise(F.col(c)) for c, expr in assignments.items()})
    return j.select(*df.columns)


def collect_by(df: DataFrame, keys, column: str, sep: str | None = None) -> DataFrame:
    """Values of ``column`` per key as a sorted list (or, with ``sep``, a joined string)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = F.sort_array(F.collect_list(column))
    return df.groupBy(*keys).agg((F.array_join(values, sep) if sep is not None else values).alias(column))


def any_by(df: DataFrame, keys, predicate: Column, name: str = "any_match") -> DataFrame:
    """Whether any row of each key matches ``predicate`` (NULL counts as no match)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.coalesce(F.bool_or(F.coalesce(predicate, F.lit(False))), F.lit(False)).alias(name))


def sum_rounded(df: DataFrame, keys, expr: Column, name: str = "total", scale: int = 2) -> DataFrame:
    """Count and exact sum per key, rounded once at the end (half away from zero)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.round(F.sum(expr), scale).alias(name))


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``key`` (a top-k report: Spark keeps only k rows per task)."""
    return df.orderBy(F.col(key).desc_nulls_last()).limit(k)
