"""Column expressions shared by the jobs. All run inside Spark's code generation."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Python's str.strip() removes Unicode white space, including the separator
# controls \x1c-\x1f; Java's \s needs the (?U) flag for the rest.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def participant_id(s) -> Column:
    """Tax id inside a network participant id.

    With a ':' the text between the first and second ':' (possibly empty),
    otherwise the whole value. Case and surrounding spaces are kept.
    """
    s = col(s)
    return F.when(s.contains(":"), F.split_part(s, F.lit(":"), F.lit(2))).otherwise(s)


def strip_ws(s) -> Column:
    """Surrounding white space removed, as Python's ``str.strip``."""
    return F.regexp_replace(col(s), _EDGE_SPACE, "")


def blank_to_null(s) -> Column:
    """NULL for NULL, empty or white-space-only text, else the stripped text."""
    stripped = strip_ws(s)
    return F.when(stripped != "", stripped)


def first_non_blank(*cols) -> Column:
    """First value that is not NULL or blank after stripping."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def localized(m, locales=("en_US", "en_AU", "en_GB", "en")) -> Column:
    """First locale present in a translation map."""
    m = col(m)
    return F.coalesce(*[F.try_element_at(m, F.lit(loc)) for loc in locales])


def to_local_time(ts, zone: str, session_zone: str = "UTC") -> Column:
    """Instant to the wall-clock time of ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), col(ts).cast("timestamp_ntz"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (negative when reversed)."""
    delta = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(delta / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_instant(value) -> datetime:
    """A date or naive datetime read as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    return datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc)


def wall_clock(value) -> datetime:
    """A date or datetime as a naive wall-clock value."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value)).replace(tzinfo=None)


def ntz_lit(value) -> Column:
    """A wall-clock literal, built from text so no time zone can shift it."""
    return F.lit(wall_clock(value).isoformat(sep=" ")).cast("timestamp_ntz")


def join_values(arr, sep: str = "; ", fmt=None) -> Column:
    """Each element formatted by ``fmt`` (default: as is) and joined in order."""
    arr = col(arr)
    if fmt is not None:
        arr = F.transform(arr, fmt)
    return F.array_join(arr, sep)


def replace_literals(s, pairs) -> Column:
    """Ordered literal replacements."""
    out = col(s)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def replace_words(s, pairs) -> Column:
    """Case-sensitive whole-word replacements, Unicode-aware word boundaries."""
    import re
    out = col(s)
    for old, new in pairs:
        out = F.regexp_replace(out, r"(?U)\b" + re.escape(old) + r"\b", new.replace("\\", "\\\\").replace("$", "\\$"))
    return out



def money_text(x) -> Column:
    """Money with thousands separators and two decimals, e.g. 1,234.50."""
    return F.format_number(col(x), 2)


def html_escape(s) -> Column:
    """Text made safe to place inside HTML."""
    return replace_literals(s, [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")])


def lit_map(d: dict) -> Column:
    """A literal map<string,string> column."""
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup_code(outer, inner, table: dict, default: str) -> Column:
    """Two-level constant lookup ``table[outer][inner]`` with a default."""
    flat = {f"{o}\u0000{i}": v for o, sub in table.items() for i, v in sub.items()}
    key = F.concat(col(outer), F.lit("\u0000"), col(inner))
    return F.coalesce(F.try_element_at(lit_map(flat), key), F.lit(default))


def parse_json(text: Column) -> Column:
    """Text as a variant, NULL unless all of it is one JSON value.

    The parser ignores what follows the first value, so the text has to read as a list's only item
    and as an object's only field. Of repeated keys the last counts, which needs the session setting
    ``spark.sql.variant.allowDuplicateKeys``; strings may be as long as a column can hold. ``NaN`` and
    ``Infinity`` are not JSON, although some writers use them.
    """
    options = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "variant", options)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "variant", options)
    return F.when(item.isNotNull(), F.try_variant_get(field, "$.v", "variant"))


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, with its session set to read JSON objects that repeat a key."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df
