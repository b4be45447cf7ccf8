"""Format-preserving pseudonyms for personal numbers, dates and addresses, as plain column expressions.

A keyed Feistel permutation maps each value to another of the same format: a card number to a
valid card number, a date to a date. Equal values get equal pseudonyms in all documents, so
records stay linked, and whoever holds the key can map them back.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import free_name

ROUNDS = 8
# 400 years of the Gregorian calendar always have this many days; the factors are its two halves.
FIRST_DAY, DAY_HALVES = "1800-01-01", (627, 233)
# Its days after the 12th of a month, which month-first dates are permuted among, and their two halves.
LATE_DAY_HALVES = (9, 9833)
_EDGE, _END = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
_LOCAL = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
# What ends an international number though digits follow: a date, a local or social number, or an address.
_OTHER = (r"\s(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|"
          + _LOCAL + ")" + _END)
# Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Kinds in order of preference, each with its pattern.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "date": _EDGE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})" + _END,
    "ip": _EDGE + r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?![0-9A-Za-z]|\.[0-9])",
    "phone": r"(?<![0-9A-Za-z+])(?:(?:\+[0-9]{1,3}[ .-]?)?" + _LOCAL + _END + r"|\+[0-9](?:(?!" + _OTHER + r")[ ()./-]{0,3}[0-9]){7,14}" + _END + ")",
    "social": _EDGE + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END,
    "card": _EDGE + r"[0-9](?:[ -]?[0-9]){12,18}" + _END,
    "access_key": _EDGE + r"AKIA[0-9A-Z]{16}" + _END,
    "secret": r"(?<=(?i:token|password|passwd|pwd|secret|key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[0-9A-Za-z+/_-]{12,}",
}
PATTERN = "|".join(KINDS.values())


def number_of(text: Column) -> Column:
    return text.cast("long")


def draw(key: Column, *parts: Column) -> Column:
    """A keyed number below 2**60."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: Column, tweak: Column, inverse: bool = False) -> Column:
    """A permutation of the pairs below ``sizes``, as a struct (left, right)."""
    a, b = sizes
    sign = -1 if inverse else 1

    def step(x: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(F.pmod(x.left + sign * (draw(key, tweak, i, x.right) % a), a).alias("left"), x.right.alias("right"))
                      ).otherwise(F.struct(x.left.alias("left"), F.pmod(x.right + sign * (draw(key, tweak, i, x.left) % b), b).alias("right")))

    turns = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(i) for i in turns]), F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), step)


def permute_digits(digits: Column, key: Column, tweak: Column, inverse: bool = False) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest))
    tweak = F.concat_ws("|", tweak, F.length(digits))
    pair = feistel(number_of(F.substring(digits, F.lit(1), half)), number_of(F.substring(digits, half + 1, rest)), sizes, key, tweak, inverse)
    return F.transform(F.array(pair), lambda x: F.concat(F.lpad(x.left.cast("string"), half, "0"), F.lpad(x.right.cast("string"), rest, "0")))[0]


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    return F.aggregate(F.split(form, ""), F.struct(F.lit(0).alias("n"), F.lit("").alias("out")),
                       lambda x, c: F.when(c.rlike("[0-9]"), F.struct((x.n + 1).alias("n"), F.concat(x.out, F.substring(digits, x.n + 1, F.lit(1))).alias("out"))
                                           ).otherwise(F.struct(x.n.alias("n"), F.concat(x.out, c).alias("out"))), lambda x: x.out)


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a number's digits, the last one counted once."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        (2 * c.cast("int")) % 10 + F.floor(c.cast("int") / 5).cast("int"))), F.lit(0), lambda a, b: a + b)


def card(text: Column, key: Column, inverse: bool) -> Column:
    """Keeps the first digit and a valid check digit; a number without one is no card's and stays."""
    digits = digits_of(text)
    first, inner = F.substring(digits, 1, 1), F.substring(digits, F.lit(2), F.length(digits) - 2)
    body = F.concat(first, permute_digits(inner, key, F.concat(F.lit("card"), first), inverse))
    last = F.pmod(-check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(check_sum(digits) % 10 == 0, fill(text, F.concat(body, last))).otherwise(text)


def phone(text: Column, key: Column, inverse: bool) -> Column:
    """Keeps the country code of an international number; all other digits change."""
    digits = digits_of(text)
    kept = F.when(text.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))).otherwise(0)
    rest = permute_digits(F.substring(digits, kept + 1, F.length(digits)), key, F.lit("phone"), inverse)
    return fill(text, F.concat(F.substring(digits, F.lit(1), kept), rest))


def ip(text: Column, key: Column, inverse: bool) -> Column:
    part = [number_of(F.split_part(text, F.lit("."), F.lit(i))) for i in (1, 2, 3, 4)]
    pair = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)), key, F.lit("ip"), inverse)
    return F.transform(F.array(pair), lambda x: F.concat_ws(".", *[F.floor(v / 256) if high else v % 256 for v in (x.left, x.right) for high in (True, False)]))[0]


def late_days_before(month: Column) -> Column:
    """How many days after the 12th of their month lie before a month, counted from the first one."""
    first = F.lit(FIRST_DAY).cast("date")
    return F.datediff(F.add_months(first, month.cast("int")), first) - 12 * month


def date(text: Column, key: Column, inverse: bool) -> Column:
    """Another day between 1800 and 2199; other years and impossible dates stay as they are.

    Dates without a dash are read day first, or month first where that is impossible. The latter get
    days after the 12th, so their pseudonyms are read month first too.
    """
    start = F.lit(FIRST_DAY).cast("date")
    one, two, year, mark = F.substring(text, 1, 2), F.substring(text, 4, 2), F.substring(text, 7, 4), F.substring(text, 3, 1)

    def moved(number: Column, halves: tuple[int, int], tweak: str) -> Column:
        a, b = halves
        pair = feistel(F.floor(number / b), number % b, (F.lit(a), F.lit(b)), key, F.lit(tweak), inverse)
        return F.transform(F.array(pair), lambda x: (x.left * b + x.right).cast("int"))[0]

    day = F.datediff(F.when(text.contains("-"), text).otherwise(F.concat_ws("-", year, two, one)).try_cast("date"), start)
    new = F.transform(F.array(moved(day, DAY_HALVES, "date")), lambda n: F.date_add(start, n))
    day_first = F.transform(new, lambda d: F.when(text.contains("-"), F.date_format(d, "yyyy-MM-dd")).otherwise(
        F.concat(F.date_format(d, "dd"), mark, F.date_format(d, "MM"), mark, F.date_format(d, "yyyy"))))[0]

    us_day = F.datediff(F.concat_ws("-", year, one, two).try_cast("date"), start)
    month = 12 * (number_of(year) - 1800) + number_of(one) - 1
    late = F.transform(F.array(moved(us_day - 12 * (month + 1), LATE_DAY_HALVES, "late date")), lambda n: F.struct(
        n.alias("n"), F.floor(n * 4800 / (LATE_DAY_HALVES[0] * LATE_DAY_HALVES[1])).alias("about")))
    # Months differ by few days, so the month is the estimated one or one beside it.
    late = F.transform(late, lambda x: F.struct(x.n.alias("n"), (
        x.about - 1 + (x.n >= late_days_before(x.about)).cast("int") + (x.n >= late_days_before(x.about + 1)).cast("int")).alias("month")))
    month_first = F.transform(late, lambda x: F.concat(
        F.lpad((x.month % 12 + 1).cast("string"), 2, "0"), mark, (x.n - late_days_before(x.month) + 13).cast("string"), mark,
        (F.floor(x.month / 12) + 1800).cast("string")))[0]
    return F.when(day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), day_first).when(
        ~text.contains("-") & day.isNull() & us_day.isNotNull() & number_of(year).between(1800, 2199), month_first).otherwise(text)


def pseudonym(text: Column, kind: Column, key: Column, inverse: bool = False) -> Column:
    """The pseudonym of one match. Mail addresses and secrets have one-way pseudonyms, which stay as they are in the inverse."""
    def one_way(new: Column) -> Column:
        return text if inverse else new

    def code(size: int) -> Column:
        return F.substring(F.sha2(F.concat_ws("|", key, kind, F.lower(text) if size == 12 else text), 256), 1, size)

    return (F.when(kind == "email", one_way(F.concat(F.lit("u"), code(12), F.lit("@mail.invalid"))))
            .when(kind == "date", date(text, key, inverse))
            .when(kind == "ip", ip(text, key, inverse))
            .when(kind == "phone", phone(text, key, inverse))
            .when(kind == "social", fill(text, permute_digits(digits_of(text), key, F.lit("social"), inverse)))
            .when(kind == "card", card(text, key, inverse))
            .when(kind == "access_key", one_way(F.concat(F.lit("AKIA"), F.upper(code(16)))))
            .otherwise(one_way(F.rpad(code(64), F.least(F.length(text), F.lit(64)), "0"))))


def kind_of(text: Column) -> Column:
    """The kind of a match; what stands alone and fits no other kind is a secret."""
    kind = F.lit("secret")
    for name, pattern in reversed([x for x in KINDS.items() if x[0] != "secret"]):
        kind = F.when(text.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def pseudonymize(docs: DataFrame, key: str, text: str = "text", inverse: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in the text, and ``replaced``: how many values of each kind changed.

    Texts without such values stay as they are, and so do nulls. With ``inverse``, numbers and
    dates are mapped back by the same key. The key is read from a table of one row, which keeps it out of
    query plans and event logs.
    """
    body, found, secret = F.col(text), free_name("found", docs), free_name("secret", docs)
    docs = docs.withColumn(secret, docs.sparkSession.createDataFrame(pa.table({"key": [key]})).scalar())
    some = body.rlike("[0-9@]") | body.rlike("(?i)(?:token|pass|pwd|secret|key)")
    docs = docs.drop("replaced").withColumn(found, F.when(some, F.regexp_extract_all(body, F.lit(PATTERN), F.lit(0))))
    docs = docs.withColumn(found, F.when(F.size(found) > 0, F.transform(found, lambda m: F.struct(m.alias("value"), kind_of(m).alias("kind")))))
    docs = docs.withColumn(found, F.transform(found, lambda m: F.struct(
        m["value"].alias("value"), m["kind"].alias("kind"), pseudonym(m["value"], m["kind"], F.col(secret), inverse).alias("new"))))
    pieces = F.zip_with(F.split(body, PATTERN, -1), found, lambda before, m: F.concat(before, F.coalesce(m["new"], F.lit(""))))
    kinds = F.transform(F.filter(found, lambda m: m["new"] != m["value"]), lambda m: m["kind"])
    counts = F.map_from_entries(F.transform(F.array_sort(F.array_distinct(kinds)), lambda k: F.struct(k, F.size(F.filter(kinds, lambda x: x == k)))))
    return (docs.withColumn(text, F.when(F.col(found).isNotNull(), F.array_join(pieces, "")).otherwise(body))
            .withColumn("replaced", F.coalesce(counts, F.expr("cast(map() as map<string,int>)"))).drop(found, secret))
