"""Licence detection with ordered signature rules, as plain column expressions.

Texts without any gate word are only counted. In the others, each rule whose keyword occurs is
matched, and a match that lies inside one of a higher priority is dropped, so "GNU General
Public License, version 3" gives the version's label and not also that of the bare name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.license_rules import Rule, names_licence, rules
from ledgerlake.llm.texts import free_name

# Phrases that are always reported, wherever their words stand one after another.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Elements that a list takes before the next list begins.
BLOCK = 256
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def count_words(text: Column) -> Column:
    """Runs of anything but separators; what stands before a leading or after a closing separator is none."""
    return F.aggregate(F.array(F.split(text, f"{SEPARATORS}+", -1)), F.lit(0).cast("long"), lambda n, x: (
        F.size(x) - (x[0] == "").cast("int") - ((F.size(x) > 1) & (F.element_at(x, -1) == "")).cast("int")).cast("long"))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def running(items: Column, carry: Column, step: Callable[[Column, Column], Column], found: str) -> Column:
    """What ``step`` adds to ``found`` over all items, in order; it maps the last (carry, found) and an item to the next.

    ``found`` is the type of an added element. Lists grow within blocks, so that long ones are not copied for every item.
    """
    none = F.expr(f"cast(array() as array<{found}>)")

    def blocks(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / BLOCK).cast("int")), lambda n: F.slice(x, n * BLOCK + 1, F.lit(BLOCK)))

    # The items are bound to a name first: an expression inside a lambda is worked out for every element.
    return F.aggregate(
        F.flatten(F.transform(F.array(items), lambda x: F.when(F.size(x) > 0, blocks(x)).otherwise(F.array(x)))),
        F.struct(carry.alias("carry"), F.expr(f"cast(array() as array<array<{found}>>)").alias("found")),
        lambda done, block: F.aggregate(
            block, F.struct(done.carry.alias("carry"), none.alias("found")), step,
            lambda part: F.struct(part.carry.alias("carry"), F.concat(done.found, F.array(part.found)).alias("found"))),
        lambda done: F.flatten(done.found))


def places(text: Column, pattern: Column) -> Column:
    """(first, last) word of every match of a pattern in normalised text."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda before, match: F.struct(spaces(before).alias("before"), spaces(match).alias("inside")))
    # Each space of the normalised text stands before a word, so spaces count words.
    return running(
        F.filter(pieces, lambda x: x.inside.isNotNull()), F.lit(-1),
        lambda done, x: F.struct(
            (done.carry + x.before + x.inside).alias("carry"),
            F.concat(done.found, F.array(F.struct(
                (done.carry + x.before).alias("first"), (done.carry + x.before + x.inside).alias("last")))).alias("found")),
        "struct<first:int,last:int>")


def strongest(detections: Column) -> Column:
    """Detections in text order, without those inside another of a higher priority, or of the same one if that is longer or earlier in the table."""
    # In this order, whatever may hide a detection stands before it.
    ordered = F.transform(F.array_sort(F.transform(detections, lambda x: F.struct(
        x.first.alias("first"), (-x.last).alias("end"), (-x.priority).alias("rank"), x.rule.alias("rule"), x.label.alias("label")))),
        lambda x: F.struct(x.first.alias("first"), (-x.end).alias("last"), (-x.rank).alias("priority"), x.label.alias("label")))
    return running(
        ordered, F.expr("cast(array() as array<struct<last:int,priority:int>>)"),
        lambda done, x: F.struct(
            F.concat(F.filter(done.carry, lambda y: y.last >= x.first), F.array(F.struct(x.last.alias("last"), x.priority.alias("priority")))).alias("carry"),
            F.when(F.exists(done.carry, lambda y: (y.last >= x.last) & (y.priority >= x.priority)), done.found)
            .otherwise(F.concat(done.found, F.array(x))).alias("found")),
        "struct<first:int,last:int,priority:int,label:string>")


def scan_licenses(docs: DataFrame, signatures: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``base`` and ``detections``.

    ``base`` lists (first, last, label) for every place of a base phrase; ``detections`` lists
    (first, last, priority, label) for rule matches that no stronger one contains. Words are runs
    of letters and digits, counted from 0. A null or empty text has no words and no detections.
    """
    signatures = rules() if signatures is None else signatures
    # Most patterns need "licen"; the keywords of the others have to stand as whole words.
    gates = sorted({r.keyword for r in signatures if not names_licence(r.pattern)} | {p.split()[0] for p in BASE_PHRASES if "licen" not in p})
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(f" {r.keyword}").alias("keyword"), F.lit(r.priority).alias("priority"),
                               F.lit(n).alias("rule"), F.lit(r.pattern).alias("pattern")) for n, r in enumerate(signatures)])
    phrases = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f"(?<= ){phrase}(?= )").alias("pattern"))
                        for phrase, label in BASE_PHRASES.items()])
    body, name = F.coalesce(F.col(text), F.lit("")), free_name("normal_text", docs)
    gate = rf"licen|(?:^|{SEPARATORS})(?:{'|'.join(gates)})(?:{SEPARATORS}|\z)"
    docs = docs.drop("n_words", "base", "detections").withColumn("n_words", count_words(body))
    docs = docs.withColumn(name, F.when(
        F.lower(body).rlike(gate), F.concat(F.lit(" "), F.regexp_replace(F.lower(body), rf"^{SEPARATORS}+|{SEPARATORS}+\z", ""), F.lit(" "))))
    docs = docs.withColumn(name, F.regexp_replace(name, f"{SEPARATORS}+", " "))
    normal = F.col(name)
    base = F.flatten(F.transform(phrases, lambda p: F.transform(
        places(normal, p.pattern), lambda x: F.struct(x.first.alias("first"), x.last.alias("last"), p.label.alias("label")))))
    found = F.flatten(F.transform(F.filter(table, lambda r: F.contains(normal, r.keyword)), lambda r: F.transform(
        places(normal, r.pattern), lambda x: F.struct(
            x.first.alias("first"), x.last.alias("last"), r.priority.alias("priority"), r.label.alias("label"), r.rule.alias("rule")))))
    docs = docs.withColumn("base", F.when(normal.isNotNull(), base)).withColumn("detections", F.when(normal.isNotNull(), found))

    none = {c: F.expr(f"cast(array() as array<struct<{t}>>)") for c, t in (
        ("base", "first:int,last:int,label:string"), ("detections", "first:int,last:int,priority:int,label:string"))}
    return docs.withColumn("base", F.coalesce("base", none["base"])).withColumn("detections", F.coalesce(
        strongest(F.col("detections")), none["detections"])).drop(name)
