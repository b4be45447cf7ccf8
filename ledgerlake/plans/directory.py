"""Participant-directory search pages landed as JSON, flattened to one row per tax id.

Each page is parsed once into a variant; matches are exploded with their
position, so bad pages and bad matches are quarantined with a stable reason
and a re-run of a page yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import allow_repeated_keys, parse_json
from ledgerlake.sources.landed import DIRECTORY_PAGES, landed_under

TAX_ID_SCHEME = "0151:"


def _v(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _s(v: Column, path: str = "$") -> Column:
    return F.coalesce(F.try_variant_get(v, path, "string"), F.lit(""))


def _items(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def parse_pages(landed: DataFrame) -> DataFrame:
    pages = landed_under(allow_repeated_keys(landed), DIRECTORY_PAGES)
    return pages.select("path", "body", parse_json(F.col("body")).alias("page"))


def page_matches(pages: DataFrame, scheme: str = TAX_ID_SCHEME) -> DataFrame:
    """Matches of valid pages whose participant id uses ``scheme``, with ``match_index``."""
    m = pages.where(F.col("page").isNotNull()).select(
        "path", F.posexplode(_items(F.col("page"), "$.matches")).alias("match_index", "m"))
    pid = F.try_variant_get(F.col("m"), "$.participantID.value", "string")
    return m.where(F.coalesce(pid.startswith(scheme), F.lit(False))).withColumn("_pid", pid).withColumn(
        "_entities", _items(F.col("m"), "$.entities"))


def directory_flatten(matches: DataFrame, scheme: str = TAX_ID_SCHEME) -> DataFrame:
    """Eight text columns from each kept match's first entity and its first name; missing is ''."""
    ok = matches.where(F.size("_entities") > 0)
    e = F.get(F.col("_entities"), 0)
    name = _v(e, "$.name[0]")
    idents = F.transform(_items(e, "$.identifiers"), lambda i: F.concat(_s(i, "$.scheme"), F.lit(":"), _s(i, "$.value")))
    doc_types = F.transform(_items(F.col("m"), "$.docTypes"), lambda d: _s(d, "$.value"))
    tax_id = F.split_part(F.substring(F.col("_pid"), len(scheme) + 1, 1 << 30), F.lit(":"), F.lit(1))
    return ok.select(
        tax_id.alias("abn"), _s(name, "$.name").alias("entity_name"), _s(name, "$.language").alias("language"),
        _s(e, "$.countryCode").alias("country"), _s(e, "$.regDate").alias("registered_on"),
        _s(e, "$.geoInfo").alias("geo_info"), F.array_join(idents, "; ").alias("identifiers"),
        F.array_join(doc_types, "; ").alias("document_types"))


def directory_quarantine(pages: DataFrame, matches: DataFrame) -> DataFrame:
    bad_pages = pages.where(F.col("page").isNull()).select(
        "path", F.lit(None).cast("int").alias("match_index"), F.lit("invalid_json").alias("reason"),
        F.col("body").alias("original"))
    bad_matches = matches.where(F.size("_entities") == 0).select(
        "path", F.col("match_index").cast("int"), F.lit("no_entities").alias("reason"),
        F.to_json(F.col("m")).alias("original"))
    return bad_pages.unionByName(bad_matches)
