"""Business-register XML extracts.

Full-layout files are cut into records on the closing tag with one regular
expression, and each record is parsed on its own with ``from_xml``. A
malformed record is quarantined verbatim and its neighbours survive. Of the
summary layout only files that are well-formed as a whole count, so their
records are cut by the rules of XML: by real tags, and not by text that looks
like one in a comment, a CDATA section or the name of another element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import html_escape
from ledgerlake.sources.landed import REGISTER_FULL, REGISTER_SUMMARY, landed_under

# One record: from '<ABR' through the next '</ABR>', or to the end of a cut-off body.
RECORD_PATTERN = r"(?s)<ABR.*?(?:</ABR>|\z)"
# What may hold any text without being markup. CDATA sections are kept, as the first group.
NOT_MARKUP = r"(?s)<!--.*?-->|<\?.*?\?>|(<!\[CDATA\[.*?\]\]>)"
# One ABR element of markup freed of the above: '<ABR .../>', or from its start tag through its end tag.
ELEMENT_PATTERN = r"""(?s)<ABR(?:[\s/](?:[^"'<>]++|"[^"]*+"|'[^']*+')*+)?(?:(?<=/)>|>.*?</ABR\s*>)"""
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "ignoreSurroundingSpaces": "false",
               "attributePrefix": "_", "valueTag": "_VALUE"}

# Repeatable children are arrays so the first occurrence can be taken.
FULL_RECORD_SCHEMA = (
    "_recordLastUpdatedDate string, "
    "ABN array<struct<_VALUE string, _status string, _ABNStatusFromDate string>>, "
    "EntityType array<struct<EntityTypeInd array<string>, EntityTypeText array<string>>>, "
    "MainEntity array<struct<NonIndividualName array<struct<_VALUE string, _type string, NonIndividualNameText array<string>>>, "
    "BusinessAddress array<struct<AddressDetails array<struct<State array<string>, Postcode array<string>>>>>>>, "
    "LegalEntity array<struct<IndividualName array<struct<NameTitle array<string>, GivenName array<string>, FamilyName array<string>>>>>, "
    "ASICNumber array<struct<_VALUE string, _ASICNumberType string>>, "
    "GST array<struct<_VALUE string, _status string, _GSTStatusFromDate string>>, "
    "DGR array<struct<_VALUE string, _DGRStatusFromDate string>>, "
    "OtherEntity array<struct<NonIndividualName array<struct<NonIndividualNameText array<string>>>>>, "
    "BusinessName array<struct<OrganisationName array<string>>>")

SUMMARY_RECORD_SCHEMA = (
    "ABN array<string>, EntityType array<struct<EntityTypeText array<string>>>, MainEntity array<struct<LegalName array<string>>>, "
    "GST array<struct<GSTStatus array<string>, GSTRegistrationDate array<string>>>")


def wrapped(text: Column, schema: str) -> Column:
    """Text parsed inside an element of its own, so that nothing before or after it is overlooked."""
    return F.from_xml(F.concat(F.lit("<w>"), text, F.lit("</w>")), f"ABR array<struct<{schema}>>, _corrupt string", XML_OPTIONS)


def plain_markup(xml: Column) -> Column:
    """A document without comments and instructions, its CDATA sections written as escaped text."""
    xml = F.regexp_replace(xml, NOT_MARKUP, "$1")
    end = F.lit("]]>")

    def escaped(part: Column, k: Column) -> Column:
        size = F.instr(part, "]]>")
        return F.when(k == 0, part).otherwise(F.concat(html_escape(F.split_part(part, end, F.lit(1))), F.substring(part, size + 3, F.length(part))))

    return F.when(xml.contains("<![CDATA["), F.array_join(F.transform(F.split(xml, r"<!\[CDATA\["), escaped), "")).otherwise(xml)


def split_records(files: DataFrame) -> DataFrame:
    """One row per record text with its 1-based ``record_index`` in the file."""
    recs = files.select("path", F.posexplode(F.regexp_extract_all("body", F.lit(RECORD_PATTERN), 0))
                        .alias("_i", "raw"))
    return recs.select("path", (F.col("_i") + 1).cast("int").alias("record_index"), "raw")


def parse_records(records: DataFrame) -> DataFrame:
    """Adds the parsed record ``r`` and ``good`` (well-formed on its own)."""
    parsed = records.withColumn("w", wrapped(F.col("raw"), FULL_RECORD_SCHEMA))
    good = F.col("w").isNotNull() & F.col("w._corrupt").isNull() & F.col("raw").endswith("</ABR>") & (F.size("w.ABR") == 1)
    return parsed.withColumn("good", F.coalesce(good, F.lit(False))).withColumn("r", F.get("w.ABR", F.lit(0))).drop("w")


def full_records(landed: DataFrame) -> DataFrame:
    return parse_records(split_records(landed_under(landed, REGISTER_FULL)))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _text(c: Column) -> Column:
    """Missing or empty element text is NULL; other text is kept untrimmed."""
    return F.nullif(c, F.lit(""))


def _present(arrays: Column) -> Column:
    """The lists that are there; one missing list would make a flattened whole missing."""
    return F.filter(arrays, lambda a: a.isNotNull())


def _joined(texts: Column) -> Column:
    kept = F.filter(texts, lambda t: t.isNotNull() & (t != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, "; "))


FLAT_COLUMNS = ["abn", "abn_status", "abn_from", "abr_last_updated", "entity_type_code", "entity_type_label",
                "legal_name", "legal_name_type", "state", "postcode", "given_name", "family_name", "name_title",
                "asic_number", "asic_number_type", "gst_status", "gst_from", "dgr_from", "trading_names",
                "business_names"]


def register_flatten(records: DataFrame) -> DataFrame:
    """Twenty columns per good full-layout record, tagged by source path."""
    return flatten_all(records).where("good").select("path", *FLAT_COLUMNS)


def flatten_all(records: DataFrame) -> DataFrame:
    """Every record with its position, raw text, ``good`` flag and the twenty columns (NULL when bad)."""
    r = F.col("r")
    abn = _first(r["ABN"])
    main = _first(r["MainEntity"])
    name = _first(main["NonIndividualName"])
    addr = _first(_first(main["BusinessAddress"])["AddressDetails"])
    person = _first(_first(r["LegalEntity"])["IndividualName"])
    asic = _first(r["ASICNumber"])
    gst = _first(r["GST"])
    etype = _first(r["EntityType"])
    trading = F.transform(r["OtherEntity"], lambda o: F.flatten(_present(o["NonIndividualName"]["NonIndividualNameText"])))
    business = F.transform(r["BusinessName"], lambda b: b["OrganisationName"])
    return records.select(
        *[c for c in records.columns if c != "r"],
        _text(abn["_VALUE"]).alias("abn"), _text(abn["_status"]).alias("abn_status"),
        _text(abn["_ABNStatusFromDate"]).alias("abn_from"), _text(r["_recordLastUpdatedDate"]).alias("abr_last_updated"),
        _text(_first(etype["EntityTypeInd"])).alias("entity_type_code"), _text(_first(etype["EntityTypeText"])).alias("entity_type_label"),
        _text(_first(name["NonIndividualNameText"])).alias("legal_name"), _text(name["_type"]).alias("legal_name_type"),
        _text(_first(addr["State"])).alias("state"), _text(_first(addr["Postcode"])).alias("postcode"),
        _text(_first(person["GivenName"])).alias("given_name"), _text(_first(person["FamilyName"])).alias("family_name"),
        _text(_first(person["NameTitle"])).alias("name_title"),
        _text(asic["_VALUE"]).alias("asic_number"), _text(asic["_ASICNumberType"]).alias("asic_number_type"),
        _text(gst["_status"]).alias("gst_status"), _text(gst["_GSTStatusFromDate"]).alias("gst_from"),
        _text(_first(r["DGR"])["_DGRStatusFromDate"]).alias("dgr_from"),
        _joined(F.flatten(_present(trading))).alias("trading_names"), _joined(F.flatten(_present(business))).alias("business_names"))


def register_quarantine(records: DataFrame) -> DataFrame:
    return records.where(~F.col("good")).select("path", "record_index", "raw")


def register_file_counts(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Good and bad records per full-layout file, files without records included."""
    files = landed_under(landed, REGISTER_FULL).select("path")
    counts = records.groupBy("path").agg(F.count_if("good").alias("good_records"),
                                         F.count_if(~F.col("good")).alias("bad_records"))
    return files.join(counts, "path", "left").select(
        "path", F.coalesce("good_records", F.lit(0)).cast("bigint").alias("good_records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"))


def summary_files(landed: DataFrame) -> DataFrame:
    """Summary-layout files; ``well_formed`` is false for a file to skip: it has to hold one root element and no more."""
    files = landed_under(landed, REGISTER_SUMMARY)
    body = F.regexp_replace("body", r"^\uFEFF?\s*<\?xml[^>]*\?>", "")
    parsed = files.select("path", "body", F.concat(F.lit("<w>"), body, F.lit("</w>")).alias("w"), wrapped(body, SUMMARY_RECORD_SCHEMA).alias("doc"))
    whole = F.col("doc").isNotNull() & F.col("doc._corrupt").isNull()
    alone = (F.xpath_int("w", F.lit("count(/w/*)")) == 1) & (F.trim(F.xpath_string("w", F.lit("normalize-space(/w/text())"))) == "")
    return parsed.select("path", "body", F.when(whole, alone).otherwise(F.lit(False)).alias("well_formed"))


def register_summary(files: DataFrame) -> DataFrame:
    """Five summary fields per ABR element of every well-formed file, at any depth but not inside each other; missing is ''."""
    raw = F.explode(F.regexp_extract_all(plain_markup(F.col("body")), F.lit(ELEMENT_PATTERN), F.lit(0)))
    recs = files.where("well_formed").select("path", raw.alias("raw")).select(
        F.get(wrapped(F.col("raw"), SUMMARY_RECORD_SCHEMA)["ABR"], 0).alias("a"))
    blank = lambda c: F.coalesce(_first(c), F.lit(""))
    entity, main, gst = [_first(F.col(f"a.{c}")) for c in ("EntityType", "MainEntity", "GST")]
    return recs.select(
        blank(F.col("a.ABN")).alias("abn"), blank(entity["EntityTypeText"]).alias("entity_type"),
        blank(main["LegalName"]).alias("legal_name"), blank(gst["GSTStatus"]).alias("gst_status"),
        blank(gst["GSTRegistrationDate"]).alias("gst_registration_date"))


def skipped_files(files: DataFrame) -> DataFrame:
    return files.where(~F.col("well_formed")).select("path")
