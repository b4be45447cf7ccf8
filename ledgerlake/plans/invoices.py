"""Invoice messages: tax coding, quarantine, and supplier-invoice request mapping.

Messages are parsed once into Spark's VARIANT type. Variants keep the
difference between an absent key (SQL NULL) and a JSON null (a variant
null) and give typed access to nested values, so every rule is a column
expression and one message never leaves the task that read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import allow_repeated_keys, lookup_code, parse_json
from ledgerlake.sources.landed import INVOICE_MESSAGES, landed_under

# Tax code by buyer country and whole tax percent; anything else is UNKNOWN.
TAX_CODES = {
    "AU": {"10": "AUS_GST_10", "0": "AUS_GST_0"},
    "NZ": {"15": "NZL_GST_15", "0": "NZL_GST_0"},
}
UNKNOWN_TAX_CODE = "UNKNOWN"
DEFAULT_COUNTRY = "AU"
PROCESSING_ERROR = "Failed to process input JSON"
INVOICE = "$.voucher_id_ocr_data_scan_response.Invoice"
# Keys that must be objects when present, outermost first.
OBJECT_PATH = ["$.voucher_id_ocr_data_scan_response", INVOICE, f"{INVOICE}.AccountingCustomerParty",
               f"{INVOICE}.AccountingCustomerParty.Party", f"{INVOICE}.AccountingCustomerParty.Party.PostalAddress",
               f"{INVOICE}.AccountingCustomerParty.Party.PostalAddress.Country"]
COUNTRY_CODE = f"{INVOICE}.AccountingCustomerParty.Party.PostalAddress.Country.IdentificationCode"
# Text that Python's float() reads as a finite number.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def vget(v: Column, path: str = "$") -> Column:
    """Nested value as a variant: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_number(v: Column) -> Column:
    """A JSON number or numeric text as double; NULL otherwise."""
    kind = variant_kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "STRING", F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double")))
            .when(kind.isin("OBJECT", "VOID", "BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None))
            .otherwise(F.try_variant_get(v, "$", "double")))


def normalize_percent(x: Column) -> Column:
    """Whole-percent text, rounded half away from zero; '0' when missing or unparseable."""
    return F.coalesce(F.round(x, 0).try_cast("decimal(38,0)").cast("string"), F.lit("0"))


def tax_code(country: Column, percent: Column) -> Column:
    return lookup_code(country, percent, TAX_CODES, UNKNOWN_TAX_CODE)


def parse_messages(landed: DataFrame) -> DataFrame:
    """Invoice-message files with the parsed body ``msg`` (NULL when not valid JSON)."""
    messages = landed_under(allow_repeated_keys(landed), INVOICE_MESSAGES)
    return messages.select("path", "landed_at", "body", parse_json(F.col("body")).alias("msg"))


def _structure_error(msg: Column) -> Column:
    bad_level = F.lit(False)
    for path in OBJECT_PATH:
        x = vget(msg, path)
        bad_level = bad_level | (x.isNotNull() & ~is_object(x))
    items = vget(msg, "$.line_items")
    elems = F.try_variant_get(msg, "$.line_items", "array<variant>")
    bad_items = items.isNotNull() & (~is_array(items) | F.exists(elems, lambda e: ~is_object(e)))
    return ~is_object(msg) | bad_level | bad_items


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a usable message, else invalid_json or invalid_structure."""
    msg = F.col("msg")
    reason = F.when(msg.isNull(), "invalid_json").when(_structure_error(msg), "invalid_structure")
    return messages.withColumn("reason", reason)


def quarantine_invalid(classified: DataFrame) -> DataFrame:
    """Messages that cannot be enriched, kept verbatim with a stable reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "path", "reason", F.lit(PROCESSING_ERROR).alias("error"), F.col("body").alias("original_data"))


def _header_percent(msg: Column) -> Column:
    """Percent of the first tax subtotal; the totals-based fallback when navigation fails."""
    total = vget(msg, f"{INVOICE}.TaxTotal")
    sub = vget(msg, f"{INVOICE}.TaxTotal.TaxSubtotal")
    first = F.when(is_array(sub), vget(sub, "$[0]")).otherwise(sub)
    category = vget(first, "$.TaxCategory")
    fails = ((total.isNotNull() & ~is_object(total))
             | (sub.isNotNull() & ~is_object(sub) & ~is_array(sub))
             | (is_array(sub) & (first.isNull() | ~is_object(first)))
             | (first.isNotNull() & is_object(first) & category.isNotNull() & ~is_object(category)))
    structured = normalize_percent(as_number(vget(category, "$.Percent")))
    subtotal = F.coalesce(as_number(vget(msg, "$.voucher_id_new_subtotal")),
                          F.when(vget(msg, "$.voucher_id_new_subtotal").isNull(), F.lit(0.0)))
    tax = F.coalesce(as_number(vget(msg, "$.voucher_id_new_tax")),
                     F.when(vget(msg, "$.voucher_id_new_tax").isNull(), F.lit(0.0)))
    derived = F.when(tax.isNotNull() & (subtotal > 0), normalize_percent((tax / subtotal) * F.lit(100.0))) \
               .otherwise(F.lit("0"))
    return F.when(fails, derived).otherwise(structured)


def _country(msg: Column) -> Column:
    code = vget(msg, COUNTRY_CODE)
    return F.when(code.isNull(), F.lit(DEFAULT_COUNTRY)).otherwise(F.try_variant_get(code, "$", "string"))


def enrich(messages: DataFrame) -> DataFrame:
    """Usable messages with header country, percent and code, and per-line percents and codes."""
    good = classify_messages(messages).where(F.col("reason").isNull())
    msg = F.col("msg")
    items = F.coalesce(F.try_variant_get(msg, "$.line_items", "array<variant>"), F.array().cast("array<variant>"))
    rows = good.select("path", "landed_at", "body", "msg",
                       _country(msg).alias("header_country_code"), _header_percent(msg).alias("header_tax_percent"))
    rows = rows.withColumn("header_tax_code", tax_code(F.col("header_country_code"), F.col("header_tax_percent")))
    pcts = F.transform(items, lambda e: normalize_percent(as_number(vget(e, "$.tax_percent"))))
    rows = rows.withColumn("line_tax_percents", pcts)
    return rows.withColumn("line_tax_codes", F.transform(
        "line_tax_percents", lambda p: tax_code(F.col("header_country_code"), p)))


def header_rows(enriched: DataFrame) -> DataFrame:
    return enriched.select("path", "header_country_code", "header_tax_percent", "header_tax_code")


def line_rows(enriched: DataFrame) -> DataFrame:
    z = F.arrays_zip(F.col("line_tax_percents").alias("p"), F.col("line_tax_codes").alias("c"))
    return enriched.select("path", F.posexplode(z).alias("line_index", "z")).select(
        "path", F.col("line_index").cast("int"), F.col("z.p").alias("line_tax_percent"),
        F.col("z.c").alias("line_tax_code"))


def enrichment_rows(enriched: DataFrame) -> DataFrame:
    return enriched.select("path", "header_country_code", "header_tax_percent", "header_tax_code",
                           "line_tax_percents", "line_tax_codes")


HEADER_KEYS = ("header_country_code", "header_tax_percent", "header_tax_code")
LINE_KEYS = ("line_tax_percent", "line_tax_code")


def enriched_json_column() -> Column:
    """The original message with the header fields added at top level and line fields on each line."""
    msg = F.col("msg")
    top = F.map_filter(F.try_variant_get(msg, "$", "map<string,variant>"),
                       lambda k, v: ~k.isin(*HEADER_KEYS, "line_items"))
    lines = F.try_variant_get(msg, "$.line_items", "array<map<string,variant>>")
    new_lines = F.transform(lines, lambda m, i: F.map_concat(
        F.map_filter(m, lambda k, v: ~k.isin(*LINE_KEYS)),
        F.create_map(F.lit("line_tax_percent"), F.element_at("line_tax_percents", i + 1).cast("variant"),
                     F.lit("line_tax_code"), F.element_at("line_tax_codes", i + 1).cast("variant"))))
    header = F.create_map(*[x for k in HEADER_KEYS for x in (F.lit(k), F.col(k).cast("variant"))])
    with_header = F.map_concat(top, header)
    full = F.when(lines.isNull(), with_header).otherwise(
        F.map_concat(with_header, F.create_map(F.lit("line_items"), F.to_variant_object(new_lines))))
    return F.to_json(F.to_variant_object(full))


def enriched_json(enriched: DataFrame) -> DataFrame:
    return enriched.select("path", enriched_json_column().alias("enriched_json"))


# ---------------------------------------------------------------- supplier-invoice requests

@dataclass(frozen=True)
class RequestConstants:
    """Fixed values of a supplier-invoice request."""

    auto_complete: str = "1"
    submit: str = "1"
    locked: str = "0"
    comment: str = "Test BP Comment"
    tax_applicability: str = "Purchase_GST"
    tax_option: str = "CALC_TAX_DUE"
    spend_category: str = "SC_046"
    unit_of_measure: str = "EA"
    memo: str = "LineMEmoTest"
    worktags: tuple = ("CC_004", "PD_9003", "LB_04")
    encoding: str = "UTF-8"
    compressed: str = "0"
    sequential_line_order: bool = False


def plain_decimal(text: Column) -> Column:
    """A number's text in its shortest form without an exponent."""
    notation = r"^(-?)(\d+)(?:\.(\d+))?[eE]([+-]?\d+)$"
    sign, whole, fraction, power = [F.regexp_extract(text, notation, k) for k in (1, 2, 3, 4)]
    digits, point = F.concat(whole, fraction), F.length(whole) + power.try_cast("int")
    # The point moves before, behind or within the digits.
    before = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    within = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))
    moved = F.when(point <= 0, before).when(point >= F.length(digits), F.rpad(digits, point, F.lit("0"))).otherwise(within)
    plain = F.when(text.rlike(notation), F.concat(sign, F.regexp_replace(moved, r"^0+(?=\d)", ""))).otherwise(text)
    return F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)


def json_text(v: Column) -> Column:
    """A JSON string as is, a number in its shortest decimal text, NULL for absent or null."""
    text = F.try_variant_get(v, "$", "string")
    kind = variant_kind(v)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return F.when(numeric, plain_decimal(text)).otherwise(text)


def header_fields(c: RequestConstants) -> dict[str, Column]:
    msg = F.col("msg")
    f = lambda k: json_text(vget(msg, f"$.{k}"))
    amount_tax = vget(msg, "$.amount_tax")
    has_tax = amount_tax.isNotNull() & ~F.is_variant_null(amount_tax)
    return {
        "supplier_invoice_number": f("ref"), "company_id": f("source_component_short_name"),
        "supplier_id": f("partner_id_external_source_id"), "invoice_date": f("invoice_date"),
        "invoice_received_date": f("date"), "payment_terms": f("invoice_payment_term_id_name"),
        "auto_complete": F.lit(c.auto_complete), "submit": F.lit(c.submit), "locked": F.lit(c.locked), "comment": F.lit(c.comment),
        "tax_amount": F.when(has_tax, as_number(amount_tax)), "tax_applicability": F.when(has_tax, F.lit(c.tax_applicability)),
        "tax_code": F.when(has_tax, F.col("header_tax_code"))}


def has_content(attachment: Column) -> Column:
    data = vget(attachment, "$.filedata")
    return (variant_kind(data) == "STRING") & (F.try_variant_get(data, "$", "string") != "")


def attachment_fields(attachment: Column, c: RequestConstants) -> dict[str, Column]:
    text = lambda k: F.try_variant_get(attachment, f"$.{k}", "string")
    return {"filename": text("filename"), "content_type": text("mimeCode"), "encoding": F.lit(c.encoding),
            "compressed": F.lit(c.compressed), "file_content": text("filedata")}


def line_fields(line: Column, index: Column, c: RequestConstants) -> dict[str, Column]:
    percent = vget(line, "$.tax_percent")
    has_tax = percent.isNotNull() & ~F.is_variant_null(percent)
    return {
        "line_order": (index + 1).cast("string") if c.sequential_line_order else F.lit("1"),
        "item_description": json_text(vget(line, "$.name")), "quantity": as_number(vget(line, "$.quantity")),
        "unit_cost": as_number(vget(line, "$.voucher_line_id_unit_price")), "extended_amount": as_number(vget(line, "$.price_subtotal")),
        "spend_category": F.lit(c.spend_category), "unit_of_measure": F.lit(c.unit_of_measure), "memo": F.lit(c.memo),
        "worktags": F.array(*[F.lit(w) for w in c.worktags]), "tax_code": F.when(has_tax, F.element_at("line_tax_codes", index + 1)),
        "tax_option": F.when(has_tax, F.lit(c.tax_option)), "tax_applicability": F.when(has_tax, F.lit(c.tax_applicability))}


def named(fields: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in fields.items()]


def supplier_invoice_header(enriched: DataFrame, c: RequestConstants = RequestConstants()) -> DataFrame:
    return enriched.select("path", *named(header_fields(c)))


def supplier_invoice_attachments(enriched: DataFrame, c: RequestConstants = RequestConstants()) -> DataFrame:
    atts = F.try_variant_get(F.col("msg"), "$.attachments", "array<variant>")
    rows = enriched.select("path", F.posexplode(atts).alias("attachment_index", "a")).where(has_content(F.col("a")))
    return rows.select("path", F.col("attachment_index").cast("int"), *named(attachment_fields(F.col("a"), c)))


def supplier_invoice_lines(enriched: DataFrame, c: RequestConstants = RequestConstants()) -> DataFrame:
    items = F.try_variant_get(F.col("msg"), "$.line_items", "array<variant>")
    rows = enriched.select("path", "line_tax_codes", F.posexplode(items).alias("line_index", "l"))
    return rows.select("path", F.col("line_index").cast("int"), *named(line_fields(F.col("l"), F.col("line_index"), c)))


# ---------------------------------------------------------------- submission requests

# The namespace of the purchasing service's requests; its elements and attributes carry this prefix.
NAMESPACE, PREFIX = "urn:com.workday/bsvc", "wd:"
RECOVERABILITY = "Fully_Recoverable"


def _element(**fields: Column) -> Column:
    """An element with these children in order; a child that is NULL is left out."""
    return F.struct(*[x.alias(f"{PREFIX}{name}") for name, x in fields.items()])


def _reference(kind: str, value: Column) -> Column:
    """A reference by one id of the given type, or NULL without a value."""
    typed = F.struct(F.lit(kind).alias(f"_{PREFIX}type"), value.alias("_VALUE"))
    return F.when(value.isNotNull(), _element(ID=typed))


def _decimal_text(x: Column) -> Column:
    return F.regexp_replace(x.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")


def _request_line(x: dict[str, Column]) -> Column:
    taxed = x["tax_code"].isNotNull()
    # The first worktag is a cost centre, the others are organisations.
    worktags = F.transform(x["worktags"], lambda w, i: _element(ID=F.struct(
        F.when(i == 0, "Cost_Center_Reference_ID").otherwise("Organization_Reference_ID").alias(f"_{PREFIX}type"), w.alias("_VALUE"))))
    return _element(
        Line_Order=x["line_order"], Item_Description=x["item_description"],
        Spend_Category_Reference=_reference("Spend_Category_ID", x["spend_category"]), Quantity=_decimal_text(x["quantity"]),
        Unit_of_Measure_Reference=_reference("UN_CEFACT_Common_Code_ID", x["unit_of_measure"]),
        Unit_Cost=_decimal_text(x["unit_cost"]), Extended_Amount=_decimal_text(x["extended_amount"]), Memo=x["memo"],
        Worktags_Reference=worktags, Tax_Applicability_Reference=_reference("Tax_Applicability_ID", x["tax_applicability"]),
        Tax_Code_Reference=_reference("Tax_Code_ID", x["tax_code"]),
        Tax_Rate_Options_Data=F.when(taxed, _element(
            Tax_Recoverability_1_Reference=_reference("Tax_Recoverability_Object_ID", F.lit(RECOVERABILITY)),
            Tax_Option_1_Reference=_reference("Tax_Option_ID", x["tax_option"]))))


def _request(kind: str, c: RequestConstants, version: str, add_only: bool) -> Column:
    """The request document of a message. Adjustments differ from invoices in the names of the outer elements."""
    h, msg = header_fields(c), F.col("msg")
    number = h["supplier_invoice_number"]
    attachments = F.transform(F.filter(F.try_variant_get(msg, "$.attachments", "array<variant>"), has_content), lambda a: F.struct(*[
        x.alias({"filename": f"_{PREFIX}Filename", "encoding": f"_{PREFIX}Encoding", "content_type": f"_{PREFIX}Content_Type",
                 "compressed": f"_{PREFIX}Compressed", "file_content": f"{PREFIX}File_Content"}[name])
        for name, x in attachment_fields(a, c).items()]))
    lines = F.transform(F.try_variant_get(msg, "$.line_items", "array<variant>"), lambda line, i: _request_line(line_fields(line, i, c)))
    tax = F.when(h["tax_code"].isNotNull(), _element(
        Tax_Applicability_Reference=_reference("Tax_Applicability_ID", h["tax_applicability"]),
        Tax_Code_Reference=_reference("Tax_Code_ID", h["tax_code"]),
        Tax_Rate_Data=_element(
            Tax_Rate_Reference=_reference("Tax_Rate_ID", h["tax_code"]), Tax_Amount=_decimal_text(h["tax_amount"]),
            Tax_Recoverability_Reference=_reference("Tax_Recoverability_Object_ID", F.lit(RECOVERABILITY)))))
    data = _element(
        Submit=h["submit"], Suppliers_Invoice_Number=number, Supplier_Invoice_ID=number, Locked_in_Workday=h["locked"], Invoice_Number=number,
        Company_Reference=_reference("Company_Reference_ID", h["company_id"]), Supplier_Reference=_reference("Supplier_ID", h["supplier_id"]),
        Invoice_Date=h["invoice_date"], Invoice_Received_Date=h["invoice_received_date"],
        Payment_Terms_Reference=_reference("Payment_Terms_ID", h["payment_terms"]), Attachment_Data=attachments, Tax_Code_Data=tax,
        Invoice_Line_Replacement_Data=lines)
    name = "Supplier_Invoice_Adjustment" if kind == "adjustment" else "Supplier_Invoice"
    replaced = {} if add_only else {f"{name}_Reference": _reference(f"{name}_Reference_ID", number)}
    parts = {**replaced, "Business_Process_Parameters": _element(
        Auto_Complete=h["auto_complete"], Comment_Data=_element(Comment=h["comment"])), f"{name}_Data": data}
    attributes = {f"_xmlns:{PREFIX[:-1]}": NAMESPACE, f"_{PREFIX}Add_Only": str(add_only).lower(), f"_{PREFIX}version": version}
    request = F.struct(*[F.lit(v).alias(k) for k, v in attributes.items()], *[x.alias(f"{PREFIX}{k}") for k, x in parts.items()])
    return F.to_xml(request, {"rowTag": f"{PREFIX}Submit_{name}_Request", "validateName": "false"})


def submission_outbox(enriched: DataFrame, c: RequestConstants = RequestConstants(), version: str = "v44.0", add_only: bool = True) -> DataFrame:
    """One submission request per message, rendered as XML, ready for an outbox table.

    Messages with a negative subtotal (credits) become adjustments, all others invoices. With
    ``add_only`` off, a request names the earlier document that it replaces. Attachments and lines
    are built inside the message's row.
    """
    credit = F.coalesce(as_number(vget(F.col("msg"), "$.voucher_id_new_subtotal")) < 0, F.lit(False))
    rows = enriched.withColumn("kind", F.when(credit, "adjustment").otherwise("invoice"))
    return rows.select(
        "path", "kind", F.lit(version).alias("version"), F.lit(add_only).alias("add_only"),
        header_fields(c)["supplier_invoice_number"].alias("reference"),
        F.when(F.col("kind") == "adjustment", _request("adjustment", c, version, add_only))
        .otherwise(_request("invoice", c, version, add_only)).alias("request_xml"))
