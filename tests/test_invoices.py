"""Invoice tax coding checked against a plain-Python reading of the rules."""

import json
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.jobs import invoices as jobs

CODES = {("AU", "10"): "AUS_GST_10", ("AU", "0"): "AUS_GST_0", ("NZ", "15"): "NZL_GST_15", ("NZ", "0"): "NZL_GST_0"}
NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
INVOICE_PATH = ["voucher_id_ocr_data_scan_response", "Invoice", "AccountingCustomerParty", "Party",
                "PostalAddress", "Country"]


def number(p):
    if isinstance(p, bool):
        return float(p)
    if isinstance(p, (int, float)):
        return float(p)
    if isinstance(p, str) and NUMERIC.match(p):
        return float(p)
    return None


def percent(p):
    x = number(p)
    if x is None:
        return "0"
    return str(int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP)))


def failure(body):
    try:
        d = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(d, dict):
        return "invalid_structure"
    cur = d
    for key in INVOICE_PATH:
        if not isinstance(cur, dict) or key not in cur:
            break
        cur = cur[key]
        if not isinstance(cur, dict):
            return "invalid_structure"
    if "line_items" in d:
        li = d["line_items"]
        if not isinstance(li, list) or any(not isinstance(x, dict) for x in li):
            return "invalid_structure"
    return None


def header(d):
    cur, country = d, "AU"
    for key in INVOICE_PATH:
        if key not in cur:
            break
        cur = cur[key]
    else:
        country = cur.get("IdentificationCode", "AU")
    inv = d.get("voucher_id_ocr_data_scan_response", {}).get("Invoice", {})
    try:
        sub = inv.get("TaxTotal", {}).get("TaxSubtotal", {})
        if isinstance(sub, list) and sub:
            sub = sub[0]
        pct = percent(sub.get("TaxCategory", {}).get("Percent"))
    except AttributeError:
        s, t = d.get("voucher_id_new_subtotal", "0"), d.get("voucher_id_new_tax", "0")
        s, t = number(s), number(t)
        pct = percent((t / s) * 100) if s is not None and t is not None and s > 0 else "0"
    return country, pct


def expected(root):
    t = pq.read_table(os.path.join(root, "landed_file.parquet"), columns=["path", "body"]).to_pylist()
    heads, lines, bad = {}, {}, {}
    for r in t:
        if not r["path"].startswith("invoice_messages/"):
            continue
        why = failure(r["body"])
        if why:
            bad[r["path"]] = why
            continue
        d = json.loads(r["body"])
        country, pct = header(d)
        heads[r["path"]] = (country, pct, CODES.get((country, pct), "UNKNOWN"))
        for i, item in enumerate(d.get("line_items", [])):
            p = percent(item.get("tax_percent"))
            lines[(r["path"], i)] = (p, CODES.get((country, p), "UNKNOWN"))
    return heads, lines, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tax_coding_matches_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    heads, lines, bad = expected(root)
    got_heads = {r.path: (r.header_country_code, r.header_tax_percent, r.header_tax_code)
                 for r in jobs.invoice_tax_header(spark, root).collect()}
    assert got_heads == heads
    got_lines = {(r.path, r.line_index): (r.line_tax_percent, r.line_tax_code)
                 for r in jobs.invoice_tax_lines(spark, root).collect()}
    assert got_lines == lines
    got_bad = {r.path: r.reason for r in jobs.invoice_message_quarantine(spark, root).collect()}
    assert got_bad == bad
    assert set(got_bad).isdisjoint(got_heads)


def test_enriched_messages_keep_every_field(spark, sf001):
    enriched = jobs.invoice_tax_enrichment(spark, sf001)
    assert enriched.count() > 0
    from ledgerlake.plans import invoices as N
    from ledgerlake.sources.tables import Lake
    e = N.enrich(N.parse_messages(Lake(spark, sf001)["landed_file"]))
    docs = {r.path: json.loads(r.enriched_json) for r in N.enriched_json(e).collect()}
    originals = {r["path"]: json.loads(r["body"]) for r in pq.read_table(
        os.path.join(sf001, "landed_file.parquet"), columns=["path", "body"]).to_pylist() if r["path"] in docs}
    heads, lines, _ = expected(sf001)
    for path, doc in docs.items():
        orig = originals[path]
        country, pct, code = heads[path]
        assert (doc["header_country_code"], doc["header_tax_percent"], doc["header_tax_code"]) == (country, pct, code)
        for k, v in orig.items():
            if k != "line_items":
                assert doc[k] == v
        for i, item in enumerate(orig.get("line_items", [])):
            assert {k: doc["line_items"][i][k] for k in item} == item
            assert (doc["line_items"][i]["line_tax_percent"], doc["line_items"][i]["line_tax_code"]) == lines[(path, i)]


def test_hand_computed_percent_cases(spark):
    from ledgerlake.plans import invoices as N
    # Made-up invoice messages for the test.
    msgs = [
        ("a", {"voucher_id_ocr_data_scan_response": {"Invoice": {"AccountingCustomerParty": {"Party": {"PostalAddress": {"Country": {"IdentificationCode": "AU"}}}}, "TaxTotal": {"TaxSubtotal": {"TaxCategory": {"Percent": "9.5"}}}}}}),
        ("b", {"voucher_id_ocr_data_scan_response": {"Invoice": {"AccountingCustomerParty": {"Party": {"PostalAddress": {"Country": {"IdentificationCode": "NZ"}}}}, "TaxTotal": {"TaxSubtotal": [{"TaxCategory": {"Percent": 14.5}}]}}}}),
        ("c", {"voucher_id_ocr_data_scan_response": {"Invoice": {"TaxTotal": {"TaxSubtotal": {"TaxCategory": {"Percent": 15}}}}}}),
        ("d", {"voucher_id_new_subtotal": "100", "voucher_id_new_tax": "10"}),
        ("e", {"voucher_id_new_subtotal": "100", "voucher_id_new_tax": "10",
               "voucher_id_ocr_data_scan_response": {"Invoice": {"TaxTotal": {"TaxSubtotal": []}}}}),
        ("f", {"voucher_id_ocr_data_scan_response": {"Invoice": {"AccountingCustomerParty": {"Party": {"PostalAddress": {"Country": {"IdentificationCode": None}}}}}}}),
    ]
    df = spark.createDataFrame([(f"invoice_messages/{p}.json", None, json.dumps(m)) for p, m in msgs],
                               "path string, landed_at timestamp, body string")
    got = {r.path[-6]: (r.header_country_code, r.header_tax_percent, r.header_tax_code)
           for r in N.header_rows(N.enrich(N.parse_messages(df))).collect()}
    assert got == {"a": ("AU", "10", "AUS_GST_10"), "b": ("NZ", "15", "NZL_GST_15"), "c": ("AU", "15", "UNKNOWN"),
                   "d": ("AU", "0", "AUS_GST_0"), "e": ("AU", "10", "AUS_GST_10"), "f": (None, "0", "UNKNOWN")}


def test_stream_resumes_from_checkpoint(spark, sf001, tmp_path):
    """Files landing in two waves, with a stop between them, give the batch result exactly once."""
    from ledgerlake.jobs.invoices import ENRICHMENT_SCHEMA, QUARANTINE_SCHEMA, enrichment_outputs
    from ledgerlake.streaming.jobs import landed_stream, read_output, run_stream
    rows = pq.read_table(os.path.join(sf001, "landed_file.parquet")).sort_by("landed_at")
    source = tmp_path / "landing"
    source.mkdir()
    n = rows.num_rows
    parts = [rows.slice(i, 25) for i in range(0, n, 25)]
    half = len(parts) // 2
    for i, part in enumerate(parts[:half]):
        pq.write_table(part, source / f"part-{i:04d}.parquet")
    base = str(tmp_path / "out")
    outputs = enrichment_outputs(base)
    run_stream(landed_stream(spark, str(source), max_files=2), outputs, f"{base}/checkpoint").awaitTermination()
    for i, part in enumerate(parts[half:], start=half):
        pq.write_table(part, source / f"part-{i:04d}.parquet")
    run_stream(landed_stream(spark, str(source), max_files=3), outputs, f"{base}/checkpoint").awaitTermination()
    got = read_output(spark, f"{base}/enriched", ENRICHMENT_SCHEMA + ", enriched_json string")
    want = jobs.invoice_tax_enrichment(spark, sf001)
    key = lambda df: Counter((r.path, r.header_tax_code, tuple(r.line_tax_codes)) for r in df.collect())
    assert key(got) == key(want)
    bad = read_output(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)
    assert Counter(r.path for r in bad.collect()) == Counter(
        r.path for r in jobs.invoice_message_quarantine(spark, sf001).collect())


def _text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def _num(v):
    return number(v) if not isinstance(v, bool) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplier_request_mapping_matches_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    heads, lines_, _ = expected(root)
    msgs = {r["path"]: json.loads(r["body"]) for r in pq.read_table(
        os.path.join(root, "landed_file.parquet"), columns=["path", "body"]).to_pylist() if r["path"] in heads}
    want_h, want_a, want_l = {}, set(), {}
    for path, d in msgs.items():
        tax = d.get("amount_tax")
        has_tax = tax is not None
        want_h[path] = (_text(d.get("ref")), _text(d.get("source_component_short_name")),
                        _text(d.get("partner_id_external_source_id")), _text(d.get("invoice_date")),
                        _text(d.get("date")), _text(d.get("invoice_payment_term_id_name")),
                        _num(tax) if has_tax else None, heads[path][2] if has_tax else None)
        for i, a in enumerate(d.get("attachments") or []):
            if isinstance(a.get("filedata"), str) and a["filedata"] != "":
                want_a.add((path, i, a.get("filename"), a.get("mimeCode"), a["filedata"]))
        for i, item in enumerate(d.get("line_items") or []):
            has = item.get("tax_percent") is not None
            want_l[(path, i)] = (_text(item.get("name")), _num(item.get("quantity")),
                                 _num(item.get("voucher_line_id_unit_price")), _num(item.get("price_subtotal")),
                                 lines_[(path, i)][1] if has else None)
    got_h = {r.path: (r.supplier_invoice_number, r.company_id, r.supplier_id, r.invoice_date, r.invoice_received_date,
                      r.payment_terms, r.tax_amount, r.tax_code) for r in jobs.supplier_invoice_header(spark, root).collect()}
    assert got_h == want_h
    got_a = {(r.path, r.attachment_index, r.filename, r.content_type, r.file_content)
             for r in jobs.supplier_invoice_attachments(spark, root).collect()}
    assert got_a == want_a
    got_l = {(r.path, r.line_index): (r.item_description, r.quantity, r.unit_cost, r.extended_amount, r.tax_code)
             for r in jobs.supplier_invoice_lines(spark, root).collect()}
    assert got_l == want_l


WD = "{urn:com.workday/bsvc}"


def test_outbox_requests_are_well_formed_xml(spark, sf001):
    import xml.etree.ElementTree as ET
    rows = jobs.supplier_invoice_outbox(spark, sf001).collect()
    heads = {r.path: r for r in jobs.supplier_invoice_header(spark, sf001).collect()}
    assert rows and {r.path for r in rows} == set(heads)
    for r in rows:
        doc = ET.fromstring(r.request_xml)
        assert doc.tag == f"{WD}Submit_Supplier_Invoice_Request" and r.add_only is True
        assert doc.findtext(f"{WD}Supplier_Invoice_Data/{WD}Invoice_Number") == heads[r.path].supplier_invoice_number
        assert r.reference == heads[r.path].supplier_invoice_number


def test_requests_follow_the_service_layout(spark):
    """Element names and order of an invoice and of an adjustment, with values made up for the test."""
    import json
    import xml.etree.ElementTree as ET
    from ledgerlake.plans import invoices as N
    message = {
        "ref": "A&1", "source_component_short_name": "CO", "partner_id_external_source_id": "S1", "invoice_date": "2025-01-02",
        "date": "2025-01-03", "invoice_payment_term_id_name": "Net 30", "amount_tax": 6.5, "voucher_id_new_subtotal": "65",
        "attachments": [{"filename": "a.pdf", "mimeCode": "application/pdf", "filedata": "QUJD"}, {"filename": "b.pdf", "filedata": ""}],
        "line_items": [{"name": "x < y", "quantity": 2, "voucher_line_id_unit_price": 10.5, "price_subtotal": 21, "tax_percent": 10}, {"name": "z"}]}
    files = [("invoice_messages/1/msg_1.json", json.dumps(message)),
             ("invoice_messages/1/msg_2.json", json.dumps(message | {"voucher_id_new_subtotal": "-65"}))]
    landed = spark.createDataFrame(files, "path string, body string").selectExpr("path", "timestamp'2025-01-04' as landed_at", "body")
    enriched = N.enrich(N.parse_messages(landed))
    invoice, adjustment = N.submission_outbox(enriched).orderBy("path").collect()
    names = lambda x: [c.tag.removeprefix(WD) for c in x]
    doc = ET.fromstring(invoice.request_xml)
    assert doc.attrib == {f"{WD}Add_Only": "true", f"{WD}version": "v44.0"}
    assert names(doc) == ["Business_Process_Parameters", "Supplier_Invoice_Data"]
    data = doc[1]
    assert names(data) == [
        "Submit", "Suppliers_Invoice_Number", "Supplier_Invoice_ID", "Locked_in_Workday", "Invoice_Number", "Company_Reference",
        "Supplier_Reference", "Invoice_Date", "Invoice_Received_Date", "Payment_Terms_Reference", "Attachment_Data", "Tax_Code_Data",
        "Invoice_Line_Replacement_Data", "Invoice_Line_Replacement_Data"]
    assert data[1].text == "A&1" and data[5][0].attrib == {f"{WD}type": "Company_Reference_ID"} and data[5][0].text == "CO"
    assert data[10].attrib[f"{WD}Filename"] == "a.pdf" and data[10][0].text == "QUJD"
    assert names(data[12]) == [
        "Line_Order", "Item_Description", "Spend_Category_Reference", "Quantity", "Unit_of_Measure_Reference", "Unit_Cost", "Extended_Amount",
        "Memo", "Worktags_Reference", "Worktags_Reference", "Worktags_Reference", "Tax_Applicability_Reference", "Tax_Code_Reference",
        "Tax_Rate_Options_Data"]
    assert [data[12][k].text for k in (1, 3, 5, 6)] == ["x < y", "2", "10.5", "21"]
    assert "Tax_Code_Reference" not in names(data[13]) and "Quantity" not in names(data[13])
    doc = ET.fromstring(adjustment.request_xml)
    assert doc.tag == f"{WD}Submit_Supplier_Invoice_Adjustment_Request" and adjustment.kind == "adjustment"
    assert names(doc) == ["Business_Process_Parameters", "Supplier_Invoice_Adjustment_Data"] and names(doc[1]) == names(data)
    replacing = ET.fromstring(N.submission_outbox(enriched, add_only=False).orderBy("path").first().request_xml)
    assert names(replacing)[0] == "Supplier_Invoice_Reference"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.floats(-1000, 1000, allow_nan=False), st.integers(-500, 500).map(lambda i: i + 0.5),
                          st.integers(-10 ** 6, 10 ** 6), st.sampled_from(["10.0", " 9.5 ", "abc", "N/A", "1e2", ""])),
                min_size=1, max_size=30))
def test_percent_normalisation_matches_python(spark, values):
    from ledgerlake.plans import invoices as N
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(json.dumps(v),) for v in values], "j string")
    got = [r[0] for r in df.select(N.normalize_percent(N.as_number(F.try_parse_json("j")))).collect()]
    assert got == [percent(v) for v in values]
