"""Register and directory ingestion checked against plain-Python parsing of the same files."""

import json
import os
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans.registers import FLAT_COLUMNS
from ledgerlake.sources.sinks import read_csv
from ledgerlake.jobs import registers as jobs


def landed(root, prefix):
    rows = pq.read_table(os.path.join(root, "landed_file.parquet"), columns=["path", "body"]).to_pylist()
    return [r for r in rows if r["path"].startswith(prefix)]


def records_of(body):
    out, pos = [], 0
    while True:
        start = body.find("<ABR", pos)
        if start < 0:
            return out
        end = body.find("</ABR>", start)
        if end < 0:
            out.append(body[start:])
            return out
        out.append(body[start:end + len("</ABR>")])
        pos = end + len("</ABR>")


def parse(raw):
    try:
        return ET.fromstring(raw)
    except ET.ParseError:
        return None


def text(e):
    return None if e is None or not e.text else e.text


def attr(e, k):
    return None if e is None or not e.get(k) else e.get(k)


def flatten(path, r):
    abn, et, gst, asic = r.find("ABN"), r.find("EntityType"), r.find("GST"), r.find("ASICNumber")
    main = r.find("MainEntity")
    name = main.find("NonIndividualName") if main is not None else None
    addr = main.find("BusinessAddress/AddressDetails") if main is not None else None
    person = r.find("LegalEntity/IndividualName")
    dgr = r.find("DGR")
    join = lambda xs: "; ".join(x for x in xs if x) or None
    return (path, text(abn), attr(abn, "status"), attr(abn, "ABNStatusFromDate"), attr(r, "recordLastUpdatedDate"),
            text(et.find("EntityTypeInd")) if et is not None else None,
            text(et.find("EntityTypeText")) if et is not None else None,
            text(name.find("NonIndividualNameText")) if name is not None else None, attr(name, "type"),
            text(addr.find("State")) if addr is not None else None,
            text(addr.find("Postcode")) if addr is not None else None,
            text(person.find("GivenName")) if person is not None else None,
            text(person.find("FamilyName")) if person is not None else None,
            text(person.find("NameTitle")) if person is not None else None,
            text(asic), attr(asic, "ASICNumberType"), attr(gst, "status"), attr(gst, "GSTStatusFromDate"),
            attr(dgr, "DGRStatusFromDate"),
            join([text(o.find("NonIndividualName/NonIndividualNameText")) for o in r.findall("OtherEntity")]),
            join([text(b.find("OrganisationName")) for b in r.findall("BusinessName")]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_layout_matches_element_tree(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want_rows, want_bad, want_counts = Counter(), set(), {}
    for f in landed(root, "register/full/"):
        good = bad = 0
        for i, raw in enumerate(records_of(f["body"]), start=1):
            r = parse(raw)
            if r is None:
                bad += 1
                want_bad.add((f["path"], i, raw))
            else:
                good += 1
                want_rows[flatten(f["path"], r)] += 1
        want_counts[f["path"]] = (good, bad)
    got = Counter(tuple(r) for r in jobs.register_flatten_extract(spark, root).collect())
    assert got == want_rows
    assert {tuple(r) for r in jobs.register_quarantine(spark, root).collect()} == want_bad
    assert {r.path: (r.good_records, r.bad_records) for r in jobs.register_file_counts(spark, root).collect()} == want_counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_layout_skips_broken_files(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = Counter()
    for f in landed(root, "register/summary/"):
        try:
            doc = ET.fromstring(f["body"].encode("utf-8"))
        except ET.ParseError:
            continue
        for a in doc.iter("ABR"):
            g = lambda p: (a.find(p).text or "") if a.find(p) is not None else ""
            want[(g("ABN"), g("EntityType/EntityTypeText"), g("MainEntity/LegalName"), g("GST/GSTStatus"),
                  g("GST/GSTRegistrationDate"))] += 1
    got = Counter(tuple(r) for r in jobs.register_summary_extract(spark, root).collect())
    assert got == want and sum(got.values()) > 0


def expected_directory(root):
    rows, bad = Counter(), set()
    for f in landed(root, "directory_pages/"):
        try:
            page = json.loads(f["body"])
        except ValueError:
            bad.add((f["path"], None, "invalid_json"))
            continue
        for i, m in enumerate(page.get("matches") or []):
            pid = ((m.get("participantID") or {}).get("value")) or ""
            if not (isinstance(pid, str) and pid.startswith("0151:")):
                continue
            ents = m.get("entities") or []
            if not ents:
                bad.add((f["path"], i, "no_entities"))
                continue
            e = ents[0]
            names = e.get("name") or []
            n0 = names[0] if names else {}
            s = lambda x: "" if x is None else str(x)
            rows[(pid[5:].split(":")[0], s(n0.get("name")), s(n0.get("language")), s(e.get("countryCode")),
                  s(e.get("regDate")), s(e.get("geoInfo")),
                  "; ".join(f"{s(i.get('scheme'))}:{s(i.get('value'))}" for i in e.get("identifiers") or []),
                  "; ".join(s(d.get("value")) for d in m.get("docTypes") or []))] += 1
    return rows, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_pages_match_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows, bad = expected_directory(root)
    assert Counter(tuple(r) for r in jobs.directory_page_ingest(spark, root).collect()) == rows
    assert Counter(tuple(r) for r in jobs.directory_page_stream(spark, root).collect()) == rows
    got_bad = {(r.path, r.match_index, r.reason) for r in jobs.directory_page_quarantine(spark, root).collect()}
    assert got_bad == bad


def test_directory_export_appends(spark, sf001, tmp_path):
    export = str(tmp_path / "export")
    first = jobs.directory_page_ingest(spark, sf001, export).count()
    jobs.directory_page_ingest(spark, sf001, export)
    assert read_csv(spark, export, jobs.DIRECTORY_ROW_SCHEMA).count() == 2 * first > 0
    files = sorted(p for p in (tmp_path / "export").iterdir() if p.suffix == ".csv")
    lines = "".join(p.read_text() for p in files).splitlines()
    assert [k for k, x in enumerate(lines) if x.startswith("abn,entity_name")] == [0]


def register_rows(root):
    """The register's good records as dictionaries, parsed in plain Python."""
    names = ["path", *FLAT_COLUMNS]
    found = [parse(raw) for f in landed(root, "register/full/") for raw in records_of(f["body"])]
    return [dict(zip(names, flatten("", r))) for r in found if r is not None]


def latest_by(rows, *order):
    """The highest row per tax id; None is lowest."""
    best = {}
    for r in rows:
        rank = [(r[k] is not None, (r[k] or "").encode()) for k in order]
        if r["abn"] is not None and (r["abn"] not in best or rank > best[r["abn"]][0]):
            best[r["abn"]] = (rank, r)
    return {k: r for k, (_, r) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vendor_tags_follow_register_and_directory(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    register = latest_by(register_rows(root), "abr_last_updated", "abn_status")
    listed = {r[0] for r in expected_directory(root)[0]}
    want = {}
    for p in pq.read_table(os.path.join(root, "res_partner.parquet"), columns=["id", "sanitized_vat", "tags"]).to_pylist():
        tax_id, tags = p["sanitized_vat"], {t for t in p["tags"] or [] if t is not None}
        status = register.get(tax_id, {}).get("abn_status")
        if tax_id in listed:
            tags.add("Peppol Registered")
        if status == "ACT":
            tags.discard("ABN Not Active")
        elif status is not None:
            tags.add("ABN Not Active")
        want[p["id"]] = (tax_id, status, tax_id in listed, sorted(tags, key=str.encode))
    got = {r.partner_id: tuple(r)[1:] for r in jobs.vendor_registry_refresh(spark, root).collect()}
    assert got == want and {v[2] for v in want.values()} == {True, False} and len({v[1] for v in want.values()}) > 2


def test_refreshing_refreshed_vendors_changes_nothing(spark, sf001):
    from ledgerlake.plans import directory as D
    from ledgerlake.plans import registers as G
    from ledgerlake.plans import vendors as V
    from ledgerlake.sources.tables import Lake
    lake = Lake(spark, sf001)
    register = G.register_flatten(G.full_records(lake["landed_file"]))
    directory = D.directory_flatten(D.page_matches(D.parse_pages(lake["landed_file"])))
    once = V.check_vendors(lake["res_partner"], register, directory).select(*lake["res_partner"].columns)
    twice = V.check_vendors(once, register, directory).select("id", "tags")
    assert {r.id: r.tags for r in twice.collect()} == {r.id: r.tags for r in once.select("id", "tags").collect()}
    kept = [c for c in once.columns if c not in ("tags", "country_name")]
    assert once.select(*kept).exceptAll(lake["res_partner"].select(*kept)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gst_charges_of_unregistered_senders(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    register = latest_by(register_rows(root), "abr_last_updated", "gst_from", "gst_status")
    seen = {}
    for e in pq.read_table(os.path.join(root, "as4_incoming_sbd.parquet")).to_pylist():
        if e["sender_value"] is not None:
            key = e["attached_invoice_id"], (e["sender_value"] + ":").split(":")[1 if ":" in e["sender_value"] else 0]
            seen[key] = min(seen.get(key, e["created_date_time"]), e["created_date_time"])
    invoices = {i["id"]: i for i in pq.read_table(os.path.join(root, "invoice.parquet")).to_pylist()}
    want = set()
    for (invoice_id, tax_id), first in seen.items():
        i, r = invoices.get(invoice_id), register.get(tax_id)
        if i is None or r is None or not (i["tax_amount"] or 0) > 0:
            continue
        day = (i["access_point_received_date"] or first).date()
        status, since, text_day = r["gst_status"], r["gst_from"], f"{day:%Y%m%d}"
        if status is None:
            reason = "never registered"
        elif status == "ACT":
            reason = "not yet registered" if since is not None and since > text_day else None
        else:
            reason = "cancelled" if since is None or since <= text_day else None
        if reason:
            want.add((invoice_id, tax_id, day, i["tax_amount"], status, since, reason))
    got = [tuple(r) for r in jobs.unregistered_gst_charges(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) > 0
