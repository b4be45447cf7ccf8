"""Directory reconciliation checked against a plain-Python reading of the export files."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlake.jobs import identity as jobs


def snapshot(root):
    rows = pq.read_table(os.path.join(root, "landed_file.parquet"), columns=["path", "body"]).to_pylist()
    entries, complete = [], {}
    for r in sorted(rows, key=lambda r: r["path"]):
        if not r["path"].startswith("directory_export/config_"):
            continue
        cfg = int(r["path"].split("/")[1].split("_")[1])
        lines = [(i, ln) for i, ln in enumerate(r["body"].replace("\r\n", "\n").split("\n")) if ln.strip()]
        last = json.loads(lines[-1][1]) if lines else {}
        complete[cfg] = complete.get(cfg, True) and last.get("export_complete") is True
        for i, ln in lines:
            d = json.loads(ln)
            if d.get("dn") is not None:
                attrs = d.get("attributes")
                text = None if attrs is None else {k: (None if v is None else v if isinstance(v, str) else json.dumps(v))
                                                   for k, v in attrs.items()}
                entries.append((cfg, d["dn"], text, d.get("memberOf") or [], r["path"], i))
    first = {}
    for e in entries:
        first.setdefault((e[0], e[1]), e)
    return entries, complete, first


def users(root):
    return pq.read_table(os.path.join(root, "res_users.parquet")).to_pylist()


def expected(root):
    _, complete, first = snapshot(root)
    out = {}
    for u in users(root):
        if u["ldap_dn"] is None or u["ldap_config_id"] is None or not complete.get(u["ldap_config_id"], False):
            continue
        e = first.get((u["ldap_config_id"], u["ldap_dn"]))
        if e is None:
            out[u["id"]] = dict(found=False, fields=[], error="User not found in LDAP. DN: " + u["ldap_dn"], status="failed")
            continue
        attrs = e[2] or {}
        local = "TRUE" if u["active"] else "FALSE"
        directory = str(attrs["loginDisabled"]).upper() if "loginDisabled" in attrs else "False"
        local_groups = sorted({g for g in (u["category_dns"] or []) if g})
        dir_groups = sorted({g for g in e[3] if g is not None})
        fields = []
        if local == directory:
            fields.append("active")
        if local_groups != dir_groups:
            fields.append("category_id")
        if u["name"] != attrs.get("displayName"):
            fields.append("name")
        if u["login"] != attrs.get("mail"):
            fields.append("login")
        out[u["id"]] = dict(found=True, fields=fields, error=None, status="failed" if fields else "success",
                            local=local, directory=directory, local_groups=local_groups, dir_groups=dir_groups,
                            partner=u["partner_id"], login=u["login"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = expected(root)
    got = {r.user_id: r for r in jobs.reconcile_users(spark, root).collect()}
    assert set(got) == set(want)
    for uid, w in want.items():
        g = got[uid]
        assert (g.status, list(g.discrepancy_fields), g.error) == (w["status"], w["fields"], w["error"]), uid
    presence = {r.user_id: (r.found, r.error, r.status) for r in jobs.reconcile_presence(spark, root).collect()}
    assert presence == {u: (w["found"], w["error"], "failed" if not w["found"] else None) for u, w in want.items()}
    flags = {r.user_id: (r.local_value, r.directory_value, r.flagged) for r in jobs.reconcile_active_flag(spark, root).collect()}
    assert flags == {u: (w["local"], w["directory"], w["local"] == w["directory"]) for u, w in want.items() if w["found"]}
    groups = {r.user_id: (list(r.local_groups), list(r.directory_groups), r.differs)
              for r in jobs.reconcile_groups(spark, root).collect()}
    assert groups == {u: (w["local_groups"], w["dir_groups"], w["local_groups"] != w["dir_groups"])
                      for u, w in want.items() if w["found"]}
    archived = {r.user_id: (r.login, r.ldap_dn, r.user_source, r.active, r.partner_id)
                for r in jobs.archive_orphan_users(spark, root).collect()}
    assert archived == {u: (next(x["login"] for x in users(root) if x["id"] == u), None, "local", False,
                            next(x["partner_id"] for x in users(root) if x["id"] == u))
                        for u, w in want.items() if not w["found"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_load_keeps_every_entry(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    entries, complete, _ = snapshot(root)
    got = Counter((r.config_id, r.dn, r.complete) for r in jobs.directory_snapshot_load(spark, root).collect())
    assert got == Counter((e[0], e[1], complete[e[0]]) for e in entries)
    assert any(complete.values()) and not all(complete.values())


def test_absent_disabled_flag_never_matches(spark):
    from ledgerlake.plans import identity as I
    # Made-up directory export and users for the test.
    body = "\n".join([
        json.dumps({"dn": "CN=a", "attributes": {"loginDisabled": "TRUE"}, "memberOf": []}),
        json.dumps({"dn": "CN=b", "attributes": {"loginDisabled": "FALSE"}, "memberOf": []}),
        json.dumps({"dn": "CN=c", "attributes": {}, "memberOf": []}),
        json.dumps({"dn": "CN=d", "attributes": {"loginDisabled": None}, "memberOf": []}),
        json.dumps({"export_complete": True}),
    ])
    landed = spark.createDataFrame([("directory_export/config_1/export_000.jsonl", None, body)],
                                   "path string, landed_at timestamp, body string")
    users_df = spark.createDataFrame(
        [(1, True, "CN=a", 1, []), (2, True, "CN=b", 1, []), (3, True, "CN=c", 1, []), (4, False, "CN=d", 1, [])],
        "id long, active boolean, ldap_dn string, ldap_config_id long, category_dns array<string>")
    entries, configs = I.load_directory(landed)
    got = {r.user_id: (r.directory_value, r.flagged) for r in I.reconcile_active_flag(users_df, entries, configs).collect()}
    assert got == {1: ("TRUE", True), 2: ("FALSE", False), 3: ("False", False), 4: ("NONE", False)}
