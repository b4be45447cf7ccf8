"""File readers give the same records as the landing table."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import registers as G
from ledgerlake.sources.files import scan_xml_records
from ledgerlake.sources.tables import Lake


def _write_bodies(folder, rows):
    for r in rows:
        target = folder / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(r["body"], encoding="utf-8")


def test_xml_records_from_files_match_landed_split(spark, sf001, tmp_path):
    rows = [r for r in pq.read_table(os.path.join(sf001, "landed_file.parquet")).to_pylist()
            if r["path"].startswith("register/full/")]
    _write_bodies(tmp_path, rows)
    got = scan_xml_records(spark, str(tmp_path / "register/full/*/*.xml"))
    got = Counter((os.path.relpath(r.path.replace("file:", ""), str(tmp_path)), r.raw) for r in got.collect())
    want = Counter((r.path, r.raw) for r in G.split_records(Lake(spark, sf001)["landed_file"]
                                                             .where("path like 'register/full/%'")).collect())
    assert got == want and sum(want.values()) > 0


@pytest.mark.parametrize("split_bytes", [7, 64, 1000, 10**6])
def test_cut_off_records_stay_cut_off(spark, tmp_path, split_bytes):
    """Made-up files that end in, at and after a record, in splits smaller and larger than a record."""
    record = "<ABR><ABN>%s</ABN></ABR>"
    files = {"cut": f"<T>{record % 1}{record % 'é'}<ABR><ABN>{'3' * 300}</ABN></AB", "exact": f"{record % 4}", "whole": f"<T>{record % 5}\n</T>",
             "marked": f"\ufeff<T>{record % 6}<ABR>", "none": "<T></T>", "stray": f"</ABR></ABR>{record % 7}"}
    for name, body in files.items():
        (tmp_path / f"{name}.xml").write_text(body, encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = scan_xml_records(spark, str(tmp_path)).orderBy("path", "block_start", "position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.path)[:-4], []).append(r.raw)
    assert got == {"cut": [record % 1, record % "é", f"<ABR><ABN>{'3' * 300}</ABN></AB"], "exact": [record % 4], "whole": [record % 5],
                   "marked": [record % 6, "<ABR>"], "stray": [record % 7]}


def test_raw_files_read_into_the_landed_shape(spark, sf001, tmp_path):
    from ledgerlake.sources.landed import read_landed_files
    rows = [r for r in pq.read_table(os.path.join(sf001, "landed_file.parquet")).to_pylist()
            if r["path"].startswith("directory_pages/")]
    _write_bodies(tmp_path, rows)
    got = {os.path.relpath(r.path.replace("file:", ""), str(tmp_path)): r.body
           for r in read_landed_files(spark, str(tmp_path)).collect()}
    assert got == {r["path"]: r["body"] for r in rows} and got
