"""Files that are valid but unusual, and files that only look valid. All of them are made up for the tests."""

import os
import xml.etree.ElementTree as ET
from datetime import datetime

from pyspark.sql import functions as F

from ledgerlake.plans import identity, invoices, registers
from ledgerlake.streaming.jobs import LANDED_SCHEMA, landed_stream


def landed(spark, files):
    return spark.createDataFrame([(p, datetime(2025, 1, 1), b) for p, b in files.items()], LANDED_SCHEMA)


def test_only_one_whole_json_value_is_a_message(spark):
    bodies = {"long": '{"attachments": [{"filedata": "%s"}]}' % ("A" * 21_000_000), "repeated": '{"ref": "1", "ref": "2"}',
              "two": '{"ref": "1"}{"ref": "2"}', "list": '{"ref": "1"}, {"ref": "2"}', "quotes": "{'ref': '1'}", "cut": '{"ref": ', "blank": "",
              "nan": '{"ref": NaN}', "infinity": '{"ref": [-Infinity]}', "named": '{"ref": "NaN"}'}
    files = landed(spark, {f"invoice_messages/1/{k}.json": v for k, v in bodies.items()})
    found = invoices.classify_messages(invoices.parse_messages(files)).select("path", "reason").collect()
    assert {os.path.basename(r.path)[:-5] for r in found if r.reason is None} == {"long", "repeated", "named"}


def test_numbers_are_written_out(spark):
    from decimal import Decimal
    from ledgerlake.functions.columns import parse_json
    numbers = ["1e-20", "1e25", "-1.50e3", "12.340", "0.0", "-0.001", "7", "1.25e1", "123456789012345678901234567890", "5E-1", "0e5", "100", "2.5e300"]
    rows = spark.createDataFrame([(n, f'{{"v": {n}}}') for n in numbers], "n string, body string")
    got = {r.n: r.t for r in rows.select("n", invoices.json_text(invoices.vget(parse_json(F.col("body")), "$.v")).alias("t")).collect()}
    for n, text in got.items():
        plain = format(Decimal(n), "f")
        plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
        assert "e" not in text.lower() and float(text) == float(n) and (text == plain or len(plain) > 17), (n, text)


def test_an_empty_export_file_makes_its_configuration_incomplete(spark):
    done = '{"dn": "cn=a"}\n{"export_complete": true}'
    files = landed(spark, {"directory_export/config_1/export_1.jsonl": done, "directory_export/config_1/export_2.jsonl": "",
                           "directory_export/config_2/export_1.jsonl": done})
    _, configs = identity.load_directory(files)
    assert {r.config_id: r.complete for r in configs.collect()} == {1: False, 2: True}


def test_register_records(spark):
    record = ("<ABR><ABN>1</ABN><EntityType><EntityTypeInd>A</EntityTypeInd><EntityTypeInd>B</EntityTypeInd></EntityType>"
              "<LegalEntity><IndividualName><FamilyName>First</FamilyName><FamilyName>Second</FamilyName></IndividualName></LegalEntity>"
              "<OtherEntity><NonIndividualName><NonIndividualNameText>T1</NonIndividualNameText></NonIndividualName>"
              "<NonIndividualName><NonIndividualNameText>T2</NonIndividualNameText></NonIndividualName></OtherEntity>"
              "<BusinessName><OrganisationName>B1</OrganisationName><OrganisationName>B2</OrganisationName></BusinessName></ABR>")
    files = landed(spark, {"register/full/a.xml": f"<Transfer>{record}<ABR/><ABR><ABN>2</ABN></ABR></Transfer>"})
    rows = registers.flatten_all(registers.full_records(files)).orderBy("record_index").collect()
    assert [r.good for r in rows] == [True, False]
    assert (rows[0].entity_type_code, rows[0].family_name, rows[0].trading_names, rows[0].business_names) == ("A", "First", "T1; T2", "B1; B2")


def test_summary_files_have_one_root(spark):
    record = "<ABR><ABN>%s</ABN></ABR>"
    files = landed(spark, {"register/summary/a.xml": f'<?xml version="1.0"?><T><Part>{record % 1}</Part>{record % 2}</T>',
                           "register/summary/b.xml": f"<T>{record % 3}</T>left over", "register/summary/c.xml": f"<T>{record % 4}</T><T/>",
                           "register/summary/d.xml": f"<T>{record % 5}"})
    assert {r.abn for r in registers.register_summary(registers.summary_files(files)).collect()} == {"1", "2"}


def test_summary_records_are_cut_by_real_tags(spark):
    """Empty records, look-alike names, comments, CDATA sections and attributes, against the standard library's parser."""
    record = "<ABR><ABN>%s</ABN></ABR>"
    bodies = [
        f"<T><ABR/>{record % 1}<ABR />{record % 2}</T>", f"<ABRList>{record % 3}<ABRs/>{record % 4}</ABRList>",
        f"<T><!-- <ABR> -->{record % 5}<!-- </ABR> -->{record % '<!-- x -->6'}</T>",
        f"<T>{record % '<![CDATA[7 <ABR> & </ABR>]]>'}{record % '8<![CDATA[]]>'}<![CDATA[ <!-- ]]>{record % 9}<!-- ]]> --></T>",
        f"""<T><ABR note="a > b / 'c'" x='"'><ABN>10</ABN></ABR ><ABR note="/"><ABN>11</ABN></ABR><ABR note="x"/>{record % '&lt;12&gt;'}</T>""",
        f"<T><?skip <ABR> ?>{record % 13}</T>"]
    files = landed(spark, {f"register/summary/{k}.xml": body for k, body in enumerate(bodies)})
    want = sorted(a.findtext("ABN") or "" for body in bodies for a in ET.fromstring(body).iter("ABR"))
    assert sorted(r.abn for r in registers.register_summary(registers.summary_files(files)).collect()) == want


def test_streams_take_old_files(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def run():
        landed_stream(spark, source).writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    landed(spark, {"a": "1"}).write.parquet(source)
    run()
    before = set(os.listdir(source))
    landed(spark, {"b": "2"}).coalesce(1).write.mode("append").parquet(source)
    for name in set(os.listdir(source)) - before:
        os.utime(os.path.join(source, name), (1_600_000_000, 1_600_000_000))
    run()
    assert {r.path for r in spark.read.parquet(out).collect()} == {"a", "b"}
