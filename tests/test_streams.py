"""Streams fed in waves, stopped and restarted from their checkpoint, equal the batch jobs."""

import os
from collections import Counter

import pyarrow.parquet as pq

from ledgerlake.jobs import registers, workflow
from ledgerlake.streaming.jobs import landed_stream, read_output, run_stream, table_stream


def _waves(table, folder, size):
    parts = [table.slice(i, size) for i in range(0, table.num_rows, size)]
    half = max(1, len(parts) // 2)
    return parts[:half], parts[half:]


def _run_in_waves(spark, rows, tmp_path, make_stream, outputs, size):
    source = tmp_path / "source"
    source.mkdir()
    first, second = _waves(rows, source, size)
    for i, part in enumerate(first):
        pq.write_table(part, source / f"part-{i:04d}.parquet")
    checkpoint = str(tmp_path / "checkpoint")
    run_stream(make_stream(str(source)), outputs, checkpoint).awaitTermination()
    for i, part in enumerate(second, start=len(first)):
        pq.write_table(part, source / f"part-{i:04d}.parquet")
    run_stream(make_stream(str(source)), outputs, checkpoint).awaitTermination()
    run_stream(make_stream(str(source)), outputs, checkpoint).awaitTermination()


def test_directory_pages_stream_in_waves(spark, sf001, tmp_path):
    rows = pq.read_table(os.path.join(sf001, "landed_file.parquet")).sort_by("landed_at")
    base = str(tmp_path / "out")
    _run_in_waves(spark, rows, tmp_path, lambda s: landed_stream(spark, s, max_files=2),
                  registers.directory_outputs(base), 10)
    got = Counter(tuple(r) for r in read_output(spark, f"{base}/rows", registers.DIRECTORY_ROW_SCHEMA).collect())
    assert got == Counter(tuple(r) for r in registers.directory_page_ingest(spark, sf001).collect())
    bad = Counter((r.path, r.match_index) for r in read_output(
        spark, f"{base}/quarantine", registers.DIRECTORY_QUARANTINE_SCHEMA).collect())
    assert bad == Counter((r.path, r.match_index) for r in registers.directory_page_quarantine(spark, sf001).collect())


def test_voucher_rules_stream_in_waves(spark, sf001, tmp_path):
    rows = pq.read_table(os.path.join(sf001, "invoicescan_voucher.parquet"))
    schema = spark.read.parquet(os.path.join(sf001, "invoicescan_voucher.parquet")).schema
    base = str(tmp_path / "out")
    _run_in_waves(spark, rows, tmp_path, lambda s: table_stream(spark, s, schema, max_files=3),
                  workflow.voucher_rule_outputs(base), 150)
    got = read_output(spark, f"{base}/vouchers", workflow.VOUCHER_RULE_SCHEMA).collect()
    assert len({r.id for r in got}) == len(got)
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in workflow.backfill_order_number(spark, sf001).collect())


def test_voucher_routing_stream_equals_batch(spark, sf001, tmp_path):
    from ledgerlake.sources.tables import Lake
    rows = pq.read_table(os.path.join(sf001, "invoicescan_voucher.parquet"))
    schema = spark.read.parquet(os.path.join(sf001, "invoicescan_voucher.parquet")).schema
    base = str(tmp_path / "out")
    _run_in_waves(spark, rows, tmp_path, lambda s: table_stream(spark, s, schema, max_files=2),
                  workflow.routing_outputs(base, Lake(spark, sf001)), 100)
    got = Counter(tuple(r) for r in read_output(spark, f"{base}/routed", workflow.ROUTING_SCHEMA).collect())
    assert got == Counter(tuple(r) for r in workflow.route_to_manager(spark, sf001).collect()) and got
    claims = Counter(tuple(r) for r in read_output(spark, f"{base}/claims", workflow.CLAIM_SCHEMA).collect())
    assert claims == Counter(tuple(r) for r in workflow.route_to_owner(spark, sf001).collect())


def test_owner_routing_survives_a_stop_midway(spark, sf001, tmp_path):
    """A batch that was written but not committed is replayed; every sent outcome has one message."""
    from ledgerlake.sources.tables import Lake
    rows = pq.read_table(os.path.join(sf001, "invoicescan_voucher.parquet"))
    schema = spark.read.parquet(os.path.join(sf001, "invoicescan_voucher.parquet")).schema
    base = str(tmp_path / "out")
    outputs = workflow.owner_routing_outputs(base, Lake(spark, sf001))
    _run_in_waves(spark, rows, tmp_path, lambda s: table_stream(spark, s, schema, max_files=2), outputs, 100)
    commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].rename(tmp_path / "lost_commit")
    commits[-1].with_name(f".{commits[-1].name}.crc").rename(tmp_path / "lost_commit.crc")
    run_stream(table_stream(spark, str(tmp_path / "source"), schema, max_files=2), outputs, str(tmp_path / "checkpoint")).awaitTermination()
    claims = read_output(spark, f"{base}/claims", workflow.CLAIM_SCHEMA)
    assert Counter(map(tuple, claims.collect())) == Counter(map(tuple, workflow.route_to_owner(spark, sf001).collect()))
    sent = Counter(r.voucher_id for r in claims.where("outcome = 'sent'").collect())
    assert Counter(r.voucher_id for r in spark.read.parquet(f"{base}/outbox").collect()) == sent and sent
