"""Business-register and participant-directory ingestion jobs over the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import write_table
from ledgerlake.plans import directory as D
from ledgerlake.plans import registers as G
from ledgerlake.plans import vendors as V
from ledgerlake.session import run_folder
from ledgerlake.sources.files import scan_xml_records
from ledgerlake.sources.sinks import write_csv, write_csv_by_source
from ledgerlake.sources.tables import Lake
from ledgerlake.streaming.jobs import landed_stream, read_output, run_stream

DIRECTORY_ROW_SCHEMA = ("abn string, entity_name string, language string, country string, registered_on string, "
                        "geo_info string, identifiers string, document_types string")
DIRECTORY_QUARANTINE_SCHEMA = "path string, match_index int, reason string, original string"


def _landed(spark, root):
    return Lake(spark, root)["landed_file"]


def register_summary_extract(spark: SparkSession, root: str) -> DataFrame:
    """Summary records to UTF-8 CSV; files that are not well-formed are listed apart."""
    base = run_folder(spark, "register_summary_extract")
    files = G.summary_files(_landed(spark, root))
    write_table(G.register_summary(files), f"{base}/records")
    write_table(G.skipped_files(files), f"{base}/skipped_files")
    records = spark.read.parquet(f"{base}/records")
    write_csv(records, f"{base}/csv")
    return records


def register_flatten_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good full-layout records to one CSV per source file; bad ones quarantined; per-file counts.

    Records are split and parsed once into a stage table; every output is read from it.
    """
    base = run_folder(spark, "register_flatten_extract")
    landed = _landed(spark, root)
    # Only quarantined records keep their raw text in the stage table.
    stage_rows = G.flatten_all(G.full_records(landed)).withColumn("raw", F.when(~F.col("good"), F.col("raw")))
    write_table(stage_rows, f"{base}/stage")
    stage = spark.read.parquet(f"{base}/stage")
    write_table(stage.where("good").select("path", *G.FLAT_COLUMNS), f"{base}/records")
    write_table(G.register_quarantine(stage), f"{base}/quarantine")
    write_table(G.register_file_counts(landed, stage), f"{base}/file_counts")
    flat = spark.read.parquet(f"{base}/records")
    write_csv_by_source(flat, f"{base}/csv")
    return flat


def extract_register_files(spark: SparkSession, paths) -> DataFrame:
    """The same twenty columns straight from XML files in storage, however large a file is.

    Good records are written as a table and returned; the others are written beside it, verbatim.
    """
    base = run_folder(spark, "extract_register_files")
    rows = G.flatten_all(G.parse_records(scan_xml_records(spark, paths)))
    write_table(rows.withColumn("raw", F.when(~F.col("good"), F.col("raw"))), f"{base}/stage")
    stage = spark.read.parquet(f"{base}/stage")
    write_table(stage.where(~F.col("good")).select("path", "block_start", "position", "raw"), f"{base}/quarantine")
    write_table(stage.where("good").select("path", *G.FLAT_COLUMNS), f"{base}/records")
    return spark.read.parquet(f"{base}/records")


def register_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Good and quarantined record counts of every full-layout register file."""
    landed = _landed(spark, root)
    return G.register_file_counts(landed, G.full_records(landed))


def register_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Full-layout register records that are not well-formed, kept verbatim."""
    return G.register_quarantine(G.full_records(_landed(spark, root)))


def _registered(landed: DataFrame) -> DataFrame:
    return G.register_flatten(G.full_records(landed))


def vendor_registry_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Check every vendor's tax id against register and directory, and write the vendors with refreshed tags."""
    lake, landed = Lake(spark, root), _landed(spark, root)
    base = run_folder(spark, "vendor_registry_refresh")
    directory = D.directory_flatten(D.page_matches(D.parse_pages(landed)))
    write_table(V.check_vendors(lake["res_partner"], _registered(landed), directory), f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    write_table(checked.select(*lake["res_partner"].columns), f"{base}/res_partner")
    return checked.select(F.col("id").alias("partner_id"), F.col("sanitized_vat").alias("tax_id"), "register_status", "on_network", "tags")


def unregistered_gst_charges(spark: SparkSession, root: str) -> DataFrame:
    """Invoices that charge GST although their sender was not registered for it on that day."""
    lake = Lake(spark, root)
    return V.unregistered_gst_charges(lake["invoice"], lake["as4_incoming_sbd"], _registered(_landed(spark, root)))


def directory_outputs(base: str) -> dict:
    def rows(batch: DataFrame) -> DataFrame:
        return D.directory_flatten(D.page_matches(D.parse_pages(batch)))

    def quarantine(batch: DataFrame) -> DataFrame:
        pages = D.parse_pages(batch)
        return D.directory_quarantine(pages, D.page_matches(pages))

    return {"rows": (f"{base}/rows", rows), "quarantine": (f"{base}/quarantine", quarantine)}


def directory_page_ingest(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    """Flatten pages, append rows to the CSV export, quarantine the rest.

    ``export_dir`` names a lasting CSV export to append to; by default the run folder holds it.
    """
    base = run_folder(spark, "directory_page_ingest")
    landed = _landed(spark, root)
    for _, (path, build) in directory_outputs(base).items():
        write_table(build(landed), path)
    rows = spark.read.parquet(f"{base}/rows")
    write_csv(rows, export_dir or f"{base}/csv", mode="append")
    return rows


def directory_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Directory pages and matches that cannot be ingested, with a reason."""
    pages = D.parse_pages(_landed(spark, root))
    return D.directory_quarantine(pages, D.page_matches(pages))


def directory_page_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Pages ingested as they land; the checkpoint in ``base`` replaces a hand-edited restart page."""
    base = base or run_folder(spark, "directory_page_stream")
    lake = Lake(spark, root)
    run_stream(landed_stream(spark, lake.stream_path("landed_file")), directory_outputs(base),
               f"{base}/checkpoint").awaitTermination()
    return read_output(spark, f"{base}/rows", DIRECTORY_ROW_SCHEMA)
