"""Invoice-message jobs over the landing table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import write_table
from ledgerlake.plans import invoices as N
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import Lake
from ledgerlake.streaming.jobs import landed_stream, read_output, run_stream

ENRICHMENT_SCHEMA = ("path string, header_country_code string, header_tax_percent string, header_tax_code string, "
                     "line_tax_percents array<string>, line_tax_codes array<string>")
QUARANTINE_SCHEMA = "path string, reason string, error string, original_data string"


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return N.enrich(N.parse_messages(Lake(spark, root)["landed_file"]))


def invoice_tax_header(spark: SparkSession, root: str) -> DataFrame:
    """Buyer country, header tax percent and header tax code of each invoice message."""
    return N.header_rows(_enriched(spark, root))


def invoice_tax_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tax percent and tax code of every invoice-message line."""
    return N.line_rows(_enriched(spark, root))


def invoice_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invoice messages that cannot be enriched, kept verbatim with a reason."""
    return N.quarantine_invalid(N.classify_messages(N.parse_messages(Lake(spark, root)["landed_file"])))


def enrichment_outputs(base: str) -> dict:
    """The enrichment job's outputs, built from one batch of landed files."""
    def enriched(batch: DataFrame) -> DataFrame:
        e = N.enrich(N.parse_messages(batch))
        return e.select(*N.enrichment_rows(e).columns, N.enriched_json_column().alias("enriched_json"))

    def quarantined(batch: DataFrame) -> DataFrame:
        return N.quarantine_invalid(N.classify_messages(N.parse_messages(batch)))

    return {"enriched": (f"{base}/enriched", enriched), "quarantine": (f"{base}/quarantine", quarantined)}


def invoice_tax_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Write enriched messages (as JSON) and failures apart; return the enrichment table."""
    base = run_folder(spark, "invoice_tax_enrichment")
    landed = Lake(spark, root)["landed_file"]
    for _, (path, build) in enrichment_outputs(base).items():
        write_table(build(landed), path)
    stored = spark.read.parquet(f"{base}/enriched")
    stored.select("enriched_json").write.text(f"{base}/enriched_messages")
    return stored.select(*[c.split(" ")[0] for c in ENRICHMENT_SCHEMA.split(", ")])


def stream_tax_enrichment(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Enrich landed files as they arrive; stop and restart resume from the checkpoint.

    ``base`` is the stable folder for the checkpoint and outputs; a run given
    the same folder continues where the previous one stopped.
    """
    base = base or run_folder(spark, "stream_tax_enrichment")
    outputs = enrichment_outputs(base)
    lake = Lake(spark, root)
    query = run_stream(landed_stream(spark, lake.stream_path("landed_file")), outputs,
                       f"{base}/checkpoint")
    query.awaitTermination()
    return read_output(spark, f"{base}/enriched", ENRICHMENT_SCHEMA + ", enriched_json string").select(
        *[c.split(" ")[0] for c in ENRICHMENT_SCHEMA.split(", ")])


def supplier_invoice_header(spark: SparkSession, root: str) -> DataFrame:
    """Supplier-invoice request header of each enriched invoice message."""
    return N.supplier_invoice_header(_enriched(spark, root))


def supplier_invoice_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Request attachment entries, skipping attachments with no content."""
    return N.supplier_invoice_attachments(_enriched(spark, root))


def supplier_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Request lines with tax block, category, unit, memo and worktags."""
    return N.supplier_invoice_lines(_enriched(spark, root))


def supplier_invoice_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Submission requests for invoices and adjustments, rendered as XML and written to an outbox table."""
    path = write_table(N.submission_outbox(_enriched(spark, root)), run_folder(spark, "supplier_invoice_outbox"))
    return spark.read.parquet(path)
