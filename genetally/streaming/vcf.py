"""Incremental updates to the stored gene-by-sample counts as VCF data arrives.

Counts are additive, so each batch is aggregated independently and appended as one delivery, without
reading earlier counts. Writes are idempotent: a batch replayed after a restart is detected by its batch id.
"""

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from genetally.cluster import collect_bounded, materialize, temporary_scratch
from genetally.filesystem import FileSystem
from genetally.functions.consequence import AnnotationRules
from genetally.operators.counts import LofTable
from genetally.operators.joins import Lookup
from genetally.operators.lof import LofSelection
from genetally.operators.matrix import DENSE_COUNTS_SCHEMA, build_dense_counts
from genetally.plans.deliveries import add_delivery
from genetally.plans.inputs import VcfInput
from genetally.plans.outputs import Outputs
from genetally.plans.quarantine import quarantine
from genetally.sources import vcf_header, vcf_records
from genetally.sources.store import StoredTable
from genetally.sources.vcf_folder import VcfFolder, stream_file_names, hidden
from genetally.streaming.sinks import AVAILABLE_NOW, Trigger, start

_REJECTED_SCHEMA = (
    "chrom STRING, file_name STRING, line_no BIGINT, reason STRING, line_text STRING"
)

# Output directory that holds one quarantine table per batch.
_QUARANTINE_DIR = "quarantine_by_batch"


def start_line_count_stream(
    lines: DataFrame,
    headers: Lookup,
    rules: AnnotationRules,
    outputs: Outputs,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update counts from a stream of VCF lines, in any order or batching. `headers` are their files' column headers."""
    sample_columns = vcf_header.sample_columns(headers)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(outputs.spark):
            screened = vcf_records.screen_lines(
                vcf_records.parse_lines(batch_df, headers), rules, LofSelection()
            )
            filtered_lines = materialize(
                screened.where(vcf_records.is_rejected_or_lof()), "screened-lines"
            )
            table = vcf_records.build_lof_table(
                filtered_lines, sample_columns, LofSelection()
            )
            _commit_delivery(
                table,
                vcf_records.select_rejected_lines(filtered_lines),
                "batch",
                batch_id,
                outputs,
            )

    return start(
        vcf_header.filter_selected_files(lines).writeStream.foreachBatch(process_batch),
        outputs.path("count_stream"),
        trigger,
    )


def start_file_count_stream(
    source: VcfInput,
    outputs: Outputs,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Update counts as files arrive in a delivery folder. Files must be placed there atomically.

    Spark's file source skips `hidden` files, so they are listed separately at startup and on every batch.
    """
    spark = source.folder.spark
    path = source.folder.path
    piece_bytes = source.folder.piece_bytes

    def list_files() -> VcfFolder:
        return VcfFolder.open(spark, path, piece_bytes=piece_bytes).only(
            batch_prefix=source.batch_prefix
        )

    def ingest_files(files: VcfFolder, series: str, batch_id: int) -> None:
        with temporary_scratch(spark):
            _commit_delivery(
                *source.read(files, LofSelection()), series, batch_id, outputs
            )

    def ingest_hidden_files(folder: VcfFolder) -> None:
        for file in filter(hidden, folder.files):
            series = f"file-{sha256(file.name.encode()).hexdigest()[:16]}"
            if not _get_quarantine_table(series, 0, outputs).current():
                ingest_files(replace(folder, files=[file]), series, 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names = {
            name
            for (name,) in collect_bounded(
                batch_df, files_per_batch, "files in a batch"
            )
        }
        folder = list_files()
        ingest_files(
            folder.where(lambda file: file.name in file_names and not hidden(file)),
            "batch",
            batch_id,
        )
        ingest_hidden_files(folder)

    ingest_hidden_files(list_files())
    file_stream = stream_file_names(spark, path, files_per_batch)
    return start(
        file_stream.writeStream.foreachBatch(process_batch),
        outputs.path("count_stream"),
        trigger,
    )


def read_running_counts(outputs: Outputs) -> DataFrame:
    """Read the current counts for each gene and every sample listed in any of that gene's files."""
    chromosomes = list(outputs.counts.current())
    if not chromosomes:
        return outputs.spark.createDataFrame([], DENSE_COUNTS_SCHEMA)
    return build_dense_counts(outputs.read_counts(chromosomes), listed_only=True)


def read_quarantined_lines(outputs: Outputs) -> DataFrame:
    """Read the quarantined lines from all committed batches."""
    spark = outputs.spark
    folder = outputs.path(_QUARANTINE_DIR)
    tables = (
        StoredTable(spark, f"{folder}/{name}")
        for name in FileSystem(spark, folder).names_in(folder)
    )
    paths = [f"{table.location()}/rejected" for table in tables if table.current()]
    return spark.read.schema(_REJECTED_SCHEMA).parquet(*paths)


def _commit_delivery(
    table: LofTable, rejected: DataFrame, series: str, batch_id: int, outputs: Outputs
) -> None:
    """Commit one delivery. Its quarantine table is written last and serves as the completion marker."""
    add_delivery(table, series, outputs, number=batch_id)
    quarantine(rejected, _get_quarantine_table(series, batch_id, outputs))


def _get_quarantine_table(series: str, batch_id: int, outputs: Outputs) -> StoredTable:
    return StoredTable(
        outputs.spark, f"{outputs.path(_QUARANTINE_DIR)}/{series}-{batch_id}"
    )
