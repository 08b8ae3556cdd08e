"""Queries that inspect and import a VCF delivery stored as lines or files in a study's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from genetally.cluster import materialize
from genetally.functions.annotation import declared_names
from genetally.plans.outputs import Outputs
from genetally.plans.quarantine import quarantine
from genetally.plans.vcf_import import import_calls
from genetally.sources import vcf_header, vcf_records
from genetally.sources.tables import Study
from genetally.sources.vcf_integrity import INTACT, file_integrity


def vcf_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered file with its name pattern match, chromosome, batch, and line and sample counts."""
    return vcf_header.build_manifest(Study(spark, data_dir).vcf_lines)


def vcf_file_integrity(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Check the integrity of each compressed file in `vcf_files`, with compression and content details if intact.

    Corrupt files are quarantined in `damaged_files`, and counts per status are written to the `file_integrity` report.
    """
    outputs = Outputs(spark, output_prefix)
    integrity_df = materialize(
        file_integrity(Study(spark, data_dir).table("vcf_files")), "file-integrity"
    )
    corrupt_df = integrity_df.where(col("status") != INTACT).select(
        "chrom", "file_name", col("status").alias("reason")
    )
    corrupt_counts = quarantine(corrupt_df, outputs.table("damaged_files"))
    outputs.write_report(
        "file_integrity",
        {INTACT: integrity_df.count() - sum(corrupt_counts.values())} | corrupt_counts,
    )
    return integrity_df


def vcf_header_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the INFO, FORMAT and FILTER declarations of all selected files."""
    return vcf_header.filter_selected_files(
        vcf_header.parse_declarations(Study(spark, data_dir).vcf_lines)
    ).drop("chrom")


def vcf_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation field names and positions from the header file that applies to all files.

    Raises `HeaderError` if that file does not declare an annotation format.
    """
    description_df = materialize(
        vcf_header.get_header_description(Study(spark, data_dir).vcf_lines),
        "header-description",
    )
    vcf_header.annotation_format(description_df)
    return description_df.select(
        posexplode(declared_names(col("description"))).alias(
            "field_index", "field_name"
        )
    )


def vcf_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file has the expected annotation format and sample list."""
    return vcf_header.detect_header_drift(Study(spark, data_dir).vcf_lines)


def vcf_calls(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Import het, hom-alt and missing calls from valid lines and write them by chromosome with the sample lists."""
    return import_calls(Study(spark, data_dir).vcf_lines, Outputs(spark, output_prefix))


def vcf_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Quarantine invalid data lines, count them per rejection reason, and return them with that reason."""
    lines_df = Study(spark, data_dir).vcf_lines
    parsed_df = vcf_records.parse_lines(
        vcf_header.filter_selected_files(lines_df), vcf_header.column_headers(lines_df)
    )
    quarantine_table = Outputs(spark, output_prefix).table("rejected_lines")
    quarantine(
        vcf_records.select_rejected_lines(vcf_records.with_length_check(parsed_df)),
        quarantine_table,
        strict=strict,
    )
    return quarantine_table.read("rejected").drop("chrom")
