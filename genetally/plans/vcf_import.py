"""Import all variants or calls in a delivery, including non-LoF ones, for use outside the LoF pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from genetally.functions import vcf
from genetally.genome import CHROMOSOMES
from genetally.plans.outputs import Outputs
from genetally.plans.quarantine import quarantine
from genetally.sources import vcf_header, vcf_records
from genetally.sources.vcf_folder import VcfFolder
from genetally.sources.vcf_records import VARIANT_COLUMNS, is_rejected, is_valid_line


def import_variants(
    folder: VcfFolder, outputs: Outputs, *, strict: bool = False
) -> DataFrame:
    """Write valid data lines as typed rows without genotypes, partitioned by chromosome, and return them.

    Malformed lines and corrupt files are quarantined. With `strict`, they also fail the job.
    """
    headers = folder.column_headers()
    chromosomes = folder.chromosomes or CHROMOSOMES

    def parse_variants(lines: DataFrame) -> DataFrame:
        return vcf_records.with_rejected_text_only(
            vcf_records.parse_lines(lines, headers)
        ).drop("info", "format")

    scan = folder.scan(parse_variants, keep=is_valid_line() | is_rejected())

    def quarantine_rejected() -> None:
        quarantine(
            scan.rejected(), outputs.table("broken_lines"), chromosomes, strict=strict
        )

    table = outputs.table("variants")
    variants = scan.lines.where(is_valid_line()).select(*VARIANT_COLUMNS, "line_no")
    table.write({"variants": variants}, chromosomes, alongside=[quarantine_rejected])
    return table.read("variants", chromosomes)


def import_calls(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the het, hom-alt and missing calls in `lines`, partitioned by chromosome, and return their genotypes.

    Depth, quality and the ordered sample lists are also written. The `files` part maps each file to its sample list.
    """
    headers = vcf_header.column_headers(lines)
    samples = vcf_header.sample_columns(headers)
    valid_lines = vcf_records.parse_lines(
        vcf_header.filter_selected_files(lines), headers
    ).where(is_valid_line())
    cells = vcf.sparse_cells(col("line_text"))
    parts = {
        "calls": vcf_records.extract_line_calls(
            valid_lines, cells, samples, "file_name", "chrom", "pos", "alleles"
        ),
        "samples": samples.table,
        "files": headers.table.select("file_name", "roster"),
    }
    table = outputs.table("vcf_calls")
    table.write(parts)
    return table.read("calls").drop("dp", "gq")
