"""Import a VCF delivery as a study that any query in `genetally.queries` can run on.

The files are read once. Confident hom-ref calls are filtered out of each line before its genotypes are
exploded into rows, so the dense matrix is never written or shuffled.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from genetally.cluster import run_concurrently
from genetally.functions import vcf
from genetally.functions.annotation import FORMAT_MARKER
from genetally.functions.general import alias_columns, to_decimal
from genetally.functions.genotype import HOM_REF, gt_class, is_confident
from genetally.operators.joins import Lookup
from genetally.operators.samples import find_absent_samples
from genetally.plans.inputs import VcfInput
from genetally.plans.outputs import Outputs
from genetally.plans.quarantine import quarantine
from genetally.sources import vcf_header, vcf_records
from genetally.sources.tables import SCHEMAS, Study
from genetally.sources.vcf_records import is_rejected, is_valid_line

# Exceeds any file's line or sample count, so a file number and a position can be packed into one unique integer.
_POSITIONS_PER_FILE = 2**32


def import_study(
    source: VcfInput,
    outputs: Outputs,
    traits: DataFrame | None = None,
    *,
    strict: bool = False,
) -> Study:
    """Write the study tables to the `study` output. Invalid input is quarantined and, with `strict`, fails the job.

    A sample absent from a file gets a missing call for each variant in that file. Each chromosome's
    sample list starts with the samples of its first file, followed by ids that appear only in later files.
    """
    spark = outputs.spark
    folder = source.folder.only(batch_prefix=source.batch_prefix)
    rules, headers = run_concurrently(
        spark, lambda: source.rules, folder.column_headers
    )
    scan = folder.scan(
        partial(_parse_study_lines, headers=headers),
        keep=is_valid_line() | is_rejected(),
    )
    headers = scan.intact(headers)
    samples = vcf_header.sample_columns(headers)
    sorted_files = enumerate(
        sorted((int(file.batch), file.name) for file in folder.files)
    )
    file_rows = [(file_no, batch, name) for file_no, (batch, name) in sorted_files]
    files = Lookup.of(
        spark.createDataFrame(
            file_rows, "file_no BIGINT, batch_no INT, file_name STRING"
        )
    )
    now = lit(datetime.now(UTC))
    variants = files.join(
        scan.lines.where(is_valid_line()), ["file_name"], spread_by="line_no"
    ).withColumns(
        {
            "variant_id": col("file_no") * _POSITIONS_PER_FILE + col("line_no"),
            "annotated_at": now,
            "called_at": now,
        }
    )
    info_header_row = (
        vcf.ANNOTATION_KEY,
        ".",
        "String",
        FORMAT_MARKER + "|".join(rules.format.names),
    )
    tables = {
        "variant_records": variants,
        "genotype_calls": _build_calls(variants, samples),
        "sample_columns": _build_chromosome_sample_lists(
            samples, files.join(headers.table, ["file_name"], spread_by="roster")
        ),
        "sample_traits": (
            spark.createDataFrame([], SCHEMAS["sample_traits"])
            if traits is None
            else traits
        ),
        "info_header": spark.createDataFrame([info_header_row], SCHEMAS["info_header"]),
        "consequence_ranks": spark.createDataFrame(
            rules.ranks.items(), SCHEMAS["consequence_ranks"]
        ),
    }

    with outputs.export("study").new_version() as data_dir:

        def write_table(name: str) -> None:
            tables[name].to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
                f"{data_dir}/{name}.parquet"
            )

        quarantine_rejected = partial(
            quarantine, scan.rejected(), outputs.table("broken_lines"), strict=strict
        )
        run_concurrently(
            spark, quarantine_rejected, *(partial(write_table, name) for name in tables)
        )
    return Study(spark, data_dir)


def _parse_study_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Parse VCF lines, adding site quality metrics and sparse `cells`. Raw text is kept only for rejected lines."""
    site_metrics = {
        f"info_{key.lower()}": to_decimal(vcf.info_value(col("info"), key))
        for key in ("QD", "MQ")
    }
    cells = when(is_valid_line(), _sparse_cells_with_quality(col("line_text")))
    parsed = vcf_records.parse_lines(lines, headers).withColumns(
        site_metrics | {"cells": cells}
    )
    return vcf_records.with_rejected_text_only(parsed.drop("info", "format"))


def _sparse_cells_with_quality(line: Column) -> Column:
    """Return an array of (`col_pos`, `gt`, `dp`, `gq`) structs for a line, excluding confident hom-ref calls."""

    def parse_cell(field: Column, index: Column) -> Column:
        quality_fields = vcf.parse_depth_and_quality(field, col("format"))
        return struct(
            *alias_columns(
                col_pos=index.cast("long"), gt=vcf.genotype(field), **quality_fields
            )
        )

    def is_not_confident_hom_ref(cell: Column) -> Column:
        return ~(
            gt_class(cell["gt"]).eqNullSafe(HOM_REF)
            & is_confident(cell["dp"], cell["gq"])
        )

    return F.filter(
        transform(vcf.sample_fields(line), parse_cell), is_not_confident_hom_ref
    )


def _build_calls(variants: DataFrame, samples: Lookup) -> DataFrame:
    site_columns = ["variant_id", "chrom", "roster", "pos", "called_at"]
    listed_calls = vcf_records.with_sample_ids(
        variants.select(*site_columns, inline("cells")), samples
    )
    absent_samples = Lookup.stored(find_absent_samples(samples.table), "absences")
    missing_calls = absent_samples.join(
        variants.select(*site_columns), ["chrom", "roster"], spread_by="variant_id"
    )
    return listed_calls.unionByName(missing_calls, allowMissingColumns=True)


def _build_chromosome_sample_lists(
    samples: Lookup, numbered_headers: DataFrame
) -> DataFrame:
    roster_index = (
        row_number().over(Window.partitionBy("chrom").orderBy(F.min("file_no"))) - 1
    )
    roster_order = Lookup.stored(
        numbered_headers.groupBy("chrom", "roster").agg(roster_index.alias("turn")),
        "roster-order",
    )
    return (
        roster_order.join(
            samples.table.where(isnotnull("s")), ["chrom", "roster"], spread_by="s"
        )
        .groupBy("chrom", "s")
        .agg(F.min(col("turn") * _POSITIONS_PER_FILE + col("col_pos")).alias("col_pos"))
    )
