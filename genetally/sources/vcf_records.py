"""Parsing of VCF data lines into typed variants and sparse calls.

At biobank scale, a line has a few hundred bytes of site fields followed by megabytes of genotypes.
Site fields are parsed for every line. Genotype fields are counted, but only split for the lines
that pass a job's filter.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnotnull,
    split,
    struct,
    transform,
    when,
)

from genetally.functions import vcf
from genetally.functions.annotation import has_wrong_length, parse_records
from genetally.functions.consequence import AnnotationRules
from genetally.functions.general import (
    let,
    alias_columns,
    expand_struct_once,
    to_decimal,
)
from genetally.functions.genotype import HOM_REF, gt_class
from genetally.operators import lof
from genetally.operators.calls import has_gt_class
from genetally.operators.cohort import ListedSamples
from genetally.operators.counts import CALL_CONTEXT_COLUMNS, LofTable
from genetally.operators.entries import Entries
from genetally.operators.joins import Lookup
from genetally.rejection import RejectionReason

VARIANT_COLUMNS = [
    "file_name",
    "chrom",
    "pos",
    "alleles",
    "qual",
    "filters",
    "info_vep",
]


def is_valid_line() -> Column:
    """Return whether a line was successfully parsed into a variant."""
    return isnotnull("pos")


def is_rejected() -> Column:
    return isnotnull("reason")


def is_rejected_or_lof() -> Column:
    """Return whether a screened line is needed downstream because it is rejected or has LoF pairs."""
    return is_rejected() | lof.has_lof_pairs()


def parse_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Add variant columns to valid data lines and a rejection `reason` to malformed ones.

    `lines` come from the selected files, and `headers` are their `column_headers`. Header and empty
    lines are retained with nulls for both. If the reader supplies the fixed columns as `lead` and the
    field count as `n_fields`, the genotypes are not scanned.
    """
    line = col("line_text")
    n_columns = col("n_columns")
    is_presplit = "lead" in lines.columns
    site_text = col("lead") if is_presplit else line

    def validate_fields(parts: Column) -> Column:
        n_fields = col("n_fields") if is_presplit else vcf.field_count(parts)
        reason = (
            when(n_columns.isNull(), RejectionReason.NO_HEADER)
            .when(
                (n_columns < len(vcf.FIXED_COLUMNS)) | (n_fields != n_columns),
                RejectionReason.FIELD_COUNT,
            )
            .when(
                ~vcf.fixed_field(parts, "POS").rlike(r"^[0-9]{1,9}\z"),
                RejectionReason.BAD_POS,
            )
        )
        return struct(
            *alias_columns(
                reason=reason, site=F.slice(parts, 1, len(vcf.FIXED_COLUMNS))
            )
        )

    get_field = partial(vcf.fixed_field, when(~is_rejected(), col("site")))
    variant_cols = alias_columns(
        pos=get_field("POS").cast("int"),
        alleles=concat(array(get_field("REF")), split(get_field("ALT"), ",")),
        qual=to_decimal(get_field("QUAL")),
        filters=vcf.parse_filters(get_field("FILTER")),
        info_vep=vcf.info_list(get_field("INFO"), vcf.ANNOTATION_KEY),
        info=get_field("INFO"),
        format=split(get_field("FORMAT"), ":"),
    )
    return (
        headers.select("file_name", "n_columns", "roster")
        .join(lines, ["file_name"], "left", spread_by="line_no")
        .select(
            "*",
            expand_struct_once(
                when(
                    vcf.is_data_line(line),
                    let(vcf.split_line(site_text), validate_fields),
                )
            ),
        )
        .select(
            *lines.drop("lead", "n_fields").columns, "roster", "reason", *variant_cols
        )
    )


def with_length_check(parsed: DataFrame) -> DataFrame:
    """Reject otherwise valid lines that have an annotation record of the wrong length."""
    return _reject_wrong_length(
        parsed, has_wrong_length(parse_records(col("info_vep")))
    )


def screen_lines(
    parsed: DataFrame, rules: AnnotationRules, selection: lof.LofSelection
) -> DataFrame:
    """Reduce each line to its LoF `picks` and their sparse `cells`, or to its raw text if it is rejected."""
    line = col("line_text")
    lof_cols = {"cells": vcf.sparse_cells(line)}
    if selection.whole_lines:

        def to_named_struct(record: Column) -> Column:
            return struct(
                *(
                    rules.format.field(record, name).alias(name)
                    for name in rules.format.positions
                )
            )

        lof_cols["info"] = split("info", ";")
        lof_cols["annotation"] = transform(
            parse_records(col("info_vep"), selection.repair), to_named_struct
        )
        lof_cols["sample_text"] = get(vcf.split_line(line), len(vcf.FIXED_COLUMNS))
    validated = _reject_wrong_length(
        lof.screen_variants(parsed, rules, selection), selection.rejects()
    )
    screened = validated.withColumns(
        {name: when(lof.has_lof_pairs(), expr) for name, expr in lof_cols.items()}
    )
    return with_rejected_text_only(
        screened.drop(*{"info", "info_vep", "wrong_length"} - lof_cols.keys())
    )


def with_rejected_text_only(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line_text", when(is_rejected(), col("line_text")))


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_rejected()).select(
        "chrom", "file_name", "line_no", "reason", "line_text"
    )


def with_sample_ids(cells: DataFrame, sample_columns: Lookup) -> DataFrame:
    """Add sample id `s` from the `sample_columns` lookup. If a file repeats an id, keep only its first column."""
    return (
        sample_columns.join(cells, ["chrom", "roster", "col_pos"], spread_by="pos")
        .where("is_first")
        .drop("is_first")
    )


def extract_line_calls(
    lines: DataFrame, cells: Column, sample_columns: Lookup, *context_cols: str
) -> DataFrame:
    """Explode `cells` into one row per non-hom-ref call, with `context_cols`, `s`, `col_pos` and the call's values."""
    field = col("field")
    gt = vcf.genotype(field)
    call_cols = alias_columns(
        gt=gt,
        gt_class=gt_class(gt),
        **vcf.parse_depth_and_quality(field, col("format"))
    )
    calls = (
        lines.select(
            *dict.fromkeys(["chrom", "roster", "pos", "format", *context_cols]),
            inline(cells)
        )
        .select("*", *call_cols)
        .where(~has_gt_class(HOM_REF))
        .drop("field", "format")
    )
    return with_sample_ids(calls, sample_columns).select(
        *context_cols, "s", "col_pos", "gt", "gt_class", "dp", "gq"
    )


def build_lof_table(
    screened: DataFrame, sample_columns: Lookup, selection: lof.LofSelection
) -> LofTable:
    """Build the LoF table from screened lines, using file name and line number as the variant id."""
    variants = screened.where(lof.has_lof_pairs()).withColumn(
        "variant_id", struct("file_name", "line_no")
    )
    pairs = lof.extract_lof_pairs(
        variants.drop("file_name", "line_no", "reason"), selection
    )
    samples = ListedSamples(sample_columns.table.drop("is_first"))
    calls = extract_line_calls(
        pairs, col("cells"), sample_columns, *CALL_CONTEXT_COLUMNS
    )
    first_columns = sample_columns.table.where("is_first").drop("is_first")
    entries = (
        Entries.of(pairs, CALL_CONTEXT_COLUMNS, first_columns)
        if selection.whole_lines
        else None
    )
    return LofTable(
        pairs.drop("cells", "format", "sample_text"), calls, samples, entries
    )


def _reject_wrong_length(parsed: DataFrame, wrong_length: Column) -> DataFrame:
    return parsed.withColumn(
        "reason",
        coalesce("reason", when(wrong_length, RejectionReason.ANNOTATION_LENGTH)),
    )
