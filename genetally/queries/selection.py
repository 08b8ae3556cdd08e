"""Queries that select loss-of-function (LoF) variants from an imported call set in each mode and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from genetally.operators import lof, lof_audit
from genetally.operators.lof import LofSelection
from genetally.plans.inputs import CallSetInput
from genetally.plans.outputs import Outputs
from genetally.plans.stages import store_lof_tables
from genetally.sources.tables import Study


def _select_candidates(study: Study, selection: LofSelection) -> DataFrame:
    return lof.select_candidate_pairs(study.variants, study.rules, selection)


def _store_and_read_pairs(
    study: Study,
    selection: LofSelection,
    output_prefix: str | None,
    overwrite: bool,
    strict: bool,
) -> DataFrame:
    outputs = Outputs(study.spark, output_prefix).within(
        "lof_candidates" if selection.deferred else "lof_pairs"
    )
    source = CallSetInput(study.variants, study.rules)
    store_lof_tables(
        source, outputs, selection=selection, overwrite=overwrite, strict=strict
    )
    return outputs.read_pairs()


def worst_csq_by_gene_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst consequence per variant and gene across canonical transcripts."""
    study = Study(spark, data_dir)
    return lof.select_worst_per_gene(study.variants, study.rules).select(
        "variant_id",
        "gene_symbol",
        "chrom",
        "record_index",
        "transcript_feature_id",
        "gene_symbol_source",
        "most_severe_consequence",
        "lof",
        "lof_flags",
        "lof_class",
        "hgvsc",
    )


def lof_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write and return the LoF pairs: PASS variants with a high-confidence, unflagged LoF in an HGNC-approved gene."""
    return _store_and_read_pairs(
        Study(spark, data_dir), LofSelection(), output_prefix, overwrite, strict
    ).select(
        "variant_id",
        "gene_symbol",
        "chrom",
        "pos",
        "alleles",
        "transcript_feature_id",
        "most_severe_consequence",
    )


def lof_hc_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credible LoF pairs for all genes, flagging whether the gene symbol is HGNC-approved."""
    return _select_candidates(
        Study(spark, data_dir), LofSelection(all_ids=True)
    ).select(
        "variant_id",
        "gene_symbol",
        "chrom",
        "gene_symbol_source",
        "most_severe_consequence",
        lof.has_approved_symbol().alias("approved"),
    )


def lof_csq_set_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write and return deferred-mode candidates: variants of any quality with a LoF term in an HGNC-approved gene."""
    return _store_and_read_pairs(
        Study(spark, data_dir),
        LofSelection(deferred=True),
        output_prefix,
        overwrite,
        strict,
    ).select(
        "variant_id",
        "gene_symbol",
        "chrom",
        "most_severe_consequence",
        "lof",
        "lof_flags",
        "is_pass",
    )


def lof_deferred_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    overwrite: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write the deferred-mode candidates and return those that satisfy the PASS and confidence filters."""
    candidates_df = _store_and_read_pairs(
        Study(spark, data_dir),
        LofSelection(deferred=True),
        output_prefix,
        overwrite,
        strict,
    )
    return candidates_df.where(lof.is_credible_lof()).select(
        "variant_id", "gene_symbol", "chrom", "most_severe_consequence"
    )


def variant_site_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credible LoF pairs from any gene symbol source, deduplicated by locus, alleles and coding site."""
    candidates_df = _select_candidates(
        Study(spark, data_dir), LofSelection(all_ids=True)
    ).select(
        "variant_id",
        "gene_symbol",
        "chrom",
        "pos",
        "alleles",
        "hgvsc",
        "is_pass",
        "lof_class",
    )
    return lof.deduplicate_by_site(candidates_df).select(
        *lof.SITE_KEY, "n_candidates", "variant_id", "gene_symbol"
    )


def lof_variants_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return LoF pairs with the annotation length check disabled, flagging variants that would have failed it."""
    return _select_candidates(
        Study(spark, data_dir), LofSelection(check_length=False)
    ).select(
        "variant_id",
        "gene_symbol",
        "chrom",
        "transcript_feature_id",
        "most_severe_consequence",
        "wrong_length",
    )


def lof_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variants remaining per chromosome after each filter step from import to the LoF table."""
    study = Study(spark, data_dir)
    return lof_audit.compute_filter_funnel(study.variants, study.rules)


def lof_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the LoF pairs retained per gene in each selection mode."""
    study = Study(spark, data_dir)
    return lof_audit.compare_modes(study.variants, study.rules)


def lof_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filter reasons and flags that exclude PASS variants from the credible LoF set."""
    study = Study(spark, data_dir)
    return lof_audit.count_lof_reasons(study.variants, study.rules)


def duplicate_variant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loci that were imported more than once. The default mode counts every duplicate."""
    study = Study(spark, data_dir)
    return lof_audit.find_duplicate_loci(study.variants, study.rules)
