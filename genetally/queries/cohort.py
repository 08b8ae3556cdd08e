"""Sample-level queries: sample lists, genotype calls, LoF burden and relatedness."""

from pyspark.sql import DataFrame, SparkSession

from genetally.functions.genotype import is_pass
from genetally.genome import AUTOSOMES, on_chromosomes
from genetally.models import hardy_weinberg
from genetally.operators import calls, relatedness, sample_load, samples
from genetally.operators.cohort import ListedSamples, SharedSamples
from genetally.plans.merge import report_samples
from genetally.plans.outputs import Outputs
from genetally.queries.common import (
    compute_chromosome_counts,
    genome_counts,
    find_study_related_pairs,
)
from genetally.sources.tables import Study


def chrom_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sample columns and distinct sample IDs per chromosome."""
    return samples.count_samples_per_chromosome(Study(spark, data_dir).columns)


def shared_samples_positional(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Return the samples retained by a genome-wide merge and write before/after counts to the `samples` report."""
    columns_df = Study(spark, data_dir).columns
    shared = SharedSamples.of(columns_df)
    report_samples(ListedSamples(columns_df), shared, Outputs(spark, output_prefix))
    return shared.order()


def shared_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples listed on every chromosome, regardless of column position."""
    return samples.find_samples_on_all_chromosomes(Study(spark, data_dir).columns)


def dropped_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples dropped by a genome-wide merge, with the reason and their LoF gene counts."""
    study = Study(spark, data_dir)
    return sample_load.with_lof_gene_counts(
        samples.find_dropped_samples(study.columns), compute_chromosome_counts(study)
    )


def genotype_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hom-ref, het, hom-alt and missing genotypes per variant."""
    study = Study(spark, data_dir)
    return calls.count_genotype_classes(
        study.variants, study.calls, ListedSamples(study.columns)
    )


def variant_hardy_weinberg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Hardy-Weinberg exact test on each autosomal PASS variant to detect genotyping errors."""
    study = Study(spark, data_dir)
    variants_df = study.variants.where(on_chromosomes(AUTOSOMES) & is_pass())
    counts_df = calls.count_genotype_classes(
        variants_df, study.calls, ListedSamples(study.columns)
    )
    return hardy_weinberg.with_exact_tests(
        counts_df, "n_hom_ref", "n_het", "n_hom_alt", spread_by="variant_id"
    )


def orphan_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that reference unknown variants or unlisted samples. These are excluded from all counts."""
    study = Study(spark, data_dir)
    return calls.find_orphan_calls(
        study.calls, study.variants, ListedSamples(study.columns)
    )


def sample_lof_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genome-wide LoF burden of each shared sample."""
    return sample_load.compute_lof_load(genome_counts(Study(spark, data_dir)))


def sample_qc_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shared sample's call rate and variant count z-score, and flag QC outliers."""
    study = Study(spark, data_dir)
    variants_df = sample_load.select_passing_autosomal(study.variants)
    return sample_load.compute_call_quality(
        study.calls, variants_df, SharedSamples.of(study.columns)
    )


def related_sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample pairs that share at least 1/8 of their rare variants (twins, duplicates and close relatives)."""
    study = Study(spark, data_dir)
    return find_study_related_pairs(study, SharedSamples.of(study.columns))


def related_sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shared sample to a family, defined as a connected component of related pairs."""
    study = Study(spark, data_dir)
    shared = SharedSamples.of(study.columns)
    return relatedness.assign_families(find_study_related_pairs(study, shared), shared)
