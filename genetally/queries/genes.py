"""Gene-by-sample counts, gene statistics and the 0/1/2 genotype matrix, per chromosome and genome-wide."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, trim, when

from genetally.cluster import run_concurrently, materialize
from genetally.genome import CHROMOSOMES, GENE_KEY
from genetally.operators import lof, recalling, relatedness
from genetally.operators.cohort import SharedSamples
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup
from genetally.operators.matrix import build_dense_counts, build_dense_genotypes
from genetally.operators.samples import SampleMatchMode
from genetally.operators.summary import (
    summarize_genes,
    summarize_genes_by_stratum,
    with_previous_carriers,
)
from genetally.plans import merge, modes, stages
from genetally.plans.inputs import CallSetInput
from genetally.plans.outputs import Outputs
from genetally.plans.run import OverwriteMode, RunOptions, run
from genetally.plans.withdrawal import purge_samples
from genetally.queries.common import (
    compute_chromosome_counts,
    genome_counts,
    load_lof_pairs,
    find_study_related_pairs,
    run_with_listed_samples,
)
from genetally.sources.tables import Study


def gene_sample_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Count hom-alt, het and non-missing LoF calls per gene and sample, and write the counts per chromosome."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    stages.store_gene_counts(
        lambda: compute_chromosome_counts(Study(spark, data_dir)),
        outputs,
        overwrite=overwrite,
    )
    return build_dense_counts(outputs.read_counts())


def gene_gt_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 0/1/2 LoF genotypes in long format, with one row per gene and sample."""
    return build_dense_genotypes(compute_chromosome_counts(Study(spark, data_dir)))


def gene_lof_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Export each gene's LoF carrier counts, allele frequency and observed/expected homozygote ratio per chromosome."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    stages.export_summaries(
        lambda: compute_chromosome_counts(Study(spark, data_dir)),
        outputs,
        overwrite=overwrite,
    )
    return outputs.read_summaries().drop("n_variants")


def gene_gt_lof_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    overwrite: bool = False
) -> DataFrame:
    """Export each chromosome's 0/1/2 genotype matrix, with one row per gene and one column per sample."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    stages.export_matrices(
        lambda: compute_chromosome_counts(Study(spark, data_dir)),
        outputs,
        overwrite=overwrite,
    )
    return outputs.read_matrices()


def union_lof_variants(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Merge the per-chromosome LoF tables into a genome-wide table and return the shared samples' calls."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    stages.store_lof_tables(CallSetInput.of(Study(spark, data_dir)), outputs)
    lof_table = outputs.read_lof()
    merge.store_genome_lof(
        lof_table.restricted_to(SharedSamples.of(lof_table.samples.columns)), outputs
    )
    return outputs.read_genome_lof().calls.select(
        "variant_id", "gene_symbol", "s", "chrom", "pos", "gt", "gt_class"
    )


def union_gene_counts(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Return genome-wide counts for the shared samples. The merge reads only the stored count tables."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    stages.store_gene_counts(
        lambda: compute_chromosome_counts(Study(spark, data_dir)), outputs
    )
    merge.merge(outputs, lof_table=False, exports=False)
    return build_dense_counts(outputs.read_genome_counts())


def gene_lof_summary_allchr(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Export genome-wide gene statistics for the shared samples."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    counts = genome_counts(Study(spark, data_dir))
    merge.export_genome_summary(counts, outputs)
    return outputs.read_genome_summary().drop("n_variants")


def gene_gt_lof_wide_allchr(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Export the genome-wide 0/1/2 genotype matrix, with one column per shared sample."""
    outputs = modes.require_default_mode(Outputs(spark, output_prefix))
    counts = genome_counts(Study(spark, data_dir))
    merge.export_genome_matrix(counts, outputs)
    return outputs.read_genome_matrix(counts.genes)


def overwrite_after_filtering(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Return gene statistics after rerunning with stricter filters, with each gene's previous carrier count.

    The first run counts every variant with a LoF term. The second reuses the stored variant tables,
    applies the PASS and confidence filters to them, and overwrites the counts and exports.
    """
    source = CallSetInput.of(Study(spark, data_dir))
    outputs = Outputs(spark, output_prefix).within("tightened")
    filtered_options = RunOptions(
        CHROMOSOMES, lof.LofSelection(deferred=True), OverwriteMode.AFTER_FILTERING
    )
    run(source, outputs, replace(filtered_options, apply_deferred_filters=False))
    previous_summary_df = materialize(outputs.read_summaries(), "earlier-summaries")
    run(source, outputs, filtered_options)
    return with_previous_carriers(outputs.read_summaries(), previous_summary_df).drop(
        "n_variants"
    )


def withdrawn_samples_purge(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Run the pipeline, purge samples missing from the traits table, and return the genome-wide statistics.

    `n_calls_removed` is the number of het and hom-alt calls purged per gene.
    """
    study = Study(spark, data_dir)
    outputs = Outputs(spark, output_prefix)
    run(CallSetInput.of(study), outputs)
    purge_result = purge_samples(
        outputs,
        study.columns.select("s").distinct().join(study.traits, "s", "left_anti"),
    )
    summary_df = outputs.read_genome_summary().drop("n_variants")
    return summary_df.join(purge_result.removed, GENE_KEY, "left").fillna(
        0, "n_calls_removed"
    )


def gene_lof_summary_by_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genome-wide gene statistics per enrolment centre to reveal population and batch effects."""
    study = Study(spark, data_dir)
    counts = genome_counts(study)
    normalized_centre = lower(trim("centre"))
    centre = (
        when(normalized_centre != "", normalized_centre)
        .otherwise("unknown")
        .alias("centre")
    )
    centre_lookup = Lookup.stored(
        counts.samples.order().join(study.traits, "s", "left").select("s", centre),
        "centres",
    )
    return summarize_genes_by_stratum(counts, centre_lookup, "centre").drop(
        "n_variants"
    )


def gene_lof_summary_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genome-wide gene statistics, matching samples by ID to retain those whose column position varies."""
    return summarize_genes(
        genome_counts(Study(spark, data_dir), SampleMatchMode.ID)
    ).drop("n_variants")


def gene_lof_summary_unrelated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genome-wide gene statistics on one sample per family to avoid overcounting variants in relatives."""
    study = Study(spark, data_dir)

    def load_unrelated_samples() -> SharedSamples:
        shared = SharedSamples.of(study.columns)
        return relatedness.select_unrelated_samples(
            find_study_related_pairs(study, shared), shared
        )

    pairs, samples = run_concurrently(
        spark, lambda: load_lof_pairs(study), load_unrelated_samples
    )
    return summarize_genes(GeneCounts.from_calls(pairs, study.calls, samples)).drop(
        "n_variants"
    )


def gene_lof_summary_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gene statistics, treating calls with depth below 10 or genotype quality below 20 as missing."""
    study = Study(spark, data_dir)
    pairs, samples = run_with_listed_samples(study, lambda: load_lof_pairs(study))
    counts = recalling.count_confident_calls(pairs, study.calls, samples)
    return summarize_genes(counts, sums=["n_masked"]).drop("n_variants")


def gene_lof_summary_allele_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gene statistics, counting only the LoF alleles of multi-allelic variants."""
    study = Study(spark, data_dir)

    def load_pairs_with_alleles() -> Lookup:
        candidates_df = lof.select_candidate_pairs(study.variants, study.rules)
        return lof.build_pair_lookup(
            lof.with_lof_alleles(candidates_df, study.rules), "lof_alleles"
        )

    pairs, samples = run_with_listed_samples(study, load_pairs_with_alleles)
    return summarize_genes(
        recalling.count_lof_allele_calls(pairs, study.calls, samples)
    ).drop("n_variants")
