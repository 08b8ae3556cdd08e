"""Gene-level burden queries over LoF variants and their carriers."""

from pyspark.sql import DataFrame, SparkSession

from genetally.cluster import materialize
from genetally.functions.genotype import is_pass
from genetally.genome import AUTOSOMES, GENE_KEY
from genetally.models import constraint, hardy_weinberg
from genetally.models.co_carriers import find_co_carried_genes
from genetally.models.sample_matrix import SampleMatrix
from genetally.operators import burden, lof, phase
from genetally.operators.calls import (
    join_distinct_calls,
    select_carrier_calls,
    join_calls_to_variants,
)
from genetally.operators.joins import Lookup
from genetally.operators.summary import summarize_genes
from genetally.queries.common import (
    genome_counts,
    load_lof_pairs,
    load_lof_table,
    run_with_listed_samples,
)
from genetally.sources.tables import Study


def gene_knockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples with potential biallelic LoF in a gene: homozygotes and possible compound hets."""
    study = Study(spark, data_dir)
    pairs, samples = run_with_listed_samples(
        study, lambda: load_lof_pairs(study, "pos")
    )
    return burden.find_knockouts(
        join_calls_to_variants(select_carrier_calls(study.calls), pairs, samples)
    )


def gene_homozygote_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genome-wide statistics for autosomal genes, with a Hardy-Weinberg exact test for homozygote deficit.

    A low `oe` alone may be due to chance. A low `p_hom_deficit` suggests that biallelic loss is not tolerated.
    """
    summary = summarize_genes(genome_counts(Study(spark, data_dir)).on(AUTOSOMES)).drop(
        "n_variants"
    )
    return hardy_weinberg.with_exact_tests(
        summary, "no_lofs", "obs_het_lof", "obs_hom_lof", spread_by="gene_symbol"
    )


def gene_lof_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genes by LoF intolerance, using PASS sites with at least one carrier."""
    study = Study(spark, data_dir)
    consequences, samples = run_with_listed_samples(
        study, lambda: _load_approved_consequences(study, "pos", "alleles", "lof_class")
    )
    calls = join_calls_to_variants(
        select_carrier_calls(study.calls),
        consequences.select("variant_id", "chrom"),
        samples,
    )
    observed_variants = calls.select("variant_id").distinct()
    return constraint.compute_lof_constraint(
        consequences.table.join(observed_variants, "variant_id")
    )


def compound_het_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that co-occurring LoF variants in a gene are in trans."""
    return phase.estimate_phase(
        load_lof_table(Study(spark, data_dir), store_calls=True)
    )


def gene_top_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three LoF variants per gene by allele count."""
    frequencies = burden.with_allele_frequencies(
        load_lof_table(Study(spark, data_dir), "most_severe_consequence")
    )
    return burden.get_top_variants(materialize(frequencies, "lof-frequencies")).select(
        *GENE_KEY,
        "variant_rank",
        "variant_id",
        "pos",
        "most_severe_consequence",
        "ac",
        "af",
        "gene_share"
    )


def rare_lof_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's LoF variant count, cumulative allele frequency and carrier counts at four frequency thresholds."""
    table = load_lof_table(Study(spark, data_dir), store_calls=True)
    return burden.compute_burden_by_frequency(
        Lookup.stored(burden.with_allele_frequencies(table), "lof-frequencies"),
        table.calls,
    )


def gene_burden_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between LoF carrier status and case status for each gene."""
    study = Study(spark, data_dir)
    counts = genome_counts(study)
    labels = counts.samples.keep(study.traits.select("s", "is_case").dropna())
    return burden.compute_case_association(counts, Lookup.stored(labels, "labels"))


def gene_pair_co_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gene pairs that share LoF carriers, e.g. because of overlapping genes or linked variants."""
    return find_co_carried_genes(SampleMatrix.of(genome_counts(Study(spark, data_dir))))


def approx_gene_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier counts per gene and consequence term, over all PASS variants in HGNC-approved genes."""
    study = Study(spark, data_dir)
    consequences, samples = run_with_listed_samples(
        study, lambda: _load_approved_consequences(study)
    )
    return burden.estimate_carriers_by_consequence(
        consequences.table,
        join_calls_to_variants(
            select_carrier_calls(study.calls), consequences, samples
        ),
    )


def approx_lof_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate read depth quantiles for each gene's het and hom-alt LoF calls."""
    study = Study(spark, data_dir)
    pairs, samples = run_with_listed_samples(study, lambda: load_lof_pairs(study))
    return burden.estimate_depth_quantiles(
        join_distinct_calls(
            select_carrier_calls(study.calls.dropna(subset="dp"), "dp"), pairs, samples
        )
    )


def _load_approved_consequences(study: Study, *extra_columns: str) -> Lookup:
    """Load the most severe consequence per PASS variant and HGNC-approved gene, plus any `extra_columns`."""
    worst_consequences = lof.select_worst_per_gene(
        study.variants.where(is_pass()), study.rules
    )
    return lof.build_pair_lookup(
        worst_consequences.where(lof.has_approved_symbol()),
        "most_severe_consequence",
        *extra_columns
    )
