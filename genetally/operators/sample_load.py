"""Per-sample metrics: LoF load, call quality, and LoF gene counts for samples dropped by a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, stddev_pop, try_divide

from genetally.cluster import materialize
from genetally.functions.genotype import HET, HOM_ALT, gene_genotype, is_pass
from genetally.genome import AUTOSOMES, GENE_KEY, on_chromosomes
from genetally.operators.calls import (
    join_distinct_calls,
    has_gt_class,
    select_informative_calls,
    is_carrier_call,
)
from genetally.operators.cohort import SharedSamples
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup


def select_passing_autosomal(variants: DataFrame) -> Lookup:
    """Return the ids of autosomal PASS variants, which are diploid regardless of sex."""
    return Lookup.of(
        variants.where(on_chromosomes(AUTOSOMES) & is_pass()).select("variant_id")
    )


def compute_lof_load(counts: GeneCounts) -> DataFrame:
    """Count each sample's LoF calls across all genes, and its hom-alt, het and uncalled genes."""
    gt_lof = gene_genotype(col("num_hom_alt"), col("num_het"))
    is_undefined = col("num_missing") + col("num_unlisted") == col("n_variants")
    lof_load = (
        Lookup.stored(counts.genes, "genes")
        .join(counts.cells, GENE_KEY, spread_by="s")
        .groupBy("s")
        .agg(
            F.sum("num_hom_alt").alias("num_hom_alt"),
            F.sum("num_het").alias("num_het"),
            count_if(gt_lof == HOM_ALT).alias("n_hom_genes"),
            count_if(gt_lof == HET).alias("n_het_genes"),
            count_if(is_undefined).alias("n_undefined_genes"),
        )
    )
    return (
        counts.samples.order()
        .select("s")
        .distinct()
        .join(lof_load, "s", "left")
        .fillna(0)
    )


def with_lof_gene_counts(samples: DataFrame, counts: GeneCounts) -> DataFrame:
    """Add each sample's het and hom-alt gene counts."""
    genes_per_sample = counts.genotypes.groupBy("s").agg(
        count_if(col("gt_lof") == HET).alias("n_het_genes"),
        count_if(col("gt_lof") == HOM_ALT).alias("n_hom_genes"),
    )
    return samples.join(genes_per_sample, "s", "left").fillna(
        0, ["n_het_genes", "n_hom_genes"]
    )


def compute_call_quality(
    calls: DataFrame,
    variants: Lookup,
    samples: SharedSamples,
    *,
    min_call_rate: float = 0.9,
    max_z: float = 4.0
) -> DataFrame:
    """Compute each sample's call rate and the z-score of its carried variant count over `variants`.

    A low call rate indicates a failed sample; an excess of carried variants indicates contamination.
    """
    call_counts = (
        join_distinct_calls(select_informative_calls(calls), variants, samples)
        .groupBy("s")
        .agg(
            count_if(has_gt_class(None)).alias("n_missing"),
            count_if(is_carrier_call()).alias("n_carried"),
        )
    )
    sample_stats = materialize(
        samples.order().select("s").join(call_counts, "s", "left").fillna(0),
        "sample-calls",
    )
    mean, stddev = map(
        lit,
        sample_stats.select(avg("n_carried"), stddev_pop("n_carried"))
        .fillna(0)
        .first(),
    )
    call_rate = 1 - try_divide("n_missing", lit(variants.n_rows))
    carried_z = try_divide(col("n_carried") - mean, stddev)
    is_outlier = ((call_rate < min_call_rate) | (F.abs(carried_z) > max_z)).eqNullSafe(
        True
    )
    return sample_stats.withColumns(
        {"call_rate": call_rate, "carried_z": carried_z, "outlier": is_outlier}
    )
