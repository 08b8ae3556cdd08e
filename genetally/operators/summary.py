"""Per-gene carrier statistics, including observed versus expected homozygotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from genetally.functions.general import alias_columns
from genetally.functions.genotype import HET, HOM_ALT, gene_genotype
from genetally.genome import GENE_KEY
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup

STATISTIC_COLUMNS = [
    "no_lofs",
    "obs_het_lof",
    "obs_hom_lof",
    "defined",
    "p",
    "exp_hom_lof",
    "oe",
]


def summarize_genes(counts: GeneCounts, sums: Sequence[str] = ()) -> DataFrame:
    """Compute `STATISTIC_COLUMNS` and `n_variants` for each gene over its cohort.

    `defined` counts samples with a defined call in the gene. Of these, `obs_hom_lof` have a hom-alt call,
    `obs_het_lof` only het calls, and `no_lofs` neither. Under Hardy-Weinberg equilibrium the fraction
    without any LoF allele is (1 - p)^2, which gives the LoF allele frequency `p`, the expected
    homozygotes `exp_hom_lof` and the observed/expected ratio `oe`. Division by zero returns null.

    `sums` lists additional tally columns to sum per gene.
    """
    return _with_statistics(
        _count_samples(
            counts.samples.with_size(counts.genes), counts.cells, GENE_KEY, sums
        )
    )


def summarize_genes_by_stratum(
    counts: GeneCounts, strata: Lookup, stratum_col: str
) -> DataFrame:
    """Compute the statistics per gene and stratum. `strata` maps every sample `s` to a `stratum_col` value."""
    samples = counts.samples
    members = strata.join(samples.order(), ["s"], spread_by="col_pos")
    stratum_sizes = samples.per_chromosome(
        members.groupBy(*samples.list_key, stratum_col).agg(
            count("*").alias("n_samples")
        )
    )
    cells = strata.join(counts.cells, ["s"], spread_by="gene_symbol")
    return _with_statistics(
        _count_samples(
            counts.genes.join(stratum_sizes, "chrom"),
            cells,
            [*GENE_KEY, stratum_col],
            (),
        )
    )


def with_previous_carriers(
    summary: DataFrame, previous_summary: DataFrame
) -> DataFrame:
    """Add `carriers_before`, each gene's carrier count in `previous_summary`, or null if the gene was absent."""
    n_carriers = col("obs_het_lof") + col("obs_hom_lof")
    return summary.join(
        previous_summary.select(*GENE_KEY, n_carriers.alias("carriers_before")),
        GENE_KEY,
        "left",
    )


def _count_samples(
    populations: DataFrame, cells: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Count each population's carriers and defined samples from its sparse cells.

    Cells are pre-aggregated into a histogram of undefined site counts before the union with the gene rows,
    which avoids skew from genes that are carried or missing in most of the cohort. A sample is undefined
    if it falls in the highest bin and that bin's `num_undefined` equals the gene's variant count.
    """
    gt_lof = gene_genotype(col("num_hom_alt"), col("num_het"))
    histogram = cells.groupBy(
        *keys, (col("num_missing") + col("num_unlisted")).alias("num_undefined")
    ).agg(
        count("*").alias("n_cells"),
        count_if(gt_lof == HET).alias("obs_het_lof"),
        count_if(gt_lof == HOM_ALT).alias("obs_hom_lof"),
        *(F.sum(name).alias(name) for name in sums),
    )
    n_undefined_samples = when(
        F.max("num_undefined") == F.max("n_variants"),
        max_by("n_cells", "num_undefined"),
    )
    return (
        populations.unionByName(histogram, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*sums, "obs_het_lof", "obs_hom_lof")
            ),
            (F.max("n_samples") - n_undefined_samples.otherwise(0)).alias("defined"),
            F.max("n_variants").alias("n_variants"),
        )
    )


def _with_statistics(sample_counts: DataFrame) -> DataFrame:
    hets = col("obs_het_lof")
    homs = col("obs_hom_lof")
    defined = col("defined")
    non_carriers = defined - hets - homs
    allele_freq = 1 - sqrt(try_divide(non_carriers, defined))
    expected_homs = defined * allele_freq * allele_freq
    derived_cols = alias_columns(
        no_lofs=non_carriers,
        p=allele_freq,
        exp_hom_lof=expected_homs,
        oe=try_divide(homs, expected_homs),
    )
    leading_cols = [
        name
        for name in sample_counts.columns
        if name not in (*STATISTIC_COLUMNS, "n_variants")
    ]
    return sample_counts.select("*", *derived_cols).select(
        *leading_cols, *STATISTIC_COLUMNS, "n_variants"
    )
