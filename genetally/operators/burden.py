"""Per-gene LoF burden breakdowns: contributing variants, allele frequencies and knockouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from genetally.functions.general import alias_columns
from genetally.functions.genotype import HET, HOM_ALT
from genetally.genome import GENE_KEY
from genetally.operators.calls import has_gt_class, is_carrier_call
from genetally.operators.counts import GENE_SAMPLE_KEY, PAIR_KEY, GeneCounts, LofTable
from genetally.operators.joins import Lookup

VERY_RARE_FREQUENCY = 0.001
RARE_FREQUENCY = 0.01

DEPTH_QUANTILES = {"dp_p05": 0.05, "dp_p50": 0.5, "dp_p95": 0.95}

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def with_allele_frequencies(table: LofTable) -> DataFrame:
    """Add each pair's allele count `ac` and frequency `af`. A haploid call counts as two alleles."""
    ac = col("n_het") + 2 * col("n_hom_alt")
    af = try_divide(ac, 2 * (col("n_samples") - col("n_missing")))
    return table.samples.with_size(table.pairs_with_call_counts()).select(
        *table.pairs.columns, *alias_columns(ac=ac, af=af)
    )


def get_top_variants(frequencies: DataFrame, k: int = 3) -> DataFrame:
    """Return each gene's top `k` observed variants by allele count, with their share of the gene's total.

    Spark limits each partition to the top `k` rows per gene before shuffling for the window.
    """
    observed_variants = frequencies.where(col("ac") > 0)
    gene_totals = observed_variants.groupBy(*GENE_KEY).agg(F.sum("ac").alias("gene_ac"))
    rank_window = Window.partitionBy(*GENE_KEY).orderBy(desc("ac"), "variant_id")
    return (
        observed_variants.withColumn("variant_rank", row_number().over(rank_window))
        .where(col("variant_rank") <= k)
        .join(gene_totals, GENE_KEY)
        .withColumn("gene_share", col("ac") / col("gene_ac"))
        .drop("gene_ac")
    )


def compute_burden_by_frequency(frequencies: Lookup, calls: DataFrame) -> DataFrame:
    """Compute the observed variant count, cumulative frequency and carrier counts per gene and frequency class.

    Each class is an upper bound, so a sample belongs to it if its rarest variant in the gene does.
    Each call is therefore processed once rather than once per class.
    """
    is_hom = has_gt_class(HOM_ALT)
    min_frequencies = (
        frequencies.select(*PAIR_KEY, "ac", "af")
        .join(calls.where(is_carrier_call()), PAIR_KEY, spread_by="s")
        .groupBy(*GENE_SAMPLE_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("ac", "af")),
            *(
                F.min(when(is_hom, col(name))).alias(f"hom_{name}")
                for name in ("ac", "af")
            ),
        )
    )
    in_class = _in_frequency_class(col("ac"), col("af"))
    hom_in_class = _in_frequency_class(col("hom_ac"), col("hom_af"))
    freq_classes = explode(lit(["singleton", "very_rare", "rare", "all"])).alias(
        "freq_class"
    )
    keys = [*GENE_KEY, "freq_class"]
    variant_stats = (
        frequencies.table.select("*", freq_classes)
        .groupBy(*keys)
        .agg(
            count_if(in_class).alias("n_variants"),
            F.sum(when(in_class, col("af"))).alias("cumulative_af"),
        )
    )
    carrier_counts = (
        min_frequencies.select("*", freq_classes)
        .groupBy(*keys)
        .agg(
            count_if(in_class & ~hom_in_class).alias("obs_het_lof"),
            count_if(hom_in_class).alias("obs_hom_lof"),
        )
    )
    return variant_stats.join(carrier_counts, keys, "left").fillna(0)


def _in_frequency_class(ac: Column, af: Column) -> Column:
    """Check whether a variant is observed and in the row's `freq_class`. In a small cohort a singleton can be common."""
    freq_class = col("freq_class")
    in_class = (
        when(freq_class == "singleton", ac == 1)
        .when(freq_class == "very_rare", af <= VERY_RARE_FREQUENCY)
        .when(freq_class == "rare", af <= RARE_FREQUENCY)
        .otherwise(True)
    )
    return when(ac > 0, in_class).otherwise(False)


def find_knockouts(carrier_calls: DataFrame) -> DataFrame:
    """Return gene-sample pairs with a hom-alt call, or with het calls at two or more positions."""

    def collect_positions(genotype_class: int) -> Column:
        return sort_array(collect_set(when(has_gt_class(genotype_class), col("pos"))))

    kind = when(size("hom_positions") > 0, "homozygous").when(
        size("het_positions") > 1, "possible_compound_het"
    )
    return (
        carrier_calls.groupBy(*GENE_SAMPLE_KEY)
        .agg(
            *alias_columns(
                hom_positions=collect_positions(HOM_ALT),
                het_positions=collect_positions(HET),
            )
        )
        .select(*GENE_SAMPLE_KEY, kind.alias("kind"), "hom_positions", "het_positions")
        .where(isnotnull("kind"))
    )


def compute_case_association(counts: GeneCounts, labels: Lookup) -> DataFrame:
    """Compute each gene's 2x2 contingency table of carrier status by `is_case`, with its odds ratio and chi-square.

    Only samples in `labels` are included. The odds ratio adds 0.5 to every cell, so it is always defined.
    """
    is_case = col("is_case")
    label_counts = alias_columns(
        case_carriers=count_if(is_case), control_carriers=count_if(~is_case)
    )
    n_cases, n_controls = labels.table.select(*label_counts).first()
    carrier_counts = (
        labels.join(counts.genotypes, ["s"], spread_by="gene_symbol")
        .groupBy(*GENE_KEY)
        .agg(*label_counts)
    )
    contingency_table = {
        "case_carriers": zeroifnull("case_carriers"),
        "case_others": n_cases - zeroifnull("case_carriers"),
        "control_carriers": zeroifnull("control_carriers"),
        "control_others": n_controls - zeroifnull("control_carriers"),
    }
    a, b, c, d = (count.cast("double") for count in contingency_table.values())
    margin_product = (a + b) * (c + d) * (a + c) * (b + d)
    statistics = alias_columns(
        odds_ratio=(a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)),
        chi_square=try_divide(
            (n_cases + n_controls) * (a * d - b * c) ** 2, margin_product
        ),
    )
    return counts.genes.join(carrier_counts, GENE_KEY, "left").select(
        *GENE_KEY, *alias_columns(**contingency_table), *statistics
    )


def estimate_carriers_by_consequence(
    selected_consequences: DataFrame, carrier_calls: DataFrame
) -> DataFrame:
    """Count variants and approximate distinct carriers per gene and consequence term.

    HyperLogLog sketches ignore duplicate calls and stay small, so the calls themselves are never shuffled.
    """
    keys = [*GENE_KEY, "most_severe_consequence"]
    approx_carriers = hll_sketch_estimate(hll_sketch_agg(xxhash64("s"), _SKETCH_BITS))
    variant_counts = selected_consequences.groupBy(*keys).agg(
        F.count("*").alias("n_variants")
    )
    return variant_counts.join(
        carrier_calls.groupBy(*keys).agg(approx_carriers.alias("approx_carriers")),
        keys,
        "left",
    ).fillna(0)


def estimate_depth_quantiles(carrier_calls: DataFrame) -> DataFrame:
    """Return the call count and approximate `DEPTH_QUANTILES` of read depth per gene and genotype class."""
    keys = [*GENE_KEY, "gt_class"]
    approx_quantiles = percentile_approx(
        "dp", list(DEPTH_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        get("quantiles", index).alias(name)
        for index, name in enumerate(DEPTH_QUANTILES)
    )
    depth_stats = carrier_calls.groupBy(*keys).agg(
        *alias_columns(n_calls=F.count("*"), quantiles=approx_quantiles)
    )
    return depth_stats.select(*keys, "n_calls", *quantile_columns)
