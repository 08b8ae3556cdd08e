"""Reports that explain what the LoF selection keeps and drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    size,
    split,
    when,
)

from genetally.cluster import materialize
from genetally.functions.consequence import (
    APPROVED_SOURCE,
    FLAGGED,
    UNFLAGGED,
    AnnotationRules,
)
from genetally.functions.general import alias_columns
from genetally.functions.genotype import join_alleles, is_pass
from genetally.genome import GENE_KEY, on_chromosomes
from genetally.operators import lof


def compute_filter_funnel(variants: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Count the variants remaining after each step of the default selection, per chromosome."""
    is_valid = ~col("wrong_length")
    is_valid_pass = is_valid & is_pass()
    best_class = array_min("picks.lof_class")

    def is_selected(record: Column) -> Column:
        return (record["lof_class"] == UNFLAGGED) & (
            record["gene_symbol_source"] == APPROVED_SOURCE
        )

    step_counts = alias_columns(
        n_imported=count("*"),
        n_sound=count_if(is_valid),
        n_pass=count_if(is_valid_pass),
        n_canonical=count_if(is_valid_pass & lof.has_lof_pairs()),
        n_hc=count_if(is_valid_pass & (best_class <= FLAGGED)),
        n_unflagged=count_if(is_valid_pass & (best_class == UNFLAGGED)),
        n_approved=count_if(is_valid_pass & exists("picks", is_selected)),
    )
    return (
        lof.with_worst_consequences(variants.where(on_chromosomes()), rules)
        .groupBy("chrom")
        .agg(*step_counts)
    )


def compare_modes(variants: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Count the pairs per gene kept by the default, deferred, all-ids and deferred all-ids selections."""
    pairs = lof.with_site_key(
        lof.select_candidate_pairs(variants, rules, lof.LofSelection(all_ids=True))
    )
    flags = alias_columns(
        approved=lof.has_approved_symbol(), has_term=lof.has_lof_term()
    )
    candidates = materialize(
        pairs.select(*lof.SITE_KEY, "gene_symbol", *flags).hint("rebalance"),
        "lof-candidates",
    )
    is_approved = col("approved")
    has_term = col("has_term")
    approved_counts = candidates.groupBy(*GENE_KEY).agg(
        count_if(is_approved).alias("n_default"),
        count_if(is_approved & has_term).alias("n_deferred"),
    )
    symbol_by_mode = {
        "n_all_ids": F.min("gene_symbol"),
        "n_all_ids_deferred": F.min(when(has_term, col("gene_symbol"))),
    }
    all_ids_counts = (
        candidates.groupBy(*lof.SITE_KEY)
        .agg(*alias_columns(**symbol_by_mode))
        .unpivot("chrom", list(symbol_by_mode), "mode", "gene_symbol")
        .groupBy(*GENE_KEY)
        .agg(*(count_if(col("mode") == mode).alias(mode) for mode in symbol_by_mode))
    )
    return approved_counts.join(all_ids_counts, GENE_KEY, "left").fillna(0)


def count_lof_reasons(variants: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Count each low-confidence reason and warning flag across the worst per-gene records of PASS variants."""
    return (
        lof.select_worst_per_gene(variants.where(is_pass()), rules)
        .unpivot(GENE_KEY, ["lof_filter", "lof_flags"], "field_name", "listed")
        .where(col("listed") != "")
        .withColumn("reasons", array_distinct(array_remove(split("listed", ";"), "")))
        .withColumn("reason", explode("reasons"))
        .groupBy("field_name", "reason")
        .agg(
            count("*").alias("n_pairs"),
            count_if(size("reasons") == 1).alias("n_alone"),
            count_distinct(*GENE_KEY).alias("n_genes"),
        )
    )


def find_duplicate_loci(variants: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Find locus and allele combinations that were imported, and are therefore counted, more than once."""
    screened = lof.screen_variants(
        variants, rules, lof.LofSelection(check_length=False)
    )
    return (
        screened.groupBy("chrom", "pos", join_alleles().alias("allele_text"))
        .agg(
            count("*").alias("n_records"),
            F.min("variant_id").alias("first_variant_id"),
            count_distinct("batch_no").alias("n_batches"),
            count_if(is_pass()).alias("n_pass"),
            count_if(lof.has_lof_pairs() & ~col("wrong_length")).alias("n_lof"),
        )
        .where(col("n_records") > 1)
    )
