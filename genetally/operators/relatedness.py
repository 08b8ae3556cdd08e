"""Detect related samples from shared rare variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    zeroifnull,
)

from genetally.cluster import materialize
from genetally.functions.general import alias_columns
from genetally.operators.calls import join_distinct_calls, select_carrier_calls
from genetally.operators.cohort import SharedSamples
from genetally.operators.components import find_component_roots
from genetally.operators.joins import Lookup


def find_related_pairs(
    calls: DataFrame,
    variants: Lookup,
    samples: SharedSamples,
    *,
    max_carriers: int = 10,
    min_overlap: float = 0.125
) -> DataFrame:
    """Return sample pairs whose rare variant sets have a Jaccard similarity (`overlap`) of at least `min_overlap`.

    A variant is rare if at most `max_carriers` samples carry it. Common variants are filtered out before
    carriers are collected, which bounds the list size and keeps the cost linear in the number of calls.
    """
    carriers = materialize(
        join_distinct_calls(
            select_carrier_calls(calls).drop("gt_class"), variants, samples
        ),
        "carried-variants",
    )
    common_variants = (
        carriers.groupBy("variant_id")
        .count()
        .where(col("count") > max_carriers)
        .drop("count")
    )
    rare_calls = Lookup.stored(common_variants, "common-variants").join(
        carriers, ["variant_id"], "left_anti", spread_by="s"
    )
    rare_counts = Lookup.stored(rare_calls.groupBy("s").count(), "rare-loads")
    pair_counts = (
        rare_calls.groupBy("variant_id")
        .agg(collect_list("s").alias("sharers"))
        .withColumn("s_a", explode("sharers"))
        .withColumn("s_b", explode("sharers"))
        .where(col("s_a") < col("s_b"))
        .groupBy("s_a", "s_b")
        .agg(count("*").alias("n_both"))
    )
    pair_counts = rare_counts.select(s_a="s", n_a="count").join(
        pair_counts, ["s_a"], spread_by="s_b"
    )
    pair_counts = rare_counts.select(s_b="s", n_b="count").join(
        pair_counts, ["s_b"], spread_by="s_a"
    )
    n_either = col("n_a") + col("n_b") - col("n_both")
    overlap = col("n_both") / n_either
    related_pairs = pair_counts.where(overlap >= min_overlap)
    return related_pairs.select(
        "s_a", "s_b", "n_both", *alias_columns(n_either=n_either, overlap=overlap)
    )


def assign_families(pairs: DataFrame, samples: SharedSamples) -> DataFrame:
    """Assign each sample to a family: a connected component of related pairs, identified by its smallest id."""
    roots = find_component_roots(pairs.select("s_a", "s_b")).toDF("s", "family_id")
    members = (
        samples.order()
        .join(roots, "s", "left")
        .select("s", coalesce("family_id", "s").alias("family_id"))
    )
    n_relatives = Lookup.stored(roots.groupBy("family_id").count(), "family-sizes")
    members_with_counts = n_relatives.join(
        members, ["family_id"], "left", spread_by="s"
    )
    return members_with_counts.select(
        "s", "family_id", (zeroifnull("count") + 1).alias("family_size")
    )


def select_unrelated_samples(pairs: DataFrame, samples: SharedSamples) -> SharedSamples:
    """Remove relatives from the cohort, keeping the sample with the smallest id in each family."""
    relatives = find_component_roots(pairs.select("s_a", "s_b")).select(
        col("node").alias("s")
    )
    return SharedSamples(
        Lookup.stored(
            samples.order().join(relatives, "s", "left_anti"), "unrelated-samples"
        )
    )
