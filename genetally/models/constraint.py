"""Per-gene loss-of-function constraint: observed LoF sites versus the number expected from synonymous sites."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    rank,
    try_divide,
    when,
)

from genetally.functions.consequence import UNFLAGGED
from genetally.functions.general import alias_columns
from genetally.genome import GENE_KEY

SYNONYMOUS = "synonymous_variant"
TAIL_PROBABILITY = 0.05


def compute_lof_constraint(worst_consequences: DataFrame) -> DataFrame:
    """Compute per-gene constraint from the most severe consequences of observed variants.

    Records are deduplicated by locus and alleles. `exp_lof` is the gene's `obs_syn` times the ratio of LoF to
    synonymous sites across all genes, and `oe` is `obs_lof / exp_lof`. A small gene can have a low `oe` by chance,
    so `decile` ranks genes by `oe_upper`, the upper 95% confidence bound. The window functions process only one
    row per gene.
    """
    site_conditions = {
        "obs_lof": col("lof_class") == UNFLAGGED,
        "obs_syn": col("most_severe_consequence") == SYNONYMOUS,
    }
    sites = worst_consequences.groupBy(*GENE_KEY, "pos", "alleles").agg(
        *(bool_or(condition).alias(name) for name, condition in site_conditions.items())
    )
    genes = sites.groupBy(*GENE_KEY).agg(
        *(count_if(name).alias(name) for name in site_conditions)
    )

    total_lof, total_syn = (
        F.sum(name).over(Window.partitionBy()) for name in site_conditions
    )
    expected = genes.withColumn(
        "exp_lof", try_divide(col("obs_syn") * total_lof, total_syn)
    )
    ratios = alias_columns(
        oe=try_divide("obs_lof", "exp_lof"),
        oe_upper=try_divide(_upper_bounds("obs_lof"), "exp_lof"),
    )
    rank_window = Window.partitionBy(isnull("oe_upper"))
    decile = floor(
        10
        * (rank().over(rank_window.orderBy("oe_upper")) - 1)
        / F.count("*").over(rank_window)
    )
    return expected.select("*", *ratios).withColumn(
        "decile", when(isnotnull("oe_upper"), decile.cast("int"))
    )


def poisson_upper_bound(count: int) -> float:
    """Use bisection to find the Poisson mean at which P(X <= `count`) equals `TAIL_PROBABILITY`."""
    events = np.arange(count + 1)
    log_factorials = np.cumsum(np.log(np.maximum(events, 1)))
    low = count
    high = count + 4 * math.sqrt(count + 1)
    for _ in range(60):
        mean = (low + high) / 2
        is_mean_too_low = (
            np.exp(events * math.log(mean) - mean - log_factorials).sum()
            > TAIL_PROBABILITY
        )
        low, high = (mean, high) if is_mean_too_low else (low, mean)
    return mean


def _upper_bounds(count: str) -> Column:
    def compute_bounds(counts: pa.Array) -> pa.Array:
        encoded = counts.dictionary_encode()
        return pa.array(
            map(poisson_upper_bound, encoded.dictionary.to_pylist()), pa.float64()
        ).take(encoded.indices)

    return arrow_udf(compute_bounds, "DOUBLE")(count)
