"""Chromosome names and the key columns that identify a gene."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import col

AUTOSOMES = tuple(str(number) for number in range(1, 23))
CHROMOSOMES = (*AUTOSOMES, "X", "Y")

# A symbol can occur on both X and Y, so genes use a composite key of chromosome and symbol.
GENE_KEY = ["chrom", "gene_symbol"]


def on_chromosomes(chromosomes: Iterable[str] = CHROMOSOMES) -> Column:
    """Return a filter for rows whose `chrom` is in `chromosomes`. Supports pushdown and partition pruning."""
    return _cached_chromosome_filter(tuple(chromosomes))


@lru_cache
def _cached_chromosome_filter(chromosomes: tuple[str, ...]) -> Column:
    """Build the chromosome filter. Cached because nearly every step uses it and each name costs a JVM call."""
    return col("chrom").isin(*chromosomes)
