"""Gene pairs whose LoF variants co-occur in the same samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, size

from genetally.cluster import repartition_by_keys
from genetally.functions.general import alias_columns
from genetally.models.sample_matrix import SampleMatrix

GENES_PER_TILE = 256


def find_co_carried_genes(
    matrix: SampleMatrix,
    *,
    min_shared_carriers: int = 2,
    tile_genes: int = GENES_PER_TILE
) -> DataFrame:
    """Return gene pairs with at least `min_shared_carriers` carriers in common, and their `enrichment` over chance.

    Only pairs observed in a sample are generated, and counts are partially aggregated before the shuffle.
    """
    pairs = (
        build_gene_tiles(matrix.rows, tile_genes)
        .select(explode("firsts").alias("a"), "seconds")
        .select("a", explode("seconds").alias("b"))
        .where(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("n_both"))
        .where(col("n_both") >= min_shared_carriers)
    )
    genes_a = matrix.genes.select(
        a="gene", chrom_a="chrom", gene_a="gene_symbol", n_a="n_carriers"
    )
    genes_b = matrix.genes.select(
        b="gene", chrom_b="chrom", gene_b="gene_symbol", n_b="n_carriers"
    )
    annotated_pairs = genes_b.join(
        genes_a.join(pairs, ["a"], spread_by="b"), ["b"], spread_by="a"
    )
    enrichment = (col("n_both") * matrix.n_samples / (col("n_a") * col("n_b"))).alias(
        "enrichment"
    )
    return annotated_pairs.select(
        "chrom_a", "gene_a", "chrom_b", "gene_b", "n_a", "n_b", "n_both", enrichment
    )


def build_gene_tiles(samples: DataFrame, tile_genes: int) -> DataFrame:
    """Return one row per pair of slices of a sample's sorted `genes`, distributing long arrays across partitions."""

    def explode_slice_starts(start: Column) -> Column:
        return explode(sequence(start, size("genes"), lit(tile_genes)))

    slices = alias_columns(
        firsts=F.slice("genes", "first", tile_genes),
        seconds=F.slice("genes", "second", tile_genes),
    )
    tiles = (
        samples.where(size("genes") > 1)
        .withColumn("first", explode_slice_starts(lit(1)))
        .withColumn("second", explode_slice_starts(col("first")))
        .select("s", "first", "second", *slices)
    )
    return repartition_by_keys(tiles, "s", "first", "second")
