"""Dense forms of the gene-by-sample counts: one row per cell, or tab-delimited genotypes per gene.

The matrix is split into tiles of one gene and one block of adjacent columns. Only the sparse
cells are shuffled; zeros are filled in within each tile. Tile size is bounded regardless of
skew in any gene, sample or chromosome.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_union,
    arrays_zip,
    col,
    collect_list,
    concat,
    floor,
    get,
    inline,
    lit,
    posexplode,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from genetally.cluster import materialize, repartition_by_keys
from genetally.genome import GENE_KEY
from genetally.operators.cohort import Cohort
from genetally.operators.counts import GENE_SAMPLE_KEY, GeneCounts

BLOCK_COLUMNS = 1024

# Output schema of `build_dense_counts`, for jobs that produce no counts.
DENSE_COUNTS_SCHEMA = "chrom STRING, gene_symbol STRING, s STRING, num_hom_alt BIGINT, num_het BIGINT, defined_sites BIGINT"

# Tiles are partitioned by chromosome and block, so each block's sample ids are shuffled to only one partition.
_BLOCK_KEY = ["chrom", "block"]


class SampleBlocks:
    """A cohort's columns split into blocks. `blocks` holds the ordered ids (`members`) per sample list and `block`."""

    def __init__(self, samples: Cohort, block_columns: int = BLOCK_COLUMNS):
        self.samples = samples
        block = floor(col("col_pos") / block_columns).alias("block")
        members = sort_array(collect_list(struct("col_pos", "s")))["s"].alias("members")
        self.blocks = materialize(
            samples.order().groupBy(*samples.list_key, block).agg(members),
            "column-blocks",
        )

    def rows(
        self, genes: DataFrame, cells: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        """Densify the sparse `cells` to one row per gene and sample, filling missing `value_columns` with zeros."""
        block_members = repartition_by_keys(
            self.samples.per_chromosome(self.blocks), *_BLOCK_KEY
        )
        tiles = self._tiles(genes, cells, ["s", *value_columns]).join(
            block_members.hint("merge"), _BLOCK_KEY
        )
        # array_union puts the samples that have a cell first, and arrays_zip pads the remaining cells with nulls.
        sample_cells = arrays_zip(
            array_union("cells.s", "members").alias("s"), col("cells").alias("cell")
        )
        zero_filled = (zeroifnull(f"cell.{name}").alias(name) for name in value_columns)
        return tiles.select(*genes.columns, inline(sample_cells)).select(
            *genes.columns, "s", *zero_filled
        )

    def digit_runs(self, counts: GeneCounts) -> DataFrame:
        """Format the 0/1/2 matrix as `text` per gene and `block`, with a tab and a digit for each sample.

        A schema with one column per sample would be too wide at biobank scale, so the text is built by
        filling the gaps between carriers with zeros.
        """
        slots = concat(array(lit(-1)), "cells.slot")

        def format_zeros_between(previous_slot: Column, next_slot: Column) -> Column:
            return repeat(lit("\t0"), next_slot - previous_slot - 1)

        def format_padded_carrier(cell: Column, index: Column) -> Column:
            return concat(
                format_zeros_between(get("slots", index), cell["slot"]),
                lit("\t"),
                cell["gt_lof"],
            )

        text = concat(
            array_join(transform("cells", format_padded_carrier), ""),
            format_zeros_between(array_max("slots"), col("width")),
        )
        tiles = self._tiles(
            counts.genes.select(*GENE_KEY), counts.genotypes, ["gt_lof"]
        )
        return tiles.withColumn("slots", slots).select(
            *GENE_KEY, "block", text.alias("text")
        )

    def _tiles(
        self, genes: DataFrame, cells: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        """Return one row per gene and block, with its `width` and its sparse `cells` sorted by `slot` in the block.

        A gene whose chromosome has no samples gets one row with a null block.
        """
        list_key = self.samples.list_key
        tile_key = [*GENE_KEY, "block"]
        slots = self.blocks.select(
            *list_key, "block", posexplode("members").alias("slot", "s")
        ).hint("merge")
        tile_cells = cells.join(slots, [*list_key, "s"]).select(
            *tile_key, struct("slot", *value_columns).alias("cell")
        )
        block_widths = self.samples.per_chromosome(
            self.blocks.withColumn("width", size("members")).drop("members")
        )
        tile_metadata = genes.join(block_widths, "chrom", "left")
        metadata_aggs = (
            F.max(name).alias(name)
            for name in tile_metadata.columns
            if name not in tile_key
        )
        return (
            repartition_by_keys(
                tile_metadata.unionByName(tile_cells, allowMissingColumns=True),
                *_BLOCK_KEY,
            )
            .groupBy(*tile_key)
            .agg(sort_array(collect_list("cell")).alias("cells"), *metadata_aggs)
        )


def build_dense_counts(
    counts: GeneCounts,
    *,
    listed_only: bool = False,
    gene_metadata: DataFrame | None = None,
    block_columns: int = BLOCK_COLUMNS,
) -> DataFrame:
    """Return `num_hom_alt`, `num_het` and `defined_sites` for every gene and sample, including zeros.

    With `listed_only`, a sample has no row for a gene if none of the gene's files lists it.
    `gene_metadata` holds extra per-gene columns, which are joined before exploding to one row per sample.
    """
    genes = (
        counts.genes
        if gene_metadata is None
        else counts.genes.join(gene_metadata, GENE_KEY, "left")
    )
    value_columns = ["num_hom_alt", "num_het", "num_missing", "num_unlisted"]
    dense_df = SampleBlocks(counts.samples, block_columns).rows(
        genes, counts.cells, value_columns
    )
    listed_sites = col("n_variants") - col("num_unlisted")
    defined_sites = (listed_sites - col("num_missing")).alias("defined_sites")
    metadata_columns = [
        name for name in genes.columns if name not in counts.genes.columns
    ]
    filtered_df = dense_df.where(listed_sites > 0) if listed_only else dense_df
    return filtered_df.select(
        *GENE_SAMPLE_KEY, "num_hom_alt", "num_het", defined_sites, *metadata_columns
    )


def build_dense_genotypes(
    counts: GeneCounts, *, block_columns: int = BLOCK_COLUMNS
) -> DataFrame:
    """Return the 0/1/2 genotype `gt_lof` for every gene and sample. Samples with no defined call get 0."""
    return SampleBlocks(counts.samples, block_columns).rows(
        counts.genes.select(*GENE_KEY), counts.genotypes, ["gt_lof"]
    )
