"""Sparse 0/1/2 genotype matrix with one row per sample, for distributed linear algebra."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from genetally.cluster import collect_bounded, materialize
from genetally.functions.general import alias_columns
from genetally.genome import GENE_KEY
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup

# Caps the length of each sample row and per-gene parameter vector. The human genome has under 80,000 genes.
MAX_GENES = 250_000

_CATALOGUE_SCHEMA = pa.schema(
    {
        "gene": pa.int32(),
        "chrom": pa.string(),
        "gene_symbol": pa.string(),
        "n_carriers": pa.int64(),
    }
)


@dataclass(frozen=True)
class RowBatch:
    """An Arrow batch of samples in coordinate (COO) format: entry i is `dosage[i]` at (`row[i]`, `gene[i]`)."""

    ids: pa.Array
    row: np.ndarray
    gene: np.ndarray
    dosage: np.ndarray
    n_genes: int

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch, n_genes: int) -> "RowBatch":
        row = np.repeat(
            np.arange(batch.num_rows), batch["genes"].value_lengths().to_numpy()
        )
        dosage = batch["dosages"].flatten().to_numpy().astype(float)
        return cls(
            batch["s"], row, batch["genes"].flatten().to_numpy(), dosage, n_genes
        )

    def times(self, per_gene: np.ndarray) -> np.ndarray:
        """Return X @ `per_gene`. Each row is summed independently and in order, so identical rows give identical results."""
        products = [
            np.bincount(self.row, self.dosage * column[self.gene], len(self.ids))
            for column in per_gene.T
        ]
        return np.column_stack(products).astype(float)

    def transposed_times(self, per_sample: np.ndarray) -> np.ndarray:
        """Return X.T @ `per_sample`."""
        products = [
            np.bincount(self.gene, self.dosage * column[self.row], self.n_genes)
            for column in per_sample.T
        ]
        return np.column_stack(products).astype(float)


@dataclass(frozen=True)
class SampleMatrix:
    """A sparse sample-by-gene matrix with a column for each gene that has a carrier.

    `rows` holds each sample's `genes` and `dosages`, and `genotypes` holds the same entries in long format.
    The `genes` lookup holds each gene's index `gene`, ordered by chromosome and symbol, and its `n_carriers`.
    """

    genotypes: DataFrame
    genes: Lookup
    rows: DataFrame
    n_samples: int
    means: np.ndarray

    @classmethod
    def of(cls, counts: GeneCounts) -> "SampleMatrix":
        """Build the matrix from gene counts over the shared samples."""
        genotypes = materialize(counts.genotypes, "gene-genotypes")
        totals = genotypes.groupBy(*GENE_KEY).agg(
            *alias_columns(n_carriers=count("*"), total=F.sum("gt_lof"))
        )
        catalogue = sorted(collect_bounded(totals, MAX_GENES, "genes"))
        indexed_genes = [
            {"gene": index, **gene.asDict()} for index, gene in enumerate(catalogue)
        ]
        genes = Lookup.of(
            genotypes.sparkSession.createDataFrame(
                pa.Table.from_pylist(indexed_genes, _CATALOGUE_SCHEMA)
            )
        )
        entries = genes.join(genotypes, GENE_KEY, spread_by="s").select(
            "s", struct("gene", "gt_lof").alias("entry")
        )
        rows = (
            entries.unionByName(
                counts.samples.order().select("s"), allowMissingColumns=True
            )
            .groupBy("s")
            .agg(sort_array(collect_list("entry")).alias("entries"))
            .select(
                "s",
                *alias_columns(
                    genes=col("entries.gene"), dosages=col("entries.gt_lof")
                ),
            )
        )
        n_samples = counts.samples.size
        means = np.array([gene.total for gene in catalogue], float) / max(n_samples, 1)
        return cls(genotypes, genes, materialize(rows, "sample-rows"), n_samples, means)

    @property
    def n_genes(self) -> int:
        return len(self.means)

    def map(
        self, func: Callable[[RowBatch], Iterable[Mapping]], schema: str
    ) -> DataFrame:
        """Apply `func` to each batch of samples and return the column mappings it yields as a DataFrame."""
        n_genes = self.n_genes

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    pa.record_batch, func(RowBatch.from_arrow(batch, n_genes))
                )

        return self.rows.mapInArrow(map_partition, schema)

    def sum(
        self, func: Callable[[RowBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum `func` over all batches. Partial sums are computed per partition and merged in a shuffle."""
        n_genes = self.n_genes

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (func(RowBatch.from_arrow(batch, n_genes)) for batch in batches),
                np.zeros(shape),
            ).ravel()
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"place": nonzero_indices, "value": total[nonzero_indices]}
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "place BIGINT, value DOUBLE")
        totals = (
            partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        result = np.zeros(shape)
        result.flat[totals["place"].to_numpy()] = totals["value"].to_numpy()
        return result
