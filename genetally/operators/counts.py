"""The two core tables: LoF variants with their calls, and the counts per gene and sample.

Both are sparse. A sample that is hom-ref at all of a gene's variants has no row; its counts are
derived from the gene's variant count and the sample list. Only inherently dense outputs are
expanded (see `genetally.operators.matrix`).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from genetally.functions.genotype import HET, HOM_ALT, HOM_REF, gene_genotype
from genetally.genome import GENE_KEY, on_chromosomes
from genetally.operators.calls import (
    join_distinct_calls,
    has_gt_class,
    select_informative_calls,
    with_call_counts,
)
from genetally.operators.cohort import Cohort, SharedSamples
from genetally.operators.entries import Entries
from genetally.operators.joins import Lookup
from genetally.operators.lof import is_credible_lof
from genetally.operators.samples import find_absent_samples, has_rosters

PAIR_KEY = ["variant_id", "gene_symbol"]
GENE_SAMPLE_KEY = [*GENE_KEY, "s"]

# Pair columns denormalized onto each stored call, so that counting and deferred filtering need no join.
CALL_CONTEXT_COLUMNS = ["variant_id", *GENE_KEY, "pos", "is_pass", "lof_class"]


@dataclass(frozen=True)
class LofTable:
    """LoF pairs, their non-hom-ref calls with depth and quality, the samples, and optional raw VCF `entries`."""

    pairs: DataFrame
    calls: DataFrame
    samples: Cohort
    entries: Entries | None = None

    @classmethod
    def from_calls(
        cls,
        pairs: Lookup,
        calls: DataFrame,
        samples: Cohort,
        fields: Sequence[str] = ("gt", "dp", "gq"),
    ) -> "LofTable":
        """Build the table from a full call set, keeping the given `fields` of the calls that match `pairs`."""
        return cls(
            pairs.table,
            join_distinct_calls(
                select_informative_calls(calls, *fields),
                pairs.select(*CALL_CONTEXT_COLUMNS),
                samples,
            ),
            samples,
        )

    @property
    def parts(self) -> dict[str, DataFrame]:
        sparse_parts = {
            "pairs": self.pairs,
            "calls": self.calls,
            "samples": self.samples.columns,
        }
        return sparse_parts | self.entries.parts if self.entries else sparse_parts

    def credible(self) -> "LofTable":
        """Apply the PASS and confidence filters that a deferred selection skipped."""
        return self._where(is_credible_lof(), self.samples)

    def on(self, chromosomes: Sequence[str]) -> "LofTable":
        return self._where(on_chromosomes(chromosomes), self.samples.on(chromosomes))

    def _where(self, condition: Column, samples: Cohort) -> "LofTable":
        entries = self.entries and self.entries.where(condition)
        return LofTable(
            self.pairs.where(condition), self.calls.where(condition), samples, entries
        )

    def restricted_to(self, shared_samples: SharedSamples) -> "LofTable":
        """Filter to the shared samples. Pairs with no remaining carriers are retained."""
        entries = self.entries and self.entries.of_samples(shared_samples.keep)
        return LofTable(
            self.pairs,
            shared_samples.keep(self.calls, spread_by="variant_id"),
            shared_samples,
            entries,
        )

    def pairs_with_call_counts(self) -> DataFrame:
        """Return the pairs with their het, hom-alt and missing call counts."""
        return with_call_counts(self.pairs, self.calls, PAIR_KEY)

    def gene_counts(self) -> "GeneCounts":
        return GeneCounts(
            count_sites(self.pairs), aggregate_calls(self.calls), self.samples
        )


@dataclass(frozen=True)
class GeneCounts:
    """Gene-by-sample counts in an additive form.

    `sites` holds each gene's `n_variants` (per sample list for VCF input). `tallies` holds `num_hom_alt`,
    `num_het` and `num_missing` for each gene and sample where at least one is nonzero.
    """

    sites: DataFrame
    tallies: DataFrame
    samples: Cohort

    @classmethod
    def from_calls(
        cls, pairs: Lookup, calls: DataFrame, samples: Cohort
    ) -> "GeneCounts":
        """Build the counts from a full call set, aggregating the calls that match `pairs`."""
        return cls(
            count_sites(pairs.table),
            aggregate_calls(
                join_distinct_calls(select_informative_calls(calls), pairs, samples)
            ),
            samples,
        )

    @property
    def parts(self) -> dict[str, DataFrame]:
        return {
            "sites": self.sites,
            "tallies": self.tallies,
            "samples": self.samples.columns,
        }

    @cached_property
    def genes(self) -> DataFrame:
        """One row per gene, with `n_variants`."""
        return (
            _sum_counts(self.sites.drop("roster"), GENE_KEY)
            if has_rosters(self.sites)
            else self.sites
        )

    @cached_property
    def genotypes(self) -> DataFrame:
        """The nonzero cells of the 0/1/2 matrix: `gt_lof` for every gene and carrier."""
        gt_lof = gene_genotype(col("num_hom_alt"), col("num_het"))
        return self.tallies.where(gt_lof != HOM_REF).select(
            *GENE_SAMPLE_KEY, gt_lof.alias("gt_lof")
        )

    @cached_property
    def cells(self) -> DataFrame:
        """`tallies` plus `num_unlisted`, the number of the gene's variants in files that do not list the sample.

        A sample's defined site count for a gene is `n_variants - num_missing - num_unlisted`.
        """
        if not has_rosters(self.sites):
            return self.tallies.withColumn("num_unlisted", lit(0).cast("long"))
        roster_counts = self.sites.withColumnRenamed("n_variants", "num_unlisted")
        unlisted_counts = (
            find_absent_samples(self.samples.columns)
            .join(roster_counts, ["chrom", "roster"])
            .drop("roster")
        )
        return _sum_counts(
            self.tallies.unionByName(unlisted_counts, allowMissingColumns=True),
            GENE_SAMPLE_KEY,
        )

    def on(self, chromosomes: Iterable[str]) -> "GeneCounts":
        chromosomes = list(chromosomes)
        condition = on_chromosomes(chromosomes)
        return GeneCounts(
            self.sites.where(condition),
            self.tallies.where(condition),
            self.samples.on(chromosomes),
        )

    def restricted_to(self, shared_samples: SharedSamples) -> "GeneCounts":
        """Filter to the shared samples, which every file lists. Counts are not summed across chromosomes."""
        return GeneCounts(
            self.genes,
            shared_samples.keep(self.tallies, spread_by="gene_symbol"),
            shared_samples,
        )

    def summed(self) -> "GeneCounts":
        """Sum the unioned counts of several batches into one row per key. The batches must not share variants."""
        sites = _sum_counts(self.sites, self.sites.drop("n_variants").columns)
        return GeneCounts(
            sites, _sum_counts(self.tallies, GENE_SAMPLE_KEY), self.samples
        )


def count_sites(pairs: DataFrame) -> DataFrame:
    """Count LoF pairs per gene and, for VCF input, per sample list."""
    keys = [*GENE_KEY, "roster"] if has_rosters(pairs) else GENE_KEY
    return pairs.groupBy(*keys).agg(count("*").alias("n_variants"))


def aggregate_calls(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count calls by genotype class per gene and sample, and compute any `extra_aggs`."""
    return calls.groupBy(*GENE_SAMPLE_KEY).agg(
        count_if(has_gt_class(HOM_ALT)).alias("num_hom_alt"),
        count_if(has_gt_class(HET)).alias("num_het"),
        count_if(has_gt_class(None)).alias("num_missing"),
        *extra_aggs,
    )


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (
        zeroifnull(F.sum(name)).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*sums)
