"""The samples over which calls are counted: either per chromosome, or shared by all chromosomes.

Calls are sparse, so hom-ref cells are inferred from the cohort, which defines a matrix's samples,
sample count and column order.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from genetally.functions.general import string_array
from genetally.genome import CHROMOSOMES, on_chromosomes
from genetally.operators.joins import Lookup
from genetally.operators.samples import (
    SampleMatchMode,
    chromosome_bit,
    find_shared_samples,
)


class Cohort(ABC):
    columns: DataFrame
    """The sample table that is stored alongside a result."""

    list_key: tuple[str, ...]
    """The key columns that identify a sample list within the cohort."""

    @abstractmethod
    def order(self) -> DataFrame:
        """Return one row per sample list and distinct sample `s`, with its lowest `col_pos`."""

    @abstractmethod
    def keep(self, df: DataFrame, *, spread_by: str) -> DataFrame:
        """Filter to rows whose sample is listed for their `chrom`. `spread_by` must vary within a skewed sample."""

    @abstractmethod
    def with_size(self, df: DataFrame) -> DataFrame:
        """Add `n_samples`, the sample count for the row's `chrom`, which must be one of the 24 chromosomes."""

    @abstractmethod
    def per_chromosome(self, per_list_df: DataFrame) -> DataFrame:
        """Expand each sample list's rows to every `chrom` that the list applies to."""

    @abstractmethod
    def on(self, chromosomes: Iterable[str]) -> "Cohort":
        """Return the cohort for the given chromosomes."""


class ListedSamples(Cohort):
    """A cohort with one sample list per chromosome, defined by a `columns` table."""

    list_key = ("chrom",)

    def __init__(self, columns: DataFrame):
        self.columns = columns

    @cached_property
    def membership(self) -> Lookup:
        """One row per sample, with a bitmask of the chromosomes that list it. Other contigs get separate rows.

        This is 24 times smaller than the sample lists, so it can still be broadcast at biobank scale.
        """
        membership_df = self.columns.groupBy("s", _other_contig()).agg(
            bit_or(_contig_bit()).alias("contig_bits")
        )
        return Lookup.stored(membership_df, "membership")

    def indexed(self) -> "ListedSamples":
        """Materialize `membership` eagerly, so that it can overlap with other jobs."""
        _ = self.membership
        return self

    def with_listed_flag(self, df: DataFrame, *, spread_by: str) -> DataFrame:
        """Add `listed`: whether the row's sample is listed for its `chrom`."""
        keyed = df.select("*", _other_contig())
        joined = self.membership.join(
            keyed, ["s", "other_contig"], "left", spread_by=spread_by
        )
        is_listed = zeroifnull("contig_bits").bitwiseAND(_contig_bit()) != 0
        return joined.withColumn("listed", is_listed).drop(
            "other_contig", "contig_bits"
        )

    def keep_known(self, df: DataFrame, *, spread_by: str) -> DataFrame:
        """Filter to rows whose sample is in any sample list, for calls whose chromosome is not known yet."""
        return self.membership.select("s").join(
            df, ["s"], "left_semi", spread_by=spread_by
        )

    def sizes(self) -> DataFrame:
        return self.columns.groupBy("chrom").agg(count_distinct("s").alias("n_samples"))

    def order(self) -> DataFrame:
        return (
            self.columns.where(isnotnull("s"))
            .groupBy("chrom", "s")
            .agg(F.min("col_pos").alias("col_pos"))
        )

    def keep(self, df: DataFrame, *, spread_by: str) -> DataFrame:
        return (
            self.with_listed_flag(df, spread_by=spread_by)
            .where("listed")
            .drop("listed")
        )

    def with_size(self, df: DataFrame) -> DataFrame:
        chromosome_sample_counts = broadcast(
            self.on(CHROMOSOMES).sizes()
        )  # At most 24 rows.
        return df.join(chromosome_sample_counts, "chrom", "left").fillna(
            0, ["n_samples"]
        )

    def per_chromosome(self, per_list_df: DataFrame) -> DataFrame:
        return per_list_df

    def on(self, chromosomes: Iterable[str]) -> "ListedSamples":
        return ListedSamples(self.columns.where(on_chromosomes(chromosomes)))


class SharedSamples(Cohort):
    """A cohort with a single list of distinct samples (`s`, `col_pos`) that applies to every chromosome."""

    list_key = ()

    def __init__(self, members: Lookup):
        self.columns = members.table
        self.size = members.n_rows
        self._members = members

    @classmethod
    def of(
        cls, columns: DataFrame, matching: SampleMatchMode = SampleMatchMode.POSITION
    ) -> "SharedSamples":
        """Build a cohort from the samples common to all sample lists in a `columns` table."""
        return cls(
            Lookup.stored(find_shared_samples(columns, matching), "shared-samples")
        )

    def order(self) -> DataFrame:
        return self.columns

    def keep(self, df: DataFrame, *, spread_by: str = "s") -> DataFrame:
        return self._members.select("s").join(
            df, ["s"], "left_semi", spread_by=spread_by
        )

    def with_size(self, df: DataFrame) -> DataFrame:
        return df.withColumn("n_samples", lit(self.size).cast("long"))

    def per_chromosome(self, per_list_df: DataFrame) -> DataFrame:
        return per_list_df.withColumn("chrom", explode(string_array(CHROMOSOMES)))

    def on(self, chromosomes: Iterable[str]) -> "SharedSamples":
        return self


def _other_contig() -> Column:
    return when(on_chromosomes(), "").otherwise(col("chrom")).alias("other_contig")


def _contig_bit() -> Column:
    return coalesce(chromosome_bit(), lit(1 << len(CHROMOSOMES)))
