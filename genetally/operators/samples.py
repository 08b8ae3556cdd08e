"""Compare sample lists to find the samples they have in common.

A `columns` table has one row per list and position: `chrom`, `col_pos` and the sample id `s`. An
imported call set has one list per chromosome. VCF files for the same chromosome can have different
lists, so VCF input has an extra `roster` column that identifies each distinct list. An empty list
is represented by a single row with a null id.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from genetally.functions.general import map_lookup, string_array
from genetally.genome import CHROMOSOMES, on_chromosomes

_CHROMOSOME_BITS = {chrom: 1 << index for index, chrom in enumerate(CHROMOSOMES)}


class SampleMatchMode(StrEnum):
    """How samples are matched across sample lists."""

    POSITION = "position"
    """The sample must be at the same column position in every list."""

    ID = "id"
    """The sample must appear in every list, at any position."""


def has_rosters(df: DataFrame) -> bool:
    return "roster" in df.columns


def chromosome_bit() -> Column:
    """Map `chrom` to a bit flag so that a set of chromosomes fits in one bitmask; null for other contigs."""
    return map_lookup(col("chrom"), _CHROMOSOME_BITS)


def find_shared_samples(
    columns: DataFrame, matching: SampleMatchMode = SampleMatchMode.POSITION
) -> DataFrame:
    """Return the samples retained by a genome-wide merge, with `col_pos` as their sort key.

    For VCF input, only the available files are compared. An imported call set must list all 24
    chromosomes, or the result is empty.
    """
    columns = columns.where(on_chromosomes())
    if has_rosters(columns):
        list_key = ["chrom", "roster"]
        n_lists = columns.select(count_distinct("chrom", "roster")).scalar()
    else:
        list_key = ["chrom"]
        n_lists = lit(len(CHROMOSOMES))
    listed_samples = columns.where(isnotnull("s"))
    min_col_pos = F.min("col_pos").alias("col_pos")
    if matching is SampleMatchMode.POSITION:
        return (
            listed_samples.groupBy("s", "col_pos")
            .count()
            .where(col("count") == n_lists)
            .groupBy("s")
            .agg(min_col_pos)
        )
    return (
        listed_samples.groupBy("s", *list_key)
        .agg(min_col_pos)
        .groupBy("s")
        .agg(
            min_by("col_pos", struct(*list_key)).alias("col_pos"),
            count("*").alias("count"),
        )
        .where(col("count") == n_lists)
        .drop("count")
    )


def find_absent_samples(columns: DataFrame) -> DataFrame:
    """Pair each sample in a chromosome's VCF files with every `roster` of that chromosome that omits it.

    Both collected sets are small: one id per distinct sample list of a chromosome, normally just one.
    """
    columns = columns.where(on_chromosomes())
    rosters_by_chrom = broadcast(
        columns.groupBy("chrom").agg(collect_set("roster").alias("rosters"))
    )  # At most 24 rows
    return (
        columns.where(isnotnull("s"))
        .groupBy("chrom", "s")
        .agg(collect_set("roster").alias("listed_in"))
        .join(rosters_by_chrom, "chrom")
        .select(
            "chrom", "s", explode(array_except("rosters", "listed_in")).alias("roster")
        )
    )


def count_samples_per_chromosome(columns: DataFrame) -> DataFrame:
    """Count sample columns and distinct ids for each of the 24 chromosomes. All counts should be equal."""
    chromosomes = columns.sparkSession.range(1).select(
        explode(string_array(CHROMOSOMES)).alias("chrom")
    )
    sample_counts = columns.groupBy("chrom").agg(
        count("*").alias("n_columns"), count_distinct("s").alias("n_ids")
    )
    first_chrom_count = (
        columns.where(on_chromosomes(CHROMOSOMES[:1])).select(count("*")).scalar()
    )
    all_counts = chromosomes.join(sample_counts, "chrom", "left").fillna(0)
    return all_counts.withColumn("same_as_first", col("n_columns") == first_chrom_count)


def compute_sample_presence(columns: DataFrame) -> DataFrame:
    """Summarize each sample's presence across the chromosomes of an imported call set.

    `n_chroms` is the number of chromosomes that list the sample, `col_pos` is its position on chromosome 1,
    and `same_position` is true if it appears at the same column position on every chromosome.
    """
    chrom_bits = col("chrom_bits")
    on_first_chrom = chrom_bits.bitwiseAND(_CHROMOSOME_BITS[CHROMOSOMES[0]]) != 0
    return (
        columns.where(on_chromosomes())
        .groupBy("s", "col_pos")
        .agg(bit_or(chromosome_bit()).alias("chrom_bits"))
        .groupBy("s")
        .agg(
            bit_count(bit_or(chrom_bits)).alias("n_chroms"),
            F.min(when(on_first_chrom, col("col_pos"))).alias("col_pos"),
            bool_or(bit_count(chrom_bits) == len(CHROMOSOMES)).alias("same_position"),
        )
    )


def find_samples_on_all_chromosomes(columns: DataFrame) -> DataFrame:
    """Return the `compute_sample_presence` rows for samples listed on every chromosome, at any position."""
    return (
        compute_sample_presence(columns)
        .where(col("n_chroms") == len(CHROMOSOMES))
        .drop("n_chroms")
    )


def find_dropped_samples(columns: DataFrame) -> DataFrame:
    """Return samples dropped by a merge by position: `absent` from a chromosome, or `moved` to another column."""
    reason = when(col("n_chroms") < len(CHROMOSOMES), "absent").otherwise("moved")
    return (
        compute_sample_presence(columns)
        .where(~col("same_position"))
        .select("s", "n_chroms", reason.alias("reason"))
    )
