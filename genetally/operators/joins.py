"""Joins that handle skewed keys.

A failed sample, a common variant or a long gene can account for a third of a call set. The smaller side
of such a join is measured and, if it fits the broadcast limit, broadcast to avoid shuffling the calls.
Otherwise both sides are shuffled, and hot keys are salted in proportion to their row counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from genetally.cluster import materialize, get_shuffle_partitions
from genetally.functions.general import bit_mask

# Session config key for the maximum size, in measured bytes, of a broadcast lookup table.
BROADCAST_LIMIT_SETTING = "spark.genetally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Any key outside the top MAX_HOT_KEYS accounts for less than 0.5% of the rows.
MAX_HOT_KEYS = 200

# Bloom filter load factors, with false positive rates of about 1% and 50% respectively.
_KEYS_PER_WORD, _KEYS_PER_FULL_WORD = 4, 32

_SKEW_SAMPLE_FRACTION = 0.02
_SALTS_PER_PARTITION = 4
_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its size statistics.

    `content_bytes` holds the uncompressed size of each variable-width column. File sizes are
    unsuitable because they can underestimate a list of ids by a factor of 100.
    """

    table: DataFrame
    n_rows: int
    content_bytes: Mapping[str, int]

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Compute size statistics for a table that is cheap to re-read."""
        variable_width_columns = [
            field.name
            for field in table.schema
            if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        ]
        size_aggs = (
            zeroifnull(F.sum(octet_length(table[name].cast("string"))))
            for name in variable_width_columns
        )
        n_rows, *sizes = table.select(F.count("*"), *size_aggs).first()
        return cls(table, n_rows, dict(zip(variable_width_columns, sizes)))

    @classmethod
    def stored(cls, df: DataFrame, label: str) -> "Lookup":
        """Materialize an expensive DataFrame to scratch space and compute size statistics on the result."""
        return cls.of(materialize(df, label))

    @property
    def n_bytes(self) -> int:
        return self.n_rows * _WORD_BYTES * (1 + len(self.table.columns)) + sum(
            self.content_bytes.values()
        )

    def select(self, *names: str, **renamed: str) -> "Lookup":
        """Select and optionally rename columns, reusing the existing size statistics."""
        source_columns = {name: name for name in names} | renamed
        sizes = {
            name: self.content_bytes.get(source, 0)
            for name, source in source_columns.items()
        }
        return Lookup(
            self.table.select(*source_columns.values()).toDF(*source_columns),
            self.n_rows,
            sizes,
        )

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: str,
        stored: bool = False
    ) -> DataFrame:
        """Join a batch or streaming `df` to the lookup table: inner, left, left_semi or left_anti.

        `spread_by` is a column of `df` that varies within a hot key. A shuffle join first estimates key
        frequencies. To avoid computing `df` twice, it is materialized to scratch space, unless it is already
        `stored` and its keys are cheap to re-read.
        """
        if self.n_bytes <= _get_broadcast_limit(df):
            return df.join(broadcast(self.table), list(on), how)
        if stored or df.isStreaming:
            return salted_join(df, self.table, on, how, spread_by=spread_by)
        # The row id is stable once materialized, and it also distinguishes exact duplicates.
        hashed_df = df.withColumn(
            "spread", F.hash(spread_by, monotonically_increasing_id())
        )
        return salted_join(
            materialize(hashed_df, "join-input"),
            self.table,
            on,
            how,
            spread_by="spread",
        ).drop("spread")

    def possible_matches(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Prefilter `df` for a selective inner join, keeping all matching rows and some false positives.

        A table that is too large to broadcast may still have a Bloom filter that fits the limit, and rows
        rejected by the filter are never shuffled. Each key sets three bits of one 64-bit word.
        """
        broadcast_limit = _get_broadcast_limit(df)
        n_words = min(
            math.ceil(self.n_rows / _KEYS_PER_WORD),
            broadcast_limit // (3 * _WORD_BYTES),
        )
        if (
            self.n_bytes <= broadcast_limit
            or self.n_rows >= _KEYS_PER_FULL_WORD * n_words
        ):
            return df
        key_hash = _key_hash(df, on)
        word_index = pmod(key_hash, n_words)
        first_bit, second_bit, third_bit = (
            bit_mask(shiftright(key_hash, shift)) for shift in (46, 52, 58)
        )
        mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        bloom_df = self.table.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        return df.join(
            broadcast(bloom_df),
            (bloom_df.word == word_index) & (bloom_df.bits.bitwiseAND(mask) == mask),
            "left_semi",
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    stream_salts: int = 8
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of `df` by the value of `spread_by`.

    The salt also includes the row's source partition id. This spreads out exact duplicates and, unlike
    a random salt, is deterministic across task retries.

    Rows of `lookup_df` are replicated once per salt of their key. A stream's hot keys cannot be known
    in advance, so every key of a streaming `df` gets `stream_salts` salts.
    """
    n_salts = lit(stream_salts) if df.isStreaming else estimate_salts_per_key(df, on)
    salted_df = df.withColumn(
        "salt", pmod(F.hash(spread_by, spark_partition_id()), n_salts)
    )
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")


def estimate_salts_per_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Estimate how many salts each join key needs so that each salt bucket fills a fraction of a partition.

    Key frequencies are estimated by sampling. They affect only partitioning, never the join result.
    """
    key_hash = _key_hash(df, on)
    key_counts = (
        df.select(key_hash.alias("key"))
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_key_counts = dict(key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    rows_per_salt = max(
        top_key_counts.pop(None, 0)
        / (_SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
        1,
    )
    salt_counts = {
        key: math.ceil(count / rows_per_salt)
        for key, count in top_key_counts.items()
        if count > rows_per_salt
    }
    if not salt_counts:
        return lit(1)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    return when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key using the types in `df`, so equal keys hash equally even if one side's type is wider."""
    return xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
