"""Executor-side text utilities: size-bounded slicing of Arrow batches and dictionary encoding of tokens."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from genetally.llm import ragged


def text_or_empty(text: Column | str) -> Column:
    """Return `text` as a string column with nulls replaced by the empty string."""
    return coalesce(col(text) if isinstance(text, str) else text, lit("")).cast(
        "string"
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `id` and `text`, so other input columns cannot collide with intermediate column names."""
    return docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )


def schema_with_id(df: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema from the `id` column of `df`, preserving its type, followed by the fields in `fields_ddl`."""
    return StructType(
        [StructField("id", df.schema["id"].dataType), *StructType.fromDDL(fields_ddl)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into size-bounded slices. Individual rows are never split."""
    for batch in batches:
        for start, end in ragged.iter_chunk_ranges(
            ragged.from_arrow(batch[column])[1], ragged.SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def release_freed_memory() -> None:
    """Release unused memory to the OS. Workers are reused across stages and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_columns: Column
) -> Column:
    """Apply `func(texts, *extra_columns)` as an Arrow UDF, one size-bounded slice at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slice_ranges = ragged.iter_chunk_ranges(
            ragged.from_arrow(columns[0])[1], ragged.SLICE_BYTES
        )
        results = [
            func(*(column[start:end] for column in columns))
            for start, end in slice_ranges
        ]
        release_freed_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, result_type)(text_or_empty(text), *extra_columns)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded words or lines: `codes` index into `distinct`, and `bounds` holds each text's offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = cls._encoded(pc.ascii_split_whitespace(texts))
        return tokens._only(pc.binary_length(tokens.distinct).to_numpy() > 0)

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split texts on line feeds, dropping blank lines."""
        tokens = cls._encoded(pc.split_pattern(texts, "\n"))
        return tokens._only(
            pc.binary_length(pc.ascii_trim_whitespace(tokens.distinct)).to_numpy() > 0
        )

    @classmethod
    def _encoded(cls, token_lists: pa.ListArray) -> "Tokens":
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ragged.lengths_to_bounds(token_lists.value_lengths().to_numpy()),
        )

    def _only(self, dictionary_mask: np.ndarray) -> "Tokens":
        if dictionary_mask.all():
            return self
        token_mask = dictionary_mask[self.codes]
        new_codes = np.cumsum(dictionary_mask) - 1
        return Tokens(
            self.distinct.filter(dictionary_mask),
            new_codes[self.codes[token_mask]],
            ragged.lengths_to_bounds(token_mask)[self.bounds],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the token weights in each text. `weights` has one entry per distinct token."""
        return ragged.segment_sum(weights[self.codes], self.bounds)

    def tallied(self) -> tuple["Tokens", np.ndarray]:
        """Return each text's distinct tokens and their frequencies."""
        vocab_size = max(len(self.distinct), 1)
        pairs, counts = np.unique(
            ragged.segment_ids(self.bounds) * vocab_size + self.codes,
            return_counts=True,
        )
        return (
            Tokens(
                self.distinct,
                pairs % vocab_size,
                np.searchsorted(pairs, np.arange(len(self.bounds)) * vocab_size),
            ),
            counts,
        )


def stable_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def count_bytes(strings: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each string that appear in `target_bytes`."""
    data, bounds = ragged.from_arrow(strings)
    is_target = np.zeros(256, bool)
    is_target[list(target_bytes)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), bounds))
