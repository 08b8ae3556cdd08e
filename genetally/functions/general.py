"""Column helpers for single evaluation, collection literals, strict numeric parsing and substring extraction."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    get,
    inline,
    lit,
    map_from_arrays,
    pmod,
    replace,
    split,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns in a `select`, evaluating it once per row.

    The optimizer inlines a plain projection into every downstream filter that references it, but does
    not inline generator output.
    """
    return inline(array(struct_col))


def string_array(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def map_lookup(key: Column, mapping: Mapping[str, int]) -> Column:
    """Look up `key` in a small mapping, returning null if it is absent."""
    map_col = map_from_arrays(
        string_array(mapping), lit(list(mapping.values())).cast("array<int>")
    )
    return try_element_at(map_col, key)


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `bit_index` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(bit_index, 64).cast("int")
    )


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; null on invalid input or overflow."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def to_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null otherwise, including for `NaN`."""
    return when(
        text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        text.try_cast("double"),
    )


def substring_before(text: Column, delimiter: str) -> Column:
    """Return the text before the first `delimiter`, or null if it is not found."""
    return when(text.contains(delimiter), substring_index(text, delimiter, 1))


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the text after the first `delimiter`, or null if it is not found."""
    return get(split(text, re.escape(delimiter), 2), 1)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text such as `%20`, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
