"""Parsing helpers for VCF file names, header declarations and data fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from genetally.functions.general import substring_after, let, alias_columns
from genetally.genome import CHROMOSOMES

# The columns of a data line that come before the samples.
FIXED_COLUMNS = ("CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT")
COLUMN_HEADER = "#CHROM"

# The INFO key that holds the annotation.
ANNOTATION_KEY = "vep"

# Input files are named like exome_c21_b0_v1.vcf.gz: chromosome 21, batch 0.
NAME_PATTERN = f"c({'|'.join(CHROMOSOMES)})_b([0-9]+)"
NAME_SUFFIX = ".vcf.gz"

# By default, the header of this chromosome and batch defines the annotation format for all files.
HEADER_CHROM, HEADER_BATCH = "21", "0"

_DECLARATION_PATTERN = r"(?s)^##(INFO|FORMAT|FILTER)=<(.*)>\z"

# Maps header declaration attributes to output column names.
_ATTRIBUTES = {
    "ID": "field_id",
    "Number": "value_count",
    "Type": "value_type",
    "Description": "description",
}


def parse_file_name(file_name: str) -> tuple[str, str] | None:
    """Return the chromosome and batch number from a file name, or None if it is not a call set file."""
    match = re.search(NAME_PATTERN, file_name)
    return (match[1], match[2]) if match and file_name.endswith(NAME_SUFFIX) else None


def file_chrom(file_name: Column) -> Column:
    """Extract the chromosome, as in `parse_file_name`; null if the name does not match."""
    return _extract_name_part(file_name, 1)


def file_batch(file_name: Column) -> Column:
    """Extract the batch number as a string, as in `parse_file_name`; null if the name does not match."""
    return _extract_name_part(file_name, 2)


def is_call_set_file(file_name: Column) -> Column:
    return file_name.endswith(NAME_SUFFIX) & file_name.rlike(NAME_PATTERN)


def _extract_name_part(file_name: Column, group: int) -> Column:
    return when(
        is_call_set_file(file_name), regexp_extract(file_name, NAME_PATTERN, group)
    )


def is_data_line(line: Column) -> Column:
    return (line != "") & ~line.startswith("#")


def split_line(line: Column) -> Column:
    """Split a line into the fixed columns plus one string of all sample columns, which can be megabytes long."""
    return split(line, "\t", len(FIXED_COLUMNS) + 1)


def fixed_field(parts: Column, name: str) -> Column:
    """Return one of the `FIXED_COLUMNS` from a split line."""
    return get(parts, FIXED_COLUMNS.index(name))


def field_count(parts: Column) -> Column:
    """Count the tab-separated fields in a split line without splitting the sample columns."""
    samples = get(parts, len(FIXED_COLUMNS))
    n_tabs = octet_length(samples) - octet_length(replace(samples, lit("\t")))
    return size(parts) + zeroifnull(n_tabs)


def sample_fields(line: Column) -> Column:
    """Return one field per sample: ids for the column header, genotypes for a data line."""
    return coalesce(split(get(split_line(line), len(FIXED_COLUMNS)), "\t"), array())


def sparse_cells(line: Column) -> Column:
    """Return `col_pos` and the raw `field` for each sample in a data line, omitting `0/0` and `0|0` calls."""

    def build_cell(field: Column, index: Column) -> Column:
        call = struct(*alias_columns(col_pos=index.cast("long"), field=field))
        return when(~substring(field, 1, 4).isin("0/0:", "0|0:", "0/0", "0|0"), call)

    return array_compact(transform(sample_fields(line), build_cell))


def genotype(field: Column) -> Column:
    return substring_index(field, ":", 1)


def parse_depth_and_quality(field: Column, format_keys: Column) -> dict[str, Column]:
    """Parse a sample's `dp` and `gq` using the line's FORMAT keys; each is null unless it is one to nine digits."""

    def parse_int_value(name: str) -> Column:
        text = get(
            split(field, ":"), (array_position(format_keys, name) - 1).cast("int")
        )
        return when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))

    return {"dp": parse_int_value("DP"), "gq": parse_int_value("GQ")}


def parse_filters(text: Column) -> Column:
    """Parse FILTER into an array: empty for PASS, null if filters were not applied."""
    return when(text == "PASS", array()).when(text != ".", split(text, ";"))


def info_value(info: Column, key: str) -> Column:
    """Return the value of the first INFO entry named `key`, or null if there is none."""
    return _first_value(split(info, ";"), key)


def info_list(info: Column, key: str) -> Column:
    """Split the `info_value` on commas; null if it is absent, empty or `.`."""
    return let(
        info_value(info, key),
        lambda value: when(~value.isin("", "."), split(value, ",")),
    )


def is_declaration(line: Column) -> Column:
    """Return whether a line declares an INFO, FORMAT or FILTER field. The prefix check allows predicate pushdown."""
    return line.startswith("##") & line.rlike(_DECLARATION_PATTERN)


def parse_declaration(line: Column) -> Column:
    """Parse a declaration into a struct of `section`, `field_id`, `value_count`, `value_type` and `description`.

    Attributes are separated by unquoted commas. For duplicate attributes, the first value is used.
    """

    def build_struct(attributes: Column) -> Column:
        values = (
            regexp_replace(
                _first_value(attributes, attribute), r'(?s)^"(.*)"\z', "$1"
            ).alias(name)
            for attribute, name in _ATTRIBUTES.items()
        )
        return struct(
            lower(regexp_extract(line, _DECLARATION_PATTERN, 1)).alias("section"),
            *values,
        )

    body = regexp_extract(line, _DECLARATION_PATTERN, 2)
    return let(
        regexp_extract_all(body, lit('(?:[^,"]++|"[^"]*+"?)++'), 0), build_struct
    )


def _first_value(items: Column, name: str) -> Column:
    return substring_after(
        get(F.filter(items, lambda item: item.startswith(f"{name}=")), 0), "="
    )
