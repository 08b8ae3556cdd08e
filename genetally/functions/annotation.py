"""Parsing of annotation text: comma-separated records of `|`-delimited fields.

The loss-of-function annotator also writes commas inside its own fields. These are replaced with
semicolons ("repaired") before the text is split. A record with the wrong field count indicates
that an embedded comma was missed.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    exists,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from genetally.errors import HeaderError
from genetally.functions.general import (
    substring_after,
    substring_before,
    let,
    to_decimal,
)

# Number of fields in a valid record.
RECORD_FIELDS = 45

# Marker that precedes the field names in the annotation's INFO description.
FORMAT_MARKER = "Format: "

# Prefixes of the flags and info keys that follow an embedded comma in LoF_flags and LoF_info.
PROBLEM_PREFIXES = (
    "PHYLOCSF_",
    "NON_CAN_SPLICE",
    "NAGNAG_SITE",
    "SINGLE_EXON",
    "GERP_DIST",
    "BP_DIST",
    "DIST_FROM_LAST_EXON",
    "50_BP_RULE",
    "PERCENTILE:",
    "ANN_ORF:",
    "MAX_ORF:",
    "INTRON_SIZE:",
    "DE_NOVO_DONOR",
)

# Low-confidence reasons, which appear as a comma-separated list in LoF_filter.
FILTER_NAMES = (
    "END_TRUNC",
    "INCOMPLETE_CDS",
    "EXON_INTRON_UNDEF",
    "SMALL_INTRON",
    "ANC_ALLELE",
    "NON_DONOR_DISRUPTING",
    "NON_ACCEPTOR_DISRUPTING",
    "RESCUE_DONOR",
    "RESCUE_ACCEPTOR",
    "GC_TO_GT_DONOR",
    "5UTR_SPLICE",
    "3UTR_SPLICE",
)

_PREFIX_PATTERN = "|".join(PROBLEM_PREFIXES)
_FILTER_PATTERN = "|".join(FILTER_NAMES)


class RepairRule(StrEnum):
    """Rule for distinguishing commas embedded in a field from record separators."""

    IMPORT = "import"
    """Match any comma before one of `PROBLEM_PREFIXES` or `FILTER_NAMES`."""

    INTERNAL = "internal"
    """Match a comma before one of `PROBLEM_PREFIXES`, or between two `FILTER_NAMES`."""

    def continues_field(self, before: Column, after: Column) -> Column:
        """Return whether the comma between two text fragments is embedded in a field."""
        if self is RepairRule.IMPORT:
            return after.rlike(f"^(?:{_PREFIX_PATTERN}|{_FILTER_PATTERN})")
        between_filters = after.rlike(f"^(?:{_FILTER_PATTERN})") & before.rlike(
            rf"(?:{_FILTER_PATTERN})\z"
        )
        return after.rlike(f"^(?:{_PREFIX_PATTERN})") | between_filters


@dataclass(frozen=True)
class AnnotationFormat:
    """Schema of an annotation record: lowercase field names in header order."""

    names: tuple[str, ...]

    @classmethod
    def from_description(cls, description: str | None) -> "AnnotationFormat":
        """Parse the field names after the last `Format: ` in the annotation's INFO description."""
        _, marker, format_text = (description or "").rpartition(FORMAT_MARKER)
        if not marker:
            raise HeaderError(
                f"the header gives no annotation format: no {FORMAT_MARKER!r} in {description!r}"
            )
        return cls(tuple(format_text.lower().split("|")))

    @property
    def positions(self) -> dict[str, int]:
        return {name: position for position, name in enumerate(self.names)}

    def field(self, record: Column, name: str) -> Column:
        """Return the named field of a split record, or null if the record is too short."""
        if name not in self.names:
            raise HeaderError(
                f"the annotation format lacks the field {name!r}; it has {', '.join(self.names)}"
            )
        return get(record, self.positions[name])


def declared_names(description: Column) -> Column:
    """Parse field names from a column, as in `AnnotationFormat.from_description`; null if no format is declared."""
    format_text = lower(substring_index(description, FORMAT_MARKER, -1))
    return when(description.contains(FORMAT_MARKER), split(format_text, r"\|"))


def join_pieces(fragments: Column) -> Column:
    """Rejoin comma-split `fragments` into text, or return null if there are no non-null fragments."""
    return when(exists(fragments, isnotnull), array_join(fragments, ","))


def repair_commas(text: Column, repair: RepairRule = RepairRule.IMPORT) -> Column:
    """Replace commas embedded in a field with semicolons.

    Only the boundaries of the comma-separated fragments are matched, which is about three times as fast as
    running a regex over the full text.
    """

    def rejoin(fragments: Column) -> Column:
        def prepend_separator(fragment: Column, index: Column) -> Column:
            is_embedded = repair.continues_field(get(fragments, index - 1), fragment)
            return concat(
                when(index == 0, "").when(is_embedded, ";").otherwise(","), fragment
            )

        return array_join(transform(fragments, prepend_separator), "")

    return let(split(text, ","), rejoin)


def split_records(text: Column) -> Column:
    """Split text into an array of records, each an array of fields. Empty records and fields are kept."""
    return transform(split(text, ","), lambda record: split(record, r"\|"))


def parse_records(fragments: Column, repair: RepairRule = RepairRule.IMPORT) -> Column:
    """Parse a variant's annotation records by joining its fragments, repairing commas and splitting again."""
    return split_records(repair_commas(join_pieces(fragments), repair))


def has_wrong_length(records: Column, expected_length: int = RECORD_FIELDS) -> Column:
    """Return whether any record's field count differs from `expected_length`; false for a missing annotation."""
    return coalesce(
        exists(records, lambda record: size(record) != expected_length), lit(False)
    )


def contains_word(fragments: Column, word: str) -> Column:
    """Return whether any fragment contains `word`, which must have no commas. A cheap prefilter before parsing."""
    return exists(fragments, lambda fragment: fragment.contains(word))


def prediction_label(text: Column) -> Column:
    """`tolerated` from `tolerated(0.12)`; null for a bare label."""
    return substring_before(text, "(")


def prediction_score(text: Column) -> Column:
    """0.12 from `tolerated(0.12)`; null unless the parenthesis holds a number."""
    return to_decimal(regexp_replace(substring_after(text, "("), r"\)\z", ""))


def variant_site(hgvsc: Column) -> Column:
    """Extract the coding change without its transcript prefix, e.g. `c.1A>T` from `TX1.1:c.1A>T`."""
    return substring_after(hgvsc, ":")
