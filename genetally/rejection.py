"""Reasons for quarantining an input row."""

from enum import StrEnum


class RejectionReason(StrEnum):
    """Values of a quarantine table's `reason` column. Each row is assigned the first reason that applies."""

    NOT_GZIP = "not_gzip"
    """The file does not start with the gzip magic bytes."""

    CORRUPT = "corrupt"
    """The file does not consist entirely of complete gzip members with valid checksums and lengths."""

    UNTERMINATED = "unterminated"
    """The file ends with a non-empty BGZF block, so it was truncated at a block boundary."""

    NO_HEADER = "no_header"
    """The source file has no `#CHROM` header line."""

    FIELD_COUNT = "field_count"
    """The line is missing fixed columns, or its field count does not match the file's header."""

    BAD_POS = "bad_pos"
    """POS is not one to nine digits."""

    ANNOTATION_LENGTH = "annotation_length"
    """After repair, the annotation still has a record of the wrong length."""


# Reasons that quarantine an entire file, most severe first.
FILE_DAMAGE_REASONS = (
    RejectionReason.NOT_GZIP,
    RejectionReason.CORRUPT,
    RejectionReason.UNTERMINATED,
)
