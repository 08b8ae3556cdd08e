"""Exceptions for expected job failures."""

from collections.abc import Mapping, Sequence


class GeneTallyError(Exception):
    """Base class of this package's errors."""


class HeaderError(GeneTallyError):
    """A header lacks the format information needed to parse the annotation."""


class NoInputError(GeneTallyError):
    """No input files match the run's selection."""


class RejectedInputError(GeneTallyError):
    """Input rows were quarantined in strict mode. `counts` holds the number of rows per rejection reason."""

    def __init__(
        self,
        counts: Mapping[str, int],
        quarantine_path: str,
        examples: Sequence[object],
    ):
        self.counts = dict(counts)
        summary = f"{sum(counts.values())} input rows were rejected {self.counts} and are in {quarantine_path}, such as:"
        super().__init__("\n  ".join([summary, *map(str, examples)]))


class IncompleteOutputError(GeneTallyError):
    """A required table is missing or only partially written."""


class ModeMismatchError(GeneTallyError):
    """Stored tables were written with options incompatible with those the job would combine them with."""


class SizeLimitError(GeneTallyError):
    """Data that is expected to be small, such as a vocabulary, exceeds its size limit."""


class SharedFolderError(GeneTallyError):
    """The cluster session is not configured with a folder that all executors can access."""


class ConvergenceError(GeneTallyError):
    """An iterative fit did not converge within tolerance, so its result would be unreliable."""
