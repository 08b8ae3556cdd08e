"""Validate run modes so that tables built with different options are never combined.

LoF and count tables record their `selection` as metadata. Count tables also record whether deferred `filters` were applied.
"""

from collections.abc import Iterable
from typing import Any

from genetally.errors import ModeMismatchError
from genetally.operators.lof import LofSelection
from genetally.plans.outputs import Outputs
from genetally.sources.store import OutputFolder


def require_selection(outputs: Outputs, selection: LofSelection) -> None:
    _require(outputs.lof, "selection", repr(selection), "overwrite everything")


def require_filters(outputs: Outputs, applied: bool) -> None:
    _require(outputs.counts, "filters", applied, "overwrite after filtering")


def require_default_mode(outputs: Outputs) -> Outputs:
    """Validate that `outputs` were built with the default options, and return them for reuse."""
    require_selection(outputs, LofSelection())
    require_filters(outputs, True)
    return outputs


def counts_are_filtered(outputs: Outputs) -> bool:
    return read_run_mode(outputs.counts, outputs.counts.current()).get("filters", True)


def read_run_mode(table: OutputFolder, chromosomes: Iterable[str]) -> dict[str, Any]:
    """Return the run options recorded for these chromosomes, raising `ModeMismatchError` if they differ."""
    mode, chromosomes = {}, set(chromosomes)
    for key in ("selection", "filters"):
        for chrom, value in table.noted(key).items():
            if chrom in chromosomes and mode.setdefault(key, value) != value:
                raise ModeMismatchError(
                    f"{table.path} mixes {key} {mode[key]} and, on chromosome {chrom}, {value}"
                )
    return mode


def _require(table: OutputFolder, key: str, expected: Any, fix_hint: str) -> None:
    for chrom, actual in table.noted(key).items():
        if actual != expected:
            raise ModeMismatchError(
                f"chromosome {chrom} of {table.path} was made with {key} {actual}, not {expected}; "
                f"use another output prefix, or {fix_hint}"
            )
