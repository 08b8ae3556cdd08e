"""Per-chromosome pipeline stages.

Each stage finds its pending chromosomes, processes them in a single Spark job, and returns them.
Completed outputs are reused unless `overwrite` is set or their upstream data has been replaced.
"""

from collections.abc import Callable, Sequence
from functools import partial

from genetally.genome import CHROMOSOMES
from genetally.operators.counts import GeneCounts
from genetally.operators.lof import LofSelection
from genetally.plans import modes
from genetally.plans.deliveries import get_applied_deliveries
from genetally.plans.inputs import RunInput
from genetally.plans.outputs import Outputs
from genetally.plans.quarantine import quarantine
from genetally.sources import tsv

# Called only when a chromosome is pending, so a completed stage reads no input.
LazyCounts = Callable[[], GeneCounts]


def store_lof_tables(
    source: RunInput,
    outputs: Outputs,
    chromosomes: Sequence[str] = CHROMOSOMES,
    *,
    selection: LofSelection = LofSelection(),
    overwrite: bool = False,
    strict: bool = False,
) -> list[str]:
    """Build and write the LoF tables, quarantining invalid input. With `strict`, fail on any invalid input.

    Unless `overwrite` is set, fail before reading any data if tables under the output prefix use a different selection.
    """
    if not overwrite:
        modes.require_selection(outputs, selection)
    pending = outputs.lof.pending(chromosomes, overwrite=overwrite)
    if pending:
        selected = source.select(pending, selection)
        quarantine_rejected = partial(
            quarantine, selected.rejected, outputs.quarantine, pending, strict=strict
        )
        outputs.lof.write(
            selected.parts,
            pending,
            alongside=[quarantine_rejected],
            selection=repr(selection),
        )
    return pending


def store_gene_counts(
    counts: LazyCounts,
    outputs: Outputs,
    chromosomes: Sequence[str] = CHROMOSOMES,
    *,
    overwrite: bool = False,
) -> list[str]:
    """Write the gene count tables, each with its ordered sample list."""
    pending = outputs.counts.pending(chromosomes, overwrite=overwrite)
    if pending:
        outputs.counts.write(counts().on(pending).parts, pending)
    return pending


def count_stored_tables(
    outputs: Outputs,
    chromosomes: Sequence[str],
    *,
    apply_filters: bool = True,
    overwrite: bool = False,
) -> list[str]:
    """Compute and write gene counts from the stored LoF tables, recording which deliveries they include."""
    pending = outputs.counts.pending(chromosomes, overwrite=overwrite)
    if pending:
        table = outputs.read_lof(pending)
        counts = (table.credible() if apply_filters else table).gene_counts()
        provenance = modes.read_run_mode(outputs.lof, pending) | {
            "deliveries": get_applied_deliveries(outputs.lof)
        }
        outputs.counts.write(counts.parts, pending, filters=apply_filters, **provenance)
    return pending


def export_summaries(
    counts: LazyCounts,
    outputs: Outputs,
    chromosomes: Sequence[str] = CHROMOSOMES,
    *,
    overwrite: bool = False,
) -> list[str]:
    """Export each chromosome's gene statistics."""
    pending = outputs.summaries.pending(chromosomes, overwrite=overwrite)
    if pending:
        outputs.summaries.publish(tsv.summary_text(counts(), pending), pending)
    return pending


def export_matrices(
    counts: LazyCounts,
    outputs: Outputs,
    chromosomes: Sequence[str] = CHROMOSOMES,
    *,
    overwrite: bool = False,
) -> list[str]:
    """Export each chromosome's 0/1/2 genotype matrix."""
    pending = outputs.matrices.pending(chromosomes, overwrite=overwrite)
    if pending:
        outputs.matrices.publish(tsv.format_matrix(counts(), pending), pending)
    return pending
