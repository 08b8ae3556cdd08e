"""Genome-wide merge: combine the stored per-chromosome tables, restricted to their shared samples.

The merge reads only stored tables, so it can run independently after per-chromosome runs. It always
overwrites its previous outputs.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from genetally.cluster import collect_bounded, run_concurrently
from genetally.genome import CHROMOSOMES
from genetally.operators.cohort import ListedSamples, SharedSamples
from genetally.operators.counts import GeneCounts, LofTable
from genetally.operators.samples import SampleMatchMode
from genetally.plans import modes
from genetally.plans.outputs import Outputs
from genetally.sources import tsv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SampleReport:
    """The number of distinct samples per chromosome, and the number retained by the merge."""

    per_chromosome: Mapping[str, int]
    shared: int


def merge(
    outputs: Outputs,
    chromosomes: Sequence[str] = CHROMOSOMES,
    *,
    matching: SampleMatchMode = SampleMatchMode.POSITION,
    lof_table: bool = True,
    exports: bool = True,
) -> SampleReport:
    """Write the genome-wide gene counts and, unless disabled, the `lof_table` and the `exports`.

    The LoF table uses the same filters as the counts. Fails before writing anything if a required table is
    missing or incomplete, or if the chromosomes were built with different options.
    """
    credible_only = modes.read_run_mode(outputs.counts, chromosomes).get(
        "filters", True
    )
    modes.read_run_mode(outputs.lof, chromosomes)
    stored_counts = outputs.read_counts(chromosomes)
    variants = outputs.read_lof(chromosomes) if lof_table else None
    shared = SharedSamples.of(stored_counts.samples.columns, matching)
    counts = stored_counts.restricted_to(shared)

    jobs = [
        partial(report_samples, stored_counts.samples, shared, outputs),
        partial(
            outputs.genome_counts.write, counts.parts, by_chrom=False, matching=matching
        ),
    ]
    if variants:
        selected_variants = variants.credible() if credible_only else variants
        jobs.append(
            partial(store_genome_lof, selected_variants.restricted_to(shared), outputs)
        )
    if exports:
        jobs += [
            partial(export_genome_summary, counts, outputs),
            partial(export_genome_matrix, counts, outputs),
        ]
    report, *_ = run_concurrently(outputs.spark, *jobs)
    return report


def report_samples(
    listed: ListedSamples, shared: SharedSamples, outputs: Outputs
) -> SampleReport:
    """Count the samples before and after a merge, and write the counts to the `samples` report."""
    sample_counts = dict(
        collect_bounded(listed.on(CHROMOSOMES).sizes(), len(CHROMOSOMES), "chromosomes")
    )
    report = SampleReport(
        {
            chrom: sample_counts[chrom]
            for chrom in CHROMOSOMES
            if chrom in sample_counts
        },
        shared.size,
    )
    log.info(
        "Samples per chromosome: %s; shared by all: %d",
        report.per_chromosome,
        report.shared,
    )
    outputs.write_report("samples", asdict(report))
    return report


def store_genome_lof(table: LofTable, outputs: Outputs) -> None:
    outputs.genome_lof.write(table.parts, by_chrom=False)


def export_genome_summary(counts: GeneCounts, outputs: Outputs) -> None:
    outputs.genome_summary.publish(tsv.summary_text(counts))


def export_genome_matrix(counts: GeneCounts, outputs: Outputs) -> None:
    outputs.genome_matrix.publish(tsv.format_matrix(counts))
