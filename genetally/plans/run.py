"""End-to-end pipeline: build LoF tables, gene counts and exports from annotated calls, then merge genome-wide.

Runs are resumable. A run interrupted at any point can be restarted with the same arguments; it reuses
completed outputs and computes the rest.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from genetally.cluster import run_concurrently
from genetally.functions.consequence import DEFAULT_RANKS
from genetally.genome import CHROMOSOMES
from genetally.operators.lof import LofSelection
from genetally.operators.samples import SampleMatchMode
from genetally.plans import modes, stages
from genetally.plans.inputs import RunInput, VcfInput
from genetally.plans.merge import SampleReport, merge
from genetally.plans.outputs import Outputs
from genetally.sources.vcf_folder import VcfFolder

log = logging.getLogger(__name__)


class OverwriteMode(StrEnum):
    """Which completed per-chromosome outputs a run recomputes."""

    NOTHING = "nothing"

    AFTER_FILTERING = "after-filtering"
    """Keep the LoF tables and overwrite all downstream outputs."""

    EVERYTHING = "everything"


@dataclass(frozen=True)
class RunOptions:
    chromosomes: Sequence[str] = ()
    """If set, process only these chromosomes and skip the genome-wide merge. Defaults to all in the input."""

    selection: LofSelection = LofSelection()
    overwrite: OverwriteMode = OverwriteMode.NOTHING

    strict: bool = False
    """Fail with the rejected row count if any input rows are quarantined."""

    apply_deferred_filters: bool = True
    """Disable to count everything stored by a deferred selection, regardless of quality."""

    matching: SampleMatchMode = SampleMatchMode.POSITION
    """How the merge matches samples across all chromosomes."""

    genome_lof_table: bool = True
    """Whether the merge also writes all LoF variants and their calls, which is its largest output."""

    import_bytes: int = 64 * 2**20
    """Maximum combined file size for chromosomes to share an import batch, which then takes seconds. Otherwise,
    each chromosome is imported and committed separately, so an interrupted run keeps the completed ones."""

    def __post_init__(self) -> None:
        if isinstance(self.chromosomes, str) or not set(self.chromosomes) <= set(
            CHROMOSOMES
        ):
            raise ValueError(
                f"chromosomes must be a list out of {', '.join(CHROMOSOMES)}, not {self.chromosomes!r}"
            )


@dataclass(frozen=True)
class RunResult:
    """The chromosomes a run covered and those written by each stage. Existing outputs were reused for the rest."""

    outputs: Outputs
    chromosomes: Sequence[str] = ()
    lof_written: Sequence[str] = ()
    counts_written: Sequence[str] = ()
    summaries_written: Sequence[str] = ()
    matrices_written: Sequence[str] = ()
    samples: SampleReport | None = None


def run(
    source: RunInput, outputs: Outputs, options: RunOptions = RunOptions()
) -> RunResult:
    """Bring all outputs up to date. Each stage reads the stored output of the previous stage.

    Chromosomes missing from the input are skipped. If existing outputs were built with different options and
    are not being overwritten, the run fails before reading any data.
    """
    chromosomes = [
        chrom
        for chrom in source.chromosomes()
        if chrom in (options.chromosomes or CHROMOSOMES)
    ]
    if not chromosomes:
        log.warning(
            "The input has none of the chromosomes %s",
            ", ".join(options.chromosomes or CHROMOSOMES),
        )
        return RunResult(outputs)
    overwrite_downstream = options.overwrite is not OverwriteMode.NOTHING
    if not overwrite_downstream:
        modes.require_filters(outputs, options.apply_deferred_filters)

    lof_written = []
    for batch in _plan_import_batches(source, chromosomes, options.import_bytes):
        lof_written += stages.store_lof_tables(
            source,
            outputs,
            batch,
            selection=options.selection,
            overwrite=options.overwrite is OverwriteMode.EVERYTHING,
            strict=options.strict,
        )

    apply_filters = options.apply_deferred_filters
    counts_written = stages.count_stored_tables(
        outputs,
        chromosomes,
        apply_filters=apply_filters,
        overwrite=overwrite_downstream,
    )
    counts = outputs.read_counts(chromosomes)

    def merge_genome() -> SampleReport | None:
        if options.chromosomes:
            return None
        return merge(
            outputs,
            chromosomes,
            matching=options.matching,
            lof_table=options.genome_lof_table,
        )

    summaries_written, matrices_written, sample_report = run_concurrently(
        outputs.spark,
        lambda: stages.export_summaries(
            lambda: counts, outputs, chromosomes, overwrite=overwrite_downstream
        ),
        lambda: stages.export_matrices(
            lambda: counts, outputs, chromosomes, overwrite=overwrite_downstream
        ),
        merge_genome,
    )
    return RunResult(
        outputs,
        chromosomes,
        lof_written,
        counts_written,
        summaries_written,
        matrices_written,
        sample_report,
    )


def _plan_import_batches(
    source: RunInput, chromosomes: Sequence[str], max_batch_bytes: int
) -> list[list[str]]:
    batches, batch_bytes = [], 0
    for chrom in chromosomes:
        chrom_bytes = source.own_bytes(chrom)
        if not batches or batch_bytes + chrom_bytes > max_batch_bytes:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(chrom)
        batch_bytes += chrom_bytes
    return batches


def run_vcf_folder(
    spark: SparkSession,
    source_folder: str,
    output_prefix: str | None,
    options: RunOptions = RunOptions(),
    *,
    header_file: str | None = None,
    batch_prefix: str = "",
    ranks: Mapping[str, int] = DEFAULT_RANKS,
) -> RunResult:
    """Run on a folder of files named like `exome_c21_b0_v1.vcf.gz`.

    `header_file` names the file whose header gives the annotation format of all; by default it is
    batch 0 of chromosome 21. `batch_prefix` makes a trial run on the files whose batch number starts
    with it, with outputs of its own.
    """
    source = VcfInput(
        VcfFolder.open(spark, source_folder), ranks, header_file, batch_prefix
    )
    return run(source, Outputs(spark, output_prefix, batch_prefix), options)
