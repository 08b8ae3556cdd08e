"""Purge withdrawn participants from a completed run without re-importing the data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from genetally.cluster import run_concurrently, materialize
from genetally.genome import CHROMOSOMES, GENE_KEY
from genetally.operators.calls import is_carrier_call
from genetally.operators.cohort import ListedSamples
from genetally.operators.counts import LofTable
from genetally.operators.joins import Lookup
from genetally.operators.samples import SampleMatchMode, has_rosters
from genetally.plans import modes, stages
from genetally.plans.deliveries import rewrite_chromosomes
from genetally.plans.merge import merge
from genetally.plans.outputs import Outputs
from genetally.sources.store import UNPARTITIONED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PurgeResult:
    """Result of a purge. `removed` counts the deleted het and hom-alt calls per affected gene in `n_calls_removed`.

    `leftovers` lists folders from earlier runs that are no longer read but may still contain the withdrawn ids.
    This library never deletes another run's data, so the purge is not complete until their owner deletes them.
    """

    removed: DataFrame
    leftovers: Sequence[str]


def purge_samples(outputs: Outputs, withdrawn: DataFrame) -> PurgeResult:
    """Delete the withdrawn sample ids (column `s`) from the LoF tables, then rebuild all counts and exports.

    Remaining samples keep their column positions, and variant-gene pairs are kept even if no carriers remain.
    The text of quarantined lines is redacted, because calls in a malformed line cannot be attributed to samples.
    An interrupted purge is safe to rerun, and a purge that matches no ids is a no-op.
    """
    chromosomes = [chrom for chrom in CHROMOSOMES if chrom in outputs.lof.current()]
    table = outputs.read_lof(chromosomes)
    withdrawn_ids = Lookup.stored(withdrawn.select("s").distinct(), "withdrawn")

    def select_withdrawn(df: DataFrame) -> DataFrame:
        return withdrawn_ids.join(
            df, ["s"], "left_semi", spread_by="chrom", stored=True
        )

    counts = (
        select_withdrawn(table.calls.where(is_carrier_call()))
        .groupBy(*GENE_KEY)
        .agg(count("*").alias("n_calls_removed"))
    )
    removed_counts = materialize(counts, "removed-calls")
    if not select_withdrawn(table.samples.columns).isEmpty():
        _redact_quarantine(outputs)
        rewrite_chromosomes(
            outputs.lof, _drop_samples(table, withdrawn_ids).parts, chromosomes
        )
    _refresh_stale_outputs(outputs, chromosomes)

    for output in outputs.of_run():
        output.discard_own_superseded(keep=0)
    tables = (
        outputs.quarantine,
        outputs.lof,
        outputs.counts,
        outputs.genome_lof,
        outputs.genome_counts,
    )
    stale_folders = [
        folder for stored_table in tables for folder in stored_table.superseded()
    ]
    stale_folders += [
        folder for output in outputs.of_run() for folder in output.incomplete()
    ]
    if stale_folders:
        log.warning(
            "To finish the purge, delete these folders of earlier runs: %s",
            " ".join(stale_folders),
        )
    return PurgeResult(removed_counts, stale_folders)


def _drop_samples(table: LofTable, withdrawn_ids: Lookup) -> LofTable:
    def exclude_withdrawn(df: DataFrame) -> DataFrame:
        return withdrawn_ids.join(
            df, ["s"], "left_anti", spread_by="chrom", stored=True
        ).select(*df.columns)

    samples = exclude_withdrawn(table.samples.columns)
    if has_rosters(samples):
        # Keep a placeholder row per roster, so a roster with no samples left still makes the intersection empty.
        samples = samples.unionByName(
            table.samples.columns.select("chrom", "roster"), allowMissingColumns=True
        ).distinct()
    entries = table.entries and table.entries.of_samples(exclude_withdrawn)
    return LofTable(
        table.pairs, exclude_withdrawn(table.calls), ListedSamples(samples), entries
    )


def _redact_quarantine(outputs: Outputs) -> None:
    chromosomes = list(outputs.quarantine.current())
    rejected = outputs.read_quarantine(chromosomes)
    if "line_text" in rejected.columns:
        redacted = rejected.withColumn("line_text", lit(None).cast("string"))
        outputs.quarantine.write({"rejected": redacted}, chromosomes, by_chrom=False)


def _refresh_stale_outputs(outputs: Outputs, chromosomes: Sequence[str]) -> None:
    """Rebuild any outputs older than the LoF tables, using the original run's options."""
    apply_filters = modes.counts_are_filtered(outputs)
    stages.count_stored_tables(outputs, chromosomes, apply_filters=apply_filters)
    read_counts = partial(outputs.read_counts, chromosomes)
    export_stages = (stages.export_summaries, stages.export_matrices)
    jobs = [
        partial(export, read_counts, outputs, chromosomes) for export in export_stages
    ]

    genome_outputs = (
        outputs.genome_lof,
        outputs.genome_counts,
        outputs.genome_summary,
        outputs.genome_matrix,
    )
    if any(
        output.current() and output.pending(UNPARTITIONED) for output in genome_outputs
    ):
        matching = SampleMatchMode(
            outputs.genome_counts.noted("matching").get(
                UNPARTITIONED[0], SampleMatchMode.POSITION
            )
        )
        has_lof_table = bool(outputs.genome_lof.current())
        jobs.append(
            partial(
                merge, outputs, chromosomes, matching=matching, lof_table=has_lof_table
            )
        )
    run_concurrently(outputs.spark, *jobs)
