"""Incrementally load delivered variants into stored tables without recounting or rewriting existing data.

Each delivery is appended as a new version, and counts are summed on read. A chromosome is compacted once
it has as many appended deliveries as previously compacted ones, so each row is rewritten only a
logarithmic number of times.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from genetally.cluster import collect_bounded
from genetally.errors import IncompleteOutputError
from genetally.genome import CHROMOSOMES, GENE_KEY
from genetally.operators.counts import GeneCounts, LofTable
from genetally.operators.lof import LofSelection
from genetally.plans import modes
from genetally.plans.outputs import Outputs
from genetally.sources.store import StoredTable

MIN_APPENDS_TO_FOLD = 16


def get_applied_deliveries(table: StoredTable) -> dict[str, dict[str, int]]:
    """Return the highest applied delivery number per chromosome and series."""
    return {
        chrom: {
            series: number
            for version in history
            for series, number in version.notes.get("deliveries", {})
            .get(chrom, {})
            .items()
        }
        for chrom, history in table.histories().items()
    }


def add_delivery(
    delivery: LofTable,
    series: str,
    outputs: Outputs,
    *,
    number: int = 0,
    selection: LofSelection = LofSelection(),
) -> list[str]:
    """Append a delivery built with `selection`, and return the chromosomes whose counts changed.

    If the outputs include LoF tables, the pairs and calls are appended there too, so merges and recomputed counts
    include them. A delivery is identified by its `series` and `number`, which increases within a series. Both are
    recorded in the commit marker that makes its rows visible, so it is applied exactly once: a retry after a
    partial failure applies the remainder, and a retry after success is a no-op. Deliveries to the same prefix must
    be added sequentially.
    """
    modes.require_selection(outputs, selection)
    affected_chroms = collect_bounded(
        delivery.pairs.select("chrom").distinct(), len(CHROMOSOMES), "chromosomes"
    )

    def get_pending_chromosomes(table: StoredTable) -> list[str]:
        applied = get_applied_deliveries(table)
        return sorted(
            chrom
            for (chrom,) in affected_chroms
            if applied.get(chrom, {}).get(series, -1) < number
        )

    def append(
        table: StoredTable, parts: Mapping[str, DataFrame], chromosomes: Sequence[str]
    ) -> None:
        table.write(
            parts,
            chromosomes,
            appends=True,
            deliveries=dict.fromkeys(chromosomes, {series: number}),
        )

    if (imported := outputs.lof.current()) and (
        pending := get_pending_chromosomes(outputs.lof)
    ):
        if stale_chroms := outputs.counts.pending(
            chrom for chrom in pending if chrom in imported
        ):
            raise IncompleteOutputError(
                f"finish the counts of {', '.join(stale_chroms)} before adding a delivery"
            )
        append(outputs.lof, delivery.on(pending).parts, pending)
    if pending := get_pending_chromosomes(outputs.counts):
        lof_to_count = (
            delivery.credible() if modes.counts_are_filtered(outputs) else delivery
        )
        append(outputs.counts, lof_to_count.on(pending).gene_counts().parts, pending)
        compact_appends(
            outputs.counts, lambda chromosomes: outputs.read_counts(chromosomes).parts
        )
    return pending


def compact_appends(
    table: StoredTable, read_parts: Callable[[list[str]], Mapping[str, DataFrame]]
) -> None:
    """Compact eligible chromosomes into one version. `read_parts` returns the parts for the given chromosomes."""
    histories = table.histories()
    n_compacted = {
        chrom: history[0].notes.get("n_folded", {}).get(chrom, 1)
        for chrom, history in histories.items()
    }
    to_compact = [
        chrom
        for chrom, history in histories.items()
        if len(history) > max(n_compacted[chrom], MIN_APPENDS_TO_FOLD)
    ]
    if to_compact := sorted(set(to_compact) - set(table.pending(to_compact))):
        # Deletion of versions superseded by the last compaction is deferred until now to let readers finish.
        table.discard_own_superseded(keep=0)
        totals = {
            chrom: n_compacted[chrom] + len(histories[chrom]) - 1
            for chrom in to_compact
        }
        rewrite_chromosomes(table, read_parts(to_compact), to_compact, n_folded=totals)


def rewrite_chromosomes(
    table: StoredTable,
    parts: Mapping[str, DataFrame],
    chromosomes: Sequence[str],
    **options,
) -> None:
    """Overwrite chromosomes with `parts` derived from them, preserving run mode and delivery metadata."""
    metadata = modes.read_run_mode(table, chromosomes) | {
        "deliveries": get_applied_deliveries(table)
    }
    table.write(parts, chromosomes, **metadata, **options)


def classify_merge_actions(merged: GeneCounts, before: GeneCounts) -> DataFrame:
    """Return each gene's `merge_action`: `inserted`, `updated` or `unchanged`."""
    n_added = col("n_variants") - col("n_before")
    action = (
        when(n_added.isNull(), "inserted")
        .when(n_added > 0, "updated")
        .otherwise("unchanged")
    )
    genes = merged.genes.join(
        before.genes.withColumnRenamed("n_variants", "n_before"), GENE_KEY, "left"
    )
    return genes.select(*GENE_KEY, action.alias("merge_action"))
