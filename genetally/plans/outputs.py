"""Storage layout and readers for a run's tables, exports and reports."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from genetally.cluster import new_scratch_path
from genetally.genome import CHROMOSOMES
from genetally.operators.cohort import ListedSamples, SharedSamples
from genetally.operators.counts import GeneCounts, LofTable
from genetally.operators.entries import Entries
from genetally.operators.joins import Lookup
from genetally.sources import tsv
from genetally.sources.published import PublishedExport
from genetally.sources.store import UNPARTITIONED, OutputFolder, StoredTable


class Outputs:
    """All outputs under one path prefix, which defaults to a new scratch folder.

    Exports are written to the `exports` folder with file names that start with `study_name`. A trial run with a
    `batch_prefix` uses suffixed names, such as `lof_b1`, so it never reads or overwrites the outputs of a full run.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str | None = None,
        batch_prefix: str = "",
        study_name: str = "study",
    ):
        self.spark = spark
        self.prefix = prefix or new_scratch_path(spark, "outputs")
        self._suffix = f"_b{batch_prefix}" if batch_prefix else ""
        self._study_name = study_name
        self.quarantine = self.table("quarantine")
        self.lof = self.table("lof")
        self.counts = self.table("gene_counts", upstream=self.lof)
        self.summaries = self._published("gene_summary", "summarystats")
        self.matrices = self._published("gene_matrix", "gt")
        self.genome_lof = self.table("genome_lof", upstream=self.lof)
        self.genome_counts = self.table("genome_gene_counts", upstream=self.counts)
        self.genome_summary = self._published("genome_gene_summary", "summarystats")
        self.genome_matrix = self._published("genome_gene_matrix", "gt")

    def of_run(self) -> Sequence[OutputFolder]:
        per_chromosome = (
            self.quarantine,
            self.lof,
            self.counts,
            self.summaries,
            self.matrices,
        )
        return (
            *per_chromosome,
            self.genome_lof,
            self.genome_counts,
            self.genome_summary,
            self.genome_matrix,
        )

    def status(self) -> Iterator[tuple[str, str, list[str]]]:
        """Yield `(folder, state, chromosomes)` for each version folder of the run's outputs.

        The state is `current`, `stale` (its upstream data has changed), `superseded`, or `incomplete`.
        """
        for output in self.of_run():
            histories = output.histories()
            stale, chroms_by_version = output.pending(histories), defaultdict(list)
            for chrom, history in histories.items():
                for version in history:
                    chroms_by_version[
                        f"{output.path}/{version.name}",
                        "stale" if chrom in stale else "current",
                    ].append(chrom)
            yield from (
                (folder, state, chromosomes)
                for (folder, state), chromosomes in chroms_by_version.items()
            )
            yield from ((folder, "superseded", []) for folder in output.superseded())
            yield from ((folder, "incomplete", []) for folder in output.incomplete())

    def within(self, name: str) -> "Outputs":
        """Return outputs rooted in a subfolder, to isolate a job's tables from those of the main run."""
        return Outputs(self.spark, self.path(name), study_name=self._study_name)

    def path(self, name: str) -> str:
        return f"{self.prefix}/{name}{self._suffix}"

    def table(self, name: str, upstream: OutputFolder | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), upstream)

    def export(self, name: str, upstream: OutputFolder | None = None) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name), upstream)

    def _published(self, name: str, kind: str) -> PublishedExport:
        stem = f"{self._study_name}{self._suffix}_worstcsqlof_filtered_pergene_{kind}"
        return PublishedExport(
            self.spark, self.path(name), self.counts, self.path("exports"), stem
        )

    def write_report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Write a job's metrics as JSON to the commit marker of a new version of `<name>_report`."""
        with self.export(f"{name}_report").new_version(figures=metrics):
            pass

    def read_report(self, name: str) -> dict[str, Any] | None:
        return self.export(f"{name}_report").noted("figures").get(UNPARTITIONED[0])

    def read_quarantine(self, chromosomes: Sequence[str] = CHROMOSOMES) -> DataFrame:
        return self.quarantine.read("rejected", chromosomes)

    def read_pairs(self, chromosomes: Sequence[str] = CHROMOSOMES) -> DataFrame:
        return self.lof.read("pairs", chromosomes)

    def read_lof(self, chromosomes: Sequence[str] = CHROMOSOMES) -> LofTable:
        pairs, calls = (self.lof.read(part, chromosomes) for part in ("pairs", "calls"))
        samples = ListedSamples(_read_sample_lists(self.lof, "samples", chromosomes))
        return LofTable(pairs, calls, samples, _read_entries(self.lof, chromosomes))

    def read_counts(self, chromosomes: Sequence[str] = CHROMOSOMES) -> GeneCounts:
        sites, tallies = (
            self.counts.read(part, chromosomes) for part in ("sites", "tallies")
        )
        counts = GeneCounts(
            sites,
            tallies,
            ListedSamples(_read_sample_lists(self.counts, "samples", chromosomes)),
        )
        return counts.summed() if self.counts.was_appended_to(chromosomes) else counts

    def read_summaries(self, chromosomes: Sequence[str] = CHROMOSOMES) -> DataFrame:
        return tsv.parse_summary(self.summaries.lines(chromosomes))

    def read_matrices(self, chromosomes: Sequence[str] = CHROMOSOMES) -> DataFrame:
        return tsv.parse_matrix(self.matrices.lines(chromosomes))

    def read_genome_lof(self) -> LofTable:
        pairs, calls, shared = (
            self.genome_lof.read(part) for part in ("pairs", "calls", "samples")
        )
        return LofTable(
            pairs,
            calls,
            SharedSamples(Lookup.of(shared)),
            _read_entries(self.genome_lof, UNPARTITIONED),
        )

    def read_genome_counts(self) -> GeneCounts:
        sites, tallies, shared = (
            self.genome_counts.read(part) for part in ("sites", "tallies", "samples")
        )
        return GeneCounts(sites, tallies, SharedSamples(Lookup.of(shared)))

    def read_genome_summary(self) -> DataFrame:
        return tsv.parse_summary(self.genome_summary.lines())

    def read_genome_matrix(self, genes: DataFrame | None = None) -> DataFrame:
        """Read the genome-wide matrix. `genes` lists the exported genes, by default those in `genome_counts`."""
        genes = self.genome_counts.read("sites") if genes is None else genes
        return tsv.parse_matrix(self.genome_matrix.lines(), genes)


def _read_sample_lists(
    table: StoredTable, part: str, chromosomes: Sequence[str]
) -> DataFrame:
    """Read a sample list part, deduplicating the rows that each appended delivery repeats."""
    sample_lists = table.read(part, chromosomes)
    return (
        sample_lists.distinct() if table.was_appended_to(chromosomes) else sample_lists
    )


def _read_entries(table: StoredTable, chromosomes: Sequence[str]) -> Entries | None:
    if not table.has_part("entry_tiles", chromosomes):
        return None
    return Entries(
        table.read("entry_tiles", chromosomes),
        _read_sample_lists(table, "entry_columns", chromosomes),
    )
