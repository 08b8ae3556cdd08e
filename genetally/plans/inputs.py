"""Input sources for a run's LoF tables: VCF folders and imported call sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from genetally.cluster import run_concurrently, materialize
from genetally.functions.consequence import AnnotationRules
from genetally.genome import CHROMOSOMES, on_chromosomes
from genetally.operators import lof
from genetally.operators.cohort import ListedSamples
from genetally.operators.counts import GeneCounts, LofTable
from genetally.operators.joins import Lookup
from genetally.sources import vcf_header, vcf_records
from genetally.sources.tables import Study
from genetally.sources.vcf_folder import VcfFolder


class SelectionResult(NamedTuple):
    """The parts of a LoF table, and the rejected input rows, each with a `reason`."""

    parts: Mapping[str, DataFrame]
    rejected: DataFrame


class RunInput(Protocol):
    def chromosomes(self) -> Sequence[str]:
        """Return the chromosomes available in this input."""

    def own_bytes(self, chrom: str) -> int:
        """Return the size in bytes of the input that contains only this chromosome."""

    def select(
        self, chromosomes: Sequence[str], selection: lof.LofSelection
    ) -> SelectionResult:
        """Select LoF variants in a single pass, reading only the given chromosomes."""


@dataclass(frozen=True)
class VcfInput:
    """The VCF files in a folder, filtered to batch numbers that start with `batch_prefix`.

    The annotation format for all files is read from a single header file, which can be from any batch.
    """

    folder: VcfFolder
    ranks: Mapping[str, int]
    header_file: str | None = None
    batch_prefix: str = ""

    @cached_property
    def rules(self) -> AnnotationRules:
        return AnnotationRules(
            self.folder.annotation_format(self.header_file), self.ranks
        )

    def chromosomes(self) -> Sequence[str]:
        return self.folder.only(batch_prefix=self.batch_prefix).chromosomes

    def own_bytes(self, chrom: str) -> int:
        return sum(
            file.size for file in self.folder.only([chrom], self.batch_prefix).files
        )

    def select(
        self, chromosomes: Sequence[str], selection: lof.LofSelection
    ) -> SelectionResult:
        table, rejected = self.read(
            self.folder.only(chromosomes, self.batch_prefix), selection
        )
        return SelectionResult(table.parts, rejected)

    def read(
        self, files: VcfFolder, selection: lof.LofSelection
    ) -> tuple[LofTable, DataFrame]:
        """Return the LoF table for the given files, along with rejected lines and corrupt files."""
        rules, headers = run_concurrently(
            files.spark, lambda: self.rules, files.column_headers
        )

        def parse_and_screen(lines: DataFrame) -> DataFrame:
            return vcf_records.screen_lines(
                vcf_records.parse_lines(lines, headers), rules, selection
            )

        scan, columns = run_concurrently(
            files.spark,
            lambda: files.scan(parse_and_screen, keep=vcf_records.is_rejected_or_lof()),
            lambda: vcf_header.sample_columns(headers),
        )
        if scan.damaged:
            columns = vcf_header.sample_columns(scan.intact(headers))
        return (
            vcf_records.build_lof_table(scan.lines, columns, selection),
            scan.rejected(),
        )


@dataclass(frozen=True)
class CallSetInput:
    """An imported call set. Without `calls` and `columns`, only the LoF pairs are selected."""

    variants: DataFrame
    rules: AnnotationRules
    calls: DataFrame | None = None
    columns: DataFrame | None = None

    @classmethod
    def of(cls, study: Study) -> "CallSetInput":
        return cls(study.variants, study.rules, study.calls, study.columns)

    def chromosomes(self) -> Sequence[str]:
        return CHROMOSOMES

    def own_bytes(self, chrom: str) -> int:
        """Return 0: all chromosomes share one calls table, which should be scanned once in a single import."""
        return 0

    def gene_counts(self) -> GeneCounts:
        """Compute gene counts for the default selection without writing an intermediate LoF table."""
        pairs, samples = run_concurrently(
            self.variants.sparkSession,
            lambda: lof.build_pair_lookup(
                lof.select_candidate_pairs(self.variants, self.rules)
            ),
            ListedSamples(self.columns).indexed,
        )
        return GeneCounts.from_calls(pairs, self.calls, samples)

    def select(
        self, chromosomes: Sequence[str], selection: lof.LofSelection
    ) -> SelectionResult:
        if self.calls is None or self.columns is None:
            pairs, rejected = self._screen(chromosomes, selection)
            return SelectionResult({"pairs": pairs}, rejected)
        table, rejected = self.read(chromosomes, selection)
        return SelectionResult(table.parts, rejected)

    def read(
        self,
        chromosomes: Sequence[str] = CHROMOSOMES,
        selection: lof.LofSelection = lof.LofSelection(),
    ) -> tuple[LofTable, DataFrame]:
        """Return the LoF table and rejected variants for the given chromosomes."""
        (pairs, rejected), samples = run_concurrently(
            self.variants.sparkSession,
            lambda: self._screen(chromosomes, selection),
            ListedSamples(self.columns).on(chromosomes).indexed,
        )
        return LofTable.from_calls(Lookup.of(pairs), self.calls, samples), rejected

    def _screen(
        self, chromosomes: Sequence[str], selection: lof.LofSelection
    ) -> tuple[DataFrame, DataFrame]:
        """Extract LoF pairs and rejected variants in a single pass over the annotation text."""
        is_rejected = selection.rejects()
        lof_or_rejected = (
            lof.screen_variants(
                self.variants.where(on_chromosomes(chromosomes)), self.rules, selection
            )
            .where(is_rejected | lof.has_lof_pairs())
            .withColumn("info_vep", when(is_rejected, col("info_vep")))
        )
        screened = materialize(lof_or_rejected.hint("rebalance"), "screened-variants")
        return lof.extract_lof_pairs(
            screened.drop("info_vep"), selection
        ), lof.to_quarantine_rows(screened.where(is_rejected))
