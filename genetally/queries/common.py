"""Helpers that build the intermediate results shared by study queries."""

from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame

from genetally.cluster import run_concurrently, materialize
from genetally.operators import lof, relatedness
from genetally.operators.cohort import ListedSamples, SharedSamples
from genetally.operators.counts import CALL_CONTEXT_COLUMNS, GeneCounts, LofTable
from genetally.operators.joins import Lookup
from genetally.operators.sample_load import select_passing_autosomal
from genetally.operators.samples import SampleMatchMode
from genetally.plans.inputs import CallSetInput
from genetally.sources.tables import Study

Result = TypeVar("Result")


def load_lof_pairs(study: Study, *extra_columns: str) -> Lookup:
    """Build a lookup of the default LoF pair keys, plus any `extra_columns`."""
    return lof.build_pair_lookup(
        lof.select_candidate_pairs(study.variants, study.rules), *extra_columns
    )


def run_with_listed_samples(
    study: Study, job: Callable[[], Result]
) -> tuple[Result, ListedSamples]:
    """Run `job` while concurrently indexing each chromosome's samples, and return both results."""
    return run_concurrently(study.spark, job, ListedSamples(study.columns).indexed)


def load_lof_table(
    study: Study, *extra_columns: str, store_calls: bool = False
) -> LofTable:
    """Load the default LoF pairs and their calls. Set `store_calls` to materialize the calls if they are reused."""
    pairs, samples = run_with_listed_samples(
        study, lambda: load_lof_pairs(study, *CALL_CONTEXT_COLUMNS, *extra_columns)
    )
    table = LofTable.from_calls(pairs, study.calls, samples, fields=())
    return (
        replace(table, calls=materialize(table.calls, "lof-calls"))
        if store_calls
        else table
    )


def compute_chromosome_counts(study: Study) -> GeneCounts:
    """Compute gene counts using each chromosome's own sample list."""
    return CallSetInput.of(study).gene_counts()


def genome_counts(
    study: Study, matching: SampleMatchMode = SampleMatchMode.POSITION
) -> GeneCounts:
    """Compute gene counts over the samples shared by all chromosomes."""
    pairs, shared = run_concurrently(
        study.spark,
        lambda: load_lof_pairs(study),
        lambda: SharedSamples.of(study.columns, matching),
    )
    return GeneCounts.from_calls(pairs, study.calls, shared)


def find_study_related_pairs(study: Study, shared: SharedSamples) -> DataFrame:
    return relatedness.find_related_pairs(
        study.calls, select_passing_autosomal(study.variants), shared
    )
