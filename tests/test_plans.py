"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from genetally.operators import lof
from genetally.operators.matrix import build_dense_counts
from genetally.operators.summary import summarize_genes
from genetally.plans.outputs import Outputs
from genetally.plans.stages import store_gene_counts
from genetally.queries import annotation, selection
from genetally.queries.common import compute_chromosome_counts
from genetally.sources.tables import Study
from tests.support import (
    NO_BROADCAST_SETTINGS,
    get_physical_plan,
    create_session_with_settings,
)


@pytest.mark.parametrize(
    "query",
    [
        annotation.csq_struct,
        selection.worst_csq_by_gene_canonical,
        selection.lof_hc_filter,
    ],
)
def test_annotation_repair_runs_once_without_shuffle_or_python_udf(
    spark, odd_study, query
):
    plan = get_physical_plan(query(spark, odd_study))
    assert plan.count("PHYLOCSF_") == 1
    assert not re.search("Exchange|Python", plan)


def test_selection_prunes_columns_and_pushes_down_chromosome_filter(spark, odd_study):
    study = Study(spark, odd_study)
    plan = get_physical_plan(
        lof.select_candidate_pairs(study.variants, study.rules).select("gene_symbol")
    )
    assert "PushedFilters: [In(chrom" in plan
    assert (
        "ReadSchema: struct<chrom:string,filters:array<string>,info_vep:array<string>>"
        in plan
    )


def test_gene_counts_read_three_call_columns_and_use_only_equi_joins(spark, odd_study):
    counts = compute_chromosome_counts(Study(spark, odd_study))
    for result_df in (summarize_genes(counts), build_dense_counts(counts)):
        plan = get_physical_plan(result_df)
        assert (
            plan.count("genotype_calls")
            == plan.count("struct<variant_id:bigint,s:string,gt:string>")
            == 1
        )
        assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "huge"])
def test_summary_scans_calls_once_across_all_jobs(spark, odd_study, settings):
    study = Study(create_session_with_settings(spark, settings), odd_study)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    n_calls = study.calls.count()
    study.calls = study.calls.mapInArrow(count_rows, study.calls.schema)
    summary_df = summarize_genes(compute_chromosome_counts(study))
    assert summary_df.collect() and rows_read.value == n_calls
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_physical_plan(summary_df)
    )


def test_reading_one_chromosome_uses_partition_pruning(spark, odd_study):
    outputs = Outputs(spark)
    store_gene_counts(
        lambda: compute_chromosome_counts(Study(spark, odd_study)), outputs
    )
    assert re.search(
        r"PartitionFilters: .*chrom#\d+ = 2",
        get_physical_plan(outputs.read_counts(["2"]).tallies),
    )
