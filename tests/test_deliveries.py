import pytest
from pyspark.sql.functions import col

from genetally.filesystem import FileSystem
from genetally.operators.matrix import build_dense_counts
from genetally.plans import deliveries
from genetally.plans.deliveries import add_delivery, classify_merge_actions
from genetally.plans.inputs import CallSetInput
from genetally.plans.outputs import Outputs
from genetally.plans.run import OverwriteMode, RunOptions, run
from genetally.plans.stages import store_gene_counts
from genetally.queries import genes_sql
from genetally.sources.tables import Study
from tests.studies import (
    make_genotype_call,
    make_annotation,
    make_sample_columns,
    variant,
    write_study,
)
from tests.support import assert_matches_sql, get_file_mtimes, collect_sorted_rows

TABLES = {
    "variant_records": [
        variant(1, make_annotation("OLD")),
        variant(2, make_annotation("BOTH")),
        variant(3, make_annotation("ELSEWHERE"), chrom="3"),
        variant(4, make_annotation("BOTH"), batch_no=1),
        variant(5, make_annotation("NEW"), chrom="2", batch_no=1),
    ],
    "genotype_calls": [
        make_genotype_call(1, "a"),
        make_genotype_call(2, "a"),
        make_genotype_call(2, "b", "."),
        make_genotype_call(4, "a", "1/1"),
        make_genotype_call(5, "b"),
    ],
    "sample_columns": make_sample_columns("abc"),
}


@pytest.fixture
def study(spark, tmp_path) -> Study:
    return Study(spark, write_study(tmp_path / "study", TABLES))


def batch(study: Study, batch_no: int) -> CallSetInput:
    return CallSetInput(
        study.variants.where(col("batch_no") == batch_no),
        study.rules,
        study.calls,
        study.columns,
    )


def test_delivery_is_applied_exactly_once(spark, study, tmp_path, monkeypatch):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    outputs = Outputs(spark, f"{tmp_path}/outputs")
    store_gene_counts(batch(study, 0).gene_counts, outputs)
    counts_before, (late_delivery, _) = outputs.read_counts(), batch(study, 1).read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "publish_text", raise_interrupted)
        add_delivery(late_delivery, "late", outputs)

    assert add_delivery(late_delivery, "late", outputs) == ["1", "2"]
    appended_df = spark.read.parquet(f"{outputs.counts.location('1')}/tallies")
    assert collect_sorted_rows(appended_df, "gene_symbol", "s") == [
        ("BOTH", "a"),
        ("NEW", "b"),
    ]
    mtimes_before = get_file_mtimes(outputs.prefix)
    assert add_delivery(late_delivery, "late", Outputs(spark, outputs.prefix)) == []
    assert get_file_mtimes(outputs.prefix) == mtimes_before

    merged_counts = outputs.read_counts()
    assert_matches_sql(
        build_dense_counts(merged_counts), genes_sql.SAMPLE_COUNTS, study.data_dir
    )
    actions = dict(
        collect_sorted_rows(
            classify_merge_actions(merged_counts, counts_before),
            "gene_symbol",
            "merge_action",
        )
    )
    assert actions == {
        "OLD": "unchanged",
        "ELSEWHERE": "unchanged",
        "BOTH": "updated",
        "NEW": "inserted",
    }


def test_delivery_updates_lof_tables_and_persists_after_counts_rebuild(spark, study):
    outputs, (late_delivery, _) = Outputs(spark), batch(study, 1).read()
    run(batch(study, 0), outputs)
    add_delivery(late_delivery, "late", outputs)
    run(batch(study, 0), outputs, RunOptions(overwrite=OverwriteMode.AFTER_FILTERING))
    assert add_delivery(late_delivery, "late", outputs) == []
    assert_matches_sql(
        outputs.read_genome_summary().drop("n_variants"),
        genes_sql.GENOME_SUMMARY,
        study.data_dir,
    )
    expected_calls = [
        (row["variant_id"], row["s"], row["dp"], row["gq"])
        for row in TABLES["genotype_calls"]
    ]
    for table in (outputs.read_lof(), outputs.read_genome_lof()):
        assert (
            collect_sorted_rows(table.calls, "variant_id", "s", "dp", "gq")
            == expected_calls
        )


def test_delivery_series_is_compacted_periodically_and_tracks_latest_sequence_number(
    spark, study, monkeypatch
):
    monkeypatch.setattr(deliveries, "MIN_APPENDS_TO_FOLD", 1)
    outputs, (late_delivery, _), version_counts = (
        Outputs(spark),
        batch(study, 1).read(),
        [],
    )
    for sequence_number in (0, 1, 2, 1, 3, 4):
        add_delivery(late_delivery, "feed", outputs, number=sequence_number)
        version_counts.append(len(outputs.counts.histories()["2"]))
    assert version_counts == [1, 1, 2, 2, 1, 2]
    assert deliveries.get_applied_deliveries(outputs.counts)["2"] == {"feed": 4}
    assert collect_sorted_rows(
        build_dense_counts(outputs.read_counts(["2"])), "s", "num_het"
    ) == [("a", 0), ("b", 5), ("c", 0)]
