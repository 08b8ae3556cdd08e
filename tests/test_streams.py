"""Tests that final streaming results are independent of arrival order, batch sizes and restarts."""

import random
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from genetally.functions.consequence import DEFAULT_RANKS
from genetally.plans.inputs import VcfInput
from genetally.plans.outputs import Outputs
from genetally.queries import annotation_sql, delivery_sql, streams, streams_sql
from genetally.sources.store import StoredTable
from genetally.sources.vcf_folder import VcfFolder
from genetally.streaming import vcf
from genetally.streaming.sinks import await_all
from tests.studies import (
    append_rows,
    make_genotype_call,
    generate_edge_case_tables,
    make_annotation,
    make_sample_columns,
    variant,
    write_delivery,
    write_study,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    create_session_with_settings,
)

SOURCE_TABLES = ("variant_records", "genotype_calls", "vcf_lines")


def delete_last_commit(prefix: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in prefix.rglob("progress/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def in_two_instalments(spark, tmp_path):
    """Return a function that runs a streaming query over the edge-case study in two increments.

    It processes a random half of each source table, deletes the last checkpoint commit,
    then appends the remaining rows and restarts the query.
    """
    session = create_session_with_settings(spark, {"spark.sql.shuffle.partitions": "2"})
    tables = generate_edge_case_tables()
    for name in SOURCE_TABLES:
        random.Random(0).shuffle(tables[name])
    tables["vcf_lines"].sort(key=lambda line: not line["line_text"].startswith("#"))
    midpoints = {name: len(tables[name]) // 2 for name in SOURCE_TABLES}

    def run_with_restart(query):
        study_dir = write_study(
            tmp_path / "study",
            tables | {name: tables[name][: midpoints[name]] for name in SOURCE_TABLES},
        )
        query(session, study_dir, output_prefix=f"{tmp_path}/outputs")
        delete_last_commit(tmp_path)
        for name in SOURCE_TABLES:
            append_rows(tmp_path / "study", name, tables[name][midpoints[name] :])
        return query(session, study_dir, output_prefix=f"{tmp_path}/outputs")

    return run_with_restart


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            streams.stream_annotation_monitor,
            streams_sql.HOURLY_ANNOTATIONS,
            id="monitor",
        ),
        pytest.param(
            streams.stream_gene_carrier_counts,
            streams_sql.CARRIER_COUNTS,
            id="carriers",
        ),
        pytest.param(
            streams.stream_knockout_alerts, streams_sql.KNOCKOUT_ALERTS, id="alerts"
        ),
    ],
)
def test_stateful_streams_resume(in_two_instalments, odd_study, query, sql):
    assert_matches_sql(in_two_instalments(query), sql, odd_study)


def test_call_is_buffered_only_until_its_variant_is_classified(spark, tmp_path):
    def run_alert_stream() -> tuple[list, list]:
        alerts_df = streams.stream_knockout_alerts(
            spark, str(tmp_path), output_prefix=f"{tmp_path}/outputs"
        )
        buffered_calls_df = StoredTable(
            spark, f"{tmp_path}/outputs/knockout_alerts/waiting"
        ).read("rows")
        return collect_sorted_rows(
            buffered_calls_df, "variant_id", "s"
        ), collect_sorted_rows(alerts_df, "variant_id", "s")

    calls = [
        make_genotype_call(1, "a", "1/1"),
        make_genotype_call(2, "a", "1/1"),
        make_genotype_call(3, "b", "1/1"),
        make_genotype_call(3, "unlisted", "1/1"),
        make_genotype_call(3, "a"),
    ]
    write_study(
        tmp_path, {"genotype_calls": calls, "sample_columns": make_sample_columns("ab")}
    )
    assert run_alert_stream() == ([(1, "a"), (2, "a"), (3, "b")], [])
    append_rows(
        tmp_path,
        "variant_records",
        [variant(1, make_annotation()), variant(2, make_annotation(lof="LC"))],
    )
    append_rows(tmp_path, "genotype_calls", calls)
    assert run_alert_stream() == ([(3, "b")], [(1, "a")])


def test_lof_pairs_and_quarantine_resume_from_checkpoint(
    spark, in_two_instalments, odd_study, tmp_path
):
    assert_matches_sql(
        in_two_instalments(streams.stream_lof_variants),
        streams_sql.TIMED_LOF_PAIRS,
        odd_study,
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/outputs/lof_variants/table").where(
        "table = 'quarantine'"
    )
    expected = run_sql(annotation_sql.WRONG_LENGTH_VARIANTS, odd_study)
    assert collect_sorted_rows(quarantined_df, "variant_id") == collect_sorted_rows(
        expected, "variant_id"
    )


def test_vcf_gene_counts_and_quarantine_resume_from_checkpoint(
    spark, in_two_instalments, odd_study, tmp_path
):
    assert_matches_sql(
        in_two_instalments(streams.stream_vcf_gene_counts),
        streams_sql.LISTED_SAMPLE_COUNTS,
        odd_study,
    )
    quarantined_df = vcf.read_quarantined_lines(
        Outputs(spark, f"{tmp_path}/outputs/vcf_gene_counts")
    )
    assert_matches_sql(
        quarantined_df.drop("chrom"), delivery_sql.REJECTED_LINES, odd_study
    )


def test_late_arriving_files_can_have_different_sample_lists(
    spark, odd_study, tmp_path
):
    lines_by_file = groupby(
        generate_edge_case_tables()["vcf_lines"], itemgetter("file_name")
    )
    files = {
        name: [line["line_text"] for line in file_lines]
        for name, file_lines in lines_by_file
    }
    ignored_files = {
        name: files.pop(name) for name in list(files) if name.endswith(".tmp")
    }
    initial_files = {name: files.pop(name) for name in list(files) if "_b0" in name}
    outputs = Outputs(spark, f"{tmp_path}/outputs")
    for new_files in (initial_files, ignored_files, files):
        folder = VcfFolder.open(spark, write_delivery(tmp_path / "delivery", new_files))
        await_all(vcf.start_file_count_stream(VcfInput(folder, DEFAULT_RANKS), outputs))
    assert_matches_sql(
        vcf.read_running_counts(outputs), streams_sql.LISTED_SAMPLE_COUNTS, odd_study
    )
    assert_matches_sql(
        vcf.read_quarantined_lines(outputs).drop("chrom"),
        delivery_sql.REJECTED_LINES,
        odd_study,
    )
