"""End-to-end pipeline tests on a synthetic delivery small enough to verify by hand."""

import gzip
import math
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from genetally import cli
from genetally.errors import (
    IncompleteOutputError,
    ModeMismatchError,
    NoInputError,
    RejectedInputError,
)
from genetally.functions.annotation import RepairRule
from genetally.functions.consequence import DEFAULT_RANKS
from genetally.operators.evidence import build_pair_evidence
from genetally.operators.lof import LofSelection
from genetally.plans.inputs import VcfInput
from genetally.plans.merge import SampleReport, merge
from genetally.plans.outputs import Outputs
from genetally.plans.run import (
    OverwriteMode,
    RunOptions,
    RunResult,
    run,
    run_vcf_folder,
)
from genetally.plans.withdrawal import purge_samples
from genetally.sources import tsv
from genetally.sources.vcf_folder import VcfFolder
from tests.studies import (
    make_annotation,
    make_vcf_header,
    make_vcf_line,
    write_delivery,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    create_df,
)

HETS = ["0/1"] * 4
GENOTYPES = ["0/1:99", "1/1:.", "0/0:40", "./.:50"]
DELIVERY = {
    "exome_c1_b0.vcf.gz": [
        *make_vcf_header("abcd"),
        make_vcf_line(
            1,
            make_annotation("GENE1", lof_info="PERCENTILE:0.5,BP_DIST:3"),
            GENOTYPES,
            FORMAT="GT:GQ:DP",
        ),
        make_vcf_line(2, make_annotation("GENE1"), ["1/1"] * 4, FILTER="AC0"),
        make_vcf_line(
            3, make_annotation("FLAGGED", lof_flags="NAGNAG_SITE,SINGLE_EXON"), HETS
        ),
        make_vcf_line(
            4,
            f"{make_annotation('GENE2')},{make_annotation('ALIAS2', symbol_source='EntrezGene')}",
            ["0/0"] * 4,
        ),
        make_vcf_line(5, make_annotation("CUT", lof_info="A:1,NEW_KEY:2"), HETS),
        make_vcf_line("six", make_annotation("GENE1"), HETS),
    ],
    "exome_c1_b10.vcf.gz": [
        *make_vcf_header("abc"),
        make_vcf_line(
            7,
            make_annotation(
                "GENE1", consequence="intron_variant", lof_filter="OTHER,END_TRUNC"
            ),
            ["0/1", "0/0", "0/0"],
        ),
    ],
    "exome_c21_b0.vcf.gz": make_vcf_header("abcd"),
    "exome_cX_b0.vcf.gz": [
        *make_vcf_header("abdc"),
        make_vcf_line(8, make_annotation("BOTH"), ["0/0", "0/1", "0/0", "1"]),
    ],
    "exome_cY_b0.vcf.gz": [
        *make_vcf_header("abcd"),
        make_vcf_line(9, make_annotation("BOTH"), ["./."] * 4),
    ],
}
PRESENT_CHROMOSOMES = ["1", "21", "X", "Y"]
COUNT_COLUMNS = [
    "chrom",
    "gene_symbol",
    "no_lofs",
    "obs_het_lof",
    "obs_hom_lof",
    "defined",
]
EXPECTED_PER_CHROMOSOME = [
    ("1", "GENE1", 1, 1, 1, 3),
    ("1", "GENE2", 4, 0, 0, 4),
    ("X", "BOTH", 2, 1, 1, 4),
    ("Y", "BOTH", 0, 0, 0, 0),
]
EXPECTED_GENOME_WIDE = [
    ("1", "GENE1", 0, 1, 1, 2),
    ("1", "GENE2", 2, 0, 0, 2),
    ("X", "BOTH", 1, 1, 0, 2),
    ("Y", "BOTH", 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("delivery"), DELIVERY)


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory) -> RunResult:
    return run_vcf_folder(spark, source, str(tmp_path_factory.mktemp("outputs")))


@pytest.fixture
def finished_copy(finished, tmp_path) -> str:
    return shutil.copytree(finished.outputs.prefix, str(tmp_path / "outputs"))


def test_computes_gene_statistics(finished):
    assert (
        collect_sorted_rows(
            finished.outputs.read_summaries(PRESENT_CHROMOSOMES), *COUNT_COLUMNS
        )
        == EXPECTED_PER_CHROMOSOME
    )
    p = 1 - math.sqrt(1 / 2)
    derived_stats = [
        (1.0, 2.0, 0.5, 2),
        (0.0, 0.0, None, 1),
        (p, 2 * p * p, 0.0, 1),
        (None, None, None, 1),
    ]
    expected = [
        counts + stats for counts, stats in zip(EXPECTED_GENOME_WIDE, derived_stats)
    ]
    assert_same_rows(
        collect_sorted_rows(finished.outputs.read_genome_summary()), expected
    )


def test_exports_genome_wide_matrix(finished):
    matrix_path = Path(
        finished.outputs.prefix,
        "exports",
        "study_worstcsqlof_filtered_pergene_gt_allchr.tsv.bgz",
    )
    lines = gzip.decompress(matrix_path.read_bytes()).decode().splitlines()
    assert lines == [
        "gene_symbol\ta\tb",
        "BOTH\t0\t1",
        "BOTH\t0\t0",
        "GENE1\t1\t2",
        "GENE2\t0\t0",
    ]


def test_genome_wide_lof_table_keeps_pairs_without_carriers(finished):
    table = finished.outputs.read_genome_lof()
    assert collect_sorted_rows(table.pairs, "pos") == [(1,), (4,), (7,), (8,), (9,)]
    expected_calls = [
        (1, "a", 1),
        (1, "b", 2),
        (7, "a", 1),
        (8, "b", 1),
        (9, "a", None),
        (9, "b", None),
    ]
    assert collect_sorted_rows(table.calls, "pos", "s", "gt_class") == expected_calls
    assert collect_sorted_rows(table.samples.order()) == [("a", 0), ("b", 1)]
    assert finished.samples == SampleReport(
        dict.fromkeys(PRESENT_CHROMOSOMES, 4), shared=2
    )
    assert SampleReport(**finished.outputs.read_report("samples")) == finished.samples


def test_stored_calls_preserve_depth_and_quality(finished):
    for table in (
        finished.outputs.read_lof(PRESENT_CHROMOSOMES),
        finished.outputs.read_genome_lof(),
    ):
        carrier_calls_df = table.calls.where("pos = 1 AND gt_class > 0")
        assert collect_sorted_rows(carrier_calls_df, "s", "dp", "gq") == [
            ("a", 30, 99),
            ("b", 30, None),
        ]


def test_malformed_lines_are_quarantined_with_file_name_and_line_number(finished):
    file_name = "exome_c1_b0.vcf.gz"
    expected = [
        (file_name, 8, "annotation_length", DELIVERY[file_name][7]),
        (file_name, 9, "bad_pos", DELIVERY[file_name][8]),
    ]
    assert (
        collect_sorted_rows(
            finished.outputs.read_quarantine(PRESENT_CHROMOSOMES).drop("chrom")
        )
        == expected
    )


def test_strict_run_raises_with_rejection_counts_and_leaves_chromosomes_pending(
    spark, source, tmp_path
):
    with pytest.raises(
        RejectedInputError, match="line_no=9, reason='bad_pos'"
    ) as exc_info:
        run_vcf_folder(spark, source, str(tmp_path), RunOptions(strict=True))
    assert exc_info.value.counts == {"annotation_length": 1, "bad_pos": 1}
    assert (
        Outputs(spark, str(tmp_path)).lof.pending(PRESENT_CHROMOSOMES)
        == PRESENT_CHROMOSOMES
    )


@pytest.mark.parametrize(
    "selection, expected",
    [
        (LofSelection(all_ids=True), {1: "GENE1", 4: "ALIAS2", 7: "GENE1"}),
        (
            LofSelection(deferred=True),
            {1: "GENE1", 2: "GENE1", 3: "FLAGGED", 4: "GENE2"},
        ),
        (LofSelection(repair=RepairRule.INTERNAL), {1: "GENE1", 4: "GENE2"}),
        (
            LofSelection(check_length=False),
            {1: "GENE1", 4: "GENE2", 5: "CUT", 7: "GENE1"},
        ),
    ],
    ids=["all ids", "deferred", "internal repair", "unchecked"],
)
def test_selection_modes(spark, source, selection, expected):
    selected = VcfInput(VcfFolder.open(spark, source), DEFAULT_RANKS).select(
        ["1"], selection
    )
    assert collect_sorted_rows(selected.parts["pairs"], "pos", "gene_symbol") == list(
        expected.items()
    )


def test_interrupted_run_resumes_without_rereading_imported_files(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    source = write_delivery(tmp_path / "delivery", DELIVERY)
    prefix = str(tmp_path / "outputs")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tsv, "summary_text", raise_interrupted)
        run_vcf_folder(spark, source, prefix, RunOptions(["1"]))
    mtimes_before = get_file_mtimes(prefix)
    Path(source, "exome_c1_b0.vcf.gz").write_text("made unreadable for the test")

    result = run_vcf_folder(spark, source, prefix, RunOptions(import_bytes=2000))
    assert (
        result.lof_written
        == result.counts_written
        == result.matrices_written
        == PRESENT_CHROMOSOMES[1:]
    )
    assert result.summaries_written == PRESENT_CHROMOSOMES
    assert mtimes_before.items() <= get_file_mtimes(prefix).items()
    assert (
        collect_sorted_rows(
            result.outputs.read_summaries(PRESENT_CHROMOSOMES), *COUNT_COLUMNS
        )
        == EXPECTED_PER_CHROMOSOME
    )
    assert (
        collect_sorted_rows(result.outputs.read_genome_summary(), *COUNT_COLUMNS)
        == EXPECTED_GENOME_WIDE
    )


def test_interrupted_import_preserves_completed_chromosomes(spark, source):
    class LargeInputFailingOnChrX(VcfInput):
        def own_bytes(self, chrom: str) -> int:
            return 2**30

        def select(self, chromosomes, selection):
            if "X" in chromosomes:
                raise InterruptedError
            return super().select(chromosomes, selection)

    outputs = Outputs(spark)
    with pytest.raises(InterruptedError):
        run(
            LargeInputFailingOnChrX(VcfFolder.open(spark, source), DEFAULT_RANKS),
            outputs,
        )
    assert outputs.lof.pending(PRESENT_CHROMOSOMES) == ["X", "Y"]


@pytest.mark.parametrize(
    "options",
    [
        RunOptions(selection=LofSelection(all_ids=True)),
        RunOptions(
            selection=LofSelection(deferred=True),
            overwrite=OverwriteMode.AFTER_FILTERING,
        ),
        RunOptions(["2"], LofSelection(deferred=True)),
        RunOptions(["2"], LofSelection(all_ids=True)),
        RunOptions(apply_deferred_filters=False),
    ],
)
def test_mode_mismatch_under_same_prefix_raises_before_reading_input(
    spark, finished_copy, tmp_path, options
):
    Path(tmp_path, "exome_c2_b0.vcf.gz").write_text("made unreadable for the test")
    mtimes_before = get_file_mtimes(finished_copy)
    with pytest.raises(ModeMismatchError, match="use another output prefix"):
        run_vcf_folder(spark, str(tmp_path), finished_copy, options)
    assert get_file_mtimes(finished_copy) == mtimes_before


def test_merge_rejects_chromosomes_with_different_modes(spark, source, finished_copy):
    run_vcf_folder(
        spark,
        source,
        finished_copy,
        RunOptions(["X"], LofSelection(all_ids=True), OverwriteMode.EVERYTHING),
    )
    with pytest.raises(ModeMismatchError, match="on chromosome X"):
        merge(Outputs(spark, finished_copy), PRESENT_CHROMOSOMES)


def test_status_lists_incomplete_version_from_killed_job(spark, finished_copy):
    incomplete_dir = Path(finished_copy, "gene_counts", "00000002-00000000")
    incomplete_dir.mkdir()
    assert (str(incomplete_dir), "incomplete", []) in Outputs(
        spark, finished_copy
    ).status()


def test_whole_lines_provide_evidence_and_purge_removes_sample_from_all_outputs(
    spark, source, tmp_path
):
    def collect_evidence() -> list[tuple]:
        return collect_sorted_rows(
            build_pair_evidence(outputs.read_genome_lof())
            .where("pos < 5")
            .drop("file_name", "chrom", "alleles")
        )

    outputs = run_vcf_folder(
        spark,
        source,
        str(tmp_path),
        RunOptions(selection=LofSelection(whole_lines=True)),
    ).outputs
    gene1_pair = (
        1,
        50.0,
        ["QD=9", "MQ=60"],
        "GENE1",
        "",
        "PERCENTILE:0.5;BP_DIST:3",
        ["TX1"],
    )
    gene2_pair = (4, 50.0, ["QD=9", "MQ=60"], "GENE2", "", "", ["TX1", "TX1"])
    assert collect_evidence() == [
        (*gene1_pair, 60, 1, ["a=0/1:99:30", "b=1/1:.:30"]),
        (*gene2_pair, 60, 0, []),
    ]
    fields = collect_sorted_rows(
        outputs.read_lof(["1"]).entries.rows().where("pos = 1"), "s", "field"
    )
    assert fields == [
        (sample_id, f"{field}:30") for sample_id, field in zip("abcd", GENOTYPES)
    ]

    withdrawn_df = create_df(spark, [("b",), ("never listed",)], "s")
    purge_result = purge_samples(outputs, withdrawn_df)
    assert (
        collect_sorted_rows(purge_result.removed)
        == [("1", "GENE1", 1), ("X", "BOTH", 1)]
        and purge_result.leftovers == []
    )
    assert collect_evidence() == [
        (*gene1_pair, 30, 1, ["a=0/1:99:30"]),
        (*gene2_pair, 30, 0, []),
    ]
    for path in tmp_path.rglob("*.parquet"):
        assert not re.search(
            r"'s': 'b'|1/1:\.:30|\\t0/1", str(pq.ParquetFile(path).read().to_pylist())
        )
    assert not any(
        b"\tb" in gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.bgz")
    )

    mtimes_before = get_file_mtimes(tmp_path)
    purge_samples(outputs, withdrawn_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_purge_reports_previous_run_directories_without_deleting_them(
    spark, finished_copy, tmp_path
):
    previous_run_dir = Outputs(spark, finished_copy).lof.location("1")
    (tmp_path / "ids.txt").write_text("a\n")
    with pytest.raises(SystemExit, match=re.escape(previous_run_dir)):
        cli.main(["purge", finished_copy, f"{tmp_path}/ids.txt"])
    assert Path(previous_run_dir).exists()
    assert ("1", "GENE1", 0, 0, 1, 1) in collect_sorted_rows(
        Outputs(spark, finished_copy).read_genome_summary(), *COUNT_COLUMNS
    )


def test_rerun_does_not_rewrite_completed_chromosomes(spark, source, finished_copy):
    mtimes_before = get_file_mtimes(finished_copy)
    run_vcf_folder(spark, source, finished_copy, RunOptions(PRESENT_CHROMOSOMES))
    assert get_file_mtimes(finished_copy) == mtimes_before


def test_overwrite_after_filtering_keeps_lof_table(spark, source, finished_copy):
    result = run_vcf_folder(
        spark,
        source,
        finished_copy,
        RunOptions(["X"], overwrite=OverwriteMode.AFTER_FILTERING),
    )
    assert result.lof_written == []
    assert (
        result.counts_written
        == result.summaries_written
        == result.matrices_written
        == ["X"]
    )


def test_trial_run_does_not_modify_full_run_outputs(spark, source, finished_copy):
    mtimes_before = get_file_mtimes(finished_copy)
    trial = run_vcf_folder(
        spark,
        source,
        finished_copy,
        RunOptions(genome_lof_table=False),
        batch_prefix="1",
    )
    assert collect_sorted_rows(trial.outputs.read_genome_summary(), *COUNT_COLUMNS) == [
        ("1", "GENE1", 2, 1, 0, 3)
    ]
    assert not trial.outputs.genome_lof.current()
    changed_files = get_file_mtimes(finished_copy).items() ^ mtimes_before.items()
    assert all(
        path.relative_to(finished_copy).parts[0].endswith("_b1")
        for path, _ in changed_files
    )


def test_cli_ingests_late_arriving_file(spark, finished_copy, tmp_path, capsys):
    def get_outputs_in_state(target_state: str) -> set[str]:
        cli.main(["status", finished_copy])
        status_rows = (
            line.split("\t") for line in capsys.readouterr().out.splitlines()
        )
        return {
            Path(folder).parent.name
            for folder, state, _ in status_rows
            if state == target_state
        }

    genome_wide_outputs = {
        "genome_lof",
        "genome_gene_counts",
        "genome_gene_summary",
        "genome_gene_matrix",
    }
    late_files = {
        "exome_c21_b1.vcf.gz": [
            *make_vcf_header("abcd"),
            make_vcf_line(1, make_annotation("LATE"), ["0/0", "0/0", "0/1", "1/1"]),
        ]
    }
    source = write_delivery(tmp_path / "delivery", DELIVERY | late_files)
    outputs = Outputs(spark, finished_copy)
    cli.main(
        [
            "run",
            source,
            finished_copy,
            "--chromosomes",
            "21",
            "--overwrite",
            "everything",
        ]
    )
    assert (
        collect_sorted_rows(outputs.read_genome_summary(), *COUNT_COLUMNS)
        == EXPECTED_GENOME_WIDE
    )
    assert get_outputs_in_state("stale") == genome_wide_outputs
    cli.main(
        [
            "merge",
            finished_copy,
            "--match-samples",
            "id",
            "--chromosomes",
            *PRESENT_CHROMOSOMES,
        ]
    )
    assert (
        get_outputs_in_state("stale") == set()
        and get_outputs_in_state("superseded") == genome_wide_outputs
    )
    assert ("21", "LATE", 2, 1, 0, 3) in collect_sorted_rows(
        outputs.read_genome_summary(), *COUNT_COLUMNS
    )


def test_merge_error_lists_missing_chromosomes(spark, finished_copy):
    mtimes_before = get_file_mtimes(finished_copy)
    with pytest.raises(IncompleteOutputError, match="incomplete for: 2, 3"):
        merge(Outputs(spark, finished_copy))
    with pytest.raises(SystemExit, match="incomplete for: 2, 3"):
        cli.main(["merge", finished_copy])
    assert get_file_mtimes(finished_copy) == mtimes_before


def test_trial_run_without_matching_batch_is_noop(spark, source, tmp_path):
    assert not run_vcf_folder(
        spark, source, str(tmp_path), batch_prefix="7"
    ).chromosomes
    assert not get_file_mtimes(tmp_path)


def test_rejects_invalid_run_arguments(spark, source, tmp_path):
    with pytest.raises(SystemExit, match="no file of the chosen"):
        cli.main(["run", source, str(tmp_path), "--chromosomes", "2"])
    with pytest.raises(NoInputError, match="does not exist"):
        run_vcf_folder(spark, f"{source}/nowhere", None)
    with pytest.raises(ValueError, match="must be a list"):
        RunOptions("12")
