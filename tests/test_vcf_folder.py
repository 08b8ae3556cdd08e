import codecs
import gzip

import pytest
from pyspark.sql.functions import col, spark_partition_id

from genetally.errors import HeaderError, NoInputError, RejectedInputError
from genetally.operators.lof import LofSelection
from genetally.plans.inputs import VcfInput
from genetally.plans.outputs import Outputs
from genetally.plans.vcf_import import import_variants
from genetally.queries.delivery import vcf_file_integrity
from genetally.sources.gzip_files import GzipFiles
from genetally.sources.vcf_folder import VcfFolder
from tests.studies import (
    ANNOTATION_RULES,
    to_line_rows,
    compress_bgzf,
    make_annotation,
    make_vcf_header,
    make_vcf_line,
    write_delivery,
    write_study,
)
from tests.support import sort_rows, collect_sorted_rows

FILES = {
    "exome_c1_b0.vcf.gz": [
        *make_vcf_header("ab"),
        *(
            make_vcf_line(pos, make_annotation(f"G{pos}"), ["0/1"] * 2)
            for pos in range(200)
        ),
    ],
    "a [b]{c},d+%41 é*_c2_b10.vcf.gz": [
        *make_vcf_header("ab"),
        "",
        make_vcf_line("x", make_annotation(), ["0/1", "0/0"]),
    ],
    "exome_c21_b0.vcf.gz": make_vcf_header("ba", ["first"]),
    "other_c21_b0.vcf.gz": make_vcf_header("ba", ["second"]),
    "_exome_c3_b0.vcf.gz": make_vcf_header("ab"),
    ".exome_c3_b1.vcf.gz": make_vcf_header("ab"),
}
IGNORED_FILES = dict.fromkeys(
    ["exome_c1_b0.vcf.gz.tmp", "exome_cM_b0.vcf.gz"], ["ignored"]
)


@pytest.mark.parametrize(
    "blocked, piece_bytes, end",
    [
        (True, None, "\n"),
        (True, 1500, "\r\n"),
        (False, None, "\r\n"),
        (False, 300, "\n"),
    ],
    ids=["block-compressed", "in ranges", "plain gzip", "large plain gzip"],
)
def test_scan_returns_every_line_with_line_number(
    spark, tmp_path, blocked, piece_bytes, end
):
    path = write_delivery(
        tmp_path / "a delivery", FILES | IGNORED_FILES, blocked=blocked, end=end
    )
    lines_df = (
        VcfFolder.open(spark, path, piece_bytes=piece_bytes)
        .scan(
            lambda df: df.withColumn("task", spark_partition_id()),
            keep=~col("line_text").startswith("##"),
        )
        .lines
    )
    expected = [
        tuple(line.values())
        for line in to_line_rows(FILES)
        if not line["line_text"].startswith("##")
    ]
    assert collect_sorted_rows(
        lines_df, "file_name", "line_no", "line_text"
    ) == sort_rows(expected)
    n_tasks = lines_df.where(col("chrom") == "1").select("task").distinct().count()
    assert n_tasks > 3 if piece_bytes and blocked else n_tasks == 1


VCF_BYTES = "".join(f"{line}\n" for line in FILES["exome_c1_b0.vcf.gz"][:23]).encode()
BGZF_BYTES = compress_bgzf(VCF_BYTES, 300)

# Simulated transfers of the same VCF with 20 data lines; several are intentionally corrupted.
TRANSFER_CASES = {
    "bgzf": (
        "intact",
        compress_bgzf(codecs.BOM_UTF8 + VCF_BYTES.replace(b"\n", b"\r\n"), 300),
    ),
    "gzip": ("intact", gzip.compress(VCF_BYTES.replace(b"\n", b"\r"))),
    "mixed": (
        "intact",
        compress_bgzf(VCF_BYTES[:999], 300)
        + gzip.compress(VCF_BYTES[999:2000])
        + compress_bgzf(VCF_BYTES[2000:-1], 99),
    ),
    "without_end": ("unterminated", BGZF_BYTES[:-28]),
    "cut": ("corrupt", BGZF_BYTES[:-40]),
    "flipped": (
        "corrupt",
        BGZF_BYTES[:1000] + bytes([BGZF_BYTES[1000] ^ 0xFF]) + BGZF_BYTES[1001:-28],
    ),
    "padded": ("corrupt", BGZF_BYTES + b"\0"),
    "uncompressed": ("not_gzip", VCF_BYTES),
    "empty": ("not_gzip", b""),
}


@pytest.mark.parametrize("piece_bytes", [None, 150], ids=["one split", "many splits"])
def test_quarantines_entire_damaged_files_and_imports_intact_files_consistently(
    spark, tmp_path, piece_bytes
):
    for name, (_, content) in TRANSFER_CASES.items():
        (tmp_path / f"{name}_c1_b0.vcf.gz").write_bytes(content)
    outputs = Outputs(spark)
    statuses = {
        f"{name}_c1_b0.vcf.gz": status for name, (status, _) in TRANSFER_CASES.items()
    }
    imported_df = import_variants(
        VcfFolder.open(spark, str(tmp_path), piece_bytes=piece_bytes), outputs
    )
    expected = [
        (name, pos, pos + 4)
        for name, status in statuses.items()
        if status == "intact"
        for pos in range(20)
    ]
    assert collect_sorted_rows(imported_df, "file_name", "pos", "line_no") == sort_rows(
        expected
    )
    rejected = collect_sorted_rows(
        outputs.table("broken_lines").read("rejected", ["1"]), "file_name", "reason"
    )
    assert rejected == sort_rows(
        file_status for file_status in statuses.items() if file_status[1] != "intact"
    )


def test_integrity_check_reports_every_selected_file(spark, tmp_path):
    files = [
        {"file_name": f"_{name}_cX_b0.vcf.gz", "content": content}
        for name, (_, content) in TRANSFER_CASES.items()
    ]
    study_dir = write_study(
        tmp_path, {"vcf_files": [*files, {"file_name": "notes.txt", "content": b""}]}
    )
    assert collect_sorted_rows(
        vcf_file_integrity(spark, study_dir, output_prefix=study_dir)
    ) == sort_rows(
        (
            f"_{name}_cX_b0.vcf.gz",
            "X",
            len(content),
            status,
            *((name, 3, 20, 2) if status == "intact" else [None] * 4),
        )
        for name, (status, content) in TRANSFER_CASES.items()
    )
    outputs = Outputs(spark, study_dir)
    assert outputs.read_report("file_integrity") == {
        "intact": 3,
        "unterminated": 1,
        "corrupt": 3,
        "not_gzip": 2,
    }
    assert outputs.table("damaged_files").read("rejected").count() == 6


def test_annotation_format_and_samples_are_not_read_from_damaged_file(spark, tmp_path):
    write_delivery(tmp_path, {"exome_c21_b0_v2.vcf.gz": make_vcf_header("ab")})
    truncated_bytes = compress_bgzf(
        "\n".join([*make_vcf_header("xy", ["other"]), ""]).encode(), 300
    )[:-28]
    (tmp_path / "exome_c21_b0_v1.vcf.gz").write_bytes(truncated_bytes)
    selected = VcfInput(
        VcfFolder.open(spark, str(tmp_path)), ANNOTATION_RULES.ranks
    ).select(["21"], LofSelection())
    assert collect_sorted_rows(selected.parts["samples"], "s") == [("a",), ("b",)]


def test_filters_files_by_chromosome_and_batch(spark, tmp_path):
    file_names = [
        f"exome_c{chrom}_b{batch}.vcf.gz"
        for chrom in ("1", "11", "X")
        for batch in ("1", "10", "21")
    ]
    folder = VcfFolder.open(
        spark, write_delivery(tmp_path, dict.fromkeys(file_names, []) | IGNORED_FILES)
    )
    assert folder.chromosomes == ["1", "11", "X"]
    assert {file.name for file in folder.only(["1"], "1").files} == {
        "exome_c1_b1.vcf.gz",
        "exome_c1_b10.vcf.gz",
    }


def test_reads_annotation_format_from_single_header_file(spark, tmp_path):
    folder = VcfFolder.open(spark, write_delivery(tmp_path, FILES))
    assert folder.annotation_format().names == ("first",)
    assert folder.annotation_format("other_c21_b0.vcf.gz").names == ("second",)
    with pytest.raises(HeaderError, match="no header file"):
        folder.annotation_format("absent.vcf.gz")
    with pytest.raises(HeaderError, match="no batch 0 of chromosome 21"):
        folder.only(["1"]).annotation_format()


def test_hadoop_only_filesystem_falls_back_to_whole_file_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(GzipFiles, "_uri", "unknown://folder")
    folder = VcfFolder.open(spark, write_delivery(tmp_path, FILES), piece_bytes=100)
    assert import_variants(folder.only(["1", "2"]), Outputs(spark)).count() == 200
    with pytest.raises(NoInputError, match="_exome_c3_b0"):
        import_variants(folder, Outputs(spark))


def test_line_validation_is_consistent_for_split_and_unsplit_files(spark, tmp_path):
    header = FILES["exome_c1_b0.vcf.gz"][:3]
    lines = FILES["exome_c1_b0.vcf.gz"][3:]
    malformed_lines = [lines[0] + "\t", lines[0].rpartition("\t")[0]]
    files = {
        "exome_c1_b0.vcf.gz": [*header, *malformed_lines, *lines],
        "exome_c1_b1.vcf.gz": [*header, *malformed_lines, lines[0]],
    }
    outputs = Outputs(spark)
    folder = VcfFolder.open(spark, write_delivery(tmp_path, files), piece_bytes=1500)
    assert import_variants(folder, outputs).count() == len(lines) + 1
    rejected = collect_sorted_rows(
        outputs.table("broken_lines").read("rejected", ["1"]),
        "file_name",
        "line_no",
        "reason",
    )
    assert rejected == [
        (name, line_no, "field_count") for name in files for line_no in (4, 5)
    ]


def test_strict_import_raises_on_malformed_line_without_committing_table(
    spark, tmp_path
):
    outputs = Outputs(spark)
    with pytest.raises(RejectedInputError) as exc_info:
        import_variants(
            VcfFolder.open(spark, write_delivery(tmp_path, FILES)), outputs, strict=True
        )
    assert exc_info.value.counts == {"bad_pos": 1}
    assert not outputs.table("variants").current()
