"""Tests for dense gene counts and their exports, checked against a reference matrix built cell by cell."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, lit, raise_error

from genetally.filesystem import FileSystem
from genetally.operators.cohort import ListedSamples, SharedSamples
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup
from genetally.operators.matrix import build_dense_counts, build_dense_genotypes
from genetally.operators.summary import summarize_genes
from genetally.plans.merge import export_genome_matrix, export_genome_summary
from genetally.plans.outputs import Outputs
from genetally.plans.stages import export_matrices
from genetally.sources import tsv
from genetally.sources.published import PublishedExport
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    sort_rows,
    collect_sorted_rows,
    create_session_with_settings,
    create_df,
)

# End-of-file block defined by the BGZF specification.
BGZF_EOF_BLOCK = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)

N_VARIANTS = 3
GENES = [
    ("1", "A"),
    ("1", ""),
    ("1", "tab\there"),
    ("1", "NA"),
    ("1", "gene_symbol"),
    ("X", "B"),
    ("Y", "B"),
]

# Positions span many column blocks, leaving some empty, and sort differently from the sample IDs.
SAMPLE_POSITIONS = {f"S{99 - i}": i**2 * 7 for i in range(40)}

# (hom-alt, het, missing) call counts per cell. All counts are zero for the first gene.
_random = random.Random(0)
_TALLIES = [(0, 0, 0)] * 4 + [(1, 1, 0), (0, 2, 1), (0, 0, 3)]
CELL_COUNTS = {
    (*gene, s): (0, 0, 0) if gene == GENES[0] else _random.choice(_TALLIES)
    for gene in GENES
    for s in SAMPLE_POSITIONS
}
GENOTYPES = {
    cell: 2 if hom else 1 if het else 0 for cell, (hom, het, _) in CELL_COUNTS.items()
}
EXPECTED_LINES = sort_rows(
    (
        *gene,
        len(SAMPLE_POSITIONS),
        "\t".join(str(GENOTYPES[*gene, s]) for s in SAMPLE_POSITIONS),
    )
    for gene in GENES
)


@pytest.fixture(scope="module")
def counts(spark) -> GeneCounts:
    genes_df = create_df(
        spark, [(*gene, N_VARIANTS) for gene in GENES], "chrom gene_symbol n_variants"
    )
    sparse_rows = [
        (*cell, *values) for cell, values in CELL_COUNTS.items() if any(values)
    ]
    tallies_df = create_df(
        spark, sparse_rows, "chrom gene_symbol s num_hom_alt num_het num_missing"
    )
    sample_rows = [
        (chrom, col_pos, s)
        for chrom in "1XY"
        for s, col_pos in [*SAMPLE_POSITIONS.items(), ("S99", 10**12)]
    ]
    return GeneCounts(
        genes_df,
        tallies_df,
        ListedSamples(create_df(spark, sample_rows, "chrom col_pos s")),
    )


@pytest.fixture(scope="module")
def genome_counts(spark, counts) -> GeneCounts:
    return counts.restricted_to(
        SharedSamples(
            Lookup.of(create_df(spark, SAMPLE_POSITIONS.items(), "s col_pos"))
        )
    )


def read_published_lines(export: PublishedExport, *scope: str) -> list[str]:
    """Read a published file's lines, asserting that it contains only BGZF blocks and ends with the EOF block."""
    data = Path(export.folder, export.file_name(*scope)).read_bytes()
    offset = 0
    while (block_prefix := data[offset : offset + 29]) != BGZF_EOF_BLOCK:
        assert block_prefix[:4] == b"\x1f\x8b\x08\x04" and block_prefix[12:14] == b"BC"
        offset += int.from_bytes(block_prefix[16:18], "little") + 1
    return gzip.decompress(data).decode().splitlines()


@pytest.mark.parametrize("block_columns", [1, 500])
def test_every_cell_appears_once_regardless_of_block_size(
    counts, genome_counts, block_columns
):
    expected = sort_rows(
        (*cell, hom, het, N_VARIANTS - missing)
        for cell, (hom, het, missing) in CELL_COUNTS.items()
    )
    assert (
        collect_sorted_rows(build_dense_counts(counts, block_columns=block_columns))
        == expected
    )
    genotypes_df = build_dense_genotypes(genome_counts, block_columns=block_columns)
    assert collect_sorted_rows(genotypes_df) == sort_rows(
        (*cell, gt_lof) for cell, gt_lof in GENOTYPES.items()
    )


def test_matrix_export_writes_one_file_per_chromosome_with_sample_id_header(
    spark, counts, tmp_path
):
    outputs = Outputs(spark, str(tmp_path), study_name="trial")
    export_matrices(lambda: counts, outputs, ["1", "2", "X", "Y"])
    expected_names = [
        f"trial_worstcsqlof_filtered_pergene_gt_c{chrom}.tsv.bgz" for chrom in "12XY"
    ]
    assert sorted(path.name for path in tmp_path.rglob("*.tsv.bgz")) == expected_names
    assert [
        read_published_lines(outputs.matrices, chrom)[0].split("\t") for chrom in "1XY"
    ] == [["gene_symbol", *SAMPLE_POSITIONS]] * 3
    assert read_published_lines(outputs.matrices, "2") == ["gene_symbol"]
    assert (
        collect_sorted_rows(outputs.read_matrices(["1", "2", "X", "Y"]))
        == EXPECTED_LINES
    )


def test_rerun_overwrites_export_and_failed_run_preserves_it(
    spark, genome_counts, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    export_genome_matrix(genome_counts.on(["X"]), Outputs(spark, str(tmp_path)))
    export_genome_matrix(genome_counts, outputs)
    with pytest.raises(Exception, match="made to fail"):
        outputs.genome_matrix.publish(
            tsv.format_matrix(genome_counts).withColumn(
                "text", raise_error("made to fail")
            )
        )
    assert [
        path.suffix
        for path in get_file_mtimes(tmp_path)
        if path.suffix in (".bgz", ".txt")
    ] == [".bgz"]
    assert (
        collect_sorted_rows(outputs.read_genome_matrix(genome_counts.genes))
        == EXPECTED_LINES
    )
    chunked_lines_df = outputs.genome_matrix.lines(piece_bytes=100)
    assert (
        collect_sorted_rows(tsv.parse_matrix(chunked_lines_df, genome_counts.genes))
        == EXPECTED_LINES
    )


def test_matrix_over_64_mb_is_exported_as_single_sorted_file(spark, tmp_path):
    row_id, one = col("id"), lit(1).cast("long")
    genes_df = spark.range(2000).withColumns(
        {"chrom": lit("1"), "gene_symbol": format_string("G%04d", row_id)}
    )
    carriers_df = genes_df.withColumns(
        {
            "s": row_id.cast("string"),
            "num_hom_alt": one,
            "num_het": one,
            "num_missing": one,
        }
    )
    samples = Lookup.of(
        spark.range(17_000).select(
            row_id.cast("string").alias("s"), row_id.alias("col_pos")
        )
    )
    large_counts = GeneCounts(
        genes_df.drop("id").withColumn("n_variants", one),
        carriers_df.drop("id"),
        SharedSamples(samples),
    )
    outputs = Outputs(spark, str(tmp_path))
    export_genome_matrix(large_counts, outputs)
    header, *lines = read_published_lines(outputs.genome_matrix)
    assert header.count("\t") == 17_000 and sum(map(len, lines)) > 64 * 2**20
    assert [(line[:5], line.index("\t2")) for line in lines] == [
        (f"G{n:04d}", 5 + 2 * n) for n in range(2000)
    ]


@pytest.mark.parametrize(
    "can_concatenate", [False, True], ids=["streamed", "concatenated"]
)
def test_publish_merges_part_files_in_order(
    spark, tmp_path, monkeypatch, can_concatenate
):
    session = create_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    export = PublishedExport(
        session, f"{tmp_path}/the markers", None, f"{tmp_path}/exports", "numbers"
    )
    if can_concatenate:
        monkeypatch.setattr(export._files, "_fs", export._files._fs.getRawFileSystem())
        monkeypatch.delattr(FileSystem, "_stream", raising=False)
    listed_names = set()
    original_names_in = FileSystem.names_in

    def names_in_spy(fs: FileSystem, folder: str) -> list[str]:
        listed_names.update(names := original_names_in(fs, folder))
        return names

    monkeypatch.setattr(FileSystem, "names_in", names_in_spy)
    shuffled_rows = [
        ("all", position, f"line {position}")
        for position in random.Random(0).sample(range(1000), 1000)
    ]
    export.publish(create_df(session, shuffled_rows, "scope position text"))
    assert read_published_lines(export) == [
        f"line {position}" for position in range(1000)
    ]
    assert sum(name.startswith("part-") for name in listed_names) > 4
    assert not list(tmp_path.rglob("part-*"))


def test_summary_export_round_trips(spark, genome_counts, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    summary_df = summarize_genes(genome_counts)
    export_genome_summary(genome_counts, outputs)
    header, *lines = read_published_lines(outputs.genome_summary)
    assert header.split("\t") == summary_df.columns
    assert "1\tA\t40\t0\t0\t40\t0.0\t0.0\tNA\t3" in lines
    assert_same_rows(
        collect_sorted_rows(outputs.read_genome_summary()),
        collect_sorted_rows(summary_df),
    )
