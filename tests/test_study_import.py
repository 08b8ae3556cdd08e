import pytest

from genetally import cli
from genetally.plans.outputs import Outputs
from genetally.queries.genes import gene_lof_summary
from genetally.sources.tables import Study
from tests.studies import (
    ANNOTATION_RULES,
    append_rows,
    make_annotation,
    make_vcf_header,
    make_vcf_line,
    write_delivery,
)
from tests.support import get_file_mtimes, collect_sorted_rows

# Synthetic delivery. `make_vcf_line` appends a depth of 30 to every genotype field.
DELIVERY = {
    "exome_c1_b2.vcf.gz": [
        *make_vcf_header("abc"),
        make_vcf_line(
            1, make_annotation(), ["0/0:99", "0/0:5", "0|1:."], FORMAT="GT:GQ:DP"
        ),
        make_vcf_line("two", make_annotation(), ["0/1"] * 3),
    ],
    "exome_c1_b10.vcf.gz": [
        *make_vcf_header("dbab"),
        make_vcf_line(3, make_annotation(), ["1/1", "0/0", "./.", "1/1"]),
    ],
    "exome_c21_b0.vcf.gz": make_vcf_header("abc"),
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    base_dir = tmp_path_factory.mktemp("import")
    append_rows(base_dir, "sample_traits", [{"s": "a", "is_case": True}])
    source = write_delivery(base_dir / "delivery", DELIVERY)
    cli.main(
        [
            "import",
            source,
            f"{base_dir}/outputs",
            "--traits",
            f"{base_dir}/sample_traits.parquet",
        ]
    )
    return Study(
        spark, Outputs(spark, f"{base_dir}/outputs").export("study").location()
    )


def test_imports_valid_lines_as_variants(study):
    assert collect_sorted_rows(
        study.variants, "pos", "batch_no", "info_qd", "info_mq"
    ) == [(1, 2, 9.0, 60.0), (3, 10, 9.0, 60.0)]
    assert study.rules == ANNOTATION_RULES
    assert collect_sorted_rows(study.traits, "s", "is_case") == [("a", True)]


def test_omits_only_confident_hom_ref_calls_and_marks_unlisted_samples_missing(study):
    assert collect_sorted_rows(
        study.calls.join(study.variants, "variant_id"), "pos", "s", "gt", "dp", "gq"
    ) == [
        (1, "b", "0/0", 30, 5),
        (1, "c", "0|1", 30, None),
        (1, "d", None, None, None),
        (3, "a", "./.", 30, None),
        (3, "b", "0/0", 30, None),
        (3, "c", None, None, None),
        (3, "d", "1/1", 30, None),
    ]


def test_sample_order_follows_first_batch_then_appends_new_samples(study):
    assert [
        row.s for row in study.columns.where("chrom = '1'").orderBy("col_pos").collect()
    ] == list("abcd")


def test_queries_run_on_imported_study_and_reuse_exports(spark, study, tmp_path):
    def collect_summary(**options) -> list[tuple]:
        summary_df = gene_lof_summary(
            spark, study.data_dir, output_prefix=str(tmp_path), **options
        )
        return collect_sorted_rows(
            summary_df, "gene_symbol", "no_lofs", "obs_het_lof", "obs_hom_lof"
        )

    initial_summary = collect_summary()
    mtimes_before = get_file_mtimes(tmp_path)
    assert initial_summary == collect_summary() == [("GENE1", 2, 1, 1)]
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and len(list(tmp_path.rglob("*.tsv.bgz"))) == 24
    )
    assert (
        collect_summary(overwrite=True) == initial_summary
        and get_file_mtimes(tmp_path) != mtimes_before
    )
