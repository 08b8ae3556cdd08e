"""Tests for output persistence, reuse and input validation in the selection queries."""

import pytest

from genetally.errors import HeaderError, RejectedInputError
from genetally.queries import annotation, delivery, selection
from tests.studies import (
    to_line_rows,
    description,
    make_annotation,
    variant,
    make_vcf_header,
    write_study,
)
from tests.support import get_file_mtimes, collect_sorted_rows

# The last annotation is intentionally truncated.
VARIANTS = [
    variant(1, make_annotation()),
    variant(2, make_annotation(lof="LC")),
    variant(3, make_annotation()[:-1]),
]


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("study"), {"variant_records": VARIANTS})


def test_each_selection_reuses_only_its_own_table(spark, study, tmp_path):
    def collect_variant_ids(query, **options) -> list[tuple]:
        return collect_sorted_rows(
            query(spark, study, output_prefix=str(tmp_path), **options), "variant_id"
        )

    assert collect_variant_ids(selection.lof_csq_set_filter) == [(1,), (2,)]
    assert collect_variant_ids(selection.lof_variants) == [(1,)]
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_variant_ids(selection.lof_deferred_filter)
        == collect_variant_ids(selection.lof_variants)
        == [(1,)]
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_variant_ids(selection.lof_variants, overwrite=True) == [(1,)]
    assert get_file_mtimes(tmp_path) != mtimes_before


@pytest.mark.parametrize("query", [selection.lof_variants, annotation.csq_length_check])
def test_strict_query_raises_on_invalid_annotation_length(spark, study, query):
    with pytest.raises(RejectedInputError, match="variant_id=3") as exc_info:
        query(spark, study, strict=True)
    assert exc_info.value.counts == {"annotation_length": 1}


def test_query_raises_on_missing_or_incomplete_annotation_header(spark, tmp_path):
    tables = {
        "info_header": [
            {"field_id": "vep", "description": description(["allele", "consequence"])}
        ],
        "vcf_lines": to_line_rows(
            {
                "a_c21_b0.vcf.gz": ["##fileformat=VCFv4.2"],
                "b_c21_b0.vcf.gz": make_vcf_header("ab"),
            }
        ),
    }
    study_dir = write_study(tmp_path, tables)
    with pytest.raises(HeaderError, match="lacks the field"):
        annotation.csq_struct(spark, study_dir)
    with pytest.raises(HeaderError, match="no annotation format"):
        delivery.vcf_header_fields(spark, study_dir)
