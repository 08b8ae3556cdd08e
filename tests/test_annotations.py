from pyspark.sql.functions import inline

from genetally.operators.annotations import INTERGENIC, MOTIF, REGULATORY, TRANSCRIPT
from genetally.queries import annotation, annotation_sql
from tests.studies import make_annotation, variant, write_study
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

FLAT_RECORDS_SQL = {
    TRANSCRIPT.array_name: annotation_sql.TRANSCRIPT_RECORDS,
    REGULATORY.array_name: annotation_sql.REGULATORY_RECORDS,
    MOTIF.array_name: annotation_sql.MOTIF_RECORDS,
    INTERGENIC.array_name: annotation_sql.INTERGENIC_RECORDS,
}


def test_nested_arrays_match_flat_records(spark, odd_study):
    nested_df = annotation.csq_nested(spark, odd_study)
    for array_name, sql in FLAT_RECORDS_SQL.items():
        flattened_df = nested_df.select("variant_id", inline(f"vep.{array_name}"))
        assert_same_rows(
            collect_sorted_rows(flattened_df),
            collect_sorted_rows(run_sql(sql, odd_study), *flattened_df.columns),
        )


def test_nesting_preserves_all_variants_and_record_order(spark, tmp_path):
    variants = [
        variant(
            1,
            make_annotation("B"),
            make_annotation("X", feature_type="Other"),
            make_annotation("A"),
        ),
        variant(2, make_annotation() + "|"),
        variant(3, info_vep=None),
    ]
    nested_df = annotation.csq_nested(
        spark, write_study(tmp_path, {"variant_records": variants})
    )
    symbols_df = nested_df.select(
        "variant_id", "vep.transcript_consequences.gene_symbol"
    )
    assert collect_sorted_rows(symbols_df) == [(1, ["B", "A"]), (2, None), (3, None)]
