from genetally.operators.phase import estimate_phase
from genetally.queries import burden_sql
from genetally.queries.common import load_lof_table
from genetally.sources.tables import Study
from tests.studies import (
    make_genotype_call,
    make_annotation,
    make_sample_columns,
    variant,
    write_study,
)
from tests.support import assert_matches_sql


def test_phase_matches_sql_when_sample_spans_multiple_tiles(spark, odd_study):
    lof_table = load_lof_table(Study(spark, odd_study), store_calls=True)
    assert_matches_sql(
        estimate_phase(lof_table, tile_variants=2),
        burden_sql.PHASE_ESTIMATES,
        odd_study,
    )


def test_duplicate_loci_pair_only_with_other_positions(spark, tmp_path):
    n_duplicates = 1000
    tables = {
        "variant_records": [
            variant(variant_id, make_annotation(), pos=min(variant_id, 1))
            for variant_id in range(n_duplicates + 1)
        ],
        "genotype_calls": [
            make_genotype_call(variant_id, "a")
            for variant_id in range(n_duplicates + 1)
        ],
        "sample_columns": make_sample_columns("ab"),
    }
    study_dir = write_study(tmp_path, tables)
    estimates_df = estimate_phase(
        load_lof_table(Study(spark, study_dir), store_calls=True)
    )
    assert (
        assert_matches_sql(estimates_df, burden_sql.PHASE_ESTIMATES, study_dir)
        == n_duplicates
    )
