"""Compare sketch-based estimates with exact values."""

import math

from pyspark.sql.functions import col, lit

from genetally.operators.burden import (
    DEPTH_QUANTILES,
    estimate_carriers_by_consequence,
    estimate_depth_quantiles,
)
from genetally.queries import burden, burden_sql
from tests.support import collect_sorted_rows, run_sql


def assert_near_rank(value: int, quantile: float, sorted_values: list[int]) -> None:
    min_rank = math.floor((quantile - 0.01) * len(sorted_values))
    max_rank = math.ceil((quantile + 0.01) * len(sorted_values))
    assert value in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_approx_carriers_per_consequence_are_within_tolerance(spark, odd_study):
    exact = collect_sorted_rows(
        run_sql(burden_sql.EXACT_CARRIERS_BY_CONSEQUENCE, odd_study)
    )
    estimated = collect_sorted_rows(burden.approx_gene_carriers(spark, odd_study))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimated_count - exact_count) <= 0.05 * exact_count


def test_approx_depth_quantiles_are_within_rank_tolerance(spark, odd_study):
    exact = collect_sorted_rows(run_sql(burden_sql.SORTED_CARRIER_DEPTHS, odd_study))
    estimated = collect_sorted_rows(burden.approx_lof_depth_quantiles(spark, odd_study))
    assert [row[:4] for row in estimated] == [
        (*key, len(depths)) for *key, depths in exact
    ]
    for row, (*_, depths) in zip(estimated, exact):
        for value, quantile in zip(row[4:], DEPTH_QUANTILES.values()):
            assert_near_rank(value, quantile, depths)


def test_estimates_are_within_tolerance_for_high_cardinality_groups(spark):
    n_calls, n_samples = 400_000, 150_000
    calls_df = spark.range(n_calls).withColumns(
        dict.fromkeys(
            ["chrom", "gene_symbol", "most_severe_consequence", "gt_class"], lit("1")
        )
        | {"s": (col("id") % n_samples).cast("string"), "dp": col("id") * 7 % n_calls}
    )
    assert math.isclose(
        estimate_carriers_by_consequence(calls_df, calls_df).first().approx_carriers,
        n_samples,
        rel_tol=0.03,
    )
    estimates = estimate_depth_quantiles(calls_df).first()
    for name, quantile in DEPTH_QUANTILES.items():
        assert_near_rank(estimates[name], quantile, list(range(n_calls)))
