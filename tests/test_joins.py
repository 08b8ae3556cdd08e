import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from genetally.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    estimate_salts_per_key,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_settings,
)

N_ROWS = 30_000
HOT_KEY = 0


def skewed_df(spark):
    """Build a DataFrame where a third of the rows share the hot key and some have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, HOT_KEY).when(row_id % 101 > 0, row_id % 997)
    return spark.range(N_ROWS, numPartitions=32).withColumn("key", key)


def duplicate_key_df(spark):
    """Build a lookup table with duplicate join keys. It has a narrower key type than `skewed_df` and omits some keys."""
    return spark.range(1800).select(
        (col("id") % 900).cast("int").alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    session = create_session_with_settings(spark, NO_BROADCAST_SETTINGS)
    left_df = skewed_df(session)
    lookup_df = duplicate_key_df(session)
    assert collect_sorted_rows(
        Lookup.of(lookup_df).join(left_df, ["key"], how, spread_by="id")
    ) == collect_sorted_rows(left_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["different rows", "rows that look alike"]
)
def test_salting_distributes_hot_key_without_replicating_other_keys(spark, spread_by):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    session = create_session_with_settings(
        spark, NO_BROADCAST_SETTINGS | shuffle_settings
    )
    left_df = skewed_df(session)
    lookup_df = duplicate_key_df(session)
    joined_df = Lookup.of(lookup_df).join(
        left_df, ["key"], "left_semi", spread_by=spread_by
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < N_ROWS / 6
    )
    assert collect_sorted_rows(
        lookup_df.where(estimate_salts_per_key(left_df, ["key"]) > 1)
        .select("key")
        .distinct()
    ) == [(HOT_KEY,)]


def test_lookup_is_broadcast_only_within_size_limit(spark):
    session = create_session_with_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"})
    wide_lookup = Lookup.of(
        session.range(100).select(col("id").alias("key"), lit("x" * 200).alias("text"))
    )
    left_df = skewed_df(session)
    assert wide_lookup.n_rows == 100 and wide_lookup.n_bytes > 20_000
    assert "Broadcast" not in get_physical_plan(
        wide_lookup.join(left_df, ["key"], spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        wide_lookup.select("key", renamed="text").join(left_df, ["key"], spread_by="id")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        wide_lookup.select("key").join(left_df, ["key"], spread_by="id")
    )


@pytest.mark.parametrize(
    "limit, most_kept", [(10_000, 0.06), (2_000, 0.25), (100, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark, limit, most_kept
):
    session = create_session_with_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)})
    left_df = session.range(-N_ROWS // 2, N_ROWS // 2)
    lookup_df = session.range(-N_ROWS // 2, N_ROWS // 2, 30)
    candidates = set(
        collect_sorted_rows(Lookup.of(lookup_df).possible_matches(left_df, ["id"]))
    )
    assert (
        set(collect_sorted_rows(lookup_df)) <= candidates
        and len(candidates) <= most_kept * N_ROWS
    )
