"""Data quality reports on parsing a call set's annotation text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    size,
    transform,
    when,
)

from genetally.functions import annotation
from genetally.functions.annotation import RECORD_FIELDS, AnnotationFormat, RepairRule
from genetally.functions.general import alias_columns, string_array, to_integer
from genetally.operators.annotations import (
    FEATURE_KINDS,
    INTEGER_FIELDS,
    explode_valid_records,
)


def compare_repairs(variants: DataFrame) -> DataFrame:
    """Count variants with a wrong-length record under each repair rule, per chromosome and batch."""
    raw, wide, narrow, wide_is_wrong = map(
        col, ("raw", "wide", "narrow", "wide_is_wrong")
    )

    def is_malformed(text: Column) -> Column:
        return annotation.has_wrong_length(annotation.split_records(text))

    def count_malformed(text: Column) -> Column:
        # Most annotations are identical under every rule, so reuse the result to avoid splitting them again.
        return count(
            when(when(text == wide, wide_is_wrong).otherwise(is_malformed(text)), 1)
        )

    return (
        variants.withColumn("raw", annotation.join_pieces(col("info_vep")))
        .withColumn("wide", annotation.repair_commas(raw, RepairRule.IMPORT))
        .withColumn(
            "narrow",
            when(wide == raw, raw).otherwise(
                annotation.repair_commas(raw, RepairRule.INTERNAL)
            ),
        )
        .withColumn("wide_is_wrong", is_malformed(wide))
        .groupBy("chrom", "batch_no")
        .agg(
            count(raw).alias("n_annotated"),
            count_malformed(raw).alias("n_wrong_unrepaired"),
            count_malformed(narrow).alias("n_wrong_internal"),
            count_if(wide_is_wrong).alias("n_wrong_import"),
            count_if(narrow != wide).alias("n_differ"),
        )
    )


def find_unrepaired_tokens(variants: DataFrame) -> DataFrame:
    """Find keys such as `BRANCH_GAP:` that start a record fragment and are candidates for the repair rule."""

    def extract_token(record: Column, record_index: Column) -> Column:
        is_fragment = (record_index > 0) & (size(record) != RECORD_FIELDS)
        return when(is_fragment, regexp_extract(record[0], "^([A-Z0-9_]+):", 1))

    tokens = transform(annotation.parse_records(col("info_vep")), extract_token)
    return (
        variants.select("variant_id", explode(tokens).alias("token"))
        .where(col("token") != "")
        .groupBy("token")
        .agg(
            count("*").alias("n_records"),
            count_distinct("variant_id").alias("n_variants"),
            F.min("variant_id").alias("first_variant_id"),
        )
    )


def profile_fields(variants: DataFrame, layout: AnnotationFormat) -> DataFrame:
    """Count non-empty values and invalid integers per feature type and field.

    All fields are counted in a single aggregation, and only the totals are unpivoted into rows.
    """
    record = col("record")
    field_values = {name: layout.field(record, name) for name in layout.positions}
    filled_counts = {name: count_if(text != "") for name, text in field_values.items()}
    bad_integer_counts = [
        (
            filled_counts[name] - count(to_integer(text))
            if name in INTEGER_FIELDS
            else lit(None)
        )
        for name, text in field_values.items()
    ]
    field_aggs = alias_columns(
        field_name=string_array(field_values),
        n_filled=array(*filled_counts.values()),
        n_bad_integer=array(*bad_integer_counts),
    )
    is_known_type = col("feature_type").isin(
        [kind.feature_type for kind in FEATURE_KINDS]
    )
    return (
        explode_valid_records(variants)
        .groupBy(layout.field(record, "feature_type").alias("feature_type"))
        .agg(count("*").alias("n_records"), *field_aggs)
        .select(
            "feature_type",
            "n_records",
            inline(arrays_zip("field_name", "n_filled", "n_bad_integer")),
        )
        .select(
            "feature_type",
            "field_name",
            is_known_type.alias("routed"),
            "n_records",
            "n_filled",
            "n_bad_integer",
        )
    )
