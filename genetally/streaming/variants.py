"""Streaming jobs over annotated variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline_outer,
    isnull,
    when,
    window,
)

from genetally.functions.consequence import AnnotationRules
from genetally.functions.general import alias_columns
from genetally.functions.genotype import is_pass
from genetally.operators import lof
from genetally.streaming.sinks import AppendSink, UpsertSink

_PAIR_COLUMNS = [
    "variant_id",
    "gene_symbol",
    "chrom",
    "pos",
    "transcript_feature_id",
    "most_severe_consequence",
    "annotated_at",
]


class LofPairSink(AppendSink):
    """Writes LoF pairs and quarantines variants with wrong-length annotations, partitioned by chromosome.

    Both outputs are partitions of one sink, so the stream is read and parsed once and each batch commits
    to both atomically. The query is stateless because a variant's pairs depend only on its own row.
    """

    def __init__(self, variants: DataFrame, rules: AnnotationRules, folder: str):
        is_rejected = col("wrong_length")
        target_table = when(is_rejected, "quarantine").otherwise("lof")
        routing_cols = alias_columns(
            table=target_table, info_vep=when(is_rejected, col("info_vep"))
        )
        rows = (
            lof.screen_variants(variants, rules)
            .where(is_rejected | lof.has_lof_pairs())
            .select("*", inline_outer("picks"))
            .select(*_PAIR_COLUMNS, *routing_cols)
        )
        super().__init__(rows, folder, ["table", "chrom"])

    def read(self) -> DataFrame:
        return super().read().where(col("table") == "lof").select(*_PAIR_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        return lof.to_quarantine_rows(
            super().read().where(col("table") == "quarantine")
        )


def build_annotation_monitor_sink(
    variants: DataFrame, rules: AnnotationRules, folder: str
) -> UpsertSink:
    """Build a sink that counts total, PASS, unfiltered, wrong-length and LoF variants per UTC hour and chromosome."""
    keys = ["window_start", "chrom"]
    hourly_counts = (
        lof.screen_variants(variants, rules)
        .withColumn("window_start", window("annotated_at", "1 hour")["start"])
        .groupBy(*keys)
        .agg(
            count("*").alias("n_variants"),
            count_if(is_pass()).alias("n_pass"),
            count_if(isnull("filters")).alias("n_unfiltered"),
            count_if("wrong_length").alias("n_wrong_length"),
            count_if(lof.has_lof_pairs()).alias("n_lof"),
        )
    )
    return UpsertSink(hourly_counts, folder, keys)
