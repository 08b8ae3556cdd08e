"""Streaming jobs over genotype calls, where duplicate rows can arrive arbitrarily late."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from genetally.functions.genotype import HOM_ALT
from genetally.genome import GENE_KEY
from genetally.operators.calls import (
    select_carrier_calls,
    has_gt_class,
    join_calls_to_variants,
)
from genetally.operators.cohort import Cohort
from genetally.operators.counts import GENE_SAMPLE_KEY
from genetally.operators.joins import Lookup
from genetally.streaming.sinks import UpsertSink

_FACT_TYPES = ["call", "carrier", "homozygote"]


def build_carrier_count_sink(
    calls: DataFrame, pairs: Lookup, samples: Cohort, folder: str
) -> UpsertSink:
    """Build a sink with running per-gene counts of LoF calls, het carriers and hom-alt carriers.

    Each call is exploded into up to three facts: the call exists, its sample is a carrier, and its sample
    is a homozygote. Facts are deduplicated and counted, and het carriers are carriers minus homozygotes.
    Reclassifying a sample therefore needs no retraction, and a batch's cost scales with its size.
    The state key includes the sample to avoid skew on genes with many carriers.
    """
    is_call, is_carrier, is_homozygote = (col("fact") == fact for fact in _FACT_TYPES)
    facts = (
        join_calls_to_variants(select_carrier_calls(calls, "called_at"), pairs, samples)
        .withColumn("fact", explode(lit(_FACT_TYPES)))
        .where(~is_homozygote | has_gt_class(HOM_ALT))
        .select(
            *GENE_SAMPLE_KEY,
            "fact",
            *(
                when(is_call, col(name)).alias(name)
                for name in ("variant_id", "called_at")
            )
        )
    )
    totals = (
        _deduplicate_stream(facts)
        .groupBy(*GENE_KEY)
        .agg(
            count_if(is_call).alias("n_calls"),
            (count_if(is_carrier) - count_if(is_homozygote)).alias("obs_het_lof"),
            count_if(is_homozygote).alias("obs_hom_lof"),
            F.max("called_at").alias("last_called_at"),
        )
    )
    return UpsertSink(totals, folder, GENE_KEY)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Unlike batch deduplication, Spark's streaming deduplication shuffles every copy of a row to one task,
    so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()
