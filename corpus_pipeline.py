"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the full output
of the previous stage. All but the last preserve their input columns, including extra columns of any name.
Empty input produces empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from genetally.cluster import materialize
from genetally.llm import corpus
from genetally.llm.jaccard_join import drop_near_duplicates
from genetally.llm.quality_rules import quality_report
from genetally.llm.secret_scan import redact_secrets

# Small row groups let the next stage split even a few files across many tasks.
_ROW_GROUP_BYTES = 16 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless the session already sets one.

    Each task holds several off-heap copies of a batch, and by then Parquet writers have filled the heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text.

    The filter depends only on a row's text, so duplicate rows are all kept or all dropped.
    """
    _configure_arrow_batch_size(spark)
    return docs.where(quality_report("text").kept)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents found in `labels` and drop any document scoring below the threshold.

    A score equal to the threshold passes. If no documents are labelled, all are kept. Null text is scored as
    empty text, and rows with a null or duplicate id are scored like any other.
    """
    _configure_arrow_batch_size(spark)
    classifier = corpus.fit_quality_classifier(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return docs.where(classifier.probability() >= corpus.MIN_QUALITY_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and one row per id.

    Rows with a null id or no words belong to no group and are kept.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except example values shared by many sources, and set `n_chars` to the text length.

    All rows are kept, including duplicates. Null text stays null, and null sources count as one unknown source.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, with their ids, into training sequences. Null or empty text yields only EOS."""
    _configure_arrow_batch_size(spark)
    return corpus.pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, redact and pack the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in shared storage and read back by the next stage, so
    executor loss never causes an earlier stage to be recomputed.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(
            stage(spark, docs, sf_dir), name, **{"parquet.block.size": _ROW_GROUP_BYTES}
        )
    return docs
