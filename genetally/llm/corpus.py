"""Shared settings and helpers for jobs that read a corpus directory of named Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, log2

from genetally.llm.packing import PackingOptions, pack
from genetally.llm.quality_classifier import QualityClassifier
from genetally.llm.tokenizing import TokenizerFile

N_FOLDS = 5
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
MIN_QUALITY_SCORE = 0.3

TRAINING_TOKENIZER = "byte_bpe_50k.json"
PACKING_OPTIONS = PackingOptions(end_id=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether a document is in `fold`. Folds depend only on the id, so they are stable as the corpus changes."""
    return crc32(col("doc_id").cast("string")) % N_FOLDS == fold


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the quality classifier, holding out the labels in its test fold.

    The size bucket is the only metadata feature. Language and source are excluded to avoid bias on either.
    """
    size_bucket = floor(log2(col("n_chars") + 1.0))
    return QualityClassifier.fit(
        docs, labels.where(~in_fold(CLASSIFIER_TEST_FOLD)), [size_bucket]
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pack(
        docs, TokenizerFile.read(TRAINING_TOKENIZER, tokenizer_dir), PACKING_OPTIONS
    )
