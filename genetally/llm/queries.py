"""Queries that run each operator on its full table in a corpus directory, replacing large outputs with checksums.

Tokenizer files are read from `tokenizer_dir`, which defaults to the directory given by `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from genetally.functions.general import alias_columns
from genetally.llm import bpe, corpus
from genetally.llm.corpus import in_fold, read_table
from genetally.llm.embedding_dedup import find_near_duplicate_vectors
from genetally.llm.jaccard_join import cluster_by_jaccard
from genetally.llm.language_model import LanguageModel
from genetally.llm.licenses import scan_licenses
from genetally.llm.quality_rules import check_quality
from genetally.llm.secret_scan import DETECTORS, secret_spans
from genetally.llm.tokenizing import TokenizerFile

WORD_TOKENIZER = "word_bpe_49k.json"


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = corpus.pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    placement_columns = [
        "doc_tokens",
        "sequence_id",
        "offset",
        "window_size",
        "step_id",
        "device",
    ]
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_columns
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability with a factorisation machine trained without `held_out` labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = corpus.fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (col("score") >= corpus.MIN_QUALITY_SCORE).cast("int")
    held_out = in_fold(corpus.CLASSIFIER_TEST_FOLD)
    return scores.select(
        "doc_id",
        *alias_columns(held_out=held_out, score=col("score"), predicted=predicted),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded text."""
    tokenizer_file = TokenizerFile.read(WORD_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_file, decoded=True
    )
    checksums = alias_columns(
        ids_sha256=sha2("ids", 256), decoded_sha256=sha2("decoded", 256)
    )
    return encoded.select("doc_id", "n_tokens", *checksums)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93 and return each one's degree and connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passages and the most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def jaccard_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with five-word shingle Jaccard similarity >= 0.8 and return each one's degree and cluster."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained without `held_out` documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(corpus.LANGUAGE_MODEL_TEST_FOLD)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    reports = check_quality(read_table(spark, data_dir, "documents"))
    return reports.withColumn("n_repeated_spans", size("repeated_spans")).drop(
        "repeated_spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's conclusive secret matches by kind, with a checksum of the matches in `base_sha256`.

    `spans` lists the full matches as `kind:start:end`, plus an `owned` span for the value of each live,
    owner-specific credential.
    """
    kinds = [detector.kind for detector in DETECTORS if detector.conclusive]

    def make_entry(kind: Column, start: Column, end: Column) -> Column:
        rank = array_position(lit([*kinds, "owned"]), kind)
        return struct(
            *alias_columns(
                start=start, rank=rank, label=concat_ws(":", kind, start, end)
            )
        )

    def format_entries(entries: Column) -> Column:
        return array_join(array_distinct(sort_array(entries).label), ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    conclusive_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    live_spans = F.filter("spans", lambda span: span.verdict == "live")
    base = transform(
        conclusive_spans, lambda span: make_entry(span.kind, span.match_start, span.end)
    )
    owned = transform(
        live_spans, lambda span: make_entry(lit("owned"), span.start, span.end)
    )
    columns = alias_columns(
        base_sha256=sha2(format_entries(base), 256),
        spans=format_entries(concat(base, owned)),
    )
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count_matches, kinds), *columns
    )
