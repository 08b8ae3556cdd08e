"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Training uses iterative parameter mixing (McDonald et al., 2010). Tasks train copies of the model on
shards of the labelled documents, and the copies are averaged and redistributed. Scoring is a single pass over
whole texts without a shuffle, in time linear in their length.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, struct, xxhash64

from genetally.cluster import materialize, repartition_by_keys
from genetally.llm import ragged
from genetally.llm.factorization_machine import FactorizationMachine, SparseRows
from genetally.llm.quality_features import FeatureSpace
from genetally.llm.texts import text_or_empty, apply_text_udf
from genetally.operators.joins import Lookup


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for training the classifier.

    Training samples up to `max_documents` labelled documents, those with the smallest id hashes, and splits them into
    shards of about `shard_documents`. In each of the `mixings` rounds, every shard runs `steps` steps on mini-batches
    of `batch_documents` documents. The model has `1 + rank` parameters for each of the `word_buckets`.
    """

    max_documents: int = 20_000
    shard_documents: int = 2_500
    word_buckets: int = 2**15
    rank: int = 8
    mixings: int = 3
    steps: int = 50
    batch_documents: int = 64
    learning_rate: float = 0.1
    penalty: float = 3e-4
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    space: FeatureSpace
    machine: FactorizationMachine
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        options: TrainingOptions = TrainingOptions(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "QualityClassifier":
        """Train on the documents whose id has a label: 1 for high quality, 0 for low quality.

        `metadata` holds categorical expressions over `docs`, with null as its own category. Null ids and null labels
        are ignored. Multiple labels for an id are averaged, and documents are deduplicated by id, keeping the text
        that sorts first. If no document is labelled, every score is 0.5.
        """
        space = FeatureSpace(options.word_buckets, len(metadata))
        field_hashes = F.array(*_hash_metadata(metadata)).cast("array<long>")
        content = struct(
            text_or_empty(text_column).alias("text"), field_hashes.alias("fields")
        )
        content_df = docs.select(col(id_column).alias("id"), content.alias("content"))
        sample = _sample_labelled_documents(
            content_df,
            labels.select(id_column, label_column).toDF("id", "label"),
            options,
        )
        model = FactorizationMachine.initial(space.size, options.rank, options.seed)
        if not sample.n_rows:
            return cls(
                space, FactorizationMachine(np.zeros_like(model.parameters)), metadata
            )

        n_shards = math.ceil(sample.n_rows / options.shard_documents)
        examples = materialize(
            _build_training_examples(content_df, sample, space, n_shards), "examples"
        )
        for mixing_round in range(options.mixings):
            model = _train_and_average_shards(
                model, examples, n_shards, mixing_round, options
            )
        return cls(space, model, metadata)

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that a document is high quality. A null text is scored as empty."""
        space, model = self.space, self.machine

        def predict_batch(texts: pa.Array, *field_hashes: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(space.rows(texts, field_hashes)))

        return apply_text_udf(
            predict_batch, "DOUBLE", text, *_hash_metadata(self.metadata)
        )

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the unchanged id and the `score` of each input row. Identical documents get the same score."""
        return docs.select(id_column, self.probability(text_column).alias("score"))


def _hash_metadata(metadata: Sequence[Column]) -> list[Column]:
    return [xxhash64(field.cast("string")) for field in metadata]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, options: TrainingOptions
) -> Lookup:
    mean_labels = (
        labels.dropna()
        .groupBy("id")
        .agg(avg(col("label").cast("double")).alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("id"), "id", "left_semi")
    sorted_by_hash = matched_labels.orderBy(xxhash64("id", lit(options.seed)), "id")
    return Lookup.stored(sorted_by_hash.limit(options.max_documents), "labelled-sample")


def _build_training_examples(
    docs: DataFrame, sample: Lookup, space: FeatureSpace, n_shards: int
) -> DataFrame:
    def vectorize(texts: pa.Array, *field_hashes: pa.Array) -> pa.Array:
        rows = space.rows(texts, field_hashes)
        columns = (
            ragged.to_binary_array(array, rows.bounds)
            for array in (rows.features.astype(np.int32), rows.values)
        )
        return pa.StructArray.from_arrays(list(columns), ["features", "values"])

    labelled = sample.join(docs, ["id"], spread_by="id", stored=True)
    deduped = (
        repartition_by_keys(labelled, "id")
        .groupBy("id", "label")
        .agg(F.min("content").alias("content"))
    )
    field_hashes = (col("content.fields")[i] for i in range(space.n_fields))
    vector = apply_text_udf(
        vectorize, "features BINARY, values BINARY", "content.text", *field_hashes
    )
    examples = deduped.select(
        "id",
        "label",
        pmod(F.hash("id"), n_shards).alias("shard"),
        vector.alias("vector"),
    )
    return examples.select("id", "label", "shard", "vector.*")


def _train_and_average_shards(
    model: FactorizationMachine,
    examples: DataFrame,
    n_shards: int,
    mixing_round: int,
    options: TrainingOptions,
) -> FactorizationMachine:
    """Train a copy of `model` on each shard and average the parameters, weighted by document count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        (batch,) = shard.sort_by("id").combine_chunks().to_batches()
        features, bounds = ragged.from_arrow(batch["features"], np.int32)
        rows = SparseRows(
            features, ragged.from_arrow(batch["values"], np.float32)[0], bounds
        )
        rng = np.random.default_rng([options.seed, mixing_round])
        minibatches = np.resize(
            rng.permutation(len(batch)), (options.steps, options.batch_documents)
        )
        learning_rate = options.learning_rate / (1 + mixing_round)
        shard_model = model.trained(
            rows, batch["label"].to_numpy(), minibatches, learning_rate, options.penalty
        )
        parameters = shard_model.parameters.tobytes()
        return pa.table(
            {
                "shard": batch["shard"][:1],
                "size": [len(batch)],
                "parameters": [parameters],
            }
        )

    shards = examples.repartitionById(n_shards, "shard").groupBy("shard")
    shard_models = shards.applyInArrow(
        train_shard, "shard INT, size LONG, parameters BINARY"
    )
    _, sizes, parameters = zip(*sorted(shard_models.collect()))
    mean = np.average(
        [np.frombuffer(buffer, np.float32) for buffer in parameters],
        axis=0,
        weights=sizes,
    )
    return FactorizationMachine(mean.astype(np.float32).reshape(model.parameters.shape))
