"""A Jaccard similarity self-join on word shingles, using a MinHash LSH forest and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The forest's tries are built by shuffling and sorting labels by tree and prefix. Documents in the same node are
   candidates, and large nodes are split into tiles of bounded size.
3. Each tile screens its candidates by signature, so a passage common to many documents causes no text shuffle.
4. The search starts at the longest prefix that meets the target recall for a single link. Each document estimates
   its missed links from its matches, and shortens its own prefixes until it reaches the target recall.
5. The text of each remaining candidate is joined to its tiles, where the shingle sets are compared exactly.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from genetally.cluster import materialize
from genetally.functions.general import alias_columns
from genetally.llm import jaccard_tiles, ragged
from genetally.llm.links import (
    TALLY_SCHEMA,
    assign_duplicate_classes,
    map_tiles,
    deduplicate_by_id,
)
from genetally.llm.minhash import SIGNATURE_DTYPE, LshForest
from genetally.llm.texts import text_or_empty, apply_text_udf
from genetally.operators.joins import Lookup

_NODE_KEY = ("tree", "prefix")
_TILE_KEY = (*_NODE_KEY, "low", "high")


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on documents and shingles per block when splitting a node. A tile is a pair of blocks."""

    documents: int = 2048
    shingles: int = 2**20


def cluster_by_jaccard(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    block_size: BlockSize = BlockSize(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per integer id with `n_links`, `class_id` and `kept`.

    `n_links` counts the other documents at or above the threshold, including exact duplicates. `class_id` is the
    smallest id in the connected component, and that document is marked `kept`.

    Text shorter than one shingle only links to its exact duplicates; null or empty text is never linked. Long
    text is not truncated. Duplicate ids resolve to the text with the smallest hash. Rows with a null id
    collapse into one unlinked row with a null id. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        *_key_columns(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    members = materialize(
        deduplicate_by_id(_compute_sketches(texts, forest), "text_hash"), "sketches"
    )
    representatives = materialize(_select_representatives(members), "representatives")
    candidates = _search_candidates(representatives, forest, block_size)
    clusters = assign_duplicate_classes(
        members, representatives, _verify_candidates(candidates, texts, forest)
    )
    return clusters.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per `cluster_by_jaccard` cluster, with all its columns. Rows with a null id are always kept."""
    clusters = cluster_by_jaccard(
        docs, forest, id_column=id_column, text_column=text_column
    )
    ids_to_drop = Lookup.stored(
        clusters.where(~col("kept")).select(col(id_column).alias("id")),
        "near-duplicates",
    )
    keyed_docs = docs.select(
        *_key_columns(id_column, text_column), struct("*").alias("row")
    )
    id_counts = keyed_docs.where(col("id").isNotNull()).groupBy("id").count()
    duplicate_ids = Lookup.stored(
        id_counts.where(col("count") > 1).select("id"), "repeated-ids"
    )
    retained_docs = ids_to_drop.join(
        keyed_docs, ["id"], "left_anti", spread_by="text_hash", stored=True
    )
    if duplicate_ids.n_rows:
        unique_id_docs = duplicate_ids.join(
            retained_docs, ["id"], "left_anti", spread_by="text_hash"
        )
        duplicate_id_docs = duplicate_ids.join(
            retained_docs, ["id"], "left_semi", spread_by="text_hash"
        )
        retained_docs = unique_id_docs.unionByName(
            deduplicate_by_id(duplicate_id_docs, "text_hash")
        )
    return retained_docs.select("row.*")


def _key_columns(id_column: str, text_column: str) -> list[Column]:
    return alias_columns(
        id=col(id_column).cast("long"), text_hash=xxhash64(text_or_empty(text_column))
    )


def _compute_sketches(texts: DataFrame, forest: LshForest) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, bounds = forest.shingle_sets(batch)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) if b > a else None
            for a, b in pairwise(bounds.tolist())
        ]
        signatures = forest.signatures(shingles, bounds)
        packed_signatures = ragged.to_binary_array(
            signatures.ravel(), np.arange(len(bounds)) * signatures[0].size
        )
        columns = {
            "digest": pa.array(digests, pa.binary()),
            "size": np.diff(bounds),
            "signature": packed_signatures,
        }
        return pa.record_batch(columns).to_struct_array()

    masked_text = when(col("id").isNotNull(), col("text"))
    sketches = apply_text_udf(
        sketch_batch, "digest BINARY, size BIGINT, signature BINARY", masked_text
    )
    return texts.select("id", "text_hash", sketches.alias("sketch")).select(
        "id", "text_hash", "sketch.*"
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    min_id_row = F.min(struct("id", "text_hash", "size", "signature"))
    groups = (
        members.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(*alias_columns(first=min_id_row, copies=count("*")))
    )
    return groups.select("digest", "copies", "first.*")


def _search_candidates(
    representatives: DataFrame, forest: LshForest, block_size: BlockSize
) -> DataFrame:
    """Return a row for each tile in which a document has a candidate match. `reach` is its minimum prefix length."""
    depth = forest.first_depth
    docs = representatives.withColumn("reach", lit(depth))
    candidates = _screen_candidates(
        _build_index_entries(docs, forest, [depth]), representatives, forest, block_size
    )

    required_depths = candidates.groupBy("id").agg(
        _sufficient_depth(F.sum("missed"), forest).alias("reach")
    )
    low_recall_docs = Lookup.stored(
        required_depths.where(col("reach") < depth), "searching"
    )
    if not low_recall_docs.n_rows:
        return candidates
    (min_depth,) = low_recall_docs.table.agg(F.min("reach")).first()
    docs = low_recall_docs.join(
        representatives, ["id"], "left", spread_by="id", stored=True
    ).fillna({"reach": depth})
    entries = _build_index_entries(docs, forest, list(range(min_depth, depth)))
    query_entries = entries.where(
        (col("reach") < depth) & (col("depth") >= col("reach"))
    )
    visited_nodes = Lookup.stored(
        query_entries.select(*_NODE_KEY).distinct(), "visited-nodes"
    )
    neighbours = visited_nodes.join(
        visited_nodes.possible_matches(entries, _NODE_KEY), _NODE_KEY, spread_by="id"
    )
    return candidates.union(
        _screen_candidates(
            materialize(neighbours, "neighbours"), representatives, forest, block_size
        )
    )


def _sufficient_depth(expected_misses: Column, forest: LshForest) -> Column:
    """Return the longest prefix length that meets the target recall, given the expected misses at the initial depth."""
    depth = lit(1)
    initial_miss_rate = float(forest.miss_rate(forest.first_depth))
    for prefix_length in range(2, forest.first_depth + 1):
        meets_target = (
            expected_misses * float(forest.miss_rate(prefix_length))
            <= (1 - forest.target_recall) * initial_miss_rate
        )
        depth = when(meets_target, prefix_length).otherwise(depth)
    return depth


def _build_index_entries(
    docs: DataFrame, forest: LshForest, depths: list[int]
) -> DataFrame:
    """Explode each document into one row per `tree` and depth, keyed by label `prefix`, and drop the signature."""
    itemsize = SIGNATURE_DTYPE.itemsize
    prefix = substring(
        "signature",
        col("tree") * forest.label_length * itemsize + 1,
        col("depth") * itemsize,
    )
    return (
        docs.withColumn("depth", explode(lit(depths)))
        .withColumn("tree", explode(lit(list(range(forest.trees)))))
        .select("tree", prefix.alias("prefix"), "depth", "id", "size", "reach")
    )


def _screen_candidates(
    entries: DataFrame,
    representatives: DataFrame,
    forest: LshForest,
    block_size: BlockSize,
) -> DataFrame:
    """Return the tile rows that have a candidate match, with their expected number of `missed` links."""
    blocks_needed = greatest(
        count("*") / block_size.documents, F.sum("size") / block_size.shingles
    )
    nodes = entries.groupBy(*_NODE_KEY).agg(
        *alias_columns(members=count("*"), blocks=ceil(blocks_needed).cast("int"))
    )
    shared_nodes = Lookup.stored(
        nodes.where(col("members") > 1).drop("members"), "shared-nodes"
    )
    tiles = (
        shared_nodes.join(
            shared_nodes.possible_matches(entries, _NODE_KEY),
            _NODE_KEY,
            spread_by="id",
            stored=True,
        )
        .join(representatives.select("id", "text_hash", "copies", "signature"), "id")
        .withColumn("block", pmod(F.hash("id"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            *_TILE_KEY,
            "depth",
            "block",
            "id",
            "text_hash",
            "copies",
            "reach",
            "size",
            "signature",
        )
    )
    schema = tiles.drop("signature").withColumn("missed", lit(0.0)).schema.toNullable()
    return materialize(
        map_tiles(
            tiles, _TILE_KEY, partial(jaccard_tiles.screen, forest=forest), schema
        ),
        "shortlist",
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return link tallies. Only candidate texts are shuffled."""
    candidate_lookup = Lookup.stored(
        candidates.select("id", "text_hash").distinct(), "shortlisted"
    )
    join_keys = ["id", "text_hash"]
    candidate_texts = candidate_lookup.join(
        candidate_lookup.possible_matches(texts, join_keys),
        join_keys,
        spread_by="text_hash",
    )
    deduplicated_texts = candidate_texts.select("id", "text").dropDuplicates(["id"])
    tiles = candidates.drop("text_hash", "size", "missed").join(
        deduplicated_texts, "id"
    )
    return map_tiles(
        tiles, _TILE_KEY, partial(jaccard_tiles.verify, forest=forest), TALLY_SCHEMA
    )
