"""Secret scanning that classifies each candidate by how many owners share it.

A key from a tutorial appears under many owners, while a real credential is confined to the owner who leaked
it, however often they copied it. Candidates are therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. Candidate values are shuffled and stored only as hashes, never in plaintext.

Only built-in Spark expressions are used. Offsets are in code points, with an exclusive end. Null or empty text
yields no candidates, and long text is not truncated. Rows with the same id and text count as one document, even
if the id is null. Null owners count as a single unknown owner, and likewise for repositories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from genetally.cluster import materialize
from genetally.functions.general import let, map_lookup, alias_columns
from genetally.operators.joins import Lookup


@dataclass(frozen=True)
class Detector:
    """A Java regex whose capture `group` is a candidate secret if it has at least `min_length` characters.

    The group must end where the match ends. If the detector is not `conclusive`, candidates classified as
    examples or placeholders are dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    conclusive: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
    # Any long token with digits and mixed-case letters, such as a service's API key.
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])[\w+/-]+=*",
        conclusive=False,
    ),
)

_SPAN_COLUMNS = ("kind", "match_start", "start", "end")

# Substrings that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|password|redacted|your|xxxx|123456|abcdef"
_MIN_DISTINCT_CHARACTERS = 6
# Split into words and single characters, a random token has about 2 parts per 3 characters; an identifier has far fewer.
_MIN_PARTS_PER_CHARACTER = 0.4


@dataclass(frozen=True)
class OwnershipRules:
    """Ownership columns and the owner-count thresholds used to classify candidates.

    A value with at least `min_example_owners` owners is an `example`. Otherwise, unless it looks like a
    `placeholder`, it is `live` with at most `max_live_owners` owners and `shared` with more. The number of
    repositories does not affect the verdict.
    """

    owner_column: str = "source"
    repository_column: str = "doc_id"
    max_live_owners: int = 2
    min_example_owners: int = 8


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipRules = OwnershipRules(),
    detectors: Sequence[Detector] = DETECTORS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per finding, with its `document` (id and text hash), `kind` and `verdict`.

    The value spans `start` to `end`. The full match, which may include a leading keyword, begins at `match_start`.
    `n_repositories` and `n_owners` are distinct counts for the value's `fingerprint`. Empty input yields no rows.
    """
    ownership_columns = alias_columns(
        owner=col(ownership.owner_column), repository=col(ownership.repository_column)
    )
    keyed_docs = docs.select(
        _document_key(id_column, text_column),
        *ownership_columns,
        col(text_column).cast("string").alias("text"),
    )
    candidates = materialize(
        _extract_candidates(keyed_docs, detectors), "secret-candidates"
    )

    # Each step uses map-side partial aggregation, so even a value in a third of all documents causes no skew.
    repositories = candidates.select("fingerprint", "owner", "repository").distinct()
    owners = repositories.groupBy("fingerprint", "owner").count()
    ownership_counts = owners.groupBy("fingerprint").agg(
        *alias_columns(n_repositories=F.sum("count"), n_owners=count("*"))
    )

    n_owners = col("n_owners")
    verdict = (
        when(n_owners >= ownership.min_example_owners, "example")
        .when(~col("looks_live"), "placeholder")
        .when(n_owners <= ownership.max_live_owners, "live")
        .otherwise("shared")
    )
    occurrences = candidates.drop("owner", "repository").distinct()
    joined = Lookup.stored(ownership_counts, "secret-ownership").join(
        occurrences, ["fingerprint"], spread_by="document"
    )
    findings = joined.select(
        "document", *_SPAN_COLUMNS, *ownership_counts.columns, verdict.alias("verdict")
    )
    return findings.where(
        _is_conclusive(detectors) | ~col("verdict").isin("example", "placeholder")
    )


def secret_spans(
    docs: DataFrame,
    ownership: OwnershipRules = OwnershipRules(),
    detectors: Sequence[Detector] = DETECTORS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and a `spans` array with the kind, offsets and verdict of each finding.

    Spans are sorted by start offset, then by detector order. Other columns are dropped.
    """
    findings = find_secrets(
        docs, ownership, detectors, id_column=id_column, text_column=text_column
    )
    detector_rank = map_lookup(
        col("kind"), {detector.kind: rank for rank, detector in enumerate(detectors)}
    )
    span = struct(*_SPAN_COLUMNS, "verdict").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", detector_rank, span)))
    spans_lookup = Lookup.stored(
        findings.groupBy("document").agg(sorted_spans.span.alias("spans")),
        "secret-spans",
    )
    joined = spans_lookup.join(
        docs.select(_document_key(id_column, text_column)),
        ["document"],
        "left",
        spread_by="document",
    )
    return joined.select(
        col("document.id").alias(id_column), coalesce("spans", array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipRules = OwnershipRules(),
    detectors: Sequence[Detector] = DETECTORS,
    *,
    mask: str = "<SECRET>",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace every finding not classified as `example` with `mask`, preserving all rows and columns of `docs`.

    Overlapping or adjacent findings are merged into one mask. Text without findings, including null, is unchanged.
    """
    findings = find_secrets(
        docs, ownership, detectors, id_column=id_column, text_column=text_column
    )
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_to_mask = findings.where(col("verdict") != "example").withColumn(
        "masked_to", F.max("end").over(preceding_window)
    )
    is_mask_start = col("masked_to").isNull() | (col("start") > col("masked_to"))
    preceding_gap = struct(
        *alias_columns(start=zeroifnull("masked_to"), end=col("start"))
    )
    gap_aggs = alias_columns(
        clear=sort_array(collect_list(when(is_mask_start, preceding_gap))),
        tail=F.max("end"),
    )
    gaps_lookup = Lookup.stored(
        spans_to_mask.groupBy("document").agg(*gap_aggs), "secret-cuts"
    )

    keyed_docs = docs.select(
        _document_key(id_column, text_column), struct("*").alias("row")
    )
    text = col("row")[text_column]
    unmasked_segments = transform(
        "clear", lambda span: substr(text, span.start + 1, span.end - span.start)
    )
    redacted = array_join(
        array_append(unmasked_segments, substr(text, col("tail") + 1)), mask
    )
    columns = (
        coalesce(redacted, text) if name == text_column else col("row")[name]
        for name in docs.columns
    )
    return (
        gaps_lookup.join(
            keyed_docs, ["document"], "left", spread_by="document", stored=True
        )
        .select(*columns)
        .toDF(*docs.columns)
    )


def _document_key(id_column: str, text_column: str) -> Column:
    return struct(
        *alias_columns(id=col(id_column), text_hash=xxhash64(text_column))
    ).alias("document")


def _is_conclusive(detectors: Sequence[Detector]) -> Column:
    return col("kind").isin(
        [detector.kind for detector in detectors if detector.conclusive]
    )


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Extract hashed candidates per document, owner and repository.

    End offsets are computed as a running sum of the distances between consecutive match ends.
    """
    key_columns = ["document", "owner", "repository"]
    matches = docs.select(
        *key_columns, inline(concat(*map(_extract_matches, detectors)))
    )
    value = col("value")
    derived_columns = alias_columns(
        length=length(value),
        fingerprint=unhex(sha2(value, 256)),
        looks_live=_is_likely_live(detectors),
    )
    hashed = matches.select(
        *key_columns, "kind", "number", "advance", "match_length", *derived_columns
    ).distinct()

    end_offset = (
        F.sum("advance")
        .over(Window.partitionBy(*key_columns, "kind").orderBy("number"))
        .cast("int")
    )
    start_offsets = {
        "start": col("end") - col("length"),
        "match_start": col("end") - col("match_length"),
    }
    with_offsets = hashed.withColumn("end", end_offset).withColumns(start_offsets)
    min_length = map_lookup(
        col("kind"), {detector.kind: detector.min_length for detector in detectors}
    )
    return with_offsets.where(col("length") >= min_length).drop(
        "number", "advance", "length", "match_length"
    )


def _extract_matches(detector: Detector) -> Column:
    """Return the leftmost non-overlapping matches. `advance` is the distance between consecutive match ends."""
    pattern = lit(detector.pattern)

    def build_match_struct(pair: Column, index: Column) -> Column:
        value = (
            regexp_extract(pair.match, detector.pattern, detector.group)
            if detector.group
            else pair.match
        )
        lengths = alias_columns(
            advance=length(pair.gap) + length(pair.match),
            match_length=length(pair.match),
        )
        return struct(
            *alias_columns(kind=lit(detector.kind), number=index, value=value), *lengths
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        pairs = zip_with(
            gaps,
            matches,
            lambda gap, match: struct(*alias_columns(gap=gap, match=match)),
        )
        return when(size(matches) > 0, transform(pairs, build_match_struct)).otherwise(
            array()
        )

    return let(regexp_extract_all("text", pattern, 0), annotate_matches)


def _is_likely_live(detectors: Sequence[Detector]) -> Column:
    value = col("value")
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    looks_random = regexp_count(
        value, lit("[A-Z]?[a-z]+|.")
    ) >= _MIN_PARTS_PER_CHARACTER * length(value)
    return (
        has_enough_distinct_chars
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (_is_conclusive(detectors) | looks_random)
    )
