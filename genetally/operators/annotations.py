"""Parse raw variant annotations (`info_vep`) into records with named, typed fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from genetally.functions import annotation
from genetally.functions.annotation import RECORD_FIELDS, AnnotationFormat, RepairRule
from genetally.functions.consequence import most_severe_term
from genetally.functions.general import (
    let,
    map_lookup,
    alias_columns,
    expand_struct_once,
    to_integer,
)

# Annotation fields that hold integers.
INTEGER_FIELDS = (
    "allele_num",
    "distance",
    "gene_pheno",
    "hgvs_offset",
    "minimised",
    "strand",
    "tsl",
    "motif_pos",
)

# Annotation fields that apply only to transcripts.
TRANSCRIPT_ONLY_FIELDS = (
    "polyphen",
    "sift",
    "protein_position",
    "cds_position",
    "cdna_position",
)

# Annotation fields that hold a prediction such as tolerated(0.12).
PREDICTION_FIELDS = ("polyphen", "sift")


@dataclass(frozen=True)
class FeatureKind:
    """A kind of annotated feature, with its `feature_type`, output array name and field renames."""

    feature_type: str
    array_name: str
    renames: Mapping[str, str]


TRANSCRIPT = FeatureKind(
    "Transcript",
    "transcript_consequences",
    {
        "feature": "transcript_feature_id",
        "ensp": "protein_id",
        "gene": "gene_id",
        "symbol": "gene_symbol",
        "symbol_source": "gene_symbol_source",
    },
)
REGULATORY = FeatureKind(
    "RegulatoryFeature",
    "regulatory_feature_consequences",
    {"feature": "regulatory_feature_id"},
)
MOTIF = FeatureKind(
    "MotifFeature", "motif_feature_consequences", {"feature": "motif_feature_id"}
)
INTERGENIC = FeatureKind("Intergenic", "intergenic_consequences", {})
FEATURE_KINDS = (TRANSCRIPT, REGULATORY, MOTIF, INTERGENIC)


def repair_annotations(variants: DataFrame, repair_rule: RepairRule) -> DataFrame:
    """Return each variant's `repaired` text, its `records`, and the number of commas replaced."""
    raw_annotations = variants.select(
        "variant_id", annotation.join_pieces(col("info_vep")).alias("raw")
    )
    return (
        raw_annotations.withColumn(
            "repaired", annotation.repair_commas(col("raw"), repair_rule)
        )
        .withColumn("records", split("repaired", ","))
        .withColumn(
            "n_repairs",
            zeroifnull(array_size(split("raw", ",")) - array_size("records")),
        )
        .drop("raw")
    )


def find_wrong_length_variants(
    variants: DataFrame,
    repair_rule: RepairRule = RepairRule.IMPORT,
    expected_length: int = RECORD_FIELDS,
) -> DataFrame:
    """Return variants that still have a wrong-length record after repair, with the index of the first one."""
    field_counts = transform(
        annotation.parse_records(col("info_vep"), repair_rule), size
    )
    wrong_lengths = array_remove("lengths", expected_length)
    result_columns = {
        "n_records": size("lengths"),
        "n_wrong": size(wrong_lengths),
        "first_wrong_index": (array_position("lengths", wrong_lengths[0]) - 1).cast(
            "int"
        ),
        "first_wrong_fields": wrong_lengths[0],
    }
    with_lengths = variants.select(
        "*", expand_struct_once(struct(field_counts.alias("lengths")))
    )
    return (
        with_lengths.where(size(wrong_lengths) > 0)
        .withColumns(result_columns)
        .drop("lengths")
    )


def explode_valid_records(variants: DataFrame) -> DataFrame:
    """Explode variants that pass the length check into one row per record, with `record_index` and the split `record`."""
    return variants.select(
        "variant_id", posexplode(_records_if_valid()).alias("record_index", "record")
    )


def parse_typed_records(
    variants: DataFrame,
    layout: AnnotationFormat,
    kind: FeatureKind | None = None,
    field_names: Sequence[str] = (),
) -> DataFrame:
    """Parse the output of `explode_valid_records` into one typed column per field, preserving empty strings.

    `kind` filters to one feature kind and applies its field renames. `field_names` selects and orders
    the output fields, and defaults to the fields in the header.
    """
    record = col("record")
    if kind is None:
        records = explode_valid_records(variants)
    else:
        candidates = variants.where(
            annotation.contains_word(col("info_vep"), kind.feature_type)
        )
        records = explode_valid_records(candidates).where(
            _is_of_kind(record, layout, kind)
        )
    return records.select(
        "variant_id", "record_index", *_typed_fields(record, layout, field_names, kind)
    )


def with_nested_annotation(
    variants: DataFrame, layout: AnnotationFormat, field_names: Sequence[str] = ()
) -> DataFrame:
    """Replace `info_vep` with `vep`, a struct with one array of typed records per feature kind.

    Records of any other feature type are dropped. The struct is null if the variant
    has no annotation or has a wrong-length record.
    """

    def build_feature_array(records: Column, kind: FeatureKind) -> Column:
        matching_records = F.filter(
            records, lambda record: _is_of_kind(record, layout, kind)
        )
        typed_records = transform(
            matching_records,
            lambda record: struct(_typed_fields(record, layout, field_names, kind)),
        )
        return typed_records.alias(kind.array_name)

    def build_vep_struct(records: Column) -> Column:
        return when(
            records.isNotNull(),
            struct(*(build_feature_array(records, kind) for kind in FEATURE_KINDS)),
        )

    return variants.select(
        "*",
        expand_struct_once(
            struct(let(_records_if_valid(), build_vep_struct).alias("vep"))
        ),
    ).drop("info_vep")


def extract_prediction_scores(transcripts: DataFrame) -> DataFrame:
    """Return the label and score of each non-empty prediction, one row per transcript record and tool."""
    text = col("score_text")
    return (
        transcripts.unpivot(
            ["variant_id", "record_index"],
            list(PREDICTION_FIELDS),
            "tool",
            "score_text",
        )
        .where(text != "")
        .withColumns(
            {
                "prediction": annotation.prediction_label(text),
                "score": annotation.prediction_score(text),
            }
        )
    )


def with_most_severe_consequence(
    records: DataFrame, ranks: Mapping[str, int]
) -> DataFrame:
    """Add each typed record's most severe term, and that term's rank if it has one."""
    with_consequence = records.withColumn(
        "most_severe_consequence",
        most_severe_term(col("consequence_terms"), ranks)["term"],
    )
    return with_consequence.withColumn(
        "severity_rank", map_lookup(col("most_severe_consequence"), ranks)
    )


def _records_if_valid() -> Column:
    records = annotation.parse_records(col("info_vep"))
    return let(
        records, lambda parsed: when(~annotation.has_wrong_length(parsed), parsed)
    )


def _is_of_kind(record: Column, layout: AnnotationFormat, kind: FeatureKind) -> Column:
    return layout.field(record, "feature_type") == kind.feature_type


def _typed_fields(
    record: Column,
    layout: AnnotationFormat,
    field_names: Sequence[str],
    kind: FeatureKind | None,
) -> list[Column]:
    renames = {
        "allele": "variant_allele",
        "consequence": "consequence_terms",
        **(kind.renames if kind else {}),
    }
    field_names = field_names or layout.names
    if kind not in (None, TRANSCRIPT):
        field_names = [
            name for name in field_names if name not in TRANSCRIPT_ONLY_FIELDS
        ]

    def parse_field(name: str) -> Column:
        text = layout.field(record, name)
        if name in INTEGER_FIELDS:
            return to_integer(text)
        if name == "consequence":
            return split(text, "&")
        if name == "canonical" and kind is TRANSCRIPT:
            return (text == "YES").cast("int")
        return text

    columns = {renames.get(name, name): parse_field(name) for name in field_names}
    if kind is TRANSCRIPT:
        tools = [tool for tool in PREDICTION_FIELDS if tool in columns]
        columns |= {
            f"{tool}_prediction": annotation.prediction_label(columns[tool])
            for tool in tools
        }
    return alias_columns(**columns)
