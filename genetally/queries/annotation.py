"""Queries that repair, validate and parse the annotation text of an imported call set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from genetally.functions.annotation import RepairRule
from genetally.operators import annotation_quality, annotations
from genetally.operators.annotations import (
    INTERGENIC,
    MOTIF,
    PREDICTION_FIELDS,
    REGULATORY,
    TRANSCRIPT,
    FeatureKind,
)
from genetally.plans.outputs import Outputs
from genetally.plans.quarantine import quarantine
from genetally.rejection import RejectionReason
from genetally.sources.tables import Study

# Fields returned by the record queries, always in this order regardless of the header's field order.
STANDARD_FIELDS = """
    allele consequence impact symbol gene feature_type feature biotype exon intron hgvsc hgvsp cdna_position
    cds_position protein_position amino_acids codons allele_num distance strand variant_class minimised
    symbol_source hgnc_id canonical tsl appris ccds ensp swissprot trembl uniparc gene_pheno sift polyphen domains
    hgvs_offset motif_name motif_pos high_inf_pos motif_score_change lof lof_filter lof_flags lof_info
""".split()


def _load_typed_records(
    study: Study,
    kind: FeatureKind | None = None,
    field_names: Sequence[str] = STANDARD_FIELDS,
) -> DataFrame:
    return annotations.parse_typed_records(
        study.variants, study.format, kind, field_names
    )


def csq_repair_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's annotation text after the default repair, with the number of commas replaced."""
    return annotations.repair_annotations(
        Study(spark, data_dir).variants, RepairRule.IMPORT
    ).drop("records")


def csq_repair_internal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's annotation records after the narrower internal repair, with the number of commas replaced."""
    return annotations.repair_annotations(
        Study(spark, data_dir).variants, RepairRule.INTERNAL
    ).drop("repaired")


def csq_length_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_prefix: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Return the variants that still have a record with the wrong field count after repair.

    They are quarantined with their raw annotation and counted. With `strict`, the job fails if there are any.
    """
    variants = Study(spark, data_dir).variants.select(
        "variant_id", "chrom", "pos", "info_vep"
    )
    rejected = annotations.find_wrong_length_variants(variants).withColumn(
        "reason", lit(RejectionReason.ANNOTATION_LENGTH)
    )
    table = Outputs(spark, output_prefix).table("wrong_length_variants")
    quarantine(rejected, table, strict=strict)
    return table.read("rejected").drop("info_vep", "reason")


def csq_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every annotation record of the valid variants into named, typed fields."""
    return _load_typed_records(Study(spark, data_dir))


def csq_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per variant with its typed records in `vep`, a struct with one array per feature kind."""
    study = Study(spark, data_dir)
    variants = study.variants.select(
        "variant_id", "chrom", "pos", "alleles", "filters", "info_vep"
    )
    return annotations.with_nested_annotation(variants, study.format, STANDARD_FIELDS)


def csq_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcript records with a canonical flag, gene and protein ids, and prediction labels."""
    return _load_typed_records(Study(spark, data_dir), TRANSCRIPT)


def csq_regulatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation records for regulatory features."""
    return _load_typed_records(Study(spark, data_dir), REGULATORY)


def csq_motif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation records for binding motifs."""
    return _load_typed_records(Study(spark, data_dir), MOTIF)


def csq_intergenic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotation records for intergenic variants."""
    return _load_typed_records(Study(spark, data_dir), INTERGENIC)


def score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the SIFT and PolyPhen predictions of the transcript records into labels and numeric scores."""
    return annotations.extract_prediction_scores(
        _load_typed_records(Study(spark, data_dir), TRANSCRIPT, PREDICTION_FIELDS)
    )


def most_severe_consequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript record's most severe consequence term and its rank."""
    study = Study(spark, data_dir)
    transcripts = _load_typed_records(study, TRANSCRIPT, ["symbol", "consequence"])
    return annotations.with_most_severe_consequence(transcripts, study.ranks).drop(
        "consequence_terms"
    )


def csq_repair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variants per file batch that fail the length check, before repair and under each repair rule."""
    return annotation_quality.compare_repairs(Study(spark, data_dir).variants)


def csq_unrepaired_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that still cause malformed records after repair, as candidate prefixes for the repair rules."""
    return annotation_quality.find_unrepaired_tokens(Study(spark, data_dir).variants)


def csq_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty values and integer parse failures per feature type and field."""
    study = Study(spark, data_dir)
    return annotation_quality.profile_fields(study.variants, study.format)
