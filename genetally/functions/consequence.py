"""Rank a variant's consequences and select the most severe one per gene.

All of a variant's records are in a single row, so the selection is an array expression: it needs no
shuffle and works unchanged in streaming queries.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    get,
    isnotnull,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from genetally.functions.annotation import AnnotationFormat
from genetally.functions.general import let, map_lookup, alias_columns

# The Sequence Ontology terms that predict a loss of function.
LOF_TERMS = (
    "splice_acceptor_variant",
    "splice_donor_variant",
    "stop_gained",
    "frameshift_variant",
)

# The naming authority whose gene symbols are approved.
APPROVED_SOURCE = "HGNC"

# The annotator's label for a high-confidence loss of function.
HIGH_CONFIDENCE = "HC"

# The values of `lof_class`: high confidence without warning flags, with flags, and everything else.
UNFLAGGED, FLAGGED, NO_CONFIDENT_LOSS = 0, 1, 2

# Sequence Ontology consequence terms from most to least severe, used when no custom ranks are provided.
SEVERITY_ORDER = (
    "transcript_ablation",
    "splice_acceptor_variant",
    "splice_donor_variant",
    "stop_gained",
    "frameshift_variant",
    "stop_lost",
    "start_lost",
    "transcript_amplification",
    "inframe_insertion",
    "inframe_deletion",
    "missense_variant",
    "protein_altering_variant",
    "splice_region_variant",
    "incomplete_terminal_codon_variant",
    "start_retained_variant",
    "stop_retained_variant",
    "synonymous_variant",
    "coding_sequence_variant",
    "mature_miRNA_variant",
    "5_prime_UTR_variant",
    "3_prime_UTR_variant",
    "non_coding_transcript_exon_variant",
    "intron_variant",
    "NMD_transcript_variant",
    "non_coding_transcript_variant",
    "upstream_gene_variant",
    "downstream_gene_variant",
    "TFBS_ablation",
    "TFBS_amplification",
    "TF_binding_site_variant",
    "regulatory_region_ablation",
    "regulatory_region_amplification",
    "feature_elongation",
    "regulatory_region_variant",
    "feature_truncation",
    "intergenic_variant",
)
DEFAULT_RANKS = {term: rank for rank, term in enumerate(SEVERITY_ORDER, start=1)}

# Sorts after every 32-bit rank.
_UNRANKED_SEVERITY = 2**31


@dataclass(frozen=True)
class AnnotationRules:
    """The field order and severity ranks used to interpret a call set's annotations."""

    format: AnnotationFormat
    ranks: Mapping[str, int] = field(hash=False)


def most_severe_term(terms: Column, ranks: Mapping[str, int]) -> Column:
    """Return the most severe of `terms` as a struct containing `severity` and `term`.

    Unranked terms sort last, and ties resolve to the earliest term.
    """

    def rank_term(term: Column, index: Column) -> Column:
        severity = coalesce(map_lookup(term, ranks), lit(_UNRANKED_SEVERITY))
        return struct(*alias_columns(severity=severity, place=index, term=term))

    return array_min(transform(terms, rank_term))


def lof_class(confidence: Column, flags: Column) -> Column:
    is_high_confidence = confidence == HIGH_CONFIDENCE
    return (
        when(is_high_confidence & (flags == ""), UNFLAGGED)
        .when(is_high_confidence, FLAGGED)
        .otherwise(NO_CONFIDENT_LOSS)
    )


def canonical_transcripts(records: Column, rules: AnnotationRules) -> Column:
    """Return the canonical transcript records as structs, sorted by gene and then from most to least severe.

    Within a gene, records sort ascending by `lof_class`, severity rank and record index. The sort keys
    are the leading struct fields, so the default struct ordering applies.
    """

    def parse_canonical_transcript(record: Column, record_index: Column) -> Column:
        get_field = partial(rules.format.field, record)

        def build_struct(worst_term: Column) -> Column:
            struct_fields = alias_columns(
                gene_symbol=get_field("symbol"),
                lof_class=lof_class(get_field("lof"), get_field("lof_flags")),
                severity=coalesce(worst_term["severity"], lit(_UNRANKED_SEVERITY)),
                record_index=record_index,
                most_severe_consequence=worst_term["term"],
                transcript_feature_id=get_field("feature"),
                gene_symbol_source=get_field("symbol_source"),
                **{
                    name: get_field(name)
                    for name in (
                        "lof",
                        "lof_filter",
                        "lof_flags",
                        "hgvsc",
                        "allele_num",
                    )
                },
            )
            return struct(*struct_fields)

        is_canonical = (get_field("feature_type") == "Transcript") & (
            get_field("canonical") == "YES"
        )
        return when(
            is_canonical,
            let(
                most_severe_term(split(get_field("consequence"), "&"), rules.ranks),
                build_struct,
            ),
        )

    return sort_array(
        F.filter(transform(records, parse_canonical_transcript), isnotnull)
    )


def worst_transcript_per_gene(records: Column, rules: AnnotationRules) -> Column:
    """Return the most severe canonical transcript record for each gene symbol, across all alleles."""

    def deduplicate_by_gene(sorted_transcripts: Column) -> Column:
        def is_first_for_gene(transcript: Column, index: Column) -> Column:
            return (index == 0) | ~transcript["gene_symbol"].eqNullSafe(
                get(sorted_transcripts, index - 1)["gene_symbol"]
            )

        return F.filter(sorted_transcripts, is_first_for_gene)

    return let(canonical_transcripts(records, rules), deduplicate_by_gene)
