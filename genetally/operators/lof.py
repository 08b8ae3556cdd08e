"""Selection of loss-of-function (LoF) pairs: a variant and a gene that it disrupts.

Each variant is evaluated independently, so selection is a single scan without a shuffle. Only
all-ids mode aggregates afterwards, to deduplicate by site.
"""

import operator
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from genetally.functions import annotation, consequence
from genetally.functions.annotation import RECORD_FIELDS, RepairRule
from genetally.functions.consequence import (
    APPROVED_SOURCE,
    HIGH_CONFIDENCE,
    LOF_TERMS,
    UNFLAGGED,
    AnnotationRules,
)
from genetally.functions.general import (
    let,
    alias_columns,
    expand_struct_once,
    to_integer,
)
from genetally.functions.genotype import join_alleles, is_pass
from genetally.genome import GENE_KEY, on_chromosomes
from genetally.operators.joins import Lookup
from genetally.rejection import RejectionReason

SITE_KEY = ["chrom", "pos", "allele_text", "variant_site"]


@dataclass(frozen=True)
class LofSelection:
    """Criteria for which of a variant's worst canonical consequences qualify as LoF pairs."""

    all_ids: bool = False
    """Accept gene symbols from any source, not only approved ones, and deduplicate by site."""

    deferred: bool = False
    """Select by consequence term only, and defer the `is_credible_lof` filter until after storage."""

    repair: RepairRule = RepairRule.IMPORT

    check_length: bool = True
    """Exclude variants with an annotation record of the wrong length. If disabled, fields can be misparsed."""

    record_fields: int = RECORD_FIELDS

    whole_lines: bool = False
    """For VCF input, also keep each pair's INFO, its full annotation and every sample's field."""

    def may_select(self) -> Column:
        """Return a cheap prefilter that keeps every variant with a LoF pair and drops most others before parsing."""
        keywords = LOF_TERMS if self.deferred else [HIGH_CONFIDENCE]
        has_keyword = reduce(
            operator.or_,
            (annotation.contains_word(col("info_vep"), word) for word in keywords),
        )
        return on_chromosomes() & (
            has_keyword if self.deferred else is_pass() & has_keyword
        )

    def selects(self, record: Column) -> Column:
        is_lof = (
            record["most_severe_consequence"].isin(*LOF_TERMS)
            if self.deferred
            else record["lof_class"] == UNFLAGGED
        )
        return (
            is_lof
            if self.all_ids
            else is_lof & (record["gene_symbol_source"] == APPROVED_SOURCE)
        )

    def rejects(self) -> Column:
        """Return whether a screened variant should be quarantined."""
        return col("wrong_length") if self.check_length else lit(False)


def is_credible_lof() -> Column:
    """Return whether a pair's variant is PASS and its LoF annotation is high-confidence and unflagged."""
    return col("is_pass") & (col("lof_class") == UNFLAGGED)


def has_approved_symbol() -> Column:
    return col("gene_symbol_source").eqNullSafe(APPROVED_SOURCE)


def has_lof_term() -> Column:
    return col("most_severe_consequence").isin(*LOF_TERMS)


def has_lof_pairs() -> Column:
    """Return whether a screened variant has at least one LoF pair."""
    return zeroifnull(array_size("picks")) > 0


def with_worst_consequences(variants: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Add `wrong_length` and, for valid variants, `picks`: the worst canonical record for each gene."""

    def evaluate_records(records: Column) -> Column:
        wrong_length = annotation.has_wrong_length(records)
        picks = when(
            ~wrong_length, consequence.worst_transcript_per_gene(records, rules)
        )
        return struct(*alias_columns(wrong_length=wrong_length, picks=picks))

    return variants.select(
        "*",
        expand_struct_once(
            let(annotation.parse_records(col("info_vep")), evaluate_records)
        ),
    )


def select_worst_per_gene(variants: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Return each valid variant's worst canonical consequence per gene, whether or not it is LoF."""
    return explode_picks(
        with_worst_consequences(variants.where(on_chromosomes()), rules)
    )


def screen_variants(
    variants: DataFrame,
    rules: AnnotationRules,
    selection: LofSelection = LofSelection(),
) -> DataFrame:
    """Add `wrong_length` and the `picks` that qualify as LoF pairs, so quarantine and selection share one scan.

    If the length check is disabled, only variants that pass the selection's prefilter are parsed.
    """
    return variants.select("*", _build_screening_expr(rules, selection))


@lru_cache(maxsize=16)
def _build_screening_expr(rules: AnnotationRules, selection: LofSelection) -> Column:
    """Build the screening expression. Cached because it is large and needed for every streaming micro-batch."""
    is_candidate = selection.may_select()

    def evaluate_records(records: Column) -> Column:
        wrong_length = annotation.has_wrong_length(records, selection.record_fields)
        picks = F.filter(
            consequence.worst_transcript_per_gene(records, rules), selection.selects
        )
        if selection.check_length:
            picks = when(~wrong_length & is_candidate, picks)
        return struct(*alias_columns(wrong_length=wrong_length, picks=picks))

    records = annotation.parse_records(col("info_vep"), selection.repair)
    return expand_struct_once(
        let(
            records if selection.check_length else when(is_candidate, records),
            evaluate_records,
        )
    )


def explode_picks(screened: DataFrame) -> DataFrame:
    """Explode `picks` to one row per record, with the variant's columns, `is_pass` and the record's fields."""
    return screened.select("*", is_pass().alias("is_pass"), inline("picks")).drop(
        "picks", "severity"
    )


def select_candidate_pairs(
    variants: DataFrame,
    rules: AnnotationRules,
    selection: LofSelection = LofSelection(),
) -> DataFrame:
    """Return the LoF pairs before all-ids mode deduplicates them by site. Supports streaming input."""
    return explode_picks(
        screen_variants(variants.where(selection.may_select()), rules, selection)
    )


def extract_lof_pairs(screened: DataFrame, selection: LofSelection) -> DataFrame:
    """Extract the LoF pairs from screened variants."""
    pairs = explode_picks(screened).drop("wrong_length")
    return (
        deduplicate_by_site(pairs).drop("allele_text", "n_candidates")
        if selection.all_ids
        else pairs
    )


def to_quarantine_rows(variants: DataFrame) -> DataFrame:
    """Convert variants that failed the length check to quarantine rows with their raw annotation."""
    return variants.select(
        "chrom",
        "variant_id",
        "pos",
        lit(RejectionReason.ANNOTATION_LENGTH).alias("reason"),
        "info_vep",
    )


def build_pair_lookup(pairs: DataFrame, *extra_columns: str) -> Lookup:
    """Build a lookup of the pair keys and `extra_columns` for joining to calls.

    It is materialized so that the annotation text is parsed only once, and rebalanced first because
    a wide scan outputs only a few rows per task.
    """
    columns = dict.fromkeys(["variant_id", *GENE_KEY, *extra_columns])
    return Lookup.stored(pairs.select(*columns).hint("rebalance"), "lof-pairs")


def with_site_key(pairs: DataFrame) -> DataFrame:
    """Add the columns that, with `chrom` and `pos`, identify a site."""
    return pairs.withColumns(
        {
            "allele_text": join_alleles(),
            "variant_site": annotation.variant_site(col("hgvsc")),
        }
    )


def deduplicate_by_site(pairs: DataFrame) -> DataFrame:
    """Keep one pair per locus, alleles and coding site, with the original pair count in `n_candidates`.

    Otherwise a gene named by several symbol sources would count the same variant several times.
    Credible pairs take priority, so that deferred filters cannot lose a site. Ties are broken by the
    smallest gene symbol, then the earliest variant.
    """
    payload = struct(*(name for name in pairs.columns if name not in SITE_KEY))
    sort_key = struct(~is_credible_lof(), "gene_symbol", "variant_id")
    return (
        with_site_key(pairs)
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("n_candidates"), min_by(payload, sort_key).alias("winner")
        )
        .select(*SITE_KEY, "n_candidates", "winner.*")
    )


def with_lof_alleles(pairs: DataFrame, rules: AnnotationRules) -> DataFrame:
    """Add `lof_alleles`: the indexes of the alternate alleles with a credible LoF annotation for the gene."""
    transcripts = consequence.canonical_transcripts(
        annotation.parse_records(col("info_vep")), rules
    )
    lof_records = F.filter(
        transcripts,
        lambda record: (record["gene_symbol"] == col("gene_symbol"))
        & (record["lof_class"] == UNFLAGGED),
    )
    allele_indexes = transform(
        lof_records, lambda record: to_integer(record["allele_num"])
    )
    return pairs.withColumn(
        "lof_alleles", array_distinct(F.filter(allele_indexes, lambda index: index > 0))
    )
