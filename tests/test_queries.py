"""Check every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from genetally.operators.joins import BROADCAST_LIMIT_SETTING
from genetally.queries import (
    annotation,
    annotation_sql,
    burden,
    burden_sql,
    cohort,
    cohort_sql,
    delivery,
    delivery_sql,
    genes,
    genes_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
)
from tests.studies import (
    make_genotype_call,
    make_annotation,
    make_sample_columns,
    variant,
    write_study,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    create_session_with_settings,
    require_sample_study,
)

REFERENCE_SQL = {
    annotation.csq_repair_import: annotation_sql.IMPORT_REPAIR,
    annotation.csq_repair_internal: annotation_sql.INTERNAL_REPAIR,
    annotation.csq_length_check: annotation_sql.WRONG_LENGTH_VARIANTS,
    annotation.csq_struct: annotation_sql.TYPED_RECORDS,
    annotation.csq_transcript: annotation_sql.TRANSCRIPT_RECORDS,
    annotation.csq_regulatory: annotation_sql.REGULATORY_RECORDS,
    annotation.csq_motif: annotation_sql.MOTIF_RECORDS,
    annotation.csq_intergenic: annotation_sql.INTERGENIC_RECORDS,
    annotation.score_parse: annotation_sql.PREDICTION_SCORES,
    annotation.most_severe_consequence: annotation_sql.MOST_SEVERE_TERMS,
    annotation.csq_repair_comparison: annotation_sql.REPAIR_COMPARISON,
    annotation.csq_unrepaired_tokens: annotation_sql.UNREPAIRED_TOKENS,
    annotation.csq_field_profile: annotation_sql.FIELD_PROFILE,
    selection.worst_csq_by_gene_canonical: selection_sql.WORST_CONSEQUENCES,
    selection.lof_variants: selection_sql.LOF_PAIRS,
    selection.lof_hc_filter: selection_sql.CREDIBLE_LOF_PAIRS,
    selection.lof_csq_set_filter: selection_sql.TERM_CANDIDATES,
    selection.lof_deferred_filter: selection_sql.DEFERRED_PAIRS,
    selection.variant_site_distinct: selection_sql.DISTINCT_SITES,
    selection.lof_variants_unchecked: selection_sql.UNCHECKED_PAIRS,
    selection.lof_filter_funnel: selection_sql.FILTER_FUNNEL,
    selection.lof_mode_comparison: selection_sql.MODE_COMPARISON,
    selection.lof_reason_counts: selection_sql.REASON_COUNTS,
    selection.duplicate_variant_records: selection_sql.DUPLICATE_LOCI,
    genes.gene_sample_counts: genes_sql.SAMPLE_COUNTS,
    genes.gene_gt_lof: genes_sql.GENE_GENOTYPES,
    genes.gene_lof_summary: genes_sql.GENE_SUMMARY,
    genes.gene_gt_lof_wide: genes_sql.GENOTYPE_LINES,
    genes.union_lof_variants: genes_sql.GENOME_CALLS,
    genes.union_gene_counts: genes_sql.GENOME_COUNTS,
    genes.gene_lof_summary_allchr: genes_sql.GENOME_SUMMARY,
    genes.gene_gt_lof_wide_allchr: genes_sql.GENOME_GENOTYPE_LINES,
    genes.overwrite_after_filtering: genes_sql.TIGHTENED_SUMMARY,
    genes.withdrawn_samples_purge: genes_sql.SUMMARY_AFTER_WITHDRAWALS,
    genes.gene_lof_summary_by_centre: genes_sql.SUMMARY_BY_CENTRE,
    genes.gene_lof_summary_by_id: genes_sql.SUMMARY_OF_SAMPLES_MATCHED_BY_ID,
    genes.gene_lof_summary_unrelated: genes_sql.SUMMARY_OF_UNRELATED_SAMPLES,
    genes.gene_lof_summary_quality: genes_sql.SUMMARY_OF_CONFIDENT_CALLS,
    genes.gene_lof_summary_allele_aware: genes_sql.SUMMARY_OF_LOF_ALLELES,
    cohort.chrom_sample_sizes: cohort_sql.SAMPLE_SIZES,
    cohort.shared_samples_positional: cohort_sql.SHARED_BY_POSITION,
    cohort.shared_samples: cohort_sql.SHARED_BY_ID,
    cohort.dropped_samples: cohort_sql.DROPPED_SAMPLES,
    cohort.genotype_class: cohort_sql.CLASS_COUNTS,
    cohort.orphan_calls: cohort_sql.ORPHAN_CALLS,
    cohort.sample_lof_burden: cohort_sql.LOF_LOAD,
    cohort.sample_qc_outliers: cohort_sql.CALL_QUALITY,
    cohort.related_sample_pairs: cohort_sql.RELATED_PAIRS,
    cohort.related_sample_groups: cohort_sql.FAMILIES,
    burden.gene_knockouts: burden_sql.KNOCKOUTS,
    burden.compound_het_phase: burden_sql.PHASE_ESTIMATES,
    burden.gene_top_variants: burden_sql.TOP_VARIANTS,
    burden.rare_lof_burden: burden_sql.BURDEN_BY_FREQUENCY,
    burden.gene_burden_association: burden_sql.CASE_ASSOCIATION,
    burden.gene_pair_co_carriers: burden_sql.CO_CARRIERS,
    delivery.vcf_file_manifest: delivery_sql.FILE_MANIFEST,
    delivery.vcf_header_metadata: delivery_sql.HEADER_DECLARATIONS,
    delivery.vcf_header_fields: delivery_sql.ANNOTATION_FIELDS,
    delivery.vcf_header_drift: delivery_sql.HEADER_DRIFT,
    delivery.vcf_calls: delivery_sql.SPARSE_CALLS,
    delivery.vcf_rejected_lines: delivery_sql.REJECTED_LINES,
    streams.stream_lof_variants: streams_sql.TIMED_LOF_PAIRS,
    streams.stream_vcf_gene_counts: streams_sql.LISTED_SAMPLE_COUNTS,
    streams.stream_annotation_monitor: streams_sql.HOURLY_ANNOTATIONS,
    streams.stream_gene_carrier_counts: streams_sql.CARRIER_COUNTS,
    streams.stream_knockout_alerts: streams_sql.KNOCKOUT_ALERTS,
}

# These queries cover every kind of join that has both a broadcast and a shuffle strategy.
JOIN_QUERIES = [
    genes.gene_sample_counts,
    genes.gene_gt_lof_wide_allchr,
    genes.gene_lof_summary_by_centre,
    cohort.genotype_class,
    cohort.orphan_calls,
    cohort.related_sample_groups,
    burden.compound_het_phase,
    burden.rare_lof_burden,
    delivery.vcf_calls,
    streams.stream_gene_carrier_counts,
    streams.stream_knockout_alerts,
]

# These queries cover the write/read round trip for every table and export type.
MATERIALIZING_QUERIES = [
    genes.gene_lof_summary,
    genes.gene_gt_lof_wide,
    genes.union_gene_counts,
    genes.gene_lof_summary_allchr,
    genes.gene_gt_lof_wide_allchr,
]

CALL_LOOKUP_QUERIES = [
    genes.gene_lof_summary,
    genes.union_lof_variants,
    streams.stream_gene_carrier_counts,
]

PARSING_QUERIES = [
    annotation.csq_struct,
    annotation.csq_length_check,
    selection.lof_filter_funnel,
    delivery.vcf_calls,
]

# Scenario name -> (study, session settings, queries to run).
SCENARIOS = {
    "sample study": ("sf0.01", {}, REFERENCE_SQL),
    "odd rows": ("odd", {}, REFERENCE_SQL),
    "no broadcasts": ("odd", NO_BROADCAST_SETTINGS, JOIN_QUERIES),
    "filters but no tables broadcast": (
        "odd",
        {BROADCAST_LIMIT_SETTING: "1000"},
        CALL_LOOKUP_QUERIES,
    ),
    "no ansi mode": ("odd", {"spark.sql.ansi.enabled": "false"}, PARSING_QUERIES),
    "half-hour time zone": (
        "odd",
        {"spark.sql.session.timeZone": "Asia/Kolkata"},
        [streams.stream_annotation_monitor],
    ),
    "empty study": ("empty", {}, MATERIALIZING_QUERIES),
    "genes without samples": ("unlisted", {}, MATERIALIZING_QUERIES),
}

GENES_WITHOUT_SAMPLES = {
    "variant_records": [
        variant(1, make_annotation("GENE1")),
        variant(2, make_annotation("GENE2"), make_annotation(""), chrom="2"),
    ],
    "genotype_calls": [make_genotype_call(1, "a"), make_genotype_call(2, "a")],
    "sample_columns": make_sample_columns("ab", {"2": []}),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_study, tmp_path_factory):
    """Return a future for each selected test case. Cases run concurrently because queries on small tables mostly wait."""
    study_dirs = {
        "odd": odd_study,
        "empty": write_study(tmp_path_factory.mktemp("empty"), {}),
        "unlisted": write_study(
            tmp_path_factory.mktemp("unlisted"), GENES_WITHOUT_SAMPLES
        ),
    }

    def compare_with_sql(query, setting) -> int:
        study_name, session_settings, _ = SCENARIOS[setting]
        session = (
            create_session_with_settings(spark, session_settings)
            if session_settings
            else spark
        )
        study_dir = study_dirs.get(study_name) or require_sample_study(study_name)
        return assert_matches_sql(
            query(session, study_dir), REFERENCE_SQL[query], study_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["query"], case["setting"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(
    "query, setting",
    [
        (query, setting)
        for setting, (*_, queries) in SCENARIOS.items()
        for query in queries
    ],
)
def test_query_matches_reference_sql(comparisons, query, setting):
    n_rows = comparisons[query, setting].result()
    has_no_shared_samples = (query, setting) == (
        genes.union_gene_counts,
        "genes without samples",
    )
    assert (n_rows == 0) == (setting == "empty study" or has_no_shared_samples)
