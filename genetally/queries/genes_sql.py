"""DuckDB SQL reference queries for `genetally.queries.genes`."""

from genetally.queries.cohort_sql import FAMILIES, SHARED_BY_ID
from genetally.queries.common_sql import (
    CALL_SET,
    HAS_LOF_TERM,
    STATISTIC_COLUMNS,
    gene_counts_sql,
    gene_summary_sql,
)


def _genotype_lines_sql(genotypes: str) -> str:
    return f"""
SELECT chrom, gene_symbol, count(s) AS n_samples, coalesce(string_agg(gt_lof, chr(9) ORDER BY col_pos), '') AS gt_line
FROM genes LEFT JOIN (FROM {genotypes}) USING (chrom, gene_symbol) GROUP BY chrom, gene_symbol"""


def _counts_for_pairs_sql(pairs: str) -> str:
    return gene_counts_sql(
        f"(SELECT variant_id, gene_symbol FROM {pairs}) JOIN candidate_cells USING (variant_id)"
    )


SAMPLE_COUNTS = f"{CALL_SET} SELECT * EXCLUDE (gt_lof) FROM counts"

GENE_GENOTYPES = f"{CALL_SET} SELECT chrom, gene_symbol, s, gt_lof FROM counts"

GENE_SUMMARY = f"{CALL_SET} {gene_summary_sql('pairs', 'counts')}"

GENOTYPE_LINES = (
    f"{CALL_SET} {_genotype_lines_sql('counts JOIN listed USING (chrom, s)')}"
)

GENOME_CALLS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, s, chrom, pos, gt, gt_class
FROM cells SEMI JOIN shared USING (s) WHERE gt_class IS DISTINCT FROM 0"""

GENOME_COUNTS = f"{CALL_SET} SELECT * EXCLUDE (gt_lof) FROM shared_counts"

GENOME_SUMMARY = f"{CALL_SET} {gene_summary_sql('pairs', 'shared_counts')}"

GENOME_GENOTYPE_LINES = (
    f"{CALL_SET} {_genotype_lines_sql('counts JOIN shared USING (s)')}"
)

TIGHTENED_SUMMARY = f"""{CALL_SET},
tight AS (FROM pairs WHERE {HAS_LOF_TERM}),
loose_counts AS ({_counts_for_pairs_sql("term_candidates")}),
tight_counts AS ({_counts_for_pairs_sql("tight")})
SELECT later.*, earlier.obs_het_lof + earlier.obs_hom_lof AS carriers_before
FROM ({gene_summary_sql("tight", "tight_counts")}) later
JOIN ({gene_summary_sql("term_candidates", "loose_counts")}) earlier USING (chrom, gene_symbol)"""

SUMMARY_AFTER_WITHDRAWALS = f"""{CALL_SET},
remaining_counts AS (FROM shared_counts SEMI JOIN sample_traits USING (s)),
removed AS (SELECT chrom, gene_symbol, count(*) AS n FROM cells ANTI JOIN sample_traits USING (s)
            WHERE gt_class > 0 GROUP BY ALL)
SELECT * EXCLUDE (n), coalesce(n, 0) AS n_calls_removed
FROM ({gene_summary_sql("pairs", "remaining_counts")}) LEFT JOIN removed USING (chrom, gene_symbol)"""

SUMMARY_BY_CENTRE = f"""{CALL_SET},
centre_counts AS (
    SELECT shared_counts.*, coalesce(nullif(lower(trim(centre, ' ')), ''), 'unknown') AS centre
    FROM shared_counts LEFT JOIN sample_traits USING (s))
{gene_summary_sql("centre_counts", "centre_counts", "chrom, gene_symbol, centre")}"""

SUMMARY_OF_SAMPLES_MATCHED_BY_ID = f"""{CALL_SET},
matched_counts AS (FROM counts SEMI JOIN ({SHARED_BY_ID}) USING (s))
{gene_summary_sql("pairs", "matched_counts")}"""

SUMMARY_OF_UNRELATED_SAMPLES = f"""{CALL_SET},
unrelated_counts AS (FROM counts WHERE s IN (SELECT family_id FROM ({FAMILIES})))
{gene_summary_sql("pairs", "unrelated_counts")}"""

SUMMARY_OF_CONFIDENT_CALLS = f"""{CALL_SET},
masked AS (
    SELECT * REPLACE (IF(called_at IS NULL OR (dp >= 10 AND gq >= 20), gt_class, NULL) AS gt_class),
           cells.gt_class AS called_class
    FROM cells),
masked_counts AS ({gene_counts_sql("masked")}),
lost AS (SELECT chrom, gene_symbol, count(called_class) - count(gt_class) AS n_masked FROM masked GROUP BY ALL)
SELECT chrom, gene_symbol, coalesce(n_masked, 0) AS n_masked, {STATISTIC_COLUMNS}
FROM ({gene_summary_sql("pairs", "masked_counts")}) LEFT JOIN lost USING (chrom, gene_symbol)"""

SUMMARY_OF_LOF_ALLELES = f"""{CALL_SET},
losses AS (
    SELECT variant_id, gene_symbol, list(CAST(allele_num AS VARCHAR)) AS lof_alleles
    FROM transcripts WHERE canonical = 'YES' AND lof_class = 0 AND allele_num > 0 GROUP BY ALL),
hits AS (
    SELECT *, string_split_regex(coalesce(gt, '0/0'), '[/|]') AS indexes,
           len(list_filter(indexes, lambda i: list_contains(lof_alleles, ltrim(i, '0')))) AS n_hits
    FROM cells LEFT JOIN losses USING (variant_id, gene_symbol)),
recalled AS (
    SELECT * REPLACE (
        CASE WHEN gt_class IS NULL THEN NULL WHEN n_hits = len(indexes) THEN 2 ELSE n_hits END AS gt_class)
    FROM hits),
recalled_counts AS ({gene_counts_sql("recalled")})
{gene_summary_sql("pairs", "recalled_counts")}"""
