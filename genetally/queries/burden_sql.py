"""DuckDB SQL reference implementations of `genetally.queries.burden`, with exact values for its approximate queries."""

from genetally.queries.common_sql import CALL_SET

_FREQUENCIES_CTE = f"""{CALL_SET},
frequencies AS (
    SELECT variant_id, gene_symbol, CAST(coalesce(sum(gt_class), 0) AS BIGINT) AS ac,
           ac / nullif(2 * count(gt_class), 0) AS af
    FROM cells GROUP BY variant_id, gene_symbol)"""

KNOCKOUTS = f"""{CALL_SET}
SELECT chrom, gene_symbol, s, IF(len(homs) > 0, 'homozygous', 'possible_compound_het') AS kind,
       homs AS hom_positions, hets AS het_positions
FROM (SELECT chrom, gene_symbol, s, coalesce(list_sort(list(DISTINCT pos) FILTER (gt_class = 2)), []) AS homs,
             coalesce(list_sort(list(DISTINCT pos) FILTER (gt_class = 1)), []) AS hets
      FROM cells WHERE gt_class > 0 GROUP BY ALL)
WHERE len(homs) > 0 OR len(hets) > 1"""

_JOINT_COUNTS = ", ".join(
    f"count(*) FILTER (a.gt_class = {i} AND b.gt_class = {j}) AS n{i}{j}"
    for i in range(3)
    for j in range(3)
)
_TRANS_WEIGHT = "(2 * n20 + n21 + n10 + t * n11) * (2 * n02 + n12 + n01 + t * n11)"
_CIS_WEIGHT = (
    "(2 * n22 + n21 + n12 + (1 - t) * n11) * (2 * n00 + n01 + n10 + (1 - t) * n11)"
)

PHASE_ESTIMATES = f"""{CALL_SET},
hets AS (FROM cells WHERE gt_class = 1),
seen AS (
    SELECT DISTINCT gene_symbol, a.variant_id AS variant_a, b.variant_id AS variant_b, chrom
    FROM hets a JOIN hets b USING (chrom, gene_symbol, s) WHERE a.variant_id < b.variant_id AND a.pos <> b.pos),
first_cells AS MATERIALIZED (
    SELECT seen.*, s, gt_class FROM seen JOIN candidate_cells ON variant_id = variant_a),
joint AS (
    SELECT gene_symbol, variant_a, variant_b, a.chrom, {_JOINT_COUNTS}
    FROM first_cells a JOIN candidate_cells b ON b.variant_id = variant_b AND b.s = a.s GROUP BY ALL),
steps AS (
    SELECT *, 0 AS step, CAST(0.5 AS DOUBLE) AS t FROM joint
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, {_TRANS_WEIGHT} / ({_TRANS_WEIGHT} + {_CIS_WEIGHT}) AS t) FROM steps WHERE step < 20)
SELECT gene_symbol, variant_a, variant_b, chrom, n11 AS n_double_het, round(t, 6) AS p_trans
FROM steps WHERE step = 20"""

TOP_VARIANTS = f"""{_FREQUENCIES_CTE}
SELECT chrom, gene_symbol,
       CAST(row_number() OVER (PARTITION BY chrom, gene_symbol ORDER BY ac DESC, variant_id) AS INT) AS variant_rank,
       variant_id, pos, most_severe_consequence, ac, af,
       ac / sum(ac) OVER (PARTITION BY chrom, gene_symbol) AS gene_share
FROM pairs JOIN frequencies USING (variant_id, gene_symbol) WHERE ac > 0 QUALIFY variant_rank <= 3"""

BURDEN_BY_FREQUENCY = f"""{_FREQUENCIES_CTE},
classes AS (SELECT *, unnest(['singleton', 'very_rare', 'rare', 'all']) AS freq_class FROM genes),
taken AS (
    SELECT chrom, gene_symbol, freq_class, variant_id, af
    FROM classes JOIN pairs USING (chrom, gene_symbol) JOIN frequencies USING (variant_id, gene_symbol)
    WHERE ac > 0 AND CASE freq_class WHEN 'singleton' THEN ac = 1 WHEN 'very_rare' THEN af <= 0.001
                                     WHEN 'rare' THEN af <= 0.01 ELSE true END),
of_variants AS (SELECT chrom, gene_symbol, freq_class, count(*) AS n, sum(af) AS af FROM taken GROUP BY ALL),
of_samples AS (
    SELECT chrom, gene_symbol, freq_class, count(*) FILTER (highest = 1) AS het, count(*) FILTER (highest = 2) AS hom
    FROM (SELECT chrom, gene_symbol, freq_class, s, max(gt_class) AS highest
          FROM taken JOIN cells USING (chrom, gene_symbol, variant_id) GROUP BY ALL)
    GROUP BY ALL)
SELECT chrom, gene_symbol, freq_class, coalesce(n, 0) AS n_variants, coalesce(af, 0) AS cumulative_af,
       coalesce(het, 0) AS obs_het_lof, coalesce(hom, 0) AS obs_hom_lof
FROM classes LEFT JOIN of_variants USING (chrom, gene_symbol, freq_class)
LEFT JOIN of_samples USING (chrom, gene_symbol, freq_class)"""

CASE_ASSOCIATION = f"""{CALL_SET}
SELECT chrom, gene_symbol, a AS case_carriers, b AS case_others, c AS control_carriers, d AS control_others,
       (a + 0.5e0) * (d + 0.5e0) / ((b + 0.5e0) * (c + 0.5e0)) AS odds_ratio,
       (a + b + c + d) * pow(a * d - b * c, 2) / nullif(1e0 * (a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM (SELECT chrom, gene_symbol,
             count(*) FILTER (is_case AND gt_lof > 0) AS a, count(*) FILTER (is_case AND gt_lof = 0) AS b,
             count(*) FILTER (NOT is_case AND gt_lof > 0) AS c, count(*) FILTER (NOT is_case AND gt_lof = 0) AS d
      FROM genes LEFT JOIN shared_counts USING (chrom, gene_symbol) LEFT JOIN sample_traits USING (s) GROUP BY ALL)"""

CO_CARRIERS = f"""{CALL_SET},
carriers AS (
    SELECT chrom, gene_symbol, s, count(*) OVER (PARTITION BY chrom, gene_symbol) AS n
    FROM shared_counts WHERE gt_lof > 0)
SELECT *, n_both * (SELECT count(*) FROM shared) / (n_a * n_b) AS enrichment
FROM (SELECT a.chrom AS chrom_a, a.gene_symbol AS gene_a, b.chrom AS chrom_b, b.gene_symbol AS gene_b,
             a.n AS n_a, b.n AS n_b, count(*) AS n_both
      FROM carriers a JOIN carriers b ON a.s = b.s AND (a.chrom, a.gene_symbol) < (b.chrom, b.gene_symbol)
      GROUP BY ALL HAVING n_both >= 2)"""

EXACT_CARRIERS_BY_CONSEQUENCE = f"""{CALL_SET}
SELECT chrom, gene_symbol, most_severe_consequence, count(DISTINCT variant_id) AS n_variants,
       count(DISTINCT s) FILTER (call_class > 0) AS n_carriers
FROM picks LEFT JOIN listed_calls USING (variant_id) WHERE is_pass AND gene_symbol_source = 'HGNC' GROUP BY ALL"""

SORTED_CARRIER_DEPTHS = f"""{CALL_SET}
SELECT chrom, gene_symbol, gt_class, list(dp ORDER BY dp) AS depths
FROM cells WHERE gt_class > 0 AND dp IS NOT NULL GROUP BY ALL"""
