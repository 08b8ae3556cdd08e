"""DuckDB SQL reference queries for `genetally.queries.cohort`."""

from genetally.queries.common_sql import CALL_SET, CHROMOSOME_NAMES

AUTOSOMAL_CALLS = f"""{CALL_SET},
autosomal AS (
    SELECT variant_id FROM variants WHERE chrom IN {CHROMOSOME_NAMES} AND chrom NOT IN ('X', 'Y') AND len(filters) = 0),
autosomal_calls AS (SELECT * FROM calls SEMI JOIN autosomal USING (variant_id) SEMI JOIN shared USING (s))"""

_RELATED_CTE = f"""{AUTOSOMAL_CALLS},
rare AS (
    SELECT variant_id, s, count(*) OVER (PARTITION BY s) AS n_rare
    FROM (FROM autosomal_calls WHERE call_class > 0 QUALIFY count(*) OVER (PARTITION BY variant_id) <= 10)),
related AS (
    SELECT a.s AS s_a, b.s AS s_b, count(*) AS n_both, a.n_rare + b.n_rare - n_both AS n_either,
           n_both / n_either AS overlap
    FROM rare a JOIN rare b ON a.variant_id = b.variant_id AND a.s < b.s
    GROUP BY a.s, b.s, a.n_rare, b.n_rare HAVING 8 * n_both >= n_either)"""

SAMPLE_SIZES = f"""
SELECT chrom, count(s) AS n_columns, count(DISTINCT s) AS n_ids,
       count(s) = (SELECT count(*) FROM sample_columns WHERE chrom = '1') AS same_as_first
FROM {CHROMOSOME_NAMES} t(chrom) LEFT JOIN sample_columns USING (chrom) GROUP BY chrom"""

SHARED_BY_POSITION = f"{CALL_SET} SELECT s, col_pos FROM shared"

SHARED_BY_ID = f"""{CALL_SET}
SELECT s, min(col_pos) FILTER (chrom = '1') AS col_pos, s IN (SELECT s FROM shared) AS same_position
FROM genome_columns GROUP BY s HAVING count(DISTINCT chrom) = 24"""

DROPPED_SAMPLES = f"""{CALL_SET},
dropped AS (
    SELECT s, CAST(count(DISTINCT chrom) AS INT) AS n_chroms FROM genome_columns ANTI JOIN shared USING (s) GROUP BY s)
SELECT s, n_chroms, IF(n_chroms < 24, 'absent', 'moved') AS reason,
       count(*) FILTER (gt_lof = 1) AS n_het_genes, count(*) FILTER (gt_lof = 2) AS n_hom_genes
FROM dropped LEFT JOIN counts USING (s) GROUP BY s, n_chroms"""

CLASS_COUNTS = f"""{CALL_SET},
sizes AS (SELECT chrom, count(*) AS n_samples FROM listed GROUP BY chrom)
SELECT variant_id, chrom, coalesce(max(n_samples), 0) - count(s) + count(*) FILTER (call_class = 0) AS n_hom_ref,
       count(*) FILTER (call_class = 1) AS n_het, count(*) FILTER (call_class = 2) AS n_hom_alt,
       count(s) - count(call_class) AS n_missing
FROM variants LEFT JOIN sizes USING (chrom) LEFT JOIN listed_calls USING (variant_id) GROUP BY variant_id, chrom"""

ORPHAN_CALLS = """
SELECT variant_id, s, chrom, IF(chrom IS NULL, 'unknown_variant', 'unlisted_sample') AS reason, count(*) AS n_rows
FROM genotype_calls LEFT JOIN variant_records USING (variant_id) ANTI JOIN sample_columns USING (chrom, s)
GROUP BY variant_id, s, chrom"""

LOF_LOAD = f"""{CALL_SET}
SELECT s, CAST(coalesce(sum(num_hom_alt), 0) AS BIGINT) AS num_hom_alt,
       CAST(coalesce(sum(num_het), 0) AS BIGINT) AS num_het, count(*) FILTER (gt_lof = 2) AS n_hom_genes,
       count(*) FILTER (gt_lof = 1) AS n_het_genes, count(*) FILTER (defined_sites = 0) AS n_undefined_genes
FROM shared LEFT JOIN counts USING (s) GROUP BY s"""

CALL_QUALITY = f"""{AUTOSOMAL_CALLS},
counted AS (
    SELECT s, count(variant_id) - count(call_class) AS n_missing, count(*) FILTER (call_class > 0) AS n_carried
    FROM shared LEFT JOIN autosomal_calls USING (s) GROUP BY s)
SELECT *, coalesce(call_rate < 0.9 OR abs(carried_z) > 4, false) AS outlier
FROM (SELECT *, 1 - n_missing / nullif((SELECT count(*) FROM autosomal), 0) AS call_rate,
             (n_carried - avg(n_carried) OVER ()) / nullif(stddev_pop(n_carried) OVER (), 0) AS carried_z
      FROM counted)"""

RELATED_PAIRS = f"{_RELATED_CTE} SELECT * FROM related"

FAMILIES = f"""{_RELATED_CTE},
links AS (SELECT s_a AS here, s_b AS there FROM related UNION ALL SELECT s_b, s_a FROM related),
reached(s, here) AS (SELECT s, s FROM shared UNION SELECT s, there FROM reached JOIN links USING (here))
SELECT s, min(here) AS family_id, count(*) AS family_size FROM reached GROUP BY s"""
