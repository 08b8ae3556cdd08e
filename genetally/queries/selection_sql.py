"""DuckDB SQL equivalents of the queries in `genetally.queries.selection`."""

from genetally.queries.common_sql import CALL_SET, CHROMOSOME_NAMES, HAS_LOF_TERM

_SITE_KEY = "chrom, pos, allele_text, variant_site"

WORST_CONSEQUENCES = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, record_index, transcript_feature_id, gene_symbol_source,
       most_severe_consequence, lof, lof_flags, lof_class, hgvsc
FROM picks"""

LOF_PAIRS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, pos, alleles, transcript_feature_id, most_severe_consequence FROM pairs"""

CREDIBLE_LOF_PAIRS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, gene_symbol_source, most_severe_consequence,
       gene_symbol_source = 'HGNC' AS approved
FROM credible"""

TERM_CANDIDATES = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, most_severe_consequence, lof, lof_flags, is_pass FROM term_candidates"""

DEFERRED_PAIRS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, most_severe_consequence FROM pairs WHERE {HAS_LOF_TERM}"""

DISTINCT_SITES = f"""{CALL_SET}
SELECT {_SITE_KEY}, count(*) OVER (PARTITION BY {_SITE_KEY}) AS n_candidates, variant_id, gene_symbol
FROM credible QUALIFY row_number() OVER (PARTITION BY {_SITE_KEY} ORDER BY gene_symbol, variant_id) = 1"""

UNCHECKED_PAIRS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, transcript_feature_id, most_severe_consequence,
       variant_id IN (FROM wrong_length) AS wrong_length
FROM unchecked_picks WHERE is_pass AND lof = 'HC' AND lof_flags = '' AND gene_symbol_source = 'HGNC'"""

FILTER_FUNNEL = f"""{CALL_SET}
SELECT chrom, count(*) AS n_imported,
       count(*) FILTER (variant_id NOT IN (FROM wrong_length)) AS n_sound,
       count(*) FILTER (variant_id NOT IN (FROM wrong_length) AND len(filters) = 0) AS n_pass,
       count(*) FILTER (variant_id IN (SELECT variant_id FROM picks WHERE is_pass)) AS n_canonical,
       count(*) FILTER (variant_id IN (SELECT variant_id FROM picks WHERE is_pass AND lof = 'HC')) AS n_hc,
       count(*) FILTER (variant_id IN (SELECT variant_id FROM credible)) AS n_unflagged,
       count(*) FILTER (variant_id IN (SELECT variant_id FROM pairs)) AS n_approved
FROM variants WHERE chrom IN {CHROMOSOME_NAMES} GROUP BY chrom"""

MODE_COMPARISON = f"""{CALL_SET}
SELECT chrom, gene_symbol, count(*) FILTER (approved) AS n_default,
       count(*) FILTER (approved AND has_term) AS n_deferred, count(*) FILTER (at_site = 1) AS n_all_ids,
       count(*) FILTER (has_term AND among_terms = 1) AS n_all_ids_deferred
FROM (SELECT *, gene_symbol_source = 'HGNC' AS approved, {HAS_LOF_TERM} AS has_term,
             row_number() OVER (PARTITION BY {_SITE_KEY} ORDER BY gene_symbol) AS at_site,
             row_number() OVER (PARTITION BY {_SITE_KEY}, has_term ORDER BY gene_symbol) AS among_terms
      FROM credible)
GROUP BY chrom, gene_symbol"""

REASON_COUNTS = f"""{CALL_SET},
reasons AS (
    SELECT DISTINCT variant_id, chrom, gene_symbol, field_name, unnest(string_split(text, ';')) AS reason
    FROM (SELECT *, unnest(['lof_filter', 'lof_flags']) AS field_name, unnest([lof_filter, lof_flags]) AS text
          FROM picks WHERE is_pass))
SELECT field_name, reason, count(*) AS n_pairs, count(*) FILTER (n_reasons = 1) AS n_alone,
       count(DISTINCT (chrom, gene_symbol)) AS n_genes
FROM (SELECT *, count(*) OVER (PARTITION BY variant_id, gene_symbol, field_name) AS n_reasons
      FROM reasons WHERE reason <> '')
GROUP BY field_name, reason"""

DUPLICATE_LOCI = f"""{CALL_SET}
SELECT chrom, pos, coalesce(list_aggregate(alleles, 'string_agg', ','), '') AS allele_text, count(*) AS n_records,
       min(variant_id) AS first_variant_id, count(DISTINCT batch_no) AS n_batches,
       count(*) FILTER (len(filters) = 0) AS n_pass,
       count(*) FILTER (variant_id IN (SELECT variant_id FROM pairs)) AS n_lof
FROM variants GROUP BY 1, 2, 3 HAVING count(*) > 1"""
