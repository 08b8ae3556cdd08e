"""Common table expressions (CTEs) and helpers shared by the DuckDB reference queries.

Every rule is reimplemented with dense tables and window functions, so these queries share neither code
nor algorithms with the Spark jobs they validate.
"""

CHROMOSOME_NAMES = (
    "(SELECT CAST(n AS VARCHAR) FROM range(1, 23) t(n) UNION ALL VALUES ('X'), ('Y'))"
)

# A comma before one of these prefixes is part of an annotation field, not a record delimiter.
_REPAIR_PREFIX_PATTERN = (
    "PHYLOCSF_|NON_CAN_SPLICE|NAGNAG_SITE|SINGLE_EXON|GERP_DIST|BP_DIST|DIST_FROM_LAST_EXON|50_BP_RULE|"
    "PERCENTILE:|ANN_ORF:|MAX_ORF:|INTRON_SIZE:|DE_NOVO_DONOR"
)
_LOF_FILTER_PATTERN = (
    "END_TRUNC|INCOMPLETE_CDS|EXON_INTRON_UNDEF|SMALL_INTRON|ANC_ALLELE|NON_DONOR_DISRUPTING|"
    "NON_ACCEPTOR_DISRUPTING|RESCUE_DONOR|RESCUE_ACCEPTOR|GC_TO_GT_DONOR|5UTR_SPLICE|3UTR_SPLICE"
)

HAS_LOF_TERM = (
    "most_severe_consequence IN "
    "('splice_acceptor_variant', 'splice_donor_variant', 'stop_gained', 'frameshift_variant')"
)
STATISTIC_COLUMNS = "no_lofs, obs_het_lof, obs_hom_lof, defined, p, exp_hom_lof, oe"


def parse_int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def parse_double_sql(expr: str) -> str:
    number_pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def gt_class(gt: str) -> str:
    alleles = f"list_distinct(list_transform(string_split_regex({gt}, '[/|]'), lambda a: ltrim(a, '0')))"
    return f"""CASE WHEN regexp_full_match({gt}, '[0-9]+([/|][0-9]+)?') THEN
        CASE WHEN len({alleles}) = 2 THEN 1 WHEN {alleles} = [''] THEN 0 ELSE 2 END END"""


def gene_counts_sql(genotypes: str) -> str:
    return f"""
    SELECT chrom, gene_symbol, s, count(*) FILTER (gt_class = 2) AS num_hom_alt,
           count(*) FILTER (gt_class = 1) AS num_het, count(gt_class) AS defined_sites,
           CASE WHEN num_hom_alt > 0 THEN 2 WHEN num_het > 0 THEN 1 ELSE 0 END AS gt_lof
    FROM {genotypes} GROUP BY chrom, gene_symbol, s"""


def gene_summary_sql(
    pairs: str, counts: str, group_keys: str = "chrom, gene_symbol"
) -> str:
    return f"""
    SELECT *, 1 - sqrt(no_lofs / nullif(defined, 0)) AS p, defined * p * p AS exp_hom_lof,
           obs_hom_lof / nullif(exp_hom_lof, 0) AS oe
    FROM (
        SELECT {group_keys},
               count(*) FILTER (defined_sites > 0 AND gt_lof = 0) AS no_lofs,
               count(*) FILTER (gt_lof = 1) AS obs_het_lof,
               count(*) FILTER (gt_lof = 2) AS obs_hom_lof,
               count(*) FILTER (defined_sites > 0) AS defined
        FROM (SELECT DISTINCT {group_keys} FROM {pairs}) LEFT JOIN {counts} USING ({group_keys})
        GROUP BY {group_keys})"""


# Requires the `variants` and `annotation_format` CTEs.
ANNOTATION_RECORDS = f"""
texts AS (
    SELECT *, regexp_replace(raw, ',({_REPAIR_PREFIX_PATTERN}|{_LOF_FILTER_PATTERN})', ';\\1', 'g') AS import_text,
           regexp_replace(regexp_replace(regexp_replace(raw, ',({_REPAIR_PREFIX_PATTERN})', ';\\1', 'g'),
               '({_LOF_FILTER_PATTERN}),({_LOF_FILTER_PATTERN})', '\\1;\\2', 'g'), '({_LOF_FILTER_PATTERN}),({_LOF_FILTER_PATTERN})', '\\1;\\2', 'g') AS internal_text
    FROM (SELECT *, list_aggregate(info_vep, 'string_agg', ',') AS raw FROM variants)),
all_records AS (
    SELECT *, string_split(record, '|') AS fields, (SELECT names FROM annotation_format) AS names
    FROM (SELECT variant_id, unnest(records) AS record, CAST(generate_subscripts(records, 1) - 1 AS INT) AS record_index
          FROM (SELECT variant_id, string_split(IF(internal_repair, internal_text, import_text), ',') AS records
                FROM texts))),
wrong_length AS (SELECT DISTINCT variant_id FROM all_records WHERE len(fields) <> 45),
records AS (SELECT * FROM all_records ANTI JOIN wrong_length USING (variant_id))"""

WORST_PICKS = f"""{ANNOTATION_RECORDS},
severest AS (
    SELECT variant_id, record_index, term AS most_severe_consequence, severity_rank
    FROM (SELECT variant_id, record_index, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
          FROM (SELECT *, string_split({field("consequence")}, '&') AS terms FROM all_records))
    LEFT JOIN consequence_ranks USING (term)
    QUALIFY row_number() OVER (PARTITION BY variant_id, record_index ORDER BY severity_rank NULLS LAST, place) = 1),
transcripts AS (
    SELECT variant_id, record_index, most_severe_consequence, severity_rank, {field("symbol")} AS gene_symbol,
           {field("feature")} AS transcript_feature_id, {field("symbol_source")} AS gene_symbol_source,
           {field("canonical")} AS canonical, {field("lof")} AS lof, {field("lof_filter")} AS lof_filter,
           {field("lof_flags")} AS lof_flags, {field("hgvsc")} AS hgvsc, {parse_int_sql(field("allele_num"))} AS allele_num,
           CASE WHEN lof = 'HC' AND lof_flags = '' THEN 0 WHEN lof = 'HC' THEN 1 ELSE 2 END AS lof_class
    FROM all_records LEFT JOIN severest USING (variant_id, record_index)
    WHERE {field("feature_type")} = 'Transcript'),
unchecked_picks AS (
    SELECT *, coalesce(len(filters) = 0, false) AS is_pass,
           coalesce(list_aggregate(alleles, 'string_agg', ','), '') AS allele_text,
           CASE WHEN contains(hgvsc, ':') THEN hgvsc[strpos(hgvsc, ':') + 1:] END AS variant_site
    FROM transcripts JOIN variants USING (variant_id)
    WHERE canonical = 'YES' AND chrom IN {CHROMOSOME_NAMES}
    QUALIFY row_number() OVER (
        PARTITION BY variant_id, gene_symbol ORDER BY lof_class, severity_rank NULLS LAST, record_index) = 1),
picks AS (SELECT * FROM unchecked_picks ANTI JOIN wrong_length USING (variant_id)),
credible AS (SELECT * FROM picks WHERE is_pass AND lof = 'HC' AND lof_flags = ''),
term_candidates AS (SELECT * FROM picks WHERE {HAS_LOF_TERM} AND gene_symbol_source = 'HGNC'),
pairs AS (SELECT * FROM credible WHERE gene_symbol_source = 'HGNC')"""

CALL_SET = f"""
WITH RECURSIVE
variants AS (SELECT *, false AS internal_repair FROM variant_records),
annotation_format AS (
    SELECT string_split(lower(string_split(description, 'Format: ')[-1]), '|') AS names
    FROM info_header WHERE field_id = 'vep'),
{WORST_PICKS},
listed AS (SELECT chrom, s, min(col_pos) AS col_pos FROM sample_columns GROUP BY chrom, s),
genome_columns AS (SELECT * FROM sample_columns WHERE chrom IN {CHROMOSOME_NAMES}),
shared AS (
    SELECT s, min(col_pos) AS col_pos
    FROM (SELECT col_pos, min(s) AS s FROM genome_columns GROUP BY col_pos
          HAVING count(DISTINCT chrom) = 24 AND count(DISTINCT s) = 1)
    GROUP BY s),
calls AS (SELECT *, {gt_class("gt")} AS call_class FROM (SELECT DISTINCT * FROM genotype_calls)),
listed_calls AS (
    SELECT calls.* FROM calls JOIN variant_records USING (variant_id) SEMI JOIN listed USING (chrom, s)),
candidate_cells AS (
    SELECT variant_id, chrom, pos, s, gt, dp, gq, called_at, IF(called_at IS NULL, 0, call_class) AS gt_class
    FROM (SELECT variant_id, chrom, pos FROM pairs UNION SELECT variant_id, chrom, pos FROM term_candidates)
    JOIN listed USING (chrom) LEFT JOIN calls USING (variant_id, s)),
cells AS (SELECT * FROM (SELECT variant_id, gene_symbol FROM pairs) JOIN candidate_cells USING (variant_id)),
counts AS ({gene_counts_sql("cells")}),
shared_counts AS (SELECT * FROM counts SEMI JOIN shared USING (s)),
genes AS (SELECT DISTINCT chrom, gene_symbol FROM pairs)"""
