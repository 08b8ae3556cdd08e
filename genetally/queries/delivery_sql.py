"""DuckDB SQL reference queries for `genetally.queries.delivery`."""

from genetally.queries.common_sql import (
    WORST_PICKS,
    gene_counts_sql,
    parse_double_sql,
    gt_class,
)

_FILE_NAME_PATTERN = "'c([1-9]|1[0-9]|2[0-2]|X|Y)_b([0-9]+)'"


def _attribute_sql(name: str) -> str:
    value = f"list_filter(attributes, lambda a: starts_with(a, '{name}='))[1][{len(name) + 2}:]"
    return f"""IF({value} LIKE '"%"', {value}[2:-2], {value})"""


def delivery(internal_repair: bool = False) -> str:
    """Build the CTEs over `vcf_lines`, from file selection through to gene counts."""
    return f"""
WITH
files AS (
    SELECT file_name, ends_with(file_name, '.vcf.gz') AND regexp_matches(file_name, {_FILE_NAME_PATTERN}) AS selected,
           IF(selected, regexp_extract(file_name, {_FILE_NAME_PATTERN}, 1), NULL) AS chrom,
           IF(selected, regexp_extract(file_name, {_FILE_NAME_PATTERN}, 2), NULL) AS batch_label,
           count(*) FILTER (line_text LIKE '#%') AS n_header_lines,
           count(*) FILTER (line_text NOT LIKE '#%' AND line_text <> '') AS n_data_lines,
           string_split(arg_min(line_text, line_no) FILTER (line_text LIKE '#CHROM%'), chr(9)) AS header
    FROM vcf_lines GROUP BY file_name),
lines AS (SELECT vcf_lines.*, chrom, batch_label, header FROM vcf_lines JOIN files USING (file_name) WHERE selected),
declarations AS (
    SELECT file_name, line_no, lower(split_part(line_text[3:], '=', 1)) AS section, {_attribute_sql("ID")} AS field_id,
           {_attribute_sql("Number")} AS value_count, {_attribute_sql("Type")} AS value_type,
           {_attribute_sql("Description")} AS description
    FROM (SELECT *, regexp_extract_all(line_text[strpos(line_text, '<') + 1:-2], '(?:[^,"]|"[^"]*"?)+') AS attributes
          FROM lines WHERE regexp_matches(line_text, '^##(INFO|FORMAT|FILTER)=<') AND ends_with(line_text, '>'))),
formats AS (
    SELECT file_name, IF(contains(description, 'Format: '),
                         string_split(lower(string_split(description, 'Format: ')[-1]), '|'), NULL) AS names
    FROM declarations WHERE section = 'info' AND field_id = 'vep'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1),
annotation_format AS (
    SELECT names FROM formats
    WHERE file_name = (SELECT min(file_name) FROM files WHERE chrom = '21' AND batch_label = '0')),
data_lines AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS variant_id, string_split(line_text, chr(9)) AS parts,
           CASE WHEN header IS NULL THEN 'no_header'
                WHEN len(parts) < 9 OR len(parts) <> len(header) THEN 'field_count'
                WHEN NOT regexp_full_match(parts[2], '[0-9]{{1,9}}') THEN 'bad_pos' END AS reason
    FROM lines WHERE line_text <> '' AND line_text NOT LIKE '#%'),
variants AS (
    SELECT variant_id, file_name, batch_label, chrom, TRY_CAST(parts[2] AS INT) AS pos,
           [parts[4]] || string_split(parts[5], ',') AS alleles, {parse_double_sql("parts[6]")} AS qual,
           CASE parts[7] WHEN 'PASS' THEN [] WHEN '.' THEN NULL ELSE string_split(parts[7], ';') END AS filters,
           string_split(nullif(nullif(
               list_filter(string_split(parts[8], ';'), lambda e: starts_with(e, 'vep='))[1][5:], ''), '.'), ',')
               AS info_vep,
           {internal_repair} AS internal_repair
    FROM data_lines WHERE reason IS NULL),
{WORST_PICKS},
file_columns AS (
    SELECT file_name, chrom, batch_label, unnest(header[10:]) AS s, generate_subscripts(header[10:], 1) - 1 AS col_pos
    FROM files WHERE selected),
shared AS (
    SELECT s, min(col_pos) AS col_pos
    FROM (SELECT s, col_pos FROM file_columns GROUP BY ALL
          HAVING count(*) = (SELECT count(header) FROM files WHERE selected))
    GROUP BY s),
line_calls AS (
    SELECT variant_id, s, col_pos, gt, {gt_class("gt")} AS gt_class
    FROM (SELECT variant_id, file_name, split_part(unnest(parts[10:]), ':', 1) AS gt,
                 generate_subscripts(parts[10:], 1) - 1 AS col_pos
          FROM data_lines WHERE reason IS NULL)
    JOIN (SELECT file_name, s, min(col_pos) AS col_pos FROM file_columns GROUP BY ALL) USING (file_name, col_pos)),
cells AS (SELECT * FROM pairs JOIN line_calls USING (variant_id)),
counts AS ({gene_counts_sql("cells")})"""


DELIVERY = delivery()

FILE_MANIFEST = f"""{DELIVERY}
SELECT * EXCLUDE (header), IF(header IS NULL, NULL, greatest(len(header) - 9, 0)) AS n_samples FROM files"""

HEADER_DECLARATIONS = f"{DELIVERY} SELECT * FROM declarations"

ANNOTATION_FIELDS = f"""{DELIVERY}
SELECT CAST(generate_subscripts(names, 1) - 1 AS INT) AS field_index, unnest(names) AS field_name
FROM annotation_format"""

HEADER_DRIFT = f"""{DELIVERY},
compared AS (
    SELECT *, coalesce(header[10:], []) AS own,
           first_value(own) OVER (PARTITION BY chrom ORDER BY CAST(batch_label AS HUGEINT), file_name) AS base
    FROM files LEFT JOIN formats USING (file_name) WHERE selected)
SELECT file_name, chrom, CAST(len(names) AS INT) AS n_fields,
       coalesce(names = (SELECT names FROM annotation_format), false) AS format_matches,
       len(list_filter(range(1, greatest(len(own), len(base)) + 1), lambda i: own[i] IS DISTINCT FROM base[i]))
           AS n_columns_differ
FROM compared"""

SPARSE_CALLS = f"""{DELIVERY}
SELECT file_name, chrom, pos, alleles, s, col_pos, gt, gt_class
FROM variants JOIN line_calls USING (variant_id) WHERE gt_class IS DISTINCT FROM 0"""

REJECTED_LINES = f"""{DELIVERY}
SELECT file_name, line_no, coalesce(reason, 'annotation_length') AS reason, line_text
FROM data_lines WHERE data_lines.reason IS NOT NULL OR variant_id IN (FROM wrong_length)"""
