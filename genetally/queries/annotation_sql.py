"""DuckDB SQL reference implementations of `genetally.queries.annotation`."""

from genetally.queries.annotation import STANDARD_FIELDS
from genetally.queries.common_sql import (
    CALL_SET,
    parse_double_sql,
    field,
    parse_int_sql,
)

_INTEGER_FIELDS = (
    "allele_num",
    "distance",
    "gene_pheno",
    "hgvs_offset",
    "minimised",
    "strand",
    "tsl",
    "motif_pos",
)
_TYPED_COLUMNS = ", ".join(
    f"{parse_int_sql(field(name)) if name in _INTEGER_FIELDS else field(name)} AS {name}"
    for name in STANDARD_FIELDS
    if name not in ("allele", "consequence")
)

_TYPED_CTE = f"""{CALL_SET},
typed AS (
    SELECT variant_id, record_index, {field("allele")} AS variant_allele,
           string_split({field("consequence")}, '&') AS consequence_terms, {_TYPED_COLUMNS}
    FROM records)"""
_NON_TRANSCRIPT_COLUMNS = (
    "* EXCLUDE (polyphen, sift, protein_position, cds_position, cdna_position)"
)


def _repair_count_sql(column: str) -> str:
    return f"CAST(coalesce(len(string_split(raw, ',')) - len(string_split({column}, ',')), 0) AS INT) AS n_repairs"


def _wrong_length_sql(column: str) -> str:
    return f"len(list_filter(string_split({column}, ','), lambda r: len(string_split(r, '|')) <> 45)) > 0"


def _prediction_label_sql(column: str) -> str:
    return f"CASE WHEN contains({column}, '(') THEN split_part({column}, '(', 1) END"


IMPORT_REPAIR = f"{CALL_SET} SELECT variant_id, import_text AS repaired, {_repair_count_sql('import_text')} FROM texts"

INTERNAL_REPAIR = f"""{CALL_SET}
SELECT variant_id, string_split(internal_text, ',') AS records, {_repair_count_sql("internal_text")} FROM texts"""

WRONG_LENGTH_VARIANTS = f"""{CALL_SET}
SELECT variant_id, chrom, pos, CAST(count(*) AS INT) AS n_records,
       CAST(count(*) FILTER (len(fields) <> 45) AS INT) AS n_wrong,
       min(record_index) FILTER (len(fields) <> 45) AS first_wrong_index,
       CAST(arg_min(len(fields), record_index) FILTER (len(fields) <> 45) AS INT) AS first_wrong_fields
FROM all_records JOIN variants USING (variant_id) GROUP BY ALL HAVING n_wrong > 0"""

TYPED_RECORDS = f"{_TYPED_CTE} SELECT * FROM typed"

TRANSCRIPT_RECORDS = f"""{_TYPED_CTE}
SELECT * REPLACE (IF(canonical = 'YES', 1, 0) AS canonical)
         RENAME (feature AS transcript_feature_id, ensp AS protein_id, gene AS gene_id, symbol AS gene_symbol,
                 symbol_source AS gene_symbol_source),
       {_prediction_label_sql("polyphen")} AS polyphen_prediction, {_prediction_label_sql("sift")} AS sift_prediction
FROM typed WHERE feature_type = 'Transcript'"""

REGULATORY_RECORDS = f"""{_TYPED_CTE}
SELECT {_NON_TRANSCRIPT_COLUMNS} RENAME (feature AS regulatory_feature_id)
FROM typed WHERE feature_type = 'RegulatoryFeature'"""

MOTIF_RECORDS = f"""{_TYPED_CTE}
SELECT {_NON_TRANSCRIPT_COLUMNS} RENAME (feature AS motif_feature_id) FROM typed WHERE feature_type = 'MotifFeature'"""

INTERGENIC_RECORDS = f"{_TYPED_CTE} SELECT {_NON_TRANSCRIPT_COLUMNS} FROM typed WHERE feature_type = 'Intergenic'"

PREDICTION_SCORES = f"""{_TYPED_CTE},
verdicts AS (
    SELECT variant_id, record_index, unnest(['sift', 'polyphen']) AS tool, unnest([sift, polyphen]) AS score_text
    FROM typed WHERE feature_type = 'Transcript'),
opened AS (SELECT *, IF(ends_with(score_text, ')'), score_text[:-2], score_text) AS text FROM verdicts)
SELECT * EXCLUDE (text), {_prediction_label_sql("text")} AS prediction,
       CASE WHEN contains(text, '(') THEN {parse_double_sql("text[strpos(text, '(') + 1:]")} END AS score
FROM opened WHERE score_text <> ''"""

MOST_SEVERE_TERMS = f"""{CALL_SET}
SELECT variant_id, record_index, gene_symbol, most_severe_consequence, severity_rank
FROM transcripts ANTI JOIN wrong_length USING (variant_id)"""

REPAIR_COMPARISON = f"""{CALL_SET}
SELECT chrom, batch_no, count(raw) AS n_annotated, count(*) FILTER ({_wrong_length_sql("raw")}) AS n_wrong_unrepaired,
       count(*) FILTER ({_wrong_length_sql("internal_text")}) AS n_wrong_internal,
       count(*) FILTER ({_wrong_length_sql("import_text")}) AS n_wrong_import,
       count(*) FILTER (internal_text <> import_text) AS n_differ
FROM texts GROUP BY chrom, batch_no"""

UNREPAIRED_TOKENS = f"""{CALL_SET}
SELECT split_part(record, ':', 1) AS token, count(*) AS n_records, count(DISTINCT variant_id) AS n_variants,
       min(variant_id) AS first_variant_id
FROM all_records WHERE record_index > 0 AND len(fields) <> 45 AND regexp_matches(record, '^[A-Z0-9_]+:')
GROUP BY token"""

FIELD_PROFILE = f"""{CALL_SET}
SELECT feature_type, field_name,
       feature_type IN ('Transcript', 'RegulatoryFeature', 'MotifFeature', 'Intergenic') AS routed,
       count(*) AS n_records, count(*) FILTER (value <> '') AS n_filled,
       CASE WHEN field_name IN {_INTEGER_FIELDS} THEN count(*) FILTER (value <> '' AND {parse_int_sql("value")} IS NULL) END
           AS n_bad_integer
FROM (SELECT {field("feature_type")} AS feature_type, unnest(names) AS field_name, unnest(fields) AS value FROM records)
GROUP BY feature_type, field_name"""
