"""DuckDB SQL queries that reproduce the final results of `genetally.queries.streams`."""

from genetally.queries.common_sql import CALL_SET
from genetally.queries.delivery_sql import DELIVERY

TIMED_LOF_PAIRS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, chrom, pos, transcript_feature_id, most_severe_consequence, annotated_at FROM pairs"""

HOURLY_ANNOTATIONS = f"""{CALL_SET}
SELECT to_timestamp(floor(epoch(annotated_at) / 3600) * 3600) AS window_start, chrom, count(*) AS n_variants,
       count(*) FILTER (len(filters) = 0) AS n_pass, count(*) FILTER (filters IS NULL) AS n_unfiltered,
       count(*) FILTER (variant_id IN (FROM wrong_length)) AS n_wrong_length,
       count(*) FILTER (variant_id IN (SELECT variant_id FROM pairs)) AS n_lof
FROM variants GROUP BY 1, 2"""

CARRIER_COUNTS = f"""{CALL_SET}
SELECT chrom, gene_symbol, count(*) AS n_calls, count(DISTINCT s) FILTER (gt_lof = 1) AS obs_het_lof,
       count(DISTINCT s) FILTER (gt_lof = 2) AS obs_hom_lof, max(called_at) AS last_called_at
FROM cells JOIN counts USING (chrom, gene_symbol, s) WHERE gt_class > 0 GROUP BY chrom, gene_symbol"""

KNOCKOUT_ALERTS = f"""{CALL_SET}
SELECT variant_id, gene_symbol, s, pairs.chrom, pairs.pos, greatest(annotated_at, called_at) AS known_at
FROM pairs JOIN cells USING (variant_id, gene_symbol) WHERE gt_class = 2"""

LISTED_SAMPLE_COUNTS = f"{DELIVERY} SELECT * EXCLUDE (gt_lof) FROM counts"
