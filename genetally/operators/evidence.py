"""Supporting evidence for each LoF pair, from a table stored with its full VCF lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    get,
    sort_array,
    when,
    zeroifnull,
)

from genetally.errors import IncompleteOutputError
from genetally.functions.general import alias_columns
from genetally.functions.genotype import is_confident
from genetally.functions.vcf import ANNOTATION_KEY
from genetally.operators.annotations import FEATURE_KINDS
from genetally.operators.calls import has_gt_class, is_carrier_call
from genetally.operators.counts import PAIR_KEY, LofTable


def build_pair_evidence(table: LofTable) -> DataFrame:
    """Return each pair's site, non-annotation INFO entries, selected record details and all annotated `features`.

    Across all of the table's samples, `total_dp` sums the read depth and `n_confident` counts the confident
    non-missing calls. `carriers` lists the het and hom-alt calls as `id=field`.
    """
    if table.entries is None:
        raise IncompleteOutputError("the LoF table was stored without whole lines")
    call_aggs = alias_columns(
        total_dp=F.sum("dp"),
        n_confident=count_if(~has_gt_class(None) & is_confident(col("dp"), col("gq"))),
        carriers=sort_array(
            collect_list(when(is_carrier_call(), concat_ws("=", "s", "field")))
        ),
    )
    selected_record = get("annotation", "record_index")
    feature_types = [kind.feature_type for kind in FEATURE_KINDS]
    evidence_columns = alias_columns(
        other_info=F.filter(
            "info", lambda entry: ~entry.startswith(f"{ANNOTATION_KEY}=")
        ),
        gene_symbol=col("gene_symbol"),
        hgvsp=selected_record["hgvsp"],
        lof_info=selected_record["lof_info"],
        features=sort_array(
            F.filter(
                "annotation", lambda record: record["feature_type"].isin(feature_types)
            )["feature"]
        ),
        total_dp=zeroifnull("total_dp"),
        n_confident=zeroifnull("n_confident"),
        carriers=coalesce("carriers", array()),
    )
    pairs_with_stats = table.pairs.join(
        table.entries.rows().groupBy(*PAIR_KEY).agg(*call_aggs), PAIR_KEY, "left"
    )
    return pairs_with_stats.select(
        "variant_id.file_name", "chrom", "pos", "alleles", "qual", *evidence_columns
    )
