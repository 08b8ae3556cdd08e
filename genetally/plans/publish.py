"""Publish all summaries and matrices for a set of gene counts, and read them back as downstream tools would."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from genetally.cluster import run_concurrently
from genetally.functions.general import alias_columns, percent_decode
from genetally.genome import CHROMOSOMES
from genetally.operators.summary import STATISTIC_COLUMNS
from genetally.plans import stages
from genetally.plans.merge import merge
from genetally.plans.outputs import Outputs
from genetally.sources import tsv


def publish_all(
    counts: stages.LazyCounts, outputs: Outputs, *, overwrite: bool = False
) -> None:
    """Write the gene counts, then publish the per-chromosome and genome-wide summaries and matrices."""
    stages.store_gene_counts(counts, outputs, overwrite=overwrite)
    run_concurrently(
        outputs.spark,
        partial(stages.export_summaries, outputs.read_counts, outputs),
        partial(stages.export_matrices, outputs.read_counts, outputs),
        partial(merge, outputs, lof_table=False),
    )


def read_published_lines(outputs: Outputs) -> DataFrame:
    """Return one row per line of the 50 published files, keyed by `file_name` and `line_no`.

    Gene rows contain the gene symbol and either statistics or genotype digits. Matrix header rows contain
    the sample ids in `gt_line`. All other values are null.
    """
    is_gene_row = col("line_no") > 1
    line = col("line_text")
    summary_fields = tsv.parse_summary_fields(when(is_gene_row, line))
    matrix_fields = tsv.parse_matrix_fields(line)
    gt_line = when(is_gene_row, matrix_fields["gt_line"]).otherwise(
        percent_decode(matrix_fields["gt_line"])
    )
    gene_symbol = when(is_gene_row, matrix_fields["gene_symbol"])
    export_specs = (
        (
            outputs.matrices,
            outputs.genome_matrix,
            {"gene_symbol": gene_symbol, "gt_line": gt_line},
        ),
        (
            outputs.summaries,
            outputs.genome_summary,
            {
                name: summary_fields[name]
                for name in ("gene_symbol", *STATISTIC_COLUMNS)
            },
        ),
    )
    export_dfs = (
        by_chromosome.lines(CHROMOSOMES)
        .union(genome_wide.lines())
        .select("file_name", "line_no", *alias_columns(**fields))
        for by_chromosome, genome_wide, fields in export_specs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), export_dfs)
