"""Formatting and parsing of the TSV exports, each of which has a single header line.

Counts with per-chromosome sample lists produce one file per chromosome. Counts with a shared sample list
produce one genome-wide file. Genes are sorted by symbol, then chromosome.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    nullif,
    octet_length,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from genetally.cluster import repartition_by_keys
from genetally.functions.general import (
    substring_after,
    alias_columns,
    percent_decode,
    string_array,
)
from genetally.genome import CHROMOSOMES, GENE_KEY
from genetally.operators.cohort import Cohort
from genetally.operators.counts import GeneCounts
from genetally.operators.joins import Lookup
from genetally.operators.matrix import SampleBlocks
from genetally.operators.summary import summarize_genes
from genetally.sources.store import UNPARTITIONED

_SUMMARY_TYPES = {
    **dict.fromkeys(GENE_KEY, "string"),
    **dict.fromkeys(["no_lofs", "obs_het_lof", "obs_hom_lof", "defined"], "bigint"),
    **dict.fromkeys(["p", "exp_hom_lof", "oe"], "double"),
    "n_variants": "bigint",
}
_NULL_VALUE = "NA"
_MATRIX_INDEX_HEADER = "gene_symbol"

# These characters are percent-encoded in gene symbols and sample ids, so fields never need quoting.
_RESERVED_CHARS = "%#\t\r\n\0"


def summary_text(
    counts: GeneCounts, chromosomes: Sequence[str] = CHROMOSOMES
) -> DataFrame:
    """Format the gene statistics for `PublishedExport.publish`.

    A file has only one short line per gene, so its whole text is returned in a single row.
    """
    summary = summarize_genes(counts.on(chromosomes))
    fields = (
        _encode_symbol(_NULL_VALUE) if name == "gene_symbol" else col(name)
        for name in _SUMMARY_TYPES
    )
    line = array_join(
        array(*(field.cast("string") for field in fields)), "\t", _NULL_VALUE
    )
    headers = _exported_sample_lists(counts.samples, chromosomes).withColumn(
        "line", lit("\t".join(_SUMMARY_TYPES))
    )
    lines = summary.select(*GENE_KEY, line.alias("line")).unionByName(
        headers, allowMissingColumns=True
    )
    text = array_join(
        sort_array(collect_list(struct(_line_sort_key(), "line")))["line"], "\n"
    )
    return lines.groupBy(_scope(counts.samples)).agg(
        *alias_columns(position=lit(0), text=text)
    )


def format_matrix(
    counts: GeneCounts, chromosomes: Sequence[str] = CHROMOSOMES
) -> DataFrame:
    """Format the 0/1/2 matrix for `PublishedExport.publish`: a header of sample ids, then one line per gene.

    Each line is a separate row, so multiple tasks can assemble and compress one file in parallel.
    """
    counts = counts.on(chromosomes)
    sample_blocks = SampleBlocks(counts.samples)
    segments = sample_blocks.digit_runs(counts).unionByName(
        _format_header_blocks(sample_blocks, chromosomes), allowMissingColumns=True
    )
    label = coalesce(_encode_symbol(_MATRIX_INDEX_HEADER), lit(_MATRIX_INDEX_HEADER))
    text = concat(
        label, array_join(sort_array(collect_list(struct("block", "text")))["text"], "")
    )
    lines = (
        repartition_by_keys(segments, *GENE_KEY)
        .groupBy(*GENE_KEY)
        .agg(text.alias("text"))
    )
    return lines.select(_scope(counts.samples), _line_sort_key(), "text")


def parse_summary_fields(line: Column) -> dict[str, Column]:
    """Parse a summary data line into typed columns."""
    fields = split(line, "\t")
    raw_fields = {
        name: nullif(get(fields, index), lit(_NULL_VALUE))
        for index, name in enumerate(_SUMMARY_TYPES)
    }
    typed_fields = {
        name: text.cast(_SUMMARY_TYPES[name]) for name, text in raw_fields.items()
    }
    return typed_fields | {"gene_symbol": percent_decode(raw_fields["gene_symbol"])}


def parse_matrix_fields(line: Column) -> dict[str, Column]:
    """Split a matrix line into `gene_symbol` and `gt_line`, which holds the remaining fields."""
    gt_line = coalesce(substring_after(line, "\t"), lit(""))
    return {
        "gene_symbol": percent_decode(substring_index(line, "\t", 1)),
        "gt_line": gt_line,
    }


def parse_summary(lines: DataFrame) -> DataFrame:
    return lines.where(col("line_no") > 1).select(
        *alias_columns(**parse_summary_fields(col("line_text")))
    )


def parse_matrix(lines: DataFrame, genes: DataFrame | None = None) -> DataFrame:
    """Parse matrix lines into `chrom`, `gene_symbol`, `n_samples` and `gt_line`, skipping headers.

    A genome-wide file has no chromosome column, so it requires the `genes` it was written from. Only that
    list is sorted to recover each line's chromosome, which avoids shuffling the lines.
    """
    if genes is None:
        lines_with_chrom = lines.where(col("line_no") > 1).withColumnRenamed(
            "scope", "chrom"
        )
    else:
        file_window = Window.partitionBy("scope").orderBy(_line_sort_key())
        numbered_genes = genes.withColumn("scope", lit(UNPARTITIONED[0])).withColumn(
            "line_no", row_number().over(file_window) + 1
        )
        chrom_lookup = Lookup.stored(
            numbered_genes.select("chrom", "line_no"), "gene-lines"
        )
        lines_with_chrom = chrom_lookup.join(lines, ["line_no"], spread_by="scope")
    rows = lines_with_chrom.select(
        "chrom", *alias_columns(**parse_matrix_fields(col("line_text")))
    )
    return rows.select(
        *GENE_KEY, ceil(octet_length("gt_line") / 2).alias("n_samples"), "gt_line"
    )


def _scope(samples: Cohort) -> Column:
    return (col("chrom") if samples.list_key else lit(UNPARTITIONED[0])).alias("scope")


def _line_sort_key() -> Column:
    """Return the sort key for lines within a file. The header has a null symbol, so it sorts first."""
    return struct("gene_symbol", "chrom").alias("position")


def _exported_sample_lists(samples: Cohort, chromosomes: Sequence[str]) -> DataFrame:
    """Return one row per exported sample list, even if it has no genes or samples."""
    one_row = samples.columns.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        one_row.withColumn("chrom", explode(string_array(chromosomes)))
        if samples.list_key
        else one_row
    )


def _format_header_blocks(
    sample_blocks: SampleBlocks, chromosomes: Sequence[str]
) -> DataFrame:
    """Build the header `text` for each block by concatenating its tab-prefixed sample ids."""
    text = array_join(
        transform("members", lambda sample: concat(lit("\t"), _encoded(sample))), ""
    )
    segments = sample_blocks.blocks.withColumn("text", text).drop("members")
    return segments.unionByName(
        _exported_sample_lists(sample_blocks.samples, chromosomes),
        allowMissingColumns=True,
    )


def _encoded(text: Column) -> Column:
    for character in _RESERVED_CHARS:
        text = replace(text, lit(character), lit(f"%{ord(character):02X}"))
    return text


def _encode_symbol(reserved_word: str) -> Column:
    """Percent-encode the gene symbol, escaping its first character if the symbol equals `reserved_word`."""
    symbol = col("gene_symbol")
    escaped_word = f"%{ord(reserved_word[0]):02X}{reserved_word[1:]}"
    return when(symbol == reserved_word, escaped_word).otherwise(_encoded(symbol))
