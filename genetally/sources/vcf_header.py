"""Parsing and validation of VCF headers.

The functions take a DataFrame of lines with columns `file_name`, `line_no` and `line_text`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    length,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from genetally.cluster import run_concurrently, materialize
from genetally.errors import HeaderError
from genetally.functions import vcf
from genetally.functions.annotation import AnnotationFormat, declared_names
from genetally.functions.general import alias_columns, expand_struct_once, string_array
from genetally.operators.joins import Lookup


def filter_selected_files(lines: DataFrame) -> DataFrame:
    """Keep the lines of files that match the name pattern, and add each file's `chrom`."""
    name = col("file_name")
    return lines.where(vcf.is_call_set_file(name)).withColumn(
        "chrom", regexp_extract(name, vcf.NAME_PATTERN, 1)
    )


def build_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per file, selected or not, with its chromosome, batch, line counts and sample count."""
    name = col("file_name")
    line = col("line_text")
    aggregations = {
        "n_header_lines": count_if(line.startswith("#")),
        "n_data_lines": count_if(vcf.is_data_line(line)),
        "n_samples": _first_matching_value(
            line.startswith(vcf.COLUMN_HEADER), size(vcf.sample_fields(line))
        ).cast("long"),
    }
    file_metadata = alias_columns(
        selected=vcf.is_call_set_file(name),
        chrom=vcf.file_chrom(name),
        batch_label=vcf.file_batch(name),
    )
    return (
        lines.groupBy(name)
        .agg(*alias_columns(**aggregations))
        .select(name, *file_metadata, *aggregations)
    )


def parse_declarations(lines: DataFrame) -> DataFrame:
    """Parse the INFO, FORMAT and FILTER declarations into one row each."""
    line = col("line_text")
    return lines.where(vcf.is_declaration(line)).select(
        "file_name", "line_no", expand_struct_once(vcf.parse_declaration(line))
    )


def parse_annotation_declarations(lines: DataFrame) -> DataFrame:
    return parse_declarations(lines).where(
        (col("section") == "info") & (col("field_id") == vcf.ANNOTATION_KEY)
    )


def get_annotation_descriptions(lines: DataFrame) -> DataFrame:
    """Return one row per file with the `description` of its first annotation declaration, or null if it has none."""
    first_description = min_by("description", "line_no").alias("description")
    descriptions = (
        parse_annotation_declarations(lines).groupBy("file_name").agg(first_description)
    )
    return lines.select("file_name").distinct().join(descriptions, "file_name", "left")


def filter_header_files(df: DataFrame) -> DataFrame:
    """Keep the rows of candidate header files. The substring filter allows predicate pushdown."""
    name = col("file_name")
    is_header_file = (vcf.file_chrom(name) == vcf.HEADER_CHROM) & (
        vcf.file_batch(name) == vcf.HEADER_BATCH
    )
    return df.where(
        name.contains(f"c{vcf.HEADER_CHROM}_b{vcf.HEADER_BATCH}") & is_header_file
    )


def get_header_description(lines: DataFrame) -> DataFrame:
    """Return the first header file's row from `get_annotation_descriptions`, which applies to all files."""
    return (
        get_annotation_descriptions(filter_header_files(lines))
        .orderBy("file_name")
        .limit(1)
    )


def annotation_format(descriptions: DataFrame) -> AnnotationFormat:
    """Parse the annotation format from the first row's `description`."""
    first_row = descriptions.first()
    if first_row is None:
        raise HeaderError(
            f"there is no header file that is intact and declares the INFO field {vcf.ANNOTATION_KEY!r}"
        )
    return AnnotationFormat.from_description(first_row.description)


def column_headers(lines: DataFrame) -> Lookup:
    """Parse each selected file's first `#CHROM` line into `n_columns`, `samples` and `roster`.

    `roster` is a 64-bit hash of the sample list. A chromosome's files normally share the same
    list, so it is exploded and stored once rather than per file.
    """
    header = col("header")
    headers = (
        filter_selected_files(
            lines.where(col("line_text").startswith(vcf.COLUMN_HEADER))
        )
        .groupBy("file_name", "chrom")
        .agg(min_by("line_text", "line_no").alias("header"))
        .withColumns(
            {
                "n_columns": vcf.field_count(vcf.split_line(header)),
                "samples": vcf.sample_fields(header),
            }
        )
        .withColumn("roster", xxhash64("samples"))
    )
    return Lookup.stored(headers.drop("header"), "vcf-headers")


def sample_columns(headers: Lookup) -> Lookup:
    """Explode the distinct sample lists from `column_headers` into a `columns` table.

    `is_first` is false for duplicate ids within a list, since only an id's first column is counted.
    """
    col_pos = col("col_pos")
    columns = (
        headers.table.dropDuplicates(["chrom", "roster"])
        .select("chrom", "roster", posexplode_outer("samples").alias("col_pos", "s"))
        .withColumn("col_pos", col_pos.cast("long"))
        .withColumn(
            "is_first",
            col_pos == F.min(col_pos).over(Window.partitionBy("chrom", "roster", "s")),
        )
    )
    return Lookup.stored(columns, "sample-columns")


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Report how each selected file's header differs from the expected header.

    `format_matches` compares its annotation format with the header file's. `n_columns_differ`
    compares its samples with those of its chromosome's lowest-numbered batch.
    """
    descriptions, headers = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            filter_selected_files(get_annotation_descriptions(lines)), "vcf-formats"
        ),
        lambda: column_headers(lines),
    )
    expected_format = annotation_format(
        filter_header_files(descriptions).orderBy("file_name")
    )
    files = descriptions.join(
        headers.table.select("file_name", "samples"), "file_name", "left"
    )
    samples = coalesce("samples", array())
    batch = regexp_replace(vcf.file_batch(col("file_name")), "^0+", "")
    baselines = files.groupBy("chrom").agg(
        min_by(samples, struct(length(batch), batch, "file_name")).alias("base")
    )
    mismatches = array_remove(
        zip_with(samples, "base", lambda actual, expected: actual.eqNullSafe(expected)),
        True,
    )
    field_names = declared_names(col("description"))
    drift_metrics = alias_columns(
        n_fields=array_size(field_names),
        format_matches=field_names.eqNullSafe(string_array(expected_format.names)),
        n_columns_differ=size(mismatches).cast("long"),
    )
    files_with_baseline = Lookup.stored(baselines, "base-lists").join(
        files, ["chrom"], spread_by="file_name"
    )
    return files_with_baseline.select("file_name", "chrom", *drift_metrics)


def _first_matching_value(condition: Column, value: Column) -> Column:
    """Return an aggregate that takes `value` from a file's first line matching `condition`."""
    return min_by(when(condition, value), when(condition, col("line_no")))
