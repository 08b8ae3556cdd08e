"""Schemas and readers for a study folder, which stores each table as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genetally.cluster import collect_bounded, run_concurrently
from genetally.errors import HeaderError
from genetally.functions.annotation import AnnotationFormat
from genetally.functions.consequence import AnnotationRules
from genetally.functions.vcf import ANNOTATION_KEY

SCHEMAS = {
    "variant_records": (
        "variant_id BIGINT, chrom STRING, batch_no INT, pos INT, alleles ARRAY<STRING>, qual DOUBLE, "
        "filters ARRAY<STRING>, info_qd DOUBLE, info_mq DOUBLE, info_vep ARRAY<STRING>, annotated_at TIMESTAMP"
    ),
    "genotype_calls": "variant_id BIGINT, s STRING, gt STRING, dp INT, gq INT, called_at TIMESTAMP",
    "sample_columns": "chrom STRING, col_pos BIGINT, s STRING",
    "sample_traits": "s STRING, sex STRING, age_years INT, centre STRING, is_case BOOLEAN",
    "info_header": "field_id STRING, value_count STRING, value_type STRING, description STRING",
    "consequence_ranks": "term STRING, severity_rank INT",
    "vcf_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "vcf_files": "file_name STRING, landed_at TIMESTAMP, content BINARY",
}

# Ranks are embedded in the query plan as a literal. The entire Sequence Ontology has fewer than 3,000 terms.
MAX_RANKED_TERMS = 10_000

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
STREAM_BATCH_BYTES = 128 * 2**30


def collect_severity_ranks(ranks: DataFrame) -> dict[str, int]:
    """Collect a mapping from `term` to `severity_rank`, most severe first."""
    rows = collect_bounded(
        ranks.select("severity_rank", "term"),
        MAX_RANKED_TERMS,
        "ranked consequence terms",
    )
    return {term: rank for rank, term in sorted(rows)}


class Study:
    """Lazily loaded tables of a single study.

    Calls are sparse: a listed sample without a row for a variant is treated as a confident `0/0` call.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. The glob braces allow either a single file or a growing folder."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", STREAM_BATCH_BYTES
        )
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    @cached_property
    def variants(self) -> DataFrame:
        return self.table("variant_records")

    @cached_property
    def calls(self) -> DataFrame:
        return self.table("genotype_calls")

    @cached_property
    def columns(self) -> DataFrame:
        return self.table("sample_columns")

    @cached_property
    def traits(self) -> DataFrame:
        return self.table("sample_traits")

    @cached_property
    def vcf_lines(self) -> DataFrame:
        return self.table("vcf_lines")

    @cached_property
    def ranks(self) -> dict[str, int]:
        return collect_severity_ranks(self.table("consequence_ranks"))

    @cached_property
    def format(self) -> AnnotationFormat:
        declaration = (
            self.table("info_header").where(col("field_id") == ANNOTATION_KEY).first()
        )
        if declaration is None:
            raise HeaderError(f"info_header does not declare {ANNOTATION_KEY!r}")
        return AnnotationFormat.from_description(declaration.description)

    @cached_property
    def rules(self) -> AnnotationRules:
        return AnnotationRules(
            *run_concurrently(self.spark, lambda: self.format, lambda: self.ranks)
        )
