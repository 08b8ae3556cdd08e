"""Reader for a delivery folder of gzip-compressed VCF files, selected by file name pattern.

Files are validated on read. A corrupt file is quarantined in full, so a truncated transfer cannot silently
drop variants. Lines are filtered in the task that decompresses them, before being passed downstream.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct, when

from genetally.cluster import collect_bounded, run_concurrently, materialize
from genetally.errors import HeaderError, NoInputError
from genetally.filesystem import FileSystem
from genetally.functions import vcf
from genetally.functions.annotation import AnnotationFormat
from genetally.functions.general import alias_columns, percent_decode
from genetally.genome import CHROMOSOMES
from genetally.operators.joins import Lookup
from genetally.sources import vcf_header, vcf_records
from genetally.sources.gzip_files import GzipFiles, summarize_splits

_COLUMN_HEADER = vcf.COLUMN_HEADER.encode()

# Parquet's defaults assume small rows. These options prevent megabyte-sized lines from inflating a row group.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 32,
}


class VcfFile(NamedTuple):
    name: str
    size: int
    chrom: str
    batch: str


@dataclass(frozen=True)
class ScanResult:
    """The filtered `lines` of intact files, and a `damaged` mapping of corrupt file names to rejection reasons."""

    lines: DataFrame
    damaged: Mapping[str, str]

    def intact(self, headers: Lookup) -> Lookup:
        """Filter out the column headers of corrupt files, whose samples must not be counted."""
        return (
            Lookup.of(headers.table.where(~col("file_name").isin(*self.damaged)))
            if self.damaged
            else headers
        )

    def rejected(self) -> DataFrame:
        """Return a quarantine row for each rejected line, plus a file-level row for each corrupt file."""
        rejected_lines = vcf_records.select_rejected_lines(self.lines)
        if not self.damaged:
            return rejected_lines
        corrupt_files = rejected_lines.sparkSession.createDataFrame(
            self.damaged.items(), "file_name STRING, reason STRING"
        )
        files_with_chrom = corrupt_files.withColumn(
            "chrom", vcf.file_chrom(col("file_name"))
        )
        return rejected_lines.unionByName(files_with_chrom, allowMissingColumns=True)


@dataclass(frozen=True)
class VcfFolder:
    """A selection of VCF `files` in the folder at `path`. `piece_bytes` is passed to `GzipFiles`."""

    spark: SparkSession
    path: str
    files: Sequence[VcfFile]
    piece_bytes: int | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, *, piece_bytes: int | None = None
    ) -> "VcfFolder":
        """List all files that match the name pattern, including hidden files."""
        file_system = FileSystem(spark, path)
        if not file_system.exists(path):
            raise NoInputError(f"{path} does not exist")
        file_sizes = sorted(file_system.file_sizes(path).items())
        files = [
            VcfFile(name, size, *parts)
            for name, size in file_sizes
            if (parts := vcf.parse_file_name(name))
        ]
        return cls(spark, path, files, piece_bytes)

    @property
    def chromosomes(self) -> list[str]:
        present = {file.chrom for file in self.files}
        return [chrom for chrom in CHROMOSOMES if chrom in present]

    def only(
        self, chromosomes: Collection[str] = CHROMOSOMES, batch_prefix: str = ""
    ) -> "VcfFolder":
        """Select the files for `chromosomes` whose batch number starts with `batch_prefix`."""
        return self.where(
            lambda file: file.chrom in chromosomes
            and file.batch.startswith(batch_prefix)
        )

    def where(self, predicate: Callable[[VcfFile], bool]) -> "VcfFolder":
        return replace(self, files=[file for file in self.files if predicate(file)])

    def annotation_format(self, header_file: str | None = None) -> AnnotationFormat:
        """Read the annotation format from `header_file`, defaulting to the first intact file of the header batch."""
        if header_file is None:
            candidates = self.where(
                lambda file: (file.chrom, file.batch)
                == (vcf.HEADER_CHROM, vcf.HEADER_BATCH)
            )
            if not candidates.files:
                raise HeaderError(
                    f"{self.path} has no batch {vcf.HEADER_BATCH} of chromosome {vcf.HEADER_CHROM}"
                )
        else:
            candidates = self.where(lambda file: file.name == header_file)
        line = col("line_text")
        declaration = when(vcf.is_declaration(line), vcf.parse_declaration(line))
        is_annotation = (declaration["section"] == "info") & (
            declaration["field_id"] == vcf.ANNOTATION_KEY
        )
        first_description = min_by(
            declaration["description"], when(is_annotation, struct("piece", "line_no"))
        )
        files = (
            candidates._gzip()
            .lines()
            .groupBy("file_name")
            .agg(*alias_columns(description=first_description, damage=F.max("damage")))
        )
        return vcf_header.annotation_format(
            files.where(isnull("damage")).orderBy("file_name")
        )

    def column_headers(self) -> Lookup:
        """Return the files' `vcf_header.column_headers`, reading each file only up to its `#CHROM` line."""
        return vcf_header.column_headers(self._gzip().beginnings(_find_column_header))

    def scan(self, parse: Callable[[DataFrame], DataFrame], keep: Column) -> ScanResult:
        """Read the files in a single pass and return the parsed lines that satisfy `keep`.

        `parse` receives `chrom` and the columns of `GzipFiles.lines`, and must return one row per input row.
        A task cannot know how many lines precede its split, so filtered-out lines leave a placeholder row
        in the scratch table. File-level line numbers are computed from that table afterwards.
        """
        metadata_cols = ["file_name", "piece", "line_no", "damage"]
        lines = self._gzip().lines(len(vcf.FIXED_COLUMNS))
        parsed = parse(lines.withColumn("chrom", vcf.file_chrom(col("file_name"))))
        payload = when(keep, struct(*parsed.drop(*metadata_cols).columns)).alias("kept")
        staged = materialize(
            parsed.select(*metadata_cols, payload),
            "vcf-scan",
            **_WIDE_ROW_PARQUET_OPTIONS,
        )

        splits = materialize(summarize_splits(staged), "vcf-pieces")
        line_offsets, corrupt_files = run_concurrently(
            self.spark,
            lambda: Lookup.of(splits.where(isnull("damage")).drop("damage")),
            lambda: collect_bounded(
                splits.select("file_name", "damage").dropna().distinct(),
                len(self.files),
                "files",
            ),
        )
        filtered_lines = line_offsets.join(
            staged.where(isnotnull("kept")),
            metadata_cols[:2],
            spread_by="line_no",
            stored=True,
        )
        numbered_lines = filtered_lines.select(
            "file_name", (col("line_no") + col("shift")).alias("line_no"), "kept.*"
        )
        return ScanResult(numbered_lines, dict(corrupt_files))

    def _gzip(self) -> GzipFiles:
        return GzipFiles(
            self.spark,
            self.path,
            {file.name: file.size for file in self.files},
            self.piece_bytes,
        )


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream the `file_name` of each file that arrives in a folder, without opening it. Skips `hidden` files."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files = spark.readStream.load(
        path, "binaryFile", schema, maxFilesPerTrigger=files_per_batch
    )
    return files.select(percent_decode(col("_metadata.file_name")).alias("file_name"))


def hidden(file: VcfFile) -> bool:
    """Return whether Spark's file sources may skip the file."""
    return file.name.startswith(("_", ".")) or not file.size


def _find_column_header(lines: Iterator[bytes]) -> Iterator[bytes]:
    return islice((line for line in lines if line.startswith(_COLUMN_HEADER)), 1)
