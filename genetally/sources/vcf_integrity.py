"""Integrity checks for compressed VCF files before import."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from genetally.functions import vcf
from genetally.sources.bgzf import RangeReader

INTACT = "intact"

_COUNT_FIELDS = dict.fromkeys(
    ["n_header_lines", "n_data_lines", "n_samples"], pa.int64()
)
_FILE_FIELDS = {
    "file_name": pa.string(),
    "n_bytes": pa.int64(),
    "status": pa.string(),
    "packing": pa.string(),
}
_REPORT_SCHEMA = pa.schema(_FILE_FIELDS | _COUNT_FIELDS)


def file_integrity(files: DataFrame) -> DataFrame:
    """Report each selected file's `chrom`, `n_bytes` and `status`, given its `file_name` and `content`.

    The status is `intact` or one of `FILE_DAMAGE_REASONS`, matching what an import would detect. Intact files
    also report their `packing` (`bgzf`, `gzip` or `mixed`), header and data line counts, and the sample count
    of the first `#CHROM` line. The text is streamed, and file content is never shuffled.
    """

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _inspect_file(name.as_py(), content.as_py())
                for name, content in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    name = col("file_name")
    reports = (
        files.where(vcf.is_call_set_file(name))
        .select(name, "content")
        .mapInArrow(inspect_batches, from_arrow_schema(_REPORT_SCHEMA))
    )
    return reports.select(
        name, vcf.file_chrom(name).alias("chrom"), *_REPORT_SCHEMA.names[1:]
    )


def _inspect_file(name: str, content: bytes) -> dict:
    reader = RangeReader(io.BytesIO(content))
    counts = {"n_header_lines": 0, "n_data_lines": 0}
    for line in filter(None, reader.lines()):
        counts["n_header_lines" if line.startswith(b"#") else "n_data_lines"] += 1
        if line.startswith(vcf.COLUMN_HEADER.encode()):
            counts.setdefault(
                "n_samples", max(line.count(b"\t") + 1 - len(vcf.FIXED_COLUMNS), 0)
            )
    metadata = {"file_name": name, "n_bytes": len(content)}
    if reader.damage:
        return metadata | {"status": reader.damage.value}
    compression = (
        "bgzf" if all(reader.kinds) else "mixed" if any(reader.kinds) else "gzip"
    )
    return metadata | {"status": INTACT, "packing": compression} | counts
