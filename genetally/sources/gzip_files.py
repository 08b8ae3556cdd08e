"""Read gzip files into a DataFrame of lines using byte-range splits.

Spark's text source is unsuitable: it skips names that start with `_` or `.`, does not recognise the `.bgz`
extension, reads each file in a single task, and does not detect truncation at a block boundary.
All files use the same reader; file size only determines the number of splits.
"""

import io
import logging
import math
import re
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    isnull,
    min_by,
    raise_error,
    when,
)

from genetally.errors import NoInputError
from genetally.filesystem import FileSystem
from genetally.functions.general import alias_columns, percent_decode, string_array
from genetally.operators.joins import Lookup
from genetally.rejection import FILE_DAMAGE_REASONS
from genetally.sources.bgzf import RangeReader

log = logging.getLogger(__name__)

# Bounds on the compressed split size. The decompressed text is 10 to 50 times larger.
MIN_SPLIT_BYTES = 2**20
MAX_SPLIT_BYTES = 32 * 2**20

_BUFFER_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
_LINES_SCHEMA = "file_name STRING, piece BIGINT, line_no BIGINT, line_text STRING, lead STRING, n_fields INT, damage STRING"

# Selects lines from a split. Reading is lazy and stops after the last line the filter consumes.
LineFilter = Callable[[Iterator[bytes]], Iterator[bytes]]


@dataclass(frozen=True)
class GzipFiles:
    """Reader for gzip files under `path`. `sizes` maps each file name to its size in bytes.

    `piece_bytes` is the target split size in compressed bytes. By default it is derived from the total file
    size and the cluster's parallelism.
    """

    spark: SparkSession
    path: str
    sizes: Mapping[str, int]
    piece_bytes: int | None = None

    def lines(self, lead_fields: int = 0) -> DataFrame:
        """Read all lines, with `line_no` starting at 1 within each split (`piece`) of a file.

        `lead` holds a line's first `lead_fields` tab-separated fields and `n_fields` its total field count, so
        a multi-megabyte line can be validated without copying it. A corrupt split ends with an empty line
        that has the rejection reason in `damage`.
        """
        target_bytes = sum(self.sizes.values()) // (
            4 * self.spark.sparkContext.defaultParallelism
        )
        return self._read(
            iter,
            self.piece_bytes
            or min(max(target_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES),
            lead_fields,
        )

    def beginnings(self, line_filter: LineFilter) -> DataFrame:
        """Read the lines selected by `line_filter` from the start of each file."""
        return self._read(line_filter, max([1, *self.sizes.values()]), 0)

    def numbered_lines(self) -> DataFrame:
        """Return each line's `file_name`, file-level `line_no` and `line_text`. Corrupt input fails the query."""
        lines = self.lines()
        corruption_error = raise_error(concat_ws(" is ", "file_name", "damage"))
        validated = lines.withColumn(
            "line_text",
            when(isnull("damage"), col("line_text")).otherwise(corruption_error),
        )
        if max(self.sizes.values(), default=0) > (self.piece_bytes or MIN_SPLIT_BYTES):
            line_offsets = Lookup.stored(
                summarize_splits(lines).drop("damage"), "line-shifts"
            )
            with_offsets = line_offsets.join(
                validated, ["file_name", "piece"], spread_by="line_no"
            )
            validated = with_offsets.withColumn(
                "line_no", col("line_no") + col("shift")
            )
        return validated.select("file_name", "line_no", "line_text")

    def _read(
        self, line_filter: LineFilter, split_bytes: int, lead_fields: int
    ) -> DataFrame:
        uri, names = self._uri, list(self.sizes)
        splits_per_file = (
            max(math.ceil(size / split_bytes), 1) for size in self.sizes.values()
        )
        *first_split_ids, n_splits = accumulate(splits_per_file, initial=0)
        n_tasks_by_size = math.ceil(sum(self.sizes.values()) / split_bytes)
        n_tasks = max(
            n_tasks_by_size,
            min(n_splits, self.spark.sparkContext.defaultParallelism),
            1,
        )

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
            task_ids = (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            )
            for split_id in (
                split_id
                for task_id in task_ids
                for split_id in range(task_id, n_splits, n_tasks)
            ):
                index = bisect_right(first_split_ids, split_id) - 1
                start = (split_id - first_split_ids[index]) * split_bytes
                with io.BufferedReader(
                    file_system.open_input_file(f"{folder}/{names[index]}"),
                    _BUFFER_BYTES,
                ) as file:
                    reader = RangeReader(file, start, start + split_bytes)
                    yield from _iter_record_batches(
                        names[index], split_id, reader, line_filter, lead_fields
                    )

        def read_whole_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (row for batch in batches for row in batch.to_pylist()):
                yield from _iter_record_batches(
                    file["file_name"],
                    0,
                    RangeReader(io.BytesIO(file["content"])),
                    line_filter,
                    lead_fields,
                )

        if not self._is_seekable:
            return self._contents().mapInArrow(read_whole_files, _LINES_SCHEMA)
        return self.spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
            read_splits, _LINES_SCHEMA
        )

    def _contents(self) -> DataFrame:
        """Load file contents with Spark's `binaryFile` source, which supports files up to 2 GB."""
        if hidden := [name for name in self.sizes if name.startswith(("_", "."))]:
            raise NoInputError(
                f"neither Spark nor pyarrow can open {', '.join(hidden)} in {self.path}"
            )
        name_glob = (
            "{"
            + ",".join(
                re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) for name in self.sizes
            )
            + "}"
        )
        files = self.spark.read.load(self.path, "binaryFile", pathGlobFilter=name_glob)
        return files.select(
            percent_decode(col("_metadata.file_name")).alias("file_name"), "content"
        )

    @cached_property
    def _uri(self) -> str:
        return (
            FileSystem(self.spark, self.path)
            .uri(self.path)
            .replace("s3a://", "s3://", 1)
        )

    @cached_property
    def _is_seekable(self) -> bool:
        """Whether tasks can open the files directly, which requires a file system supported by pyarrow."""
        try:
            file_system, folder = pyarrow.fs.FileSystem.from_uri(self._uri)
            return (
                file_system.get_file_info(folder).type == pyarrow.fs.FileType.Directory
            )
        except (OSError, pa.ArrowException) as error:
            log.warning(
                "Reading each file of %s in one task, since pyarrow cannot open them: %s",
                self.path,
                error,
            )
            return False


def summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's line number offset (`shift`) and its file's most severe rejection reason (`damage`)."""
    file_window = Window.partitionBy("file_name")
    severity_rank = array_position(string_array(FILE_DAMAGE_REASONS), F.max("damage"))
    return lines.groupBy("file_name", "piece").agg(
        *alias_columns(
            shift=F.sum(count("*")).over(file_window.orderBy("piece")) - count("*"),
            damage=min_by(F.max("damage"), severity_rank).over(file_window),
        )
    )


def _iter_record_batches(
    file_name: str,
    split_id: int,
    reader: RangeReader,
    line_filter: LineFilter,
    lead_fields: int,
) -> Iterator[pa.RecordBatch]:
    """Yield numbered lines in batches limited by byte size, since a single line can be several megabytes."""
    lead_pattern = re.compile(
        rb"(?:[^\t]*\t){0,%d}[^\t]*" % (lead_fields - 1) if lead_fields else b""
    )

    def build_batch(
        texts: list[bytes], line_offset: int, rejection_reason: str | None = None
    ) -> pa.RecordBatch:
        columns = {
            "file_name": pa.repeat(file_name, len(texts)),
            "piece": pa.repeat(split_id, len(texts)),
            "line_no": pa.array(
                range(line_offset + 1, line_offset + len(texts) + 1), pa.int64()
            ),
            "line_text": pa.array(texts, pa.binary()).view(pa.string()),
            "lead": pa.array(
                [lead_pattern.match(text)[0] for text in texts], pa.binary()
            ).view(pa.string()),
            "n_fields": pa.array([text.count(b"\t") + 1 for text in texts], pa.int32()),
            "damage": pa.repeat(pa.scalar(rejection_reason, pa.string()), len(texts)),
        }
        return pa.record_batch(columns)

    lines, n_lines = line_filter(reader.lines()), 0
    while texts := _read_line_batch(lines):
        yield build_batch(texts, n_lines)
        n_lines += len(texts)
    if reader.damage:
        yield build_batch([b""], n_lines, reader.damage.value)


def _read_line_batch(lines: Iterator[bytes]) -> list[bytes]:
    batch, batch_bytes = [], 0
    for line in lines:
        batch.append(line)
        batch_bytes += sys.getsizeof(line)
        if batch_bytes >= _BATCH_BYTES:
            break
    return batch
