"""Exports for external tools: one BGZF file per scope, with a stable file name.

A scope is a chromosome or the whole genome. Text is compressed in parallel before the shuffle, then range
partitioned, sorted and written as part files. The parts are concatenated into a staging file that is renamed
atomically, so the published path always holds a complete export.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    substring,
)

from genetally.cluster import materialize
from genetally.functions.general import alias_columns, string_array
from genetally.sources import bgzf
from genetally.sources.gzip_files import GzipFiles
from genetally.sources.store import UNPARTITIONED, OutputFolder

_FILE_ORDER = ("scope", "is_end", "position")


class PublishedExport(OutputFolder):
    """An export to `folder`, named like `<stem>_c7.tsv.bgz` or `<stem>_allchr.tsv.bgz`.

    Completion markers are stored under `path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        upstream: OutputFolder | None,
        folder: str,
        stem: str,
    ):
        super().__init__(spark, path, upstream)
        self.folder = folder
        self._stem = stem

    def file_name(self, scope: str = UNPARTITIONED[0]) -> str:
        return f"{self._stem}_{'allchr' if scope in UNPARTITIONED else f'c{scope}'}.tsv.bgz"

    def pending(
        self, chromosomes: Iterable[str], *, overwrite: bool = False
    ) -> list[str]:
        """Return the chromosomes that need writing, including those whose published file is missing."""
        chromosomes, existing_files = list(chromosomes), set(
            self._files.names_in(self.folder)
        )
        outdated = super().pending(chromosomes, overwrite=overwrite)
        return [
            chrom
            for chrom in chromosomes
            if chrom in outdated or self.file_name(chrom) not in existing_files
        ]

    def publish(self, df: DataFrame, scopes: Sequence[str] = UNPARTITIONED) -> None:
        """Write one file per `scope` with its newline-terminated `text` values, ordered by `position`."""
        data_blocks = df.select(
            "scope",
            "position",
            _compress_column("text").alias("blocks"),
            lit(False).alias("is_end"),
        )
        eof_columns = alias_columns(
            scope=explode(string_array(scopes)),
            blocks=lit(bgzf.EOF_BLOCK),
            is_end=lit(True),
        )
        eof_blocks = self.spark.range(1, numPartitions=1).select(*eof_columns)
        # The text writer appends a separator to every value. Every block ends in a zero byte, so strip it here
        # and let the separator restore it.
        value = substring("blocks", 1, length("blocks") - 1).cast("string")
        with self.new_version(scopes) as version_path:
            staging = self._files.make_folder(f"{version_path}/drafts")
            # Range partitioning samples in a separate pass. Materialize to avoid building and compressing twice.
            all_blocks = materialize(
                data_blocks.unionByName(eof_blocks, allowMissingColumns=True),
                "export-blocks",
            )
            (
                all_blocks.repartitionByRange(*_FILE_ORDER)
                .sortWithinPartitions(*_FILE_ORDER)
                .select("scope", value)
                .write.partitionBy("scope")
                .options(maxRecordsPerFile=0)
                .text(f"{staging.location}/parts", compression="none", lineSep="\0")
            )
            for scope in scopes:
                staged_file = self._joined(f"{staging.location}/parts/scope={scope}")
                self._files.publish(
                    staged_file, f"{self.folder}/{self.file_name(scope)}"
                )
            staging.remove()

    def lines(
        self, scopes: Sequence[str] = UNPARTITIONED, *, piece_bytes: int | None = None
    ) -> DataFrame:
        """Read the published lines with their `scope`, `file_name` and `line_no`.

        A rerun replaces the files, so materialize the result if it is needed afterwards.
        """
        self._require(scopes)
        names = [self.file_name(scope) for scope in scopes]
        sizes = self._files.file_sizes(self.folder)
        files = GzipFiles(
            self.spark, self.folder, {name: sizes[name] for name in names}, piece_bytes
        )
        scope_by_file = map_from_arrays(string_array(names), string_array(scopes))
        return files.numbered_lines().withColumn(
            "scope", scope_by_file[col("file_name")]
        )

    def _joined(self, folder: str) -> str:
        """Concatenate a folder's `part-<partition id>-...` files in order and return the resulting path."""
        names = [
            name for name in self._files.names_in(folder) if name.startswith("part-")
        ]
        names.sort(key=lambda name: int(name.split("-")[1]))
        if len(names) == 1:
            return f"{folder}/{names[0]}"
        self._files.join([f"{folder}/{name}" for name in names], f"{folder}/joined")
        return f"{folder}/joined"


def _compress_column(column_name: str) -> Column:
    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bgzf.compress_blocks(line.as_py() + b"\n") for line in texts], pa.binary()
        )

    return arrow_udf(compress, "BINARY")(col(column_name).cast("binary"))
