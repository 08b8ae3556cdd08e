"""Versioned output folders whose data becomes visible only once it is committed.

Every write goes to a new version folder and commits by publishing a completion marker that lists the
chromosomes it covers::

    <output>/00000001-3f2a9c1e/<part>/chrom=7/part-....parquet
    <output>/00000001-3f2a9c1e/_COMPLETE.json

A chromosome's data consists of its latest overwrite plus any later appends. As a result, an interrupted job
exposes no partial output, a failed overwrite leaves the previous result readable, a chromosome can be replaced
without affecting the others, and a single Spark job can write many chromosomes. Data from earlier runs is never
deleted; `superseded` and `incomplete` list the candidates for cleanup.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from genetally.cluster import run_concurrently
from genetally.errors import IncompleteOutputError
from genetally.filesystem import FileSystem, OwnFolder
from genetally.genome import on_chromosomes

log = logging.getLogger(__name__)

# The scope of an output that is written and replaced as a whole rather than by chromosome.
UNPARTITIONED = ("all",)

_COMPLETION_MARKER = "_COMPLETE.json"


@dataclass(frozen=True)
class Version:
    """A single write. `made_from` maps chromosomes to upstream versions; `notes` holds writer-defined metadata."""

    name: str
    chromosomes: Sequence[str]
    made_from: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    appends: bool = False


class OutputFolder:
    """A versioned output in any file format, optionally derived from an `upstream` output."""

    def __init__(
        self, spark: SparkSession, path: str, upstream: "OutputFolder | None" = None
    ):
        self.spark = spark
        self.path = path
        self.upstream = upstream
        self._files = FileSystem(spark, path)
        self._known: dict[str, Version] = {}
        self._own_folders: dict[str, OwnFolder] = {}

    def histories(self) -> dict[str, list[Version]]:
        """Return the committed versions that make up each written chromosome's current data, oldest first."""
        histories = defaultdict(list)
        for version in self._complete_versions():
            for chrom in version.chromosomes:
                if not version.appends:
                    histories[chrom].clear()
                histories[chrom].append(version)
        return dict(histories)

    def current(self) -> dict[str, Version]:
        """Return the latest committed version of each chromosome that has one."""
        return {chrom: history[-1] for chrom, history in self.histories().items()}

    def noted(self, key: str) -> dict[str, Any]:
        """Return the latest `notes` value for `key` per chromosome, where its active versions have one."""
        histories = self.histories().items()
        return {
            chrom: version.notes[key]
            for chrom, history in histories
            for version in history
            if key in version.notes
        }

    def pending(
        self, chromosomes: Iterable[str], *, overwrite: bool = False
    ) -> list[str]:
        """Return the chromosomes that need writing because they are uncommitted or their upstream has changed."""
        current = self.current()
        upstream = self._upstream_names()
        return [
            chrom
            for chrom in chromosomes
            if overwrite
            or chrom not in current
            or current[chrom].made_from.get(chrom) != upstream.get(chrom)
        ]

    def location(self, chrom: str = UNPARTITIONED[0]) -> str:
        """Return the path of a chromosome's latest version."""
        return f"{self.path}/{self._require([chrom])[chrom][-1].name}"

    def superseded(self) -> list[str]:
        """List the committed version folders that are no longer used by any chromosome."""
        return [f"{self.path}/{name}" for name in self._superseded_names()]

    def incomplete(self) -> list[str]:
        """List the folders without a completion marker, which belong to running or killed jobs."""
        committed = {version.name for version in self._complete_versions()}
        return [
            f"{self.path}/{name}"
            for name in self._files.names_in(self.path)
            if name not in committed
        ]

    @contextmanager
    def new_version(
        self,
        chromosomes: Sequence[str] = UNPARTITIONED,
        *,
        appends: bool = False,
        **notes: Any,
    ) -> Iterator[str]:
        """Yield an empty version folder to write to. Commit it on success, or remove it if the block raises."""
        committed = self._complete_versions()
        version_number = (
            int(committed[-1].name.partition("-")[0]) + 1 if committed else 1
        )
        upstream_versions = {
            chrom: name
            for chrom, name in self._upstream_names().items()
            if chrom in chromosomes
        }
        version = Version(
            f"{version_number:08d}-{uuid.uuid4().hex[:8]}",
            list(chromosomes),
            upstream_versions,
            notes,
            appends,
        )
        folder = f"{self.path}/{version.name}"
        self._own_folders[version.name] = self._files.make_folder(folder)
        try:
            yield folder
        except BaseException:
            self._own_folders.pop(version.name).remove()
            raise
        self._files.publish_text(
            f"{folder}/{_COMPLETION_MARKER}", json.dumps(vars(version))
        )
        log.info("Completed %s", folder)

    def discard_own_superseded(self, keep: int = 2) -> None:
        """Delete superseded versions written by this instance, retaining the latest `keep`.

        This prevents a stream from accumulating one version per batch while letting active readers finish.
        """
        owned_names = [
            name for name in self._superseded_names() if name in self._own_folders
        ]
        for name in owned_names[: max(len(owned_names) - keep, 0)]:
            self._own_folders.pop(name).remove()

    def _complete_versions(self) -> list[Version]:
        """Return the committed versions, oldest first. Markers are immutable, so each is read once and cached."""
        names = self._files.names_in(self.path)
        for name in names:
            marker = f"{self.path}/{name}/{_COMPLETION_MARKER}"
            if name not in self._known and self._files.exists(marker):
                self._known[name] = Version(**json.loads(self._files.read_text(marker)))
        return [self._known[name] for name in names if name in self._known]

    def _superseded_names(self) -> list[str]:
        in_use = {
            version.name for history in self.histories().values() for version in history
        }
        return [
            version.name
            for version in self._complete_versions()
            if version.name not in in_use
        ]

    def _upstream_names(self) -> dict[str, str]:
        """Return the upstream version name per chromosome. An unpartitioned output depends on all of them."""
        names = (
            {chrom: version.name for chrom, version in self.upstream.current().items()}
            if self.upstream
            else {}
        )
        return names | dict.fromkeys(
            UNPARTITIONED, " ".join(sorted(set(names.values())))
        )

    def _require(self, chromosomes: Sequence[str]) -> dict[str, list[Version]]:
        histories = self.histories()
        missing = [chrom for chrom in chromosomes if chrom not in histories]
        if missing or not chromosomes:
            raise IncompleteOutputError(
                f"{self.path} is absent or incomplete for: {', '.join(missing or UNPARTITIONED)}"
            )
        return {chrom: histories[chrom] for chrom in chromosomes}


class StoredTable(OutputFolder):
    """An output of one or more named Parquet datasets (parts) that are committed together."""

    def write(
        self,
        parts: Mapping[str, DataFrame],
        chromosomes: Sequence[str] = UNPARTITIONED,
        *,
        by_chrom: bool = True,
        appends: bool = False,
        alongside: Sequence[Callable[[], Any]] = (),
        **notes: Any,
    ) -> None:
        """Overwrite the data for `chromosomes`, or append to it if `appends` is set.

        With `by_chrom`, overwrites are partitioned by chromosome. The jobs in `alongside` run concurrently with
        the writes, and the version is committed only if they succeed.
        """

        def write_part(df: DataFrame, path: str) -> None:
            # Rebalancing writes a small chromosome to one file and splits a large one across many tasks.
            if by_chrom and not appends and "chrom" in df.columns:
                df.hint("rebalance", "chrom").write.partitionBy("chrom").parquet(path)
            else:
                df.hint("rebalance").write.parquet(path)

        schemas = {
            name: df.schema.toNullable().jsonValue() for name, df in parts.items()
        }
        with self.new_version(
            chromosomes, appends=appends, **(notes | {"schemas": schemas})
        ) as folder:
            writes = (
                partial(write_part, df, f"{folder}/{name}")
                for name, df in parts.items()
            )
            run_concurrently(self.spark, *writes, *alongside)

    def has_part(self, part: str, chromosomes: Sequence[str] = UNPARTITIONED) -> bool:
        return any(
            part in history[0].notes["schemas"]
            for history in self._require(chromosomes).values()
        )

    def was_appended_to(self, chromosomes: Sequence[str] = UNPARTITIONED) -> bool:
        return any(len(history) > 1 for history in self._require(chromosomes).values())

    def read(self, part: str, chromosomes: Sequence[str] = UNPARTITIONED) -> DataFrame:
        """Read the current rows for `chromosomes`. Appended versions share a scan to keep the plan from growing."""
        versions, chroms_by_version = {}, defaultdict(set)
        for chrom, history in self._require(chromosomes).items():
            for version in history:
                versions[version.name] = version
                chroms_by_version[version.name].add(chrom)

        scans = defaultdict(list)
        for name, version in versions.items():
            if part not in version.notes["schemas"]:
                raise IncompleteOutputError(
                    f"{self.path}/{name} was written without {part}"
                )
            chrom_filter = (
                ()
                if chroms_by_version[name] == set(version.chromosomes)
                else tuple(sorted(chroms_by_version[name]))
            )
            scans[None if version.appends else name, chrom_filter].append(version)

        def scan_versions(
            group: list[Version], chrom_filter: Sequence[str]
        ) -> DataFrame:
            schema = StructType.fromJson(group[0].notes["schemas"][part])
            folders = (f"{self.path}/{version.name}/{part}" for version in group)
            df = self.spark.read.schema(schema).parquet(*folders)
            return (
                df.where(on_chromosomes(chrom_filter)) if chrom_filter else df
            ).select(*schema.names)

        return reduce(
            DataFrame.unionByName,
            (
                scan_versions(group, chrom_filter)
                for (_, chrom_filter), group in scans.items()
            ),
        )
