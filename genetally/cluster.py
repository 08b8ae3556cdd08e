"""Helpers for running on a cluster: shared scratch tables, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from genetally.errors import SharedFolderError, SizeLimitError
from genetally.filesystem import FileSystem

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the cluster's `spark.checkpoint.dir`. It lasts until the application ends."""
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_temporary_folder.get() or _get_application_folder(spark, shared)}/{label}-{uuid.uuid4().hex[:12]}"


@cache
def _get_application_folder(spark: SparkSession, shared: str | None) -> str:
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise SharedFolderError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
    folder = FileSystem(spark, shared).make_folder(
        f"{shared}/genetally-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder.location


def materialize(rows: DataFrame, label: str, **parquet_options: int) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and it lets several jobs share one
    expensive scan.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**parquet_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context and delete it on exit, as needed for micro-batches."""
    path = new_scratch_path(spark, "temporary")
    folder = FileSystem(spark, path).make_folder(path)
    token = _temporary_folder.set(folder.location)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Above `max_rows`, raise `SizeLimitError` instead of truncating."""
    collected_rows = rows.limit(max_rows + 1).collect()
    if len(collected_rows) > max_rows:
        raise SizeLimitError(f"expected at most {max_rows} {description}")
    return collected_rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, so AQE does not coalesce the partitions.

    Use this for small inputs that lead to heavy computation or large output in the next step.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> tuple:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle.

    Returns results in submission order. Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return tuple(future.result() for future in futures)
