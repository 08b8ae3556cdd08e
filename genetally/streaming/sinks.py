"""Streaming sinks with exactly-once semantics across restarts.

Each sink stores its checkpoint next to its output, so restarting with the same folder resumes the query.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from genetally.sources.store import StoredTable

Trigger = Mapping[str, Any]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start(writer: DataStreamWriter, folder: str, trigger: Trigger) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped before its error is raised."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class AppendSink:
    """Appends a stream's `rows` to a Parquet table exactly once."""

    def __init__(self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()):
        self.rows = rows
        self.folder = folder
        self.partition_by = partition_by

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        writer = self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return start(writer.partitionBy(*self.partition_by), self.folder, trigger)

    def read(self) -> DataFrame:
        df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.folder}/table"
        )
        return df.select(*self.rows.columns)


class UpsertSink:
    """Upserts a streaming aggregation into a stored table, keeping the latest row per key.

    Batches contain totals rather than deltas, so the upsert is idempotent. The table is rewritten
    on every batch, which suits small results such as per-gene or hourly aggregates.
    """

    def __init__(self, rows: DataFrame, folder: str, keys: Sequence[str]):
        self.rows = rows
        self.folder = folder
        self.keys = keys
        self.table = StoredTable(rows.sparkSession, f"{folder}/table")

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            lambda updates, _: self.upsert(updates)
        )
        return start(writer, self.folder, trigger)

    def upsert(self, updates: DataFrame) -> None:
        if self.table.current():
            combined = updates.withColumn("is_new", lit(True)).unionByName(
                self.read().withColumn("is_new", lit(False))
            )
            latest = max_by(struct(*updates.columns), "is_new").alias("latest")
            updates = combined.groupBy(*self.keys).agg(latest).select("latest.*")
        self.table.write({"rows": updates}, by_chrom=False)
        self.table.discard_own_superseded()

    def read(self) -> DataFrame:
        if not self.table.current():
            return self.rows.sparkSession.createDataFrame([], self.rows.schema)
        return self.table.read("rows")
