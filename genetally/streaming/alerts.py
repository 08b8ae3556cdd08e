"""Alerts on homozygous LoF calls, from a stream of calls and a stream of annotated variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from genetally.cluster import run_concurrently, materialize, temporary_scratch
from genetally.functions.consequence import AnnotationRules
from genetally.functions.genotype import HOM_ALT
from genetally.operators import lof
from genetally.operators.calls import classify_calls, has_gt_class
from genetally.operators.cohort import ListedSamples
from genetally.operators.joins import Lookup
from genetally.plans.deliveries import compact_appends
from genetally.sources.store import StoredTable
from genetally.streaming.sinks import AVAILABLE_NOW, Trigger, start

_ALERT_SCHEMA = "variant_id BIGINT, gene_symbol STRING, s STRING, chrom STRING, pos INT, known_at TIMESTAMP"
_VARIANT_COLUMNS = ["variant_id", "chrom", "pos", "annotated_at", "genes"]
_CALL_COLUMNS = ["variant_id", "s", "called_at"]


class KnockoutAlerts:
    """Emits one alert per hom-alt call at a LoF pair once both have arrived, regardless of order or delay.

    A stream-stream join would keep every hom-alt call in state indefinitely. Instead, a small classification
    record is stored for each variant, LoF or not, and a call is buffered only until its variant is classified.
    Calls of unlisted samples are never buffered. Every step is idempotent, so replays create no duplicates.
    """

    def __init__(
        self,
        variants: DataFrame,
        calls: DataFrame,
        rules: AnnotationRules,
        samples: ListedSamples,
        folder: str,
    ):
        self._spark = variants.sparkSession
        self._samples = samples
        self._folder = folder
        self.verdicts, self.waiting, self.alerts = (
            StoredTable(self._spark, f"{folder}/{name}")
            for name in ("verdicts", "waiting", "alerts")
        )
        screened_variants = (
            lof.screen_variants(variants, rules)
            .withColumn("genes", col("picks.gene_symbol"))
            .select(*_VARIANT_COLUMNS)
        )
        hom_alt_calls = (
            classify_calls(calls, "called_at")
            .where(has_gt_class(HOM_ALT))
            .select(*_CALL_COLUMNS)
        )
        cohort_calls = samples.keep_known(hom_alt_calls, spread_by="variant_id")
        self._arrivals = screened_variants.unionByName(
            cohort_calls, allowMissingColumns=True
        )

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        writer = self._arrivals.writeStream.foreachBatch(
            lambda batch_df, _: self._take_in(batch_df)
        )
        return start(writer, self._folder, trigger)

    def read(self) -> DataFrame:
        return (
            self.alerts.read("rows")
            if self.alerts.current()
            else self._spark.createDataFrame([], _ALERT_SCHEMA)
        )

    def _take_in(self, batch_df: DataFrame) -> None:
        with temporary_scratch(self._spark):
            staged = materialize(batch_df, "arrivals")
            join_keys = ["variant_id"]
            calls = staged.where(isnotnull("s")).select(*_CALL_COLUMNS)
            calls = (
                calls.union(self.waiting.read("rows"))
                if self.waiting.current()
                else calls
            )
            calls, _ = run_concurrently(
                self._spark,
                lambda: materialize(calls.distinct(), "open-calls"),
                lambda: _append_and_compact(
                    self.verdicts, staged.where(isnull("s")).select(*_VARIANT_COLUMNS)
                ),
            )
            called_variants = Lookup.stored(
                calls.select(*join_keys).distinct(), "called-variants"
            )

            def filter_to_called_variants(df: DataFrame) -> DataFrame:
                return called_variants.join(
                    df, join_keys, "left_semi", spread_by="pos", stored=True
                )

            known_variants = Lookup.stored(
                filter_to_called_variants(self.verdicts.read("rows")).distinct(),
                "known-variants",
            )
            matched_calls = self._samples.keep(
                known_variants.join(calls, join_keys, spread_by="s", stored=True),
                spread_by="variant_id",
            )
            known_at = greatest("annotated_at", "called_at").alias("known_at")
            alerts = matched_calls.select(
                *join_keys,
                explode("genes").alias("gene_symbol"),
                "s",
                "chrom",
                "pos",
                known_at,
            )
            if self.alerts.current():
                alerts = alerts.join(
                    filter_to_called_variants(self.read()),
                    [*join_keys, "gene_symbol", "s"],
                    "left_anti",
                )
            _append_and_compact(self.alerts, alerts)
            self.waiting.write(
                {
                    "rows": known_variants.select(*join_keys).join(
                        calls, join_keys, "left_anti", spread_by="s", stored=True
                    )
                }
            )
        self.waiting.discard_own_superseded()


def _append_and_compact(table: StoredTable, df: DataFrame) -> None:
    table.write({"rows": df}, appends=True)
    compact_appends(table, lambda _: {"rows": table.read("rows")})
