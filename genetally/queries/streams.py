"""Streaming jobs over a study's tables.

Each job processes all available files and returns its stored result. When rerun with the same
`output_prefix`, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from genetally.cluster import run_concurrently
from genetally.functions.consequence import AnnotationRules
from genetally.plans.outputs import Outputs
from genetally.queries.common import load_lof_pairs, run_with_listed_samples
from genetally.sources import vcf_header
from genetally.sources.tables import Study
from genetally.streaming import carriers, variants, vcf
from genetally.streaming.alerts import KnockoutAlerts
from genetally.streaming.sinks import AppendSink, UpsertSink, await_all


def _folder(spark: SparkSession, output_prefix: str | None, job_name: str) -> str:
    return Outputs(spark, output_prefix).path(job_name)


def _drain_and_read(sink: AppendSink | UpsertSink | KnockoutAlerts) -> DataFrame:
    await_all(sink.start())
    return sink.read()


def stream_lof_variants(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Append LoF pairs by chromosome as variants arrive. Quarantine variants with wrong-length annotations."""
    study = Study(spark, data_dir)
    folder = _folder(spark, output_prefix, "lof_variants")
    return _drain_and_read(
        variants.LofPairSink(study.stream("variant_records"), study.rules, folder)
    )


def stream_annotation_monitor(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Count total, malformed and LoF variants in the annotation stream by hour and chromosome."""
    study = Study(spark, data_dir)
    folder = _folder(spark, output_prefix, "annotation_monitor")
    return _drain_and_read(
        variants.build_annotation_monitor_sink(
            study.stream("variant_records"), study.rules, folder
        )
    )


def stream_gene_carrier_counts(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Maintain running counts of het and hom-alt LoF carriers per gene as calls arrive."""
    study = Study(spark, data_dir)
    folder = _folder(spark, output_prefix, "carrier_counts")
    pairs, samples = run_with_listed_samples(study, lambda: load_lof_pairs(study))
    return _drain_and_read(
        carriers.build_carrier_count_sink(
            study.stream("genotype_calls"), pairs, samples, folder
        )
    )


def stream_knockout_alerts(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Emit one alert per hom-alt LoF call as soon as both the call and its variant have arrived."""
    study = Study(spark, data_dir)
    folder = _folder(spark, output_prefix, "knockout_alerts")
    input_streams = study.stream("variant_records"), study.stream("genotype_calls")
    rules, samples = run_with_listed_samples(study, lambda: study.rules)
    return _drain_and_read(KnockoutAlerts(*input_streams, rules, samples, folder))


def stream_vcf_gene_counts(
    spark: SparkSession, data_dir: str, *, output_prefix: str | None = None
) -> DataFrame:
    """Update counts per gene and sample as VCF lines arrive. A file's header must not arrive after its data."""
    study = Study(spark, data_dir)
    outputs = Outputs(spark, _folder(spark, output_prefix, "vcf_gene_counts"))
    annotation_format, ranks, headers = run_concurrently(
        spark,
        lambda: vcf_header.annotation_format(
            vcf_header.get_header_description(study.vcf_lines)
        ),
        lambda: study.ranks,
        lambda: vcf_header.column_headers(study.vcf_lines),
    )
    await_all(
        vcf.start_line_count_stream(
            study.stream("vcf_lines"),
            headers,
            AnnotationRules(annotation_format, ranks),
            outputs,
        )
    )
    return vcf.read_running_counts(outputs)
