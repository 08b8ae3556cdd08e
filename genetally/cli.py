"""Count loss-of-function (LoF) variants per gene and sample from a folder of annotated VCF files."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from genetally.errors import GeneTallyError, NoInputError
from genetally.functions.annotation import RECORD_FIELDS, RepairRule
from genetally.functions.consequence import DEFAULT_RANKS
from genetally.genome import CHROMOSOMES
from genetally.operators.lof import LofSelection
from genetally.operators.samples import SampleMatchMode
from genetally.plans.inputs import VcfInput
from genetally.plans.merge import merge
from genetally.plans.outputs import Outputs
from genetally.plans.run import OverwriteMode, RunOptions, run
from genetally.plans.study_import import import_study
from genetally.plans.withdrawal import purge_samples
from genetally.session import build_session
from genetally.sources.tables import collect_severity_ranks
from genetally.sources.vcf_folder import VcfFolder

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("genetally").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except GeneTallyError as error:
        raise SystemExit(f"genetally: {error}") from error


def _run_command(spark: SparkSession, given: argparse.Namespace) -> None:
    selection = LofSelection(
        given.all_ids,
        given.deferred,
        given.repair,
        given.length_check,
        given.record_fields,
        given.whole_lines,
    )
    options = RunOptions(
        chromosomes=given.chromosomes,
        selection=selection,
        overwrite=given.overwrite,
        strict=given.strict,
        matching=given.match_samples,
        genome_lof_table=given.genome_lof_table,
        import_bytes=given.import_bytes,
    )
    result = run(_build_vcf_input(spark, given), _build_outputs(spark, given), options)
    if not result.chromosomes:
        raise NoInputError(
            f"{given.source} has no file of the chosen chromosomes and batches"
        )
    log.info(
        "Imported %d of %d chromosomes and reused the rest",
        len(result.lof_written),
        len(result.chromosomes),
    )


def _merge_command(spark: SparkSession, given: argparse.Namespace) -> None:
    outputs = _build_outputs(spark, given)
    merge(
        outputs,
        given.chromosomes or CHROMOSOMES,
        matching=given.match_samples,
        lof_table=given.genome_lof_table,
    )


def _import_command(spark: SparkSession, given: argparse.Namespace) -> None:
    outputs = _build_outputs(spark, given)
    traits_df = spark.read.parquet(given.traits) if given.traits else None
    study = import_study(
        _build_vcf_input(spark, given), outputs, traits_df, strict=given.strict
    )
    log.info("The study is in %s", study.data_dir)


def _purge_command(spark: SparkSession, given: argparse.Namespace) -> None:
    if stale_dirs := purge_samples(
        _build_outputs(spark, given), spark.read.text(given.ids).toDF("s")
    ).leftovers:
        raise SystemExit(
            "\n".join(
                [
                    "genetally: to finish the purge, delete these superseded folders:",
                    *stale_dirs,
                ]
            )
        )


def _status_command(spark: SparkSession, given: argparse.Namespace) -> None:
    for folder, state, chromosomes in _build_outputs(spark, given).status():
        print(folder, state, ",".join(chromosomes), sep="\t")


def _build_outputs(spark: SparkSession, given: argparse.Namespace) -> Outputs:
    return Outputs(spark, given.output, given.batch_prefix, given.study_name)


def _build_vcf_input(spark: SparkSession, given: argparse.Namespace) -> VcfInput:
    ranks = (
        collect_severity_ranks(spark.read.parquet(given.ranks))
        if given.ranks
        else DEFAULT_RANKS
    )
    return VcfInput(
        VcfFolder.open(spark, given.source),
        ranks,
        given.header_file,
        given.batch_prefix,
    )


def _build_parser() -> argparse.ArgumentParser:
    bool_flag = {"action": argparse.BooleanOptionalAction, "default": True}
    input_args, output_args, selection_args, merge_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )

    input_args.add_argument(
        "source", help="folder of files named like exome_c21_b0_v1.vcf.gz"
    )
    input_args.add_argument(
        "--header-file",
        help="the file in it that gives the annotation format (default: c21_b0)",
    )
    input_args.add_argument(
        "--ranks", help="Parquet table of term and severity_rank (default: built in)"
    )
    input_args.add_argument(
        "--strict", action="store_true", help="stop if any line is quarantined"
    )

    output_args.add_argument("output", help="folder for all tables and exports")
    output_args.add_argument(
        "--batch-prefix", default="", help="trial on the batches whose number starts so"
    )
    output_args.add_argument(
        "--study-name",
        default="study",
        help="how the names of the exported files start",
    )

    selection_args.add_argument(
        "--all-ids",
        action="store_true",
        help="accept symbols of any source; count each site once",
    )
    selection_args.add_argument(
        "--deferred",
        action="store_true",
        help="store by consequence term; filter afterwards",
    )
    selection_args.add_argument(
        "--repair",
        type=RepairRule,
        choices=list(RepairRule),
        default=RepairRule.IMPORT,
        help="comma rule",
    )
    selection_args.add_argument(
        "--length-check",
        **bool_flag,
        help="quarantine annotations with a wrong-length record",
    )
    selection_args.add_argument(
        "--record-fields",
        type=int,
        default=RECORD_FIELDS,
        help="fields in a sound record",
    )
    selection_args.add_argument(
        "--overwrite",
        type=OverwriteMode,
        choices=list(OverwriteMode),
        default=OverwriteMode.NOTHING,
    )
    selection_args.add_argument(
        "--whole-lines", action="store_true", help="keep INFO and every call's values"
    )
    selection_args.add_argument(
        "--import-bytes",
        type=int,
        default=RunOptions.import_bytes,
        help="size of a shared import",
    )

    merge_args.add_argument(
        "--chromosomes", nargs="+", choices=CHROMOSOMES, default=(), metavar="CHROM"
    )
    merge_args.add_argument(
        "--match-samples",
        type=SampleMatchMode,
        choices=list(SampleMatchMode),
        default=SampleMatchMode.POSITION,
    )
    merge_args.add_argument(
        "--genome-lof-table",
        **bool_flag,
        help="also merge the LoF variants and their calls",
    )

    parser = argparse.ArgumentParser(prog="genetally", description=__doc__)
    add_command = parser.add_subparsers(required=True, metavar="command").add_parser
    run_parents = [input_args, output_args, selection_args, merge_args]
    add_command(
        "run", parents=run_parents, help="select, count, export and merge"
    ).set_defaults(job=_run_command)
    add_command(
        "merge", parents=[output_args, merge_args], help="merge stored tables only"
    ).set_defaults(job=_merge_command)
    add_command(
        "status", parents=[output_args], help="list what is stored, and where"
    ).set_defaults(job=_status_command)
    purge_parser = add_command(
        "purge", parents=[output_args], help="remove people who have left the study"
    )
    purge_parser.add_argument("ids", help="text file with one sample id per line")
    purge_parser.set_defaults(job=_purge_command)
    import_parser = add_command(
        "import",
        parents=[input_args, output_args],
        help="make a study of all variants and calls",
    )
    import_parser.add_argument(
        "--traits", help="Parquet table of s, sex, age_years, centre and is_case"
    )
    import_parser.set_defaults(job=_import_command)
    return parser
