"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from probeloom.operators.annotation import Chip
from probeloom.operators.flat_lines import Delimiter
from probeloom.operators.normalization.exact import TIE_METHODS
from probeloom.operators.summarization.options import ALIGNMENTS, PolishOptions
from probeloom.plans import normalization, summarization
from probeloom.plans.annotation import annotation_job, load_annotation
from probeloom.plans.conversion import conversion_job
from probeloom.plans.correction import TextFormat, correction_job
from probeloom.plans.decoding import decoding_job
from probeloom.plans.frozen import freezing_job, frozen_expression_job
from probeloom.plans.scan_archive import update_expression
from probeloom.plans.screening import screened_expression_job
from probeloom.plans.table_conversion import table_conversion_job
from probeloom.plans.workflows import corrected_to_expression, scans_to_expression
from probeloom.queries import all_queries
from probeloom.schema import Level
from probeloom.session import start_session
from probeloom.sources.storage import Location
from probeloom.sources.tables import require_absent, write_table

log = logging.getLogger(__name__)

ParsedArgs = argparse.Namespace


def _annotation(spark: SparkSession, args: ParsedArgs) -> None:
    """Build the probe-to-target tables from a folder with the chip's three relations."""
    annotation_job(Chip.load(spark, args.input), args.output)


def _decode(spark: SparkSession, args: ParsedArgs) -> None:
    """Decode new CEL files into a Parquet table of raw readings, setting corrupt files aside."""
    _, corrupt_files = decoding_job(spark, args.input, args.output)
    if n_corrupt := corrupt_files.count():
        log.warning("%d files could not be decoded", n_corrupt)


def _correct(spark: SparkSession, args: ParsedArgs) -> None:
    """Annotate and background-correct raw readings into one text output per array."""
    correction_job(
        spark,
        args.input,
        args.output,
        args.annotation,
        args.level,
        args.format,
        args.keep_rescans,
    )


def _convert(spark: SparkSession, args: ParsedArgs) -> None:
    """Convert a delimited text file, or a folder of them, to Parquet."""
    if not args.any_columns:
        conversion_job(spark, args.input, args.output, args.delimiter)
        return
    source = Location(spark, args.input)
    output = (
        f"{source.name}.parquet"
        if args.output == "." and source.is_file()
        else args.output
    )
    table_conversion_job(spark, args.input, output, args.delimiter)


def _normalize(spark: SparkSession, args: ParsedArgs) -> None:
    """Quantile-normalize corrected arrays against each other."""
    normalization.normalization_job(
        spark, args.input, args.output, args.ties, args.level
    )


def _summarize(spark: SparkSession, args: ParsedArgs) -> None:
    """Summarize normalized probes by median polish."""
    summarization.summarization_job(
        spark,
        args.input,
        args.output,
        ignore_columns=args.ignore_column,
        options=PolishOptions(args.max_iterations, args.tolerance, args.align),
        n_samples=args.samples,
        partitions=args.partitions,
        allow_gaps=not args.no_gaps,
    )


def _run(spark: SparkSession, args: ParsedArgs) -> None:
    """Run all remaining stages in a work folder, from raw readings or from corrected arrays."""
    if args.chip:
        level = args.level or Level.TRANSCRIPT_CLUSTER
        scans_to_expression(
            spark, args.input, Chip.load(spark, args.chip), level, args.output
        )
    else:
        corrected_to_expression(spark, args.input, args.output, args.level)


def _update(spark: SparkSession, args: ParsedArgs) -> None:
    """Bring an expression table up to date with a growing folder of CEL files."""
    annotation = load_annotation(spark, args.annotation, Level(args.level))
    update_expression(
        args.input, annotation, args.level, args.output, args.partitions, args.files
    )


def _screen(spark: SparkSession, args: ParsedArgs) -> None:
    """Take corrected arrays to expression without the copied and the outlying ones."""
    screened_expression_job(spark, args.input, args.output)


def _freeze(spark: SparkSession, args: ParsedArgs) -> None:
    """Store the distribution and probe effects of corrected arrays as a frozen model."""
    freezing_job(normalization.read_corrected(spark, args.input), args.output)


def _apply(spark: SparkSession, args: ParsedArgs) -> None:
    """Take new corrected arrays to expression with a frozen model."""
    frozen_expression_job(
        normalization.read_corrected(spark, args.input), args.model, args.output
    )


def _query(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a ready-made report or analysis on a folder of the standard tables, into Parquet."""
    require_absent(spark, args.output)
    write_table(all_queries()[args.name](spark, args.input), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="probeloom", description="Microarray preprocessing."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    levels = [level.value for level in Level]
    defaults = PolishOptions()

    def add_command(
        name: str, job: Callable, default_output: str | None = None
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("-i", "--input", required=True, help="input path")
        subparser.add_argument(
            "-o",
            "--output",
            required=not default_output,
            default=default_output,
            help="output path",
        )
        subparser.add_argument(
            "-v", "--verbose", action="store_true", help="log what each stage does"
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_command("annotation", _annotation)
    add_command("decode", _decode)

    add_arg = add_command("correct", _correct)
    add_arg(
        "-p",
        "--annotation",
        required=True,
        help="folder written by the annotation command",
    )
    add_arg(
        "-a",
        "--level",
        required=True,
        choices=levels,
        help="transcript cluster or probeset",
    )
    add_arg("-f", "--format", default="text", choices=[fmt.value for fmt in TextFormat])
    add_arg(
        "--keep-rescans",
        action="store_true",
        help="correct every scan of a sample, not one",
    )

    add_arg = add_command("convert", _convert, ".")
    add_arg(
        "--delimiter",
        default="tab",
        choices=[delimiter.value for delimiter in Delimiter],
    )
    add_arg(
        "--any-columns",
        action="store_true",
        help="any layout; one file goes to -o itself",
    )

    add_arg = add_command("normalize", _normalize, normalization.DEFAULT_OUTPUT)
    add_arg(
        "--ties",
        default="first",
        choices=TIE_METHODS,
        help="how equal intensities are ranked",
    )
    add_arg(
        "-a",
        "--level",
        choices=levels,
        help="the files to take from a folder of both levels",
    )

    add_arg = add_command("summarize", _summarize, summarization.DEFAULT_OUTPUT)
    add_arg(
        "-ns",
        "--samples",
        type=int,
        help="number of output files, such as one per sample",
    )
    add_arg(
        "-rn",
        "--partitions",
        type=int,
        help="number of polish tasks, by default the same",
    )
    add_arg("--max-iterations", type=int, default=defaults.max_iterations)
    add_arg("--tolerance", type=float, default=defaults.tolerance)
    add_arg(
        "--align",
        default=defaults.align,
        choices=ALIGNMENTS,
        help="how columns are matched",
    )
    add_arg(
        "--ignore-column",
        action="append",
        default=[],
        help="act as if this column were absent",
    )
    add_arg(
        "--no-gaps", action="store_true", help="fail on values that have no logarithm"
    )

    add_arg = add_command("run", _run)
    add_arg(
        "--chip",
        help="folder with the chip's relations; then the input is raw readings",
    )
    add_arg(
        "-a",
        "--level",
        choices=levels,
        help="by default tc, or that of the corrected arrays",
    )

    add_arg = add_command("update", _update)
    add_arg(
        "-p",
        "--annotation",
        required=True,
        help="folder written by the annotation command",
    )
    add_arg(
        "-a",
        "--level",
        default="tc",
        choices=levels,
        help="transcript cluster or probeset",
    )
    add_arg("--partitions", type=int, help="number of polish tasks")
    add_arg("--files", type=int, help="number of output files")

    add_command("screen", _screen)

    add_command("freeze", _freeze)
    add_arg = add_command("apply", _apply)
    add_arg("-m", "--model", required=True, help="folder written by the freeze command")

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("probeloom").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    args.job(start_session(f"probeloom {args.command}"), args)
