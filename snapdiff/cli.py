"""Reconcile two snapshots of a table from the command line."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.questions import NULL_RULES, QUESTIONS, diff
from snapdiff.plans import scenarios
from snapdiff.plans.evolution import write_evolved_schema_diff
from snapdiff.plans.reconciliation import reconcile
from snapdiff.queries.catalog import discover_jobs
from snapdiff.session import build_session
from snapdiff.sources.dataset import INTEGER_PAIRS, KEY_SCHEMA, pair_paths
from snapdiff.sources.exports import FORMATS, read_export
from snapdiff.sources.workspace import Workspace

# Exit codes. An unhandled exception exits with 1.
REFUSED, ROWS_FOUND = 2, 3


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = build_session(args.master)
    if args.command == "leftovers":
        for directory in Workspace(spark, args.workspace).leftovers():
            print(directory)
        return 0
    try:
        result_df = args.compute(spark, args)
    except (ValueError, AnalysisException) as error:
        print(f"snapdiff: {error}", file=sys.stderr)
        return REFUSED
    if args.output is None:
        result_df.show(args.show)
    else:
        result_df.write.parquet(args.output)
        result_df = spark.read.schema(result_df.schema).parquet(args.output)
    return ROWS_FOUND if args.expect_empty and not result_df.isEmpty() else 0


def _read_pair(
    spark: SparkSession, args: argparse.Namespace, original: str, replacement: str
) -> tuple[DataFrame, DataFrame]:
    def read_source(source: str, source_format: str) -> DataFrame:
        if source_format == "table":
            return spark.table(source)
        if source_format not in FORMATS:
            return spark.read.format(source_format).load(source)
        if args.schema is None:
            raise ValueError(f"{source_format} files need --schema")
        return read_export(spark, source, source_format, args.schema)

    return read_source(original, args.original_format), read_source(
        replacement, args.replacement_format
    )


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return diff(
        *_read_pair(spark, args, args.original, args.replacement),
        args.keys,
        args.question,
        args.nulls,
    )


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pairs = {
        name: _read_pair(spark, args, original, replacement)
        for name, original, replacement in args.pair
    }
    if len(pairs) < len(args.pair):
        raise ValueError("two pairs have the same name")
    return reconcile(Workspace(spark, args.workspace), pairs, args.keys, args.identity)


def _run_evolved_diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    old_df = spark.read.parquet(args.original)
    new_df = spark.read.parquet(args.replacement)
    return write_evolved_schema_diff(
        Workspace(spark, args.workspace),
        old_df,
        new_df,
        dict(args.rename),
        args.identity,
    )


def _run_scenario(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, args.workspace)
    if args.tables is None:
        sources = {pair: pair_paths(args.data, pair) for pair in INTEGER_PAIRS}
        result = scenarios.run(workspace, sources, KEY_SCHEMA, args.selector)
    else:
        result = scenarios.run_on_tables(
            workspace, *args.tables, args.keys, args.selector
        )
    return (
        result.answers_by_method()
        if args.by_method
        else scenarios.write_scenario_result(workspace, result)
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    if args.workspace is None:
        return job(spark, args.data)
    if "workspace" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} stores no tables and takes no workspace")
    return job(spark, args.data, args.workspace)


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument("--master", help="Spark master URL")
    output_options.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    output_options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print if there is no --output",
    )
    output_options.add_argument(
        "--expect-empty",
        action="store_true",
        help=f"exit with {ROWS_FOUND} if the result has rows",
    )

    dataset_options = argparse.ArgumentParser(add_help=False)
    dataset_options.add_argument(
        "--data", required=True, help="folder that holds the dataset's tables"
    )
    dataset_options.add_argument(
        "--workspace", help="folder for the job's own tables; name it again to resume"
    )

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument("--keys", nargs="+", required=True, metavar="COLUMN")
    for side in ("original", "replacement"):
        table_options.add_argument(
            f"--{side}-format",
            choices=["parquet", "orc", *FORMATS, "table"],
            default="parquet",
        )
    table_options.add_argument(
        "--schema",
        help="declared schema of CSV or JSON files, such as 'id1 INT, id2 INT'",
    )

    parser = argparse.ArgumentParser(prog="snapdiff", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    diff_parser = subparsers.add_parser(
        "diff",
        parents=[table_options, output_options],
        help="ask one question about any two tables",
    )
    for side in ("original", "replacement"):
        diff_parser.add_argument(side, help="path, or name of a catalog table")
    diff_parser.add_argument("--question", choices=QUESTIONS, default="keys")
    diff_parser.add_argument("--nulls", choices=NULL_RULES, default="safe")
    diff_parser.set_defaults(compute=_run_diff)

    reconcile_parser = subparsers.add_parser(
        "reconcile",
        parents=[table_options, output_options],
        help="store all answers for pairs of tables",
    )
    reconcile_parser.add_argument(
        "--pair",
        action="append",
        nargs=3,
        required=True,
        metavar=("NAME", "ORIGINAL", "REPLACEMENT"),
    )
    reconcile_parser.add_argument(
        "--identity",
        default="id",
        metavar="COLUMN",
        help="integer column that identifies a row",
    )
    reconcile_parser.add_argument(
        "--workspace",
        required=True,
        help="folder for the answers; name it again to resume",
    )
    reconcile_parser.set_defaults(compute=_run_reconcile)

    evolved_parser = subparsers.add_parser(
        "evolved",
        parents=[output_options],
        help="compare two Parquet tables whose schemas differ",
    )
    for side in ("original", "replacement"):
        evolved_parser.add_argument(side)
    evolved_parser.add_argument(
        "--rename", action="append", nargs=2, default=[], metavar=("OLD", "NEW")
    )
    evolved_parser.add_argument(
        "--identity",
        default="id",
        metavar="COLUMN",
        help="column that identifies a row",
    )
    evolved_parser.add_argument(
        "--workspace",
        required=True,
        help="folder for the differing records and the schema report",
    )
    evolved_parser.set_defaults(compute=_run_evolved_diff)

    scenario_parser = subparsers.add_parser(
        "scenario", parents=[output_options], help="run one of the nine scenarios"
    )
    source_group = scenario_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables",
        nargs=2,
        metavar=("ORIGINAL", "REPLACEMENT"),
        help="any two Parquet tables",
    )
    source_group.add_argument("--data", help="folder that holds the dataset's tables")
    scenario_parser.add_argument(
        "--keys",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="key columns of --tables",
    )
    scenario_parser.add_argument(
        "--workspace", help="folder for the loaded and counted tables"
    )
    scenario_parser.add_argument(
        "selector", type=int, nargs="?", default=scenarios.DEFAULT_SCENARIO
    )
    scenario_parser.add_argument(
        "--by-method",
        action="store_true",
        help="give each method's answer instead of the right one",
    )
    scenario_parser.set_defaults(compute=_run_scenario)

    run_parser = subparsers.add_parser(
        "run", parents=[dataset_options, output_options], help="run a ready-made job"
    )
    run_parser.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    run_parser.set_defaults(compute=_run_job)

    leftovers_parser = subparsers.add_parser(
        "leftovers", help="list the folders of a workspace that may be deleted"
    )
    leftovers_parser.add_argument("workspace")
    leftovers_parser.add_argument("--master", help="Spark master URL")

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser
