"""Command-line interface: ``python -m cleanmart COMMAND``. Each command returns its exit code."""

import argparse
import inspect
import runpy
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cleanmart.jobs import all_jobs, get_job_summary
from cleanmart.operators.contracts import ContractViolation
from cleanmart.operators.suite import Check, CheckRun, check_outcomes, read_failures
from cleanmart.plans.incremental.merge import MergedFact
from cleanmart.plans.quality.accounting import reconcile_models
from cleanmart.plans.warehouse import build
from cleanmart.plans.warehouse.audit import check_sources_and_models, write_report
from cleanmart.plans.warehouse.catalog import DELIVERED_MARTS
from cleanmart.plans.warehouse.checklist import SOURCE_CHECKS
from cleanmart.plans.warehouse.export import export_summary, write_exports
from cleanmart.plans.warehouse.landing import land_sources, landing_summary
from cleanmart.plans.warehouse.layers import attach, list_relations
from cleanmart.plans.warehouse.refresh import refresh_warehouse
from cleanmart.session import get_cli_session
from cleanmart.sources.csv import write_csv
from cleanmart.sources.csv_records import MalformedCsv
from cleanmart.sources.scratch import materialize
from cleanmart.sources.store import TableNotPublished, Warehouse

# Maximum number of rows to print. Use --save to write the full result.
_PREVIEW_ROWS = 50

# Optional job arguments forwarded by ``run``, as (flag, type, help).
_JOB_OPTIONS = {
    "warehouse_dir": ("--warehouse", str, "where the job keeps its tables"),
    "output_dir": ("--output", str, "where the job writes its files"),
    "as_of": ("--as-of", date.fromisoformat, "the report day"),
    "month": ("--month", date.fromisoformat, "a day of the month to forecast"),
    "increments": (
        "--increments",
        int,
        "how many steps to apply pending deliveries in",
    ),
}


def _show_preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=False)


def _save_or_show(df: DataFrame, args: Namespace) -> int:
    """Write the full result if ``--save`` is set; otherwise show a preview."""
    if not args.save:
        _show_preview(df)
    elif args.format == "csv":
        parent, _, name = args.save.rstrip("/").rpartition("/")
        write_csv(df, parent or ".", name)
    else:
        df.write.parquet(args.save)
    return 0


def _load_user_checks(source: str) -> Sequence[Check]:
    """Load ``CHECKS`` from a Python file or an importable module."""
    namespace = (
        runpy.run_path(source)
        if source.endswith(".py")
        else vars(import_module(source))
    )
    if "CHECKS" not in namespace:
        raise argparse.ArgumentTypeError(f"{source} defines no CHECKS")
    return tuple(namespace["CHECKS"])


def _all_checks_ran(check_run: CheckRun) -> bool:
    for check, error in check_run.errors.items():
        print(f"cleanmart: the check {check.id} raised: {error}", file=sys.stderr)
    return not check_run.errors


def _all_models_built(
    spark: SparkSession, args: Namespace, statuses: dict[str, str]
) -> bool:
    if args.catalog:
        attach(spark, args.warehouse, args.catalog)
    return all(status == build.BUILT for status in statuses.values())


def _load(spark: SparkSession, args: Namespace) -> int:
    """Load the three CSV sources into the raw tables."""
    _show_preview(
        landing_summary(land_sources(Warehouse(spark, args.warehouse), args.sources))
    )
    return 0


def _build(spark: SparkSession, args: Namespace) -> int:
    """Build and publish the models from the raw tables. Fails if any model is not published."""
    warehouse = Warehouse(spark, args.warehouse)
    star = build.load_published_star(warehouse, rebuilding=args.select)
    statuses = build.build_models(star, warehouse, args.select)
    _show_preview(build.build_summary(star, warehouse, statuses))
    return 0 if _all_models_built(spark, args, statuses) else 1


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality checks and write audit tables. Fails on errors, but not on warnings."""
    warehouse = Warehouse(spark, args.warehouse)
    check_run = check_sources_and_models(
        build.load_current_star(warehouse), warehouse, args.checks
    )
    outcomes = materialize(check_outcomes(check_run.audits))
    outcomes.show(len(check_run.audits), truncate=False)
    return (
        0
        if _all_checks_ran(check_run) and outcomes.filter("outcome = 'error'").isEmpty()
        else 1
    )


def _export(spark: SparkSession, args: Namespace) -> int:
    """Export the published fact table, rollups and report as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    marts = {
        name: build.get_model_table(warehouse, name).read() for name in DELIVERED_MARTS
    }
    _show_preview(export_summary(write_exports(spark, marts, args.output)))
    return 0


def _report(spark: SparkSession, args: Namespace) -> int:
    """Write the validation report from the audit tables of the last check run."""
    audits = read_failures(
        Warehouse(spark, args.warehouse), [*SOURCE_CHECKS, *args.checks]
    )
    _show_preview(write_report(audits, args.output))
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Run load, build, check, export and report. Fails if any step does not complete."""
    run = refresh_warehouse(
        spark, args.sources, args.warehouse, args.output, args.checks
    )
    _show_preview(run.summary())
    return (
        0
        if _all_models_built(spark, args, run.statuses) & _all_checks_ran(run.checks)
        else 1
    )


def _reconcile(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the published models' control totals. Fails if they do not balance."""
    totals = materialize(
        reconcile_models(build.load_published_star(Warehouse(spark, args.warehouse)))
    )
    _show_preview(totals)
    return 0 if totals.filter("NOT balanced").isEmpty() else 1


def _compact(spark: SparkSession, args: Namespace) -> int:
    """Compact the merged fact table's recent updates into its monthly files."""
    MergedFact(Warehouse(spark, args.warehouse)).entries.compact()
    return 0


def _query(spark: SparkSession, args: Namespace) -> int:
    """Run Spark SQL over the published tables and staging views, and show or save the result."""
    session = spark.newSession()
    warehouse = attach(session, args.warehouse)
    for relation in list_relations(warehouse):
        session.table(str(relation)).createOrReplaceTempView(relation.name)
    return _save_or_show(session.sql(args.statement), args)


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run one job on a directory of input tables, and show or save its result."""
    return _save_or_show(
        all_jobs()[args.job](spark, args.inputs, **_job_options(args)), args
    )


def _job_options(args: Namespace) -> dict:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cleanmart", description="A timesheet warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    argument_help = {
        "sources": "folder with employees.csv, projects.csv and timesheets.csv",
        "warehouse": "folder of the warehouse's tables",
        "output": "folder of the CSV deliverables",
        "statement": "a Spark SQL query",
        "job": "a name from the jobs command",
        "inputs": "folder of the Parquet input tables",
    }

    def add_command(name: str, action, *positional: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in positional:
            subparser.add_argument(arg_name, help=argument_help[arg_name])
        return subparser

    refresh_parser = add_command("refresh", _refresh, "sources", "warehouse", "output")
    add_command("load", _load, "sources", "warehouse")
    build_parser = add_command("build", _build, "warehouse")
    build_parser.add_argument(
        "--select",
        nargs="+",
        choices=build.TABLES,
        default=build.TABLES,
        metavar="TABLE",
    )
    check_parser = add_command("check", _check, "warehouse")
    add_command("export", _export, "warehouse", "output")
    report_parser = add_command("report", _report, "warehouse", "output")
    add_command("reconcile", _reconcile, "warehouse")
    add_command("compact", _compact, "warehouse")
    query_parser = add_command("query", _query, "warehouse", "statement")
    run_parser = add_command("run", _run, "job", "inputs")
    for command_parser in (refresh_parser, build_parser):
        command_parser.add_argument(
            "--catalog",
            metavar="PREFIX",
            help="name all tables as PREFIX_LAYER.NAME in Spark",
        )
    for parser_with_checks in (refresh_parser, check_parser, report_parser):
        parser_with_checks.add_argument(
            "--checks",
            type=_load_user_checks,
            default=(),
            help="a Python file or module with CHECKS",
        )
    for result_parser in (query_parser, run_parser):
        result_parser.add_argument(
            "--save", help="a new folder to write the whole result to"
        )
        result_parser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    for name, (flag, arg_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(flag, dest=name, type=arg_type, help=help_text)
    subparsers.add_parser("jobs", help="List the jobs that run takes.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:32} {get_job_summary(job)}" for name, job in all_jobs().items()
            )
        )
        return 0
    if args.command == "run":
        if (job := all_jobs().get(args.job)) is None:
            parser.error(f"there is no job {args.job}; see the jobs command")
        for name in (
            _job_options(args).keys() - inspect.signature(job).parameters.keys()
        ):
            parser.error(f"{args.job} does not take {_JOB_OPTIONS[name][0]}")
    try:
        return args.action(spark or get_cli_session(), args)
    except (
        TableNotPublished,
        ContractViolation,
        MalformedCsv,
        FileExistsError,
    ) as error:
        print(f"cleanmart: {error}", file=sys.stderr)
        return 1
