"""Command-line interface. Each subcommand derives its arguments from a job function's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tidymill.plans.admissions import jobs as admissions
from tidymill.plans.catalog import discover_queries
from tidymill.plans.intake import jobs as intake
from tidymill.plans.layoffs import jobs as layoffs
from tidymill.plans.ledger import jobs as ledger
from tidymill.plans.sales import jobs as sales
from tidymill.plans.social import jobs as social
from tidymill.session import get_session, session_settings
from tidymill.sources.csv_files import LINE_BREAK_MODES, LINE_BREAKS_SETTING, write_csv
from tidymill.streaming import jobs as streaming


def run_query(spark: SparkSession, name: str, folder: str, output_path: str) -> dict:
    """Write the result of a named query over a folder of raw Parquet tables as CSV."""
    query = discover_queries().get(name)
    if query is None:
        raise ValueError(f"there is no query {name!r}; 'query --help' lists them")
    return {"rows": write_csv(query(spark, folder), output_path)}


def _format_query_list() -> str:
    lines = [
        f"  {name}: {inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    ]
    return "\n".join(["queries:", *lines])


COMMANDS: dict[str, Callable[..., dict]] = {
    "profile": intake.profile_input,
    "infer-types": intake.infer_csv_types,
    "import-csv": intake.import_csv,
    "parse-dates": intake.parse_declared_dates,
    "clean-shipments": sales.clean_shipments_file,
    "clean-online-sales": sales.clean_online_sales_file,
    "sales-dashboard": sales.write_sales_dashboard,
    "clean-store-orders": sales.clean_store_orders_file,
    "group-customers": sales.group_store_customers,
    "forecast-sales": sales.forecast_store_sales,
    "preclean-ledger": ledger.preclean_ledger_files,
    "clean-ledger": ledger.clean_ledger_files,
    "audit-ledger": ledger.audit_ledger_batch,
    "load-ledger": ledger.load_ledger_batch,
    "replay-ledger": ledger.replay_ledger_backlog,
    "ledger-history": ledger.write_ledger_history,
    "ledger-as-of": ledger.export_ledger_as_of,
    "export-ledger": ledger.export_ledger,
    "ledger-statement": ledger.write_ledger_statement,
    "sketch-ledger": ledger.estimate_ledger_distincts,
    "suggest-categories": ledger.suggest_ledger_categories,
    "extract-feeds": social.extract_feeds,
    "transform-feeds": social.transform_feeds,
    "social-flow": social.run_social_flow,
    "summarize-pages": social.summarize_landed_pages,
    "check-admissions": admissions.check_admissions_table,
    "clean-admissions": admissions.clean_admissions_table,
    "standardize-admissions": admissions.standardize_admissions_table,
    "admissions-dashboard": admissions.write_admissions_dashboard,
    "score-risk": admissions.score_abnormal_risk,
    "stage-layoffs": layoffs.stage_layoffs_table,
    "clean-layoffs": layoffs.clean_layoffs_table,
    "search-layoffs": layoffs.search_layoffs_table,
    "cluster-companies": layoffs.cluster_company_names,
    "stream": streaming.run_stream,
    "export-stream": streaming.export_stream,
    "query": run_query,
}

_READERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    dict: json.loads,
}


def _argument_options(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": type_args}
    if origin is tuple:
        return {"nargs": "*"} | _argument_options(type_args[0])
    if origin is UnionType:
        return _argument_options(type_args[0])
    return {"type": _READERS.get(annotation, annotation)}


def add_commands(
    parser: argparse.ArgumentParser, jobs: dict[str, Callable[..., dict]]
) -> None:
    """Register a subcommand per job. Required parameters are positional; the rest are options."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = _argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with global options and subcommands."""
    parser = argparse.ArgumentParser(
        prog="tidymill", description="Clean, load and report on data."
    )
    parser.add_argument(
        "--line-breaks",
        choices=LINE_BREAK_MODES,
        help="line breaks inside quotes keep a CSV file from being split: search for them (the "
        "default), fail on them, or skip the search and read each file whole",
    )
    add_commands(parser, COMMANDS)
    return parser


def print_report(report: dict) -> None:
    """Print a job's report as JSON."""
    print(json.dumps(report, indent=2, ensure_ascii=False, default=str))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    line_breaks = arguments.pop("line_breaks")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidymill").setLevel(logging.INFO)
    spark = get_session(f"tidymill {command}")
    with session_settings(
        spark, {LINE_BREAKS_SETTING: line_breaks} if line_breaks else {}
    ):
        print_report(COMMANDS[command](spark, **arguments))
