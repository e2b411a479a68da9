"""Retail data mining on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillmine import plans
from tillmine.analyses.runner import ANALYSES, analyse_source, validate_request
from tillmine.runtime.session import build_session
from tillmine.sources.inputs import FORMATS, Source
from tillmine.sources.store import Store
from tillmine.sources.uploads import load_uploads, read_upload_files


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0, or print the error and return 2 if the request is invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmine").setLevel(logging.INFO)
    try:
        result = options.command(options)
        if result is not None:
            result.show(options.rows, truncate=60)
    except (ValueError, AnalysisException) as error:
        print(f"tillmine: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="result rows to print (default 20)"
    )
    parser = argparse.ArgumentParser(prog="tillmine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    analyse = add_command("analyse", _analyse)
    analyse.add_argument("input", help="path of the purchases, or their table name")
    analyse.add_argument("output", help="folder that gets one store per analysis")
    analyse.add_argument(
        "--only", nargs="+", default=list(ANALYSES), metavar="ANALYSIS"
    )
    analyse.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="ANALYSIS.SETTING=VALUE",
    )
    analyse.add_argument(
        "--format", choices=FORMATS, help="default: by the input's suffix"
    )
    analyse.add_argument(
        "--categories", type=Source, help="path of an (item, category) table"
    )
    analyse.add_argument(
        "--repair-amounts", action="store_true", help="use misplaced prices too"
    )

    load = add_command("load", _load)
    load.add_argument("folder", help="folder of CSV files, each with its own header")
    load.add_argument(
        "output", help="store for the purchases, rejected records and load report"
    )

    query = add_command("query", _query)
    query.add_argument("name")
    query.add_argument(
        "data_dir", help="folder with <table>.parquet for each input table"
    )
    query.add_argument("--output", help="store for the query's tables")

    show = add_command("show", _show)
    show.add_argument("store")
    show.add_argument("table", nargs="?")
    show.add_argument("--version", type=int, help="an earlier commit to read")

    compact = add_command("compact", _compact)
    compact.add_argument("store")
    compact.add_argument("table")

    add_command("list", _list)
    return parser


def _parse_setting(text: str) -> tuple[str, str, Any]:
    """Parse `analysis.setting=value`, decoding the value as JSON and falling back to a string."""
    key, equals, value = text.partition("=")
    analysis, dot, name = key.partition(".")
    if not (equals and dot):
        raise argparse.ArgumentTypeError(
            f"expected ANALYSIS.SETTING=VALUE, but got {text!r}"
        )
    try:
        return analysis, name, json.loads(value)
    except json.JSONDecodeError:
        return analysis, name, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _analyse(options: argparse.Namespace) -> DataFrame:
    """Run analyses on a table of purchases and store their results."""
    settings: dict[str, dict[str, Any]] = defaultdict(dict)
    for analysis, name, value in options.set:
        settings[analysis][name] = value
    validate_request(options.only, settings)
    return analyse_source(
        _create_session(options),
        Source(options.input, options.format),
        options.output,
        options.only,
        settings,
        options.categories,
        options.repair_amounts,
    )


def _load(options: argparse.Namespace) -> DataFrame:
    """Load the CSV files of a folder that have not been loaded yet."""
    spark = _create_session(options)
    uploads = read_upload_files(spark, options.folder)
    report = load_uploads(uploads, Store(spark, options.output)).read("load_report")
    return uploads.select("upload_id", "file_name").distinct().join(report, "upload_id")


def _query(options: argparse.Namespace) -> DataFrame:
    """Run one ready-made query or streaming job over a data folder."""
    query = plans.catalog().get(options.name)
    if query is None:
        raise ValueError(
            f"Unknown query {options.name!r}; `tillmine list` names them all"
        )
    spark = _create_session(options)
    if "output" in inspect.signature(query).parameters:
        return query(spark, options.data_dir, options.output)
    result = query(spark, options.data_dir)
    if options.output:
        return (
            Store(spark, options.output)
            .commit({options.name: result})
            .read(options.name)
        )
    return result


def _show(options: argparse.Namespace) -> DataFrame | None:
    """Print a stored table, or the names of a store's tables."""
    store = Store(_create_session(options), options.store, options.version)
    if not store.version:
        raise ValueError(f"{options.store} is not a store")
    if options.table:
        return store.read(options.table)
    print("\n".join(store.names))
    return None


def _compact(options: argparse.Namespace) -> None:
    """Merge the layers of a stored table, so that reading it is a plain scan."""
    Store(_create_session(options), options.store).compact(options.table)


def _list(_: argparse.Namespace) -> None:
    """List the analyses with their settings, and the queries."""
    print("Analyses:")
    for name, analysis in ANALYSES.items():
        defaults = (
            f"{key}={json.dumps(value)}" for key, value in analysis.defaults.items()
        )
        print(f"  {name:10}{' '.join(defaults)}")
    print("Queries:")
    for name, query in plans.catalog().items():
        print(f"  {name:31}{inspect.getdoc(query)}")
