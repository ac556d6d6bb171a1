"""The command line: refresh a warehouse, query it, or compute one dataset from raw exports."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.datasets import PACKAGES, discover_datasets
from tallyhouse.functions.frames import present
from tallyhouse.marts.schemas import MART_TABLES
from tallyhouse.metrics.mart_model import MartModel, MartRequest
from tallyhouse.metrics.measures import MEASURES
from tallyhouse.metrics.model import SemanticModel
from tallyhouse.metrics.report import PAGES, query_page_visuals
from tallyhouse.metrics.request import DATE_ROLES, Attribute, Request
from tallyhouse.plans.refresh import table_inventory, refresh, resume, table_states
from tallyhouse.plans.warehouse import LAYERS, Run, Warehouse
from tallyhouse.quality.findings import Findings, QualityError
from tallyhouse.session import create_session
from tallyhouse.settings import RunSettings
from tallyhouse.sources.scratch import temporary_intermediates
from tallyhouse.sources.store import IncompleteTableError
from tallyhouse.star.stored import StoredStar

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code.

    The code is 1 if ``--strict`` aborted a refresh on a data quality warning, and 2 if the request
    is invalid or a table is incomplete.
    """
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(options)
    except QualityError as error:
        print(f"stopped by these warnings:\n{error}", file=sys.stderr)
        return 1
    except (ValueError, IncompleteTableError) as error:
        print(f"tallyhouse: error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    root, strict, where, output = (ArgumentParser(add_help=False) for _ in range(4))
    root.add_argument("root", help="the folder of the warehouse")
    strict.add_argument(
        "--strict", action="store_true", help="stop at a layer with a warning"
    )
    where.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="ATTRIBUTE=VALUE",
        help="keep only this value; repeat it for several, leave the value out for null",
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh, root, strict)
    refresh_parser.add_argument(
        "--exports", help="first replace the CSV files from these exports"
    )
    refresh_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=RunSettings.as_of,
        help="the day up to which tenures are measured (default: %(default)s)",
    )
    refresh_parser.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=RunSettings.report_years,
        help="the years that the marts show side by side (default: %(default)s)",
    )
    refresh_parser.add_argument("--layers", choices=LAYERS, nargs="+", default=LAYERS)
    refresh_parser.add_argument(
        "--catalog",
        nargs=len(LAYERS),
        metavar=tuple(layer.upper() for layer in LAYERS),
        help="keep the layers in these namespaces of the catalog instead of in folders",
    )

    add_command("resume", _resume, root, strict)
    add_command("status", _status, root).add_argument(
        "--measure",
        action="store_true",
        help="also give every table's size and revenue",
    )
    add_command("report", _report, root, where).add_argument("page", choices=PAGES)

    ask_parser = add_command("ask", _ask, root, where, output)
    ask_parser.add_argument(
        "--measures", nargs="+", default=(), help=", ".join(MEASURES)
    )
    ask_parser.add_argument("--by", nargs="+", default=(), metavar="TABLE.COLUMN")
    ask_parser.add_argument(
        "--top", type=int, help="keep so many rows, by the first measure"
    )
    ask_parser.add_argument("--date-role", choices=DATE_ROLES, default=DATE_ROLES[0])
    ask_parser.add_argument(
        "--subtotals", action="store_true", help="total over each attribute too"
    )

    sum_parser = add_command("sum", _sum, root, where, output)
    sum_parser.add_argument("mart", choices=MART_TABLES)
    sum_parser.add_argument("--measures", nargs="+", default=(), metavar="COLUMN")
    sum_parser.add_argument("--by", nargs="+", default=(), metavar="COLUMN")
    sum_parser.add_argument(
        "--top", type=int, help="keep so many rows, by the first measure"
    )

    run_parser = add_command("run", _run, output)
    run_parser.add_argument("dataset", choices=discover_datasets(), metavar="dataset")
    run_parser.add_argument("exports", help="the folder of raw Parquet exports")
    run_parser.add_argument(
        "--root", help="keep the tables that the dataset stores in this folder"
    )

    add_command("list", _list)
    return parser


def _refresh(options: Namespace) -> None:
    """Rebuild the Bronze, Silver and Gold tables from the warehouse's CSV files."""
    findings = refresh(
        create_session(),
        options.root,
        options.as_of,
        options.years,
        source_dir=options.exports,
        layers=options.layers,
        strict=options.strict,
        namespaces=options.catalog,
    )
    _show_findings(findings)


def _resume(options: Namespace) -> None:
    """Resume an interrupted refresh, skipping completed tables."""
    _show_findings(resume(create_session(), options.root, options.strict))


def _status(options: Namespace) -> None:
    """Show the refresh run and attempt that completed each table."""
    warehouse = Warehouse(create_session(), options.root)
    _show("tables", table_states(warehouse))
    if options.measure:
        _show("contents", table_inventory(warehouse))


def _report(options: Namespace) -> None:
    """Show the visuals of one page of the sales report."""
    visuals = query_page_visuals(
        _load_semantic_model(options), options.page, _parse_selections(options.where)
    )
    for visual, df in visuals.items():
        _show(f"{options.page} {visual}", df)


def _ask(options: Namespace) -> None:
    """Compute measures by attributes over the stored star schema."""
    model = _load_semantic_model(options)
    request = Request(
        options.measures,
        options.by,
        _parse_selections(options.where),
        options.top,
        options.date_role,
        options.subtotals,
    )
    _write_or_show("answer", model.answer(request), options.output)


def _sum(options: Namespace) -> None:
    """Sum columns of one stored mart without reading the fact table."""
    warehouse = Warehouse(create_session(), options.root)
    model = MartModel(warehouse.gold, (warehouse.last_run() or Run()).settings)
    column_types = dict(model.marts[options.mart].dtypes)
    filters = _parse_selections(options.where, column_types.get)
    request = MartRequest(
        options.mart, options.measures, options.by, filters, options.top
    )
    _write_or_show("answer", present(model.answer(request)), options.output)


@temporary_intermediates()
def _run(options: Namespace) -> None:
    """Compute one dataset directly from raw exports."""
    dataset = discover_datasets()[options.dataset]
    if options.root:
        if "root" not in inspect.signature(dataset).parameters:
            raise ValueError(f"{options.dataset} takes no --root")
        dataset = partial(dataset, root=options.root)
    _write_or_show(
        options.dataset, dataset(create_session(), options.exports), options.output
    )


def _list(_options: Namespace) -> None:
    """List the datasets that can be run."""
    for package in PACKAGES:
        print(package)
        for name, dataset in discover_datasets(package).items():
            print(f"  {name}: {inspect.getdoc(dataset).splitlines()[0]}")


def _load_semantic_model(options: Namespace) -> SemanticModel:
    return SemanticModel(StoredStar(Warehouse(create_session(), options.root).silver))


def _get_attribute_type(name: str) -> str:
    return Attribute.named(name).data_type.typeName()


def _parse_selections(
    assignments: Sequence[str],
    get_type: Callable[[str], str | None] = _get_attribute_type,
) -> dict[str, list]:
    selections: dict[str, list] = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        parsers = {"string": str, "date": date.fromisoformat}
        parse = parsers.get(get_type(name), json.loads)
        selections.setdefault(name, []).append(parse(raw_value) if raw_value else None)
    return selections


def _show_findings(layer_findings: Sequence[Findings]) -> None:
    for findings in layer_findings:
        for name, check_df in findings.checks.items():
            _show(f"{findings.layer} {name}", check_df)


def _write_or_show(title: str, df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(title, df)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
