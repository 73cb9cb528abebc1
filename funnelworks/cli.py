"""Run a report or job over a folder of input tables, or keep a live table current."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelworks.models.scores import TimeSplit
from funnelworks.registry import all_queries
from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.rules import Rules
from funnelworks.session import build_session
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import scan_table
from funnelworks.streaming import LIVE_TABLES


def _parse_time_split(text: str) -> TimeSplit:
    return TimeSplit(*map(date.fromisoformat, text.split(",")))


# argparse settings for each optional query parameter.
_OPTIONS = {
    "first_date": {
        "type": date.fromisoformat,
        "help": "first date to report or forecast",
    },
    "cutover": {"type": date.fromisoformat, "help": "first day of the second batch"},
    "first_close": {
        "type": date.fromisoformat,
        "help": "a day of the first month to close",
    },
    "last_close": {
        "type": date.fromisoformat,
        "help": "a day of the last month to close",
    },
    "learn_before": {
        "type": date.fromisoformat,
        "help": "learn only from what happened before this day",
    },
    "split": {
        "type": _parse_time_split,
        "help": "three dates: learn before, score from, score through",
    },
    "match": {"choices": ["exact", "substring"], "help": "how add-ons are recognised"},
    "key_files": {"help": "text files with one title per line"},
    "condition": {"help": "SQL condition for the rows to remove"},
    "tag": {"help": "HTML element name"},
    "word": {"help": "text to look for as a whole word"},
    "details": {
        "action": "store_true",
        "help": "add plan ids, fees and the sales deal",
    },
    "as_lists": {
        "action": "store_true",
        "help": "give paths and changed add-ons as lists instead of joined text",
    },
    "as_steps": {
        "action": "store_true",
        "help": "store journeys as one row per step instead of one per entity",
    },
    "half_life_days": {"type": float, "help": "age at which a day counts half"},
    "zone": {"help": "time zone name"},
    "count": {"type": int, "help": "length of the top list"},
    "size": {"type": int, "help": "size of the sample"},
    "seed": {"type": int, "help": "seed of the sample"},
}


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "business rules", "Once one is given, the others keep their standard value."
    )
    for rule in fields(Rules):
        type_kwargs = (
            {"nargs": "*", "metavar": "TEXT"}
            if isinstance(rule.default, tuple)
            else {"type": type(rule.default)}
        )
        help_text = f"{rule.metadata['meaning']}; standard: {rule.default}".replace(
            "%", "%%"
        )
        group.add_argument(
            f"--{rule.name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            help=help_text,
            **type_kwargs,
        )


def _get_rule_overrides(arguments: argparse.Namespace) -> dict[str, object]:
    overrides = {
        rule.name: getattr(arguments, rule.name)
        for rule in fields(Rules)
        if rule.name in arguments
    }
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in overrides.items()
    }


def _add_query_command(subparsers, name: str, query: Callable[..., DataFrame]) -> None:
    parameters = inspect.signature(query).parameters
    parser = subparsers.add_parser(name, help=query.__doc__, description=query.__doc__)
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", help="folder for the result; without it, the first rows are printed"
    )
    if "calendar" in parameters:
        yesterday = datetime.now(UTC).date() - timedelta(days=1)
        parser.add_argument(
            "--report-date",
            type=date.fromisoformat,
            default=yesterday,
            help="default: yesterday",
        )
        parser.add_argument(
            "--calendar-start", type=date.fromisoformat, default=CALENDAR.start
        )
    if "rules" in parameters:
        _add_rule_arguments(parser)
    for option in parameters:
        if option in _OPTIONS:
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    parser.set_defaults(run=_run_query, query=query)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parameters = inspect.signature(arguments.query).parameters
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in _OPTIONS and name in parameters
    }
    if "rules" in parameters and (overrides := _get_rule_overrides(arguments)):
        options["rules"] = Rules(**overrides)
    if "calendar" in parameters:
        options["calendar"] = Calendar(arguments.calendar_start, arguments.report_date)
    query_writes_output = "output_dir" in parameters
    if query_writes_output:
        options["output_dir"] = arguments.output
    result_df = arguments.query(spark, arguments.input, **options)
    if arguments.output is None:
        result_df.show()
    elif not query_writes_output:
        publish_snapshot(result_df, arguments.output, arguments.command)


def _add_follow_command(subparsers) -> None:
    parser = subparsers.add_parser(
        "follow", help="Keep a live table current as Parquet files land in a folder."
    )
    parser.add_argument("table", choices=LIVE_TABLES)
    parser.add_argument(
        "--landing",
        required=True,
        nargs="+",
        help="folder in which the files land, one per source",
    )
    parser.add_argument(
        "--output", required=True, help="folder of the table and its checkpoint"
    )
    parser.add_argument(
        "--input", default=".", help="folder of the static tables that it needs, if any"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every",
        help="keep running with this interval, such as '1 minute'; default: run once",
    )
    _add_rule_arguments(parser)
    parser.set_defaults(run=_run_follow)


def _run_follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table_cls = LIVE_TABLES[arguments.table]
    overrides = _get_rule_overrides(arguments)
    if unused_rules := overrides.keys() - set(table_cls.uses_rules):
        raise SystemExit(
            f"{arguments.table} does not depend on {', '.join(sorted(unused_rules))}"
        )
    static_tables = [
        scan_table(spark, arguments.input, name) for name in table_cls.static
    ]
    table = table_cls(
        spark,
        arguments.output,
        *static_tables,
        **({"rules": Rules(**overrides)} if overrides else {}),
    )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    table.follow(
        arguments.landing, arguments.files_per_batch, **trigger
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in all_queries().items():
        _add_query_command(subparsers, name, query)
    _add_follow_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
