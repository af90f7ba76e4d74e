"""CLI argument parsing and command dispatch."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockpot.cli.commands import COMMANDS, Command
from stockpot.cli.settings import Settings, read_settings, get_or_create_session
from stockpot.logs import log
from stockpot.sources.streams import stream_table
from stockpot.sources.tables import read_table_at

# DataFrame parameters are passed as paths; the parameter name selects the reader.
_TABLE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "lines": lambda spark, path: stream_table(spark, path, "feed_lines"),
    "changes": lambda spark, path: stream_table(spark, path, "recipe_changes"),
    "archive": lambda spark, path: read_table_at(spark, path, "recipe_archive"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write its result to ``--output`` as Parquet if set; otherwise show the first rows."""
    options, settings = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = get_or_create_session(options.command, settings)

    command = COMMANDS[options.command]
    available_args = {"spark": spark, **vars(options)}
    arguments = {
        name: available_args[name] for name in inspect.signature(command).parameters
    }
    tables = {
        name: reader(spark, arguments[name])
        for name, reader in _TABLE_READERS.items()
        if name in arguments
    }
    result = command(**arguments | tables)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=60)


def parse_arguments(argv: Sequence[str] | None) -> tuple[argparse.Namespace, Settings]:
    """Parse options and settings. CLI arguments override the settings file, which overrides command defaults."""
    parent_parser = argparse.ArgumentParser(
        prog="stockpot", add_help=False, allow_abbrev=False
    )
    parent_parser.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file with default options and Spark settings",
    )
    path = parent_parser.parse_known_args(argv)[0].settings
    try:
        settings = read_settings(path)
    except (OSError, ValueError) as exc:
        parent_parser.error(f"{path}: {exc}")
    known_options = {
        option.name
        for command in COMMANDS.values()
        for option in _get_command_parameters(command)
    }
    if unknown_options := settings.options.keys() - known_options:
        parent_parser.error(
            f"{path}: unknown options: {', '.join(sorted(unknown_options))}"
        )

    parser = argparse.ArgumentParser(
        prog="stockpot", description="Ingest, audit and report on a recipe archive."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=summary,
            description=description,
            allow_abbrev=False,
        )
        _add_options(subparser, command, settings.options)
    return parser.parse_args(argv), settings


def _get_command_parameters(command: Command) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(command).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, command: Command, defaults: Mapping[str, object]
) -> None:
    for option in _get_command_parameters(command):
        default = defaults.get(option.name, option.default)
        required = default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_get_type_converter(option.annotation),
            nargs="+" if typing.get_origin(option.annotation) is Sequence else None,
            required=required,
            default=default,
            help=None if required or default is None else "default: %(default)s",
        )
    if inspect.signature(command).return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="new folder to write the whole result to, as Parquet",
        )


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    """Return the argparse converter for an annotation such as ``int``, ``date | None`` or ``Sequence[date]``."""
    base_type = (typing.get_args(annotation) or (annotation,))[0]
    return {date: date.fromisoformat, DataFrame: str}.get(base_type, base_type)
