"""Helpers for declaring commands."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lanewise.session import get_or_create_session
from lanewise.sinks.points import HttpSender, Sender
from lanewise.sinks.tables import replace_table


def docstring_summary(function: Callable) -> str:
    """The first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


class Commands:
    """The subcommands of a parser. Each takes its help text from the docstring of the function behind it."""

    def __init__(self, parser: ArgumentParser):
        self._choices = parser.add_subparsers(required=True, metavar="command")

    def add(
        self,
        name: str,
        run: Callable,
        *positionals: str,
        documented_by: Callable | None = None,
    ) -> ArgumentParser:
        """Declare a command with its required text arguments, and return its parser for further ones."""
        source = documented_by or run
        help_text = docstring_summary(source).replace("%", "%%")
        parser = self._choices.add_parser(
            name, help=help_text, description=inspect.getdoc(source)
        )
        for positional in positionals:
            parser.add_argument(positional)
        parser.set_defaults(run=run)
        return parser

    def group(self, name: str, description: str) -> "Commands":
        """Declare a command that has subcommands of its own."""
        return Commands(
            self._choices.add_parser(name, help=description, description=description)
        )


def run_command(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the one of the parser's `Commands` that is asked for. Bad arguments are refused before a session starts."""
    arguments = vars(parser.parse_args(argv))
    try:
        arguments.pop("run")(get_or_create_session(), **arguments)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{parser.prog}: {error}") from error


def positive(text: str) -> int:
    """An argument type for whole numbers from 1."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def add_token_option(parser: ArgumentParser) -> None:
    """Let a command name the environment variable that holds the time-series store's token."""
    parser.add_argument(
        "--token-variable",
        help="environment variable, set on the executors, with the store's token",
    )


def resolve_point_destination(
    address: str | None, token_variable: str | None
) -> str | Sender | None:
    """A sender for a web address. Any other address is a folder."""
    is_web_address = address and address.startswith(("http://", "https://"))
    return HttpSender(address, token_variable) if is_web_address else address


def add_output_option(parser: ArgumentParser) -> None:
    """Let a command store its result instead of printing the start of it."""
    parser.add_argument(
        "--output", help="store the whole result as Parquet in this folder"
    )


def write_or_show(rows: DataFrame, output: str | None) -> None:
    """Store `rows` in `output`, or print the first of them."""
    if output:
        replace_table(rows, output)
    else:
        rows.show(truncate=40)
