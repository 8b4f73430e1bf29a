"""Traffic and emission analytics for vehicle telemetry, on Apache Spark."""

from argparse import ArgumentParser
from collections.abc import Sequence

from lanewise.cli import batch, streams
from lanewise.cli.commands import Commands, run_command


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="lanewise", description=__doc__)
    commands = Commands(parser)
    batch.register(commands)
    streams.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    run_command(build_parser(), argv)
