"""The command line: ready-made queries, batch jobs and live jobs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from footfall.cli import batch, live, query
from footfall.runtime import build_session


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``action``, a function of a session and the options."""
    parser = ArgumentParser(
        prog="footfall", description="Clickstream metrics and audiences."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    query.configure(
        commands.add_parser("query", help="run a ready-made query, or list them")
    )
    batch.configure(commands.add_parser("batch", help="add a load to a stored table"))
    live.configure(commands.add_parser("live", help="start or resume a streaming job"))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    options.action(build_session(f"footfall {options.command} {options.name}"), options)
