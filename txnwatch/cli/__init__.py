"""Command-line interface. The exit code is 0 if the job completes and 1 if it fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txnwatch.cli.commands import COMMANDS
from txnwatch.cli.options import pairs
from txnwatch.runtime.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnwatch").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(args.local, dict(args.conf)), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    if result is not None:
        print(result)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txnwatch", description="Payment monitoring on Spark.")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    pairs("--conf", "a Spark setting")(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_sets) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
    return parser
