"""Command-line interface with subcommands for jobs, streams and reports."""

import logging
import sys
from collections.abc import Sequence

from breachlens.cli.arguments import build_parser
from breachlens.cli.invocation import Invocation
from breachlens.session import start_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Print an error and return 1 on missing input or a rejected write."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("breachlens").setLevel(logging.INFO)
    try:
        options.run(Invocation(start_session(f"breachlens {options.command}"), options))
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"breachlens: {error}", file=sys.stderr)
        return 1
    return 0
