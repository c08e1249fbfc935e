"""The commands and their options."""

import argparse
from collections.abc import Callable
from datetime import UTC, date, datetime

from breachlens.cli import commands
from breachlens.operators.splitting import SEED, TEST_FRACTION
from breachlens.plans.portal import PORTAL_URL
from breachlens.queries.index import QUERIES
from breachlens.settings import WINDOW_DIRECTIONS, Settings
from breachlens.sources.inputs import FILES_PER_BATCH


def build_parser() -> argparse.ArgumentParser:
    """The parser of the whole command line. It puts the chosen command's function into ``run``."""
    parser = argparse.ArgumentParser(
        prog="breachlens",
        description="Data-breach and exploited-vulnerability analytics on Apache Spark.",
        epilog="An input path that ends in .parquet is a table; any other holds CSV or JSON files.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    options = _argument_specs()

    def command(run: Callable, *names: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in names:
            subparser.add_argument(option, **options[option])
        return subparser

    conversion = ("--portal-url", "--single-line", "--strict")
    settings = ("--ransomware-words", "--date-formats", "--window-direction")
    loading = ("--warehouse", "input", "--date-formats")
    split = ("--test-share", "--seed")
    landed = ("--exports", "--loads", "--feeds", "--responses")
    refreshing = (
        "--warehouse",
        "--as-of",
        *landed,
        *conversion,
        "--feed-url",
        *settings,
    )
    pacing = ("--every", "--files-per-batch")
    printing = ("--output", "--show")
    scoring = ("--warehouse", "--as-of", "--model")

    command(commands.convert, "input", "output", *conversion, "--date-formats")
    command(
        commands.convert_archive, "input", "output", "--portal-url", "--date-formats"
    )
    command(commands.load_exports, *loading, *conversion)
    command(commands.ingest_breaches, *loading, "--single-line", "--update-mart")
    command(commands.revision_history, *loading, "--single-line")
    command(commands.ingest_kev, *loading, "--feed-url")
    command(commands.enrich, "--warehouse", "input", "--limit")
    command(commands.build_marts, "--warehouse", "--as-of", *settings)
    command(commands.refresh, *refreshing)
    command(commands.preview, *refreshing, "output", "--show")
    command(commands.train, "--warehouse", "--model", *split, "--balanced")
    command(commands.tune, "--warehouse", "--model", *split)
    command(commands.challenge, "--warehouse", "--model", *split, "output")
    command(commands.retrain, *refreshing, "--model")
    command(commands.monitor, *scoring, "input", "--single-line", *settings, *printing)
    report = command(commands.report, *scoring, "--industries", *printing)
    report.add_argument("name", choices=commands.REPORTS)
    stream = command(commands.stream, *scoring, *landed, *pacing, *settings)
    stream.add_argument("name", choices=commands.STREAMS)
    command(commands.attach, "--warehouse", "table", "input")
    command(commands.show, "--warehouse", "table", *printing)
    command(commands.compact, "--warehouse", "table", "--buckets")
    query = command(commands.query, *printing, "--model", *settings)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("folder", help="a warehouse, or a folder of Parquet tables")
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="for queries that take a date"
    )
    return parser


def _argument_specs() -> dict[str, dict]:
    return {
        "input": {"help": "the file or folder to read"},
        "output": {"help": "the folder to write"},
        "table": {
            "choices": commands.TABLES,
            "metavar": "table",
            "help": "one of: %(choices)s",
        },
        "--warehouse": {"required": True, "help": "the folder of the stored tables"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": datetime.now(UTC).date(),
            "help": "the day whose month ends the pressure series (default: today in UTC)",
        },
        "--model": {
            "help": "the model's folder (default: under models/ in the warehouse)"
        },
        "--ransomware-words": {
            "nargs": "+",
            "help": f"answers that mean yes (default: {' '.join(Settings.ransomware_words)})",
        },
        "--date-formats": {
            "nargs": "+",
            "help": f"formats of dates in the input (default: {' '.join(Settings.date_formats)})",
        },
        "--window-direction": {
            "choices": WINDOW_DIRECTIONS,
            "help": "which way a month's 30- and 90-day counts look (default: forward)",
        },
        "--exports": {"help": "portal exports"},
        "--loads": {"help": "unified breach loads"},
        "--feeds": {"help": "catalog feeds"},
        "--responses": {"help": "responses of the scoring service"},
        "--portal-url": {
            "default": PORTAL_URL,
            "help": "the source URL of converted rows",
        },
        "--feed-url": {
            "help": "the source URL of feed files (default: each file's own path)"
        },
        "--single-line": {
            "action": "store_true",
            "help": "no CSV cell holds a line break, so large files can be read by many tasks",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail if an export lacks a needed column",
        },
        "--update-mart": {
            "action": "store_true",
            "help": "also restate the rows of the industry mart that the loads change",
        },
        "--limit": {"type": int, "help": "look up only the first so many catalog ids"},
        "--test-share": {
            "type": float,
            "default": TEST_FRACTION,
            "help": "default: %(default)s",
        },
        "--seed": {"type": int, "default": SEED, "help": "default: %(default)s"},
        "--balanced": {"action": "store_true", "help": "weigh both classes alike"},
        "--industries": {
            "nargs": "*",
            "help": "for industry-trends (default: the first five; without names: all)",
        },
        "--buckets": {
            "type": int,
            "help": "bucket by key, so that upserts shuffle only changes",
        },
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--files-per-batch": {
            "type": int,
            "default": FILES_PER_BATCH,
            "help": "the most files that one batch takes (default: %(default)s)",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 50,
            "help": "rows to print (default: %(default)s)",
        },
    }
