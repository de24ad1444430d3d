"""The command line: one command per job. The exit status is 0 only if the job ran and its checks passed."""

import argparse
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from commitlake import commands
from commitlake.errors import LakeError
from commitlake.lake import MART_TABLE, RAW_TABLE, Lake
from commitlake.ml.classifier import ForestSettings
from commitlake.operators.log_search import DEFAULT_LIMIT
from commitlake.plans.refresh import STAGES
from commitlake.plans.reports import REPORTS
from commitlake.plans.rollout import CANARY_SHARE
from commitlake.plans.stage_log import log
from commitlake.queries.catalog import QUERIES
from commitlake.scratch import temporary_scratch
from commitlake.session import build_session
from commitlake.sources.commit_api import PAGE_URL, Retries


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    _configure_logging()
    lake = Lake(build_session(args.master), args.lake, args.catalog_prefix)
    try:
        with temporary_scratch(lake.spark):
            return 1 if args.run(lake, args) is False else 0
    except LakeError as error:
        print(f"commitlake: {error}", file=sys.stderr)
        return 1


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each command's help is the docstring of its function in ``commands``."""
    parser = argparse.ArgumentParser(
        prog="commitlake", description="Commit analytics on Spark."
    )
    parser.add_argument(
        "--lake", default="lake", help="root folder of the lake (default: %(default)s)"
    )
    parser.add_argument(
        "--catalog-prefix", default="", help="text to put before each catalog namespace"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--now",
        type=_moment,
        default=datetime.now(UTC),
        help="the clock, as ISO 8601 (UTC)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    pages = argparse.ArgumentParser(add_help=False)
    source = pages.add_mutually_exclusive_group()
    source.add_argument(
        "--repositories", nargs="+", metavar="OWNER/NAME", help="ask the API for these"
    )
    source.add_argument(
        "--repository-list",
        metavar="PATH",
        help="ask for those in a text file, one per line",
    )
    source.add_argument(
        "--data-dir",
        help="use the recorded answers in this folder's commit_pages instead",
    )
    pages.add_argument(
        "--url",
        default=PAGE_URL,
        help="address of a page, with {repository} to fill in",
    )
    pages.add_argument(
        "--attempts",
        type=int,
        default=Retries.attempts,
        help="per repository (default: %(default)s)",
    )
    pages.add_argument(
        "--wait",
        type=float,
        default=Retries.wait_seconds,
        help="seconds before the second attempt",
    )

    snapshots = argparse.ArgumentParser(add_help=False)
    snapshots.add_argument(
        "--data-dir",
        help="take snapshots from this folder's tables, not from the raw store",
    )

    learning = argparse.ArgumentParser(add_help=False)
    learning.add_argument(
        "--table",
        default=RAW_TABLE,
        help="the commits to learn from (default: %(default)s)",
    )

    forest = argparse.ArgumentParser(add_help=False)
    forest.add_argument("--trees", type=int, default=ForestSettings.n_estimators)
    forest.add_argument("--depth", type=int, default=ForestSettings.max_depth)

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    output.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print otherwise (default: %(default)s)",
    )

    refresh = command(commands.refresh, pages, forest)
    refresh.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last refresh finished",
    )
    command(commands.ingest, pages)
    command(commands.load, snapshots).add_argument(
        "--snapshot", help="load this one instead of the latest"
    )
    validate = command(commands.validate)
    validate.add_argument("--table", default=RAW_TABLE)
    validate.add_argument(
        "--report-only", action="store_true", help="succeed even if a check fails"
    )
    command(commands.quarantine).add_argument("--table", default=RAW_TABLE)
    variant = command(commands.build_mart).add_mutually_exclusive_group()
    variant.add_argument(
        "--incremental",
        action="store_true",
        help="write only the loads that are new or changed",
    )
    variant.add_argument(
        "--by-email",
        action="store_true",
        help="build the mart that multiplies no commit",
    )
    command(commands.check_layers)
    features = command(commands.build_features)
    features.add_argument(
        "--sources",
        nargs="+",
        default=[MART_TABLE, RAW_TABLE],
        help="read the first table that exists",
    )
    command(commands.update_author_features)
    command(commands.import_runs).add_argument(
        "--data-dir", required=True, help="folder of the four tables of runs"
    )
    command(commands.train, learning, forest).add_argument(
        "--upload-to", help="folder for an extra copy"
    )
    command(commands.predict).add_argument(
        "--version", type=int, help="default: the one in service"
    )
    command(commands.monitor)
    command(commands.retrain, learning, forest)
    canary = command(commands.canary)
    canary.add_argument("version", type=int, help="the challenger")
    canary.add_argument(
        "--share",
        type=float,
        default=CANARY_SHARE,
        help="of the commits (default: %(default)s)",
    )
    canary.add_argument(
        "--hours",
        type=float,
        default=24,
        help="how far to look back (default: %(default)s)",
    )
    command(commands.release, forest)
    command(commands.roll_back)
    command(commands.backfill, snapshots).add_argument(
        "--again", nargs="+", default=[], metavar="SNAPSHOT"
    )
    command(commands.update_history, snapshots)
    command(commands.backup).add_argument(
        "--backups", help="folder of the backups (default: in the lake)"
    )
    restore = command(commands.restore)
    restore.add_argument("name", help="as in db_backup_20250701_000000")
    restore.add_argument(
        "--backups", help="folder of the backups (default: in the lake)"
    )
    command(commands.erase).add_argument(
        "email_list", metavar="PATH", help="a text file with one email per line"
    )
    command(commands.accept)
    command(commands.inspect)
    command(commands.unused_folders)
    command(commands.sql, output).add_argument("statement")
    command(commands.report, output).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    stream = command(commands.stream)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--data-dir",
        help="folder of the table in which files arrive (default: the raw store)",
    )
    stream.add_argument(
        "--follow", action="store_true", help="keep running after catching up"
    )
    logs = command(commands.logs)
    logs.add_argument(
        "--label", type=_pair, action="append", default=[], metavar="LABEL=VALUE"
    )
    logs.add_argument(
        "--match", type=_pair, action="append", default=[], metavar="LABEL=PATTERN"
    )
    logs.add_argument("--contains", metavar="TEXT")
    logs.add_argument(
        "--hours",
        type=float,
        default=1,
        help="how far to look back (default: %(default)s)",
    )
    logs.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    query = command(commands.query, output)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {run.__doc__}" for name, run in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    return parser


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    label, value = text.split("=", 1)
    return label, value


def _configure_logging() -> None:
    """Log in the bar-separated format that the log jobs parse."""
    formatter = logging.Formatter(
        "%(asctime)s | %(levelname)s | %(message)s", "%Y-%m-%d %H:%M:%S"
    )
    formatter.converter = time.gmtime
    handler = logging.StreamHandler(sys.stdout)
    handler.setFormatter(formatter)
    logging.basicConfig(handlers=[handler])
    log.setLevel(logging.INFO)
