"""The command line. Exit status 0 is success, 1 an error, 2 wrong usage and 3 a run that checks blocked."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from tallyhawk import commands
from tallyhawk.errors import TallyhawkError
from tallyhawk.privacy.release import DEFAULT_POLICY
from tallyhawk.queries import discover_queries
from tallyhawk.session import build_session
from tallyhawk.settings import Settings


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return (
            options.command(
                commands.Invocation(build_session(), options, Settings.from_env())
            )
            or 0
        )
    except TallyhawkError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhawk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(
        command: Callable, *shared: Callable, needs: str = "out"
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--data",
            metavar="DIR",
            required=needs == "data",
            help="folder of input tables",
        )
        sub.add_argument(
            "--out",
            metavar="DIR",
            required=needs == "out",
            help="folder of output tables",
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to show"
        )
        for add_options in shared:
            add_options(sub)
        return sub

    add(commands.run, needs="data").add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    add(commands.load_bronze, _downloads, _years)
    history = add(commands.load_history, _service)
    history.add_argument(
        "--use-cache", action="store_true", help="fall back to earlier answers"
    )
    refresh = add(commands.refresh, _downloads, _service, _severities)
    refresh.add_argument("--year", type=int, required=True)
    refresh.add_argument(
        "--full-suite",
        action="store_true",
        help="run every test, not only the load checks",
    )
    build = add(commands.build, _severities)
    build.add_argument(
        "--stored",
        action="store_true",
        help="read the loaded bronze and histories, not the inputs",
    )
    sql = add(commands.sql)
    sql.add_argument("query")
    sql.add_argument(
        "--released",
        action="store_true",
        help="read the dashboard release, in which vendors are masked",
    )
    add(commands.export)
    publish = add(commands.publish, _database)
    publish.add_argument(
        "--origin", default="command line", help="who or what publishes, for the log"
    )
    publish.add_argument(
        "--dry-run", action="store_true", help="count and write nothing"
    )
    add(commands.runs, _database)
    add(commands.decide, _database).add_argument("--user", required=True)
    take = add(commands.take, _database)
    take.add_argument("--user", required=True)
    take.add_argument("--note")
    add(commands.queue, _database)
    add(commands.operational, _downloads, _years)
    add(commands.reload_lake, _database)
    add(commands.poll, _database).add_argument(
        "--consumer", default="lake", help="whose cursor to use"
    )
    add(commands.refetch, _database).add_argument(
        "--keys", required=True, help="Parquet table with an entry_id column"
    )
    sync = add(commands.sync, _database)
    sync.add_argument("target", choices=["lake", "replica", "rollup", "status"])
    sync.add_argument(
        "--feed",
        metavar="DIR",
        required=True,
        help="folder in which Parquet files land",
    )
    sync.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; by default drain and stop",
    )
    add(commands.release, _database).add_argument("role", choices=DEFAULT_POLICY)
    return parser


def _years(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--years", type=int, nargs="+", required=True)


def _service(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--url",
        help="live service, with {registry_id} in it; by default recorded responses are read",
    )


def _severities(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--only-warn",
        nargs="+",
        default=(),
        metavar="CHECK",
        help="tests that must not block",
    )


def _downloads(parser: argparse.ArgumentParser) -> None:
    formats = parser.add_mutually_exclusive_group()
    formats.add_argument(
        "--csv",
        metavar="DIR",
        help="read the lines from yearly CSV files, not from ledger_raw",
    )
    formats.add_argument(
        "--zip", metavar="DIR", help="read the lines from yearly ZIP archives"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV value spans lines, which is faster to read",
    )


def _database(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="use this operational database in place of files"
    )
