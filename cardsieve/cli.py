"""Train a fraud model, score a change feed with it, deliver the alerts and keep the dashboard current."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from cardsieve import commands
from cardsieve.operators.training_data import SEED
from cardsieve.plans.catalogue import discover_queries
from cardsieve.session import build_session
from cardsieve.sources.feed import StartingPosition

_PATH_OPTION_HELP = {
    "store": "root folder of the tables that the jobs write",
    "model": "location of the model",
    "progress": "folder in which the job keeps its progress; one for each job",
    "train": "labelled CSV files to learn from",
    "test": "labelled CSV files to test on",
    "history": "labelled Parquet history",
    "reviewed": "newly labelled Parquet history",
    "source": "Parquet files with the 21 transaction columns",
    "data": "folder with one NAME.parquet for each input table",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *locations: str, **settings) -> argparse.ArgumentParser:
        options = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **settings,
        )
        options.set_defaults(command=command)
        for name in locations:
            options.add_argument(
                f"--{name}", required=True, metavar="PATH", help=_PATH_OPTION_HELP[name]
            )
        if "progress" in locations:
            options.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, such as every '10 seconds'",
            )
        return options

    options = add(commands.train, "train", "test", "model", "store")
    options.add_argument(
        "--seed", type=int, default=SEED, help="for balancing and for the forest"
    )

    options = add(commands.retrain, "history", "reviewed", "model", "store")
    options.add_argument(
        "--holdout",
        required=True,
        type=datetime.fromisoformat,
        help="judge from this UTC time on",
    )

    add(commands.restore, "model").add_argument("version", type=int)

    options = add(commands.ingest, "source", "store")
    options.add_argument(
        "--load-id", required=True, help="a load is taken only once under each id"
    )

    options = add(commands.score, "model", "store", "progress")
    _add_feed_options(options, required=True)
    options.add_argument(
        "--only-fraud", action="store_true", help="write no success notices"
    )
    options.add_argument(
        "--follow-model", action="store_true", help="switch to a newly published model"
    )
    options.add_argument(
        "--single-alerts",
        action="store_true",
        help="request each cancellation only once",
    )
    _add_database_options(options, "also append the scored rows to this database")

    add(commands.replay, "model", "store")

    options = add(commands.deliver, "store", "progress")
    target = options.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--chat-id",
        help=f"post to this chat, at the address in {commands.CHAT_URL_VARIABLE}",
    )
    target.add_argument(
        "--drop-folder", metavar="PATH", help="leave the messages here for a relay"
    )
    options.add_argument(
        "--senders", type=int, default=8, help="tasks that send at once"
    )

    options = add(commands.track, "store", "progress")
    options.add_argument("job", choices=commands.TRACKED_OUTPUTS)
    _add_feed_options(options, required=False)
    options.add_argument(
        "--model", metavar="PATH", help="for the jobs that score messages"
    )
    options.add_argument(
        "--history", metavar="PATH", help="labelled Parquet history, for enriched_feed"
    )

    options = add(commands.dashboard, "store")
    options.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a UTC time; the default is now"
    )
    _add_database_options(options, "take the panels from this database")

    options = add(commands.backfill, "store", "model")
    options.add_argument("--load-id", help="repeat it to complete a run that broke off")

    options = add(commands.compact, "store")
    options.add_argument(
        "--until",
        type=date.fromisoformat,
        help="leave later dates of the scored table alone",
    )

    options = add(commands.archive, "store")
    options.add_argument(
        "--before", required=True, type=datetime.fromisoformat, help="a UTC time"
    )

    add(commands.sql, "store").add_argument("statement")

    queries = discover_queries()
    listing = "".join(
        f"\n  {name:36}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    options = add(
        commands.query,
        "data",
        epilog=f"queries:{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    options.add_argument("name", choices=queries, metavar="NAME")
    options.add_argument(
        "--output",
        metavar="PATH",
        help="write the result here as Parquet instead of showing it",
    )
    return parser


def _add_feed_options(options: argparse.ArgumentParser, *, required: bool) -> None:
    source = options.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read this change topic"
    )
    source.add_argument(
        "--files", metavar="PATH", help="read a Parquet archive of the change topic"
    )
    _add_passthrough_options(options, "--kafka-option", "for Spark's Kafka source")
    options.add_argument(
        "--start",
        type=_starting_point,
        help="where the first start begins: earliest (default for files), latest (default for Kafka) or a UTC time",
    )


def _add_database_options(options: argparse.ArgumentParser, purpose: str) -> None:
    options.add_argument("--database", metavar="JDBC_URL", help=purpose)
    options.add_argument(
        "--database-user",
        help=f"the password is read from {commands.DATABASE_PASSWORD_VARIABLE}",
    )
    _add_passthrough_options(options, "--database-option", "for Spark's JDBC source")


def _add_passthrough_options(
    options: argparse.ArgumentParser, flag: str, purpose: str
) -> None:
    options.add_argument(
        flag,
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
        help=purpose,
    )


def _starting_point(text: str) -> StartingPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)
