"""CLI argument parsing, signal handling and exit codes. Commands are defined in `wickwork.commands`."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date
from threading import Event

from wickwork import commands
from wickwork.jobs.gates import QualityGateError
from wickwork.plans import all_queries
from wickwork.session import build_session
from wickwork.sources.topics import open_topic
from wickwork.streaming.runner import TRIGGER_INTERVAL, StreamRun

logger = logging.getLogger(__name__)

# argparse settings for each command parameter. Defaults come from the command's signature.
_OPTIONS = {
    "after_stored": {
        "action": "store_true",
        "help": "skip offsets that bronze has reached, after a lost checkpoint",
    },
    "bronze": {"help": "the bronze table"},
    "commits": {"help": "the table of committed offsets"},
    "data": {"help": "the folder of the input tables"},
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the trade dates to rebuild, as YYYY-MM-DD",
    },
    "delay": {
        "type": int,
        "help": "seconds of event time to wait for ticks that are out of order",
    },
    "delivery": {"help": "the table of backfilled ticks"},
    "future": {
        "help": "a table to divert future-stamped ticks to, so that they don't move the watermark"
    },
    "group": {"help": "the consumer group"},
    "lead": {
        "type": int,
        "help": "seconds that a tick's time may be ahead of its message's",
    },
    "max_rows": {"type": int, "help": "the most rows that the table may have"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of the queries that `queries` lists",
    },
    "notify": {"type": open_topic, "help": "a topic to publish the alerts to"},
    "operator": {"choices": commands.STREAM_OPERATORS, "help": "what to compute"},
    "output": {"help": "the folder to write to"},
    "quotes": {"help": "the table of feed quotes"},
    "record_time": {
        "action": "store_true",
        "help": "go by the time of the message instead of the tick's own",
    },
    "rejected": {"help": "the table for rows that don't fit the bronze schema"},
    "rows": {"type": int, "help": "the number of rows to show"},
    "silver": {"help": "the silver table"},
    "symbols": {
        "help": "the allowed symbols: a table that has each once, or list:AAA,BBB"
    },
    "table": {"help": "the table's folder"},
    "target": {"type": open_topic, "help": "the topic to publish to"},
    "threshold": {
        "type": float,
        "help": "the spread in percent above which a candle alerts",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `commands.COMMANDS`."""
    parser = argparse.ArgumentParser(
        "wickwork", description="Market tick ingestion, quality control and analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--delta",
            action="store_true",
            help="work with Delta tables, and ingest into one",
        )
        for parameter in inspect.signature(command).parameters.values():
            _add_option(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "topic":
        parser.add_argument(
            "--topic",
            required=True,
            help="kafka://host:port/name, or a folder of Parquet messages",
        )
    elif parameter.name == "run":
        parser.add_argument(
            "--checkpoint",
            required=True,
            help="the folder from which the stream resumes",
        )
        parser.add_argument(
            "--continuous",
            action="store_true",
            help="keep running, instead of ending when caught up",
        )
        parser.add_argument(
            "--interval",
            default=TRIGGER_INTERVAL,
            help="time between batches (default: %(default)s)",
        )
        parser.add_argument(
            "--batch-limit",
            type=int,
            help="the most Kafka messages, or topic files, in a batch",
        )
        parser.add_argument(
            "--stop-file",
            help="finish the current batch and stop once this file exists",
        )
    elif parameter.name not in ("spark", "delta"):
        option = dict(
            _OPTIONS[parameter.name], required=parameter.default is parameter.empty
        )
        if not option["required"] and parameter.default:
            option.update(
                default=parameter.default,
                help=f"{option['help']} (default: %(default)s)",
            )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


@contextmanager
def _stop_on_signals(stop: Event) -> Iterator[None]:
    """Set `stop` on SIGINT or SIGTERM so the job can finish writing and shut down gracefully."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _execute(command: Callable[..., None], options: argparse.Namespace) -> None:
    parameters = inspect.signature(command).parameters
    stop = Event()
    values = {
        **vars(options),
        "spark": build_session(f"wickwork {command.__name__}", options.delta),
    }
    if "topic" in parameters:
        values["topic"] = open_topic(options.topic, values.get("batch_limit"))
    if "run" in parameters:
        values["run"] = StreamRun(
            options.checkpoint,
            options.continuous,
            options.interval,
            stop,
            options.stop_file,
        )
    needs_graceful_shutdown = "run" in parameters or command is commands.publish
    with _stop_on_signals(stop) if needs_graceful_shutdown else nullcontext():
        command(**{name: values[name] for name in parameters})


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 on an error or a quality gate failure."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _execute(options.command, options)
    except QualityGateError as error:
        logger.error("Stopped: %s", error)
        return 1
    except Exception:
        logger.exception("The command failed")
        return 1
    return 0
