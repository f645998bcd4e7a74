"""The command line: run a job or a stream by name."""

import argparse
import json
import logging
import signal
import sys
import threading
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pairsync.jobs.registry import JOBS, run_job
from pairsync.jobs.run import SUCCEEDED
from pairsync.session import build_session
from pairsync.sources.schemas import INPUT_TABLES
from pairsync.sources.warehouse import Warehouse
from pairsync.streaming import activity, captures, price_alerts, replies, requests
from pairsync.streaming.runner import StreamRunner

STREAMS = {
    "update-service": requests.start_update_service,
    "update-requests": requests.start_updates,
    "ingestion-requests": requests.start_ingestion,
    "gpc-prices": captures.start_price_refresh,
    "product-states": captures.start_product_states,
    "suggestion-replies": replies.start,
    "price-alerts": price_alerts.start,
    "audit-windows": activity.start_audit_windows,
    "review-slots": activity.start_review_slots,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value or "true")
    except ValueError:
        return name, value


def _parse_input(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in INPUT_TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(INPUT_TABLES)}"
        )
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    common.add_argument(
        "--input", type=_parse_input, action="append", default=[], metavar="TABLE=PATH"
    )
    common.add_argument(
        "--warehouse", required=True, help="the folder that jobs write to"
    )
    common.add_argument("--master", help="a Spark master, unless spark-submit sets one")
    common.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME[=VALUE]",
    )

    parser = argparse.ArgumentParser(prog="pairsync", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    job = subparsers.add_parser("run", parents=[common], help="run a job")
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--run-at",
        type=_parse_timestamp,
        help="the time of the run, UTC unless stated (default: now)",
    )
    job.add_argument(
        "--time-limit",
        type=float,
        default=float("inf"),
        help="seconds after which no step is begun",
    )
    stream = subparsers.add_parser("stream", parents=[common], help="run a stream")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--remember-for",
        default=StreamRunner.remember_for,
        help="how long request ids stay in state",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job or stream and return 0 on success. Jobs also print their result as a single line of JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("pairsync").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(args.master), args.data, args.warehouse, **dict(args.input)
    )
    if args.command == "stream":
        runner = StreamRunner(warehouse, args.interval, remember_for=args.remember_for)
        STREAMS[args.name](runner, **dict(args.option)).awaitTermination()
        return 0

    stop_event = threading.Event()
    deadline = time.monotonic() + args.time_limit
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        result = run_job(
            args.name,
            warehouse,
            args.run_at,
            lambda _: stop_event.is_set() or time.monotonic() > deadline,
            **dict(args.option),
        )
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    print(json.dumps(vars(result), default=repr))
    return 0 if result.status == SUCCEEDED else 1
