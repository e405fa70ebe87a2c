"""Receive queued messages, ingest them into typed tables, and report on them."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from quayside.operators.maintenance import compact_log
from quayside.plans import all_jobs
from quayside.session import cached, get_session, write_parquet
from quayside.sinks.table import Table
from quayside.sources.amqp import check_broker_settings
from quayside.sources.settings import QUEUE_CONFIGS_SCHEMA, load_settings
from quayside.streaming.broker import BrokerReceiver
from quayside.streaming.configured import ingest_queues
from quayside.streaming.runner import Run

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name:26} {job.__doc__.splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of tables."""
    result_df = all_jobs()[arguments.job](get_session(), arguments.data_dir)
    if arguments.output:
        write_parquet(result_df, arguments.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _ingest(arguments: argparse.Namespace) -> None:
    """Decode every configured queue in the given landed logs into tables."""
    spark = get_session()
    custom_decoder_ref = (
        {"custom": arguments.custom_decoder} if arguments.custom_decoder else {}
    )
    decoder_refs = custom_decoder_ref | dict(arguments.decoder)
    job = ingest_queues(
        spark,
        logs=dict(arguments.log),
        settings_path=arguments.settings,
        schemas_path=arguments.schemas,
        output=arguments.output,
        run=Run(arguments.progress, arguments.batch_seconds, arguments.drain),
        decoders={
            name: pkgutil.resolve_name(ref) for name, ref in decoder_refs.items()
        },
    )
    if arguments.drain and arguments.report:
        write_parquet(job.report(), arguments.report)
    elif arguments.drain:
        with cached(job.report().orderBy("log_name", "queue")) as report_df:
            report_df.show(report_df.count(), truncate=False)
    elif job.records:
        spark.streams.awaitAnyTermination()


def _receive(arguments: argparse.Namespace) -> None:
    """Consume messages from live AMQP queues and land them in a log."""
    spark = get_session()
    passwords = (
        json.loads(arguments.passwords.read_text()) if arguments.passwords else None
    )
    configs_df = spark.read.schema(QUEUE_CONFIGS_SCHEMA).parquet(arguments.settings)
    valid_queues = []
    for settings in load_settings(configs_df, passwords):
        if errors := check_broker_settings(settings):
            logger.warning(
                "queue %s is not received: %s", settings.queue, ", ".join(errors)
            )
        else:
            valid_queues.append(settings)
    receiver = BrokerReceiver(
        spark, valid_queues, arguments.output, arguments.consumers
    )
    if arguments.drain:
        receiver.drain()
    else:
        receiver.start(
            Run(arguments.progress, arguments.batch_seconds)
        ).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a landed log or a record table, and list the folders that it no longer uses."""
    table = Table(get_session(), arguments.table)
    compact_log(table)
    print("\n".join(table.unused_folders()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    add_command("compact", _compact).add_argument(
        "table", help="folder of a table that nobody is writing"
    )

    run = add_command("run", _run_job)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder that holds <table>.parquet")
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )

    ingest = add_command("ingest", _ingest)
    receive = add_command("receive", _receive)
    for command in (ingest, receive):
        command.add_argument("--settings", required=True, help="table of queue configs")
        command.add_argument(
            "--output", required=True, help="shared folder for what is stored"
        )
        command.add_argument(
            "--progress", required=True, help="shared folder for checkpoints"
        )
        command.add_argument("--batch-seconds", type=float, default=Run.batch_seconds)
        command.add_argument(
            "--drain", action="store_true", help="stop when nothing is waiting"
        )
    ingest.add_argument(
        "--log", required=True, nargs=2, action="append", metavar=("NAME", "PATH")
    )
    ingest.add_argument("--schemas", required=True, help="table of Avro schemas")
    ingest.add_argument(
        "--custom-decoder", metavar="MODULE:FUNCTION", help="the decoder 'custom'"
    )
    ingest.add_argument(
        "--decoder",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "MODULE:FUNCTION"),
    )
    ingest.add_argument(
        "--report", help="after draining, write the report to this new folder"
    )
    receive.add_argument(
        "--consumers", type=int, default=2, help="parallel consumers per queue"
    )
    receive.add_argument(
        "--passwords", type=Path, help="JSON file of passwords by user name"
    )
    return parser
