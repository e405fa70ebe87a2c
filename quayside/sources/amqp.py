"""Consumer for a live AMQP queue. Each consumer runs as a Spark task; see `streaming.broker`.

A broker deletes a message once it is acknowledged, and only the channel that received it can
acknowledge it. The consumer therefore writes each block to a Parquet file before acknowledging it.
If anything fails in between, the broker redelivers the block. This gives at-least-once delivery:
messages may be duplicated but are never lost.
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, replace
from itertools import cycle
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet

from quayside.sinks.files import TaskFolder
from quayside.sources.settings import QueueSettings

IDLE_SECONDS = 1.0
MAX_RETRY_DELAY_SECONDS = 600
MAX_PREFETCH = 65_535

# Once this marker exists, readers may have already processed the directory, so blocks written
# afterwards do not count as stored.
SEAL_MARKER = "_sealed"


class Delivery(NamedTuple):
    tag: int
    redelivered: bool
    body: bytes | None


class Subscription(Protocol):
    """A channel consuming one queue with manual acknowledgements.

    Implementations raise ConnectionError for retryable failures and PermissionError for rejected
    credentials. Closing the channel requeues all unacknowledged messages.
    """

    def take(self) -> Delivery | None:
        """Return the next delivery, or None if the queue is idle."""

    def acknowledge(self, tag: int) -> None:
        """Acknowledge every delivery up to and including `tag`."""

    def close(self) -> None: ...


Subscribe = Callable[[str, QueueSettings], Subscription]

# Deliveries paired with their arrival timestamps in epoch microseconds.
Block = list[tuple[Delivery, int]]


class PikaSubscription:
    """A Subscription backed by the optional `pika` client, which must be installed on executors."""

    def __init__(self, host: str, settings: QueueSettings):
        import pika

        self._errors = pika.exceptions
        options = {"host": host, "port": settings.port}
        if settings.username is not None or settings.password is not None:
            defaults = pika.ConnectionParameters
            options["credentials"] = pika.PlainCredentials(
                (
                    defaults.DEFAULT_USERNAME
                    if settings.username is None
                    else settings.username
                ),
                (
                    defaults.DEFAULT_PASSWORD
                    if settings.password is None
                    else settings.password
                ),
            )
        # The broker stops delivering at the prefetch limit, so it must cover all unacked messages.
        prefetch = settings.max_count if settings.acknowledge else 0
        idle_timeout = min(IDLE_SECONDS, settings.max_age_ms / 1000)
        with self._translated(), ExitStack() as on_failure:
            self._connection = pika.BlockingConnection(
                pika.ConnectionParameters(**options)
            )
            on_failure.callback(self.close)
            self._channel = self._connection.channel()
            self._channel.basic_qos(prefetch_count=prefetch)
            self._deliveries = self._channel.consume(
                settings.queue, inactivity_timeout=idle_timeout
            )
            on_failure.pop_all()

    def take(self) -> Delivery | None:
        with self._translated():
            method, _, body = next(self._deliveries)
        return (
            Delivery(method.delivery_tag, method.redelivered, body) if method else None
        )

    def acknowledge(self, tag: int) -> None:
        with self._translated():
            self._channel.basic_ack(tag, multiple=True)

    def close(self) -> None:
        with suppress(self._errors.AMQPError):
            self._connection.close()

    @contextmanager
    def _translated(self) -> Iterator[None]:
        """Convert pika exceptions, whose messages may expose the username, to built-in ones."""
        try:
            yield
        except (
            self._errors.ProbableAuthenticationError,
            self._errors.ProbableAccessDeniedError,
        ):
            raise PermissionError("the broker refused the credentials") from None
        except (self._errors.AMQPError, StopIteration) as error:
            raise ConnectionError(type(error).__name__) from None


@dataclass
class ConsumerReport:
    """The result of a consumer run. The next run resumes from `host` and `failures_in_a_row`."""

    queue: str
    host: str | None = None
    n_stored: int = 0
    n_acknowledged: int = 0
    n_failures: int = 0
    failures_in_a_row: int = 0
    is_drained: bool = False
    is_refused: bool = False
    error: str | None = None


CONSUMER_REPORT_SCHEMA = """queue string, host string, n_stored bigint, n_acknowledged bigint,
    n_failures bigint, failures_in_a_row bigint, is_drained boolean, is_refused boolean,
    error string"""


def check_broker_settings(settings: QueueSettings) -> list[str]:
    """Validate the settings for consuming a live queue and return any errors."""
    exceeds_prefetch = settings.acknowledge and settings.max_count > MAX_PREFETCH
    return (
        settings.receiver_problems()
        + [f"count limit above {MAX_PREFETCH}"] * exceeds_prefetch
    )


def retry_delay(settings: QueueSettings, consecutive_failures: int) -> float:
    """Return the exponential backoff delay in seconds, capped at MAX_RETRY_DELAY_SECONDS."""
    backoff = settings.retry_delay_ms / 1000 * 2 ** min(consecutive_failures - 1, 64)
    return max(0, min(backoff, MAX_RETRY_DELAY_SECONDS))


class Consumer:
    """Writes one queue's messages to `folder_uri`, assigning sequence numbers from `seqs`."""

    def __init__(
        self,
        settings: QueueSettings,
        folder_uri: str,
        seqs: range,
        subscribe: Subscribe,
        max_retries: int,
    ):
        self._settings = settings
        self._folder = folder_uri
        self._seqs = seqs
        self._subscribe = subscribe
        self._max_retries = max_retries
        self._report = ConsumerReport(settings.queue)

    def run(
        self,
        duration_seconds: float,
        first_host: str | None = None,
        prior_failures: int = 0,
    ) -> ConsumerReport:
        """Consume for `duration_seconds` from the first connection, or until the queue is idle.

        With acknowledgements disabled, a new channel would restart from the head of the queue, so
        the queue is always read until idle. Each consecutive failure switches to the next host and
        doubles the backoff; an acknowledged block or an idle queue resets it. Once every host has
        been tried, the consumer stops retrying if the backoff exceeds `duration_seconds`.
        """
        report, settings = self._report, self._settings
        report.failures_in_a_row = prior_failures
        host_cycle = cycle(sorted(settings.hosts, key=lambda h: h != first_host))
        deadline = math.inf
        report.host = next(host_cycle)
        while True:
            try:
                with closing(self._subscribe(report.host, settings)) as channel:
                    if settings.acknowledge:
                        deadline = min(deadline, time.monotonic() + duration_seconds)
                    return replace(
                        report,
                        is_drained=self._land_blocks(channel, deadline),
                        failures_in_a_row=0,
                    )
            except OSError as error:
                report.n_failures += 1
                report.failures_in_a_row += 1
                report.host, report.is_refused = next(host_cycle), isinstance(
                    error, PermissionError
                )
                n_attempts = min(report.n_failures, report.failures_in_a_row)
                delay = retry_delay(settings, report.failures_in_a_row)
                backoff_exhausted = (
                    delay > duration_seconds
                    and report.failures_in_a_row >= len(settings.hosts)
                )
                if (
                    report.is_refused
                    or n_attempts > self._max_retries
                    or backoff_exhausted
                ):
                    return replace(report, error=f"{type(error).__name__}: {error}")
                time.sleep(delay)

    def _land_blocks(self, channel: Subscription, deadline: float) -> bool:
        """Write and acknowledge blocks in sequence. Return whether the queue was drained."""
        channel_id = self._seqs.start
        while True:
            block, is_idle = self._take_block(channel, deadline)
            if block:
                self._store(block, channel_id)
            if block and self._settings.acknowledge:
                channel.acknowledge(block[-1][0].tag)
                self._report.n_acknowledged += len(block)
                self._report.failures_in_a_row = 0
            if is_idle or not self._seqs or time.monotonic() > deadline:
                return is_idle

    def _take_block(self, channel: Subscription, deadline: float) -> tuple[Block, bool]:
        """Buffer deliveries until the count or age limit is reached, or the queue is idle.

        Return the block and whether the queue is idle.
        """
        block = []
        capacity = min(self._settings.max_count, len(self._seqs))
        deadline = min(deadline, time.monotonic() + self._settings.max_age_ms / 1000)
        while len(block) < capacity:
            if (delivery := channel.take()) is None:
                return block, True
            block.append((delivery, time.time_ns() // 1000))
            if time.monotonic() > deadline:
                break
        return block, False

    def _store(self, block: Block, channel_id: int) -> None:
        seqs, self._seqs = self._seqs[: len(block)], self._seqs[len(block) :]
        deliveries, timestamps = zip(*block)
        tags, redelivered, bodies = zip(*deliveries)
        columns = {
            "seq": pa.array(seqs, pa.int64()),
            "queue": pa.repeat(self._settings.queue, len(block)),
            "received_at": pa.array(timestamps, pa.timestamp("us", "UTC")),
            "body": pa.array(bodies, pa.binary()),
            "channel_id": pa.repeat(channel_id, len(block)),
            "delivery_tag": pa.array(tags, pa.int64()),
            "redelivered": pa.array(redelivered, pa.bool_()),
        }
        _write_atomically(
            pa.table(columns), self._folder, f"block-{seqs.start}.parquet"
        )
        self._report.n_stored += len(block)


def _write_atomically(table: pa.Table, folder_uri: str, name: str) -> None:
    """Write to a file that Spark ignores, then rename it so readers never see a partial file."""
    folder = TaskFolder(folder_uri)
    folder.files.create_dir(folder.path)
    pyarrow.parquet.write_table(table, folder / f"_{name}", filesystem=folder.files)
    if isinstance(folder.files, pyarrow.fs.LocalFileSystem):
        with open(folder / f"_{name}", "rb") as local_file:
            os.fsync(local_file.fileno())
    folder.files.move(folder / f"_{name}", folder / name)
    if folder.exists(SEAL_MARKER):
        raise RuntimeError("this consumer has outlived its shift")
