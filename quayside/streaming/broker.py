"""Consume live AMQP queues with parallel consumers and write their messages to a log.

Spark requires replayable sources, and a queue cannot be replayed, so receiving runs as a separate
job. Every batch interval it runs a "shift": one round of consumers, one per task, that persist and
acknowledge blocks of messages. Each shift is then appended to the log, which other jobs can
stream, replay and compact.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.sinks.files import count_numbered_files
from quayside.sinks.table import CHANGE_COLUMN, BatchId, Part, Table
from quayside.sources import amqp
from quayside.sources.amqp import (
    CONSUMER_REPORT_SCHEMA,
    Consumer,
    PikaSubscription,
    ConsumerReport,
    Subscribe,
)
from quayside.sources.logs import DELIVERY_LOG_SCHEMA, read_log, stream_log
from quayside.sources.settings import QueueSettings
from quayside.streaming.runner import Run

logger = logging.getLogger(__name__)

# A seq packs the shift ID, consumer index, task attempt and message position, so it is unique per
# message and no task attempt can overwrite another attempt's files.
CONSUMER_BITS = 12
ATTEMPT_BITS = 3
POSITION_BITS = 23


class BrokerReceiver:
    """Writes messages from `queues` to a log at `path` with at-least-once delivery.

    `n_consumers` is either a count applied to every queue or a per-queue mapping, so busy queues
    can have more consumers. Each consumer occupies one core. A queue with acknowledgements disabled
    would redeliver the same messages in every shift, so a single consumer reads it to the end,
    however long that shift takes. `subscribe` overrides the AMQP client.
    """

    def __init__(
        self,
        spark: SparkSession,
        queues: Sequence[QueueSettings],
        path: str,
        n_consumers: int | Mapping[str, int] = 2,
        subscribe: Subscribe = PikaSubscription,
        max_retries: int = 8,
    ):
        self._slots: list[QueueSettings] = []
        for queue in queues:
            if errors := amqp.check_broker_settings(queue):
                raise ValueError(f"queue {queue.queue}: {', '.join(errors)}")
            n_slots = (
                n_consumers
                if isinstance(n_consumers, int)
                else n_consumers[queue.queue]
            )
            self._slots += [queue] * (n_slots if queue.acknowledge else 1)
        if not 1 <= len(self._slots) <= 1 << CONSUMER_BITS:
            raise ValueError(f"a receiver runs 1 to {1 << CONSUMER_BITS} consumers")
        self._last_reports: dict[str, ConsumerReport] = {}
        self._next_tries: dict[str, float] = {}
        self._spark = spark
        self._new_consumer = partial(
            Consumer, subscribe=subscribe, max_retries=max_retries
        )
        self.refused: set[str] = set()
        self.log = Table(spark, path, DELIVERY_LOG_SCHEMA)
        self.log.create()

    def start(self, run: Run) -> StreamingQuery:
        """Run a shift every `run.batch_seconds` until the returned query is stopped."""
        trigger_df = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return run.for_each_batch(
            trigger_df, lambda *_: self.run_shift(run.batch_seconds)
        )

    def drain(self) -> None:
        """Run shifts until every queue is empty. Raise if the remaining queues make no progress."""
        pending = {queue.queue for queue in self._slots}
        while pending - self.refused:
            reports = self.run_shift(math.inf, pending)
            pending = {report.queue for report in reports if not report.is_drained}
            if pending - self.refused and not any(
                report.n_acknowledged for report in reports
            ):
                raise ConnectionError(f"could not drain {', '.join(sorted(pending))}")
        self._raise_if_refused()

    def stream(self) -> DataFrame:
        """Return the log as an unbounded stream for any decoder. Batches arrive in seq order."""
        return stream_log(self._spark, self.log.path, DELIVERY_LOG_SCHEMA)

    def read(self) -> DataFrame:
        """Return the messages written to the log so far."""
        return read_log(self._spark, self.log.path, DELIVERY_LOG_SCHEMA)

    def run_shift(
        self, seconds: float, queue_names: set[str] | None = None
    ) -> list[ConsumerReport]:
        """Consume all due queues, or `queue_names` if given, and return one report per consumer.

        A queue with no reachable host is skipped until its retry delay expires, so one broker's
        outage does not block the other queues. A queue whose credentials are rejected is not
        retried, and a PermissionError is raised once no other queues remain.
        """
        now = time.monotonic()
        due = {
            slot.queue
            for slot in self._slots
            if self._next_tries.get(slot.queue, now) <= now
        }
        slots = [
            queue
            for queue in self._slots
            if queue.queue in (due if queue_names is None else queue_names)
        ]
        reports = self._consume(slots, seconds) if slots else []
        for queue, report in sorted(
            zip(slots, reports), key=lambda x: -x[1].failures_in_a_row
        ):
            self._take_note(queue, report)
        if not self._slots:
            self._raise_if_refused()
        return reports

    def _consume(
        self, slots: list[QueueSettings], seconds: float
    ) -> list[ConsumerReport]:
        shift_id = count_numbered_files(self.log.folder, "_shifts/{}".format)
        if shift_id:
            self._append_shift(shift_id - 1)
        self.log.folder.publish_text(f"_shifts/{shift_id}", "")
        output_uri = self.log.folder.uri(_shift_folder(shift_id))
        create_consumer = self._new_consumer
        last_reports = [
            self._last_reports.get(queue.queue, ConsumerReport(queue.queue))
            for queue in slots
        ]

        def run_consumers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for index in (index for batch in batches for index in batch["id"].tolist()):
                seq_range = _seqs(shift_id, index, TaskContext.get().attemptNumber())
                consumer = create_consumer(slots[index], output_uri, seq_range)
                last_report = last_reports[index]
                yield pd.DataFrame(
                    [
                        consumer.run(
                            seconds, last_report.host, last_report.failures_in_a_row
                        )
                    ]
                )

        tasks_df = self._spark.range(0, len(slots), numPartitions=len(slots))
        try:
            return [
                ConsumerReport(*row)
                for row in tasks_df.mapInPandas(
                    run_consumers, CONSUMER_REPORT_SCHEMA
                ).collect()
            ]
        finally:
            self._append_shift(shift_id)

    def _append_shift(self, shift_id: int) -> None:
        """Commit a shift's blocks to the log. After a crash, the next shift retries the commit."""
        folder = self.log.folder
        shift_dir = _shift_folder(shift_id)
        batch_id = BatchId("shifts", shift_id)
        if self.log.has_applied(batch_id):
            return
        if not folder.exists(f"{shift_dir}/{amqp.SEAL_MARKER}"):
            folder.publish_text(f"{shift_dir}/{amqp.SEAL_MARKER}", "")
        if any(file.startswith("block-") for file in folder.names(shift_dir)):
            part = Part(
                shift_dir,
                folder.n_bytes(shift_dir),
                StructType.fromDDL(DELIVERY_LOG_SCHEMA).json(),
            )
            self.log.commit([part], batch_id=batch_id)

    def _take_note(self, queue: QueueSettings, report: ConsumerReport) -> None:
        delay = amqp.retry_delay(queue, report.failures_in_a_row) if report.error else 0
        self._last_reports[queue.queue] = report
        self._next_tries[queue.queue] = time.monotonic() + delay
        if report.is_refused:
            self.refused.add(queue.queue)
            logger.error("queue %s is given up: %s", queue.queue, report.error)
        elif report.error:
            logger.warning(
                "queue %s waits for %g s: %s", queue.queue, delay, report.error
            )
        elif not queue.acknowledge and not report.is_drained:
            raise RuntimeError(
                f"queue {queue.queue} is too long to read without acknowledging"
            )
        if report.is_refused or (report.is_drained and not queue.acknowledge):
            self._slots = [slot for slot in self._slots if slot.queue != queue.queue]

    def _raise_if_refused(self) -> None:
        if self.refused:
            raise PermissionError(
                f"access was refused for {', '.join(sorted(self.refused))}"
            )


def _shift_folder(shift_id: int) -> str:
    return f"{CHANGE_COLUMN}=shift-{shift_id}"


def _seqs(shift_id: int, consumer_index: int, attempt: int) -> range:
    if attempt >> ATTEMPT_BITS:
        raise RuntimeError("too many attempts of one consumer task")
    first_seq = (
        (shift_id << CONSUMER_BITS | consumer_index) << ATTEMPT_BITS | attempt
    ) << POSITION_BITS
    return range(first_seq, first_seq + (1 << POSITION_BITS))
