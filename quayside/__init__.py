"""Reliable ingestion of queued messages into typed tables with Spark."""

import sys

from pyspark import cloudpickle

from quayside.functions.avro_schema import SchemaError
from quayside.operators.blocks import assign_blocks, configured_limits, fixed_limits
from quayside.operators.decoding import (
    accepted,
    decode_avro,
    decode_raw,
    decode_text,
    decode_versioned,
    decode_with,
    decode_with_factory,
    parse_with,
    records,
    rejected,
    unframe,
)
from quayside.operators.maintenance import compact_log, erase, expire_log
from quayside.operators.rejects import outcome_report
from quayside.session import get_session
from quayside.sinks.table import Table
from quayside.sources.file_queue import Receipts
from quayside.sources.logs import read_log, stream_log
from quayside.sources.settings import QueueSettings
from quayside.streaming.broker import BrokerReceiver
from quayside.streaming.configured import ConfiguredIngest
from quayside.streaming.ingest import Destination, consume, ingest, land, land_in_blocks
from quayside.streaming.runner import Run

# Pickle executor-side functions by value so they are serialized with their tasks. This package
# then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BrokerReceiver",
    "ConfiguredIngest",
    "Destination",
    "QueueSettings",
    "Receipts",
    "Run",
    "SchemaError",
    "Table",
    "accepted",
    "assign_blocks",
    "compact_log",
    "configured_limits",
    "consume",
    "decode_avro",
    "decode_raw",
    "decode_text",
    "decode_versioned",
    "decode_with",
    "decode_with_factory",
    "erase",
    "expire_log",
    "fixed_limits",
    "get_session",
    "ingest",
    "land",
    "land_in_blocks",
    "outcome_report",
    "parse_with",
    "read_log",
    "records",
    "rejected",
    "stream_log",
    "unframe",
]
