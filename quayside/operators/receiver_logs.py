"""Parse receiver log files into typed entries and a daily health report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.clock import utc_date
from quayside.operators.ordered import slice_by_width

LINE_KEY = ["log_id", "line_no"]

# An entry is `yyyy-MM-dd HH:mm:ss.SSS LEVEL message`, with the time in UTC.
ENTRY_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3} (DEBUG|INFO|WARN|ERROR) "
TIMESTAMP_LENGTH = 23

# Regex for each entry kind, matched against the entire message.
START_PREFIX = "consuming from "
KIND_PATTERNS = {
    "stored": "block stored for .+",
    "idle": "nothing waiting in .+",
    "start": f"{START_PREFIX}.+",
    "refused": "unknown first byte -?[0-9]+",
    "failure": "store failed|connection lost",
    "stop": "channel closed",
}

REPORTED_KINDS = {
    "n_starts": "start",
    "n_stores": "stored",
    "n_idle": "idle",
    "n_refused": "refused",
    "n_failures": "failure",
}


def classify_lines(logs: DataFrame) -> DataFrame:
    """Deduplicate lines and set `logged_at`, `level`, `message` and `kind` for log entries only."""
    timestamp = F.expr(f"try_cast(left(line, {TIMESTAMP_LENGTH}) || 'Z' AS timestamp)")
    remainder_sql = f"if(logged_at IS NULL, null, substr(line, {TIMESTAMP_LENGTH + 2}))"
    kind = F.when(F.isnull("message"), None)
    for name, pattern in KIND_PATTERNS.items():
        kind = kind.when(F.col("message").rlike(rf"(?s)\A(?:{pattern})\z"), name)
    return (
        logs.distinct()
        .withColumn("logged_at", F.when(F.col("line").rlike(ENTRY_PATTERN), timestamp))
        .withColumn("level", F.expr(f"substring_index({remainder_sql}, ' ', 1)"))
        .withColumn("message", F.expr(f"substr({remainder_sql}, length(level) + 2)"))
        .withColumn("kind", kind.otherwise("other"))
        .withColumn("is_stack_line", F.col("line").startswith("\t").eqNullSafe(True))
    )


def get_unparsed_lines(lines: DataFrame) -> DataFrame:
    """Return the classified lines that are neither log entries nor part of a stack trace."""
    return lines.filter("logged_at IS NULL AND NOT is_stack_line").select(
        *LINE_KEY, "line"
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Extract log entries from classified lines, adding the queue and stack trace line count."""
    with_entry_no = slice_by_width(lines, ["log_id"], "line_no").running(
        entry_no=(F.max, F.expr("if(logged_at IS NULL, null, line_no)"))
    )
    stack_counts = (
        with_entry_no.rows.filter("is_stack_line")
        .groupBy("log_id", F.expr("entry_no line_no"))
        .count()
    )
    entries = _entries_with_queue(lines)
    return entries.join(stack_counts, LINE_KEY, "left").selectExpr(
        *entries.columns, "int(coalesce(count, 0)) AS n_stack_lines"
    )


def health_report(lines: DataFrame) -> DataFrame:
    """Count active receivers and their log entries by kind, per queue and day.

    Entries before a log's first start entry are grouped under an empty queue name.
    """
    per_receiver = (
        _entries_with_queue(lines)
        .fillna({"queue": ""})
        .groupBy("queue", utc_date("logged_at").alias("log_day"), "log_id")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {n}")
                for n, kind in REPORTED_KINDS.items()
            )
        )
    )
    return per_receiver.groupBy("queue", "log_day").agg(
        F.count("*").alias("n_receivers"),
        *(F.sum(name).alias(name) for name in REPORTED_KINDS),
    )


def _entries_with_queue(lines: DataFrame) -> DataFrame:
    """Return entries with `queue` forward-filled from the latest start entry in the same log."""
    queue_sql = f"substr(message, {len(START_PREFIX) + 1})"
    start = F.expr(f"if(kind = 'start', (line_no, {queue_sql} AS queue), null)")
    entries = slice_by_width(
        lines.filter("logged_at IS NOT NULL"), ["log_id"], "line_no"
    )
    return entries.running(start=(F.max, start)).rows.select(
        *LINE_KEY, "logged_at", "level", "message", "kind", "start.queue"
    )
