"""Batch jobs for table repair and maintenance. Each is idempotent and safe to retry on failure."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.clock import received_day, start_of_day
from quayside.operators.decoding import Decoder, accepted, rejected
from quayside.operators.lookup import broadcast_if_small, is_small
from quayside.session import cached, collect_small, materialise
from quayside.sinks.table import CHANGE_COLUMN, ORIGIN_COLUMN, Part, Table

TARGET_FILE_BYTES = 256 << 20
MIN_TASK_BYTES = 1 << 20
MAX_DAYS = 100_000

# Column holding the path of the file that currently contains the row.
FILE_COLUMN = "quayside_file"


class VerificationError(RuntimeError):
    """Raised when rewritten files do not contain the same rows as the original files."""


@dataclass(frozen=True)
class ErasureResult:
    """Items left unresolved by an erasure: the number of undecodable messages whose IDs could not
    be checked, and unused folders written by another process that may still contain erased data.
    """

    n_unchecked: int
    foreign_folders: list[str]


def backfill(
    messages: DataFrame,
    decoder: Decoder,
    table: Table,
    days: Sequence[date] | None = None,
) -> None:
    """Decode a landed log into `table`, partitioned by day, overwriting `days` (default: all).

    Days are selected with range predicates on `received_at`, which push down to the Parquet scan.
    """
    old_parts = table.parts
    if days is not None:
        received_at = F.col("received_at")
        day_filters = [
            (received_at >= start_of_day(day))
            & (received_at < start_of_day(day + timedelta(1)))
            for day in days
        ]
        messages = messages.filter(reduce(operator.or_, day_filters, F.lit(False)))
        old_parts = [
            part for part in old_parts if date.fromisoformat(part.partition) in days
        ]
    decoded = decoder(messages).drop("body").select("*", received_day())
    table.commit(table.stage(decoded, partition_by="received_day"), old_parts)


def list_stored_days(table: Table) -> list[date]:
    return sorted(
        {date.fromisoformat(part.partition) for part in table.parts if part.partition}
    )


def replay_quarantine(records: Table, quarantine: Table, decoder: Decoder) -> None:
    """Reprocess quarantined messages and move those that now decode into `records`.

    Records are appended before the quarantine is rewritten, skipping any seq already stored. A
    partial failure therefore loses no data, and the next run completes the replay.
    """
    old_parts = quarantine.parts
    with cached(
        decoder(quarantine.read_parts(old_parts, True).drop("error"))
    ) as decoded:
        recovered = accepted(decoded).drop(ORIGIN_COLUMN)
        # Semi-join first so Spark can broadcast a small recovered set instead of shuffling all seqs.
        existing_seqs = records.read().select("seq").join(recovered, "seq", "left_semi")
        records.append(
            recovered.join(existing_seqs, "seq", "left_anti").select(*recovered.columns)
        )
        quarantine.commit(quarantine.stage(rejected(decoded)), old_parts)


def compact_log(log: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact newly landed files into larger ones, partitioned by day and sorted by queue and seq.

    Works on logs, record tables and quarantine tables without affecting streaming readers. Days
    with no new messages are skipped. Range partitioning spreads a skewed day or queue over as many
    files as needed. The result is committed only if every day's row count and checksum match.
    """
    if not log.exists() and log.columns is None:
        raise FileNotFoundError(
            f"{log.path} is not a table; copy plain files into one with `land`"
        )
    parts = log.parts
    old_parts = [part for part in parts if not part.partition]
    if not old_parts:
        return
    if len(old_parts) < len(parts):
        new_days = log.read_parts(old_parts).select(received_day()).distinct()
        affected_days = {
            str(day) for (day,) in collect_small(new_days, MAX_DAYS, "days")
        }
        old_parts += [part for part in parts if part.partition in affected_days]
    schema_samples = {part.schema: part for part in old_parts}.values()
    if (
        len(
            {
                str(log.read_parts([part]).drop("received_day").dtypes)
                for part in schema_samples
            }
        )
        > 1
    ):
        raise ValueError(
            "these files differ in their columns, and compacting them would lose some"
        )

    messages = (
        log.read_parts(old_parts, True).drop("received_day").select("*", received_day())
    )
    n_bytes = sum(part.n_bytes for part in old_parts)
    parallelism = min(
        log.spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES
    )
    n_files = max(math.ceil(n_bytes / target_file_bytes), parallelism, 1)
    sort_cols = ["received_day", "queue", "seq"]
    sorted_df = messages.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    new_parts = log.stage(sorted_df, partition_by="received_day")

    if not _daily_checksums_match(messages, log.read_parts(new_parts, True)):
        raise VerificationError(
            "the compacted files differ from the log, which stays as it was"
        )
    log.commit(new_parts, old_parts)


def expire_log(log: Table, records: Table, cutoff: datetime) -> None:
    """Delete the messages received before `cutoff` whose seq is in `records`.

    Later partitions of a compacted log are not scanned. Call `log.clean_up()` to reclaim storage.
    """
    cutoff_day = str(cutoff.astimezone(UTC).date())
    candidate_parts = [
        part for part in log.parts if not part.partition or part.partition <= cutoff_day
    ]
    is_expired = F.col("received_at") < cutoff
    expired_seqs = materialise(
        records.read().filter(is_expired).select("seq"), "expired"
    )
    _delete_by_key(log, candidate_parts, expired_seqs, lambda df: df["seq"])


def erase(
    log: Table,
    records: Table,
    decoder: Decoder,
    people: DataFrame,
    field: str = "user_id",
) -> ErasureResult:
    """Delete all data about `people` from a log and its record table, including obsolete files.

    `field` must exist in both `people` and the records produced by `decoder`. Each table is
    scanned independently, so an interrupted erasure can be completed by running it again.
    """
    ids = materialise(
        people.select(field).filter(F.isnotnull(field)).distinct(), "people"
    )
    flagged_ids = ids.withColumn("is_wanted", F.lit(True))
    # Tracking each message's file avoids a second scan, but is not worth a wider shuffle.
    messages = log.read().withColumn(
        FILE_COLUMN, F.input_file_name() if is_small(flagged_ids) else F.lit("")
    )
    decoded = decoder(messages).select("seq", "error", FILE_COLUMN, f"record.{field}")
    joined = decoded.join(broadcast_if_small(flagged_ids), field, "left")
    matches = joined.filter("(is_wanted AND seq IS NOT NULL) OR error IS NOT NULL")
    # Undecodable messages get a null folder, so they are counted but not deleted.
    folder = F.when(F.isnull("error"), _extract_folder(FILE_COLUMN)).alias("folder")
    locations = materialise(matches.select("seq", folder), "erased")
    folder_counts = dict(
        collect_small(
            locations.groupBy("folder").count(), len(log.parts) + 1, "folders"
        )
    )
    n_unchecked = folder_counts.pop(None, 0)
    seqs = locations.filter("folder IS NOT NULL").select("seq")
    _delete_by_key(
        log, log.parts, seqs, lambda df: df["seq"], known=folder_counts.keys()
    )
    _delete_by_key(records, records.parts, ids, lambda df: df["record"][field])
    return ErasureResult(n_unchecked, log.clean_up() + records.clean_up())


def _delete_by_key(
    table: Table,
    parts: Sequence[Part],
    delete_keys: DataFrame,
    key: Callable[[DataFrame], Column],
    known: Collection[str] = (),
) -> None:
    """Delete rows matching the single-column `delete_keys`, rewriting affected parts atomically.

    Folders in `known` are already known to contain a match and skip the initial scan.
    """
    delete_keys = broadcast_if_small(delete_keys)
    old_parts = []
    new_parts = []
    for schema in {part.schema for part in parts}:
        schema_parts = [part for part in parts if part.schema == schema]
        matched_folders = set(known)
        if parts_to_scan := [
            part for part in schema_parts if part.folder not in matched_folders
        ]:
            matched_folders |= _find_folders_with_keys(
                table, parts_to_scan, delete_keys, key
            )
        if affected_parts := [
            part for part in schema_parts if part.folder in matched_folders
        ]:
            df = table.read_parts(affected_parts, with_origin=True)
            retained_df = df.join(delete_keys, key(df) == delete_keys[0], "anti")
            new_parts += table.stage(
                retained_df,
                partition_by="received_day" if affected_parts[0].partition else None,
            )
            old_parts += affected_parts
    if old_parts:
        table.commit(new_parts, old_parts)


def _find_folders_with_keys(
    table: Table,
    parts: Sequence[Part],
    search_keys: DataFrame,
    key: Callable[[DataFrame], Column],
) -> set[str]:
    df = table.read_parts(parts)
    # Project the key with the file name: selecting a nested key later would read the whole record.
    keys = df.select(key(df).alias("key"), F.input_file_name().alias(FILE_COLUMN))
    matches = keys.join(search_keys, keys["key"] == search_keys[0], "semi").select(
        _extract_folder(FILE_COLUMN)
    )
    # With a single part, one match is enough.
    folders = matches.distinct() if len(parts) > 1 else matches.limit(1)
    return {name for (name,) in collect_small(folders, len(parts), "folders")}


def _extract_folder(file: str) -> Column:
    return F.regexp_extract(file, f"({CHANGE_COLUMN}=.*)/", 1)


def _daily_checksums_match(df: DataFrame, other: DataFrame) -> bool:
    # Spark cannot hash maps and skips nulls, so hash complex types as JSON and include null flags.
    values = [
        F.to_json(name) if "<" in dtype else F.col(name) for name, dtype in df.dtypes
    ]
    checksum = F.xxhash64(*values, *map(F.isnull, df.columns)).cast("decimal(20)")
    signed = df.withColumn("sign", F.lit(1)).unionByName(
        other.withColumn("sign", F.lit(-1))
    )
    daily_diffs = signed.groupBy("received_day").agg(
        F.sum("sign").alias("n_rows"), F.sum(checksum * F.col("sign")).alias("checksum")
    )
    return daily_diffs.filter("n_rows != 0 OR checksum != 0").isEmpty()
