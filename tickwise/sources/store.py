"""Writers for window stores and other tables this library owns.

A store is a table with a manifest (see ``manifest``).  Each micro-batch adds a
folder, and replaying a batch after a failure replaces that folder instead of adding
another.  Small folders are merged into larger ones, and a backfill replaces rows
while the stream goes on.  Compacted tables
are written as numbered versions partitioned by window day; a reader takes
each day's newest complete version, so an upsert rewrites only the days it
touches and nothing is overwritten.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.manifest import Folder, commit, read_folders, read_kind, read_manifest, write_folder
from tickwise.sources.tables import file_system

BACKFILL_BATCH_ID = -1
#: Folders of one size that are merged into one of the next.
FAN_OUT = 16
#: Level of a folder written by a backfill, which is not merged again.
REBUILT = 99


def document_ids(insert_second: int, batch_id: int = 0) -> Column:
    """24 lowercase hex digits: 8 of the insertion second, 4 of the batch, 5 of the task and 7 of its row.

    Text order of the ids is insertion order, as with a document store's
    generated ids, so the board and replay operators can read this store.
    """
    row = F.monotonically_increasing_id()  # the task above 33 bits of row number
    parts = ((F.lit(insert_second), 8), (F.lit(batch_id % 65536), 4), (F.shiftright(row, 33), 5),
             (row.bitwiseAND((1 << 33) - 1), 7))
    return F.concat(*(F.lpad(F.lower(F.hex(part.cast("bigint"))), digits, "0") for part, digits in parts))


def write_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Put the rows of micro-batch ``batch_id`` into the store at ``path``, in place of what it put there before.

    Rows get a document id (``_id``) from the write time.  Windows that a backfill has
    made final are left out.  Another ``fmt`` (such as a document database connector
    configured through ``options``, which assigns its own ids) is appended to; such a
    sink must itself make a replayed batch harmless, e.g. by keying
    documents on (key, window_start, batch_id).
    """
    tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if fmt != "parquet":
        tagged.write.format(fmt).options(**(options or {})).mode("append").save()
        return
    spark = batch.sparkSession
    tagged = tagged.withColumn("_id", document_ids(int(time.time()), batch_id))
    while True:
        seen = read_manifest(spark, path)
        if any(f.level and f.first <= batch_id <= f.last for f in seen.folders):
            return
        rows = tagged
        for start, end in seen.final:
            rows = rows.filter(~F.coalesce(within(start, end), F.lit(False)))
        folder = write_folder(rows, path, first=batch_id, last=batch_id)
        others = [f for f in seen.folders if f.level or f.first != batch_id]
        if commit(spark, path, seen.next([*others, folder])):
            break
    merge_folders(spark, path)


def within(start: int, end: int) -> Column:
    """Whether a window lies between two times in microseconds."""
    return (F.unix_micros("window_start") >= start) & (F.unix_micros("window_end") <= end)


def merge_folders(spark: SparkSession, path: str, fan_out: int = FAN_OUT) -> None:
    """Merge the folders of ``fan_out`` micro-batches into one, so many of those into a larger one, and so on.

    A store then has few folders, however many triggers fed it, and each row is
    rewritten a few times only.  If another writer commits in between, merging waits for the next batch.
    """
    for level in range(20):
        seen = read_manifest(spark, path)
        small = [f for f in seen.folders if f.level == level and f.first >= 0]
        if len(small) < fan_out:
            return
        rows = spark.read.parquet(*(f"{path.rstrip('/')}/{f.name}" for f in small)).hint("rebalance")
        merged = write_folder(rows, path, first=min(f.first for f in small), last=max(f.last for f in small), level=level + 1)
        if not commit(spark, path, seen.next([*(f for f in seen.folders if f not in small), merged])):
            return


def replace_windows(spark: SparkSession, path: str, schema: T.StructType, make: Callable[[DataFrame], DataFrame],
                    span: tuple[int, int] | None) -> None:
    """Replace a store's rows by ``make`` of them in one step, and make the windows within ``span`` final.

    A stream that goes on afterwards adds no window within ``span`` again.
    """
    while True:
        seen = read_manifest(spark, path)
        folder = write_folder(make(read_folders(spark, path, list(seen.folders), schema)), path, level=REBUILT)
        if commit(spark, path, seen.next([_covering(folder, seen.folders)], (*seen.final, *([span] if span else [])))):
            return


def _covering(folder: Folder, replaced: tuple[Folder, ...]) -> Folder:
    """``folder`` as the place of all micro-batches in ``replaced``, whose replays then add nothing."""
    return replace(folder, first=min((f.first for f in replaced), default=-1), last=max((f.last for f in replaced), default=-1))


def store_writer(path: str, fmt: str = "parquet", options: dict[str, str] | None = None):
    """A ``foreachBatch`` function appending each micro-batch to the store."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path, fmt, options)
    return _write


def read_store(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """The store's current rows with an explicit schema; a store without rows is empty."""
    if fmt != "parquet":
        return spark.read.format(fmt).options(**(options or {})).schema(schema).load()
    return read_kind(spark, path, "rows", schema)


def store_has_rows(spark: SparkSession, path: str) -> bool:
    return not read_kind(spark, path, "rows", "batch_id bigint").isEmpty()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _versions(spark: SparkSession, path: str, complete_only: bool) -> list[int]:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete_only or fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write committed (has ``_SUCCESS``)."""
    return _versions(spark, path, complete_only=True)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version:08d}"


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_dir(day: int | None) -> str:
    """Folder name of one day partition (``day`` is days since the epoch)."""
    return f"day={NULL_PARTITION if day is None else day}"


def latest_day_versions(spark: SparkSession, path: str) -> dict[str, int]:
    """For each day folder present in a complete version, the newest such version."""
    latest: dict[str, int] = {}
    for version in complete_versions(spark, path):
        fs, hpath = file_system(spark, version_path(path, version))
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("day="):
                latest[name] = version
    return latest


def read_days(spark: SparkSession, path: str, schema: T.StructType,
              days: set[str] | None = None) -> DataFrame | None:
    """Rows of the newest version of each day folder (only ``days`` if given)."""
    latest = latest_day_versions(spark, path)
    paths = [f"{version_path(path, v)}/{d}" for d, v in sorted(latest.items()) if days is None or d in days]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def write_version(df: DataFrame, path: str, *partitions: str) -> str:
    """Write ``df`` as the next version under ``path``; earlier versions stay."""
    versions = _versions(df.sparkSession, path, complete_only=False)
    target = version_path(path, (versions[-1] + 1) if versions else 1)
    df.write.partitionBy(*partitions).parquet(target)
    return target
