"""Time expressions: document-id insertion time and second differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_insert_second(doc_id: Column) -> Column:
    """Unix second encoded by the first eight hex digits of a document id."""
    return F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("bigint")


def id_insert_time(doc_id: Column) -> Column:
    """Insertion time of a store row, from its document id."""
    return F.timestamp_seconds(id_insert_second(doc_id))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def hour_of(ts: Column) -> Column:
    """The UTC hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def minute_of(ts: Column) -> Column:
    """The UTC minute holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)
