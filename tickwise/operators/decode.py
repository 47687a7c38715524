"""From topic messages to typed ticks, with the checks that guard the decode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.payloads import NOT_A_STRING_LOOK, checked_fields, member_map, payload_text, written_as_string
from tickwise.functions.schemas import Feed


def message_text(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, the payload as UTF-8 text, and the record time."""
    return messages.select(
        "topic", "partition", "offset",
        payload_text(F.col("value")).alias("value"),
        "timestamp",
    )


def decode_messages(messages: DataFrame, feed: Feed, keep: tuple[str, ...] = ("partition", "offset", "timestamp")
                    ) -> DataFrame:
    """One tick per message: the ``keep`` columns and the typed record fields.

    Decoding is permissive: nothing is dropped, a bad field is null, and a
    payload that is not one JSON object gives null in every field.  The
    payload is parsed once, in its own projection, and the field checks read
    that result.
    """
    text = F.col("_text")
    staged = messages.select(*keep, F.col("value").cast("string").alias("_text"))
    parsed = staged.withColumn("_parsed", F.from_json(text, feed.record))
    return parsed.select(*keep, *checked_fields(F.col("_parsed"), text, feed))


def classify_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add ``reason``: why a message cannot become a usable tick, or null.

    ``empty``: no payload bytes.  ``malformed``: not one complete JSON object.
    ``no_key``: the feed's key member is absent, null or not a JSON string.
    """
    text = F.col("value").cast("string")
    key = F.col("_members")[feed.key]
    with_members = messages.withColumn("_members", member_map(text))
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
        .when(F.col("_members").isNull(), F.lit("malformed"))
        .when(key.isNull() | (key.rlike(NOT_A_STRING_LOOK) & ~written_as_string(text, feed.key)), F.lit("no_key"))
    )
    return with_members.withColumn("reason", reason).drop("_members")


def decode_null_profile(messages: DataFrame, feed: Feed) -> DataFrame:
    """Per topic and declared field: well-formed messages and how many decode to null."""
    text = F.col("value").cast("string")
    well_formed = messages.filter(member_map(text).isNotNull())
    decoded = decode_messages(well_formed, feed, keep=("topic",))
    names = [f.name for f in feed.record.fields]
    counts = decoded.groupBy("topic").agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(n).isNull()).alias(n) for n in names],
    )
    return counts.unpivot(["topic", "rows"], names, "field", "null_rows").select(
        "topic", "field", "rows", F.col("null_rows").cast("bigint").alias("null_rows")
    )
