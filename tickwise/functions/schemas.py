"""Schemas of the landed tables and descriptions of the two feeds.

A :class:`Feed` holds everything that differs between the asset job and the
exchange job (payload schema, key, which fields take the window's first
value and which its mean), so one implementation serves both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

POLL_LOG_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REFRESH_LOG_SCHEMA = T.StructType([
    T.StructField("refresh_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("n_intervals", T.IntegerType()),
    T.StructField("refreshed_at", T.TimestampType()),
])


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass(frozen=True)
class Feed:
    """Static description of one market feed."""

    name: str                 # feed name in the response log: 'assets' / 'exchanges'
    topic: str                # topic the producer publishes to
    key: str                  # record field that identifies the instrument
    record: T.StructType      # typed payload, as published and decoded
    firsts: tuple[str, ...]   # fields a window takes from its earliest tick
    means: tuple[str, ...]    # fields a window averages
    board: tuple[str, ...]    # board columns, in the order the dashboard reads them

    @property
    def window_fields(self) -> list[str]:
        """Record fields kept by the window aggregate, in record order."""
        kept = set(self.firsts) | set(self.means)
        return [f.name for f in self.record.fields if f.name in kept]

    @property
    def store_schema(self) -> T.StructType:
        """Schema of the stored window rows, as exported with document ids."""
        types = {f.name: f.dataType for f in self.record.fields}
        fields = [T.StructField("_id", T.StringType()), T.StructField(self.key, T.StringType())]
        fields += [T.StructField(n, types[n]) for n in self.window_fields]
        fields += [
            T.StructField("batch_id", T.LongType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
        ]
        return T.StructType(fields)

    @property
    def window_schema(self) -> T.StructType:
        """Schema of one window row: bounds, key and aggregated fields."""
        types = {f.name: f.dataType for f in self.record.fields}
        fields = [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField(self.key, T.StringType()),
        ]
        fields += [T.StructField(n, types[n]) for n in self.window_fields]
        return T.StructType(fields)

    @property
    def window_store_schema(self) -> T.StructType:
        """Schema of a window store this library writes: window rows plus batch id."""
        return T.StructType([*self.window_schema.fields, T.StructField("batch_id", T.LongType())])

    @property
    def int_fields(self) -> list[str]:
        return [f.name for f in self.record.fields if isinstance(f.dataType, T.ShortType)]

    @property
    def double_fields(self) -> list[str]:
        return [f.name for f in self.record.fields if isinstance(f.dataType, T.DoubleType)]

    @property
    def text_fields(self) -> list[str]:
        return [f.name for f in self.record.fields if isinstance(f.dataType, T.StringType)]


ASSETS = Feed(
    name="assets",
    topic="market.assets",
    key="id",
    record=_struct([
        ("id", T.StringType()),
        ("rank", T.ShortType()),
        ("symbol", T.StringType()),
        ("name", T.StringType()),
        ("supply", T.DoubleType()),
        ("maxSupply", T.DoubleType()),
        ("marketCapUsd", T.DoubleType()),
        ("volumeUsd24Hr", T.DoubleType()),
        ("priceUsd", T.DoubleType()),
        ("changePercent24Hr", T.DoubleType()),
        ("vwap24Hr", T.DoubleType()),
        ("explorer", T.StringType()),
    ]),
    firsts=("rank", "symbol", "name"),
    means=("supply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr"),
    board=("id", "rank", "symbol", "name", "supply", "marketCapUsd", "volumeUsd24Hr",
           "priceUsd", "changePercent24Hr", "vwap24Hr"),
)

EXCHANGES = Feed(
    name="exchanges",
    topic="market.exchanges",
    key="exchangeId",
    record=_struct([
        ("exchangeId", T.StringType()),
        ("name", T.StringType()),
        ("rank", T.ShortType()),
        ("percentTotalVolume", T.DoubleType()),
        ("volumeUsd", T.DoubleType()),
        ("tradingPairs", T.ShortType()),
    ]),
    firsts=("name", "rank", "tradingPairs"),
    means=("percentTotalVolume", "volumeUsd"),
    board=("exchangeId", "name", "percentTotalVolume", "rank", "tradingPairs", "volumeUsd"),
)

ASSET_STORE_SCHEMA = ASSETS.store_schema
EXCHANGE_STORE_SCHEMA = EXCHANGES.store_schema
