"""The streaming window jobs: topic -> ticks -> watermarked windows -> store.

One plan serves both feeds.  The store query runs in append mode, so a
window is written once, when the watermark (newest record time minus the
delay) passes its end; each micro-batch is tagged with its id and added to the
store as a whole, so a batch replayed after a failure replaces its own rows.  The checkpoint keeps offsets and window state; a
restart resumes from it.  A fresh checkpoint next to a non-empty store is
refused, because batch ids would restart at 0 and overwrite old batches.
Stored rows get document ids, so the board and replay operators read the
store directly; window state lives in RocksDB unless the session chose
another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickwise.functions.schemas import MESSAGE_SCHEMA, Feed
from tickwise.operators.decode import decode_messages
from tickwise.operators.windows import TICK_ORDER, WATERMARK_DELAY, window_aggregate
from tickwise.sources.manifest import publish
from tickwise.sources.store import is_file, store_has_rows, store_writer
from tickwise.sources.tables import path_exists

STORE_TRIGGER = "20 seconds"
PREVIEW_TRIGGER = "2 seconds"
#: Rows of a preview that are fetched together.
PRINTED = 20_000
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep window state in RocksDB unless the session already chose a store.

    Open windows times keys can far exceed executor memory on a large topic;
    RocksDB keeps that state on local disk with a bounded cache and
    checkpoints it incrementally.  The choice is recorded in the query's
    checkpoint on its first run.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def file_pattern(spark: SparkSession, source: str) -> str:
    """``source`` for a file stream, which lists a folder or a glob: a single file becomes a glob that matches only itself."""
    return source[:-1] + "[" + source[-1] + "]" if is_file(spark, source) else source


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream with the broker's columns.

    ``fmt="kafka"`` reads a broker (pass ``kafka.bootstrap.servers``,
    ``subscribe`` and ``startingOffsets`` in ``options``); the default reads
    landed topic files from a folder, a glob or a single file.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        return reader.format("kafka").load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(MESSAGE_SCHEMA).format(fmt).load(file_pattern(spark, source))


def windowed_ticks(topic: DataFrame, feed: Feed, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decoded ticks of a topic stream, watermarked and windowed."""
    ticks = decode_messages(topic, feed).withWatermark("timestamp", delay)
    return window_aggregate(ticks, feed)


def start_window_store(
    spark: SparkSession,
    topic: DataFrame,
    feed: Feed,
    store_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    delay: str = WATERMARK_DELAY,
    store_format: str = "parquet",
    store_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the store query; ``trigger`` defaults to every 20 seconds.

    Pass ``{"availableNow": True}`` to drain a finite topic and stop.
    ``store_format``/``store_options`` select another sink, such as a
    document database connector.
    """
    if (store_format == "parquet" and not path_exists(spark, checkpoint_path)
            and store_has_rows(spark, store_path)):
        raise ValueError(f"store {store_path} has rows but checkpoint {checkpoint_path} is new")
    prefer_rocksdb_state(spark)
    windows = windowed_ticks(topic, feed, delay)
    writer = (windows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(store_writer(store_path, store_format, store_options))
              .queryName(f"{feed.name}_window_store"))
    writer = writer.trigger(**(trigger or {"processingTime": STORE_TRIGGER}))
    return writer.start()


def start_live_state(topic: DataFrame, feed: Feed, table_path: str, checkpoint_path: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep a table with the newest message of every key, replaced in each trigger.

    Newest is by (timestamp, partition, offset), so a late message never replaces a newer
    one.  The state is one row per key; a trigger replayed after a failure writes it
    again.  Read the table with ``sources.manifest.read_kind``.
    """
    prefer_rocksdb_state(topic.sparkSession)
    fields = [f.name for f in feed.record.fields if f.name != feed.key] + ["timestamp"]
    newest = F.max_by(F.struct(*fields), F.struct(*TICK_ORDER)).alias("_row")
    ticks = decode_messages(topic, feed).filter(F.col(feed.key).isNotNull())
    state = ticks.groupBy(feed.key).agg(newest).select(feed.key, "_row.*")
    writer = (state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, _: publish(batch.sparkSession, table_path, state=batch))
              .queryName(f"{feed.name}_live_state"))
    return writer.trigger(**(trigger or {"processingTime": PREVIEW_TRIGGER})).start()


def print_windows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch in full.

    Rows reach the driver ``PRINTED`` or so at a time, each part with a Spark job of its
    own, so that a small batch takes one job and a large one no more memory.
    """
    print(f"Batch {batch_id}: {', '.join(batch.columns)}")
    kept = batch.persist()
    try:
        for row in kept.coalesce(1 + kept.count() // PRINTED).toLocalIterator():
            print(*row, sep=" | ")
    finally:
        kept.unpersist()


def start_preview(
    topic: DataFrame,
    feed: Feed,
    checkpoint_path: str | None = None,
    trigger: dict | None = None,
    delay: str = WATERMARK_DELAY,
    sink=None,
) -> StreamingQuery:
    """Print the windows whose aggregates changed, every 2 seconds, untruncated.

    ``sink`` may be a ``foreachBatch`` function to keep the changes instead
    of printing them.
    """
    prefer_rocksdb_state(topic.sparkSession)
    windows = windowed_ticks(topic, feed, delay)
    writer = windows.writeStream.outputMode("update").queryName(f"{feed.name}_window_preview")
    if checkpoint_path:
        writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(sink or print_windows)
    writer = writer.trigger(**(trigger or {"processingTime": PREVIEW_TRIGGER}))
    return writer.start()


def start_feed_job(spark: SparkSession, topic_source: str, feed: Feed, store_path: str,
                   checkpoint_path: str, preview: bool = False, fmt: str = "parquet",
                   options: dict[str, str] | None = None, trigger: dict | None = None,
                   preview_sink=None) -> list[StreamingQuery]:
    """The full job of one feed: an optional console preview and the store query.

    Each query reads the topic separately and keeps its own checkpoint.
    ``trigger`` overrides both queries' triggers (e.g. to drain a backlog).
    Returns the started queries, the store query last.
    """
    queries = []
    if preview:
        queries.append(start_preview(read_topic(spark, topic_source, fmt, options), feed,
                                     checkpoint_path=f"{checkpoint_path.rstrip('/')}-preview",
                                     trigger=trigger, sink=preview_sink))
    queries.append(start_window_store(spark, read_topic(spark, topic_source, fmt, options), feed,
                                      store_path, checkpoint_path, trigger=trigger))
    return queries


class DroppedRows(StreamingQueryListener):
    """Adds up the rows that each query's window state rejects as too late, however long it runs.

    Late contributions are dropped without a side output; the progress of the state
    operators tells how many.  Ticks of one window are merged map-side first, so
    these are late (window, key) rows per task rather than ticks.  Register it before
    the queries start: ``spark.streams.addListener(dropped)``.  A query keeps its count
    when it restarts from its checkpoint in the same session.
    """

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self.rows.setdefault(str(event.id), 0)

    def onQueryProgress(self, event) -> None:
        late = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        self.rows[str(event.progress.id)] = self.rows.get(str(event.progress.id), 0) + late

    def onQueryTerminated(self, event) -> None:
        """The count stays."""

    def of(self, query: StreamingQuery) -> int:
        """Rows that ``query`` dropped in all triggers reported so far."""
        return self.rows.get(str(query.id), 0)
