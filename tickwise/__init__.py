"""tickwise: Spark-native analytics for cryptocurrency market feeds.

The library turns landed API responses and message topics of two feeds
(assets and exchanges) into typed ticks, smooths them with watermarked
sliding windows, stores the windows, and derives the board, history and
panel tables a market dashboard shows.  Every step is a DataFrame
transformation, so the same code serves batch backfills and streams.
"""

__version__ = "0.1.0"
