"""Reading corpus tables and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.tables import table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = "[ \\t-\\r]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``benchmark``, ...) of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def words(text: Column | str) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def refresh_length(df: DataFrame) -> DataFrame:
    """Set ``n_chars``, where the table has it, to the length of ``text``."""
    if "n_chars" not in df.columns:
        return df
    return df.withColumn("n_chars", F.char_length("text").cast(df.schema["n_chars"].dataType))


def span_report(found: DataFrame, name: str, base: list[str]) -> DataFrame:
    """One row per document for the column ``name`` of spans in order (kind, start, end).

    Columns: ``doc_id``, the number of spans of each kind in ``base``, a digest of
    those spans (``base_sha256``), and all spans as text.
    """
    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(name, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, base),
        F.sha2(text(F.filter(name, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        text(F.col(name)).alias("spans"))
