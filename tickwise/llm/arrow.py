"""Running a Python function over a text column while the other columns pass through as they are."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors get these functions with their code, and so need no copy of this package.
cloudpickle.register_pickle_by_value(importlib.import_module(__package__))

#: Bytes of text handed to a function at once; a single longer text comes alone.
CHUNK = 4_000_000


def chunks(batches: Iterator[pa.RecordBatch], column: int, most: int | None = None) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batches`` holding about ``most`` (default: ``CHUNK``) bytes of text, with their texts as UTF-8 bytes (null: empty)."""
    most = most or CHUNK
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text or b"")
            if size >= most or end == len(texts):
                yield batch.slice(start, end - start), [t or b"" for t in texts[start:end]]
                start, size = end, 0


def code_points(text: bytes, places: list[int]) -> list[int]:
    """The numbers of the code points at byte ``places`` of a UTF-8 text, in one pass over it."""
    if text.isascii():
        return places
    return np.searchsorted(np.flatnonzero(np.frombuffer(text, np.int8) >= -64), places).tolist()


def with_result(docs: DataFrame, text: str, name: str, kind: str, result: pa.DataType,
                make: Callable[[], Callable[[list[bytes]], list]]) -> DataFrame:
    """``docs`` with a column ``name`` of Spark type ``kind`` computed from the column ``text``.

    ``make`` runs once in each task and returns a function from a list of texts to
    their results.  Use it to build tables that are too costly to build per batch.
    """
    at = docs.columns.index(text)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part, texts in chunks(batches, at):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(compute(texts), result)], [*part.schema.names, name])

    return docs.mapInArrow(run, f"{fields}, `{name}` {kind}")
