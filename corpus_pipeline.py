"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  ``run`` writes them
between stages to the session's shared folder, so that no stage is computed twice
and a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import corpus, decontamination, near_copies, packing, quality, repeated_lines
from tickwise.session import materialize


def prose_only(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not worth training on."""
    return quality.keep_prose(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents left with none."""
    return repeated_lines.remove_repeats(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_first(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontamination.remove_leaks(docs, corpus.read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and give each piece its place in a training sequence."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("quality rules", prose_only),
    ("line dedup", without_repeated_lines),
    ("near-copy dedup", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
