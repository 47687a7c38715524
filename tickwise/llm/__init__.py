"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame of documents and, at its end, the
job that applies the operator to the ``documents`` table of a data folder.
Nothing outside this package imports it.
"""
