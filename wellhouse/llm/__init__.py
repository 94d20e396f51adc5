"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a
DataFrame, and beside it the job ``(spark, sf_dir)`` that applies the
operator to the tables ``documents``, ``pages`` or ``embeddings``.
"""
