"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and, at its end, a job ``(spark, folder)`` that applies the
operator to the whole table it is meant for.
"""
