"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` has entry points that read their tables from a folder.
"""
