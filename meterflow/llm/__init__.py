"""Operators that prepare text corpora for training language models.

Each operator is a plain function from DataFrames to DataFrames. Nothing else
in the library imports this subpackage.
"""
