"""Rows of DataFrames in a form that tests can compare."""

from __future__ import annotations


def rows_of(df, cols=None):
    """Sorted plain tuples of a DataFrame's rows, for order-free compares."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
