"""Order-free comparison of small result tables."""

from __future__ import annotations


def rows_of(df, *cols):
    """Rows as sorted tuples, for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
