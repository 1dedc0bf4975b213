"""Words of whole Arrow batches as numpy arrays, for operators that look at every word.

Texts are handled as UTF-8 bytes. That is exact for word patterns that treat all
non-ASCII characters alike, since every byte of such a character is above 0x7F.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from threadpulse.llm.tables import map_batches

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = bytes([0x20, *range(0x09, 0x0E)])


@dataclass
class Words:
    """Words of several texts: ``data[starts[j]:ends[j]]`` is one. ``first[i]`` and
    ``first[i + 1]`` bound those of text i, which begins at ``begins[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    begins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def word_bytes(separators: bytes) -> np.ndarray:
    """Table of which bytes belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def find_words(texts: pa.Array, is_word: np.ndarray, bytes_as: np.ndarray | None = None) -> Words:
    """Words of ``texts`` (NULL: none); ``bytes_as`` replaces every byte before that."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # A line break after every text keeps the words of neighbours apart.
    data = np.frombuffer(("\n".join(texts.to_pylist()) + "\n").encode(), np.uint8)
    if bytes_as is not None:
        data = bytes_as[data]
    inside = np.concatenate(([False], is_word[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    return Words(data, starts, ends, np.searchsorted(starts, begins), begins)


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans, from one running sum."""
    if not len(starts):
        return np.empty(0, np.uint64)
    size = 1 << max(12, int(len(values)).bit_length())
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(size, BASE)[:len(values)], dtype=np.uint64)))
    found = (running[ends] - running[starts]) * _powers(size, pow(BASE, -1, 2**64))[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(byte_values()[words.data], words.starts, words.ends)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_columns(docs: DataFrame, added: str, compute: Callable[[pa.Array], list], column: str = "text") -> DataFrame:
    """``docs`` with columns that ``compute`` derives from slices of a text column.

    ``added`` declares them as in a table schema; existing ones of those names are replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    docs = docs.drop(*[f.name for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                arrays = [*part.columns, *compute(part.column(column))]
                yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, *[f.name for f in fields]])

    return map_batches(docs, run, T.StructType(docs.schema.fields + fields))
