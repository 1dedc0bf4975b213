"""Questions that blocks of documents ask, and the ranges they fall into."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from threadpulse.llm.blocks import joined, questions, unpacked


def test_ranges_hold_the_hashes_in_order():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 500, np.uint64) * np.uint64(2))
    for bits in (6, 11, 23):
        asked = pa.Table.from_batches([questions(7, bits, hashes, hashes, np.arange(500))])
        rows = asked.to_pylist()
        parts = [r["part"] for r in rows]
        assert parts == sorted(set(parts)) and {r["block"] for r in rows} == {7}
        assert np.array_equal(joined(asked.column("hashes"), np.uint64)[0], hashes)
        assert np.array_equal(joined(asked.column("more"), np.int64)[0], np.arange(500))
        assert all(int(h) >> 64 - bits == r["part"] for r in rows for h in unpacked(r["hashes"], np.uint64))
    assert questions(7, 6, hashes[:0], hashes[:0]).num_rows == 0


def test_many_ranges_cost_no_more_than_the_block_needs():
    hashes, began = np.sort(np.random.default_rng(2).integers(0, 1 << 63, 20_000, np.uint64)), time.process_time()
    assert questions(1, 30, hashes, hashes).num_rows > 19_000
    assert time.process_time() - began < 5
