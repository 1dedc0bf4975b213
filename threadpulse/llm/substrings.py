"""Remove passages that occurred before, found by difference-cover anchors.

Two equal passages of 20 words need not start at the same place modulo anything. But the
positions 0, 1, 3 and 9 modulo 13 have every difference between them, so the two share a
place, within their first 13 words, that is such a position in both texts. Hashing the 8
words from these anchors only (4 of 13 positions) therefore meets every repeated passage.
Around each anchor that occurs twice, the search extends to all 20-word windows that hold
it, and compares those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.llm import blocks as bl
from threadpulse.llm.tables import map_batches, read_llm_table
from threadpulse.llm.wordarrays import SPACES, find_words, span_hashes, word_bytes, word_hashes

WINDOW, PERIOD, COVER = 20, 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
NO_ID = np.iinfo(np.int64).max


class Block:
    """The words of a block and the hashes it asks about."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        self.docs, self.words = docs, find_words(docs.column("text"), word_bytes(SPACES))
        self.hashes = word_hashes(self.words)
        first, counts = self.words.first, self.words.counts
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(first[-1]) - first[self.row] if len(self.row) else np.empty(0, np.int64)
        self.left = counts[self.row] - self.place  # words from here to the end of the text

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR))
        return at, span_hashes(self.hashes, at, at + ANCHOR)

    def windows(self, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows around anchors that occur more than once."""
        at, hashes = self.anchors()
        _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = at[(elsewhere | (times > 1))[which]]
        change = np.zeros(len(self.place) + 1, np.int64)
        np.add.at(change, twice - np.minimum(PERIOD - 1, self.place[twice]), 1)
        np.add.at(change, twice + 1, -1)
        starts = np.flatnonzero((np.cumsum(change)[:-1] > 0) & (self.left >= WINDOW))
        return starts, span_hashes(self.hashes, starts, starts + WINDOW)

    def removed(self, elsewhere: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which words a window covers that has an earlier equal."""
        starts, hashes = self.windows(elsewhere)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        again = starts[earlier[which] | (first[which] != np.arange(len(starts)))]
        change = np.zeros(len(self.place) + 1, np.int64)
        change[again] += 1
        np.add.at(change, again + WINDOW, -1)
        return np.cumsum(change)[:-1] > 0

    def ids(self) -> np.ndarray:
        return pc.fill_null(self.docs.column("doc_id").cast(pa.int64()), int(NO_ID)).to_numpy(zero_copy_only=False)


def occurs_elsewhere(asked: pa.Table) -> np.ndarray:
    """Which anchors other blocks have too, by 32 bits of their hashes besides the range's own.
    A wrong match only makes the search look at a few windows more."""
    hashes, _ = bl.joined(asked.column("hashes"), np.uint32)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return times[which] > 1


def occurs_earlier(asked: pa.Table) -> np.ndarray:
    """Which windows other blocks have in a document with a smaller id."""
    hashes, sizes = bl.joined(asked.column("hashes"), np.uint64)
    ids, _ = bl.joined(asked.column("more"), np.int64)
    order = np.lexsort((np.repeat(asked.column("block").to_numpy(), sizes), ids, hashes))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    return again


def cut(text: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """``text`` without some of its words and the white space after each."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[a]])
        at = starts[b] if b < len(starts) else len(text)
    return b"".join([*kept, text[at:]]).decode()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each 20-word passage kept only where it occurs first.

    A word goes if any window of 20 words that covers it also starts earlier: in a document
    with a smaller ``doc_id``, or earlier in the same one. Rows with a NULL ``doc_id`` come
    last; rows that share one are taken in a fixed order. White space between the kept words
    stays as it was. Adds ``n_words`` (before) and ``n_removed``, replacing columns of those
    names. Texts under 20 words, empty and NULL texts stay as they are.
    """
    docs = docs.drop("n_words", "n_removed")
    blocks = bl.pack_documents(docs)
    bits = bl.range_bits((blocks.agg(F.sum("n_words")).first()[0] or 0) * len(COVER) / PERIOD)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column("block").to_pylist(), batch.column("docs")):
                hashes = np.unique(Block(bl.unpack(payload)).anchors()[1])
                rest = ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
                yield bl.questions(number, bits, hashes, rest)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, said in zip(*map(batch.column, ("block", "docs", "elsewhere"))):
                block = Block(bl.unpack(payload))
                starts, hashes = block.windows(bl.read_answers(said, bool))
                distinct, first = np.unique(hashes, return_index=True)
                yield bl.questions(number.as_py(), bits, distinct, distinct, block.ids()[block.row[starts[first]]])

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, *said in zip(*map(batch.column, ("docs", "elsewhere", "earlier"))):
                block = Block(bl.unpack(payload))
                gone = block.removed(*[bl.read_answers(x, bool) for x in said])
                words, texts = block.words, block.docs.column("text").to_pylist()
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
                for row in np.flatnonzero(removed):
                    a, b = words.first[row], words.first[row + 1]
                    texts[row] = cut(texts[row].encode(), words.starts[a:b] - words.begins[row], gone[a:b])
                columns = [pa.array(texts, pa.string()) if name == "text" else column
                           for name, column in zip(block.docs.schema.names, block.docs.columns)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())],
                    names=[*block.docs.schema.names, "n_words", "n_removed"])

    known = blocks.join(bl.ask(blocks, anchors, occurs_elsewhere, "elsewhere"), "block", "left")
    earlier = bl.ask(known, windows, occurs_earlier, "earlier")
    return map_batches(known.join(earlier, "block", "left"), keep, T.StructType(docs.schema.fields + fields))


def kept_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages seen before."""
    kept = drop_repeated_passages(read_llm_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
