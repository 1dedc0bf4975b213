"""Blocks of packed documents that ask each other about hashes.

Some operators must know, for every word or passage of a text, something about its other
occurrences in the corpus. Documents are packed into blocks of a few MB, written once. Each
block sends a sorted list of distinct 64-bit hashes, split into ranges; a range's hashes from
all blocks meet in one task, which answers every entry. So only hashes, answers and the
packed texts cross the network, and a hash is sent once a block, however often it occurs.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import map_batches, staged
from threadpulse.llm.wordarrays import SPACES, find_words, slices, word_bytes

BLOCK_BYTES = 4 << 20
RANGE_HASHES = 1 << 20


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            part = part.take(pc.sort_indices(part.column("doc_id")))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as writer:
                writer.write_batch(part)
            n_words = int(find_words(part.column("text"), word_bytes(SPACES)).first[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([secrets.randbits(62)]), pa.array([n_words]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                names=["block", "n_words", "docs"])


def pack_documents(docs: DataFrame) -> DataFrame:
    """(block, n_words, docs): ``docs`` in written blocks, each in order of doc_id, NULL last."""
    return staged(map_batches(docs, _pack, "block long, n_words long, docs binary"), "text-blocks")


def unpack(payload: pa.Scalar) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(payload.as_buffer())))


def range_bits(n_hashes: float) -> int:
    """Leading bits that split so many hashes into ranges that fit a task."""
    return max(6, math.ceil(math.log2(max(1, n_hashes / RANGE_HASHES))))


def packed(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones, and so on: sorted hashes and small
    counts then compress well on their way."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpacked(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def questions(block: int, bits: int, hashes: np.ndarray, sent: np.ndarray, more: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each range that the sorted ``hashes`` reach, with what is ``sent`` for them.

    The work depends on the block's hashes alone, not on how many ranges the corpus has."""
    parts = (hashes >> np.uint64(64 - bits)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(parts)) + 1
    begins = np.concatenate(([0], cuts)) if len(parts) else np.empty(0, np.int64)
    pieces = [packed(x) for x in np.split(sent, cuts)][:len(begins)]
    extra = [b""] * len(begins) if more is None else [packed(x) for x in np.split(more, cuts)][:len(begins)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[begins], pa.int32()), pa.array([block] * len(begins), pa.int64()),
         pa.array(pieces, pa.binary()), pa.array(extra, pa.binary())], names=["part", "block", "hashes", "more"])


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows in one, and the length of each."""
    lists = [unpacked(x.as_buffer(), kind) for x in column]
    return np.concatenate(lists), np.array([len(x) for x in lists])


def ask(blocks: DataFrame, question: Callable, answer: Callable[[pa.Table], np.ndarray], name: str) -> DataFrame:
    """(block, name): what ``answer`` says to every entry of each block's ``question``.

    ``answer`` gets the rows of one range and returns one value for each of their entries."""

    def answered(asked: pa.Table) -> pa.Table:
        values, sizes = answer(asked), joined(asked.column("hashes"), np.uint8)[1]
        ends = np.cumsum(sizes * len(values) // max(1, sizes.sum()))[:-1]
        return pa.table({"block": asked.column("block"), "part": asked.column("part"),
                         "said": pa.array([packed(x) for x in np.split(values, ends)], pa.binary())})

    asked = map_batches(blocks, question, "part int, block long, hashes binary, more binary")
    answers = asked.groupBy("part").applyInArrow(answered, "block long, part int, said binary")
    return staged(answers.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "said"))).alias(name)), name)


def read_answers(answers: pa.Scalar, kind: type) -> np.ndarray:
    """A block's answers in order of its hashes."""
    return np.concatenate([np.empty(0, kind), *[unpacked(a["said"], kind) for a in answers.as_py() or []]])
