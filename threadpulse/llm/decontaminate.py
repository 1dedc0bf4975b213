"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Every window of 13 words of a benchmark item (or the whole item, if shorter) is a test
string. Documents and items are reduced to lower-case words with single spaces. A table of
8-byte blocks says how far the search may jump at a position; where it may not jump, the
block's hash bucket names the strings that could end their common prefix there, and a
direct comparison decides. The search advances many positions of a batch side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.tables import read_llm_table, staged
from threadpulse.llm.wordarrays import Words, find_words, lower_table, with_columns, word_bytes

WINDOW_WORDS = 13
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
BLOCK_BYTES = 8
STRETCH = 1024
SPANS = "array<struct<first:int,last:int>>"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Lower-case words, each followed by one space, and a 0 byte after every text."""
    words = find_words(texts, word_bytes(SEPARATORS), lower_table())
    kept = word_bytes(SEPARATORS)[words.data]
    data = np.where(kept, words.data, np.uint8(0x20))
    kept[words.ends] = True
    place = np.cumsum(kept)
    starts = place[words.starts] - 1
    # Room for a 0 byte after the last word of each text.
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)
    plain = np.zeros(int(place[-1]) + len(words.counts), np.uint8)
    lengths = words.ends - words.starts + 1
    plain[np.arange(int(place[-1])) + np.repeat(text_of, lengths)] = data[kept]
    starts = starts + text_of
    return plain, Words(plain, starts, starts + lengths, words.first, words.begins)


def block_at(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` (up to 8) bytes from each position as one number."""
    value = np.zeros(len(at), np.uint64)
    for i in range(width):
        value = (value << np.uint64(8)) | data[at + i]
    return value


class Search:
    """Shift table and hash buckets for strings of a like length (within a factor of two)."""

    def __init__(self, strings: list[bytes]) -> None:
        self.strings = strings
        self.reach = min(map(len, strings))
        self.block = min(BLOCK_BYTES, self.reach)
        self.ahead = self.reach - self.block
        prefixes = np.frombuffer(b"".join(s[:self.reach] for s in strings), np.uint8)
        rows = np.arange(len(strings)) * self.reach
        values = [block_at(prefixes, rows + i, self.block) for i in range(self.ahead + 1)]
        distinct = len(np.unique(np.concatenate(values)))
        self.bits = np.uint64(64 - (distinct.bit_length() + 3))
        self.shifts = np.full(1 << (64 - int(self.bits)), self.ahead + 1, np.int32)
        for i, value in enumerate(values):
            self.shifts[self.keys(value)] = self.ahead - i  # later blocks allow smaller jumps
        keys = self.keys(values[-1])
        self.order = np.argsort(keys, kind="stable")
        self.sorted_keys = keys[self.order]

    def keys(self, values: np.ndarray) -> np.ndarray:
        return ((values * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def matches(self, plain: np.ndarray) -> Iterator[tuple[int, int]]:
        """(position, string) of every occurrence in ``plain``."""
        last = len(plain) - self.reach
        at = np.arange(0, last + 1, STRETCH)
        stop = np.minimum(at + STRETCH, last + 1)
        places, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(at):
            keys = self.keys(block_at(plain, at + self.ahead, self.block))
            jump = self.shifts[keys]
            places.append(at[jump == 0])
            found.append(keys[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        place, keys = np.concatenate(places), np.concatenate(found)
        low, high = np.searchsorted(self.sorted_keys, keys), np.searchsorted(self.sorted_keys, keys, "right")
        text = plain.tobytes() if len(place) else b""
        for p, a, b in zip(place.tolist(), low.tolist(), high.tolist()):
            for k in self.order[a:b].tolist():
                if text.startswith(self.strings[k], p):
                    yield p, k


class TestStrings:
    """All test strings of a benchmark, with the items that each comes from."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> None:
        owners: dict[bytes, set[str]] = defaultdict(set)
        plain, words = plain_words(pa.array([text for _, text in items], pa.string()))
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:]):
            for i in range(a, max(a + 1, b - window + 1) if b > a else a):
                string = plain[words.starts[i]:words.ends[min(i + window, b) - 1]].tobytes()
                owners[string] |= {item} - {None}
        by_length = defaultdict(list)
        for string in owners:
            by_length[len(string).bit_length()].append(string)
        self.searches = [Search(strings) for strings in by_length.values()]
        self.owners = owners

    def find(self, texts: pa.Array) -> list[pa.Array]:
        """Number of words, hit word ranges and items found, for each text."""
        plain, words = plain_words(texts)
        spans, items = [[] for _ in texts], [set() for _ in texts]
        if len(words.starts) and self.searches:
            for search in self.searches:
                for place, k in search.matches(plain):
                    word = int(np.searchsorted(words.starts, place))
                    if word == len(words.starts) or words.starts[word] != place:
                        continue  # inside a word
                    string = search.strings[k]
                    row = int(np.searchsorted(words.first, word, "right")) - 1
                    first = word - int(words.first[row])
                    spans[row].append((first, first + string.count(b" ") - 1))
                    items[row] |= self.owners[string]
        return [pa.array(words.counts, pa.int64()), pa.array(map(joined, spans), pa.list_(
            pa.struct([("first", pa.int32()), ("last", pa.int32())]))), pa.array(map(sorted, items), pa.list_(pa.string()))]


def joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges without overlaps, in order."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def covered(spans: Column) -> Column:
    """Number of words in ranges that may overlap."""
    inside = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    return F.size(F.array_distinct(inside)).cast("long")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, part_bytes: int = 4 << 20) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``items`` (ids of benchmark items found) to ``docs``.

    ``benchmark`` (item_id, text) is a test set, which doesn't grow with the corpus. Tasks hold
    its search tables, some 50 times its text; a set above ``part_bytes`` is searched part by
    part, each in a pass of its own over the written result of the one before. NULL texts have
    no words; a NULL item_id marks words but isn't listed. Rows may share a doc_id or have none.
    Columns of the added names are replaced.
    """
    added = f"n_words long, hit_spans {SPANS}, items array<string>"
    docs = docs.drop("n_words", "hit_spans", "items")
    parts: list[list] = [[]]
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size > part_bytes:
            parts.append([])
            size = 0
        parts[-1].append((item, text))
        size += len(text or "")
    found = with_columns(docs, added, TestStrings(parts[0]).find)
    for part in parts[1:]:
        # In a column of their own, the rows so far can't clash with the names that a pass adds.
        before = staged(found.select(F.struct("*").alias("before"), "text"), "benchmark-pass")
        found = with_columns(before, added, TestStrings(part).find).select(
            *[F.col("before").getField(name).alias(name) for name in docs.columns], "n_words",
            F.concat("before.hit_spans", "hit_spans").alias("hit_spans"),
            F.array_sort(F.array_union("before.items", "items")).alias("items"))
    return found


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a text or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ``benchmark``, and how much of them that is."""
    found = find_benchmark(read_llm_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_llm_table(spark, data_dir, "benchmark"))
    found = found.withColumn("n_hit", covered(F.col("hit_spans")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
