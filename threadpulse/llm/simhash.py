"""Near-duplicate detection with SimHash and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits, cut into three segments, agree in
one segment but for at most one bit. So each segment is indexed once for each of its bits
left out: two fingerprints within reach share at least one such variant. An equality join on
the variants finds candidates, which are then compared in all bits. For large corpora
several of more, smaller segments make up a key, so that unrelated fingerprints seldom share
one: of ``k + 3`` segments, some ``k`` (two or more) together differ in one bit at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.components import connected_components
from threadpulse.llm.tables import map_batches, read_llm_table, staged
from threadpulse.llm.wordarrays import SPACES, find_words, lower_table, with_columns, word_bytes

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
SMALL_BUCKET = 16


def simhash(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> list[pa.Array]:
    """Fingerprint of each text: the majority bits of the XXH64 hashes of its shingles.

    A text with fewer words than a shingle is one shingle; without words its fingerprint is 0."""
    words = find_words(texts, word_bytes(SPACES), lower_table())
    inside = word_bytes(SPACES)[words.data]
    inside[words.ends] = True
    plain = np.where(word_bytes(SPACES)[words.data[inside]], words.data[inside], np.uint8(0x20)).tobytes()
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    starts = ends - (words.ends - words.starts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
    hashed = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        begin = np.cumsum(counts) - counts
        head = np.arange(counts.sum()) - np.repeat(begin - words.first[:-1], counts)
        tail = np.minimum(head + shingle, np.repeat(words.first[1:], counts)) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(plain[a:b], SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist())),
                             np.uint64, len(head))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits = np.add.reduceat(bits, begin[full], axis=0, dtype=np.int32)
        majority = set_bits * 2 > counts[full][:, None]
        hashed[full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return [pa.array(hashed.view(np.int64), pa.int64())]


def segment_count(joined: int, distance: int) -> int:
    """Fewest segments of which some ``joined`` together differ in at most one bit."""
    return distance // 2 + 1 if joined == 1 else joined + distance - 1


def variant_masks(joined: int, distance: int = MAX_DISTANCE) -> list[int]:
    """Masks that keep ``joined`` segments without one of their bits, as signed numbers."""
    edges = np.linspace(0, 64, segment_count(joined, distance) + 1).round().astype(int)
    segments = [range(a, b) for a, b in zip(edges, edges[1:])]
    masks = []
    for group in combinations(segments, joined):
        bits = [int(b) for segment in group for b in segment]
        whole = sum(1 << b for b in bits)
        masks += [whole ^ (1 << b) for b in bits]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_within(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a bucket which are linked at all.

    A fingerprint is compared with those not yet reached, so a dense bucket of n costs
    little more than n comparisons a few times over and gives fewer than n links."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                yield np.full(near.sum(), one), left[near]
                reached.extend(left[near])
                left = left[~near]


def bucket_links(distance: int):
    """Function for mapInArrow over rows (bucket, print) sorted by bucket: links (u, v)."""

    def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        sizes = np.diff(np.concatenate(([0], cuts, [len(bucket)])))
        begin = np.concatenate(([0], cuts))
        us, vs = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        for lag in range(1, int(min(SMALL_BUCKET, sizes.max(initial=1)))):
            at = np.flatnonzero((bucket[lag:] == bucket[:-lag]) & small[lag:])
            at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
            us.append(prints[at])
            vs.append(prints[at + lag])
        for k in np.flatnonzero(sizes > SMALL_BUCKET):
            for u, v in links_within(prints[begin[k]:begin[k] + sizes[k]], distance):
                us.append(u)
                vs.append(v)
        pairs = np.unique(np.stack((np.concatenate(us), np.concatenate(vs)), axis=1), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_bucket, kept_prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            bucket = np.concatenate((kept_bucket, batch.column(0).to_numpy()))
            prints = np.concatenate((kept_prints, batch.column(1).to_numpy().view(np.uint64)))
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if cut:
                yield links(bucket[:cut], prints[:cut])
            kept_bucket, kept_prints = bucket[cut:], prints[cut:]
        if len(kept_bucket):
            yield links(kept_bucket, kept_prints)

    return run


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(node, component) of the distinct fingerprints in ``prints`` that have a partner
    within ``distance`` bits. ``node`` and ``component`` are fingerprints."""
    joined, n_prints = 1, prints.count()
    while joined < 4 and n_prints >> (64 * joined // segment_count(joined, distance) + 1):
        joined += 1  # the same links, with fewer unrelated candidates
    masks = F.array(*[F.lit(m).cast("long") for m in variant_masks(joined, distance)])
    variants = prints.select("print", F.posexplode(masks).alias("variant", "mask")).select(
        F.xxhash64("variant", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"), "print")
    buckets = variants.repartition("bucket").sortWithinPartitions("bucket")
    return connected_components(map_batches(buckets, bucket_links(distance), "u long, v long"))


def first_of_groups(printed: DataFrame, order: Column, distance: int) -> tuple[DataFrame, DataFrame]:
    """Near-duplicate groups of the rows in ``printed``: (print, component) of each fingerprint
    and (component, first) with the lowest ``order`` of each group's rows."""
    classes = staged(printed.groupBy("print").agg(F.min(order).alias("low")), "simhash-classes")
    linked = classes.join(link_fingerprints(classes.select("print"), distance), F.col("print") == F.col("node"), "left")
    linked = staged(linked.select("print", "low", F.coalesce("component", "print").alias("component")), "simhash-links")
    return linked.select("print", "component"), linked.groupBy("component").agg(F.min("low").alias("first"))


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, print, component_id): SimHash and near-duplicate group of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance`` bits lead to,
    the document's own included. Documents without words share fingerprint 0. Equal
    fingerprints are joined before the search, so exact copies cost nothing there. Rows with
    a NULL doc_id are kept and take part.
    """
    printed = with_columns(docs.select("doc_id", "text"), "print long", simhash).select("doc_id", "print")
    printed = staged(printed, "simhash")
    linked, lowest = first_of_groups(printed, F.col("doc_id"), distance)
    groups = linked.join(lowest, "component").select("print", F.col("first").alias("component_id"))
    return printed.join(staged(groups, "simhash-groups"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id.

    Rows with a NULL doc_id come last. Among rows of one doc_id a hash of the row decides; of rows
    that are equal in every column, however often they were delivered, one stays. Texts are
    shuffled once, to meet the narrow table of rows that stay.
    """
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    key = {"_stay_id": F.col("doc_id"), "_stay_text": F.xxhash64("text"), "_stay_row": F.xxhash64(*[F.col(f"`{c}`") for c in hashed])}
    printed = with_columns(docs.select("doc_id", "text", *[c.alias(name) for name, c in key.items()]), "print long", simhash)
    printed = staged(printed.groupBy("print", *key).agg(F.count("*").alias("times")), "simhash")
    order = F.struct(F.col("_stay_id").isNull().alias("unnamed"), *key, "times")
    _, lowest = first_of_groups(printed, order, distance)
    stay = staged(lowest.select("first.*").drop("unnamed"), "simhash-kept")

    def those(rows: DataFrame) -> DataFrame:
        # Rows that stay are about as many as documents, too many to broadcast at any real size.
        same = [c.eqNullSafe(rows[name]) for name, c in key.items()]
        return docs.join(rows.hint("merge"), same[0] & same[1] & same[2], "left_semi")

    once, repeated = those(stay.where("times = 1")), stay.where("times > 1")
    if repeated.isEmpty():
        return once
    again = those(repeated).withColumns(key)
    return once.unionByName(again.dropDuplicates([*key]).select(docs.columns))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every row of ``documents``."""
    groups = near_duplicates(read_llm_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
