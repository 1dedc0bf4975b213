"""Near-duplicate documents by a chosen-path join over minwise tokens.

A document is the set of its distinct word pairs. Its sketch holds one minwise token for each of 64
positions; two documents agree in about as many positions as their sets overlap. In each of several
independent trees, documents branch again and again: the node that a document has reached says
which positions count next, and the tokens there lead to its children. Similar documents share
many tokens, so they probably stay together in some tree, while unrelated ones soon part. Nodes
that have become small are compared exhaustively by sketch, large ones branch on.

What sketches link are only candidate groups. Links are then confirmed on the full sets, within
each group. Documents with equal sets count as one throughout, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.components import connected_components
from threadpulse.llm.tables import map_batches, read_llm_table, staged
from threadpulse.llm.wordarrays import SPACES, find_words, lower_table, span_hashes, with_columns, word_bytes, word_hashes

SHINGLE_WORDS, MIN_SHARED, OF_ALL = 2, 80, 100  # linked at 80 of 100 or more of all word pairs
POSITIONS = 64
ALIKE = 38  # equal positions of candidates (0.6)
# Equal positions with a node's centre that link a document to it, and that let it leave the node. Linked
# documents differ in at most about 20 positions, so who is similar to one that leaves is linked to the centre.
NEAR_CENTRE, AT_CENTRE = 30, 50
CENTRE_OF = 64  # members that a centre is made of
SMALL_NODE, TINY_NODE = 1024, 16
MISSED = 1e-4  # share of links at the limit that all trees together may miss
TASK_SHINGLES = 1 << 18
_RANDOM = np.random.default_rng(11)
TURNS = _RANDOM.integers(0, 1 << 62, POSITIONS, np.uint64)[:, None]
FACTORS = (_RANDOM.integers(0, 1 << 62, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1))[:, None]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles. Fewer words are one shingle, no words none."""
    found = find_words(texts, word_bytes(SPACES), lower_table())
    counts = np.where(found.counts > 0, np.maximum(found.counts - words + 1, 1), 0)
    begin = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) - np.repeat(begin - found.first[:-1], counts)
    hashes = span_hashes(word_hashes(found), starts, np.minimum(starts + words, np.repeat(found.first[1:], counts)))
    return [np.unique(hashes[a:a + n]) for a, n in zip(begin, counts)]


def sketch(shingles: np.ndarray) -> bytes:
    """One byte of the minwise shingle at each position."""
    lowest = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, ((shingles[at:at + 4096] ^ TURNS) * FACTORS).min(axis=1))
    return (mix(lowest) >> np.uint64(56)).astype(np.uint8).tobytes()


def described(texts: pa.Array) -> list[pa.Array]:
    """(n_shingles, digest of the set, sketch) of each text."""
    sets = shingle_sets(texts)
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([sketch(s) for s in sets], pa.binary())]


def matrix(column: pa.Array, width: int = POSITIONS) -> np.ndarray:
    """Rows of equally long binary values as a table of bytes."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].reshape(-1, width)


def children(node: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, child): where rows go from their nodes. A node branches by one position, and every
    fourth by a second one, which is 1 / 0.8 on average."""
    chance, rows = mix(node), np.arange(len(node))
    first, second = chance % np.uint64(POSITIONS), (chance >> np.uint64(16)) % np.uint64(POSITIONS)
    more = np.flatnonzero(((chance >> np.uint64(40)) % np.uint64(4) == 0) & (first != second))
    rows, position = np.concatenate((rows, more)), np.concatenate((first, second[more])).astype(np.int64)
    token = sketches[rows, position].astype(np.uint64) | position.astype(np.uint64) << np.uint64(8)
    return rows, mix(node[rows] + mix(token + np.uint64(1)))


def trees_needed(levels: int, similarity: float = 0.75) -> int:
    """Trees in which a pair at the limit almost surely meets once, after so many levels.

    ``similarity`` is a little under the limit, since sketches may agree less than the sets."""
    missed = 0.0
    for _ in range(levels):  # both children must be missed
        missed = (1 - similarity + similarity * missed) * (0.75 + 0.25 * (1 - similarity + similarity * missed))
    return max(1, math.ceil(math.log(MISSED) / math.log(missed))) if missed else 1


def branches(levels: int, trees: int) -> Callable:
    """Function for mapInArrow over (id, sketch), or (node, id, sketch): rows a level or more further down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, known = batch.column("id").to_numpy(), matrix(batch.column("sketch"))
            for tree in range(trees):
                rows = np.arange(len(ids))
                node = (batch.column("node").to_numpy().view(np.uint64) if "node" in batch.schema.names
                        else np.repeat(mix(np.array([tree + 1], np.uint64)), len(ids)))
                for _ in range(levels):
                    on, node = children(node, known[rows])
                    rows = rows[on]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(ids[rows]), batch.column("sketch").take(pa.array(rows))],
                                                 names=["node", "id", "sketch"])

    return run


def lowest_reached(near: np.ndarray) -> np.ndarray:
    """The lowest member of each one's component, from a symmetric table of who is near whom."""
    label, before = np.arange(len(near)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        label = label[label]
    return label


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches sorted by ``key``, cut so that none ends within a group, and where groups begin and end."""
    waiting: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        whole = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        keys = whole.column(key).to_numpy()
        return whole, np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))

    for batch in batches:
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if waiting and len(keys) and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield joined()
            waiting = []
        if cut:
            waiting.append(batch.slice(0, cut))
            yield joined()
            waiting = []
        if len(keys):
            waiting.append(batch.slice(cut))
    if waiting:
        yield joined()


def link_batch(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate([np.stack(x, axis=1) for x in links] or [np.empty((0, 2), np.int64)]), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])


def alike_in_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) that connect the documents of each node whose sketches are alike."""
    for batch, cuts in whole_groups(batches, "node"):
        ids, known, sizes, links = batch.column("id").to_numpy(), matrix(batch.column("sketch")), np.diff(cuts), []
        left = np.repeat(cuts[1:], sizes) - np.arange(len(ids))  # rows of the node from here on
        left[np.repeat(sizes > TINY_NODE, sizes)] = 0
        for lag in range(1, TINY_NODE):
            at = np.flatnonzero(left > lag)
            for some in np.array_split(at, len(at) // 100_000 + 1):
                some = some[np.count_nonzero(known[some] == known[some + lag], axis=1) >= ALIKE]
                links.append((ids[some], ids[some + lag]))
        for k in np.flatnonzero(sizes > TINY_NODE):
            own, names = known[cuts[k]:cuts[k + 1]], ids[cuts[k]:cuts[k + 1]]
            near = np.concatenate([np.count_nonzero(x[:, None] == own, axis=2) >= ALIKE for x in np.array_split(own, len(own) // 64 + 1)])
            if near.sum() > len(own):
                label = lowest_reached(near)
                links.append((names, names[label]))
        yield link_batch(links)


def centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A made-up sketch in the middle of the largest group among some members of each node.

    Edited copies of a text are closer to what most of them have at each position than to each other."""
    for batch in batches:
        middle = []
        for members in batch.column("members"):
            some = matrix(members.values)
            near = np.count_nonzero(some[:, None] == some, axis=2) >= ALIKE
            group = some[near[near.sum(axis=1).argmax()]]
            middle.append(np.array([np.bincount(tokens).argmax() for tokens in group.T], np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(middle, pa.binary())], names=["node", "middle"])


def likeness_to_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = np.count_nonzero(matrix(batch.column("sketch")) == matrix(batch.column("middle")), axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(alike.astype(np.int32))], names=["node", "id", "sketch", "alike"])


def candidate_links(sets: DataFrame, small_node: int = SMALL_NODE) -> DataFrame:
    """Links (u, v) between the ids in ``sets`` (id, sketch) that make up the candidate groups.

    Nodes of over ``small_node`` members branch on. Before that, all members are compared with the
    centre of their largest group. Those near it are linked to it, and those close to it leave the
    node: whoever is similar to them is also near the centre. So a group of edited copies, however
    large, is done in a step instead of branching on as a whole, and is never in one task: rows meet
    the centre in a join that can be split. Ids are not negative; a centre is no document, and
    takes part in links under a negative number.
    """
    # Unrelated documents share less than one token in twenty.
    levels = max(0, math.ceil(math.log(max(1, sets.count() / small_node)) / math.log(20)))
    row, links = "node long, id long, sketch binary", []
    rows = map_batches(sets, branches(levels, trees_needed(levels)), row)
    while True:
        crowded = staged(rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > small_node), "crowded-nodes")
        branching = not crowded.isEmpty()
        small = rows.join(crowded, "node", "left_anti") if branching else rows
        small = small.repartition("node").sortWithinPartitions("node")
        links.append(staged(map_batches(small, alike_in_nodes, "u long, v long"), "alike"))
        if not branching:
            break
        large = staged(rows.join(crowded, "node", "left_semi").select("node", "id", "sketch"), "crowded")
        some = large.join(crowded, "node").where(F.pmod(F.xxhash64("node", "id"), F.ceil(F.col("n") / CENTRE_OF)) == 0)
        some = some.groupBy("node").agg(F.collect_list("sketch").alias("members"))
        middle = staged(map_batches(some, centres, "node long, middle binary"), "centres")
        met = map_batches(large.join(middle, "node").select("node", "id", "sketch", "middle"), likeness_to_centre, row + ", alike int")
        met = staged(met, "met-centres")
        links.append(met.where(F.col("alike") >= NEAR_CENTRE).select(
            F.col("id").alias("u"), F.col("node").bitwiseOR(F.lit(-1 << 63)).alias("v")))
        unlike = met.groupBy("node").agg(F.min("alike").alias("least")).where(F.col("least") < NEAR_CENTRE).select("node")
        rest = met.where(F.col("alike") < AT_CENTRE).join(unlike, "node", "left_semi").select("node", "id", "sketch")
        rows = staged(map_batches(rest, branches(1, 1), row), "branches")
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def linked(shared: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Whether sets of such sizes that share so many shingles are linked."""
    return OF_ALL * shared >= MIN_SHARED * (one + others - shared)


def confirmed_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) that connect all linked sets of each group, from their full sets.

    A set is compared with those not reached yet, so a dense group takes few comparisons."""
    for batch, cuts in whole_groups(batches, "part"):
        ids, links = batch.column("id").to_numpy(), []
        for a, b in zip(cuts, cuts[1:]):
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles").slice(a, b - a)]
            sizes, number = np.array([len(s) for s in own]), np.unique(np.concatenate(own), return_inverse=True)[1]
            begin, has = np.cumsum(sizes) - sizes, np.zeros(number.max() + 1, bool)
            left, values = np.arange(len(own)), number  # sets not reached yet, and their shingles
            while len(left) > 1:
                reached, values, left = [left[0]], values[sizes[left[0]]:], left[1:]
                while reached and len(left):
                    one = reached.pop()
                    inside = number[begin[one]:begin[one] + sizes[one]]
                    has[inside] = True
                    shared = np.add.reduceat(has[values], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
                    has[inside] = False
                    near = linked(shared, sizes[one], sizes[left])
                    if near.any():
                        links.append((np.full(near.sum(), ids[a + one]), ids[a + left[near]]))
                        reached.extend(left[near])
                        values, left = values[np.repeat(~near, sizes[left])], left[~near]
        yield link_batch(links)


def overlap_with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How near each set is to its group's centre: 2 linked, 1 perhaps linked to one that is, 0 neither."""
    for batch in batches:
        near = []
        for own, middle in zip(batch.column("shingles"), batch.column("middle")):
            own, middle = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, middle))
            shared = len(np.intersect1d(own, middle, assume_unique=True))
            # Distances obey the triangle inequality: twice as far as a link reaches is out of reach.
            within = OF_ALL * shared >= (2 * MIN_SHARED - OF_ALL) * (len(own) + len(middle) - shared)
            near.append(2 if linked(shared, len(own), len(middle)) else int(within))
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(near, pa.int32())], names=["component", "id", "n", "shingles", "centre", "near"])


def confirmed_links(sets: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links (u, v) that connect the sets of each candidate group as all true links do.

    ``sets`` has (component, id, n, shingles). A group that fits a task is compared there. In a
    larger one, all sets are first compared with one of them. Those linked to it needn't be
    compared with each other, and with the rest only if that comes near enough. What must still be
    compared is cut into pieces that fit, and every pair of pieces meets in one task.
    """
    mass = sets.groupBy("component").agg(F.sum("n").alias("mass"), F.min("id").alias("centre"))
    large = staged(mass.where(F.col("mass") > task_shingles), "large-groups")

    def compared(parts: DataFrame) -> DataFrame:
        parts = parts.select("part", "id", "shingles").repartition("part").sortWithinPartitions("part")
        return staged(map_batches(parts, confirmed_in_groups, "u long, v long"), "confirmed")

    if large.isEmpty():
        return compared(sets.withColumnRenamed("component", "part"))
    small = compared(sets.join(large, "component", "left_anti").withColumnRenamed("component", "part"))
    middle = staged(sets.join(large.select("component", F.col("centre").alias("id")), ["component", "id"], "left_semi").select(
        "component", F.col("id").alias("centre"), F.col("shingles").alias("middle")), "group-centres")
    met = map_batches(sets.select("component", "id", "n", "shingles").join(middle, "component").select(
        "component", "id", "n", "shingles", "centre", "middle"),
        overlap_with_centre, "component long, id long, n long, shingles binary, centre long, near int")
    met = staged(met, "met-group-centres")
    pieces = met.groupBy("component").agg(
        F.ceil(F.sum(F.when(F.col("near") < 2, F.col("n")).otherwise(0)) / task_shingles).alias("rest"),
        F.when(F.max(F.col("near") % 2) == 1, F.ceil(F.sum(F.when(F.col("near") == 2, F.col("n"))) / task_shingles)).otherwise(0).alias("linked"))
    placed = met.join(staged(pieces.where("rest > 0"), "pieces"), "component").where("near < 2 OR linked > 0")
    draw = F.xxhash64("id")
    own = F.when(F.col("near") < 2, F.pmod(draw, "rest")).otherwise(F.col("rest") + F.expr("pmod(xxhash64(id), greatest(linked, 1))"))
    others = F.when(F.col("near") < 2, F.col("rest") + F.col("linked")).otherwise(F.col("rest"))
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    placed = placed.withColumn("part", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
    return small.union(met.where("near = 2").select("id", "centre")).union(compared(placed))


def similar_documents(docs: DataFrame, small_node: int = SMALL_NODE, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``n_shingles`` counts the distinct word pairs of the lower-cased text; one word alone is a
    shingle too. Documents are linked if they share at least 80 % of all their shingles, and
    ``component_id`` is the smallest doc_id that links lead to. NULL, empty and blank texts have no
    shingles and no links. Rows without a doc_id take part; where a group has no id at all, its
    component_id is NULL. Rows that share an id keep their own results.
    """
    rows = with_columns(docs.select("doc_id", "text", F.xxhash64("text").alias("digest")), "n_shingles long, shingle_set binary, sketch binary", described)
    rows = staged(rows.drop("text"), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    sets = rows.where("n_shingles > 0").groupBy("shingle_set").agg(first, F.min("sketch").alias("sketch"))
    sets = staged(sets.select(F.monotonically_increasing_id().alias("id"), "shingle_set", "first.doc_id", "first.digest", "sketch"), "shingle-sets")
    groups = connected_components(candidate_links(sets.select("id", "sketch"), small_node))
    members = staged(groups.join(sets, F.col("node") == F.col("id")).select("component", "id", "doc_id", "digest"), "candidates")

    def full(texts: pa.Array) -> list[pa.Array]:
        found = shingle_sets(texts)
        return [pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]

    # Candidates grow with the corpus, so they are not broadcast.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), docs["doc_id"].eqNullSafe(members["doc_id"]) & (F.xxhash64("text") == F.col("digest")))
    texts = with_columns(texts.select("component", "id", "text"), "n long, shingles binary", full)
    confirmed = connected_components(confirmed_links(staged(texts.drop("text"), "full-sets"), task_shingles))
    named = staged(sets.join(confirmed, F.col("id") == F.col("node"), "left").select(
        "shingle_set", "doc_id", F.coalesce("component", "id").alias("group")), "set-groups")
    lowest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    known = staged(named.join(lowest, "group").select("shingle_set", "component_id"), "set-components")
    return rows.join(known, "shingle_set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``, and whether it is the one to keep."""
    found = similar_documents(read_llm_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
