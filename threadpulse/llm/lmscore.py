"""Score texts with a hashed maximum-entropy language model with class-factored softmax.

The softmax gives a token the probability of its class in context, times its share of the class.
Classes come from a token's last two bytes, so unseen tokens have one too. The class
softmax has hashed features of the two tokens before: the last token's bucket (n-gram), the
class of the one before it (skip), and both classes. All training tokens
enter as counts of (context, class), of which there is a fixed number. Tasks compute the
gradient over their share of the counts, and the driver adds the tasks' weight-sized sums.

Which word of a class follows depends on the word before. So hashed counts of all neighbouring
pairs of the training texts take part too: where a word has followed the one before, that counts
with the chance that the next follower is a known one, and the softmax speaks for new ones.
How that chance grows with a word's count is fitted to how many different pairs there are.

Counts are exact at any vocabulary size: every block of documents asks for the counts of the
tokens and pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.llm import blocks as bl
from threadpulse.llm.language import fold
from threadpulse.llm.tables import map_batches, read_llm_table, staged
from threadpulse.llm.wordarrays import SPACES, find_words, lower_table, word_bytes, word_hashes

CLASS_BITS, BUCKETS = 5, 512
CLASSES = 1 << CLASS_BITS
CONTEXTS = BUCKETS * CLASSES
FEATURE_ROWS = 1 << 13
SMOOTHING = 0.1
DAMPING = 80  # A feature seen this often moves its weights at half pace, a rarer one slower.
END = np.uint64(0)


class Tokens:
    """All tokens of a batch of texts: lower-case words, then one end token each.

    The last bits of a token's hash are its class. Class 0 is the end token's alone."""

    def __init__(self, texts: pa.Array) -> None:
        words = find_words(texts, word_bytes(SPACES), lower_table())
        tail = words.data[words.ends - 1].astype(np.int64) * 31
        tail += np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0)
        kind = (tail * 2654435761 >> 7) % (CLASSES - 1) + 1
        hashes = word_hashes(words) & ~np.uint64(CLASSES - 1) | kind.astype(np.uint64)
        self.first = words.first + np.arange(len(words.first))
        self.hashes = np.insert(hashes, words.first[1:], END)
        self.kind = (self.hashes & np.uint64(CLASSES - 1)).astype(np.int64)
        # The end token of the text before, or of the batch, stands in front of each text.
        self.before = np.roll(self.hashes, 1)
        pairs = (self.before * np.uint64(0xA24BAED4963EE407) ^ self.hashes) * np.uint64(0x9FB21C651E98DF25)
        self.pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        bucket = self.kind * (BUCKETS // CLASSES) + ((self.hashes >> np.uint64(40)) % np.uint64(BUCKETS // CLASSES)).astype(np.int64)
        last, skip = np.roll(bucket, 1), np.roll(self.kind, 2)
        skip[self.first[:-1]] = 0
        last[self.first[:-1]] = 0
        second = self.first[:-1][np.diff(self.first) > 1] + 1
        skip[second] = 0
        self.context = last * CLASSES + skip


def features(context: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each context: (context, feature)."""
    last, skip = context // CLASSES, context % CLASSES
    kind = last // (BUCKETS // CLASSES)
    values = np.stack((last, skip, kind * CLASSES + skip, np.zeros_like(context)), axis=1)
    mixed = (values + np.arange(4) * 1_000_003 + 1) * np.int64(0x9E3779B97F4A7)
    return (mixed >> 20) % FEATURE_ROWS


def class_log_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    scores = weights[features(context)].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, n): how often each class followed each context in the training texts."""
    total = np.zeros(CONTEXTS * CLASSES, np.int64)
    for batch in batches:
        for payload in batch.column("docs"):
            docs = bl.unpack(payload)
            tokens = Tokens(docs.filter(docs.column("training")).column("text"))
            total += np.bincount(tokens.context * CLASSES + tokens.kind, minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])


def train_classes(blocks: DataFrame, rounds: int = 12) -> np.ndarray:
    """Weights of the class softmax after ``rounds`` distributed gradient steps."""
    counts = map_batches(blocks, context_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    # A fixed number of cells, so a fixed number of tasks.
    counts = staged(counts.repartition(6, "cell"), "context-counts")
    weights, pace = np.zeros((2, FEATURE_ROWS, CLASSES), np.float32)
    for _ in range(rounds):
        def expected(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            seen, guess = np.zeros((2, *weights.shape))
            for batch in batches:
                cell, n = batch.column("cell").to_numpy(), batch.column("n").to_numpy()
                context, which = np.unique(cell // CLASSES, return_inverse=True)
                rows, share = features(context), np.exp(class_log_probabilities(weights, context))
                mass = share * np.bincount(which, n)[:, None]
                for k in range(rows.shape[1]):
                    np.add.at(guess, rows[:, k], mass)
                    np.add.at(seen, (rows[which, k], cell % CLASSES), n)
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float32).tobytes()]) for x in (seen, guess)], names=["seen", "guess"])

        sums = map_batches(counts, expected, "seen binary, guess binary").collect()  # one row a task
        seen, guess = (sum(np.frombuffer(row[i], np.float32).reshape(weights.shape).astype(float) for row in sums) for i in (0, 1))
        # The gradient of the log-likelihood, scaled by its curvature, with momentum.
        pace = 0.5 * pace + 0.35 * ((seen - guess) / (np.maximum(seen, guess) + DAMPING)).astype(np.float32)
        weights = weights + pace
    return weights


def total_counts(asked: pa.Table) -> np.ndarray:
    """Corpus count of each token asked for, with its class, and a mark on one entry of each token."""
    hashes, _ = bl.joined(asked.column("hashes"), np.uint64)
    counts, _ = bl.joined(asked.column("more"), np.int64)
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    total = np.bincount(which, counts, len(distinct)).astype(np.int64)[which] << CLASS_BITS + 1
    total |= (hashes & np.uint64(CLASSES - 1)).astype(np.int64) << 1
    total[first] |= 1
    return total


def total_pairs(asked: pa.Table) -> np.ndarray:
    """Corpus count of each pair asked for, with a mark on one entry of each pair."""
    hashes, _ = bl.joined(asked.column("hashes"), np.uint32)
    counts, _ = bl.joined(asked.column("more"), np.int32)
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    total = np.bincount(which, counts, len(distinct)).astype(np.uint32)[which] << np.uint32(1)
    total[first] |= np.uint32(1)
    return total


def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, n, v): training tokens and distinct ones in each class, and, from kind CLASSES on,
    of those with about 2, 4, 8 ... occurrences."""
    n, v = np.zeros((2, CLASSES + 64), np.int64)
    for batch in batches:
        for said in batch.column("counts"):
            found = bl.read_answers(said, np.int64)
            found = found[found & 1 == 1]
            total = found >> CLASS_BITS + 1
            for kind in (found >> 1 & CLASSES - 1, CLASSES + np.log2(np.maximum(total, 1)).astype(int)):
                n += np.bincount(kind, total, len(n)).astype(np.int64)
                v += np.bincount(kind[total > 0], minlength=len(n))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), pa.array(v)], names=["kind", "n", "v"])


def distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = 0
    for batch in batches:
        for said in batch.column("pairs"):
            total = bl.read_answers(said, np.uint32)
            found += int(((total & np.uint32(1) == 1) & (total > 1)).sum())
    yield pa.RecordBatch.from_arrays([pa.array([found])], names=["n"])


def follower_growth(n: np.ndarray, v: np.ndarray, pairs: int) -> float:
    """The power b for which words that occur n times have n**b different followers, ``pairs`` in all.

    ``n`` and ``v`` are occurrences and words in groups of about equally frequent ones."""
    n, v = n[v > 0] / v[v > 0], v[v > 0]
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (v * n ** middle).sum() < pairs else (low, middle)
    return high


def with_followers(model: np.ndarray, pair: np.ndarray, before: np.ndarray, growth: float) -> np.ndarray:
    """Probability of tokens from the softmax's, their count after the token before, and its count.

    As a word's followers number n**b, the next one is new with a chance of b * n**(b - 1). Over all
    tokens, both parts sum to 1, and so does the result."""
    count = np.maximum(before, 1).astype(float)
    new = np.where(before > 0, growth * count ** (growth - 1), 1.0)
    return (1 - new) * pair / count + new * model


def score_texts(docs: DataFrame) -> DataFrame:
    """Add model scores to ``docs``, learning from the rows where ``training`` is true.

    Adds ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (smoothed token frequencies) and ``score`` (the model), both as log10 of the
    whole text's probability; columns of those names are replaced. A NULL text is empty and
    has the end token alone. Without training rows every token is equally unknown.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score").withColumn(
        "training", F.coalesce("training", F.lit(False)))
    blocks = bl.pack_documents(docs)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits, pair_bits = bl.range_bits(n_words / 5), bl.range_bits(n_words)

    def tokens_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column("block").to_pylist(), batch.column("docs")):
                docs = bl.unpack(payload)
                tokens = Tokens(docs.column("text"))
                learned = np.repeat(docs.column("training").to_numpy(zero_copy_only=False), np.diff(tokens.first))
                distinct, which = np.unique(tokens.hashes, return_inverse=True)
                counts = np.bincount(which, learned, len(distinct)).astype(np.int64)
                yield bl.questions(number, bits, distinct, distinct, counts)

    def pairs_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column("block").to_pylist(), batch.column("docs")):
                docs = bl.unpack(payload)
                tokens = Tokens(docs.column("text"))
                learned = np.repeat(docs.column("training").to_numpy(zero_copy_only=False), np.diff(tokens.first))
                distinct, which = np.unique(tokens.pairs, return_inverse=True)
                counts = np.bincount(which, learned, len(distinct)).astype(np.int32)
                # The bits of the range and 32 more stand for a pair.
                rest = ((distinct << np.uint64(pair_bits)) >> np.uint64(32)).astype(np.uint32)
                yield bl.questions(number, pair_bits, distinct, rest, counts)

    weights = train_classes(blocks)
    counts, pairs = bl.ask(blocks, tokens_asked, total_counts, "counts"), bl.ask(blocks, pairs_asked, total_pairs, "pairs")
    sizes = map_batches(counts.select("counts"), vocabulary, "kind long, n long, v long").groupBy("kind").agg(F.sum("n"), F.sum("v")).collect()
    n, v = np.zeros((2, CLASSES + 64))
    for kind, tokens, distinct in sizes:
        n[kind], v[kind] = tokens, distinct
    growth = follower_growth(n[CLASSES:], v[CLASSES:], map_batches(pairs.select("pairs"), distinct_pairs, "n long").agg(F.sum("n")).first()[0] or 0)
    n, v = n[:CLASSES], v[:CLASSES]
    of_class, of_all = np.log10(n + SMOOTHING * (v + 1)), np.log10(n.sum() + SMOOTHING * (v.sum() + 1))
    train_tokens = int(n.sum())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, said, followed in zip(*map(batch.column, ("docs", "counts", "pairs"))):
                docs = bl.unpack(payload)
                tokens = Tokens(docs.column("text"))
                count = (bl.read_answers(said, np.int64) >> CLASS_BITS + 1)[np.unique(tokens.hashes, return_inverse=True)[1]]
                pair = (bl.read_answers(followed, np.uint32) >> np.uint32(1))[np.unique(tokens.pairs, return_inverse=True)[1]]
                context, which = np.unique(tokens.context, return_inverse=True)
                by_class = class_log_probabilities(weights, context)[which, tokens.kind] / np.log(10)
                share = np.log10(count + SMOOTHING)
                model = 10 ** (by_class + share - of_class[tokens.kind])
                # The end token, which every text has once, stands before each text.
                blended = np.log10(with_followers(model, pair, np.roll(count, 1), growth))
                sums = [np.add.reduceat(x, tokens.first[:-1]) for x in (count > 0, share - of_all, blended)]
                yield pa.RecordBatch.from_arrays(
                    [*docs.columns, pa.array(np.diff(tokens.first)), pa.array(sums[0].astype(np.int64)),
                     pa.array([train_tokens] * docs.num_rows, pa.int64()), pa.array(sums[1]), pa.array(sums[2])],
                    names=[*docs.schema.names, *[f.name for f in added]])

    added = T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double").fields
    known = blocks.join(counts, "block", "left").join(pairs, "block", "left")
    return map_batches(known, scored, T.StructType(docs.schema.fields + added))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text of ``documents``, a tenth of which the model never saw."""
    docs = read_llm_table(spark, data_dir, "documents")
    scored = score_texts(docs.select("doc_id", "text", (fold(F.col("doc_id"), 10) != 0).alias("training")))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
