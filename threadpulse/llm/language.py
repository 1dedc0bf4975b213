"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each run of letters forwards and backwards, starting anew at each run, and
gives every byte position probabilities of the languages. A document's probabilities pool
the positions of its whole text. A run seen before has the same probabilities again, so each
Python worker remembers a number of runs and computes new ones only.
"""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.tables import read_llm_table
from threadpulse.llm.wordarrays import byte_values, find_words, lower_table, span_hashes, with_columns, word_bytes

NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
RUN_BYTES = 24
HIDDEN = 16
REMEMBERED_RUNS = 1_000_000
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent layer that reads runs of equal length, one row each."""

    def __init__(self, rng: np.random.Generator) -> None:
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(HIDDEN)).astype(np.float32)
        self.weights = {"byte": draw(256, 3 * HIDDEN), "gates": draw(HIDDEN, 2 * HIDDEN), "new": draw(HIDDEN, HIDDEN)}

    def read(self, runs: np.ndarray) -> tuple[list[np.ndarray], list[tuple]]:
        """State after each byte, and what ``learn`` needs to go back."""
        w, h = self.weights, np.zeros((len(runs), HIDDEN), np.float32)
        states, steps = [], []
        for byte in runs.T:
            x = w["byte"][byte]
            gates = sigmoid(x[:, :2 * HIDDEN] + h @ w["gates"])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ w["new"])
            steps.append((byte, h, z, r, new))
            h = h + z * (new - h)
            states.append(h)
        return states, steps

    def learn(self, steps: list[tuple], errors: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients by backpropagation through time, from the error at each state."""
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        back = np.zeros_like(errors[0])
        for (byte, h, z, r, new), error in zip(reversed(steps), reversed(errors)):
            back = back + error
            d_new = back * z * (1 - new * new)
            d_kept = d_new @ w["new"].T
            d_gates = np.concatenate((back * (new - h) * z * (1 - z), d_kept * h * r * (1 - r)), axis=1)
            grads["new"] += (r * h).T @ d_new
            grads["gates"] += h.T @ d_gates
            np.add.at(grads["byte"], byte, np.concatenate((d_gates, d_new), axis=1))
            back = back * (1 - z) + d_kept * r + d_gates @ w["gates"].T
        return grads


class LanguageModel:
    """Both directions and a softmax over the languages at every position."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages, self.forward, self.backward = languages, Direction(rng), Direction(rng)
        self.out = {"out": np.zeros((2 * HIDDEN, len(languages)), np.float32), "bias": np.zeros(len(languages), np.float32)}
        self.name = secrets.randbits(62)  # Workers serve several models and keep their results apart.

    def positions(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Log probabilities (position, run, language), with what they came from."""
        ahead, steps = self.forward.read(runs)
        behind, steps_back = self.backward.read(runs[:, ::-1])
        both = np.concatenate((np.stack(ahead), np.stack(behind[::-1])), axis=2)
        scores = both @ self.out["out"] + self.out["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), both, steps, steps_back

    def gradients(self, runs: np.ndarray, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(weights, gradient) pairs for the mean loss over all positions."""
        logs, both, steps, steps_back = self.positions(runs)
        error = np.exp(logs)
        error[:, np.arange(len(runs)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        at_states = error @ self.out["out"].T
        grads = [(self.out["out"], np.einsum("trh,trk->hk", both, error)), (self.out["bias"], error.sum(axis=(0, 1)))]
        for layer, trail, part in ((self.forward, steps, at_states[:, :, :HIDDEN]),
                                   (self.backward, steps_back, at_states[::-1, :, HIDDEN:])):
            found = layer.learn(trail, list(part))
            grads += [(layer.weights[k], found[k]) for k in found]
        return grads

    def fit(self, runs_by_length: dict[int, tuple[np.ndarray, np.ndarray]], steps: int = 1000, batch: int = 256,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam on batches of runs of one length, lengths drawn by how many bytes they hold."""
        rng, lengths = np.random.default_rng(seed), sorted(runs_by_length)
        share = np.array([runs_by_length[n][0].size for n in lengths], float)
        moments: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for step, n in enumerate(rng.choice(lengths, steps, p=share / share.sum()), 1):
            runs, labels = runs_by_length[n]
            pick = rng.integers(len(runs), size=batch)
            for k, (weights, grad) in enumerate(self.gradients(runs[pick], labels[pick])):
                mean, square = moments.get(k, (0.0, 0.0))
                moments[k] = mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad * grad
                pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, ends of lower-case letter runs, and how many each text has. Longer
    runs than RUN_BYTES are cut into several."""
    words = find_words(texts, word_bytes(NO_LETTERS), lower_table())
    pieces = (words.ends - words.starts + RUN_BYTES - 1) // RUN_BYTES
    before = np.concatenate(([0], np.cumsum(pieces)))
    step = np.arange(before[-1]) - np.repeat(before[:-1], pieces)
    starts = np.repeat(words.starts, pieces) + step * RUN_BYTES
    return words.data, starts, np.minimum(starts + RUN_BYTES, np.repeat(words.ends, pieces)), np.diff(before[words.first])


def by_length(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length: which runs have it, and their bytes, one row a run."""
    lengths = ends - starts
    rows = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    return {n: (at, data[starts[at][:, None] + np.arange(n)]) for n, at in rows.items()}


_remembered: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def run_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each run's log probabilities over its positions: (run, language)."""
    hashes, first, which = np.unique(span_hashes(byte_values()[data], starts, ends), return_index=True, return_inverse=True)
    known, scores = _remembered.get(model.name, (np.empty(0, np.uint64), np.empty((0, len(model.languages)), np.float32)))
    new = np.flatnonzero(~np.isin(hashes, known, assume_unique=True))
    fresh = np.empty((len(new), len(model.languages)), np.float32)
    for at, runs in by_length(data, starts[first[new]], ends[first[new]]).values():
        for i in range(0, len(at), 4096):
            fresh[at[i:i + 4096]] = model.positions(runs[i:i + 4096])[0].sum(axis=0)
    order = np.argsort(np.concatenate((known, hashes[new])), kind="stable")
    known, scores = np.concatenate((known, hashes[new]))[order], np.concatenate((scores, fresh))[order]
    _remembered.clear()
    if len(known) <= REMEMBERED_RUNS:
        _remembered[model.name] = known, scores
    return scores[np.searchsorted(known, hashes)][which]


def label_texts(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    """Most probable language of each text and its pooled probability; NULL without letters."""
    data, starts, ends, counts = letter_runs(texts)
    full = np.flatnonzero(counts)
    best, score = np.full(len(counts), -1), np.zeros(len(counts))
    if len(full):
        begin = (np.cumsum(counts) - counts)[full]
        pooled = np.add.reduceat(run_scores(model, data, starts, ends), begin, axis=0, dtype=np.float64)
        pooled = np.exp(pooled / np.add.reduceat(ends - starts, begin)[:, None])
        pooled /= pooled.sum(axis=1, keepdims=True)
        best[full], score[full] = pooled.argmax(axis=1), pooled.max(axis=1)
    names = [model.languages[k] if k >= 0 else None for k in best]
    return [pa.array(names, pa.string()), pa.array(score, pa.float64())]


def labelled_sample(docs: DataFrame, per_language: int, max_chars: int) -> DataFrame:
    """About ``per_language`` documents (text, lang) of each language, drawn by a hash of
    doc_id, none longer than ``max_chars``."""
    docs = docs.where(F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    counts = docs.groupBy("lang").count().collect()  # one row a language
    share = F.lit(0.0)
    for lang, n in counts:
        share = F.when(F.col("lang") == lang, F.lit(per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return docs.where(draw < share).select("text", "lang")


def train_language_model(docs: DataFrame, per_language: int = 400, max_chars: int = 20_000) -> LanguageModel | None:
    """A model of the languages in ``docs`` (doc_id, text, lang); None without labelled letters.

    It is fitted on a bounded sample: ``per_language`` whole texts of each language, of at
    most ``max_chars`` characters."""
    table = labelled_sample(docs, per_language, max_chars).collect()
    languages = sorted({lang for _, lang in table})
    texts, labels = pa.array([text for text, _ in table], pa.string()), np.array([languages.index(x) for _, x in table], int)
    data, starts, ends, counts = letter_runs(texts)
    if not len(starts):
        return None
    model, of_run = LanguageModel(languages), np.repeat(labels, counts)
    model.fit({n: (runs, of_run[at]) for n, (at, runs) in by_length(data, starts, ends).items()})
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``, from the text alone.

    A NULL text or one without a letter is ``und`` with score 0, and so is every text if the
    model is None. Columns of the added names are replaced."""
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("lang_score", F.lit(0.0))
    found = with_columns(docs, "lang_pred string, lang_score double", lambda texts: label_texts(model, texts))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (found.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("lang_score", F.when(letters, F.col("lang_score")).otherwise(0.0)))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from 0, fixed by its id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text of ``documents``, by a model that never saw a third of them."""
    docs = read_llm_table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    model = train_language_model(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
