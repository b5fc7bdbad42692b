"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from dataclasses import dataclass, field
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import map_texts

UPPER = bytes(range(65, 91))
NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b < 58)
NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>{}[]\\^~=_")
NOT_CRIES = bytes(b for b in range(256) if b not in b"!?")
#: Largest number of labelled documents that a model is fitted to.
TRAINING_DOCS = 6000
#: A document whose score reaches this counts as good.
GOOD = 0.7


def line_features(line: str) -> list[float]:
    """How a line is written: length, variety and repetition of words, capitals, digits and symbols."""
    words, raw = line.split(), line.encode()
    n, size = len(words) or 1, len(raw) or 1
    return [
        min(size, 2000) ** 0.5 / 45,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        min(len(raw.translate(None, NOT_SYMBOLS)) / n, 3.0),
        min(len(raw.translate(None, NOT_CRIES)) / n, 3.0),
        1 - len(raw.translate(None, UPPER)) / size,
        len(raw.translate(None, NOT_DIGITS)) / size,
        min(size / n, 40.0) / 10,
    ]


def text_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines that have a word."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return np.array([line_features(x) for x in lines], np.float32).reshape(-1, 8), np.array([len(x) for x in lines], np.float64)


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A constant, each line's features, and those of the lines before and after it in its document."""
    n, width = features.shape
    before, after = np.zeros((n, width)), np.zeros((n, width))
    first = np.zeros(n + 1, bool)
    first[np.cumsum(counts) - counts] = True
    inner = np.flatnonzero(~first[1:n])
    before[inner + 1], after[inner] = features[inner], features[inner + 1]
    return np.hstack([np.ones((n, 1)), features, before, after])


@dataclass
class LineField:
    """A chain of good (1) and bad (0) lines."""

    weights: np.ndarray
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def run(self, inputs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many documents at once: each line's chance of being good, and the expected steps between states."""
        emission = np.zeros((len(inputs), 2))
        emission[:, 1] = inputs @ self.weights
        order = np.argsort(-counts, kind="stable")
        starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        longest = int(sizes[0]) if len(sizes) else 0
        alive = np.searchsorted(-sizes, -np.arange(longest), "left")  # documents with more than t lines
        forward, backward = emission.copy(), np.zeros_like(emission)
        for t in range(1, longest):
            at = starts[: alive[t]] + t
            forward[at] += np.logaddexp(forward[at - 1, :1] + self.steps[0], forward[at - 1, 1:] + self.steps[1])
        for t in range(longest - 1, 0, -1):
            at = starts[: alive[t]] + t
            ahead = emission[at] + backward[at]
            backward[at - 1] = np.logaddexp(ahead[:, :1] + self.steps[:, 0], ahead[:, 1:] + self.steps[:, 1])
        both = forward + backward
        good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
        later = np.ones(len(inputs), bool)
        later[starts[sizes > 0]] = False
        at = np.flatnonzero(later)
        joint = forward[at - 1][:, :, None] + self.steps + (emission[at] + backward[at])[:, None, :]
        total = np.logaddexp(both[at, 0], both[at, 1])
        return good, np.exp(joint - total[:, None, None]).sum(axis=0)

    def learn(self, inputs: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 150) -> None:
        """Raise the likelihood of the given line states by gradient steps of adaptive size."""
        later = np.ones(len(inputs), bool)
        later[(np.cumsum(counts) - counts)[counts > 0]] = False
        at = np.flatnonzero(later)
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[at - 1].astype(int), good[at].astype(int)), 1)
        mean, spread = np.zeros(len(self.weights) + 4), np.zeros(len(self.weights) + 4)
        for i in range(1, rounds + 1):
            chance, expected = self.run(inputs, counts)
            slope = np.concatenate([inputs.T @ (good - chance), (seen - expected).ravel()]) / len(inputs)
            slope -= 1e-4 * np.concatenate([self.weights, self.steps.ravel()])
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
            self.weights = self.weights + move[:-4]
            self.steps = self.steps + move[-4:].reshape(2, 2)

    def good_share(self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Mean chance of each document's lines, weighted by their lengths; 0 for a text without words."""
        chance, _ = self.run(with_neighbours(features, counts), counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(owner, chance * lengths, len(counts)) / np.maximum(np.bincount(owner, lengths, len(counts)), 1)

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        own = list(map(text_lines, texts))
        counts = np.array([len(lengths) for _, lengths in own], np.int64)
        share = self.good_share(np.vstack([f for f, _ in own]), np.concatenate([n for _, n in own]), counts)
        return 1 / (1 + np.exp(-(self.slope * share + self.offset)))


def fit_field(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> LineField:
    """Fit a field to documents with one label each.

    At first all lines carry their document's label. Then lines of bad
    documents that look good are relabelled, but for the worst of each, as such
    documents also have ordinary lines, and the field is fitted again. Last, a logistic curve
    turns the share of good text into the chance of a good document.
    """
    counts = np.array([len(n) for _, n in documents], np.int64)
    features, lengths = np.vstack([f for f, _ in documents]), np.concatenate([n for _, n in documents])
    inputs, given = with_neighbours(features, counts), np.repeat(labels, counts).astype(float)
    model = LineField(np.zeros(inputs.shape[1]))
    model.learn(inputs, counts, given)
    first = (np.cumsum(counts) - counts)[counts > 0]
    for _ in range(2):
        alone = inputs @ model.weights
        worst = np.repeat(np.minimum.reduceat(alone, first), counts[counts > 0])
        model.learn(inputs, counts, np.maximum(given, (alone > 0) & (alone > worst)))
    share = model.good_share(features, lengths, counts)
    curve = np.column_stack([share, np.ones(len(share))])
    fitted = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-curve @ fitted))
        bend = curve.T @ (curve * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        fitted = fitted + np.linalg.solve(bend, curve.T @ (labels - chance) - 1e-2 * fitted)
    model.slope, model.offset = map(float, fitted)
    return model


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for evaluation: a fixed quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineField | None:
    """Fit a field to at most ``max_docs`` labelled documents, chosen by a hash of their id, none of them held out.

    Whole texts are used, as bad parts may come late. None if no document has a label.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out()).groupBy("doc_id").agg(F.min("quality").alias("__quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def make():
        def compute(texts: list[str]) -> dict:
            own = [text_lines(t) for t in texts]
            return {"features": [f.tobytes() for f, _ in own], "lengths": [n.tobytes() for _, n in own]}

        return compute

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_texts(sample, make, "features binary, lengths binary").limit(2 * max_docs).collect()
    rows = sorted((r["doc_id"], r["__quality"], bytes(r["features"]), bytes(r["lengths"])) for r in rows if r["lengths"])
    if not rows:
        return None
    documents = [(np.frombuffer(f, np.float32).reshape(-1, 8), np.frombuffer(n, np.float64)) for _, _, f, n in rows]
    return fit_field(documents, np.array([q for _, q, _, _ in rows], float))


def _scored(docs: DataFrame, model: LineField | None, name: str, keep_text: bool) -> DataFrame:
    def make():
        return lambda texts: {name: [0.5] * len(texts) if model is None else model.score(texts).tolist()}

    return map_texts(docs, make, f"{name} double", keep_text=keep_text)


def score_quality(docs: DataFrame, labels: DataFrame, good: float = GOOD) -> DataFrame:
    """Score every whole text, having learnt from the labelled documents that aren't held out.

    Returns one row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 if the score reaches ``good``). A null or empty text
    has no good lines and a low score; without any labels all scores are 0.5.
    Repeated rows are scored alike; other columns are ignored.
    """
    out = _scored(docs.select("doc_id", "text"), train(docs, labels), "score", keep_text=False)
    return out.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))


def drop_bad_documents(docs: DataFrame, labels: DataFrame, good: float = GOOD) -> DataFrame:
    """The documents whose score reaches ``good``, with all their columns; all of them if nothing is labelled."""
    model = train(docs, labels)
    return docs if model is None else _scored(docs, model, "__score", keep_text=True).where(F.col("__score") >= good).select(*docs.columns)
