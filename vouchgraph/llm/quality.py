"""Quality classifier on random-indexing word vectors.

A word's vector sums up the random index vectors of the words next to it in the training texts. A
document is the mean of its words' vectors. A network with one hidden layer scores it, and its
probabilities are calibrated by a temperature fitted on texts that the network hasn't seen.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from vouchgraph.llm.labelled import sigmoid, training_texts

TOKEN = re.compile(r"\w+|[^\w\s]+|\n")
REPEATS = ("<again 1>", "<again 2>")  # stand for a token equal to the one so many places before it
REMEMBERED = 500_000


def shape(token: str) -> str:
    """What stands for a token that is too rare for a vector of its own: its case and rough length."""
    kind = "9" if token.isdigit() else "X" if token.isupper() else "Xx" if token[0].isupper() else "x" if token[0].isalpha() else "."
    return f"<{kind}{min(len(token), 24) // 4}>"


class QualityModel:
    """Random-indexing vectors, a network with one hidden layer and a temperature."""

    def __init__(self, texts: list[str], labels: np.ndarray, size: int = 64, marks: int = 6, hidden: int = 32,
                 min_count: int = 20, max_words: int = 5000, steps: int = 600, seed: int = 5):
        counts: Counter[str] = Counter()
        for text in texts:  # one after another, as all tokens together would take many times the texts' memory
            counts.update(TOKEN.findall(text))
        common = [w for w, n in counts.most_common(max_words) if n >= min_count]
        shapes = sorted({*map(shape, counts), "<.0>"}) + [*REPEATS]
        del counts
        self.index = {w: i for i, w in enumerate([*common, *shapes])}
        self.known: dict[str, int] = {}
        random_index = np.zeros((len(self.index), size))
        for w, i in self.index.items():
            draw = np.random.default_rng(xxhash.xxh3_64_intdigest(w))
            random_index[i, draw.choice(size, marks, replace=False)] = draw.choice([-1.0, 1.0], marks)
        ids = [self._ids(TOKEN.findall(t)) for t in texts]
        flat = np.concatenate([np.zeros(0, np.int64), *ids])
        before, after = flat[:-1], flat[1:]
        vectors = random_index.copy()
        for i in range(size):  # what follows a word counts apart from what precedes it
            vectors[:, i] += np.bincount(after, random_index[before, i], len(vectors))
            vectors[:, i] += np.bincount(before, random_index[after, i - 1], len(vectors))
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.mean, self.scale, self.temperature = np.zeros(size), np.ones(size), 1.0
        draw = np.random.default_rng(seed)
        self.layers = [draw.standard_normal((size, hidden)) / np.sqrt(size), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        if len(labels) < 10 or labels.min() == labels.max():
            self.layers[3] = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)])
            return
        pooled = self._pool(ids)
        self.mean, self.scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
        x, seen = self._inputs(ids), draw.permutation(len(ids)) % 5 > 0
        self._fit(x[seen], labels[seen], steps)
        z, y = self._output(x[~seen]), labels[~seen]
        self.temperature = min(np.geomspace(0.25, 8, 41).tolist(),
                               key=lambda t: np.logaddexp(0, np.where(y > 0, -z, z) / t).mean())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _ids(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, index, other = self.known, self.index, self.index["<.0>"]
        for w in set(words).difference(known):
            known[w] = index[w] if w in index else index.get(shape(w), other)
        at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        for back, name in ((2, REPEATS[1]), (1, REPEATS[0])):
            again = np.fromiter(map(eq, words[back:], words), bool, max(0, len(words) - back))
            at[back:][again] = index[name]
        return at

    def _pool(self, ids: list[np.ndarray]) -> np.ndarray:
        """The mean vector of each text's words."""
        out = np.zeros((len(ids), self.vectors.shape[1]))
        for row, at in enumerate(ids):
            if len(at):
                which, n = np.unique(at, return_counts=True)
                out[row] = n @ self.vectors[which] / len(at)
        return out

    def _inputs(self, ids: list[np.ndarray]) -> np.ndarray:
        """Standardised means; those of few words say little and are drawn towards the average."""
        n = np.array([len(at) for at in ids])[:, None]
        return (self._pool(ids) - self.mean) / self.scale * (n / (n + 10))

    def _output(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(x @ a + b) @ c + d[0]

    def _fit(self, x: np.ndarray, labels: np.ndarray, steps: int) -> None:
        momentum = [np.zeros_like(p) for p in self.layers]
        scale = [np.zeros_like(p) for p in self.layers]
        for step in range(1, steps + 1):
            a, b, c, _ = self.layers
            h = np.tanh(x @ a + b)
            error = (sigmoid(self._output(x)) - labels) / len(x)
            back = error[:, None] * c * (1 - h * h)
            slopes = [x.T @ back + 1e-3 * a, back.sum(axis=0), h.T @ error + 1e-3 * c, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                momentum[i] = 0.9 * momentum[i] + 0.1 * slope
                scale[i] = 0.99 * scale[i] + 0.01 * slope * slope
                self.layers[i] = self.layers[i] - 0.01 * (momentum[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(scale[i] / (1 - 0.99 ** step)) + 1e-8)

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is of good quality."""
        return sigmoid(self._output(self._inputs([self._ids(TOKEN.findall(t)) for t in texts])) / self.temperature)


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 4000) -> QualityModel:
    """Fit on up to ``rows_per_class`` good and as many bad labelled documents.

    Without labels of both kinds, the model gives every text the share of good labels.
    """
    return QualityModel(*training_texts(documents, labels, "quality", rows_per_class))
