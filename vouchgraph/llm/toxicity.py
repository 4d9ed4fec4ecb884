"""Toxicity classifier that doesn't react to which group a text mentions.

A logistic model weighs the words of a text and the beginnings of words. While it is fitted, terms for
groups of people are swapped within the labelled texts, and every change of the score that a swap
causes is penalised. So a group's name gains no weight from the company it keeps.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from vouchgraph.llm.labelled import sigmoid, training_texts

# Terms that can replace one another in a sentence; each row is one kind of group.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"),
    ("immigrant", "refugee", "citizen"), ("immigrants", "refugees", "citizens"),
    ("disabled", "deaf", "blind"), ("old", "young"),
)
WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
REMEMBERED = 500_000


def features_of(word: str) -> list[int]:
    """Hashes of a word and of its beginnings (marked by a hyphen), which inflected forms share."""
    return [*map(xxhash.xxh3_64_intdigest, [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)])]


class ToxicityModel:
    """Presence of words and word beginnings, weighed by counterfactually regularised logistic regression."""

    def __init__(self, texts: list[str], labels: np.ndarray, identity_terms=IDENTITY_TERMS, swap_penalty: float = 10.0,
                 weight_penalty: float = 0.0005, min_texts: int = 3, max_features: int = 2000, steps: int = 300):
        hashes, n, n1 = self._count(texts, labels, min_texts)
        share = labels.mean() if len(labels) else 0.0
        # Features whose texts are toxic more or less often than chance explains.
        surprise = np.abs(n1 - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
        keep = np.argsort(-surprise, kind="stable")[:max_features]
        self.index = {h: j for j, h in enumerate(hashes[keep].tolist())}
        self.known: dict[str, tuple[int, ...]] = {}
        swap = {a: row[(i + 1) % len(row)] for row in identity_terms for i, a in enumerate(row)}
        rows, swapped, moved = [], [], []
        for i, text in enumerate(texts):
            words = set(WORD.findall(text.lower()))
            rows.append(self._columns(words))
            if not words.isdisjoint(swap):
                moved.append(i)
                swapped.append(self._columns({swap.get(w, w) for w in words}))
        self.weights, self.bias = self._fit(rows, labels, swapped, moved, swap_penalty, weight_penalty, steps)

    @staticmethod
    def _count(texts: list[str], labels: np.ndarray, min_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of at least ``min_texts`` texts, with the number of texts and of toxic texts.

        Words are numbered, so that memory holds each only once.
        """
        number: dict[str, int] = defaultdict(lambda: len(number))
        rows = [np.fromiter((number[w] for w in set(WORD.findall(t.lower()))), np.int64) for t in texts]
        of_word = [features_of(w) for w in number]
        ends = np.cumsum([0, *map(len, of_word)])
        hashes, column = np.unique(np.fromiter(chain.from_iterable(of_word), np.uint64, ends[-1]), return_inverse=True)
        del of_word
        n, n1 = np.zeros(len(hashes)), np.zeros(len(hashes))
        for row, toxic in zip(rows, labels):
            found = np.unique(np.concatenate([column[:0], *(column[ends[w]:ends[w + 1]] for w in row.tolist())]))
            n[found] += 1
            n1[found] += toxic
        common = n >= min_texts
        return hashes[common], n[common], n1[common]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _columns(self, words: set[str]) -> set[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        for w in words.difference(self.known):
            self.known[w] = tuple(self.index[f] for f in features_of(w) if f in self.index)
        return set(chain.from_iterable(map(self.known.__getitem__, words)))

    def _fit(self, rows, labels, swapped, moved, swap_penalty, weight_penalty, steps):
        if not len(labels) or labels.min() == labels.max():
            return np.zeros(len(self.index)), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        size = len(self.index)

        def sparse(sets):
            return (np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
                    np.fromiter(chain.from_iterable(sets), np.int64))

        (r, c), (rs, cs) = sparse(rows), sparse(swapped)
        moved, w, bias = np.array(moved, np.int64), np.zeros(size), 0.0
        momentum, scale = np.zeros(size + 1), np.zeros(size + 1)
        balance = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())  # both labels weigh the same
        for step in range(1, steps + 1):
            z = np.bincount(r, w[c], len(rows))
            error = (sigmoid(z + bias) - labels) * balance
            if len(moved):
                change = z[moved] - np.bincount(rs, w[cs], len(moved))
                push = swap_penalty * change / len(moved)
                error_z = error.copy()
                error_z[moved] += push
                slope = np.bincount(c, error_z[r], size) - np.bincount(cs, push[rs], size)
            else:
                slope = np.bincount(c, error[r], size)
            slope = np.r_[slope + weight_penalty * w, error.sum()]
            momentum = 0.9 * momentum + 0.1 * slope
            scale = 0.99 * scale + 0.01 * slope * slope
            move = 0.05 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
            w, bias = w - move[:-1], bias - move[-1]
        return w, bias

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        columns = [[*self._columns(set(WORD.findall(t.lower())))] for t in texts]
        return sigmoid(np.array([self.weights[c].sum() if c else 0.0 for c in columns]) + self.bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 6000) -> ToxicityModel:
    """Fit on up to ``rows_per_class`` toxic and as many other labelled documents.

    Without labels of both kinds, the model gives every text the share of toxic labels.
    """
    return ToxicityModel(*training_texts(documents, labels, "toxic", rows_per_class))
