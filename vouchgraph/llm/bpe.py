"""Byte-level BPE: encode texts to token ids and decode ids to text, as the vocabulary's library does.

A text is cut into units at single spaces, which the split pattern never joins; units and words seen
before are looked up. The words that a batch sees first are merged together: their symbols lie in one
flat array, and each round merges the lowest-ranked pair of every word, found by binary search over
the sorted pair keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from vouchgraph.llm.textbatch import text_slices

# How the byte-level vocabulary splits a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.int32((1 << 31) - 1)
ID = np.dtype("<u4")
REMEMBERED = 500_000  # units a worker keeps before it starts afresh; bounds its memory only


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCodec:
    """Encoder and decoder for one vocabulary file in the tokenizers library's JSON format."""

    def __init__(self, spec: dict):
        vocabulary, symbols = spec["model"]["vocab"], byte_symbols()
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token) if i not in self.special.values() else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.size = size
        self.base = np.zeros(256, np.int64)
        for character, b in symbols.items():
            self.base[b] = vocabulary[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # The first round looks up bytes only.
        self.byte_ranks = self._rank(np.repeat(self.base, 256), np.tile(self.base, 256))
        self._clear()

    @classmethod
    def from_file(cls, path: str) -> "BpeCodec":
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def _clear(self) -> None:
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}, "spaced": {}}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def merge_words(self, words: list[str], groups: np.ndarray | None = None) -> list[bytes]:
        """Token ids of each word, by merge rounds over all words at once.

        With ``groups``, the ids of neighbouring words together: it holds the place of each group's first
        character in the joined words.
        """
        raw = np.frombuffer("".join(words).encode("utf-8"), np.uint8)
        characters = np.flatnonzero((raw & 0xC0) != 0x80)  # where each character's bytes begin
        begins = np.cumsum([0, *map(len, words)])[:-1]
        symbols = self.base[raw]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(np.r_[characters[begins], len(raw)]))
        # rank[i] belongs to the pair of symbols i and i + 1; there is none across words.
        rank = np.full(len(symbols), NO_RANK)
        same = word[:-1] == word[1:]
        rank[:-1][same] = self.byte_ranks[raw[:-1][same] * np.int32(256) + raw[1:][same]]
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(lowest < NO_RANK, lengths)
            if not open_.all():  # words with nothing left to merge leave the array
                done_symbols.append(symbols[~open_])
                done_words.append(word[~open_])
                lowest = np.repeat(lowest, lengths)[open_]
                symbols, word, rank = symbols[open_], word[open_], rank[open_]
                if not len(symbols):
                    break
            else:
                lowest = np.repeat(lowest, lengths)
            hit = rank == lowest
            # In a run of overlapping hits (a a a), every second one counts, from the left.
            at = np.flatnonzero(hit)
            first = np.r_[True, np.diff(at) > 1]
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            new = at - np.arange(len(at))  # places of the merged symbols after the removal
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[new] = touched[new - 1] = True  # at 0, the spare last place takes the mark
            stale = np.flatnonzero(touched[:-1])
            rank[stale] = NO_RANK
            stale = stale[stale + 1 < len(symbols)]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale] = self._rank(symbols[stale], symbols[stale + 1])
        word, symbols = np.concatenate([*done_words, word]), np.concatenate([*done_symbols, symbols])
        ids = symbols[np.argsort(word, kind="stable")].astype(ID).tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        if groups is not None:
            ends = ends[np.r_[np.searchsorted(begins, groups[1:]), len(words)] - 1]
        ends = ends.tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn_words(self, words: list[str]) -> list[bytes]:
        new = list(set(words).difference(self.words))
        self.words.update(zip(new, self.merge_words(new)))
        return [*map(self.words.__getitem__, words)]

    def _learn_units(self, units: list[str]) -> None:
        """Remember the ids of units that follow a space. Split together, each starts a new word."""
        if not units:
            return
        words = SPLIT_RE.findall(" " + " ".join(units))
        starts = np.cumsum([0, *(len(u) + 1 for u in units)])[:-1]
        self.spaced.update(zip(units, self.merge_words(words, starts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as unsigned 32-bit little-endian integers.

        Special tokens written out in a text get their own ids.
        """
        if len(self.spaced) + len(self.words) > REMEMBERED:
            self._clear()
        if self.special and any(s in t for s in self.special for t in texts):
            return [self._encode_with_special(t) for t in texts]
        return self._encode_plain(texts)

    def _encode_with_special(self, text: str) -> bytes:
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        coded = self._encode_plain(parts[::2])
        marks = [np.array(self.special[s], ID).tobytes() for s in parts[1::2]]
        return b"".join(chain(coded[:1], *zip(marks, coded[1:])))

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        # "a b" always splits before the space. Where white space follows a space this doesn't
        # hold, and the space stays with what stands before it.
        units = [t.split(" ") for t in texts]
        new = set().union(*(u[1:] for u in units)).difference(self.spaced)
        odd = {u for u in new if not u or u[0] in WHITE}
        if odd:
            units = [UNIT_RE.split(t) if not odd.isdisjoint(u[1:]) else u for t, u in zip(texts, units)]
            new = set().union(*(u[1:] for u in units)).difference(self.spaced)
        self._learn_units([*new])
        heads = [SPLIT_RE.findall(u[0]) for u in units]
        ids = iter(self._learn_words([w for words in heads for w in words]))
        find = self.spaced.__getitem__
        return [b"".join(chain(islice(ids, len(head)), map(find, u[1:]))) for head, u in zip(heads, units)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, special tokens written out; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")


SPLIT_RE = regex.compile(SPLIT)
UNIT_RE = regex.compile(r" (?=\S)")
WHITE = frozenset(c for c in map(chr, range(0x3001)) if regex.match(r"\s", c))


def share_codec(spark: SparkSession, tokenizer: str) -> Broadcast:
    """The codec of a vocabulary file (a few MB, whatever the data), for use inside tasks."""
    return spark.sparkContext.broadcast(BpeCodec.from_file(tokenizer))


def map_tokens(documents: DataFrame, tokenizer: str, schema: str,
               make: Callable[[BpeCodec, pa.RecordBatch, list[bytes]], pa.RecordBatch]) -> DataFrame:
    """Encode every text inside the tasks and return the rows that ``make`` builds from a slice and its ids.

    A null text counts as empty. Only doc_id and text are read; other columns are ignored.
    """
    shared = share_codec(documents.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for part in text_slices(batches):
            yield make(codec, part, codec.encode([t or "" for t in part.column("text").to_pylist()]))

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and token ids (array) of every document; repeated rows are encoded each."""
    def make(_, part, ids):
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.array(np.frombuffer(b"".join(ids), ID).astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return map_tokens(documents, tokenizer, "doc_id long, ids array<int>", make)


def decode_documents(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the text of each row's ids; null ids give an empty text."""
    shared = share_codec(tokens.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
