"""Align the tokens that two tokenizers cut the same texts into, and count the aligned pairs.

Both cut a text before a space that follows a visible character, so a text is aligned unit by unit and
units seen before are looked up. A first pass collects the pairs of each document. The different pairs get
numbers from minimal perfect hashes; their counts are dense vectors indexed by those numbers, summed up a
tree. A second pass aligns the documents again and looks the counts up, checking each pair's key.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.llm.bpe import SPLIT, byte_symbols
from vouchgraph.llm.textbatch import mix, text_slices
from vouchgraph.session import materialize

REMEMBERED = 300_000, 32 << 20  # units and characters a worker keeps before it starts afresh; bounds its memory only
SHARD_PAIRS = 1 << 18  # pairs that share one hash function, about
FAN_IN = 32  # count vectors summed in one task
HELD_BACK = 4_000_000  # counted pairs a task gathers before it passes them on

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SUMS = ["n_best", "count_sum"]


class Units(NamedTuple):
    """Aligned units: ``counts`` per unit (COUNTS), the groups written out, and each unit's different
    pairs with how often they are linked there, from ``ends[i - 1]`` to ``ends[i]``."""

    counts: np.ndarray
    groups: np.ndarray
    ends: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


class TokenAligner:
    """Two vocabularies: byte-level BPE in the tokenizers library's JSON format (A) and a sentencepiece
    model that adds a leading space (B). A pair is a * size_b + b."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        spec, symbols = json.loads(bpe_json), byte_symbols()
        vocabulary, special = spec["model"]["vocab"], {t["content"] for t in spec.get("added_tokens", [])}
        # Ids follow the order of the merges, so they serve as ranks.
        tokens = {bytes(map(symbols.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        size_a, self.size_b = 1 + max(vocabulary.values()), self.b.vocab_size()
        self.length_a = np.zeros(size_a, np.int64)
        for token, i in tokens.items():
            self.length_a[i] = len(token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.length_b = np.array([*map(len, self.bytes_b)], np.int64)

    def align(self, units: list[str], written: bool = True) -> Units:
        """Align units, which are texts without their leading space. One whose bytes the tokens of B
        don't give back has -1 as its number of tokens. The groups are written out on demand only."""
        ids_a, ids_b = [self.a.encode_ordinary(" " + u) for u in units], self.b.encode(units, num_threads=1)
        same = self._given_back(units, ids_b)
        if not same.all():
            ids_a, ids_b = ([ids if fine else [] for ids, fine in zip(side, same)] for side in (ids_a, ids_b))
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        unit = np.zeros(len(cuts), np.int64)
        unit[group_a] = np.repeat(np.arange(len(units)), n_a)
        counts = np.stack([n_a, n_b, np.bincount(unit, minlength=len(units)),
                           np.bincount(unit, in_a * in_b, len(units)).astype(np.int64)], axis=1)
        counts[~same] = [-1, 0, 0, 0]
        key, links = self._pairs(group_a, a, group_b, b, len(cuts), unit)
        of_unit = key // (len(self.length_a) * self.size_b)
        groups = self._written(a, group_a, b, group_b, unit, len(units)) if written else counts[:, 0]
        return Units(counts, groups,
                     np.cumsum(np.bincount(of_unit, minlength=len(units))), key % (len(self.length_a) * self.size_b), links)

    def _given_back(self, units: list[str], ids_b: list[list[int]]) -> np.ndarray:
        """Which units' bytes the tokens of B give back."""
        raw = [u.encode() for u in units]
        tokens = [*map(self.bytes_b.__getitem__, chain.from_iterable(ids_b))]
        ends = np.cumsum([0, *map(len, tokens)])[np.cumsum([*map(len, ids_b)], dtype=np.int64)]
        if b"".join(tokens) == b"".join(b" " + u for u in raw) and (ends == np.cumsum([len(u) + 1 for u in raw])).all():
            return np.ones(len(units), bool)
        return np.array([b"".join(map(self.bytes_b.__getitem__, b)) == b" " + u for u, b in zip(raw, ids_b)], bool)

    def _pairs(self, group_a, a, group_b, b, groups, unit) -> tuple[np.ndarray, np.ndarray]:
        """Each unit's different pairs (unit * all pairs + pair) and their number of links."""
        (a_keys, a_times), (b_keys, b_times) = (np.unique(g * size + ids, return_counts=True) for g, ids, size in (
            (group_a, a, len(self.length_a)), (group_b, b, self.size_b)))
        a_group, b_group = a_keys // len(self.length_a), b_keys // self.size_b
        # Every different A id of a group meets the group's different B ids.
        partners = np.bincount(b_group, minlength=groups)
        first = np.cumsum(partners) - partners
        times = partners[a_group]
        left = np.repeat(np.arange(len(a_keys)), times)
        right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first[a_group[left]]
        pair = (a_keys[left] % len(self.length_a)) * self.size_b + b_keys[right] % self.size_b
        keys, at = np.unique(unit[a_group[left]] * (len(self.length_a) * self.size_b) + pair, return_inverse=True)
        return keys, np.bincount(at, a_times[left] * b_times[right], len(keys)).astype(np.int64)

    @staticmethod
    def _written(a, group_a, b, group_b, unit, units) -> np.ndarray:
        """Each unit's groups as text: 'a1,a2|b1;a3|b2,b3'."""
        def joined(ids, group):
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(ids) else group[:0]
            text = [*map(str, ids.tolist())]
            return [text[i] if j - i == 1 else ",".join(text[i:j]) for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(text)])]

        groups = [*map("|".join, zip(joined(a, group_a), joined(b, group_b)))]
        ends = np.cumsum(np.bincount(unit, minlength=units)).tolist()
        out = np.empty(units, object)
        out[:] = [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]
        return out


SPACE_AFTER_WHITE = re.compile(r"\s ")
UNIT_START = re.compile(r"(?<=\S) (?!\Z)")


def split_units(text: str) -> list[str]:
    """Cut a text at every space that follows a visible character, but not at its last character."""
    odd = text[:1] == " " or text[-1:] == " " or SPACE_AFTER_WHITE.search(text)
    return UNIT_START.split(text) if odd else text.split(" ")


def different(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. Sorting beats the hashing of np.unique here."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


class UnitMemory:
    """The units that a worker has aligned. With ``counts``, also what they add to a text's sums."""

    def __init__(self, aligner: TokenAligner, counts: PairCounts | None = None):
        self.aligner, self.counts = aligner, counts
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.known: Units | None = None
        self.sums = np.zeros((0, len(SUMS)), np.int64)

    def place(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the texts that can be aligned and the numbers of their units, in order."""
        if len(self.numbers) > REMEMBERED[0] or self.characters > REMEMBERED[1]:
            self.clear()
        units = [split_units(t) if t else [] for t in texts]
        new = [*set(chain.from_iterable(units)).difference(self.numbers)]
        if new or self.known is None:
            found = self.aligner.align(new, written=self.counts is not None)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.characters += sum(map(len, new))
            if self.counts:
                self.sums = np.concatenate([self.sums, self.counts.sums(found)])
            if self.known is not None:
                shifted = found._replace(ends=found.ends + len(self.known.pairs))
                found = Units(*map(np.concatenate, zip(self.known, shifted)))
            self.known = found
        rows = np.repeat(np.arange(len(texts)), [*map(len, units)])
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(units)), np.int64, len(rows))
        odd = np.zeros(len(texts), bool)
        odd[rows[self.known.counts[numbers, 0] < 0]] = True
        fine = ~odd[rows]
        return rows[fine], numbers[fine]


class PairNumbers:
    """Minimal perfect hash of different keys. Each level hashes the keys still left into twice as many
    places; a key alone in its place stays there. A key's number counts the taken places before it."""

    def __init__(self, keys: np.ndarray):
        self.sizes, taken = [], []
        while len(keys):
            self.sizes.append(2 * len(keys) + 1)
            place = self._place(keys, len(self.sizes) - 1)
            held = np.bincount(place, minlength=self.sizes[-1])
            taken.append(held == 1)
            keys = keys[held[place] > 1]
        padding = np.zeros(64 - sum(self.sizes) % 64, bool)
        self.words = np.packbits(np.concatenate([*taken, padding]), bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def _place(self, keys: np.ndarray, level: int) -> np.ndarray:
        spread = mix(mix(keys.astype(np.uint64) + np.uint64(level << 40)) * np.uint64(0x9E3779B97F4A7C15))
        return (spread % np.uint64(self.sizes[level])).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers. A key that wasn't hashed gets any number, or 0."""
        out, left, start = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = start + self._place(keys[left], level)
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) > 0
            below = word & ((np.uint64(1) << shift) - np.uint64(1))
            out[left[hit]] = (self.before[bit >> 6] + np.bitwise_count(below))[hit]
            left, start = left[~hit], start + size
        return out


class PairCounts:
    """Looks up the counts of pairs in the shards that it holds."""

    def __init__(self, shards: dict[int, tuple[np.ndarray, np.ndarray]], n_shards: int, size_b: int):
        self.n_shards, self.size_b, self.shards = n_shards, size_b, {}
        for shard, (keys, counts) in shards.items():
            # A shard has all pairs of its A ids, so their highest counts are known here.
            ids, at = np.unique(keys // size_b, return_inverse=True)
            highest = np.zeros(len(ids), np.int64)
            np.maximum.at(highest, at, counts)
            self.shards[shard] = PairNumbers(keys), keys, counts, counts == highest[at]

    def sums(self, units: Units) -> np.ndarray:
        """Per unit: links whose count is their A id's highest, and the counts added up over the links."""
        count, best = np.zeros((2, len(units.pairs)), np.int64)
        shard = units.pairs // self.size_b % self.n_shards
        for s, (numbers, keys, counts, is_best) in self.shards.items():
            at = np.flatnonzero(shard == s) if self.n_shards > 1 else np.arange(len(shard))
            number = numbers(units.pairs[at])
            at, number = at[keys[number] == units.pairs[at]], number[keys[number] == units.pairs[at]]
            count[at], best[at] = counts[number], is_best[number]
        total = np.cumsum(np.stack([best, count], axis=1) * units.links[:, None], axis=0)
        total = np.vstack([np.zeros((1, 2), np.int64), total])
        return total[units.ends] - total[np.r_[0, units.ends[:-1]]]


def row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sums of ``values`` for each of ``n`` rows; ``rows`` is sorted."""
    total = np.vstack([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    return np.diff(total[np.searchsorted(rows, np.arange(n + 1))], axis=0)


def _document_pairs(memory: UnitMemory, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs linked in the texts, and in how many of them each is."""
    rows, numbers = memory.place(texts)
    known = memory.known
    n_units, n_pairs = len(known.ends), len(memory.aligner.length_a) * memory.aligner.size_b
    key = different(rows * n_units + numbers)
    rows, numbers = key // n_units, key % n_units
    first = np.r_[0, known.ends[:-1]][numbers]
    times = known.ends[numbers] - first
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first, times)
    return np.unique(different(np.repeat(rows, times) * n_pairs + known.pairs[at]) % n_pairs, return_counts=True)


def _added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate([n for _, n in found]), len(pairs)).astype(np.int64)


def count_pairs(documents: DataFrame, aligner) -> tuple[DataFrame, int]:
    """How many documents hold each pair, in shards by A id: shard, keys and counts, in the order of the
    shard's hash (arrays of 64-bit integers as bytes). Also returns the number of shards.

    ``aligner`` is a broadcast TokenAligner. A shard has some 260,000 pairs, however large the corpus is.
    """
    size_b, job = aligner.value.size_b, uuid.uuid4().hex

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, found, held = kept(job, lambda: UnitMemory(aligner.value)), [], 0
        for part in text_slices(batches):
            found.append(_document_pairs(memory, part.column("text").to_pylist()))
            held += len(found[-1][0])
            if held > HELD_BACK:
                found = [_added(found)]
                held = len(found[0][0])
                if 2 * held > HELD_BACK:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found[0])], ["pair", "n"])
                    found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _added(found))], ["pair", "n"])

    partial = materialize(documents.select("text").mapInArrow(collect, "pair long, n long")
                          .withColumn("task", F.spark_partition_id()), "pairs")
    different, last = partial.agg(F.approx_count_distinct("pair"), F.max("task")).first()
    n_shards = math.ceil((different + 1) / SHARD_PAIRS)
    partial = partial.withColumn("shard", (F.floor(F.col("pair") / size_b) % n_shards).cast("long"))

    def number(key, table):
        pairs = table.column("pair").to_numpy()
        ordered = np.empty_like(pairs)
        ordered[PairNumbers(pairs)(pairs)] = pairs
        return pa.table([[key[0].as_py()], [ordered.tobytes()]], ["shard", "keys"])

    keys = materialize(partial.select("shard", "pair").distinct().groupBy("shard").applyInArrow(
        number, "shard long, keys binary"), "pair-keys")

    # Up the tree: the tasks' counts fall on vectors of their shard, then vectors are added up.
    width = math.ceil(((last or 0) + 1) / FAN_IN)

    def fill(key, left, right):
        ordered = np.frombuffer(left.column("keys")[0].as_py(), np.int64)
        counts = np.zeros(len(ordered), np.int64)
        np.add.at(counts, PairNumbers(ordered)(right.column("pair").to_numpy()), right.column("n").to_numpy())
        return pa.table([[key[0].as_py()], [key[1].as_py()], [counts.tobytes()]], ["shard", "node", "counts"])

    def add(key, table):
        counts = sum(np.frombuffer(v, np.int64) for v in table.column("counts").to_pylist())
        return pa.table([[key[0].as_py()], [key[1].as_py()], [counts.tobytes()]], ["shard", "node", "counts"])

    vector = "shard long, node long, counts binary"
    nodes = F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, width - 1)))).alias("node")
    counts = (keys.select("shard", "keys", nodes).groupBy("shard", "node")
              .cogroup(partial.select("shard", (F.col("task") % width).cast("long").alias("node"), "pair", "n").groupBy("shard", "node"))
              .applyInArrow(fill, vector))
    while width > 1:
        width = math.ceil(width / FAN_IN)
        counts = (counts.select("shard", (F.col("node") % width).alias("node"), "counts")
                  .groupBy("shard", "node").applyInArrow(add, vector))
    return materialize(keys.join(counts.drop("node"), "shard"), "pair-counts"), n_shards


def align_documents(documents: DataFrame, bpe_file: str, piece_file: str, table_pairs: int = 1 << 23) -> DataFrame:
    """Align the tokens of every document's text under both vocabularies.

    Offsets where tokens of A and B both end cut the tokens into groups, and all A and B tokens of a group
    are linked. A pair's count is the number of documents that have it linked. Returns for every row:
    doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their A id),
    count_sum (the counts added up over the links) and groups ('a1,a2|b1;a3|b2,b3').

    Texts that are null or empty, or whose bytes the tokens don't give back, have no tokens. Special tokens
    written out are plain text. A row that repeats a doc_id counts as a document of its own; other columns
    than doc_id and text are ignored; an empty table gives an empty one. Tasks hold the counts of
    ``table_pairs`` pairs at a time; more pairs than that take more passes over the documents.
    """
    context = documents.sparkSession.sparkContext
    with open(bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    aligner = _Shared(files)
    counted, n_shards = count_pairs(documents, aligner)
    rows = documents.select("doc_id", "text", *[F.lit(0).cast("long").alias(c) for c in SUMS])
    step = max(1, table_pairs // SHARD_PAIRS)
    for start in range(0, n_shards, step):
        table = counted.where(F.col("shard").between(start, start + step - 1)).toArrow()
        part = {s: (np.frombuffer(k, np.int64), np.frombuffer(c, np.int64))
                for s, k, c in zip(*(table.column(x).to_pylist() for x in ("shard", "keys", "counts")))}
        last = start + step >= n_shards
        rows = _look_up(rows, aligner, context.broadcast(part), n_shards, last)
        if not last:
            rows = materialize(rows, "aligned")
    return rows


_kept: dict = {}


def kept(job: str, make):
    """What ``make`` returns, kept in the worker process for the next tasks of the same job."""
    if job not in _kept:
        _kept.clear()
        _kept[job] = make()
    return _kept[job]


class _Shared:
    """The aligner, built once in each process from the broadcast vocabulary files (a few MB)."""

    def __init__(self, files):
        self.files = files

    @property
    def value(self) -> TokenAligner:
        if _Shared.built is None or _Shared.built[0] != self.files.value:
            _Shared.built = self.files.value, TokenAligner(*self.files.value)
        return _Shared.built[1]

    built: tuple | None = None


def _look_up(rows: DataFrame, aligner: _Shared, part, n_shards: int, last: bool) -> DataFrame:
    """Add the counts of one part of the pairs to each row's sums; at last, write the alignment out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = kept(job, lambda: UnitMemory(aligner.value, PairCounts(part.value, n_shards, aligner.value.size_b)))
        for batch in text_slices(batches):
            placed, numbers = memory.place(batch.column("text").to_pylist())
            sums = row_sums(placed, memory.sums[numbers], batch.num_rows)
            columns = {"doc_id": batch.column("doc_id")} | {
                c: pa.array(batch.column(c).to_numpy() + sums[:, i]) for i, c in enumerate(SUMS)}
            if last:
                found = row_sums(placed, memory.known.counts[numbers], batch.num_rows)
                columns |= {c: pa.array(found[:, i]) for i, c in enumerate(COUNTS)}
                ends = np.searchsorted(placed, np.arange(batch.num_rows + 1)).tolist()
                written = memory.known.groups[numbers].tolist()
                columns["groups"] = pa.array([";".join(written[i:j]) for i, j in zip(ends, ends[1:])], pa.string())
            else:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    job = uuid.uuid4().hex
    names = ["doc_id", *COUNTS, *SUMS, "groups"] if last else ["doc_id", "text", *SUMS]
    kinds = {"text": "string", "groups": "string"}
    return rows.mapInArrow(run, ", ".join(f"{c} {kinds.get(c, 'long')}" for c in names))
