"""Token alignment, vector codes and source mixing against plain versions, on rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vouchgraph.llm import source_mixing, token_alignment, vector_codes

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = ["a", " ", "  ", "\n", "\t", "é", "漢", "😀", "'s", "12", "²", "́", "\xa0", "\x1c", "\x85", "_", "aaaa", " the", " tokenizer", "\r\n",
         "<|endoftext|>", "</s>", "<0x41>", "​", "\x00", " Haus", "würde", ".", "..."]


# --- token alignment -----------------------------------------------------------------------------

def aligned(texts):
    """Every text's groups by walking along its bytes; the links of all texts; and the pairs' counts."""
    a, b = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    symbols = token_alignment.byte_symbols()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        raw_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
        raw_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(raw_a) != whole or b"".join(raw_b) != whole:
            found.append([])
            continue
        groups, i, j = [], 0, 0
        while i < len(ids_a):
            left, right, end_a, end_b = [ids_a[i]], [ids_b[j]], len(raw_a[i]), len(raw_b[j])
            i, j = i + 1, j + 1
            while end_a != end_b:
                if end_a < end_b:
                    left.append(ids_a[i])
                    end_a, i = end_a + len(raw_a[i]), i + 1
                else:
                    right.append(ids_b[j])
                    end_b, j = end_b + len(raw_b[j]), j + 1
            groups.append((left, right))
        found.append(groups)
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in found]
    return found, links, Counter(pair for each in links for pair in set(each))


@pytest.fixture(scope="module")
def mixed_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(1, 40))) for _ in range(400)]
    return texts + [None, "", " ", "a ", " a", "one▁piece", "the same text", "the same text", "x" * 5000 + " end",
                    " ".join("word%d" % draw.randrange(3000) for _ in range(20_000))]


@pytest.mark.parametrize("table_pairs", [1 << 23, 1])
def test_alignment(spark, mixed_texts, monkeypatch, table_pairs):
    if table_pairs == 1:  # several hash functions, count vectors and passes
        monkeypatch.setattr(token_alignment, "SHARD_PAIRS", 3000)
        monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    found, links, counts = aligned(mixed_texts)
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    # The last columns have names that the operator uses itself.
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(mixed_texts)], "doc_id long, text string, n_best int, groups string")
    rows = {r.doc_id: r for r in token_alignment.align_documents(table.repartition(5), BPE, PIECES, table_pairs).collect()}
    for i, (groups, linked) in enumerate(zip(found, links)):
        assert rows[i].asDict() == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups),
            "n_links": len(linked), "n_best": sum(counts[p] == best[p[0]] for p in linked), "count_sum": sum(counts[p] for p in linked),
            "groups": ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)}, repr(mixed_texts[i])[:200]


def test_alignment_of_nothing(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(table, BPE, PIECES).count() == 0


def test_pair_numbers_are_minimal_and_perfect():
    draw = np.random.default_rng(2)
    for size in (0, 1, 2, 63, 1000, 50_000):
        keys = np.unique(draw.integers(0, 1 << 31, size))
        assert sorted(token_alignment.PairNumbers(keys)(keys)) == [*range(len(keys))]


# --- vector codes --------------------------------------------------------------------------------

def plain_codes(vectors, parts, entries, rounds):
    books = [[tuple(v[p]) for v in vectors[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((x - y) ** 2 for x, y in zip(v[p], c)), i) for i, c in enumerate(books[p])) for p in range(parts)] for v in vectors]

    for _ in range(rounds):
        coded = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                held = [v[p] for v, c in zip(vectors, coded) if c[p][1] == i]
                if held:
                    books[p][i] = tuple(sum(x) // len(held) for x in zip(*held))
    return assign(), books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_equal_plain_rounds(spark, rounds):
    draw = np.random.default_rng(7)
    x = draw.integers(-3, 4, (400, 8)) / 4  # few values, so that distances tie
    x[100:200] = x[0]
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [1.0] * 3), (905, [3e38] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, None, 1) for i, v in [*enumerate(x.tolist()), *odd]],
                                  "vec_id long, embedding array<float>, label int, codes int")
    coded, books = vector_codes.compress_vectors(table.repartition(3), parts=4, entries=16, rounds=rounds, scale=10)
    split = [np.floor(v * 10).astype(int).reshape(4, 2).tolist() for v in x]
    expected, expected_books = plain_codes(split, 4, 16, rounds)
    assert [b.tolist() for b in books] == [[[*e] for e in b] for b in expected_books]
    assert {r.vec_id: [*zip(r.errors, r.codes)] for r in coded.collect()} == dict(enumerate(expected))


def test_codes_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 3), (1, [1.0, 2.0], None)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(table)
    assert [(r.codes, r.errors) for r in coded.collect()] == [([0, 0], [0, 0])] * 2
    nothing, books = vector_codes.compress_vectors(table.limit(0))
    assert nothing.count() == 0 and sum(map(len, books)) == 0


# --- source mixing -------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def sources(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randrange(0, 60)), draw.choice(["big"] * 6 + ["a", "b", "Z", None])) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "\n \t", "b"), (9002, "x\x1cy z\x0bz\n", "c"), (9003, None, "empty"), (9004, "w " * 30_000, "long"),
             (5, "w w", "a"), (5, "w w", "a")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, target int").repartition(4)


def water_level(sizes, weights, most):
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * n, level * w) for n, w in zip(sizes, weights)) < sum(sizes) else (low, level)
    return low


def test_mix_takes_each_source_to_its_target(sources):
    rows = source_mixing.mix_sources(sources, group_rows=100).collect()
    sizes = {}
    for text, source in sources.select("text", "source").collect():
        sizes[source] = sizes.get(source, 0) + len((text or "").replace("\x1c", "_").encode().split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    level = water_level([sizes[s] for s in names], weights, 3)
    assert len(rows) == sources.count()
    for source, weight in zip(names, weights):
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]} == {sum(r.size for r in mine)}
        assert mine[0].target == pytest.approx(min(3 * sizes[source], level * weight))
        assert sum(r.taken for r in mine) == round(mine[0].target)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and len(r.due) == -(-r.taken // r.size if r.size else 0)
        assert all(0 <= t <= 1 for t in r.due) and r.due == sorted(r.due)
    again = source_mixing.mix_sources(sources.repartition(7), group_rows=1000).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in again) == sorted((r.doc_id, r.size, r.taken) for r in rows)


def test_curriculum_follows_the_schedules(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a", "b", "c"] * 1000)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 1.0, 1.0))
    order = source_mixing.training_order(mixed).collect()
    assert [r.due for r in order] == sorted(r.due for r in order) and len(order) == 3000
    # The first half of a weight that falls from 1.5 to 0.5 brings 62.5 % of its words.
    early = Counter(r.source for r in order if r.due < 0.5)
    assert abs(early["a"] - 625) < 5 and abs(early["b"] - 500) < 5 and abs(early["c"] - 375) < 5


def test_mix_of_nothing(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mixing.mix_sources(table).count() == 0
