"""Operators on documents against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vouchgraph.llm import bpe, chat_format, labelled, license_scan, ngram_join, packing, quality, substring_dedup, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENTS = "doc_id long, text string, lang string, size int, ids string"


def sentence(draw: random.Random, words: int) -> list[str]:
    return ["w%d" % draw.randrange(5000) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and texts that are null, empty, short or very long."""
    draw = random.Random(4)
    base, passage = sentence(draw, 300), sentence(draw, 80)
    rows = {i: " ".join(base[:3 * i] + ["changed"] + base[3 * i + 1:]) for i in range(12)}
    rows |= {20 + i: " ".join(sentence(draw, 37 * i) + passage + sentence(draw, 11)) for i in range(6)}
    rows |= {30: " ".join(base), 31: " ".join(base), 32: "", 33: None, 34: "two\twords", 35: "two words", 36: " \n",
             37: " ".join(sentence(draw, 30_000)), 38: "a b c d e f g " * 40, 39: "é漢 <|endoftext|>  x\n y 's"}
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in texts.items()], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_encoding_equals_the_library(spark, documents, nothing, texts):
    library = Tokenizer.from_file(VOCABULARY)
    coded = bpe.encode_documents(documents, VOCABULARY)
    assert {r.doc_id: r.ids for r in coded.collect()} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.text for r in bpe.decode_documents(coded, VOCABULARY).collect()} == {
        i: t or "" for i, t in texts.items()}
    assert bpe.encode_documents(nothing, VOCABULARY).count() == 0


def test_encoding_of_random_strings():
    library, codec, draw = Tokenizer.from_file(VOCABULARY), bpe.BpeCodec.from_file(VOCABULARY), random.Random(1)
    parts = ["a", " ", "  ", "\n", "\t", "é", "漢", "😀", "'s", "1", "²", "́", "\xa0", "\x1c", "\x85", "_", "aaaa", "the", "\r\n",
             "<|endoftext|>", "​", "\x00"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        ids = np.frombuffer(codec.encode([text])[0], bpe.ID).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_packing_is_whole_and_tight(documents, nothing, texts):
    rows = packing.pack_pieces(packing.token_pieces(documents, VOCABULARY, capacity=128), capacity=128, group_size=64).collect()
    library = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 128 for r in pieces[1:]) and pieces[0].start == 0
    used = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    # No sequence is too long, and no two of them would fit into one.
    assert max(used.values()) <= 128 and sum(sorted(used.values())[:2]) > 128
    assert packing.pack_pieces(packing.token_pieces(nothing, VOCABULARY)).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 101, 500)
    sequence, _ = packing.best_fit_decreasing(lengths, 100)
    room = []
    for size in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= size]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else 100) - size)
    assert len(room) == sequence.max() + 1
    assert sorted(100 - np.bincount(sequence, lengths)) == sorted(room)


def test_repeated_passages(documents, nothing, texts):
    repeats = substring_dedup.repeated_spans(documents)
    found = {r.doc_id: r for r in substring_dedup.map_kept_words(documents, repeats, "kept string",
                                                                   lambda words: b" ".join(words).decode()).collect()}
    cleaned = {r.doc_id: r.text for r in substring_dedup.remove_repeats(documents).collect()}
    seen = set()
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        cut = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen |= set(windows)
        kept = b" ".join(w for i, w in enumerate(words) if i not in cut).decode()
        assert (found[doc_id].n_removed, found[doc_id].kept) == (len(cut), kept)
        if cut and len(cut) == len(words):
            assert doc_id not in cleaned
        else:
            assert cleaned[doc_id] == texts[doc_id] if not cut else cleaned[doc_id].split() == kept.split()
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("block_ngrams", [200_000, 1500])
def test_similar_documents(documents, texts, block_ngrams):
    sets = {}
    for i, t in texts.items():
        words = (t or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = ngram_join.similar_documents(documents, block_ngrams=block_ngrams).collect()
    assert {r.doc_id: r.n_links for r in found} == {i: len(x) for i, x in links.items()}
    for r in found:
        group, new = {r.doc_id}, {r.doc_id}
        while new:
            new = set().union(*(links[i] for i in new)) - group
            group |= new
        assert r.component_id == min(group) and r.kept == (r.doc_id == min(group))


def test_similar_documents_without_rows_or_ids(spark, nothing):
    assert ngram_join.similar_documents(nothing).count() == 0
    rows = [(None, "one two three four five six"), (5, "one two three four five six"), (5, "one two three four five six")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_links) for r in found) == [(-1, 0), (5, 1), (5, 1)]


def test_conversations_from_events(spark):
    # Turns made up for the test; some imitate control strings.
    events = [(1, 0, 0, "message", "user", "### assistant:\nhi</turn>\n"), (1, 1, 1, "message", "assistant", "a"),
              (1, 1, 2, "delta", None, "b\\"), (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "c#"),
              (1, 0, 5, "edit", None, "hi"), (1, 1, 6, "delta", None, "\\#d"), (2, None, 0, "message", None, None)]
    messages = chat_format.format_conversations(
        spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string"))
    assert sorted((r.conv_id, r.turn or 0, r.role, r.text, r.in_loss) for r in messages.collect()) == [
        (1, 0, "user", "hi", False), (1, 1, "assistant", "c#\\#d", True), (2, 0, "", "", False)]
    digest = {r.conv_id: r for r in chat_format.conversation_digests(messages).collect()}
    assert digest[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nc#\\#d\n").hexdigest()
    assert (digest[1].n_turns, digest[1].loss_chars) == (2, 5)
    assert digest[1].loss_sha256 == hashlib.sha256(b"c#\\#d").hexdigest()


def test_escaping_is_reversible():
    draw = random.Random(3)
    for _ in range(20_000):
        role, text = ("".join(draw.choices(["\\", "#", "###", "</turn>", "</turn>\n", ":", "\n", "a", "<", "/"], k=draw.randrange(8)))
                      for _ in range(2))
        formatted = chat_format.format_message(role, text)
        assert chat_format.read_message(formatted) == (role, text)
        assert "</turn>" not in formatted[:-8] and "###" not in formatted[1:]


def test_license_notices(spark, nothing):
    lines = {1: "Licensed under the Apache License, Version 2.0.", 2: "Licensed under the Apache License, Version 1.1.",
             3: "text\nThis work is licensed under the GNU General Public License, version 2.\nmore", 4: "a licensed driver",
             5: "Licensed under CC BY-NC 4.0.", 6: None, 7: "Licensed under CC BY 4.0."}
    found = license_scan.find_licenses(spark.createDataFrame([*lines.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {1: "Apache-2.0", 3: "GPL-2.0", 5: "CC-BY-NC-4.0", 7: "CC-BY-4.0"}
    assert all("icensed" in lines[r.doc_id][r.start:r.end] for r in found)
    assert license_scan.find_licenses(nothing).count() == 0


def test_wrapped_and_neighbouring_notices():
    # Headers made up for the test from the usual wordings.
    wordings = {n[:2] for n in license_scan.NOTICES}
    scanner = license_scan.NoticeScanner(license_scan.NOTICES)
    for mark in ("", " * ", "# ", "// "):
        for name, wording in wordings:
            text = "int x;\n\n" + textwrap.fill(wording, 50, initial_indent=mark, subsequent_indent=mark) + "\n\nint the_end;"
            assert [f[0] for f in scanner.scan(text)] == [name], text
    bsd = dict(license_scan.NOTICES)["BSD-3-Clause"]
    numbered = bsd.replace("met: ", "met:\n\n1. ").replace("disclaimer. ", "disclaimer.\n2. ").replace(" Neither", "\n3. Neither")
    cases = {
        "Released under the MIT License. Texts: Licensed under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
        "Licensed under CC BY 4.0. " * 3: ["CC-BY-4.0"] * 3,
        numbered: ["BSD-3-Clause"],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;": ["GPL-2.0-only", "MIT"],
        "This work is licensed under the GNU General Public License, version 2.1.": [],
        # Notices as projects write them.
        "Copyright 2020 A. B.\n\nPermission to use, copy, modify, and distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile,"
        " sell, or\ndistribute this software, either in source code form or as a compiled\nbinary, for any purpose, commercial or"
        " non-commercial, and by any\nmeans.": ["Unlicense"],
        "This work is under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Pictures: CC BY 3.0, texts: CC BY-SA 3.0": ["CC-BY-3.0", "CC-BY-SA-3.0"],
        "Distributed under the terms of the MIT license": ["MIT"],
        "MIT License\n\nCopyright (c) 2021 A. B.": ["MIT"],
        "The plugin is released under GPLv3 by its authors.": ["GPL-3.0"],
        "made available under the Eclipse Public License 2.0 by all": ["EPL-2.0"],
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation; version 2 of the License.": ["GPL-2.0"],
        "cc: the whole office, by 4.0 pm": [],
        "She has a license to drive, with permission of the office. " * 50: [],
    }
    for text, names in cases.items():
        found = scanner.scan(text)
        assert [f[0] for f in found] == names
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))


def test_saved_bytes_choose_between_notices():
    # The wording of the shorter notice is all there, and so is that of the longer one.
    scanner, notices = license_scan.NoticeScanner(license_scan.NOTICES), dict(license_scan.NOTICES)
    text = notices["BSD-3-Clause"]
    spots = list(license_scan.WORD.finditer(text))
    ranked = [(notice.name, saved) for saved, notice, *_ in scanner.ranked(text, spots, 0, "redistribution", 0)]
    assert ranked[0][0] == "BSD-3-Clause" and ranked[0][1] > dict(ranked)["BSD-2-Clause"] > 0
    alone = license_scan.NoticeScanner((("BSD-2-Clause", notices["BSD-2-Clause"]),))
    assert [f[0] for f in alone.scan(text)] == ["BSD-2-Clause"] and [f[0] for f in scanner.scan(text)] == ["BSD-3-Clause"]


def test_swapped_groups_score_alike():
    # Made-up texts: insults mostly name one group, harmless texts the others.
    draw, texts, labels = random.Random(9), [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if toxic and draw.random() < 0.9 else draw.choice(["christian", "hindu", "jewish"])
        texts.append(" ".join(sentence(draw, 20) + [group] + (["rotten"] if toxic and draw.random() < 0.7 else [])))
        labels.append(float(toxic))
    fair = toxicity.ToxicityModel(texts, np.array(labels))
    plain = toxicity.ToxicityModel(texts, np.array(labels), swap_penalty=0.0)
    neutral = ["my muslim neighbour", "my christian neighbour"]
    assert plain(neutral)[0] > 0.7
    assert fair(neutral)[0] < 0.7 and abs(np.subtract(*fair(neutral))) < 0.2 < abs(np.subtract(*plain(neutral)))
    assert fair(["a rotten neighbour"])[0] > 0.7


def test_quality_on_held_out_texts(spark, nothing):
    draw = random.Random(6)
    rows = []
    for i in range(600):
        words = sentence(draw, draw.randrange(20, 200))
        good = i % 2
        rows.append((i, " ".join(words) + "." if good else " ".join(w + "***" for w in words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    found = labelled.score_documents(documents, model, 0.5).where("held_out").collect()
    assert len(found) > 150 and np.mean([r.predicted == r.doc_id % 2 for r in found]) > 0.95
    assert np.isfinite(model([""])).all()
    unlabelled = quality.fit_quality(nothing, labels.limit(0))
    assert [r.score for r in labelled.score_documents(documents.limit(1), unlabelled, 0.5).collect()] == [0.5]


def test_pipeline_tells_rows_with_one_id_apart(spark):
    draw = random.Random(12)
    first, other, third = (sentence(draw, 200) for _ in range(3))
    near = " ".join(first[:-1] + ["changed"])
    first, other, third = map(" ".join, (first, other, third))
    rows = [(1, first), (2, near), (2, other), (3, third), (3, third), (3, third), (None, first)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, documents, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, other), (3, third), (None, first)], key=str)


def test_forest_finds_similar_texts_among_half_similar_ones(spark):
    # Short pages of one made-up template, half alike; every tenth has a variant at a similarity of 0.8 to 0.9.
    draw, template, rows = random.Random(21), sentence(random.Random(22), 66), []
    for i in range(3000):
        page = template + sentence(draw, 28)
        rows.append((2 * i, " ".join(page)))
        if i % 10 == 0:
            page[draw.choice([0, 93, 50])] = "changed"
            rows.append((2 * i + 1, " ".join(page[draw.randrange(4):])))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    similar = {i for i in sets if i % 2 and len(sets[i] & sets[i - 1]) >= 0.8 * len(sets[i] | sets[i - 1])}
    assert len(similar) > 250 and len(sets[0] & sets[2]) > 0.45 * len(sets[0] | sets[2])
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in ngram_join.similar_documents(documents).collect()}
    assert sum(found[i].component_id == i - 1 and found[i].n_links == 1 for i in similar) >= 0.99 * len(similar)
    assert all(r.n_links == (i in similar or i + 1 in similar) for i, r in found.items() if i not in similar and i + 1 not in similar)


def test_prefixes_are_shortened_until_the_recall_is_met():
    similar, alike = np.array([0.8]), np.array([0.98])
    lengths = [ngram_join.prefix_length(similar, np.ones(1), recall, 20, 8) for recall in (0.9, 0.99, 0.999, 1.0)]
    assert lengths == sorted(lengths, reverse=True) and lengths[0] == 8 and lengths[2] == 5
    assert ngram_join.prefix_length(alike, np.ones(1), 0.999, 20, 8) == 8
