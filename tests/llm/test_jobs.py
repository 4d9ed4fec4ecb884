"""The rows and columns that the jobs return for a small folder of tables, and the pipeline's stages.

All texts, vectors and labels are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vouchgraph.llm import jobs

TEXTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw: random.Random, words: int) -> list[str]:
    return ["w%d" % draw.randrange(3000) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    base, passage = sentence(draw, 200), sentence(draw, 60)
    rows = {i: " ".join(base[:5 * i] + ["changed"] + base[5 * i + 1:]) for i in range(5)}
    rows |= {10 + i: " ".join(sentence(draw, 30 * i) + passage + sentence(draw, 9)) for i in range(5)}
    rows |= {20: None, 21: "", 22: "two\twords\x0b", 23: rows[1], 24: " ".join(sentence(draw, 2500)), 25: "漢字 <|endoftext|>  é\n",
             26: "Released under the MIT License.", 27: " ".join(passage[:49])}
    return rows


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    x = draw.standard_normal((130, 32)).astype(np.float32)
    x[60:90] = x[7] + 0.05 * draw.standard_normal((30, 32))
    x[90:95] = x[8]
    return {i: v.tolist() for i, v in enumerate(x)} | {200: None, 201: [0.0] * 32, 202: [float("inf")] * 32, 203: [None] * 32}


@pytest.fixture(scope="module")
def folder(spark, texts, vectors, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, t, None, ("a", "b", None)[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(documents, TEXTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 4 // 3) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, v, i % 3 or None) for i, v in vectors.items()],
                          "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


def components(links):
    """The smallest member that each reaches."""
    root = {i: i for i in links}
    while True:
        new = {i: min([root[i], *(root[j] for j in others)]) for i, others in links.items()}
        if new == root:
            return root
        root = new


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def fine(vectors):
    return {i: np.array(v, np.float64) for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v)}


def test_nearest_vectors(spark, folder, vectors):
    found = jobs.nearest_vectors(spark, folder)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    whole, expected = {i: np.floor(256 * v).astype(int) for i, v in fine(vectors).items()}, []
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_vector_duplicates(spark, folder, vectors):
    found = jobs.vector_duplicates(spark, folder)
    assert found.dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    unit = {i: v / np.linalg.norm(v) for i, v in fine(vectors).items() if v.any()}
    links = {i: [j for j in unit if i in unit and j != i and unit[i] @ unit[j] >= 0.9] for i in vectors}
    root = components(links)
    assert sorted(map(tuple, found.collect())) == [(i, len(links[i]), root[i], root[i] == i) for i in sorted(vectors)]


def test_compressed_vectors(spark, folder, vectors):
    found = jobs.compressed_vectors(spark, folder)
    assert found.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"),
                            ("codebooks_sha256", "string")]
    ids = sorted(fine(vectors))
    x = np.array([np.floor(256 * fine(vectors)[i]) for i in ids], np.int64).reshape(len(ids), 16, -1)
    books = x[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for p, e in [] if last else {(p, e) for row in code for p, e in enumerate(row)}:
            books[p, e] = np.floor_divide(x[code[:, p] == e, p].sum(axis=0), (code[:, p] == e).sum())
    error, by_label = distance.min(axis=2).sum(axis=1), defaultdict(int)
    for i, e in zip(ids, error):
        by_label[i % 3 or None] += int(e)
    digest = sha(",".join(map(str, books.ravel().tolist())))
    assert sorted(map(tuple, found.collect())) == [
        (i, "".join(f"{c:02x}" for c in row), int(e), by_label[i % 3 or None], digest) for i, row, e in zip(ids, code, error)]


def test_near_duplicates(spark, folder, texts):
    found = jobs.near_duplicates(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    root = components(links)
    assert sorted(map(tuple, found.collect())) == [(i, len(links[i]), root[i], root[i] == i) for i in sorted(texts)]


def test_repeated_passages(spark, folder, texts):
    found = jobs.repeated_passages(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    seen, expected = set(), []
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + 50)}
        seen |= set(windows)
        expected.append((i, len(words), len(gone), sha(b" ".join(w for j, w in enumerate(words) if j not in gone))))
    assert sorted(map(tuple, found.collect())) == expected


def test_token_digests_and_packed_sequences(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    found = jobs.token_digests(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    assert sorted(map(tuple, found.collect())) == [
        (i, len(ids[i]), sha(",".join(map(str, ids[i]))), sha(library.decode(ids[i], skip_special_tokens=False))) for i in sorted(texts)]

    packed = jobs.packed_sequences(spark, folder)
    assert dict(packed.dtypes) == {c: "int" if c == "piece" else "bigint" for c in (
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in ids.items():
        start, own = 0, [*own, 2]
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            raw = np.array(own[start:start + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (n, start, zlib.crc32(raw))
            start += r.length
        assert start == len(own) and (len(own) > 1024 or len(pieces[i]) == 1)
    for laid in sequences.values():
        ends = np.cumsum([length for _, length in sorted(laid)])
        assert ends[-1] <= 1024 and [o for o, _ in sorted(laid)] == [0, *ends[:-1]]


def test_scores(spark, folder, texts):
    for job, least in ((jobs.quality_scores, 0.5), (jobs.toxicity_scores, 0.7)):
        found = job(spark, folder)
        assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
        rows = found.collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= least)


def test_notices_tokens_and_mix(spark, folder, texts):
    assert [(r.doc_id, r.license) for r in jobs.license_notices(spark, folder).collect()] == [(26, "MIT")]
    aligned = jobs.aligned_tokens(spark, folder)
    assert dict(aligned.dtypes) == {"doc_id": "bigint", "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint",
                                    "n_best": "bigint", "count_sum": "bigint", "groups_sha256": "string"}
    rows = {r.doc_id: r for r in aligned.collect()}
    assert {i for i, r in rows.items() if r.groups_sha256 == ""} == {20, 21} and rows.keys() == texts.keys()
    assert all(r.n_a == 0 if r.groups_sha256 == "" else len(r.groups_sha256) == 64 for r in rows.values())
    mixed = jobs.mixed_documents(spark, folder)
    assert mixed.dtypes[:5] == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    rows = mixed.collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert abs(sum(r.taken for r in rows) - sum(r.size for r in rows)) <= 2


# --- the pipeline's stages -------------------------------------------------------------------------

COLUMNS = "doc_id long, text string, score double, starts int, text_hash string, n_chars long"


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory):
    """Good, bad and toxic texts, told by what they are made of, and rows of every odd kind."""
    draw, rows, labels = random.Random(2), [], []
    for i in range(900):
        words = sentence(draw, draw.randrange(30, 90))
        kind = i % 3
        if kind == 1:
            words = [w + "***" for w in words]
        if kind == 2:
            words[::9] = ["rotten"] * len(words[::9])
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(kind != 1), int(kind == 2)))
    long = " ".join(sentence(draw, 20_000)) + "."
    rows += [(1000, None), (1001, ""), (1002, long), (1003, rows[0][1]), (1004, rows[0][1]), (1004, rows[0][1]), (None, rows[3][1])]
    path = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame([(*r, 0.5, 1, "x", len(r[1] or "")) for r in rows], COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_reject_what_they_are_for(spark, labelled_folder):
    documents = spark.read.parquet(f"{labelled_folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name, rejected in (("quality classifier", 1), ("toxicity", 2)):
        kept = stages[name](spark, documents, labelled_folder)
        assert kept.schema == documents.schema
        ids = {r.doc_id for r in kept.collect()}
        assert len([i for i in ids if i is not None and i < 900 and i % 3 == rejected]) <= 6
        assert len([i for i in ids if i is not None and i < 900 and i % 3 != rejected]) >= 590
    kept = stages["substring dedup"](spark, documents, labelled_folder)
    assert kept.columns == documents.columns
    assert all(r.n_chars == len(r.text or "") for r in kept.collect())


def test_pipeline_packs_what_its_stages_keep(spark, labelled_folder):
    packed = corpus_pipeline.run(spark, labelled_folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len([i for i in ids if i is not None and i < 900 and i % 3 == 0]) >= 290
    assert not ids & {1003, 1004} and 1002 in ids
    assert len([i for i in ids if i is not None and i < 900 and i % 3]) <= 12


def test_stages_of_an_empty_table(spark, labelled_folder):
    nothing = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, labelled_folder).count() == 0, name
