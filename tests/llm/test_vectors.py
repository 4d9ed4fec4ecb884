"""Vector search and vector near-duplicates against brute force."""

import numpy as np
import pytest

from vouchgraph.llm.topk_search import integer_vectors, top_k
from vouchgraph.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id int"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a third of them near copies or copies of one, and rows that aren't vectors."""
    draw = np.random.default_rng(3)
    x = draw.standard_normal((900, 16)).astype(np.float32)
    x[600:800] = x[0] + 0.1 * draw.standard_normal((200, 16))
    x[800:] = x[0]
    rows = {i: v.tolist() for i, v in enumerate(x)}
    return rows | {900: None, 901: [], 902: [0.0] * 16, 903: [float("nan")] * 16, 904: [1.0] * 3, 905: [None] * 16, 906: [2.0] * 3}


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, 0) for i, v in vectors.items()], SCHEMA)


def test_top_k(spark, table, vectors):
    fine = {i: np.floor(np.array(v, np.float64) * 256).astype(np.int64) for i, v in vectors.items() if i not in (900, 901, 903, 905)}
    found = integer_vectors(table)
    rows = top_k(found.where("vec_id % 50 = 0 or vec_id > 900"), found, k=5, block_rows=200).collect()
    for query in [i for i in fine if i % 50 == 0 or i > 900]:
        best = sorted((-int(v @ fine[query]), i) for i, v in fine.items() if i != query and len(v) == len(fine[query]))[:5]
        assert sorted((r.rank, -r.score, r.vec_id) for r in rows if r.query_id == query) == [
            (n + 1, *x) for n, x in enumerate(best)]
    empty = integer_vectors(table.limit(0))
    assert top_k(empty, empty).count() == 0


@pytest.mark.parametrize("leaf_rows", [1024, 60])
def test_similar_vectors(table, vectors, leaf_rows):
    links = {i: set() for i in vectors}
    for length in (3, 16):
        ids = [i for i, v in vectors.items() if v and len(v) == length and i not in (902, 903, 905)]
        x = np.array([vectors[i] for i in ids], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for i, row in zip(ids, x @ x.T >= 0.9):
            links[i] = {ids[j] for j in np.flatnonzero(row)} - {i}
    found = {r.vec_id: r for r in similar_vectors(table, leaf_rows=leaf_rows).collect()}
    assert found.keys() == vectors.keys()
    assert all(found[i].n_links <= len(x) for i, x in links.items())
    assert sum(r.n_links for r in found.values()) >= 0.97 * sum(map(len, links.values()))
    assert all(found[i].component_id == min({i} | links[i]) for i in [*range(600, 800), 902, 904, 906])
    assert similar_vectors(table.limit(0)).count() == 0


def test_crowd_of_near_copies_keeps_its_links(spark):
    # The crowd fills some sixty leaves.
    draw = np.random.default_rng(8)
    x = draw.standard_normal((6000, 16)).astype(np.float32)
    x[:2000] = x[0] + 0.1 * draw.standard_normal((2000, 16))
    unit = x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in similar_vectors(table, leaf_rows=32).collect()}
    assert all(found[i] == links[i] for i in range(2000) if links[i] > 1000)
    assert 0.98 * links.sum() <= sum(found.values()) <= links.sum()
