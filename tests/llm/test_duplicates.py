import hashlib
import re

import numpy as np
import pytest

from llm import near_duplicates as near
from llm import vector_duplicates as vectors
from llm.components import component_labels
from llm.exact_duplicates import exact_duplicates
from llm.vector_duplicates import vector_duplicates
from tests.llm.texts import ODD, WORD, documents, lowered, near_copies, prose


def components(nodes, linked):
    """Smallest node reachable from each node, by brute force."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    words = re.findall(WORD, lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [500, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = [*ODD, *near_copies(1, 120, [0, 0, 1, 2, 3, 4, 5, 6]), *near_copies(2, 60, [0, 1, 2, 3]), prose(3, 3000)]
    docs = documents(spark, texts, n_shingles="clash", component="clash")
    sets = {10 * (i + 1): shingles(t) for i, t in enumerate(texts)}
    expected = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    rows = near.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        d: (len(sets[d]), c, c == d) for d, c in expected.items()
    }


def test_links_missed_by_the_first_comparison_are_found(spark):
    # In a bucket whose smallest member is like neither of two others, the link between these counts.
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [5, 6, 7, 8]), (3, [5, 6, 7, 8, 9])], "doc_id long, shingles array<long>")
    buckets = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "bucket long, doc_id long")
    none = spark.createDataFrame([], "a long, b long")
    assert {frozenset(r) for r in near._remaining_links(buckets, none, sets).collect()} == {frozenset({2, 3})}


@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_duplicates_match_brute_force(spark, digest_all):
    texts = [*ODD, "t w owords", "x" * 300 + "1", "x" * 300 + "2", "x " * 300 + "2", prose(1, 50), prose(1, 50)]
    rows = exact_duplicates(documents(spark, texts, length="clash"), digest_all).collect()
    plain = {10 * (i + 1): re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(texts)}
    size = {10 * (i + 1): len(t or "") for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    for r in rows:
        same = [d for d in plain if plain[d] == plain[r.doc_id]]
        best = min(same, key=lambda d: (-size[d], d))
        assert (r.keep_id, r.group_size, r.kept) == (best, len(same), best == r.doc_id)
        if digest_all or len(same) > 1:
            assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_vector_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    vectors = [(c + rng.normal(scale=0.12, size=12)).tolist() for c in centres for _ in range(6)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, cell string")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    label = components(range(len(units)), lambda a, b: linked[a, b])
    expected = {i: (int(linked[i].sum()), label[i]) for i in label} | {len(units) + i: (0, len(units) + i) for i in range(len(odd))}
    rows = vector_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == expected


def test_many_copies_do_not_hide_links_of_other_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 4)
    rng = np.random.default_rng(2)
    single = rng.normal(size=(750, 24))
    rows = np.concatenate([single, single + rng.normal(scale=0.4, size=single.shape), np.repeat(rng.normal(size=(1, 24)), 1500, 0)])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_duplicates(table).collect()}
    got = np.array([found[i] for i in range(len(rows))])
    assert (got[1500:] == expected[1500:]).all()
    assert expected[:1500].sum() > 500
    assert got[:1500].sum() >= 0.999 * expected[:1500].sum()


def test_rare_neighbours_do_not_shorten_the_search(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 4)
    monkeypatch.setattr(vectors, "RECALL_QUERIES", 100)
    monkeypatch.setattr(vectors, "MOST_DRAWN", 200)
    rows = np.random.default_rng(3).normal(size=(2000, 24)).tolist()
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    index = vectors.fit_index(table, len(rows))
    assert vectors.cells_to_visit(table, index) > 30


def test_component_labels_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (101, 101), (100, 101)], "a long, b long")
    labels = {r.node: r.component for r in component_labels(edges).collect()}
    assert labels == {i: 0 for i in range(1, 41)} | {101: 100}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert near.near_duplicates(docs).count() == 0
    assert exact_duplicates(docs).count() == 0
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
