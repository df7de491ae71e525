"""Rows without an id and rows that occur twice."""

import pytest
from pyspark.sql import functions as F

from llm import exact_duplicates, licences, mixing, near_duplicates, repeated_passages, vector_duplicates
from tests.llm.texts import prose

LONG = prose(5, 60)
ROWS = [(1, LONG), (1, LONG), (2, LONG + " "), (None, LONG), (None, "x y"), (3, ""), (4, None), (5, "one two"), (5, "one two")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in ROWS], "doc_id long, text string, source string")


def results(df, *columns):
    return sorted((tuple(r) for r in df.select("doc_id", *columns).collect()), key=str)


@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_duplicates(docs, digest_all):
    got = results(exact_duplicates.exact_duplicates(docs, digest_all), "keep_id", "group_size", "kept")
    assert got == sorted(
        [(1, 2, 3, False)] * 2 + [(2, 2, 3, True), (3, 3, 2, True), (4, 3, 2, False)] + [(5, 5, 2, True)] * 2 + [(None, None, 1, True)] * 2,
        key=str,
    )


def test_near_duplicates(docs):
    got = results(near_duplicates.near_duplicates(docs), "component_id", "kept")
    assert got == sorted(
        [(1, 1, True)] * 2 + [(2, 1, False), (3, 3, True), (4, 4, True)] + [(5, 5, True)] * 2 + [(None, None, True)] * 2, key=str
    )


def test_repeated_passages(docs):
    kept = results(repeated_passages.remove_repeated_passages(docs), F.length("kept"))
    size = len(LONG.encode())
    assert kept == sorted([(1, size)] * 2 + [(2, 0 if size < 100 else 1), (3, 0), (4, 0), (5, 7), (5, 7), (None, size), (None, 3)], key=str)


def test_mix_and_licences_return_every_row(docs):
    assert sum(r.taken for r in mixing.mix_sources(docs).collect()) == sum(len((t or "").split()) for _, t in ROWS)
    assert licences.licence_notices(docs).count() == len(ROWS)


def test_vector_without_id_is_linked_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (3, None)]
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (3, 0, 3, True)}


def test_repeated_vector_rows_count_once(spark):
    rows = [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (9, [1.0, 0.1]), (5, None)]
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found)
    assert got == [(2, 2, 2, True), (3, 0, 3, True), (4, 2, 2, False), (4, 2, 2, False), (5, 0, 5, True), (9, 2, 2, False)]


def test_a_line_in_every_text_is_no_repeated_passage(spark):
    line = "made up for this test: one line that stands in every text, "
    texts = [f"{i:03}" * 20 + line + f"{i + 500:03}" * 20 for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, texts[7][30:150])], "doc_id long, text string")
    removed = {r.doc_id: [(s.start, s.end) for s in r.removed] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert removed == {**{i: [] for i in range(60)}, 60: [(0, 120)]}
