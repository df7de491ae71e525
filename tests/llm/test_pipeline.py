"""The whole corpus pipeline, read back as a trainer would, and repeated rows in its operators."""

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from llm import language_model, packing, vector_duplicates
from tests.llm.texts import prose


def test_pipeline_result_decodes_to_the_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = corpus_pipeline.run(spark, tables).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    tokenizer = packing.ByteTokenizer(os.environ["TOKENIZER_DIR"])
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append(r)
        if r.start == 0 and r.ids[-1] == packing.END_ID:  # a document in one piece, whole or cut at a word
            assert texts[r.doc_id].startswith(tokenizer.fast.decode(r.ids[:-1]))
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) <= packing.SEQUENCE_TOKENS


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(300)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/odd")
        assert kept.columns == docs.columns and 0 < kept.count()


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [1.0])]
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_repeated_rows_score_like_single_ones(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LISTED_WORDS", 8)  # most words are counted outside the list
    texts = [(i, prose(i, 60)) for i in range(30)]
    docs = spark.createDataFrame(texts + [texts[3], (None, texts[3][1])], "doc_id long, text string").coalesce(2)
    rows = language_model.score_texts(docs, lambda c: F.lit(True)).collect()
    same = [r for r in rows if r.doc_id in (3, None)]
    assert len(rows) == 32 and len(same) == 3
    assert {r.n_known for r in same} == {61} == {r.n_tokens for r in same}
    assert max(r.score for r in same) - min(r.score for r in same) < 1e-9
