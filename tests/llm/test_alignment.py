"""Token alignment against a brute-force version that compares all tokens of a text."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from llm import alignment
from llm.packing import ByteTokenizer
from tests.llm.texts import ODD, documents, near_copies, prose

TEXTS = [
    *ODD, "<|endoftext|> told", "x y ﬁne", "  two  leading", "tab\tand\nline", "trailing ", "<0x41> ▁ piece", "\U0001f9ff\u0000z",
    *near_copies(4, 60, [0, 0, 2, 9]), "a a a a a a a a", prose(8, 900),
]


def byte_level():
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def tokens(text):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    letters = byte_level()
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    pieces = [second.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    data = f" {text}".encode()
    if not text or b"".join(a_bytes) != data or b"".join(b_bytes) != data:
        return []
    return [[(i, end - len(t), end) for i, t, end in zip(ids, ts, accumulate(map(len, ts)))] for ids, ts in ((a, a_bytes), (b, b_bytes))]


def expected(texts):
    cut = [tokens(t or "") or [[], []] for t in texts]
    links = [[(i, j) for i, lo, hi in a for j, start, end in b if lo < end and start < hi] for a, b in cut]
    counts = Counter(pair for row in links for pair in row)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for (a, b), row in zip(cut, links):
        groups, start = [], 0
        for end in sorted({t[2] for t in a} & {t[2] for t in b}):
            groups.append("|".join(",".join(str(i) for i, lo, hi in side if start <= lo and hi <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield len(a), len(b), len(groups), len(row), sum(counts[p] == most[p[1]] for p in row), sum(counts[p] for p in row), digest


@pytest.mark.parametrize("block_links", [alignment.BLOCK_LINKS, 100])
def test_alignment_matches_brute_force(spark, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(alignment, "STRETCH", 500)
    found, pairs = alignment.align_tokens(documents(spark, TEXTS, pair="clash"), os.environ["TOKENIZER_DIR"])
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert rows == {10 * (i + 1): row for i, row in enumerate(expected(TEXTS))}
    assert pairs.agg({"links": "sum"}).first()[0] == sum(r[3] for r in rows.values())


def test_repeated_rows_count_each_time_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (2, None)], "doc_id long, text string")
    found, pairs = alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"])
    assert sorted((r.count_sum, r.n_best == r.n_links) for r in found.collect()) == [(0, True)] + [(3 * 2, True)] * 3
    assert {r.documents for r in pairs.collect()} == {3}
    found, pairs = alignment.align_tokens(docs.limit(0), os.environ["TOKENIZER_DIR"])
    assert found.count() == pairs.count() == 0


def test_bitmaps_round_trip():
    random = np.random.default_rng(1)
    pairs, slots = random.integers(0, 40, 5000) ** 2, random.integers(0, 900, 5000)
    times = Counter()
    for of, plane, sizes, bitmaps in alignment.postings(pairs, slots, 900):
        found, owners = alignment.read_bitmaps(list(bitmaps), sizes)
        times.update({(of[o], s): 2 ** max(0, int(plane[0]) - 1) for o, s in zip(owners, found)})
    assert times == Counter(zip(pairs, slots))


def test_bitmaps_of_blocks_of_every_size_round_trip():
    for documents in range(1, 70):
        for n in range(1, documents + 1):
            slots = np.arange(documents - n, documents)
            [(_, _, sizes, bitmaps)] = alignment.postings(np.zeros(n, np.int64), slots, documents)
            assert alignment.read_bitmaps(list(bitmaps), sizes)[0].tolist() == slots.tolist(), (documents, n)


@pytest.mark.parametrize("special", [True, False])
def test_tokenizer_takes_a_million_spaces(special):
    text = " " * 1_000_000 + "a <|endoftext|>"
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = not special
    assert ByteTokenizer(os.environ["TOKENIZER_DIR"]).encode(text, special) == exact.encode(text, add_special_tokens=False).ids
