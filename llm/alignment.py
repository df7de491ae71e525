"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so two of their tokens are linked where they share a byte. An
inverted index holds, for each pair of token ids, bitmaps of the documents that link them: one of all
such documents, and further ones for the binary digits of how often each does so beyond the first
time. Popcounts give a pair's documents and links in the whole corpus. The same bitmaps then carry
the pair's score back to its documents, so no link is listed twice.

Documents lie in blocks, and each block has bitmaps of its own. As no document is in two blocks, merging
a pair's bitmaps means to add up their popcounts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.packing import ByteTokenizer
from llm.storage import saved

#: Links and documents from which a block is closed. They bound the memory of a task.
BLOCK_LINKS, BLOCK_DOCUMENTS = 1 << 22, 1 << 16
#: Characters of text that are aligned at once; a longer text is aligned alone.
STRETCH = 1 << 20
#: A pair's number is the second tokenizer's id times this, plus the first one's id.
PAIR = 1 << 20


class TokenTable:
    """Bytes of every token id of a tokenizer, and the id as text: inside a group and as its last, before ``end``."""

    def __init__(self, tokens: list[bytes], end: str):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.inner, self.last = (np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in (",", end))

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


@dataclass
class Aligned:
    """Counts of tokens, groups and links for each text of a stretch, digests of its groups, and the links."""

    counts: np.ndarray
    digests: list[str]
    pairs: np.ndarray
    text: np.ndarray


class Aligner:
    """The tokenizers ``byte_bpe_50k`` and ``piece_bpe_32k`` of a folder, run over the same texts."""

    def __init__(self, folder: str):
        self.bytewise = ByteTokenizer(folder)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.first, self.second = TokenTable(self.bytewise.token_bytes(), "|"), TokenTable(_piece_bytes(self.pieces), ";")

    def align(self, texts: list[str]) -> Aligned:
        """Align texts, each with a space before it. A text that a tokenizer changes has no tokens."""
        a_ids, b_ids = [self.bytewise.encode(f" {t}", special=False) if t else [] for t in texts], self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            data = f" {text}".encode()
            if not (text and self.first.spells(a_ids[i], data) and self.second.spells(b_ids[i], data)):
                a_ids[i] = b_ids[i] = []
        a, a_bounds = _joined(a_ids)
        b, b_bounds = _joined(b_ids)
        a_ends, b_ends = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        cuts = np.zeros(int(a_ends[-1]) + 1 if len(a) else 0, np.int8)
        cuts[a_ends] = 1
        cuts[b_ends] += 2
        # Two tokens that overlap share exactly one stretch between neighbouring token ends.
        ends = cuts[cuts > 0]
        link_a, link_b = _tokens_before(ends != 2), _tokens_before(ends != 1)
        a_last, b_last = cuts[a_ends] == 3, cuts[b_ends] == 3
        owner = np.repeat(np.arange(len(texts)), np.diff(a_bounds))
        counts = np.stack([
            np.diff(a_bounds), np.diff(b_bounds),
            np.bincount(owner[a_last], minlength=len(texts)), np.bincount(owner[link_a], minlength=len(texts)),
        ])
        return Aligned(counts, self._digests(a, b, a_last, b_last, a_bounds + b_bounds), b[link_b] * PAIR + a[link_a], owner[link_a])

    def _digests(self, a, b, a_last, b_last, bounds) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a_starts, b_starts = np.r_[0, np.flatnonzero(a_last) + 1], np.r_[0, np.flatnonzero(b_last) + 1]
        words = np.empty(len(a) + len(b), object)
        words[np.arange(len(a)) + b_starts[_tokens_before(a_last)]] = np.where(a_last, self.first.last[a], self.first.inner[a])
        words[np.arange(len(b)) + a_starts[_tokens_before(b_last) + 1]] = np.where(b_last, self.second.last[b], self.second.inner[b])
        listed = ("".join(words[lo:hi])[:-1] for lo, hi in zip(bounds[:-1], bounds[1:]))
        return [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in listed]


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, ids)])
    return np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1]), bounds


def _tokens_before(ends: np.ndarray) -> np.ndarray:
    """For each place, how many of the marked ends lie before it."""
    return np.cumsum(ends) - ends


def _stretches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Number of the first row, and texts of about ``STRETCH`` characters together; NULL is empty."""
    row, held, size = 0, [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > STRETCH:
            yield row, held
            row, held, size = row + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield row, held


def postings(pairs: np.ndarray, slots: np.ndarray, documents: int) -> Iterator[tuple]:
    """Bitmaps of a block of documents, numbered ``slots``: for each plane its pairs, their sizes and bitmaps.

    Plane 0 holds all documents with the pair, plane ``p`` those whose further links have the binary
    digit ``p - 1``. A bitmap is stored as two-byte document numbers where they take no more bytes, so that
    its length tells the two forms apart.
    """
    both, times = np.unique(pairs << 16 | slots, return_counts=True)
    pair, slot, further = both >> 16, (both & 0xFFFF).astype("<u2"), times - 1
    for plane in range(int(further.max(initial=0)).bit_length() + 1):
        inside = further >> (plane - 1) & 1 == 1 if plane else np.ones(len(pair), bool)
        of, numbers = pair[inside], slot[inside]
        if not len(of):
            continue
        starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        sizes = np.diff(np.r_[starts, len(of)])
        bitmaps = np.array([b""] * len(starts), object)
        data = numbers.tobytes()
        for i, (lo, n) in enumerate(zip(starts.tolist(), sizes.tolist())):
            if 2 * n <= -(-documents // 8):
                bitmaps[i] = data[2 * lo : 2 * (lo + n)]
            else:
                bits = np.zeros(documents, bool)
                bits[numbers[lo : lo + n]] = True
                bitmaps[i] = np.packbits(bits).tobytes()
        yield of[starts], np.full(len(starts), plane, np.int32), sizes, bitmaps


def read_bitmaps(bitmaps: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents in the bitmaps, and the number of the bitmap that each one comes from."""
    short = np.array([len(b) == 2 * n for b, n in zip(bitmaps, sizes)], bool)
    slots = [np.frombuffer(b"".join(b for b, s in zip(bitmaps, short) if s), "<u2").astype(np.int64)]
    owners = [np.repeat(np.flatnonzero(short), sizes[short])]
    for i in np.flatnonzero(~short):
        slots.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[i], np.uint8))))
        owners.append(np.full(len(slots[-1]), i))
    return np.concatenate(slots), np.concatenate(owners)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def index_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Align every text of ``docs`` and index its links.

    Returns rows of two kinds in one table, so that texts are tokenised once: a document (``pair`` is
    NULL) with its place ``block``, ``slot`` and its counts, or a bitmap of a block.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {doc_id}, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "block long, pair long, plane int, size long, documents binary"
    )

    def index(batches):
        aligner, block, slot = Aligner(tokenizer_dir), TaskContext.get().partitionId() << 32, 0
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def closed():
            pairs, slots = (np.concatenate(part) for part in zip(*held))
            for of, plane, sizes, bitmaps in postings(pairs, slots, slot):
                columns = [pa.nulls(len(of), kind) for kind in kinds[:7]]
                columns += [pa.array(np.full(len(of), block)), pa.array(of), pa.array(plane), pa.array(sizes), pa.array(bitmaps, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kinds = [batch.column(0).type, pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            for row, texts in _stretches(batch.column(1)):
                if held and (slot + len(texts) > BLOCK_DOCUMENTS or sum(len(p) for p, _ in held) >= BLOCK_LINKS):
                    yield from closed()
                    held, block, slot = [], block + 1, 0
                found = aligner.align(texts)
                held.append((found.pairs, found.text + slot))
                columns = [batch.column(0).slice(row, len(texts)), pa.array(np.arange(slot, slot + len(texts), dtype=np.int32))]
                columns += [*map(pa.array, found.counts), pa.array(found.digests, pa.string()), pa.array(np.full(len(texts), block))]
                columns += [pa.nulls(len(texts), kind) for kind in kinds[8:]]
                yield pa.RecordBatch.from_arrays(columns, names)
                slot += len(texts)
        if held:
            yield from closed()

    names = [part.split(" ")[0] for part in schema.split(", ")]
    return docs.mapInArrow(index, schema)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """Documents and links of every pair of ids in the corpus, and whether the pair is its second id's ``best``."""
    links = F.col("size") * F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counts = bitmaps.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("size"))).alias("documents"), F.sum(links).alias("links"))
    counts = saved(counts.withColumn("second", F.floor(F.col("pair") / PAIR)), "pair_counts")
    most = counts.groupBy("second").agg(F.max("links").alias("most"))
    return counts.join(most, "second").select("pair", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _return_scores(table: pa.Table) -> pa.Table:
    """Add up the scores of a block's bitmaps for each of its documents."""
    block, plane, sizes, links, best = (table.column(c).to_numpy() for c in ("block", "plane", "size", "links", "best"))
    slots, owners = read_bitmaps(table.column("documents").to_pylist(), sizes)
    times = np.int64(1) << np.maximum(plane - 1, 0).astype(np.int64)
    sums = np.zeros((2, int(slots.max()) + 1), np.int64)
    np.add.at(sums[0], slots, (times * best)[owners])
    np.add.at(sums[1], slots, (times * links)[owners])
    return pa.table({"block": np.full(sums.shape[1], block[0]), "slot": np.arange(sums.shape[1], dtype=np.int32), "n_best": sums[0], "count_sum": sums[1]})


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers over ``text`` of ``docs``; returns documents and pairs.

    Documents: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups`` (the shortest stretches that both
    cut alike), ``groups_sha256``, ``n_links``, ``n_best`` (links whose pair is the most frequent one of
    its second id, ties included) and ``count_sum`` (over the links, those of their pair in the
    corpus). One row a row of ``docs``; repeated rows count each time. NULL and empty texts, and those that
    a tokenizer changes, have no tokens. Pairs: see ``pair_counts``; ``pair`` is split into ``a`` and ``b``.
    """
    index = saved(index_documents(docs, tokenizer_dir), "token_links")
    bitmaps = index.where("pair IS NOT NULL").select("block", "pair", "plane", "size", "documents")
    pairs = pair_counts(bitmaps.drop("documents"))
    # The pairs grow with the corpus, so they are merged and never broadcast, however few they are.
    scored = bitmaps.join(pairs.select("pair", "links", "best").hint("merge"), "pair").groupBy("block").applyInArrow(
        _return_scores, "block long, slot int, n_best long, count_sum long"
    )
    zero = F.lit(0).cast("long")
    documents = index.where("pair IS NULL").select("doc_id", "block", "slot", *_COUNTS, "groups_sha256").join(scored, ["block", "slot"], "left")
    documents = documents.select(
        "doc_id", *_COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
    return documents, pairs.select((F.col("pair") % PAIR).alias("a"), F.floor(F.col("pair") / PAIR).alias("b"), "documents", "links", "best")


def document_alignment(spark, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of ``tables`` aligned; the tokenizers' folder defaults to ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("doc_id", F.col("doc_id").cast("long"))
    return align_tokens(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])[0]
