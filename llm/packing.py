"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.storage import saved

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Pieces that are packed together. A larger group wastes less: at most about one sequence a group.
GROUP_PIECES = 20_000
#: The local search ends after so many bins in a row that it can't empty. Later ones hardly ever give way.
PATIENCE = 16

# How byte_bpe_50k splits a text before merging bytes, and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}


class ByteTokenizer:
    """The byte_bpe_50k tokenizer, from its files in ``folder``.

    Its rank file serves a much faster encoder with the same ids. That one gives up on some texts,
    such as a million spaces in a row; those go through the tokenizer itself.
    """

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_SPECIAL)

    def encode(self, text: str, special: bool = True) -> list[int]:
        """Ids of a text; strings of special tokens in it give their ids only if ``special``."""
        try:
            return self.fast.encode(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            exact = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            exact.encode_special_tokens = not special
            return exact.encode(text, add_special_tokens=False).ids

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id."""
        return [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]


def token_pieces(docs: DataFrame, tokenizer_dir: str, with_ids: bool = False) -> DataFrame:
    """Tokenise ``text`` and cut it into pieces of at most ``SEQUENCE_TOKENS`` ids.

    Every document ends with ``END_ID``; NULL counts as empty. All pieces but the first are full.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of the
    piece's ids as little-endian 32-bit numbers; and with ``with_ids`` the ``ids`` themselves. Repeated
    rows and rows without an id give pieces like all others.
    """
    schema = _PIECES if with_ids else _PIECES.remove(len(_PIECES) - 1)

    def pieces(batches):
        encoder = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or ""), END_ID], "<u4")
                first = (len(ids) - 1) % SEQUENCE_TOKENS + 1
                cuts = [0, *range(first, len(ids) + 1, SEQUENCE_TOKENS)]
                for piece, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                    own = [ids[lo:hi].astype(np.int32)] if with_ids else []
                    rows.append((doc_id, piece, lo, hi - lo, zlib.crc32(ids[lo:hi].tobytes()), *own))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    )


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
     ("ids", pa.list_(pa.int32()))]
)


class Bins:
    """Bins of equal capacity and the items in them; item ``i`` has ``length[i]`` and lies in ``place[i]``."""

    def __init__(self, length: np.ndarray, capacity: int):
        self.length, self.capacity = np.asarray(length, np.int64), capacity
        self.place = np.zeros(len(self.length), np.int64)
        self._best_fit()

    def _best_fit(self) -> None:
        """Put each item, longest first, into the fullest bin that still has room for it."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms, free = 0, []  # rooms: bit r is set when some bin has room r left
        for i in np.argsort(-self.length, kind="stable").tolist():
            size = int(self.length[i])
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, b = self.capacity, len(free)
                free.append(0)
            free[b] = room - size
            by_room[free[b]].append(b)
            rooms |= 1 << free[b]
            self.place[i] = b
        self.free = np.array(free, np.int64)

    def _exchange(self, item: int, give: list[int], to: int) -> None:
        """Move ``item`` to bin ``to`` and the items in ``give`` from there to its old bin."""
        old, gain = self.place[item], self.length[item] - self.length[give].sum()
        self.place[item], self.place[give] = to, old
        self.free[old] += gain
        self.free[to] -= gain

    def _relocate(self, item: int) -> bool:
        """Find the exchange that fills another bin most with ``item`` in it, and make it.

        Looks for a plain move, then for one shorter item that can make way, then for two.
        """
        size, home = self.length[item], self.place[item]
        room = np.where(np.arange(len(self.free)) == home, -1, self.free)
        room[self.free == self.capacity] = -1
        fits = np.flatnonzero(room >= size)
        if len(fits):
            self._exchange(item, [], fits[np.argmin(room[fits])])
            return True
        around = room[self.place]
        fits = np.flatnonzero((around >= 0) & (self.length < size) & (self.length + around >= size))
        if len(fits):
            swap = fits[np.argmin(self.length[fits] + around[fits])]
            self._exchange(item, [swap], self.place[swap])
            return True
        order = np.argsort(self.place, kind="stable")
        for apart in range(1, len(order)):  # all pairs of a bin, by how far apart they stand in it
            one, two = order[:-apart], order[apart:]
            same = self.place[one] == self.place[two]
            if not same.any():
                break
            one, two = one[same], two[same]
            both = self.length[one] + self.length[two]
            fits = np.flatnonzero((around[one] >= 0) & (both < size) & (both + around[one] >= size))
            if len(fits):
                pair = fits[np.argmin(both[fits] + around[one[fits]])]
                self._exchange(item, [one[pair], two[pair]], self.place[one[pair]])
                return True
        return False

    def empty_bins(self) -> None:
        """Drain the emptiest bin by exchanges until it is empty or resists, then the next.

        Each exchange leaves the other bin fuller and so raises the sum of squared fills. Stops once
        ``PATIENCE`` bins in a row resist, or the free room of all bins together is less than one bin.
        """
        waiting, resisted = np.ones(len(self.free), bool), 0
        while resisted < PATIENCE:
            used = self.free < self.capacity
            if self.free[used].sum() < self.capacity or not (used & waiting).any():
                return
            emptiest = np.argmax(np.where(used & waiting, self.free, -1))
            waiting[emptiest] = False
            resisted += 1
            while self.free[emptiest] < self.capacity:
                items = np.flatnonzero(self.place == emptiest)
                if not any(self._relocate(i) for i in items[np.argsort(-self.length[items])]):
                    break
            else:
                resisted = 0


def _pack_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
    bins = Bins(rows["length"].to_numpy(), SEQUENCE_TOKENS)
    bins.empty_bins()
    rows["sequence_id"] = rows["group"] * GROUP_PIECES * 16 + bins.place
    rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    return rows.drop(columns="group")


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; pieces of a sequence leave no gap.

    Full pieces are sequences of their own, with negative numbers. The others are dealt at random
    into groups of about ``GROUP_PIECES``, each packed by best fit and then by local search. Their ids,
    if there are any, stay out of that and join their places afterwards.
    """
    with_ids = "ids" in pieces.columns
    pieces = saved(pieces.withColumn("_row", F.monotonically_increasing_id()) if with_ids else pieces, "pieces")
    full = pieces.where(F.col("length") == SEQUENCE_TOKENS)
    full = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < SEQUENCE_TOKENS)
    groups = max(1, round(rest.count() / GROUP_PIECES))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    packed = (
        rest.drop("ids")
        .withColumn("group", group)
        .repartition(groups, "group")
        .groupBy("group")
        .applyInPandas(_pack_group, full.drop("ids").schema)
    )
    if not with_ids:
        return full.union(packed)
    return full.unionByName(packed.join(rest.select("_row", "ids"), "_row")).drop("_row")


def document_packing(spark, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of ``tables`` packed; the tokenizer's folder defaults to ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
