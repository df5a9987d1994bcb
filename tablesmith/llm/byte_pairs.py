"""Encode texts as ids of a byte-level BPE vocabulary given by merge ranks, and decode them.

All distinct pieces of a slice of text are merged together. A queue holds the places of
possible merges in one bucket for each rank, and a bitmap of two levels finds the least rank whose
bucket is filled. All merges of that rank are made at once in linked lists of symbols; entries whose symbols
have been merged otherwise by then are stale and skipped. So a piece of a million letters takes
a step for each rank that occurs in it, not one for each letter.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.text_arrays import gather

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The pattern that cuts texts into pieces; merges never cross them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once: the memory of a task is bounded by this, or by one longer text.
SLICE_CHARS = 1 << 24
_BLOCK = 512
_EDGE = 0xFFFF_FFFF  # a symbol that joins no other, between pieces
_NONE = -1


class RankQueue:
    """Places of possible merges, in one bucket for each rank."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.blocks, self.filled = [0] * (n_ranks // _BLOCK + 1), 0

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(places[start:end])
            else:
                self.buckets[rank] = [places[start:end]]
                self.blocks[rank // _BLOCK] |= 1 << rank % _BLOCK
                self.filled |= 1 << rank // _BLOCK

    def pop(self) -> tuple[int, np.ndarray]:
        """The least rank and the places in its bucket, which is emptied."""
        block = (self.filled & -self.filled).bit_length() - 1
        bits = self.blocks[block]
        rank = block * _BLOCK + (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.filled &= self.filled - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class BytePairs:
    """A vocabulary of byte strings, whose ids are also their merge ranks."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(self.ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.uint32)
        find = self.ranks.get
        pairs = np.array(sorted(
            (left << 32 | right, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
            if (left := find(token[:cut])) is not None and (right := find(token[cut:])) is not None), np.int64).reshape(-1, 2)
        self.keys, self.merged = pairs[:, 0].copy(), pairs[:, 1].copy()
        # Ids that can be part of a token of lower rank: after such a merge a lower rank may come next.
        self.risky = np.zeros(self.size, bool)
        for part in (self.keys >> 32, self.keys & 0xFFFF_FFFF):
            self.risky[part[self.merged < part]] = True

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols as one token, or ``_NONE``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and where each piece's ids end.

        As usual for such vocabularies, a piece that is a token is that token, even where merges would not reach it.
        """
        whole = np.array([self.ranks.get(p, _NONE) for p in pieces], np.int64)
        split = np.flatnonzero(whole == _NONE)
        symbols, starts = self._merge([pieces[i] for i in split])
        counts = np.ones(len(pieces), np.int64)
        counts[split] = np.diff(starts)
        ends = np.cumsum(counts)
        ids = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
        merged = np.ones(len(ids), bool)
        merged[ends[whole != _NONE] - 1] = False
        ids[~merged], ids[merged] = whole[whole != _NONE], symbols
        return ids, ends

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of each piece, least rank first and from the left; the ids and where each piece's begin."""
        lengths = np.array([len(p) + 1 for p in pieces], np.int64)
        edges = np.append(0, np.cumsum(lengths))
        symbol = np.append(np.uint32(_EDGE), self.single[np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)])
        symbol[edges] = _EDGE
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        table = self.join(np.repeat(self.single, 256), np.tile(self.single, 256)).reshape(256, 256)
        back = np.zeros(self.size, np.intp)
        back[self.single] = np.arange(256)
        pair = np.full(len(symbol), _NONE)
        inner = np.flatnonzero((symbol[:-1] != _EDGE) & (symbol[1:] != _EDGE))
        pair[inner] = table[back[symbol[inner]], back[symbol[inner + 1]]]
        queue = RankQueue(self.size)
        first = np.flatnonzero(pair != _NONE)
        queue.push(pair[first], first)
        while queue.filled:
            rank, entries = queue.pop()
            entries = entries[pair[entries] == rank]
            if not len(entries):
                continue
            at = np.sort(entries)
            # In a run of overlapping pairs, such as "aaaa", every other one is merged.
            overlaps = np.append(False, after[at[:-1]] == at[1:])
            if overlaps.any():
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(overlaps, 0, order))) % 2 == 0]
            if self.risky[rank]:
                at = at[self._in_turn(rank, at, symbol, before, after, edges)]
            second = after[at]
            third = after[second]
            symbol[at], after[at], before[third] = rank, third, at
            pair[second] = _NONE
            symbol[second] = _EDGE
            left = before[at]
            changed = np.concatenate([at, left[np.append(True, left[1:] != at[:-1])]])
            pair[changed] = ranks = self.join(symbol[changed], symbol[after[changed]])
            possible = ranks != _NONE
            queue.push(ranks[possible], changed[possible])
            if self.risky[rank]:
                waiting = entries[pair[entries] == rank]
                queue.push(np.full(len(waiting), rank), waiting)
        kept = np.flatnonzero(symbol != _EDGE)
        return symbol[kept], np.searchsorted(kept, edges)

    def _in_turn(self, rank: int, at: np.ndarray, symbol: np.ndarray, before: np.ndarray, after: np.ndarray,
                 edges: np.ndarray) -> np.ndarray:
        """Which merges come before any of a lower rank that they make possible: in each piece, those up to the first such."""
        left, third = before[at], after[after[at]]
        touching = np.append(False, left[1:] == after[at[:-1]])
        new = np.full(len(at), rank)
        ranks = np.stack([self.join(np.where(touching, rank, symbol[left]), new), self.join(new, symbol[third])])
        lower = ((ranks != _NONE) & (ranks < rank)).any(axis=0)
        if not lower.any():
            return np.ones(len(at), bool)
        seen = np.cumsum(lower) - lower
        piece = np.searchsorted(edges, at)
        return seen == seen[np.searchsorted(piece, piece)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids end."""
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        find, cut = number.__getitem__, regex.compile(PIECES).findall
        used = [np.fromiter(map(find, cut(t)), np.uint32) for t in texts]
        ids, ends = self.encode_pieces([p.encode() for p in number])
        return gather(ids, ends, np.concatenate([*used, np.empty(0, np.uint32)]), np.cumsum([len(u) for u in used]))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, one after another, and where each text's bytes end."""
        return gather(self.bytes, self.ends, ids, ends)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary of a rank file, read once by each worker process."""
    return BytePairs(path)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of little-endian values as binary strings."""
    bounds = np.append(0, ends * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(values)])


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Rows (doc_id, ids), one for each row of ``docs``; ids are little-endian unsigned 32-bit integers in a binary string.

    NULL and empty texts have no ids. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks_path)
        for batch in batches:
            texts, first, size = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= SLICE_CHARS or row == batch.num_rows - 1:
                    ids, ends = known.encode(texts)
                    yield pa.record_batch([batch.column(0)[first : row + 1], _binary(ids.astype("<u4"), ends).cast(pa.binary())],
                                          ["doc_id", "ids"])
                    texts, first, size = [], row + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded``, as ``encode_texts`` gives it, with a column ``decoded``: the texts' UTF-8 bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [np.frombuffer(i.as_buffer(), "<u4") for i in part.column(1)]
                text, ends = known.decode(np.concatenate(ids), np.cumsum([len(i) for i in ids]))
                yield pa.record_batch([*part.columns, _binary(text, ends).cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def document_byte_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents encoded and decoded again: number of ids and digests of the ids and of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
