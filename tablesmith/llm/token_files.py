"""Write documents as token ids in compact files, and read them back.

Ids are packed in blocks of 512 by patched frame of reference: the block's
minimum is subtracted, the rest is packed at the width that holds nine tenths of the
values, and values that need more bits go to the block's exception list. The end of a
file lists where each block starts and where each document ends, so a reader
can fetch any range of documents without decoding what lies before it.

File layout, little endian: ``TOKPFOR1``; blocks; start of each block (u64); end of
each document in ids (u64); number of blocks, documents and ids (3 x u64). Block: minimum
(u32), width (u8), ids (u16), exceptions (u16), packed bits, exception positions (u16), exception values (u32).
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesmith.llm.storage import storage
from tablesmith.llm.text_arrays import Slice, gather, releasing, text_slices
from tablesmith.session import run_dir

BLOCK = 512
PACKED_SHARE = 0.9
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"TOKPFOR1"
_HEAD = struct.Struct("<IBHH")
_BLOCKS_AT_ONCE = 1024
_REMEMBERED_WORDS = 500_000
#: Bytes of text encoded at once.
SLICE_BYTES = 1 << 20
_ASCII_LETTER, _MARK, _MAYBE_SPACE = np.zeros((3, 256), bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
#: Byte-level BPE writes bytes as characters; those of no printable character follow U+0100 in turn.
_BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Pack ids into blocks; only the last block may hold fewer than ``BLOCK``."""
    blocks = []
    for first in range(0, len(ids), BLOCK * _BLOCKS_AT_ONCE):
        part = ids[first : first + BLOCK * _BLOCKS_AT_ONCE].astype(np.uint32)
        count = -(-len(part) // BLOCK)
        rows = np.concatenate([part, np.full(count * BLOCK - len(part), part[-1])]).reshape(count, BLOCK)
        least = rows.min(axis=1)
        rows = rows - least[:, None]
        typical = np.partition(rows, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)]
        widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
        packed: list[bytes] = [b""] * count
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            kind = "<u2" if width <= 16 else "<u4"
            octets = rows[at].astype(kind).view(np.uint8).reshape(len(at), BLOCK, -1)
            bits = np.unpackbits(octets, axis=2, count=width, bitorder="little")
            for row, data in zip(at, np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")):
                packed[row] = data.tobytes()
        above = rows.astype(np.uint64) >> widths.astype(np.uint64)[:, None] > 0
        for row in range(count):
            size = min(BLOCK, len(part) - row * BLOCK)
            odd = np.flatnonzero(above[row, :size])
            blocks.append(b"".join([_HEAD.pack(int(least[row]), int(widths[row]), size, len(odd)), packed[row],
                                    odd.astype("<u2").tobytes(), rows[row, odd].astype("<u4").tobytes()]))
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    heads = [_HEAD.unpack_from(data, s) for s in starts]
    rows = np.zeros((len(heads), BLOCK), np.uint32)
    widths = np.array([h[1] for h in heads], np.int64)
    raw = np.frombuffer(data, np.uint8)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        places = np.asarray(starts)[at, None] + _HEAD.size + np.arange(width * BLOCK // 8)
        packed = np.concatenate([raw[places], np.zeros((len(at), 8), np.uint8)], axis=1)
        # Each value lies within the eight bytes from the one it begins in.
        bits = np.arange(BLOCK) * width
        size, kind = (8, "<u8") if width > 25 else (4, "<u4")
        words = np.lib.stride_tricks.sliding_window_view(packed, size, axis=1)[:, bits // 8].view(kind)[:, :, 0]
        rows[at] = (words >> (bits % 8).astype(words.dtype)) & words.dtype.type((1 << int(width)) - 1)
    out = []
    for row, (least, width, size, odd) in enumerate(heads):
        place = int(starts[row]) + _HEAD.size + width * BLOCK // 8
        where = np.frombuffer(data, "<u2", odd, place)
        rows[row, where] = np.frombuffer(data, "<u4", odd, place + 2 * odd)
        out.append(rows[row, :size] + np.uint32(least))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


class TokenWriter:
    """Write documents' ids to a file, a few thousand blocks at a time."""

    def __init__(self, out: BinaryIO) -> None:
        self.out, self.place = out, out.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, ids: np.ndarray, ends: np.ndarray | None = None) -> None:
        """Add the ids of one document, or of several that end at ``ends``."""
        self.ends.extend([self.n_ids + len(ids)] if ends is None else (self.n_ids + ends).tolist())
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK * _BLOCKS_AT_ONCE:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, size: int) -> None:
        ids = np.concatenate([*self.waiting, np.empty(0, np.uint32)])
        for block in pack_blocks(ids[:size]):
            self.starts.append(self.place)
            self.place += self.out.write(block)
        self.waiting, self.n_waiting = [ids[size:]], len(ids) - size

    def close(self) -> None:
        self._flush(self.n_waiting)
        for numbers in (self.starts, self.ends, (len(self.starts), len(self.ends), self.n_ids)):
            self.out.write(np.array(numbers, "<u8").tobytes())
        self.out.close()


class TokenFile:
    """Read documents' ids from a file by their number in it."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, size = source, source.size()
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("this is not a token file")
        n_blocks, self.n_docs, self.n_ids = map(int, np.frombuffer(source.read_at(24, size - 24), "<u8"))
        tail = size - 24 - 8 * (n_blocks + self.n_docs)
        index = np.frombuffer(source.read_at(8 * (n_blocks + self.n_docs), tail), "<u8").astype(np.int64)
        self.blocks, self.ends = np.append(index[:n_blocks], tail), np.append(0, index[n_blocks:])

    def read(self, first: int, last: int) -> list[np.ndarray]:
        """The ids of documents ``first`` to ``last`` - 1."""
        begin, end = int(self.ends[first]), int(self.ends[last])
        if begin == end:
            return [np.empty(0, np.uint32)] * (last - first)
        low, high = begin // BLOCK, -(-end // BLOCK)
        at = self.blocks[low : high + 1]
        ids = unpack_blocks(self.source.read_at(int(at[-1] - at[0]), int(at[0])), at[:-1] - at[0])
        return np.split(ids[begin - low * BLOCK : end - low * BLOCK], self.ends[first + 1 : last] - begin)

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[np.ndarray]:
        first = 0
        while first < self.n_docs:
            last = int(np.searchsorted(self.ends, self.ends[first] + ids_at_once, "right")) - 1
            last = min(max(last, first + 1), self.n_docs)
            yield from self.read(first, last)
            first = last


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters: of one byte, or of two from U+00C0 to U+023F except the signs for times and divided by."""
    wide = (data >= 0xC3) & (data <= 0xC8)
    after = np.append(data[1:], np.uint8(0))
    wide &= (data != 0xC3) | (after != 0x97) & (after != 0xB7)
    out = _ASCII_LETTER[data] | wide
    out[1:] |= wide[:-1]
    return out


def word_starts(piece: Slice, special: list[bytes]) -> np.ndarray:
    """Where to cut texts so that the tokenizer gives the same ids: before each space and around each line break that white space does not
    follow, and between a letter and a punctuation mark.

    A text where white space follows one of them, or with a ``special`` token, stays whole.
    """
    data, size = piece.data, len(piece.data)
    if not size:
        return np.empty(0, np.int64)
    cuts = (data == 0x20) | (data == 0x0A)
    after = np.append(data[1:], np.zeros(3, np.uint8))
    # ASCII white space, and the first bytes of what may be other white space in UTF-8.
    touching = np.flatnonzero(cuts & _MAYBE_SPACE[after[:size]])
    first, second, third = (after[touching + i] for i in range(3))
    space = (first < 0x80) | ((first == 0xE2) & ((second == 0x81) | (second == 0x80) & ((third < 0x90) | (third > 0xA7))))
    space |= (first == 0xC2) & ((second == 0x85) | (second == 0xA0)) | (first == 0xE1) & (second == 0x9A) | (first == 0xE3) & (second == 0x80)
    held = [touching[space]]
    cuts[1:] |= (data[:-1] == 0x0A) | latin_letters(data)[:-1] & _MARK[data[1:]]
    for token in special:
        held.append(np.array([m.start() for m in re.finditer(re.escape(token), data.tobytes())], np.int64))
    for text in np.unique(np.searchsorted(piece.bounds, np.concatenate(held), "right") - 1):
        cuts[piece.bounds[text] : piece.bounds[text + 1]] = False
    cuts[piece.bounds[:-1][piece.bounds[:-1] < size]] = True
    return np.flatnonzero(cuts)


class WordEncoder:
    """Encode texts with a byte-level BPE tokenizer, whose pieces never cross a single space or line break.

    So a text's ids are those of its words, each with the space before it. Words are told apart by 64-bit
    hashes, and the ids of words seen before are remembered in arrays. A new word of Latin letters is one piece and goes
    straight to the tokenizer's model.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words."""
        self.keys, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _learn(self, piece: Slice, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Remember the ids of new words, the spans from ``starts`` to ``ends``."""
        data, letters = piece.data, np.append(0, np.cumsum(latin_letters(piece.data)))
        simple = (letters[ends] > letters[starts]) & (letters[ends] - letters[starts] == ends - starts - (data[starts] == 0x20))
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        n_simple, spans = int(simple.sum()), list(zip(starts[order].tolist(), ends[order].tolist()))
        raw = data.tobytes()
        characters = raw.decode("latin-1").replace(" ", "\u0120")
        pieces = [characters[a:b] for a, b in spans[:n_simple]]
        pieces = [p if p[1:].isascii() else p.translate(_BYTE_CHARACTERS) for p in pieces]
        tokenize = self.model.tokenize
        found = [[token.id for token in tokenize(p)] for p in pieces]
        others = [raw[a:b].decode() for a, b in spans[n_simple:]]
        found += [encoded.ids for encoded in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        reached = self.ends[-1] if len(self.ends) else 0
        number = np.arange(len(self.ends), len(self.ends) + len(found))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        self.ends = np.append(self.ends, reached + np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))
        keys = keys[order]
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.number = np.insert(self.keys, at, keys[order]), np.insert(self.number, at, number[order])

    def encode(self, piece: Slice, special_tokens: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, one after another, and where each text's ids end."""
        if len(self.keys) > _REMEMBERED_WORDS:
            self.forget()
        self.tokenizer.encode_special_tokens = not special_tokens
        starts = word_starts(piece, self.special if special_tokens else [])
        ends = np.append(starts[1:], len(piece.data))[: len(starts)]
        codes, keys = pd.factorize(piece.hashes(starts, ends))
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys)
        if len(new):
            place = np.empty(len(keys), np.int64)
            place[codes[::-1]] = np.arange(len(codes))[::-1]  # where each word occurs first
            self._learn(piece, starts[place[new]], ends[place[new]], keys[new])
        number = self.number[np.searchsorted(self.keys, keys)] if len(keys) else np.empty(0, np.int64)
        return gather(self.ids, self.ends, number[codes], np.searchsorted(starts, piece.bounds[1:]))


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker; it holds words only while a task runs."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, special_tokens: bool = True) -> DataFrame:
    """Write the texts' ids, each document's followed by the end id, in ascending order of doc_id.

    Returns the list of files: part, name, first_ids (ids in all files before it) and n_ids.
    The list holds one file for each part, whatever attempts were lost before. NULL and
    empty texts have the end id only; repeated rows are written each, and rows without a doc_id first, under the id -1.
    With ``special_tokens`` the tokenizer's special strings in a text become their own ids, otherwise they are ordinary text.
    """
    spark = docs.sparkSession
    sorted_docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        store.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        encoder, writer = shared_encoder(tokenizer_path), TokenWriter(store.open_output_stream(f"{path}/{name}.tokens"))
        with store.open_output_stream(f"{path}/{name}.ids") as keys:
            for batch in batches:
                for piece in text_slices(batch.column(1), SLICE_BYTES):
                    ids, ends = encoder.encode(piece, special_tokens)
                    writer.add(np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1))
                keys.write(np.array(batch.column(0), "<i8").tobytes())
        writer.close()
        encoder.forget()
        yield pa.record_batch({"part": [part], "name": [name], "n_ids": [writer.n_ids]})

    listed = run_dir(spark, "token-file-list")
    sorted_docs.mapInArrow(releasing(write), "part long, name string, n_ids long").write.parquet(listed)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listed).select(
        "part", "name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_ids"), "n_ids")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read listed files: one row per document with doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        for batch in batches:
            for name, first_ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}/{name}.tokens") as source, store.open_input_file(f"{path}/{name}.ids") as keys:
                    tokens, doc_ids = TokenFile(source), np.frombuffer(keys.read(), "<i8")
                    sums = np.fromiter((zlib.crc32(np.ascontiguousarray(d, "<u4")) for d in tokens.documents()), np.int64, len(doc_ids))
                    yield pa.record_batch({"doc_id": doc_ids, "start": tokens.ends[:-1] + first_ids,
                                           "n_tokens": np.diff(tokens.ends), "ids_crc32": sums})

    return files.select("name", "first_ids").repartition(max(1, files.count()), "name").mapInArrow(
        releasing(read), "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents to token files in the shared work folder and read them back."""
    folder = run_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path), folder)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token ids: where each starts in the files, its length and a checksum of its ids."""
    return encoded_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
