"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A task receives Arrow batches of texts. ``text_slices`` cuts them into slices of
about a megabyte, and ``Slice.words`` finds the words of a whole slice with a few
array operations. Any byte span gets a 64-bit hash from prefix sums, so
hashing words, word pairs or lines costs the same few operations per span.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same task, which gives its freed memory back to the system at its end: Python workers live on between tasks."""

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
            trim(0)

    return run


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    out = []
    for step in (_STEP, _STEP_INVERSE):
        powers = np.full(size, step, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their high bits can choose a shard."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@dataclass
class Slice:
    """Some whole texts: ``data`` holds their bytes, text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    first: int = 0

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Slice:
        """The same texts with A-Z in lower case."""
        return Slice(_LOWER[self.data], self.bounds, self.first)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of bytes where ``inside`` holds, within one text each.

        Returns their starts, their ends, and for each text the number of runs before it.
        """
        breaks = np.zeros(len(self.data) + 1, bool)
        breaks[self.bounds] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | breaks[1:-1]
        ends[:-1] &= ~inside[1:] | breaks[1:-1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs without ASCII white space, as ``spans`` gives them."""
        return self.spans(~WHITE_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes have equal hashes in every task."""
        size = 1 << max(20, (len(self.data) - 1).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts])

    def code_points(self) -> np.ndarray:
        """Number of code points before each byte position, over the whole slice."""
        counts = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts


def byte_grams(piece: Slice, size: int, before: int) -> np.ndarray:
    """Each byte of the slice with the ``size`` - 1 before it, as one number of up to seven bytes.

    In front of each text lie bytes of value ``before``.
    """
    out, shifted = piece.data.astype(np.int64), piece.data
    starts = piece.bounds[:-1][piece.bounds[:-1] < len(piece.data)]
    for back in range(1, size):
        shifted = np.concatenate([np.full(1, before, np.uint8), shifted[:-1]])[: len(piece.data)]
        shifted[starts] = before
        out |= shifted.astype(np.int64) << (8 * back)
    return out


def owners(before: np.ndarray) -> np.ndarray:
    """The text index of each span, from the numbers of spans before each text."""
    return np.repeat(np.arange(len(before) - 1), np.diff(before))


def gather(values: np.ndarray, value_ends: np.ndarray, chosen: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the ``chosen`` runs of ``values``, run i ending at ``value_ends[i]``.

    ``ends`` cuts ``chosen`` into groups; returns the joined values and where each group's end.
    """
    sizes = np.diff(value_ends, prepend=0)[chosen]
    reached = np.append(0, np.cumsum(sizes))
    places = np.repeat(value_ends[chosen] - reached[1:], sizes)
    places += np.arange(len(places))
    return values[places], reached[ends]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a batch of texts into slices of at most ``limit`` bytes, or one longer text. NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield Slice(data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row], row)
        row = last
