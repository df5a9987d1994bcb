"""Tables of sorted 64-bit keys and their values, kept in files that tasks map into memory.

Spark sorts the rows into ranges, and each task writes one range. A reader maps the
files instead of loading them, so all readers on a machine share one copy of the pages they touch.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import run_dir


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given by URI or path, and the path in it."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else os.path.abspath(folder))


def _map(store: fs.FileSystem, path: str) -> np.ndarray:
    """The bytes of a file, mapped into memory; a remote file is first copied to one that vanishes with the process."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")


@dataclass
class SortedArrays:
    """A written table: the files in order of their keys, with first key and number of rows."""

    folder: str
    files: list[tuple[str, int, int]]

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "files": self.files}

    def _open(self) -> list[tuple[np.ndarray, np.ndarray]]:
        if "parts" not in self.__dict__:
            store, path = storage(self.folder)
            self.parts = []
            for name, _, rows in self.files:
                data = _map(store, f"{path}/{name}")
                self.parts.append((data[: 8 * rows].view(np.int64), data[8 * rows :].view(np.float64)))
        return self.parts

    def find(self, keys: np.ndarray, missing: float = np.nan) -> np.ndarray:
        """The value of each key; ``keys`` are sorted."""
        out = np.full(len(keys), missing)
        bounds = [*np.searchsorted(keys, [first for _, first, _ in self.files]), len(keys)]
        for (known, values), low, high in zip(self._open(), bounds, bounds[1:]):
            if low < high:
                at = np.minimum(np.searchsorted(known, keys[low:high]), len(known) - 1)
                out[low:high] = np.where(known[at] == keys[low:high], values[at], missing)
        return out


def write_sorted_arrays(rows: DataFrame) -> SortedArrays:
    """Write the first two columns of ``rows``, distinct keys and their values, to the shared work folder."""
    folder = run_dir(rows.sparkSession, "sorted-arrays")
    key, value = rows.columns[:2]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(np.asarray(b.column(0)), np.asarray(b.column(1))) for b in batches if b.num_rows]
        if columns:
            store, path = storage(folder)
            store.create_dir(path, recursive=True)
            name = uuid.uuid4().hex  # an attempt that fails leaves a file that no list names
            with store.open_output_stream(f"{path}/{name}") as out:
                for side in (0, 1):
                    for column in columns:
                        out.write(column[side].tobytes())
            yield pa.record_batch({"name": [name], "first": [int(columns[0][0][0])], "rows": [sum(len(k) for k, _ in columns)]})

    files = rows.select(F.col(key).cast("long").alias("key"), F.col(value).cast("double").alias("value")).repartitionByRange(
        "key").sortWithinPartitions("key").mapInArrow(write, "name string, first long, rows long").collect()
    return SortedArrays(folder, sorted(map(tuple, files), key=lambda f: f[1]))
