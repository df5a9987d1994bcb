"""A versioned Parquet warehouse with safe full refresh and merges that rewrite only what they touch.

Each table version is written to its own folder and becomes visible only when
a new manifest version names it. A manifest version is one small file
that lists every table's current folders, written at once, so
readers see either the old set of tables or the new set, never a half-written
table. A failed write leaves the previous versions readable.

A table may be divided into buckets by a hash of its key. A merge then writes only the rows it
is given, as one more folder for each of their buckets, and readers take the newest row of each
key. A bucket that has gathered many folders is written anew as one.

A full refresh of a table also publishes every table that references it as
empty, as ``TRUNCATE ... CASCADE`` does in a relational warehouse, until those
tables are reloaded. Nothing is ever deleted: old versions stay on disk for
rollback and time travel until a retention job removes them. One process
writes a warehouse at a time; it keeps the manifest it read and wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.keyed import greatest_per_key
from tablesmith.operators.mapping import col
from tablesmith.sinks.small_files import file_names, read_text, write_text

STAMP_FIELDS = [T.StructField("created_at", T.TimestampType()),
                T.StructField("updated_at", T.TimestampType())]

# The one folder of a table that is not divided is listed under this name.
WHOLE = "whole"
# The partition column of a divided table.
BUCKET = "key_bucket"
# Each row of a divided table says which version wrote it, and whether that version removed its key.
VERSION, REMOVED = "written_in", "removed"


@dataclass(frozen=True)
class Buckets:
    """A table's rows divided by a hash of ``key``. More buckets mean that a small merge reads less.

    A bucket of more than ``most_parts`` folders is written anew by ``merge_parts``.
    """

    key: str
    count: int
    most_parts: int = 16

    def of(self, key: Column) -> Column:
        """The bucket of a key value."""
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")


class FileWarehouse:
    """Tables under ``root``, each with a fixed schema, published through a manifest.

    ``schemas`` gives each table's stored columns; ``dependants`` names, for each
    table, the tables whose rows reference it; ``buckets`` divides the tables it names.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType],
                 dependants: Mapping[str, list[str]] | None = None, buckets: Mapping[str, Buckets] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self.dependants = {k: list(v) for k, v in (dependants or {}).items()}
        self.buckets = dict(buckets or {})
        self._state: tuple[int, dict[str, dict[str, list[str]]]] | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _latest(self) -> tuple[int, dict[str, dict[str, list[str]]]]:
        """The newest manifest version and, for each table, its folders by bucket.

        The manifest is read once per warehouse object; this object's own commits keep it current.
        """
        if self._state is None:
            versions = file_names(self.spark, self.manifest_path)
            self._state = (int(versions[-1]), json.loads(read_text(self.spark, f"{self.manifest_path}/{versions[-1]}"))) \
                if versions else (0, {})
        return self._state

    def version(self) -> int:
        return self._latest()[0]

    def current(self) -> dict[str, dict[str, list[str]]]:
        """Table name -> folders of its published version, by bucket and oldest first (none when published empty)."""
        return {name: dict(folders) for name, folders in self._latest()[1].items()}

    def every_version(self, name: str, buckets: Collection[int] | None = None,
                      pending: Mapping[str, list[str]] | None = None) -> DataFrame:
        """All stored rows of a divided table, replaced and removed ones included, with ``VERSION`` and ``REMOVED``."""
        schema = T.StructType([*self.schemas[name].fields, T.StructField(VERSION, T.LongType()),
                               T.StructField(REMOVED, T.BooleanType())])
        return self._stored(schema, self._folders(name, buckets, pending))

    def _folders(self, name: str, buckets: Collection[int] | None, pending: Mapping[str, list[str]] | None) -> list[list[str]]:
        folders = self.current().get(name, {}) | dict(pending or {})
        wanted = None if buckets is None else {str(b) for b in buckets}
        return [parts for bucket, parts in folders.items() if wanted is None or bucket in wanted]

    def _stored(self, schema: T.StructType, folders: list[list[str]]) -> DataFrame:
        paths = [path for parts in folders for path in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, buckets: Collection[int] | None = None,
             pending: Mapping[str, list[str]] | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The published version of ``name``, or only the given ``buckets`` of it.

        The frame is empty if the table is empty or was never loaded. A published folder that is lost is an error.
        ``pending`` has folders written but not yet committed, which take the place of the published ones.
        ``keys``, a frame of one column, limits a divided table to the rows of these keys.
        """
        folders = self._folders(name, buckets, pending)
        if name not in self.buckets:
            return self._stored(self.schemas[name], folders)
        rows, key = self.every_version(name, buckets, pending), self.buckets[name].key
        if keys is not None:
            rows = rows.join(keys.toDF(key), key, "left_semi")
        if any(len(parts) > 1 for parts in folders):
            rows = greatest_per_key(rows, [key], [VERSION])
        return rows.where(~F.col(REMOVED)).select(*[col(c) for c in self.schemas[name].fieldNames()])

    def write_changes(self, name: str, rows: DataFrame, removed: Column | None = None,
                      replace: Collection[int] = ()) -> tuple[str, dict[str, list[str]]]:
        """Write new rows of a divided table, each key once, to be published by ``commit``.

        Where ``removed`` is true the key leaves the table. The rows take the place of all those in the buckets
        ``replace``. Returns the folder of the rows, and the folders of each bucket that changes.
        """
        spec, path = self.buckets[name], self.version_path(name)
        divided = rows.withColumns({VERSION: F.lit(self.version() + 1).cast("long"), BUCKET: spec.of(col(spec.key)),
                                    REMOVED: F.lit(False) if removed is None else removed})
        divided.hint("rebalance", F.col(BUCKET)).write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        before = self.current().get(name, {}) | {str(b): [] for b in replace}
        written = [f.split("=")[1] for f in file_names(self.spark, path) if f.startswith(f"{BUCKET}=")]
        return path, {str(b): [] for b in replace} | {b: [*before.get(b, []), f"{path}/{BUCKET}={b}"] for b in written}

    def merge_parts(self) -> None:
        """Write buckets that have gathered many folders anew, each as one; no row of a table changes."""
        paths = {}
        for name, spec in self.buckets.items():
            full = [int(b) for b, parts in self.current().get(name, {}).items() if len(parts) > spec.most_parts]
            if full:
                _, paths[name] = self.write_changes(name, self.read(name, full), replace=full)
        if paths:
            self.commit(paths)

    def cascade(self, names: list[str]) -> list[str]:
        """Every table that transitively references one of ``names``."""
        out: list[str] = []
        todo = list(names)
        while todo:
            for child in self.dependants.get(todo.pop(), []):
                if child not in out and child not in names:
                    out.append(child)
                    todo.append(child)
        return out

    def version_path(self, name: str) -> str:
        """A new folder for the next version of ``name``; nothing is published until ``commit``."""
        return f"{self.root}/{name}/v{self.version() + 1:08d}-{uuid.uuid4().hex[:12]}"

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, dict[str, list[str]]]:
        """Write a new version of each table in ``tables`` and publish them together."""
        paths = {}
        for name, df in tables.items():
            path = self.version_path(name)
            self.conform(name, df).write.mode("errorifexists").parquet(path)
            paths[name] = path
        return self.commit(paths)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as the table's columns, in order and cast to their types."""
        return df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in self.schemas[name].fields])

    def commit(self, paths: Mapping[str, str | Mapping[str, list[str]]]) -> dict[str, dict[str, list[str]]]:
        """Publish already written folders: a whole new version of a table, or the folders of some of its buckets.

        Tables that reference a published table and are not themselves in
        ``paths`` are published empty. One manifest file is written, so the
        whole change becomes visible at once. Returns the new folders of all tables.
        """
        version, current = self._latest()[0] + 1, self.current()
        for name, given in paths.items():
            folders = {WHOLE: [given]} if isinstance(given, str) else current.get(name, {}) | dict(given)
            current[name] = {bucket: parts for bucket, parts in folders.items() if parts}
        for name in self.cascade(list(paths)):
            current[name] = {}
        write_text(self.spark, self.manifest_path, f"{version:010d}", json.dumps(current, sort_keys=True))
        self._state = (version, current)
        return self.current()

    def row_counts(self, names: list[str]) -> DataFrame:
        """``table_name, rows`` for the published version of each table (Parquet footers only)."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table_name"), "rows") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write_side_table(self, kind: str, name: str, df: DataFrame) -> str:
        """Write rows beside the warehouse (quarantine, rejects) under ``_<kind>/<name>``."""
        path = f"{self.root}/_{kind}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path


def with_stamps(schema: T.StructType) -> T.StructType:
    """``schema`` plus the row stamps a warehouse table carries."""
    return T.StructType(list(schema.fields) + STAMP_FIELDS)
