"""Keyed tables: one row per primary key, the latest write winning, on Parquet files.

This stands in for a key-value store (upserts by primary key) with plain files, so it
runs on any cluster file system:

* Each write (a batch) is reduced to one row per key and stored as its own partition
  directory ``_batch=N``, which appears when it is complete and never changes afterwards.
  Replaying a batch therefore changes nothing, and neither does a write that fails.
* Every stored row carries an ``_order`` struct. A read keeps, per key, the row with the
  greatest ``(_order, _batch)``; a newer null replaces an older value.
* The reduction is a two-phase aggregate on the key, so a hot key is combined map-side
  before the shuffle.
* ``compact`` writes the current state as one folder and then a snapshot that names it and the
  last batch of every writer in it. Reads open that folder and later batches only. Streams and
  loads may go on meanwhile.

For a real store, hand the reduced rows of ``reduce_batch`` to that store's connector.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lodestream.session import path_exists
from lodestream.sinks.batches import STREAM_NUMBERS, Folder, publish_folder

BATCH = "_batch"
ORDER = "_order"
SCHEMA_FILE = "_schema.json"
SNAPSHOTS = "_snapshots"


class KeyedTable:
    """A keyed table at ``path`` with value ``schema`` (key included) and ``order_schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str,
                 order_schema: StructType):
        if key not in schema.fieldNames():
            raise ValueError(f"key {key!r} is not a column of the schema")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.order_schema = order_schema

    @property
    def values(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.key]

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(ORDER, self.order_schema, True)])

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def _definition(self) -> str:
        return json.dumps({"key": self.key, "schema": json.loads(self.stored_schema.json())}, sort_keys=True)

    def ensure(self) -> KeyedTable:
        """Create the table if it is absent: its folder and a ``_schema.json`` holding the
        key and columns (metadata only, no Spark job). An existing table whose definition
        differs is an error."""
        folder = Folder(self.spark, self.path)
        if not folder.has(SCHEMA_FILE):
            folder.put(SCHEMA_FILE, self._definition())
        elif json.loads(folder.text(SCHEMA_FILE)) != json.loads(self._definition()):
            raise ValueError(f"keyed table at {self.path} exists with another definition")
        return self

    def batch_ids(self) -> list[int]:
        """Batch numbers present (from directory names; reads no data)."""
        found = (re.fullmatch(rf"{BATCH}=(-?\d+)", name) for name in Folder(self.spark, self.path).names())
        return sorted(int(m.group(1)) for m in found if m)

    def _snapshot(self) -> dict:
        """The newest snapshot: its ``folder``, the ``loads`` in it and the ``last`` batch of each
        stream, which writes its batches in order."""
        folder = Folder(self.spark, self.path)
        names = [n for n in folder.names(SNAPSHOTS) if n.endswith(".json")]
        return json.loads(folder.text(f"{SNAPSHOTS}/{max(names)}")) if names else {"folder": None, "loads": [], "last": {}}

    def live_batches(self, snapshot: dict | None = None) -> list[int]:
        """Batches that are not part of the snapshot, by default the newest. Folders of the
        others are never read again and may be deleted once no reader is left in them."""
        merged = snapshot or self._snapshot()
        loads = set(merged["loads"])
        return [i for i in self.batch_ids() if (i not in loads if i < STREAM_NUMBERS else i > merged["last"].get(_stream(i), -1))]

    def next_batch_id(self) -> int:
        ids = [i for i in self.batch_ids() if 0 <= i < STREAM_NUMBERS]
        return (max(ids) + 1) if ids else 0

    def _with_order(self, df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        if len(order) != len(self.order_schema.fields):
            raise ValueError("order columns must match the order schema")
        order_struct = F.struct(*[
            (F.col(c) if isinstance(c, str) else c).cast(f.dataType).alias(f.name)
            for c, f in zip(order, self.order_schema.fields)
        ])
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                         order_struct.alias(ORDER))

    def _winners(self, stored: DataFrame, tie: list[str]) -> DataFrame:
        """Per key, the row with the greatest (order, tie columns); equal orderings (only
        redelivered copies, in practice) are settled by a hash of the values, so the
        choice is deterministic. ``max_by`` compares the ordering only, not the row."""
        ordering = F.struct(F.col(ORDER), *[F.col(t) for t in tie],
                            F.xxhash64(*[F.col(v) for v in self.values]).alias("_h"))
        row = F.struct(F.struct(*[F.col(v) for v in self.values]).alias("_v"), F.col(ORDER),
                       *[F.col(t) for t in tie])
        return (stored.groupBy(self.key).agg(F.max_by(row, ordering).alias("_w"))
                .select(self.key, *[F.col(f"_w._v.{v}").alias(v) for v in self.values],
                        F.col(f"_w.{ORDER}").alias(ORDER), *[F.col(f"_w.{t}").alias(t) for t in tie]))

    def reduce_batch(self, df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """One row per key of a batch: the greatest ``order``, then the greatest values."""
        return self._winners(self._with_order(df, order), [])

    def upsert(self, df: DataFrame, order: Sequence[Column | str], batch_id: int | None = None,
               guard: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Write ``df`` as batch ``batch_id`` (next free number when None); return it. A batch
        that is there already stays as it is.

        ``guard`` may wrap the reduced rows in checks (``raise_error``) that fail the
        write before any file is committed.
        """
        self.ensure()
        reduced = self.reduce_batch(df, order)
        if guard is not None:
            reduced = guard(reduced)
        if batch_id is not None:
            publish_folder(reduced, self.path, f"{BATCH}={batch_id}")
            return batch_id
        # Another load may take the number meanwhile; then the next one is tried.
        folder = Folder(self.spark, self.path)
        attempt = folder.write(reduced, "parquet")
        batch_id = self.next_batch_id()
        while not folder.claim(attempt, f"{BATCH}={batch_id}"):
            batch_id += 1
        return batch_id

    def stored(self) -> DataFrame:
        """All rows that count: those of the newest snapshot and of later batches."""
        return self._stored(snapshot := self._snapshot(), self.live_batches(snapshot))

    def _stored(self, snapshot: dict, batches: list[int]) -> DataFrame:
        schema = StructType([*self.stored_schema.fields, StructField(BATCH, LongType(), True)])
        reader = self.spark.read.schema(schema)
        folders = [f"{self.path}/{BATCH}={i}" for i in batches]
        parts = [reader.option("basePath", self.path).parquet(*folders)] if folders else []
        if snapshot["folder"]:
            parts.append(reader.parquet(f"{self.path}/{snapshot['folder']}"))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Current state: one row per key, the latest write winning."""
        current = self._winners(self.stored(), [BATCH])
        names = list(columns) if columns is not None else [f.name for f in self.schema.fields]
        return current.select(*names)

    def register_view(self, name: str, columns: Sequence[str] | None = None) -> str:
        """Name the current state as a session view, for SQL over the keyed table. The
        view covers the batches present when it is registered (its file listing is
        fixed then); register it again after later upserts."""
        self.read(columns).createOrReplaceTempView(name)
        return name

    def compact(self, target_path: str | None = None) -> KeyedTable:
        """Write the current state as one folder, by default in place, under running writers.
        With ``target_path`` it becomes batch 0 of a new table there."""
        if target_path:
            current = self._winners(self.stored(), [BATCH]).drop(BATCH)
            current.write.mode("errorifexists").parquet(f"{target_path.rstrip('/')}/{BATCH}=0")
            return KeyedTable(self.spark, target_path, self.schema, self.key, self.order_schema)
        snapshot = self._snapshot()
        batches = self.live_batches(snapshot)
        if batches:
            folder = Folder(self.spark, self.path)
            # Rows keep the number of their batch, which settles equal orders.
            name = f"{SNAPSHOTS}/{uuid.uuid4().hex}"
            self._winners(self._stored(snapshot, batches), [BATCH]).write.parquet(f"{self.path}/{name}")
            number = snapshot.get("number", 0) + 1
            folder.put(f"{SNAPSHOTS}/{number:010d}.json", json.dumps({
                "number": number, "folder": name, "loads": [*snapshot["loads"], *(i for i in batches if i < STREAM_NUMBERS)],
                "last": {**snapshot["last"], **{_stream(i): i for i in batches if i >= STREAM_NUMBERS}}}))
        return self


def _stream(batch_id: int) -> str:
    return str(batch_id // STREAM_NUMBERS)


def bounded_guard(key: str, max_length: int) -> Callable[[DataFrame], DataFrame]:
    """A guard failing the write on a null key or a text value longer than ``max_length``."""

    def guard(df: DataFrame) -> DataFrame:
        checked = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.name == key:
                c = F.when(c.isNull(), F.raise_error(F.lit(f"null key {key}"))).otherwise(c)
            elif f.dataType.typeName() == "string":
                message = F.concat(F.lit(f"{f.name} longer than {max_length} for key "), F.col(key).cast("string"))
                c = F.when(F.length(c) > max_length, F.raise_error(message)).otherwise(c)
            checked.append(c.alias(f.name))
        return df.select(*checked)

    return guard
