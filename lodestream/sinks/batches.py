"""Writes that happen once: a batch becomes visible when it is complete, and never twice.

A batch has a number. Loads count from 0; a stream's batches also carry the stream. It is known
by the id that Spark keeps in its checkpoint, so a stream that starts anew in an emptied
checkpoint folder never meets the numbers of the one before.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Numbers below this belong to loads, the others to streams.
STREAM_NUMBERS = 1 << 31
# Files moved at a time.
MOVERS = 16
# With version 2 tasks move their files to the output folder; otherwise the driver moves all of them.
TASKS_COMMIT = "mapreduce.fileoutputcommitter.algorithm.version"


def stream_batch(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The number of a stream's micro-batch: the same on every replay, and in no other stream."""
    query = json.loads(Folder(spark, checkpoint).text("metadata"))["id"]
    name = int.from_bytes(hashlib.sha256(query.encode()).digest()[:4], "big") >> 1
    return (name + 1) * STREAM_NUMBERS + batch_id


class Folder:
    """File operations below ``path``, on whatever file system holds it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.path}/{name}"))

    def text(self, name: str) -> str:
        """Content of a small file."""
        stream = self._fs.open(self._path(f"{self.path}/{name}"))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def put(self, name: str, text: str) -> None:
        """Write a small file, which appears when it is complete."""
        attempt = f"_attempt-{uuid.uuid4().hex}"
        out = self._fs.create(self._path(f"{self.path}/{attempt}"), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        self.move(attempt, name)

    def names(self, name: str = "") -> list[str]:
        """Names directly below ``name``; none if it is absent."""
        path = self._path(f"{self.path}/{name}" if name else self.path)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def claim(self, attempt: str, name: str) -> bool:
        """Move the folder ``attempt`` to ``name`` unless another writer is there first.

        Moved to a name that has just been taken, a folder lands inside the other one, where
        readers skip it; it is taken back out.
        """
        if self.has(name):
            return False
        self._fs.rename(self._path(f"{self.path}/{attempt}"), self._path(f"{self.path}/{name}"))
        if self.has(f"{name}/{attempt}"):
            self.move(f"{name}/{attempt}", attempt)
        return not self.has(attempt)

    def move(self, name: str, target: str) -> None:
        to = self._path(f"{self.path}/{target}")
        self._fs.mkdirs(to.getParent())
        if not self._fs.rename(self._path(f"{self.path}/{name}"), to):
            raise OSError(f"cannot move {name} to {target} in {self.path}")

    def files(self, name: str) -> list[str]:
        """Data files below ``name``, relative to it."""
        root = self._path(f"{self.path}/{name}")
        top = self._fs.resolvePath(root).toUri().getPath() + "/"
        found, out = self._fs.listFiles(root, True), []
        while found.hasNext():
            path = found.next().getPath()
            if not path.getName().startswith(("_", ".")):
                out.append(path.toUri().getPath().removeprefix(top))
        return out

    def write(self, df: DataFrame, fmt: str, partition_by: list[str] | None = None, **options: str) -> str:
        """Write ``df`` where readers don't look; returns the new folder's name. What a failed
        write leaves behind stays hidden, so each task may put its own files in place."""
        name = f"_attempt-{uuid.uuid4().hex}"
        df.write.format(fmt).options(**{TASKS_COMMIT: "2", **options}).partitionBy(*(partition_by or [])).save(f"{self.path}/{name}")
        return name

    def discard(self, attempt: str) -> None:
        """Delete a folder that ``write`` has just made."""
        self._fs.delete(self._path(f"{self.path}/{attempt}"), True)


def publish_folder(df: DataFrame, path: str, name: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` as the folder ``name`` below ``path``. If the write fails, or the folder is
    there already, everything stays as it was."""
    folder = Folder(df.sparkSession, path)
    attempt = folder.write(df, fmt, **options)
    if not folder.claim(attempt, name):
        folder.discard(attempt)


def publish_batch(df: DataFrame, path: str, number: int, fmt: str = "parquet", **options: str) -> None:
    """Add batch ``number`` to ``path`` as one folder of its own: readers see all of it or
    nothing. A batch that is there already is not written again."""
    if not Folder(df.sparkSession, path).has(f"batch-{number}"):
        publish_folder(df, path, f"batch-{number}", fmt, **options)


def unseen_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` whose ``key`` is not among the ``stored`` rows, once each.

    Only stored rows in the batch's range of keys are read: with keys that rise over time,
    file statistics rule out nearly all of a large table.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    seen = stored.where(F.col(key).between(low, high)).select(key)
    return batch.dropDuplicates([key]).join(seen, key, "left_anti").select(*batch.columns)


def append_batch(df: DataFrame, path: str, number: int, fmt: str = "parquet", partition_by: list[str] | None = None,
                 **options: str) -> None:
    """Add the rows of batch ``number`` to the files in ``path``, once however often it is tried.

    The files are ordinary ones: any reader and any other writer of the folder works with them.
    A run that ends half-way is completed from its staged files by the next try.
    """
    folder = Folder(df.sparkSession, path)
    done, staged = f"_batches/{number}", f"_staged-{number}"
    if folder.has(done):
        return
    if not folder.has(staged):
        folder.move(folder.write(df, fmt, partition_by, **options), staged)

    def publish(file: str) -> None:
        parent, _, name = file.rpartition("/")
        folder.move(f"{staged}/{file}", f"{parent}/{number}-{name}" if parent else f"{number}-{name}")

    with ThreadPoolExecutor(MOVERS) as movers:
        list(movers.map(publish, folder.files(staged)))
    folder.move(staged, done)
