"""Remove byte strings that occur more than once anywhere in a corpus, with suffix arrays.

A suffix array holds one machine's text, so the corpus is dealt into shards that keep equal
strings together. Each window of WINDOW bytes belongs to the place inside it where a stretch of
CORE bytes has the least hash: equal windows have equal cores. Windows next to each other with
one core are kept as one stretch of text. Only stretches whose core occurs again can hold a
repeat. Equal ones are merged; different ones with a common core go to one shard, whose suffix
array and common prefixes show which of their windows are equal.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import cut_lineage
from lodestream.llm.shingles import mix_bits
from lodestream.llm.suffix_arrays import common_prefixes, suffix_array
from lodestream.plans.tables import read_table

WINDOW, CORE = 200, 50
# Windows of a text that are hashed at a time, and places handed on at once.
SEGMENT, BATCH_ROWS = 1 << 20, 50_000
# Bytes of a shard on average, shards of a task, and the most stretches with one core that a
# shard takes. The windows of larger groups are counted one by one.
SHARD_BYTES, TASK_SHARDS, MAX_STRETCHES = 1 << 20, 8, 8192
PLACES = "row_key long, start long, size int, times int, core long, stretch long"
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    rows = np.ones((2, SEGMENT + 2 * WINDOW), dtype=np.uint64)
    rows[0, 1:], rows[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    up, down = np.multiply.accumulate(rows, axis=1)
    return up, down


def _sums(raw: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _powers()[0][:len(raw)], dtype=np.uint64)))


def window_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every place on."""
    sums = _sums(raw)
    return mix_bits((sums[size:] - sums[:-size]) * _powers()[1][:len(raw) - size + 1])


def find_stretches(raw: np.ndarray) -> np.ndarray:
    """Runs of windows with one core: start, number of windows, how often the run follows
    itself, hash of the core, hash of the whole stretch. One column each."""
    windows = len(raw) - WINDOW + 1
    cores = window_hashes(raw, CORE)
    # The least hash wins, then the leftmost place.
    low = np.uint64(32)
    least = (cores >> low << low) | np.arange(len(cores), dtype=np.uint64)
    width, span = 1, WINDOW - CORE + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    places = np.minimum(least[:windows], least[span - width:span - width + windows]).astype(np.uint32)
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    sizes = np.diff(np.append(starts, windows))
    sums = _sums(raw)
    stretch = mix_bits((sums[starts + sizes + WINDOW - 1] - sums[starts]) * _powers()[1][starts] + sizes.astype(np.uint64))
    # Text that goes on repeating itself gives the same stretch again and again.
    first = np.flatnonzero(np.concatenate(([True], stretch[1:] != stretch[:-1])))
    times = np.diff(np.append(first, len(stretch)))
    rows = [starts[first], sizes[first], times, cores[places[starts[first]]].view(np.int64), stretch[first].view(np.int64)]
    return np.stack([row.astype(np.int64) for row in rows])


def stretches_of(texts: DataFrame) -> DataFrame:
    """``row_key, text`` (binary) -> the stretches of every text with at least one window."""
    names = ("start", "size", "times", "core", "stretch")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, rows = [], [], 0
        for batch in batches:
            for key, text in zip(batch["row_key"].to_pylist(), batch["text"], strict=True):
                raw = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                for at in range(0, len(raw) - WINDOW + 1, SEGMENT):
                    part = find_stretches(raw[at:at + SEGMENT + WINDOW - 1])
                    part[0] += at
                    keys.append(np.full(part.shape[1], key))
                    found.append(part)
                    rows += part.shape[1]
                if rows >= BATCH_ROWS:
                    yield to_batch(keys, found)
                    keys, found, rows = [], [], 0
        if found:
            yield to_batch(keys, found)

    def to_batch(keys: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
        columns = dict(zip(names, np.concatenate(found, axis=1), strict=True))
        columns["size"], columns["times"] = columns["size"].astype(np.int32), columns["times"].astype(np.int32)
        return pa.RecordBatch.from_pydict({"row_key": np.concatenate(keys), **columns})

    return texts.where(F.octet_length("text") >= WINDOW).select("row_key", "text").mapInArrow(find, PLACES)


def shard_repeats(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that occur twice or more in a shard: text, first and end of their starts."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    letters = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.uint16) + 1
    letters[ends - 1] = 0
    before, shared = common_prefixes(letters, suffix_array(letters))
    left = np.repeat(ends - 1, sizes) - np.arange(len(letters))
    found = np.flatnonzero((shared >= WINDOW) & (left >= WINDOW))
    repeated = np.zeros(len(letters) + 1, dtype=np.int8)
    repeated[found] = repeated[before[found]] = 1
    edges = np.diff(repeated, prepend=0)
    firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owners = np.searchsorted(ends, firsts, side="right")
    offsets = (ends - sizes)[owners]
    yield from zip(owners.tolist(), (firsts - offsets).tolist(), (lasts - offsets).tolist(), strict=True)


def cut_stretches(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each stretch in ``wanted`` (row_key, start, size, core, stretch)."""
    by_row = wanted.groupBy("row_key").agg(F.collect_list(F.struct("core", "stretch", "start", "size")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for text, found in zip(batch["text"], batch["wanted"].to_pylist(), strict=True):
                text = text.as_buffer()
                for x in found:
                    rows.append((x["core"], x["stretch"], text[x["start"]:x["start"] + x["size"] + WINDOW - 1].to_pybytes()))
                if len(rows) >= BATCH_ROWS // 4:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["core", "stretch", "part"])
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["core", "stretch", "part"])

    return texts.join(by_row, "row_key").select("doc_id", "row_key", "text", "wanted").mapInArrow(
        cut, "core long, stretch long, part binary")


def _compare_in_shards(parts: DataFrame, shards: int) -> DataFrame:
    """``core, stretch, first, end``: repeated windows found by the shards' suffix arrays."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, shard in groupby(rows, itemgetter(0)):
            _, cores, stretches, texts = zip(*shard, strict=True)
            found = [(cores[i], stretches[i], a, b) for i, a, b in shard_repeats(texts)]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), ["core", "stretch", "first", "end"])

    return (parts.select(F.pmod("core", F.lit(shards)).alias("shard"), "core", "stretch", "part")
            .repartition(-(-shards // TASK_SHARDS), "shard").sortWithinPartitions("shard", "core")
            .mapInArrow(compare, "core long, stretch long, first long, end long"))


def _count_windows(parts: DataFrame) -> DataFrame:
    """The same for cores with very many stretches: each window by its own hash, so that a core
    which a third of all texts share is spread over all tasks."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, stretch, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = window_hashes(np.frombuffer(part, dtype=np.uint8), WINDOW).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "core": np.full(len(hashes), core), "stretch": np.full(len(hashes), stretch),
                    "first": np.arange(len(hashes)), "window": hashes})

    single = cut_lineage(parts.mapInArrow(windows, "core long, stretch long, first long, window long"))
    again = single.groupBy("core", "window").count().where("count > 1").drop("count")
    return single.join(again, ["core", "window"]).select("core", "stretch", "first", (F.col("first") + 1).alias("end"))


def find_repeats(texts: DataFrame, dealt: DataFrame, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """``doc_id, row_key, text`` -> ``row_key`` and ``windows``, the runs of places (first, end)
    from which WINDOW bytes on occur anywhere else too. Texts without a repeat are left out.
    ``dealt`` are the same texts partitioned by ``row_key``."""
    places = stretches_of(texts)
    # Two stretches with one core may differ; the least and greatest hash tell.
    cores = places.groupBy("core").agg(F.sum("times").alias("uses"), (F.min("stretch") < F.max("stretch")).alias("differ"))
    places = cut_lineage(places.join(cores.where("uses > 1").select("core", "differ"), "core"))
    kinds = cut_lineage(places.groupBy("core", "stretch", "differ").agg(
        F.sum("times").alias("uses"), F.min(F.struct("row_key", "start", "size")).alias("at")))
    differ = kinds.where("differ")
    large = differ.groupBy("core").count().where(F.col("count") > max_stretches).select("core")
    total = differ.agg(F.sum(F.col("at.size") + WINDOW)).first()[0] or 0
    shards = -(-total // SHARD_BYTES) or 1
    wanted = differ.select("at.*", "core", "stretch")
    if large.isEmpty():
        found = _compare_in_shards(cut_stretches(dealt, wanted), shards)
    else:
        large = cut_lineage(large)
        found = _compare_in_shards(cut_stretches(dealt, wanted.join(large, "core", "left_anti")), shards).unionByName(
            _count_windows(cut_stretches(dealt, wanted.join(large, "core", "left_semi"))))
    # A stretch that is used twice is repeated as a whole.
    whole = kinds.where("uses > 1").select("core", "stretch", F.lit(0).cast("long").alias("first"),
                                           F.lit(None).cast("long").alias("end"))
    return (places.select("row_key", "start", (F.col("size") * F.col("times")).alias("length"), "core", "stretch")
            .join(found.unionByName(whole), ["core", "stretch"])
            .groupBy("row_key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("first")).alias("first"),
                (F.col("start") + F.coalesce("end", "length")).alias("end"))).alias("windows")))


def cover(windows: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by windows that start in the given runs of places."""
    spans: list[tuple[int, int]] = []
    for first, end in sorted((w["first"], w["end"] + WINDOW - 1) for w in windows):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


def remove_repeats(docs: DataFrame, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, n_bytes, spans, kept`` for every row, from whole texts.

    ``spans`` are the byte runs covered by a string of WINDOW bytes that also starts anywhere
    else, in the same text or another, every copy included; ``kept`` is the rest of the UTF-8
    bytes. Strings never cross texts. Repeated rows are copies of each other. Null texts are
    empty, and texts shorter than a window stay whole; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Both joins below read the texts from this one shuffle.
    dealt = texts.repartition("row_key")
    windows = find_repeats(texts, dealt, max_stretches)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch["text"].to_pylist(), batch["windows"].to_pylist(), strict=True):
                spans.append(cover(found or []))
                cuts = [0, *(at for span in spans[-1] for at in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_bytes": pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
                "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                                  pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    return dealt.join(windows, "row_key", "left").select("doc_id", "row_key", "text", "windows").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def run_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    spans = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", spans.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
