"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised and encoded in parallel. Two
neighbours resynchronise at the first place of their overlap where any reading of the text has
a piece boundary; there one ends and the other begins, so their ids are simply joined. Chunks
without such a place are put together again before they are encoded. Decoding joins the tokens'
bytes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import release_memory
from lodestream.llm.pieces import SPLIT_PATTERN, load_ranks, sure_units, tokenizer_file
from lodestream.plans.tables import read_table

CHUNK, OVERLAP = 20_000, 500
MAX_CACHED_UNITS = 75_000
# Rows and bytes of ids that a task hands on at once.
BATCH_ROWS, BATCH_BYTES = 500, 1 << 22
# Between two visible characters, a blank starts a piece whatever stands further off.
SURE = regex.compile(r"\S \S")
DIGESTS = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}


class Codec:
    """Encodes texts to ids (little-endian unsigned 32-bit) and back; keeps what it has encoded."""

    def __init__(self, rank_file: str) -> None:
        ranks = load_ranks(rank_file)
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._known: dict[str, bytes] = {}

    def _units(self, units: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > MAX_CACHED_UNITS:
            known.clear()
        out = list(map(known.get, units))
        for i, ids in enumerate(out):
            if ids is None:
                unit = units[i]
                out[i] = np.array(self._encoding.encode_ordinary(unit), dtype="<u4").tobytes()
                if len(unit) < 40:
                    known[unit] = out[i]
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(self._units(sure_units(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(rank_file: str) -> Codec:
    """One codec per file and Python worker."""
    return Codec(rank_file)


def own_part(chunk: str, size: int, overlap: int, is_first: bool, is_last: bool) -> tuple[int | None, int | None]:
    """Where a chunk's own part begins and ends; None if that overlap has no sure place."""
    first, last = SURE.search(chunk, 0, overlap), SURE.search(chunk, size, size + overlap)
    return (0 if is_first else first and first.start() + 1), (len(chunk) if is_last else last and last.start() + 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns), strict=True)
        release_memory()


def _batches(rows: Iterator[tuple], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; long values are bytes or text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds.values(), strict=True)], list(kinds))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds.values(), strict=True)], list(kinds))


def _encode(docs: DataFrame, rank_file: str, finish: Callable[[Codec, bytes], tuple], kinds: dict[str, pa.DataType],
            chunk: int, overlap: int) -> DataFrame:
    """``doc_id`` and what ``finish`` makes of the ids of each text, within the same task."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    done = {"doc_id": pa.int64(), **kinds}
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    schema = lambda columns: ", ".join(f"{name} {names[kind]}" for name, kind in columns.items())
    parts = {"doc_id": pa.int64(), "text_key": pa.int64(), "at": pa.int32(), "ids": pa.binary(), "part": pa.string()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        return _batches(((doc_id, *finish(own, own.encode(text))) for doc_id, text in _rows(batches)), done)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)

        def rows() -> Iterator[tuple]:
            for doc_id, text_key, at, last, text in _rows(batches):
                start, end = own_part(text, chunk, overlap, at == 0, at == last)
                if start is None or end is None:
                    # Unsure on one side or both: hand on the text, without the next chunk's.
                    yield doc_id, text_key, at, None, text[start or 0:chunk if end is None else end]
                else:
                    yield doc_id, text_key, at, own.encode(text[start:end]), None

        return _batches(rows(), parts)

    def join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)

        def rows() -> Iterator[tuple]:
            for (doc_id, _), group in groupby(_rows(batches), itemgetter(0, 1)):
                # Repeated rows of a document bring each chunk as often.
                chunks = [(len(same), same[0]) for same in (list(g) for _, g in groupby(group, itemgetter(2)))]
                ids = []
                for unsure, run in groupby((row for _, row in chunks), lambda row: row[3] is None):
                    ids += [own.encode("".join(row[4] for row in run))] if unsure else [row[3] for row in run]
                yield from [(doc_id, *finish(own, b"".join(ids)))] * chunks[0][0]

        return _batches(rows(), done)

    length = F.length("text")
    short = texts.where(length <= chunk + overlap).mapInArrow(encode, schema(done))
    last = F.floor((length - overlap - 1) / chunk).cast("int")
    cut = (texts.where(length > chunk + overlap)
           .select("doc_id", F.xxhash64("text").alias("text_key"), "text", last.alias("last"),
                   F.explode(F.sequence(F.lit(0), last)).alias("at"))
           .select("doc_id", "text_key", "at", "last", F.substr("text", F.col("at") * chunk + 1, F.lit(chunk + overlap)).alias("part"))
           .repartition("doc_id", "at"))
    long = (cut.mapInArrow(encode_chunks, schema(parts)).repartition("doc_id", "text_key")
            .sortWithinPartitions("doc_id", "text_key", "at").mapInArrow(join_chunks, schema(done)))
    return short.unionByName(long)


def encode_documents(docs: DataFrame, rank_file: str, *, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, ids`` for every row, whole texts, without special tokens.

    Null and empty texts give no ids. Repeated rows come out as often as they went in; other
    columns are ignored. An endless word, in which chunks share no boundary, is encoded in one
    piece.
    """
    return _encode(docs, rank_file, lambda own, ids: (ids,), {"ids": pa.binary()}, chunk, overlap)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` -> the same with ``raw``, the UTF-8 bytes of the text."""
    kinds = {"doc_id": pa.int64(), "ids": pa.binary(), "raw": pa.binary()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        return _batches(((doc_id, ids, own.decode(ids)) for doc_id, ids in _rows(batches)), kinds)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, raw binary")


def digest_encoding(docs: DataFrame, rank_file: str, *, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row the number of tokens and the SHA-256 of the ids and of the decoded bytes."""
    def digest(own: Codec, ids: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()

    return _encode(docs, rank_file, digest, DIGESTS, chunk, overlap)


def run_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document and decode it again; the digests prove the round trip."""
    return digest_encoding(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
