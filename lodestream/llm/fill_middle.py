"""Fill-in-the-middle training texts by secondary-sort assembly.

A text is cut in two places into prefix, middle and suffix, and written with the middle last:
a model trained on it learns to fill gaps. Each part is emitted in pieces of whole units (a
word with the white space before it), keyed by document and place in the output. One shuffle
by document, sorted by place, lines up every output text, which is then streamed piece by
piece: no task holds more than a batch of pieces, however long a document is. Sorting the same
partitions by the places that the output itself names gives the original text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.plans.tables import read_table

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDER = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
# Where each part stands in the original text.
SOURCE = {MARKS["prefix"]: 0, MARKS["middle"]: 1, MARKS["suffix"]: 2}
PIECE_BYTES, BATCH_BYTES = 1 << 15, 1 << 22
PLACES = 1 << 40
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

KEY = "doc_id long, text_key long"
PLAN = "n long, form string, prefix_chars long, middle_chars long"


def unit_ends(raw: np.ndarray) -> np.ndarray:
    """End of every unit: a word with the white space before it, or white space at the end."""
    space = _IS_SPACE[raw]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(raw)) if len(raw) and space[-1] else ends


def plan_text(doc_id: int | None, text: bytes, ends: np.ndarray, seed: int, percent: int,
              spm_percent: int) -> tuple[str, int, int]:
    """Form of a text and the ends of its prefix and middle, drawn from a hash of seed and id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in SOURCE):
        return "plain", 0, 0
    cuts = sorted(d % (len(ends) + 1) for d in draws[:2])
    first, second = (int(ends[c - 1]) if c else 0 for c in cuts)
    return "spm" if draws[3] % 100 < spm_percent else "psm", first, second


def _pieces(text: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """``text[start:end]`` in pieces of whole units; a unit longer than a piece stays whole."""
    while end - start > PIECE_BYTES:
        cut = int(ends[np.searchsorted(ends, start + PIECE_BYTES)])
        if cut >= end:
            break
        yield text[start:cut]
        start = cut
    yield text[start:end]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size from rows whose last value is the long one."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                             schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                         schema=schema)


def _schema(text: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, text.split(","))])


def cut_pieces(docs: DataFrame, *, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``doc_id, text`` -> pieces of every output text, keyed by document and ``place``.

    ``percent`` of the documents are transformed, ``spm_percent`` of these with the suffix
    first. The rest stay plain, as do empty and null texts and texts that contain a mark. Each
    piece carries the plan of its document: number of units, form, code points of prefix and
    middle (null if plain). A null id draws its own fixed plan; other columns are ignored.
    """
    out = f"{KEY}, {PLAN}, place long, piece binary"

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text_key, text in rows:
            raw = np.frombuffer(text, dtype=np.uint8)
            ends = unit_ends(raw)
            form, first, second = plan_text(doc_id, text, ends, seed, percent, spm_percent)
            if form == "plain":
                sizes, parts = (None, None), [(b"", 0, len(text))]
            else:
                sizes = tuple(int(np.count_nonzero(raw[a:b] & 0xC0 != 0x80)) for a, b in ((0, first), (first, second)))
                spans = {"prefix": (0, first), "middle": (first, second), "suffix": (second, len(text))}
                parts = [(MARKS[name], *spans[name]) for name in ORDER[form]]
            place = 0
            for mark, start, end in parts:
                for piece in _pieces(text, ends, start, end):
                    yield doc_id, text_key, len(ends), form, *sizes, place, mark + piece
                    place, mark = place + 1, b""

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(lambda batches: _batches(cut(_rows(batches)), _schema(out)), out)


def line_up(pieces: DataFrame) -> DataFrame:
    """All pieces of a document in one partition, in the order of the output."""
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "place")


def _whole(rows: Iterable[tuple], place: int) -> Iterator[tuple[int, tuple]]:
    """The rows of one document without repeats, each with the number of its repeats."""
    for _, same in groupby(rows, itemgetter(place)):
        row = next(same)
        yield 1 + sum(1 for _ in same), row


def join_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id, form, text``: the whole output text of every row, built from its pieces."""
    def join(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0, 1)):
            found = list(_whole(group, 6))
            text = b"".join(row[-1] for _, row in found).decode("utf-8", "replace")
            yield from [(found[0][1][0], found[0][1][3], text)] * found[0][0]

    out = "doc_id long, form string, text string"
    return line_up(pieces).mapInArrow(lambda batches: _batches(join(_rows(batches)), _schema(out)), out)


def digest_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, the plan, and the SHA-256 of every output text and of the text restored
    from it. Repeated rows of documents come out as often as they went in."""
    named = f"{KEY}, {PLAN}, copies long, place long, output_sha256 string, piece binary"
    done = f"doc_id long, {PLAN}, output_sha256 string, restored_sha256 string"

    def digest(rows: Iterable[tuple]) -> Iterator[tuple]:
        """Hash each output and hand its pieces on with the place its marks give them."""
        for key, group in groupby(rows, itemgetter(0, 1)):
            output, part, copies = hashlib.sha256(), 0, 0
            for repeats, (*_, n, form, prefix, middle, place, piece) in _whole(group, 6):
                output.update(piece)
                copies = copies or repeats
                if form != "plain" and piece[:3] in SOURCE:
                    part, piece = SOURCE[piece[:3]], piece[3:]
                yield *key, None, None, None, None, None, part * PLACES + place, None, piece
            yield *key, n, form, prefix, middle, copies, -1, output.hexdigest(), b""

    def restore(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0, 1)):
            doc_id, _, n, form, prefix, middle, copies, _, output, _ = next(group)
            text = hashlib.sha256()
            for row in group:
                text.update(row[-1])
            yield from [(doc_id, n, form, prefix, middle, output, text.hexdigest())] * copies

    return (line_up(pieces).mapInArrow(lambda batches: _batches(digest(_rows(batches)), _schema(named)), named)
            .sortWithinPartitions("doc_id", "text_key", "place")
            .mapInArrow(lambda batches: _batches(restore(_rows(batches)), _schema(done)), done))


def run_fill_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Plan and digests of every document's fill-in-the-middle text."""
    return digest_texts(cut_pieces(read_table(spark, tables, "documents")))
