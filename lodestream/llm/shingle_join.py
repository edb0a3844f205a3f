"""Join documents whose sets of five-word shingles overlap by 80 % or more.

Sets that can be linked are first brought together: they share a value in one of many bands
of minimum hashes (two sets at the limit miss each other once in 10**8 times, more similar
ones far more rarely). Each such block is then joined exactly with a prefix tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import cut_lineage, release_memory
from lodestream.llm.graph import connected_components
from lodestream.llm.prefix_tree import linked_sets
from lodestream.llm.shingles import mix_bits, shingle_sets
from lodestream.llm.tasks import compare_groups
from lodestream.plans.tables import read_table

PERCENT = 80
BANDS, BAND_ROWS = 48, 5
# A table of keys up to this many rows (about 30 MB) is sent to all executors.
MAX_BROADCAST_ROWS = 2_000_000
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def band_values(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of band hashes for every non-empty set; ``ends`` are the sets' ends in
    ``shingles``."""
    starts = np.concatenate(([0], ends[:-1]))
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(ends), BANDS), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        mixed = low * factor
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(mixed, starts).astype(np.uint64)
        band = i // BAND_ROWS
        out[:, band] = mix_bits(out[:, band] + least + np.uint64(band << 32))
    return out


def fingerprint_sets(docs: DataFrame) -> DataFrame:
    """Per row its key, number of shingles, an id of its set and the bands of that set."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start:start + 256]
                sets = list(shingle_sets(rows["text"].tolist()))
                sizes = np.array([len(s) for s in sets])
                ids, bands = np.zeros(len(sets), dtype=np.uint64), [None] * len(sets)
                full = np.flatnonzero(sizes)
                if len(full):
                    joined, ends = np.concatenate([sets[i] for i in full]), np.cumsum(sizes[full])
                    ids[full] = mix_bits(np.add.reduceat(mix_bits(joined), np.concatenate(([0], ends[:-1]))))
                    for i, row in zip(full, _signed(band_values(joined, ends)), strict=True):
                        bands[i] = row
                yield pd.DataFrame({"row_key": rows["row_key"], "doc_id": rows["doc_id"], "n_shingles": sizes,
                                    "set_id": _signed(ids), "bands": bands})
            release_memory()

    # As text, ids stay exact in pandas when one is null.
    return docs.select(_row_key().alias("row_key"), F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        measure, "row_key long, doc_id string, n_shingles long, set_id long, bands array<long>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def _blocks(prints: DataFrame) -> DataFrame:
    """``set_id, block`` of all sets that share a band value with another set."""
    bands = prints.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band"))
    # Each set is tied to the first one of its band. Tasks reduce their own rows of a band before
    # the shuffle, and bands of one set, copies of a text included, need no link.
    first = bands.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    links = bands.join(first, "band").where("set_id > first").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).toDF("set_id", "block")


def _join_blocks(docs: DataFrame, prints: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links ``a, b`` between set ids that connect all linked sets."""
    wanted = cut_lineage(prints.where("n_shingles > 0").groupBy("set_id").agg(F.min("row_key").alias("member_key"))
                         .join(blocks, "set_id"))
    texts = docs.select(_row_key().alias("member_key"), "text").join(_small(wanted), "member_key")

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["set_id", "block"]].assign(shingles=[s.tobytes() for s in shingle_sets(batch["text"].tolist())])

    return compare_groups(texts.mapInPandas(to_sets, "set_id long, block long, shingles binary"),
                          blocks.groupBy("block").agg(F.count("*").alias("members")), "block", "set_id",
                          _link_rows, "a long, b long")


def _link_rows(rows: pd.DataFrame, split: int | None) -> pd.DataFrame:
    ids = rows["set_id"].to_numpy()
    # A repeated row brings its set twice; both copies are linked like any equal sets.
    links = linked_sets([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], PERCENT, split)
    return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")


def _group_rows(docs: DataFrame) -> DataFrame:
    """``row_key, doc_id, n_shingles, set_id, joined_id`` for every row; linked rows with a
    shingle share their ``joined_id``."""
    prints = cut_lineage(fingerprint_sets(docs))
    links = _join_blocks(docs, prints, _blocks(prints))
    joined = connected_components(links).toDF("set_id", "joined_id")
    return prints.drop("bands").join(joined, "set_id", "left").withColumn(
        "joined_id", F.coalesce("joined_id", "set_id"))


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` -> ``row_key, doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id reachable over links, the row's own included. Equal
    sets are linked. Null texts and texts without a word have no shingle and no link; a row
    with a null id takes the smallest other id of its component. Other columns are ignored.
    """
    grouped = _group_rows(docs)
    full = grouped.where("n_shingles > 0")
    least = full.groupBy("joined_id").agg(F.min("doc_id").alias("component_id"))
    return (full.join(least, "joined_id").select("row_key", "doc_id", "n_shingles", "component_id")
            .unionByName(grouped.where("n_shingles = 0").select(
                "row_key", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of linked ones: that of the smallest id, null ids
    last. Where several texts share this id, the row key decides. Of rows that repeat an id
    and text one stays."""
    rows = cut_lineage(_group_rows(docs).select("row_key", "doc_id", "n_shingles", "joined_id"))
    full = rows.where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = full.groupBy("joined_id").agg(F.min(order)["row_key"].alias("kept_key"))
    dropped = full.join(first, "joined_id").where("row_key <> kept_key").select("row_key").distinct()
    repeated = rows.groupBy("row_key").count().where("count > 1").select("row_key")
    # The row travels as one column, whatever its own columns are called.
    keyed = docs.select(_row_key().alias("row_key"), F.struct(*docs.columns).alias("row")).join(_small(dropped), "row_key", "left_anti")
    if repeated.isEmpty():
        return keyed.select("row.*")
    repeated = _small(repeated)
    return keyed.join(repeated, "row_key", "left_anti").unionByName(
        keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def run_shingle_join(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-equal documents, one row per document."""
    return link_documents(read_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")
