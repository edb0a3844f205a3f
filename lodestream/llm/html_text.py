"""Main text of web pages by wrapper induction.

Pages of one host share a wrapper. Their element trees are aligned with a reference page of
the host; a slot that holds the same text on nearly all pages belongs to the wrapper, what
varies is content. Runs of equal elements are one node of the tree, so pages of any length
are aligned. Menus, adverts, forms and the like are known by their elements and names,
and what stands in an article element is always content.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from hashlib import md5

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import cut_lineage
from lodestream.llm.page_tree import Block, Tree, match_trees, read_page
from lodestream.plans.tables import read_table

# A slot is part of the wrapper if this share of at least so many pages has its text.
WRAPPER_SHARE, WRAPPER_PAGES = 0.8, 5
# A table of trees and wrappers up to this many characters is sent to all executors.
MAX_BROADCAST_CHARS = 100_000_000
# Rows that a task hands on at once.
CHUNK_ROWS = 50_000


def host_of(url: Column) -> Column:
    """Host name in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _small(df: DataFrame, chars: Column) -> DataFrame:
    total = df.agg(F.sum(chars)).first()[0] or 0
    return F.broadcast(df) if total <= MAX_BROADCAST_CHARS else df.hint("merge")


@functools.lru_cache(maxsize=200)
def _to_tree(text: str) -> Tree:
    known: dict[Tree, Tree] = {}

    def build(node: list) -> Tree:
        tree = (node[0], tuple(map(build, node[1])))
        return known.setdefault(tree, tree)

    return build(json.loads(text))


def _slots(blocks: list[Block], tree: Tree, reference: Tree) -> Iterator[tuple[Block, set[str]]]:
    """Each block outside of articles with its slots in the reference page, text included: one
    counted from the first of equal elements, one from the last."""
    first, last = dict(match_trees(tree, reference)), dict(match_trees(tree, reference, True))
    for block in blocks:
        if not block.in_article:
            places = {(first.get(block.node), block.from_first), (last.get(block.node), block.from_last)}
            text = md5(block.text.encode()).hexdigest()
            yield block, {f"{node}:{run}:{text}" for node, run in places if node is not None}


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` -> ``tree`` of its reference page and ``slots`` (slot and text) that make up
    the wrapper. Only text outside of article elements takes part."""
    def shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = ((host, *read_page(source)) for host, source in zip(batch["host"], batch["html"], strict=True))
            yield pd.DataFrame([(host, json.dumps(tree)) for host, blocks, tree in read
                                if not all(b.in_article for b in blocks)], columns=["host", "tree"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for host, source, reference in zip(batch["host"], batch["html"], batch["tree"], strict=True):
                found = _slots(*read_page(source), _to_tree(reference))
                rows += [(host, slot) for slot in set().union(*(slots for _, slots in found))]
                if len(rows) >= CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=["host", "slot"])
                    rows = []
        yield pd.DataFrame(rows, columns=["host", "slot"])

    filled = pages.where("html IS NOT NULL").select("host", "html")
    totals = pages.groupBy("host").agg(F.count("*").alias("total")).where(F.col("total") >= WRAPPER_PAGES)
    references = cut_lineage(
        filled.mapInPandas(shapes, "host string, tree string").groupBy("host", "tree").agg(F.count("*").alias("uses"))
        .groupBy("host").agg(F.max_by("tree", F.struct("uses", "tree")).alias("tree")).join(totals, "host"))
    slots = (filled.join(_small(references.select("host", "tree"), F.length("tree")), "host")
             .mapInPandas(align, "host string, slot string").groupBy("host", "slot").agg(F.count("*").alias("pages"))
             .join(references, "host").where(F.col("pages") >= WRAPPER_SHARE * F.col("total")))
    return slots.groupBy("host").agg(F.first("tree").alias("tree"), F.collect_set("slot").alias("slots"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` -> ``page_id, url, text`` for every row, from the whole page.

    Blocks stand in page order, one a line, with character references decoded and white space
    made single blanks. Null and empty pages, and pages without an article, give an empty
    text. Pages without a host share one wrapper. Repeated rows are extracted one by one;
    other columns are ignored.
    """
    # As text, ids stay exact in pandas when one is null.
    own = pages.select(F.col("page_id").cast("long").cast("string"), "url", "html", host_of(F.col("url")).alias("host"))
    wrappers = cut_lineage(induce_wrappers(own))
    wrappers = _small(wrappers, F.length("tree") + F.length(F.array_join("slots", "")))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source, tree, slots in zip(batch["html"], batch["tree"], batch["slots"], strict=True):
                blocks, shape = read_page(source or "")
                if tree is not None:
                    constant = set(slots)
                    wrapper = {id(b) for b, found in _slots(blocks, shape, _to_tree(tree)) if found & constant}
                    blocks = [b for b in blocks if id(b) not in wrapper]
                out.append("\n".join(b.text for b in blocks))
            yield batch[["page_id", "url"]].assign(text=out)

    return own.join(wrappers, "host", "left").select("page_id", "url", "html", "tree", "slots").mapInPandas(
        extract, "page_id string, url string, text string").withColumn("page_id", F.col("page_id").cast("long"))


def run_html_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))
