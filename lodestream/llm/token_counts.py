"""Exact token counts of every prefix of a text.

For byte-level BPE the last token of each prefix is unique: the longest one that may follow
the last token of what stands before it. One pass over a piece thus yields the count at every
position, and truncation and budget questions are answered without encoding again.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.pieces import PIECES, sure_units, tokenizer_file
from lodestream.plans.tables import read_table

MAX_CACHED = 250_000
WHITE = regex.compile(r"\s")
# Pieces of fewer characters are remembered.
SHORT = 40
CONTRACTIONS = ("'re", "'ve", "'ll")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable,
    else the next free one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts by dynamic programming over the vocabulary of a ``.json`` tokenizer."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letter = byte_letters()
        raw = lambda token: bytes(letter[c] for c in token)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self._vocabulary = {raw(t) for t in spec["model"]["vocab"] if t not in self.specials}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._merges = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self._halves = {a + b: (a, b) for a, b in self._merges}
        self._longest = max(map(len, self._vocabulary))
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._whole: dict[bytes, bool] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._prefixes: dict[bytes, tuple[int, bytes]] = {}
        self._pieces: dict[str, int] = {}
        self._units: dict[str, int] = {}

    def _merged(self, raw: bytes) -> list[bytes]:
        parts = [raw[i:i + 1] for i in range(len(raw))]
        never, rank = len(self._merges), self._merges.get
        while len(parts) > 1:
            best = min(rank(pair, never) for pair in zip(parts, parts[1:], strict=False))
            if best == never:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and rank((parts[i], parts[i + 1]), never) == best:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token (0: left, 1: right) while it is merged,
        each with the rank of the merge that takes it up."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, part = [(token, len(self._merges))], token
            while part in self._halves:
                halves = self._halves[part]
                part = halves[side]
                edge.append((part, self._merges[halves]))
            self._edges[token, side] = edge
        return edge

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """True if both tokens come out again when their bytes are merged together: no two
        parts that meet at the border merge before either is taken up by its own token."""
        whole = self._whole.get(right)
        if whole is None:
            whole = self._whole[right] = self._merged(right) == [right]
        if not whole or not left:
            return whole
        apart = self._pairs.get((left, right))
        if apart is None:
            if len(self._pairs) > MAX_CACHED:
                self._pairs.clear()
            apart = self._pairs[left, right] = self._stay_apart(left, right)
        return apart

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        rank = self._merges.get
        for a, a_taken in self._edge(left, 1):
            for b, b_taken in self._edge(right, 0):
                met = rank((a, b))
                if met is not None and met < a_taken and met <= b_taken:
                    return False
        return True

    def _state(self, raw: bytes) -> tuple[int, bytes]:
        """Tokens of a short prefix of a piece, and the last one. Words share their beginnings,
        so most of what it asks for is known."""
        state = self._prefixes.get(raw)
        if state is None:
            for start in range(len(raw)):
                token = raw[start:]
                if token in self._vocabulary:
                    count, last = self._state(raw[:start]) if start else (0, b"")
                    if self._may_follow(last, token):
                        state = self._prefixes[raw] = count + 1, token
                        break
        return state

    def piece_counts(self, raw: bytes) -> list[int]:
        """Tokens of ``raw[:i]`` for every i, ``raw`` being (part of) one piece."""
        counts, last = [0], [b""]
        for end in range(1, len(raw) + 1):
            for start in range(max(0, end - self._longest), end):
                token = raw[start:end]
                if token in self._vocabulary and self._may_follow(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def _piece_total(self, piece: str) -> int:
        total = self._pieces.get(piece)
        if total is None:
            if len(self._pieces) > MAX_CACHED:
                self._pieces.clear()
                self._prefixes.clear()
            if len(piece) < SHORT:
                total = self._pieces[piece] = self._state(piece.encode())[0]
            else:
                total = self.piece_counts(piece.encode())[-1]
        return total

    def _segments(self, text: str) -> Iterator[tuple[str, str]]:
        """Stretches of ordinary text, each with the special string that ends it."""
        while True:
            at, special = min(((text.find(s), s) for s in self.specials if s in text), default=(len(text), ""))
            yield text[:at], special
            if not special:
                return
            text = text[at + len(special):]

    def total(self, text: str) -> int:
        """Tokens of the whole text."""
        if any(s in text for s in self.specials):
            return sum(self._plain_total(t) + bool(special) for t, special in self._segments(text))
        return self._plain_total(text)

    def _plain_total(self, text: str) -> int:
        units = sure_units(text)
        if len(self._units) > MAX_CACHED:
            self._units.clear()
        counts = list(map(self._units.get, units))
        for i, count in enumerate(counts):
            if count is None:
                counts[i] = sum(map(self._piece_total, PIECES.findall(units[i])))
                if len(units[i]) < SHORT:
                    self._units[units[i]] = counts[i]
        return sum(counts)

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for every i from 0 to its length."""
        out, base = [0], 0
        for plain, special in self._segments(text):
            # A special string counts as ordinary text until its last character is there.
            seen = self._plain_prefixes(plain + special[:-1])
            out += [base + n for n in seen[1:]]
            base += seen[len(plain)]
            if special:
                base += 1
                out.append(base)
        return np.array(out, dtype=np.int32)

    def _plain_prefixes(self, text: str) -> list[int]:
        out, base, run, before_run = [0], 0, "", 0
        for piece in PIECES.findall(text):
            counts = self.piece_counts(piece.encode())
            at = 0
            for i, char in enumerate(piece):
                at += len(char.encode())
                if WHITE.match(char):
                    # White space at the end of a prefix is one piece, however it is cut later.
                    if not run:
                        before_run = out[-1]
                    run += char
                    out.append(before_run + self._piece_total(run))
                    continue
                run = ""
                cut = piece in CONTRACTIONS and i == 1
                out.append(base + (2 if cut else counts[at]))
            base += counts[-1]
        return out


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per file and Python worker."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, *, with_prefixes: bool = False) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, n_bytes, n_tokens`` for every row, whole texts.

    With ``with_prefixes`` also ``prefix_tokens``, the count at every code point from 0 to the
    end, for ``tokens_before`` and ``longest_prefix``. Null and empty texts have 0 tokens.
    Special strings inside a text count as one token each. Repeated rows are counted one by
    one; other columns are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = counter(tokenizer)
        for batch in batches:
            out = batch[["doc_id", "n_bytes"]].copy()
            if with_prefixes:
                out["prefix_tokens"] = [own.prefixes(t) for t in batch["text"]]
                out["n_tokens"] = [int(c[-1]) for c in out["prefix_tokens"]]
            else:
                out["n_tokens"] = [own.total(t) for t in batch["text"]]
            yield out

    text = F.coalesce("text", F.lit(""))
    # As text, ids stay exact in pandas when one is null.
    schema = "doc_id string, n_bytes long, n_tokens long" + ", prefix_tokens array<int>" * with_prefixes
    return docs.select(F.col("doc_id").cast("long").cast("string"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes")).mapInPandas(count, schema).withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def tokens_before(prefix_tokens: Column, n_chars: int) -> Column:
    """Tokens of the text truncated to ``n_chars`` code points."""
    return F.element_at(prefix_tokens, F.least(F.size(prefix_tokens), F.lit(n_chars + 1)))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Most code points whose text takes at most ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i)))


def run_token_counts(spark: SparkSession, tables: str, *, limit: int = 1024) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens."""
    docs = read_table(spark, tables, "documents")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > limit)
