"""Language identification with a byte convolutional network.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows; the highest
response of each filter goes through a softmax layer. The network is trained in numpy on a
bounded sample of labelled text and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import id_remainder, release_memory
from lodestream.plans.tables import read_table

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
# Characters of a labelled text that training sees.
SAMPLE_CHARS = 1024
# ASCII capitals count as small letters, digits and controls as blanks.
FOLD = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 32 or 48 <= b <= 57 else b
                 for b in range(256)], dtype=np.uint8)


@dataclass
class ByteConvNet:
    """Filters (per width: offset x byte x filter), their biases and the softmax layer."""

    labels: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    window: int

    def pooled(self, bytes_: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of every filter in each window, and where it was."""
        best, where = [], []
        for filters in self.filters:
            response = self._responses(filters, bytes_)
            at = response.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0, :])
        return np.concatenate(best, axis=1), where

    @staticmethod
    def _responses(filters: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        span = bytes_.shape[1] - len(filters) + 1
        total = filters[0].take(bytes_[:, :span], axis=0)
        for offset in range(1, len(filters)):
            total += filters[offset].take(bytes_[:, offset:offset + span], axis=0)
        return total

    def logits(self, bytes_: np.ndarray) -> np.ndarray:
        best = [self._responses(f, bytes_).max(axis=1) for f in self.filters]
        return np.maximum(np.concatenate(best, axis=1), 0) @ self.dense + self.bias


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: str, size: int) -> np.ndarray:
    """All bytes of ``text`` as rows of ``size`` bytes, the last one padded with blanks."""
    raw = FOLD[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    rows = max(1, -(-len(raw) // size))
    out = np.full(rows * size, 32, dtype=np.uint8)
    out[:len(raw)] = raw
    return out.reshape(rows, size)


def train_network(texts: list[str], langs: list[str], *, window: int = 256, filters: int = 16,
                  epochs: int = 12, per_text: int = 2, seed: int = 7) -> ByteConvNet:
    """Fit the network to labelled texts with Adam; each gives up to ``per_text`` windows."""
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    rows, targets = [], []
    for text, lang in zip(texts, langs, strict=True):
        cut = cut_windows(text, window)
        for i in rng.permutation(len(cut))[:per_text]:
            rows.append(cut[i])
            targets.append(labels.index(lang))
    x, y = np.stack(rows), np.array(targets)
    # Rare languages weigh as much as common ones.
    weight = (len(y) / len(labels) / np.bincount(y, minlength=len(labels)))[y].astype(np.float32)
    width = filters * len(WIDTHS)
    net = ByteConvNet(labels, [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.2, (width, len(labels))).astype(np.float32),
                      np.zeros(len(labels), np.float32), window)
    params = [*net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        rate = 0.01 if epoch < epochs * 2 // 3 else 0.003
        for start in range(0, len(order), 64):
            pick = order[start:start + 64]
            best, where = net.pooled(x[pick])
            hidden = np.maximum(best, 0)
            error = _softmax(hidden @ net.dense + net.bias)
            error[np.arange(len(pick)), y[pick]] -= 1
            error *= weight[pick, None] / len(pick)
            back = (error @ net.dense.T) * (best > 0)
            grads = []
            for i, w in enumerate(WIDTHS):
                grad = np.zeros_like(net.filters[i])
                part = back[:, i * filters:(i + 1) * filters]
                for offset in range(w):
                    seen = np.take_along_axis(x[pick], where[i] + offset, axis=1)
                    np.add.at(grad[offset], (seen, np.arange(filters)[None, :]), part)
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def fit_language_model(labelled: DataFrame, *, max_docs: int = 4000) -> ByteConvNet | None:
    """Train on at most about ``max_docs`` rows of ``labelled`` (doc_id, text, lang), spread
    evenly over its languages. Without any labelled text there is no model (None)."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not counts:
        return None
    each = max(1, max_docs // len(counts))
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, each / n))])
    slot = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # Only a stretch from anywhere in the text is fetched: training takes a few windows of each.
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = (usable.where(slot <= share[F.col("lang")])
            .select("doc_id", "lang", F.substr("text", start, F.lit(SAMPLE_CHARS)).alias("text")).limit(2 * max_docs).collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"]))
    return train_network([r["text"] for r in rows], [r["lang"] for r in rows])


def language_of(model: ByteConvNet | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` for the column ``text``."""
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, letters in batches:
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model is not None:
                for i, share in _vote(model, texts, letters):
                    langs[i], scores[i] = model.labels[int(share.argmax())], min(1.0, float(share.max()))
            yield pd.DataFrame({"lang_pred": langs, "score": scores})
            release_memory()

    # Declared non-deterministic so that a filter on the result doesn't score texts twice.
    scored = F.pandas_udf(score, "lang_pred string, score double").asNondeterministic()
    return scored("text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))


def _vote(model: ByteConvNet, texts: pd.Series, letters: pd.Series, batch: int = 64) -> Iterator[tuple[int, np.ndarray]]:
    """Class shares of every text that has letters, from the mean logits of its windows."""
    rows = np.flatnonzero(letters.to_numpy(dtype=bool))
    sums, counts = np.zeros((len(texts), len(model.labels))), np.ones(len(texts))
    held: list[np.ndarray] = []
    owners: list[int] = []
    for i in rows:
        windows = cut_windows(texts.iloc[i], model.window)
        counts[i] = len(windows)
        for start in range(0, len(windows), batch):
            held.append(windows[start:start + batch])
            owners += [i] * len(held[-1])
            if len(owners) >= batch:
                np.add.at(sums, owners, model.logits(np.concatenate(held)))
                held, owners = [], []
    if owners:
        np.add.at(sums, owners, model.logits(np.concatenate(held)))
    shares = _softmax(sums / counts[:, None])
    yield from ((i, shares[i]) for i in rows)


def predict_language(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, lang_pred, score`` for every row.

    The windows of the whole text vote with their mean logits; ``score`` is the probability
    of the winner. A null text, a text without a letter (empty ones too), and every text when
    there is no model get ``und`` and score 0. Repeated rows and ids are scored row by row;
    other columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", language_of(model).alias("found")).select("doc_id", "found.*")


def keep_known_languages(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """The rows of ``docs`` whose language is found, with their own columns; a null ``lang``
    is filled in. Texts without a letter go. Without a model all others stay as they are."""
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", "found.lang_pred")
    return (docs.select("text", F.struct(*docs.columns).alias("row"))
            .select("row", language_of(model).alias("found"))
            .where(F.col("found.lang_pred") != UNDETERMINED)
            .select(*[lang.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]))


def run_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables, "documents")
    model = fit_language_model(docs.where(id_remainder("doc_id", 4) != 2))
    return predict_language(docs, model).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
