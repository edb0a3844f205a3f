"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where. Each sentence gets a logistic score from
its words; a document is toxic unless all its sentences are clean (noisy-or). Training on
document labels alone thus finds the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import id_remainder, sample_rows
from lodestream.plans.tables import read_table

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
# Sentences with a lower score than this do not count towards their document's.
LEAST_EVIDENCE = 0.1


def lower_letters(text: str) -> str:
    """The text in lower case, letter by letter, so that every place in it stays where it is."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def features(sentence: str) -> set[str]:
    """The words of a lower-cased sentence and their first four and five letters: a stem
    is known under endings that training never saw."""
    words = set(WORD.findall(sentence))
    return words.union([w[:4] + "*" for w in words], [w[:5] + "*" for w in words])


@dataclass
class SentenceModel:
    """Weights of the words that matter and the bias of every sentence."""

    weights: dict[str, float]
    bias: float

    def document(self, text: str, locate: bool = False) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or score of a text and, if asked, its sentences scored 0.5 or more."""
        clean, found = 0.0, []
        get = self.weights.get
        scores: dict[str, float] = {}
        for sentence in SENTENCE.finditer(lower_letters(text)):
            score = scores.get(sentence[0])
            if score is None:
                known = [w for w in map(get, features(sentence[0])) if w is not None]
                score = scores[sentence[0]] = float(1 / (1 + np.exp(-self.bias - sum(known)))) if known else 0.0
                # A sentence says nothing new when repeated, and nothing at all below this
                # score: otherwise any long text would turn toxic by its length.
                if score >= LEAST_EVIDENCE:
                    clean += np.log1p(-min(score, 1 - 1e-12))
            if locate and score >= 0.5:
                found.append((sentence.start(), sentence.end(), score))
        return float(-np.expm1(clean)), found


def train_sentences(texts: list[str], labels: list[int], *, min_docs: int = 5, steps: int = 250,
                    penalty: float = 2e-2, keep_above: float = 0.05) -> SentenceModel:
    """Maximise the likelihood of the document labels under the noisy-or.

    Left out are features of fewer than ``min_docs`` documents, those that are hardly more
    frequent in toxic documents than elsewhere, and weights under ``keep_above``.
    """
    # Features are counted and then made anew, as all of them at once would fill the memory.
    def of_document(text: str) -> set[str]:
        return set().union(*map(features, SENTENCE.findall(text.lower())))

    toxic = Counter(w for t, label in zip(texts, labels, strict=True) if label for w in of_document(t))
    seen = Counter(toxic)
    for text, label in zip(texts, labels, strict=True):
        if not label:
            seen.update(w for w in of_document(text) if w in toxic)
    usual = 1.5 * sum(labels) / len(labels)
    vocabulary = {w: i for i, w in enumerate(sorted(
        w for w, n in toxic.items() if seen[w] >= min_docs and n > usual * seen[w]))}
    words, sentence_of, doc_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text.lower()) or [""]:
            ids = [vocabulary[w] for w in features(sentence) if w in vocabulary]
            words += ids
            sentence_of += [len(doc_of)] * len(ids)
            doc_of.append(d)
    words, sentence_of, doc_of = (np.array(x, dtype=np.int64) for x in (words, sentence_of, doc_of))
    y = np.array(labels, dtype=float)
    prior = min(max(y.mean(), 1e-3), 1 - 1e-3)
    params = np.zeros(len(vocabulary) + 1)
    params[-1] = np.log(prior / 10 / max(1.0, len(doc_of) / len(y)))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        z = params[-1] + np.bincount(sentence_of, params[words], minlength=len(doc_of))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(doc_of, np.logaddexp(0, z), minlength=len(y)))
        # d loss / d z: p for a clean document, -p * clean / (1 - clean) for a toxic one.
        slope = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[doc_of] * p / len(y)
        grad = np.append(np.bincount(words, slope[sentence_of], minlength=len(vocabulary)), slope.sum())
        grad[:-1] += penalty / len(y) ** 0.5 * np.sign(params[:-1])
        first += 0.1 * (grad - first)
        second += 0.01 * (grad * grad - second)
        params -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = {w: float(params[i]) for w, i in vocabulary.items() if abs(params[i]) >= keep_above}
    return SentenceModel(weights, float(params[-1]))


def fit_toxicity_model(labelled: DataFrame, *, max_docs: int = 8000, max_chars: int = 20_000) -> SentenceModel:
    """Train on a fixed sample of at most about ``max_docs`` rows (doc_id, text, toxic) of up
    to ``max_chars`` characters. Without a labelled row every text scores near 0."""
    usable = labelled.where(F.col("toxic").isin(0, 1) & (F.length("text") <= max_chars))
    total = labelled.where("toxic IS NOT NULL").count()
    rows = sample_rows(usable, max_docs / max(total, 1), "toxicity").select(
        "doc_id", "text", "toxic").limit(2 * max_docs).collect()
    if not rows:
        return SentenceModel({}, -20.0)
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"]))
    return train_sentences([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, score, spans`` for every row, whole texts.

    ``spans`` locates the sentences with a score of 0.5 or more (start, end, score; code
    points). Null and empty texts score 0 without spans. Repeated rows are scored one by
    one; other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.document(t, locate=True) if t else (0.0, []) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [min(max(s, 0.0), 1.0) for s, _ in found],
                                "spans": [[{"start": a, "end": b, "score": p} for a, b, p in x] for _, x in found]})

    # As text, ids stay exact in pandas when one is null.
    return docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        score, "doc_id string, score double, spans array<struct<start:int,end:int,score:double>>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    labels = labels.where(id_remainder("doc_id", 5) != 0)
    model = fit_toxicity_model(_labelled_texts(docs, labels))
    return score_toxicity(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int = 8000) -> DataFrame:
    """Texts of a share of the labelled documents that is sure to hold ``max_docs`` of them,
    so that the join moves a bounded amount of text."""
    share = 1.5 * max_docs / max(labels.count(), 1)
    return sample_rows(docs, share, "toxicity").select("doc_id", "text").join(
        sample_rows(labels, share, "toxicity"), "doc_id")
