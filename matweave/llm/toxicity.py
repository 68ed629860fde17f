"""Toxicity scores from positive and unlabelled texts.

Only confirmed toxic texts carry a label; the others are unlabelled and hold some
toxic ones too.  The non-negative risk estimator takes the toxic share of the
unlabelled loss out, by the class prior, and turns back when what is left would
fall below zero, which keeps the classifier from learning the positives by heart.
The classifier is linear over the words that tell both samples apart best.  It
is fitted on samples of a fixed size and scores every text on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matweave.llm.common import small_batches, stored, texts_of
from matweave.llm.hashing import byte_codes, word_hashes

#: Words are runs of letters, digits and bytes beyond ASCII; A-Z count as a-z.
CODES = byte_codes(bytes(x for x in range(128) if not chr(x).isalnum()), lower=True)
#: Besides whole words, their first bytes in these lengths are features: stems of insults take many endings.
STEMS = (5, 6, 7, 8)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems of all texts, and the number of the text that has each."""
    hashes, counts = word_hashes(texts, CODES, STEMS)
    owners = np.tile(np.repeat(np.arange(len(texts)), counts), len(hashes))
    return hashes.ravel(), owners


@dataclass
class Classifier:
    """Weights of words (by ascending hash) and the weight that every text has."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a word counts by the logarithm of its number."""
        hashes, owners = _features(texts)
        sums = np.full(len(texts), self.bias)
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = np.flatnonzero(self.words[at] == hashes)
            pairs, times = np.unique(owners[known] * len(self.words) + at[known], return_counts=True)
            parts = self.weights[pairs % len(self.words)] * np.log1p(times)
            sums += np.bincount(pairs // len(self.words), parts, len(texts))
        return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _train(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03):
    """Minimise the non-negative positive-unlabelled risk under the sigmoid loss; returns weights and bias."""
    toxic, other = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, other))
    w = np.log((toxic.mean(axis=0) + 0.01) / (other.mean(axis=0) + 0.01)) / 2
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) for x in (toxic, other))
        of_toxic, of_other = toxic.T @ (p * (1 - p)) / len(p), other.T @ (u * (1 - u)) / len(u)
        slope = of_other - prior * of_toxic  # of the loss of clean texts
        slope = slope - prior * of_toxic if u.mean() >= prior * p.mean() else -slope
        slope[:-1] += 1e-4 * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return w[:-1].astype(float), float(w[-1])


def fit(
    docs: DataFrame, toxic: DataFrame, prior: float, most: int = 4000, vocabulary: int = 256, text_col: str = "text"
) -> Classifier:
    """Fit a classifier from the documents whose ``doc_id`` is in ``toxic`` and from unlabelled ones.

    ``prior`` is the share of toxic texts among all.  At most ``most`` toxic and
    twice as many unlabelled documents are used, chosen by the hash of their id; the
    driver gets their counts of the ``vocabulary`` most telling words.  Without toxic
    examples every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-3), 0.999)

    def sample(ids: DataFrame, n: int, kind: int) -> DataFrame:
        ids = ids.select("doc_id").where("doc_id is not null").distinct()
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn("kind", F.lit(kind))

    chosen = sample(toxic, most, 1).unionByName(sample(docs, 2 * most, 0))
    texts = docs.select("doc_id", F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.select("kind", "text"), "toxicity_sample")
    sizes = {r["kind"]: r["count"] for r in texts.groupBy("kind").count().collect()}
    of_toxic, of_other = sizes.get(1, 0), sizes.get(0, 0)
    if not of_toxic or not of_other:
        return Classifier(np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior))))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, owners = _features(texts_of(batch, "text"))
            kinds = batch.column("kind").to_numpy()
            words, at = np.unique(words, return_inverse=True)
            pairs = np.unique(at * len(kinds) + owners)  # a text counts once for each of its words
            at, kind = pairs // max(1, len(kinds)), kinds[pairs % max(1, len(kinds))]
            counts = [pa.array(np.bincount(at[kind == k], minlength=len(words))) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *counts], names=["word", "toxic", "other"])

    counts = texts.mapInArrow(seen, "word long, toxic long, other long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    usual = (F.col("other") + 0.5) / (of_other + 1)
    strength = F.abs(F.col("toxic") / of_toxic - usual) / F.sqrt(usual * (1 - usual) / of_toxic)
    best = counts.where(F.col("toxic") >= min(3, of_toxic)).orderBy(strength.desc(), "word").limit(vocabulary)
    vocab = np.sort(np.array([r["word"] for r in best.collect()], np.int64).view(np.uint64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = []
            for text in texts_of(batch, "text"):
                words = _features([text])[0]
                at = np.searchsorted(vocab, words)
                known = at[vocab[np.minimum(at, len(vocab) - 1)] == words] if len(vocab) else at[:0]
                found.append(np.log1p(np.bincount(known, minlength=len(vocab))).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(found, pa.binary())], names=["kind", "row"])

    table = texts.mapInArrow(rows, "kind int, row binary").toArrow()
    kinds = table["kind"].to_numpy()
    values = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(len(kinds), -1)
    return Classifier(vocab, *_train(values[kinds == 1], values[kinds == 0], prior))


def scored(docs: DataFrame, model: Classifier, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with each whole text's score in column ``out``; null texts score like empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield batch.append_column(out, pa.array(model.scores(texts_of(batch, text_col))))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(out, DoubleType())]))


def held_out() -> Column:
    """Whether a document is in the quarter that never trains: crc32 of its id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_labelled(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on the toxic rows of ``labels`` and on unlabelled documents, both outside the held-out quarter.

    The class prior is the toxic share among the labelled rows there.
    """
    known = labels.where(~held_out()).where("doc_id is not null and toxic is not null")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    return fit(docs.where(~held_out()), known.where("toxic = 1"), prior or 0.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """Per document: ``doc_id, held_out, score`` and ``predicted``, 1 from ``limit`` on."""
    found = scored(docs.select("doc_id", "text"), fit_labelled(docs, labels))
    predicted = (F.col("score") >= limit).cast("int").alias("predicted")
    return found.select("doc_id", held_out().alias("held_out"), "score", predicted)
