"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the mean embedding of its hashed words and of its runs of two, three and four bytes. The
embeddings and the softmax are trained together by stochastic gradient descent. The confidence is
calibrated by a temperature, fitted on rows that the descent did not see, and predictions
below a fixed confidence are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.features import Vectors, collect_vectors, labelled_sample, scores
from tripflow.llm.text import byte_ngrams, hashed_words, row_sums, slices
from tripflow.session import ship_package
from tripflow.sources.tables import read_table

BITS = 15
DIMENSIONS = 16
UNKNOWN = "und"
MIN_CONFIDENCE = 0.5
SAMPLE_PER_LANGUAGE = 500

_LETTER = re.compile(r"[^\W\d_]")   # fractions and raised digits too
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """Known languages, and for each the weight of every feature bucket.

    The weights are the embeddings already multiplied with the softmax layer.
    """

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0


def _blocks(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    data = _LOWER[data]
    return [hashed_words(data, offsets), *(byte_ngrams(data, offsets, size) for size in (2, 3, 4))]


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _means(table: np.ndarray, part: Vectors) -> np.ndarray:
    return np.stack([row_sums(table[part.buckets, k] * part.values, part.counts) for k in range(table.shape[1])], axis=1)


def _descend(vectors: Vectors, target: np.ndarray, epochs: int = 8, batch: int = 32) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    layer, offset = rng.normal(0, 0.1, (DIMENSIONS, target.shape[1])), np.zeros(target.shape[1])
    for epoch in range(epochs):
        rate, order = 8.0 * (1 - epoch / epochs), rng.permutation(len(target))
        for rows in np.split(order, range(batch, len(order), batch)):
            part = vectors.take(rows)
            mean = _means(embedding, part)
            error = (_softmax(mean @ layer + offset) - target[rows]) / len(rows)
            back = np.repeat(error @ layer.T, part.counts, axis=0) * part.values[:, None]
            layer -= rate * 0.1 * (mean.T @ error)
            offset -= rate * 0.01 * error.sum(axis=0)
            keys, at = np.unique(part.buckets, return_inverse=True)
            for k in range(DIMENSIONS):
                embedding[keys, k] -= rate * 10 * np.bincount(at, back[:, k], len(keys))
    return embedding @ layer, offset


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the values of ``lang`` from ``text``, from about ``per_language`` rows of each value.

    Rows without a text or a language are left out.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", "text", F.col("lang").alias("_lang"))
                             .where("text is not null"), "_lang", per_language)
    vectors = collect_vectors(sample, "_lang", _blocks, BITS)
    languages = sorted(set(vectors.labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    target = (vectors.labels[:, None] == np.array(languages, dtype=object)).astype(float)
    held = np.arange(len(target)) % 5 == 0
    if held.all():
        held[:] = False
    weights, offsets = _descend(vectors.take(np.flatnonzero(~held)), target[~held])
    temperature = 1.0
    if held.any():
        logits = _means(weights, vectors.take(np.flatnonzero(held))) + offsets
        temperature = min(np.geomspace(0.2, 5, 41), key=lambda t: -np.log(
            np.maximum((_softmax(logits / t) * target[held]).sum(axis=1), 1e-9)).sum())
    return LanguageModel(languages, weights.astype(np.float32), offsets, float(temperature))


def _predict(model: LanguageModel, texts: list[str | None], data: np.ndarray,
             offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    lettered = np.array([any(x[0].isalpha() for x in _LETTER.finditer(text or "")) for text in texts])
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    blocks = _blocks(data, offsets)
    logits = np.stack([scores(model.weights[:, k], blocks) for k in range(len(model.languages))], axis=1)
    chance = _softmax((logits + model.offsets) / model.temperature)
    best = chance.argmax(axis=1)
    return ([model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)],
            np.where(lettered, chance.max(axis=1), 0.0))


def identify_language(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Language and confidence of every text.

    Reads ``doc_id`` and ``text``; other columns are ignored, and repeated rows are judged alike. A text that is missing
    or has no letter is ``und`` with a score of 0. Returns ``doc_id``, ``lang_pred``, ``score`` and
    ``accepted`` (whether the score reaches ``min_confidence``).
    """
    ship_package(docs.sparkSession)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                texts = batch.column("text").slice(first, last - first).to_pylist()
                found, score = _predict(model, texts, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(found, pa.string()),
                     pa.array(score), pa.array(score >= min_confidence)],
                    names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, accepted boolean")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Only the documents whose language is recognised, with all their columns."""
    ship_package(docs.sparkSession)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                score = _predict(model, part.column("text").to_pylist(), data, offsets)[1]
                yield part.filter(pa.array(score >= min_confidence))

    return docs.mapInArrow(known, docs.schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: those whose id hashes to one of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents table, learned from three quarters of it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(4, 2)))
    return identify_language(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")
