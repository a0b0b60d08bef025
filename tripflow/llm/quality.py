"""Quality rules: fixed text statistics, then a calibrated classifier over hashed n-grams.

The classifier is a logistic regression over hashed words, word pairs and runs of three and
four bytes. It learns from labelled rows, and its margins are calibrated into probabilities on
labelled rows that it did not see. Texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.features import Vectors, collect_vectors, labelled_sample, scores
from tripflow.llm.text import BASE, byte_ngrams, hashed_words, mix, row_sums, slices, word_shingles
from tripflow.session import ship_package
from tripflow.sources.tables import read_table

BITS = 18
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = 0.5
SAMPLE_PER_LABEL = 1000
#: Whole documents pass through the filter, so it takes less text at a time.
FILTER_BYTES = 1 << 18
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class QualityModel:
    """Weights by feature bucket, and the line that turns a margin into log odds.

    Without labelled rows of both kinds there are no weights, and only the fixed rules judge.
    """

    weights: np.ndarray | None
    slope: float = 1.0
    offset: float = 0.0


def _blocks(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    words = hashed_words(data, offsets)
    return [words, word_shingles(*words, 2), byte_ngrams(data, offsets, 3), byte_ngrams(data, offsets, 4)]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of each row, and whether they fail the fixed rules."""
    hashes, counts = hashed_words(data, offsets, fold=False)
    starts_character = (data & 0xC0) != 0x80
    lengths = np.diff(offsets)
    symbol = np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))
    blank = np.isin(data, np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
    repeated_lines = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        lines = [x for x in data[start:end].tobytes().split(b"\n") if x.strip()]
        repeated_lines.append(len(lines) - len(set(lines)))
    ends = np.repeat(np.cumsum(counts), counts)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    at = np.flatnonzero(np.arange(len(hashes)) + 3 <= ends)
    windows = mix(hashes[at] + mix(hashes[at + 1] + mix(hashes[at + 2] + rows[at] * BASE)))
    _, which, found = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), dtype=bool)
    for step in range(3):
        covered[at[found[which] > 1] + step] = True
    out = {"n_words": counts, "word_chars": row_sums(starts_character & ~blank, lengths),
           "n_symbols": row_sums(symbol, lengths), "n_dup_lines": np.array(repeated_lines),
           "n_repeat_words": row_sums(covered, counts)}
    out = {name: values.astype(np.int64) for name, values in out.items()}
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]))
    return out


def _descend(vectors: Vectors, good: np.ndarray, epochs: int = 6, batch: int = 32) -> np.ndarray:
    """Logistic regression by stochastic gradient descent with a step of its own for each bucket."""
    rng, weights = np.random.default_rng(0), np.zeros(1 << BITS)
    seen = np.full(1 << BITS, 1e-8)
    balance = np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    for _ in range(epochs):
        order = rng.permutation(len(good))
        for rows in np.split(order, range(batch, len(order), batch)):
            part = vectors.take(rows)
            margin = row_sums(weights[part.buckets] * part.values, part.counts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good[rows]) * balance[rows] / len(rows)
            keys, at = np.unique(part.buckets, return_inverse=True)
            slope = np.bincount(at, part.values * np.repeat(error, part.counts), len(keys)) + 1e-7 * weights[keys]
            seen[keys] += slope ** 2
            weights[keys] -= 0.5 * slope / np.sqrt(seen[keys])
    return weights


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit log odds = slope * margin + offset by Newton's method, with softened targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, line = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, inputs.T @ (chance - target) + 1e-3 * line)
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn good (1) from bad (0) texts, from at most about ``per_label`` labelled rows of each.

    Texts that the fixed rules reject teach nothing, as the classifier never judges them.
    Rows with a missing id, text or label are left out.
    """
    ship_package(docs.sparkSession)
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    sample = labelled_sample(docs.select("doc_id", "text").join(known, "doc_id"), "_quality", per_label)
    vectors = collect_vectors(sample, "_quality", _blocks, BITS, _passes_rules)
    good = vectors.labels == "1"
    held = np.arange(len(good)) % 4 == 0
    if not (good[held].any() and good[~held].any() and (~good[held]).any() and (~good[~held]).any()):
        return QualityModel(None)
    weights = _descend(vectors.take(np.flatnonzero(~held)), good[~held])
    rest = vectors.take(np.flatnonzero(held))
    margin = row_sums(weights[rest.buckets] * rest.values, rest.counts)
    return QualityModel(weights.astype(np.float32), *_calibrate(margin, good[held]))


def _passes_rules(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ~text_statistics(data, offsets)["base_failed"]


def _judge(model: QualityModel, threshold: float, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    out = text_statistics(data, offsets)
    out["probability"] = np.ones(len(offsets) - 1)
    if model.weights is not None:
        odds = model.slope * scores(model.weights, _blocks(data, offsets)) + model.offset
        out["probability"] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    out["kept"] = ~out["base_failed"] & (out["probability"] >= threshold)
    return out


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Statistics and verdict of every text.

    Reads ``doc_id`` and ``text``; other columns are ignored, and repeated rows are judged alike. A missing
    or empty text has no words and fails the fixed rules. Returns ``doc_id``, the statistics,
    ``base_failed``, ``kept`` and ``probability`` (that the text is good).
    """
    ship_package(docs.sparkSession)
    names = [*STATISTICS, "base_failed", "kept", "probability"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                found = _judge(model, threshold, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *(pa.array(found[x]) for x in names)],
                    names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{x} long" for x in STATISTICS)
        + ", base_failed boolean, kept boolean, probability double")


def drop_low_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Only the documents that the rules keep, with all their columns."""
    ship_package(docs.sparkSession)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text"), FILTER_BYTES):
                yield batch.slice(first, last - first).filter(pa.array(_judge(model, threshold, data, offsets)["kept"]))

    return docs.mapInArrow(good, docs.schema)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdicts of the documents table, learned from the labels table."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))
