"""Hashed features of texts, and bounded labelled samples to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import row_sums, slices

#: Text hashed at once. Features take many times the room of their text.
FEATURE_BYTES = 1 << 18

#: Turns the bytes and row offsets of some texts into blocks of (hashes, hashes of each row).
Blocks = Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


@dataclass
class Vectors:
    """Sparse feature vectors: row ``i`` owns the next ``counts[i]`` buckets and values."""

    labels: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        ends = np.cumsum(self.counts)
        at = np.concatenate([np.arange(ends[r] - self.counts[r], ends[r]) for r in rows] or [np.zeros(0, int)])
        return Vectors(self.labels[rows], self.counts[rows], self.buckets[at], self.values[at])


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of doc_id and text."""
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(label).count().collect()
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, size in sizes:
        chosen |= (F.col(label) == F.lit(value)) & (place < int(min(1.0, per_label / size) * (1 << 30)))
    return rows.where(chosen)


def collect_vectors(sample: DataFrame, label: str, blocks: Blocks, bits: int,
                    teaches: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> Vectors:
    """Hash a bounded sample into vectors of 2**bits buckets and bring them to the driver.

    Each block of features counts as a mean, so long and short texts weigh the same. ``teaches`` picks the
    texts to take, given their bytes and row offsets.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text"), FEATURE_BYTES):
                taken = teaches(data, offsets) if teaches else np.ones(last - first, dtype=bool)
                parts = [(np.split(hashes >> np.uint64(64 - bits), np.cumsum(counts)[:-1]))
                         for hashes, counts in blocks(data, offsets)]
                buckets, values = [], []
                for row in compress(zip(*parts), taken):
                    keys = np.concatenate(row)
                    weights = np.concatenate([np.full(len(x), 1 / max(len(x), 1)) for x in row])
                    found, at = np.unique(keys, return_inverse=True)
                    buckets.append(found.astype(np.uint32).tobytes())
                    values.append(np.bincount(at, weights, len(found)).astype(np.float32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, last - first).filter(pa.array(taken)), pa.array(buckets, pa.binary()),
                     pa.array(values, pa.binary())], names=["label", "buckets", "values"])

    rows = (sample.select("text", F.col(label).cast("string").alias("label"))
            .mapInArrow(vectors, "label string, buckets binary, values binary").collect())
    rows.sort(key=lambda r: (r.label, bytes(r.buckets)))
    return Vectors(np.array([r.label for r in rows], dtype=object),
                   np.array([len(r.buckets) // 4 for r in rows], dtype=np.int64),
                   np.frombuffer(b"".join(r.buckets for r in rows), dtype=np.uint32),
                   np.frombuffer(b"".join(r["values"] for r in rows), dtype=np.float32))


def scores(weights: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum over the blocks of the mean weight of each row's features."""
    shift = np.uint64(64 - int(len(weights)).bit_length() + 1)
    return sum(row_sums(weights[hashes >> shift], counts) / np.maximum(counts, 1) for hashes, counts in blocks)
