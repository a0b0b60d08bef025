"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry.

The nearest entry is found in the Walsh-Hadamard transform of whole numbers, which keeps distances up to a
fixed factor. Squared differences are added up from the slowest to the fastest changing pattern. An
entry is given up as soon as its sum exceeds the distance of one that is known in full. Everything is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.vectors import matrix, sum_over_tasks, whole_vectors
from tripflow.session import materialize, new_run_dir, ship_package
from tripflow.sources.tables import read_table

DIMENSIONS, SCALE = 64, 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2


def walsh_patterns(length: int) -> np.ndarray:
    """Rows of +1 and -1 of the smallest power of two from ``length`` up, by their number of sign changes.

    Only the first ``length`` columns are returned, since the rest of a padded part is zero.
    """
    patterns = np.ones((1, 1), dtype=np.int64)
    while len(patterns) < length:
        patterns = np.block([[patterns, patterns], [patterns, -patterns]])
    changes = (np.diff(patterns, axis=1) != 0).sum(axis=1)
    return patterns[np.argsort(changes)][:, :length]


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equally near ones), and the squared distance to it."""
    patterns = walsh_patterns(parts.shape[1])
    seen, entries = parts @ patterns.T, book @ patterns.T
    sums = (seen[:, :1] - entries[:, 0]) ** 2
    likely = entries[sums.argmin(axis=1)]
    bound = ((seen - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for k in range(1, len(patterns)):
        sums = sums + (seen[row, k] - entries[entry, k]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # Every part still has the entry that gave its bound, and its entries are in ascending order.
    best = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts))))
    ties = np.flatnonzero(sums == best[row])
    first = ties[np.searchsorted(row[ties], np.arange(len(parts)))]
    return entry[first], best // len(patterns)


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as parts: by part, vector and component."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def refine(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, length = books.shape

    def sums(vectors: np.ndarray) -> np.ndarray:
        out = np.zeros((parts, entries, length + 1), dtype=np.int64)
        for part, book, found in zip(_cut(vectors, parts), books, out):
            nearest, _ = nearest_entries(part, book)
            found[:, 0] = np.bincount(nearest, minlength=entries)
            for k, column in enumerate(part.T, start=1):
                found[:, k] = np.bincount(nearest, column, entries)
        return out.ravel()

    found = sum_over_tasks(whole, sums, parts * entries * (length + 1)).reshape(parts, entries, -1)
    sizes = found[:, :, :1]
    return np.where(sizes > 0, found[:, :, 1:] // np.maximum(sizes, 1), books)


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each part, by part, entry and component; it starts from the vectors with the smallest ids."""
    ship_package(whole.sparkSession)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = _cut(np.array([r.whole for r in first], dtype=np.int64), parts)
    for _ in range(rounds):
        books = refine(whole, books)
    return books


def encode_vectors(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared distance to what the code stands for."""
    ship_package(whole.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest_entries(part, book) for part, book in zip(_cut(matrix(batch.column("whole")), len(books)), books)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array([x.tobytes() for x in codes], pa.binary()),
                     pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])

    label = whole.schema["label"].dataType.simpleString()
    return whole.select("vec_id", "label", "whole").mapInArrow(encode, f"vec_id long, label {label}, code binary, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                     dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``dimensions`` components, and the codebooks that they refer to.

    Reads ``vec_id``, ``embedding`` and ``label``, and ignores other columns. Vectors that ``whole_vectors`` leaves out get no
    row; repeated rows are encoded as often as they occur. An empty table gives no rows and empty codebooks.
    """
    if dimensions % parts or not 0 < entries <= 256:
        raise ValueError("vectors must split into equal parts, and a codebook must have 1 to 256 entries")
    work = new_run_dir(vectors.sparkSession, "codes")
    whole = materialize(whole_vectors(vectors, scale, dimensions, "label"), f"{work}/whole")
    books = fit_codebooks(whole, parts, entries, rounds)
    return materialize(encode_vectors(whole, books), f"{work}/codes"), books


def compression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the embeddings table, with the error of all vectors of the same label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
