"""Packing of documents into training sequences along a space-filling curve.

Each document becomes a hashed word vector, projected to four dimensions. Its cell there has a
place on a Hilbert curve, and documents are sorted by that place, so neighbours in a sequence are
alike. The curve is cut into ranges of equally many documents. Each range is one
continuous stream of tokens, cut every ``length`` tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import BASE, hashed_words, mix, slices
from tripflow.llm.tokens import TokenEncoder
from tripflow.session import ship_package
from tripflow.sources.tables import read_table

BUCKETS = 256
DIMENSIONS, BITS = 4, 10
TIE_BITS = 20
LENGTH = 1024
END_ID = b"\0\0\0\0"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of cells given by unsigned coordinates of ``bits`` bits.

    Reflections and exchanges of the axes are undone from the highest bit down, then the
    bits are Gray-decoded and interleaved.
    """
    axes = [cells[:, k].astype(np.uint64) for k in range(cells.shape[1])]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, low = one << np.uint64(level), (one << np.uint64(level)) - one
        for k in range(len(axes)):
            high = (axes[k] & bit) != 0
            swap = np.where(high, np.uint64(0), (axes[0] ^ axes[k]) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            axes[k] = axes[k] ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros(len(cells), dtype=np.uint64)
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        flips ^= np.where((axes[-1] & bit) != 0, bit - one, np.uint64(0))
    places = np.zeros(len(cells), dtype=np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            places = (places << one) | (((axis ^ flips) >> np.uint64(level)) & one)
    return places


def curve_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Place of each text on the curve, with bits of a text hash behind it to part equal places."""
    hashes, counts = hashed_words(data, offsets)
    rows = np.repeat(np.arange(len(counts)), counts)
    vectors = np.bincount(rows * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64),
                          minlength=len(counts) * BUCKETS).reshape(-1, BUCKETS) ** 0.5
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    planes = np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS))
    planes -= planes.mean(axis=0)
    share = 1 / (1 + np.exp(-2 * vectors @ planes))
    return hilbert_places((share * ((1 << BITS) - 1)).astype(np.uint64), BITS)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Sort keys: the place on the curve, then a hash of the id that spreads copies of one text."""
    places = np.concatenate([curve_places(data, offsets) for _, _, data, offsets in slices(batch.column("text"), 1 << 18)])
    ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
    return ((places << np.uint64(TIE_BITS)) | (mix(ids + BASE) >> np.uint64(64 - TIE_BITS))).astype(np.int64)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array(_keys(batch))], names=["key"])


def _tokenise(definition: str, cuts: np.ndarray):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.load(definition)
        for batch in batches:
            for first, last, _, _ in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                keys = _keys(part)
                ids = [x + END_ID for x in encoder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(keys), pa.array(np.searchsorted(cuts, keys, side="right")),
                     pa.array(ids, pa.binary())], names=["doc_id", "key", "range", "ids"])
        encoder.forget()
    return tokenise


def _fill(length: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, filled = TaskContext.get().partitionId() << 33, [], 0
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def cut(size: int) -> list[tuple]:
            """Take the first ``size`` waiting tokens as one sequence."""
            nonlocal sequence, waiting, filled
            out, rest, offset = [], [], 0
            for doc_id, start, ids, total in waiting:
                here = min(len(ids) // 4, size - offset)
                if here:
                    out.append((doc_id, start, ids[:4 * here], total, sequence, offset))
                if 4 * here < len(ids):
                    rest.append((doc_id, start + here, ids[4 * here:], total))
                offset += here
            sequence, waiting, filled = sequence + 1, rest, filled - size
            return out

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids, at = memoryview(ids.as_buffer()), 0
                while at < len(ids):
                    piece = ids[at:at + 4 * (length - filled)]
                    waiting.append((doc_id, at // 4, bytes(piece), len(ids) // 4))
                    at, filled = at + len(piece), filled + len(piece) // 4
                    if filled == length:
                        rows += cut(length)
            if rows:
                yield batch_of(rows)
        rows = []
        while filled:
            rows += cut(1 << (filled.bit_length() - 1))
        if rows:
            yield batch_of(rows)
    return fill


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``length`` tokens.

    Every document, a missing or empty text too, is followed by one token of id 0. A range's last
    tokens go into sequences whose lengths are powers of two, so no sequence needs padding. Reads
    ``doc_id`` and ``text`` and ignores other columns; repeated rows are packed as often as they occur.
    Returns one row for each piece of a document: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.select("doc_id", "text")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = docs.mapInArrow(_place, "key long").agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0]
    tokens = docs.mapInArrow(_tokenise(definition, np.array(cuts or [], dtype=np.int64)),
                             "doc_id long, key long, range long, ids binary")
    return (tokens.repartitionById(ranges, F.col("range").cast("int")).sortWithinPartitions("key", "doc_id", "ids")
            .select("doc_id", "ids").mapInArrow(
                _fill(length), "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the packed documents table, with a checksum in place of the ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
