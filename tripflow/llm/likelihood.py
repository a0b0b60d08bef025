"""Language-model scores from a hidden Markov model over hashed words.

Every word is hashed into one of many buckets. In each latent state the model draws a bucket, and in the bucket a word by
its share of the training words there. Each bucket keeps a small share for words that the training texts lack.
Baum-Welch counts are summed over all partitions of the training documents, pass by pass. A text's score is its exact
likelihood by the scaled forward recursion. The words' own counts stay distributed: the most frequent ones go
to every task, and all others are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.language import held_out
from tripflow.llm.text import END, hashed_words, row_sums, slices
from tripflow.session import materialize, new_run_dir, ship_package
from tripflow.sources.tables import read_table

STATES, BUCKET_BITS = 8, 16
BUCKETS = 1 << BUCKET_BITS
FREQUENT_WORDS = 1 << 17
PASSES = 18
WINDOW, WINDOWS_AT_ONCE = 128, 1000


@dataclass
class Chain:
    """A hidden Markov model: first states, moves between states, bucket chances by state, and state shares."""

    first: np.ndarray
    moves: np.ndarray
    emit: np.ndarray
    shares: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end after each row, and the number of tokens of each row."""
    hashes, counts = hashed_words(data, offsets)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_tokens(data, offsets)[0] for _, _, data, offsets in slices(batch.column("text"))]
        if found:
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _encode(words: np.ndarray, counts: np.ndarray, shares: np.ndarray):
    """Encode texts as buckets, add up what is known of their frequent words, and list the others."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words beyond the last one are looked up in an added place, which holds no word's hash.
        found, logs, logs_of_shares = np.append(words, np.uint64(1)), np.append(np.log10(counts + 0.5), 0), np.append(shares, 0)
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                hashes, sizes = _tokens(data, offsets)
                at = np.searchsorted(words, hashes)
                known = found[at] == hashes
                ends = np.cumsum(sizes)
                rare = row_sums(~known, sizes).astype(np.int64)
                buckets = _bucket(hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(sizes),
                     pa.array(sizes - rare), pa.array(row_sums(np.where(known, logs[at], 0), sizes)),
                     pa.array(row_sums(np.where(known, logs_of_shares[at], 0), sizes)),
                     pa.array([buckets[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()),
                                              pa.array(hashes[~known].view(np.int64)))],
                    names=["doc_id", "n_tokens", "n_known", "log_counts", "log_shares", "buckets", "rare"])
    return encode


def expected_counts(chain: Chain, texts: list[np.ndarray]) -> np.ndarray:
    """Baum-Welch counts of encoded texts.

    Rows are the buckets by state, then the moves out of each state, then the first states. Texts are cut into
    windows of ``WINDOW`` tokens; windows inside a text start from the overall shares of the states.
    """
    states = len(chain.first)
    out = np.zeros((BUCKETS + states + 1, states))
    # The windows are the last axis, so every step runs over long rows.
    emit = np.vstack([chain.emit, np.ones(states)]).T.astype(np.float32)
    first, shares = (x.astype(np.float32)[:, None] for x in (chain.first, chain.shares))
    moves = chain.moves.astype(np.float32)
    windows = sorted(((x[k:k + WINDOW], k == 0) for x in texts for k in range(0, len(x), WINDOW)), key=lambda x: len(x[0]))
    for begin in range(0, len(windows), WINDOWS_AT_ONCE):
        part = windows[begin:begin + WINDOWS_AT_ONCE]
        lengths, heads = np.array([len(x) for x, _ in part]), np.array([head for _, head in part])
        seen = np.full((lengths.max(), len(part)), BUCKETS)
        for k, (x, _) in enumerate(part):
            seen[:len(x), k] = x
        chances = np.empty((len(seen), states, len(part)), dtype=np.float32)
        for k in range(states):
            chances[:, k] = emit[k][seen]
        ahead, scale = np.empty_like(chances), np.empty(seen.shape, dtype=np.float32)
        state = np.where(heads, first, shares)
        for t in range(len(seen)):
            state = (moves.T @ state if t else state) * chances[t]
            scale[t] = state.sum(axis=0)
            state = np.divide(state, scale[t], out=ahead[t])
        behind = np.ones_like(state)
        for t in range(len(seen) - 1, -1, -1):
            alive = t < lengths
            occupied = ahead[t] * behind * alive
            ahead_of = chances[t] * behind / scale[t]
            if t:
                out[BUCKETS:-1] += moves * ((ahead[t - 1] * alive) @ ahead_of.T)
                behind = moves @ ahead_of
            else:
                out[-1] += occupied[:, heads].sum(axis=1)
            ahead[t] = occupied
        flat = seen.ravel()
        for k in range(states):
            out[:BUCKETS, k] += np.bincount(flat, ahead[:, k].ravel(), BUCKETS + 1)[:BUCKETS]
    return out


def reestimate(counts: np.ndarray) -> Chain:
    """The chain that fits expected counts, each bucket smoothed by its share in all states."""
    emit, moves, first = counts[:BUCKETS], counts[BUCKETS:-1], counts[-1]
    overall = (emit.sum(axis=1) + 0.01) / (emit.sum() + 0.01 * BUCKETS)
    emit = emit + 50 * overall[:, None]
    return Chain((first + 0.1) / (first + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=0), counts[:BUCKETS].sum(axis=0) / max(counts[:BUCKETS].sum(), 1e-9))


def first_chain() -> Chain:
    """A starting point: random states that tend to stay."""
    emit = np.random.default_rng(0).random((BUCKETS, STATES)) + 0.5
    even = np.full(STATES, 1 / STATES)
    return Chain(even, 0.9 * np.eye(STATES) + 0.1 / STATES, emit / emit.sum(axis=0), even)


def _count_states(chain: Chain):
    """Expected counts of all texts of a task: one row for each state, as 32-bit floats, which the chances have too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS + STATES + 1, STATES))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                total += expected_counts(chain, [np.frombuffer(x.as_buffer(), dtype=np.uint16)
                                                 for x in batch.column("buckets").slice(start, 500)])
        if total.any():
            yield _state_rows(range(STATES), total.T)
    return count


def _state_rows(states: Iterable[int], counts: Iterable[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(states, pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in counts], pa.binary())],
                                      names=["state", "counts"])


def _add_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each state."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for state, counts in zip(batch.column("state").to_pylist(), batch.column("counts")):
            totals[state] = totals.get(state, 0) + np.frombuffer(counts.as_buffer(), np.float32).astype(np.float64)
    if totals:
        yield _state_rows(totals.keys(), totals.values())


def train_chain(encoded: DataFrame) -> Chain:
    """Train on the column ``buckets``; each of the ``PASSES`` passes covers every row.

    Every task adds up its counts before they are shuffled. A pass has one task for each core, so the shuffled counts
    do not grow with the number of partitions.
    """
    chain = first_chain()
    texts = encoded.select("buckets").coalesce(encoded.sparkSession.sparkContext.defaultParallelism)
    for _ in range(PASSES):
        rows = texts.mapInArrow(_count_states(chain), "state int, counts binary")
        sums = rows.repartition("state").mapInArrow(_add_states, "state int, counts binary").toArrow()
        if len(sums):
            counts = np.zeros((BUCKETS + STATES + 1, STATES))
            for state, column in zip(sums["state"].to_pylist(), sums["counts"]):
                counts[:, state] = np.frombuffer(column.as_buffer(), np.float32)
            chain = reestimate(counts)
    return chain


def log_likelihoods(chain: Chain, texts: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of the exact likelihood of each encoded text, by the scaled forward recursion."""
    lengths = np.array([len(x) for x in texts])
    order = np.argsort(-lengths, kind="stable")
    starts, seen = (np.cumsum(lengths) - lengths)[order], np.concatenate(texts)
    alive = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    state, found = np.tile(chain.first, (len(texts), 1)), np.zeros(len(texts))
    for t, n in enumerate(alive):
        state = (state[:n] @ chain.moves if t else state) * chain.emit[seen[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        found[:n] += np.log(scale)
    out = np.empty(len(texts))
    out[order] = found
    return out


def _score(chain: Chain):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = log_likelihoods(chain, [np.frombuffer(x.as_buffer(), dtype=np.uint16)
                                                for x in batch.column("buckets")]) / np.log(10)
                rest = batch.select([x for x in batch.schema.names if x != "buckets"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found)], names=[*rest.schema.names, "chain"])
    return score


def score_texts(docs: DataFrame, out_of_training: Column) -> DataFrame:
    """Score every text with a model trained on the rows for which ``out_of_training`` is false.

    Words are compared without regard to the case of A-Z, and every text ends in an end token. Reads ``doc_id`` and ``text`` and ignores
    other columns. A missing or empty text is just the end token; repeated rows are scored alike. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens that the training texts hold), ``train_tokens``, ``base_score`` (log10 likelihood by smoothed word counts alone) and
    ``score`` (log10 likelihood by the model).
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "likelihood")
    docs = docs.select("doc_id", "text")
    counted = materialize(docs.where(~out_of_training).select("text").mapInArrow(_count_words, "word long, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")), f"{work}/counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # In each bucket, all words that the training texts lack count as half a word.
    bucket = F.shiftrightunsigned("word", 64 - BUCKET_BITS)
    buckets = materialize(counted.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("in_bucket")), f"{work}/buckets")
    in_bucket = F.coalesce(F.col("in_bucket"), F.lit(0)) + 0.5
    words = materialize(counted.join(buckets, bucket == F.col("bucket")).select("word", "n", F.log10(F.col("n") / in_bucket).alias("share")),
                        f"{work}/words")
    frequent = words.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    hashes, counts, log_shares = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), frequent["share"].to_numpy()
    order = np.argsort(hashes)
    encoded = materialize(
        docs.mapInArrow(_encode(hashes[order], counts[order], log_shares[order]),
                        "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, "
                        "buckets binary, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        f"{work}/encoded")
    chain = train_chain(encoded.where(~out_of_training))
    # Buckets that the training texts hardly use are as likely as half a word.
    chain.emit = (chain.emit + 0.5 / (total + 1)) / (1 + 0.5 * BUCKETS / (total + 1))
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
            .join(buckets, bucket == F.col("bucket"), "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"),
                 F.sum(F.coalesce("share", F.log10(0.5 / in_bucket))).alias("rare_shares")))
    scored = encoded.drop("rare").mapInArrow(
        _score(chain), "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, row long, chain double")
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", out_of_training.alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_counts", none)
         - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))).alias("base_score"),
        (F.col("chain") + F.col("log_shares") + F.coalesce("rare_shares", none)).alias("score"))


def likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the documents table, learned from four fifths of it."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out(5, 1))
