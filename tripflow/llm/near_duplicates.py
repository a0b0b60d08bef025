"""Groups of near-duplicate documents: banded MinHash with sequential Bayesian verification.

Texts with equal shingle sets form a class at once. One member of each class takes part in
the search: its signature is cut into bands, and classes that share a band are candidates.
A candidate pair is compared in batches of signature positions. After each batch it is
dropped if the posterior probability that its similarity reaches the threshold falls
below ``miss_probability``. The pairs that survive are confirmed on their full sets.

A bucket of many classes is not expanded into pairs. Every member is first compared with one
leader: the class that shares the most bands with others, which in a group of edited copies is
the text that they were made from. If members stay unconnected, a small bucket has its open pairs
compared, and a larger one is split. A bucket is small with up to ``SMALL`` members, and four times as
many after each split. Nothing is split while all buckets together hold at most ``BANDS`` pairs for
each class, since comparing these costs less than another pass. Take sets A and B with a similarity of
at least t, where A is not linked to leader L. Then one of these holds:

- A and B share a shingle that L lacks. They meet in a bucket of that shingle. The smallest
  (1 - t)|A| + 1 shingles that L lacks are enough for that, as in prefix filtering.
- All that A and B share is in L. Then t(|A| + |B|) <= (1 + t)|A & L|, so B is no larger than A's
  ``reach`` and smaller than L. The few such sets of a leader meet in one more bucket.

Neither bucket holds L, so splitting ends, and no link that could join two groups is lost. A group
of thousands of copies costs about one comparison for each copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import BASE, hashed_words, mix, slices, word_shingles
from tripflow.session import materialize, new_run_dir, ship_package
from tripflow.sources.tables import read_table

BANDS, BAND_ROWS, BATCH = 20, 6, 20
SIGNATURE = BANDS * BAND_ROWS
SMALL = 16
DOCS_PER_FILE = 50_000
SKETCH_SCHEMA = ("doc_id long, text_hash long, n_shingles long, set_id binary, "
                 "signature binary, bands array<long>")
COMPARED_SCHEMA = "a binary, b binary, linked boolean, size long, reach long, lacking array<long>"


def _signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash signatures of the rows that have shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    factors = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * BASE) | np.uint64(1)
    out = np.empty((len(starts), SIGNATURE), dtype=np.uint32)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _set_id(shingles: np.ndarray) -> bytes:
    """128-bit identity of a set of distinct shingles, whatever their order."""
    return np.array([mix(shingles).sum(), mix(shingles ^ BASE).sum()], dtype=np.uint64).tobytes()


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                shingles, counts = word_shingles(*hashed_words(data, offsets), size)
                signatures = [None] * (last - first)
                bands = [None] * (last - first)
                sets = [np.unique(x) for x in np.split(shingles, np.cumsum(counts)[:-1])]
                if len(shingles):
                    values = _signatures(shingles, counts)
                    parts = values.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
                    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
                    for k in range(BAND_ROWS):
                        keys = mix(keys * BASE + parts[:, :, k])
                    low = (values & np.uint32(0xFFFF)).astype(np.uint16)
                    for row, signature, key in zip(np.flatnonzero(counts), low, keys.view(np.int64)):
                        signatures[row], bands[row] = signature.tobytes(), key
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     batch.column("text_hash").slice(first, last - first),
                     pa.array([len(x) for x in sets], pa.int64()),
                     pa.array([_set_id(x) if len(x) else None for x in sets], pa.binary()),
                     pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "text_hash", "n_shingles", "set_id", "signature", "bands"])
    return sketch


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                shingles, counts = word_shingles(*hashed_words(data, offsets), size)
                found = [np.unique(x) for x in np.split(shingles, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(x) for x in found], pa.binary()),
                     pa.array([x.tobytes() for x in found], pa.binary())], names=["set_id", "shingles"])
    return sets


def least_matches(percent: int, miss_probability: float) -> dict[int, int]:
    """Fewest equal positions, after each batch of positions, with which a pair stays.

    With a uniform prior, the posterior probability that the similarity is at least t after
    m matches in n positions is that of at most m successes in n + 1 trials of chance t.
    """
    t, needed = percent / 100, {}
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        below = 0.0
        for m in range(n + 1):
            below += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
            if below >= miss_probability:
                needed[n] = m
                break
    return needed


def _likely(needed: dict[int, int]):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint16)
                           .reshape(-1, SIGNATURE) for name in ("signature_a", "signature_b"))
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, dtype=np.int64)
            for n, least in needed.items():
                part = slice(n - BATCH, n)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            stays = batch.column("wide").to_numpy(zero_copy_only=False).copy()
            stays[alive] = True
            yield batch.select(["a", "b", "wide"]).filter(pa.array(stays))
    return prune


def _compared(percent: int):
    """Exact comparison of full sets; for members ``b`` of large buckets, also what splits these."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, reaches, lacking = [], [], [], []
            for left, right, wide in zip(batch.column("shingles_a"), batch.column("shingles_b"),
                                         batch.column("wide").to_pylist()):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                shared = np.isin(b, a, assume_unique=True)
                common = int(shared.sum())
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
                sizes.append(len(b))
                reaches.append(common * (100 + percent) // percent - len(b))
                enough = len(b) * (100 - percent) // 100 + 1
                lacking.append(b[~shared][:enough].view(np.int64) if wide else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(reaches, pa.int64()), pa.array(lacking, pa.list_(pa.int64()))],
                names=["a", "b", "linked", "size", "reach", "lacking"])
    return compare


def connected(links: DataFrame, work: str, files: int) -> DataFrame:
    """Give each node of ``links`` (a, b) the smallest node that it reaches, as ``label``.

    Every pass takes the smallest label among a node and its neighbours, then the label of
    that label, so long chains shrink by more than half each time. Each pass writes at most ``files`` files.
    """
    def saved(rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows.coalesce(files), f"{work}/{name}")

    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = saved(edges.groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("other"))
                   .select("node", F.least("node", "other").alias("label")), "labels-0")
    step, changed = 0, True
    while changed:
        step += 1
        near = (edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        moved = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("label").alias("before"), F.least("label", "near").alias("label")))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        labels = saved(moved.join(onward, "label", "left")
                       .select("node", "before", F.coalesce(F.least("label", "onward"), "label").alias("label")),
                       f"labels-{step}")
        changed = not labels.where("before <> label").isEmpty()
        labels = labels.select("node", "label")
    return labels


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          miss_probability: float = 1e-6) -> DataFrame:
    """Find the group of near duplicates of every document.

    Words are compared without regard to the case of A-Z. Two documents are linked if their
    sets of distinct ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths. A text with fewer words has its whole sequence as its one shingle.
    A text without words (missing, empty or white space) is linked with nothing.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns for every input row, repeated
    rows included: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    lead to), ``kept`` (doc_id = component_id), ``text_hash`` and ``is_first`` (whether id and text
    are those of the one document to keep). Rows without a doc_id take part; ``kept`` is false for them
    unless their whole group has no id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "near-duplicates")
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = materialize(source.mapInArrow(_sketcher(shingle_words), SKETCH_SCHEMA), f"{work}/sketches")
    # Many shuffle partitions would make many tiny files of a small corpus, and opening these takes longer than the work.
    files = max(spark.sparkContext.defaultParallelism, sketches.count() // DOCS_PER_FILE)

    def saved(rows: DataFrame, path: str) -> DataFrame:
        return materialize(rows.coalesce(files), path)

    classes = saved(
        sketches.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")).alias("first"),
             F.first("signature").alias("signature"), F.first("bands").alias("bands")), f"{work}/classes")

    slots = classes.select("set_id", "first", F.explode("bands").alias("bucket"))
    shared = slots.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    slots = saved(slots.join(shared, "bucket"), f"{work}/slots")
    places = saved(slots.groupBy("set_id").agg(
        F.struct(-F.sum("members"), F.first("first"), "set_id").alias("place")), f"{work}/places")
    involved = (places.select("set_id").join(classes, "set_id")
                .select(F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash")))
    texts = source.join(involved, source.doc_id.eqNullSafe(involved.doc_id)
                        & (source.text_hash == involved.text_hash), "left_semi")
    sets = saved(texts.select("text").mapInArrow(_shingle_sets(shingle_words), "set_id binary, shingles binary")
                 .dropDuplicates(["set_id"]), f"{work}/sets")
    signatures = classes.select("set_id", "signature")
    needed = least_matches(percent, miss_probability)

    def both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(values.select(F.col("set_id").alias(side), F.col(name).alias(f"{name}_{side}")), side)
        return pairs

    def compared(pairs: DataFrame, path: str) -> DataFrame:
        likely = both(pairs, signatures, "signature").mapInArrow(_likely(needed), "a binary, b binary, wide boolean")
        likely = saved(likely, f"{path}-likely")
        return saved(both(likely, sets, "shingles").mapInArrow(_compared(percent), COMPARED_SCHEMA), path)

    def still_open(members: DataFrame, labels: DataFrame) -> DataFrame:
        """Members of the buckets whose members are not all connected, with their labels."""
        placed = (members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .withColumn("label", F.coalesce("label", "set_id")))
        split = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        return placed.join(split.where("low <> high").select("bucket"), "bucket")

    def extended(links: DataFrame, labels: DataFrame, pairs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
        """Add the links that join two groups, and label anew if there are any."""
        new = pairs.where("linked").select("a", "b")
        for side in ("a", "b"):
            new = (new.join(labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}")), side, "left")
                   .withColumn(f"label_{side}", F.coalesce(f"label_{side}", side)))
        new = saved(new.where("label_a <> label_b").select("a", "b"), f"{path}-links")
        if new.isEmpty():
            return links, labels
        links = links.union(new)
        return links, connected(links, f"{path}-connected", files)

    members, step, most_pairs = slots.select("bucket", "set_id"), 0, BANDS * classes.count()
    links = spark.createDataFrame([], "a binary, b binary")
    labels = spark.createDataFrame([], "node binary, label binary")
    while True:
        path = f"{work}/{step}"
        leaders = saved(members.join(places, "set_id").groupBy("bucket")
                        .agg(F.min("place").alias("place"), F.count("*").alias("members"))
                        .select("bucket", F.col("place.set_id").alias("leader"), "members"), f"{path}/leaders")
        all_pairs = leaders.agg(F.sum(F.expr("members * (members - 1) / 2"))).first()[0] or 0
        may_split = all_pairs > most_pairs
        splits = F.lit(may_split) & (F.col("members") > SMALL * 4 ** step)
        members = saved(members.join(leaders, "bucket").select(
            "bucket", "set_id", "leader", splits.alias("wide")), f"{path}/members")
        led = compared(members.where("set_id <> leader").groupBy(F.col("leader").alias("a"), F.col("set_id").alias("b"))
                       .agg(F.max("wide").alias("wide")), f"{path}/led")
        links, labels = extended(links, labels, led, f"{path}/led")

        rest = saved(still_open(members.where("NOT wide AND set_id <> leader"), labels), f"{path}/rest")
        other = rest.select("bucket", F.col("set_id").alias("b"), F.col("label").alias("other"))
        pairs = (rest.join(other, "bucket").where("set_id < b AND label <> other")
                 .select(F.col("set_id").alias("a"), "b", F.lit(False).alias("wide")).distinct())
        links, labels = extended(links, labels, compared(pairs, f"{path}/pairs"), f"{path}/pairs")
        if not may_split:
            break

        wide = members.where("wide AND set_id <> leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b"))
        wide = saved(led.join(wide.distinct(), ["a", "b"]), f"{path}/wide")
        by_shingle = wide.select("a", F.col("b").alias("set_id"), F.explode("lacking").alias("shingle")).select(
            F.xxhash64("a", "shingle").alias("bucket"), "set_id")
        limits = wide.groupBy("a").agg(F.min("size").alias("least"),
                                       F.max(F.when(~F.col("linked"), F.col("reach"))).alias("furthest"))
        by_size = (wide.join(limits, "a").where("size <= furthest OR (NOT linked AND reach >= least)")
                   .select(F.xxhash64("a").alias("bucket"), F.col("b").alias("set_id")))
        members = saved(still_open(by_shingle.union(by_size), labels).select("bucket", "set_id"), f"{path}/split")
        if members.isEmpty():
            break
        step += 1

    firsts = classes.select("set_id", "first").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    firsts = firsts.withColumn("label", F.coalesce("label", "set_id"))
    groups = firsts.groupBy("label").agg(F.min("first").alias("group_first"))
    placed = firsts.join(groups, "label").select("set_id", "group_first")
    own = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")
    return (sketches.select("doc_id", "text_hash", "n_shingles", "set_id").join(placed, "set_id", "left")
            .withColumn("group_first", F.coalesce("group_first", own))
            .select("doc_id", "n_shingles", F.col("group_first.doc_id").alias("component_id"),
                    F.col("doc_id").eqNullSafe(F.col("group_first.doc_id")).alias("kept"),
                    "text_hash", (own == F.col("group_first")).alias("is_first")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    It is the one with the smallest doc_id. Documents without words all stay; rows that
    repeat both id and text stay once.
    """
    first = near_duplicate_groups(docs, shingle_words, percent).where("is_first").select(
        F.col("doc_id").alias("_first_id"), F.col("text_hash").alias("_first_hash")).distinct()
    id_and_text = docs["doc_id"].eqNullSafe(first["_first_id"]) & (F.xxhash64(docs["text"]) == first["_first_hash"])
    return docs.join(first, id_and_text, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")
