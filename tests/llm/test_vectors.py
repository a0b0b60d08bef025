"""Clusters and codes of small vectors against plain Python."""

import math
import random

import numpy as np
import pytest

from tripflow.llm import centroids, vector_codes
from tripflow.llm.vectors import LIMIT

SCHEMA = "vec_id long, embedding array<float>, label int, whole string, cluster string"


def made_up_vectors(count, size):
    """Vectors with copies, ties, missing ids and labels, and some that cannot be used."""
    rng = random.Random(size)
    rows = [(k, [rng.choice([-1.5, -0.3, 0.0, 0.26, 2.0]) for _ in range(size)], rng.choice([1, 2, None]), "x", "y")
            for k in range(count)]
    rows += [(count + k, rows[k % 3][1], 1, None, None) for k in range(20)] + [rows[0]]
    odd = [None, [], [1.0] * (size + 1), [None] * size, [math.nan] * size, [1.0] * (size - 1) + [-math.inf], [float(LIMIT)] * size]
    return rows, rows + [(1000 + k, x, 1, "x", "y") for k, x in enumerate(odd)]


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(vector, places):
    return min(range(len(places)), key=lambda k: (distance(vector, places[k]), k))


def moved(vectors, places):
    chosen = [nearest(v, places) for v in vectors]
    groups = [[v for v, c in zip(vectors, chosen) if c == k] for k in range(len(places))]
    return [[sum(x) // len(group) for x in zip(*group)] if group else place for group, place in zip(groups, places)]


def test_clusters_match_plain_python(spark):
    rows, given = made_up_vectors(150, 6)
    found, places = centroids.cluster_vectors(spark.createDataFrame(given, SCHEMA).repartition(5), 7, 3, 64, 6)
    whole = [[math.floor(64 * np.float32(x)) for x in r[1]] for r in rows]
    start = centroids.first_centroids(spark.createDataFrame([(r[0], w) for r, w in zip(rows, whole)], "vec_id long, whole array<int>"), 7)
    expected = start.tolist()
    for _ in range(3):
        expected = moved(whole, expected)
    assert places.tolist() == expected
    assert sorted(map(tuple, found.collect())) == sorted(
        (r[0], k := nearest(w, expected), distance(w, expected[k])) for r, w in zip(rows, whole))


@pytest.mark.parametrize("length", [1, 3, 4, 5, 8])
def test_entries_given_up_early_are_never_the_nearest(length):
    rng = np.random.default_rng(length)
    parts, book = rng.integers(-9, 9, (400, length)), rng.integers(-9, 9, (30, length))
    book[20:] = book[:10]
    entry, error = vector_codes.nearest_entries(parts, book)
    exact = ((parts[:, None] - book) ** 2).sum(axis=2)
    assert (entry == exact.argmin(axis=1)).all() and (error == exact.min(axis=1)).all()


def test_codes_match_plain_python(spark):
    rows, given = made_up_vectors(90, 6)
    found, books = vector_codes.compress_vectors(spark.createDataFrame(given, SCHEMA).repartition(5), 2, 10, 2, 256, 6)
    whole = [(r[0], r[2], [math.floor(256 * np.float32(x)) for x in r[1]]) for r in rows]
    first = [w for *_, w in sorted(whole, key=lambda r: (r[0], r[2]))[:10]]
    parts, expected = [slice(0, 3), slice(3, 6)], []
    for part in parts:
        book = [w[part] for w in first]
        for _ in range(2):
            book = moved([w[part] for *_, w in whole], book)
        expected.append(book)
    assert books.tolist() == expected
    codes = [[nearest(w[part], book) for part, book in zip(parts, expected)] for *_, w in whole]
    errors = [sum(distance(w[part], book[k]) for part, book, k in zip(parts, expected, code)) for (*_, w), code in zip(whole, codes)]
    assert sorted((r.vec_id, list(r.code), r.error) for r in found.collect()) == sorted(
        (r[0], code, error) for r, code, error in zip(whole, codes, errors))


def test_empty_tables_and_few_vectors(spark, tmp_path):
    for rows in ([], [(5, [0.5] * 64, None), (6, [0.25] * 64, None)]):
        folder = f"{tmp_path}/{len(rows)}"
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
        clusters = centroids.clustering_job(spark, folder).collect()
        assert {(r.vec_id, r.distance, r.inertia) for r in clusters} == {(r[0], 0, 0) for r in rows}
        codes = vector_codes.compression_job(spark, folder).collect()
        assert {(r.vec_id, r.code, r.label_error) for r in codes} == {(r[0], f"{k:02x}" * 16, 0) for k, r in enumerate(rows)}
