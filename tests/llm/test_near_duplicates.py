"""Near-duplicate groups against a comparison of all pairs of small made-up texts."""

import random
import re

import pytest

from tripflow.llm import near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = [shingle_set(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, *_), g in zip(rows, group):
        first[g] = min(first.get(g, doc_id), doc_id)
    return sorted((r[0], len(s), first[g], r[0] == first[g]) for r, s, g in zip(rows, sets, group))


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "One", None), (5, "one", "x"),
            (6, "one two", "x"), (7, "two one", "x"), (8, "Äpfel und Birnen", "x")]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([8, 60, 300]))]
        rows.append((100 * base + 150, " ".join(text), "x"))
        for copy in range(rng.choice([1, 3, 40])):
            edited = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((100 * base + 100 + copy, "\n".join(edited), "x"))
    rows.append((5000, " ".join(rng.choice(words) for _ in range(60000)), "x"))
    return rows


def test_same_groups_as_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = near_duplicates.near_duplicate_groups(docs, 3, 85)
    got = sorted(tuple(r)[:4] for r in found.collect())
    assert got == brute_force(rows, 3, 85)


@pytest.mark.parametrize("small", [2, 16])
def test_large_groups_lose_no_link_when_they_are_split(spark, monkeypatch, small):
    """Copies around the limit: edited, cut short, with a passage of their own, and copies of those."""
    monkeypatch.setattr(near_duplicates, "SMALL", small)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choice(words) for _ in range(120)]
    passage = [rng.choice(words) for _ in range(30)]
    texts = [base]
    for number in range(150):
        copy = list(base)
        for _ in range(rng.randint(1, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append([copy, copy[:rng.randint(70, 120)], copy + passage, passage + copy][number % 4])
        if number % 10 == 0:
            texts.append(texts[-1][:-1])
    rows = [(i, " ".join(text), None) for i, text in enumerate(texts)]
    expected = brute_force(rows, 3, 85)
    assert 10 < sum(r[3] for r in expected) < len(rows) - 10
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 85)
    assert sorted(tuple(r)[:4] for r in found.collect()) == expected


def test_drop_keeps_one_document_of_each_group_with_its_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows + rows[:30], SCHEMA)
    left = near_duplicates.drop_near_duplicates(docs, 3, 85)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [r[0] for r in brute_force(rows, 3, 85) if r[3]]


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f", None), (7, "a b c d e f", None), (None, None, None)], SCHEMA)
    found = near_duplicates.near_duplicate_groups(docs)
    assert sorted(map(str, found.select("doc_id", "component_id", "kept").collect())) == sorted(
        map(str, spark.createDataFrame([(None, 7, False), (7, 7, True), (None, None, True)],
                                       "doc_id long, component_id long, kept boolean").collect()))


def test_fewer_matches_are_needed_for_a_lower_similarity():
    high, low = near_duplicates.least_matches(85, 1e-6), near_duplicates.least_matches(50, 1e-6)
    assert all(high[n] > low[n] for n in high if n > 20)
    assert high[near_duplicates.SIGNATURE] < 0.85 * near_duplicates.SIGNATURE
