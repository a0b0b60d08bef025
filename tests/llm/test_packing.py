"""Packed sequences give back every document's tokens."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm import packing
from tripflow.llm.tokens import TokenEncoder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cached_pieces_give_the_tokenizer_s_ids(tokenizer_file):
    tokenizer, rng = Tokenizer.from_file(tokenizer_file), random.Random(1)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = TokenEncoder(file.read())
    letters = [*" \n\t\r\x1c\x85\xa0 ​　'stabreXé²漢я😀×_.,!#$%0½́", "  ", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(20000)]
    for start in range(0, len(texts), 70):
        part = texts[start:start + 70]
        for text, ids in zip(part, encoder.encode(part)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_the_oldest_pieces_go_when_there_are_too_many(tokenizer_file, monkeypatch):
    monkeypatch.setattr("tripflow.llm.tokens.MOST_PIECES", 50)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = [f"word{k} and{k % 7} the word" for k in range(300)]
    encoder = TokenEncoder(definition)
    assert [x for text in texts for x in encoder.encode([text, None])] == [
        x for text in texts for x in TokenEncoder.load(definition).encode([text, None])]


def test_neighbours_on_the_curve_are_neighbouring_cells():
    cells = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)])
    places = packing.hilbert_places(cells, 3)
    assert sorted(places.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_join_to_the_documents_and_fill_the_sequences(spark, tokenizer_file):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(["sun", "moon", "sea,", "tree."], k=rng.choice([1, 40, 900]))), k) for k in range(60)]
    rows += [(100, None, 1), (101, "", 1), (102, "star " * 20000, 1), (None, "no id", 1), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for doc_id, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        got = sorted(pieces[doc_id])
        assert sum(len(x) for _, x, _ in got) == len(want) * (2 if doc_id == 3 else 1)
        assert all(x == want[s:s + len(x)] and n == len(want) for s, x, n in got)
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 1024 and end & (end - 1) == 0


def test_an_empty_table_has_no_sequences(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_file).isEmpty()
