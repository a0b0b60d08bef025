"""Document retrieval for question answering: embeddings, top-k search, prompts.

Texts are split into terms (maximal runs of Unicode letters or digits,
lower-cased) by a JVM regular expression. Similarity is the cosine of
term-count vectors. Texts are packed into blocks of sparse term counts, and every
block of questions is multiplied with every block of documents, so that only the
best documents of each block are kept and shuffled. Dot products
are sums of integer counts, so equal texts get exactly equal scores and ties
fall to the document id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.writers import Warehouse, replace_table
from tripflow.session import ship_package
from tripflow.sources.tables import read_table

TERM_PATTERN = r"[\p{L}\p{N}]+"
# Dimensions of the hashed document embedding.
EMBEDDING_DIM = 256
# Texts and words of one matrix product.
BLOCK_TEXTS, BLOCK_WORDS = 1000, 4096
# A task hands on its best pairs early if it still has more than these.
WAITING_PAIRS = 500_000
# More questions than these are not broadcast.
QUESTION_LIMIT = 100_000
# Squared vector lengths of a block's texts, and the text, word and count of each of its entries.
NUMBERS = {"norm": np.int64, "text": np.int32, "word": np.int32, "times": np.int32}

INSTRUCTION = "Answer the question using only the context."
CONTEXT_SEPARATOR = "\n---\n"


def terms(text: Column) -> Column:
    """Array of lower-cased terms of a text (empty for NULL)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the term counts of up to ``BLOCK_TEXTS`` texts into each row: columns of the sparse matrix of texts and words."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_TEXTS):
            part = batch.slice(first, BLOCK_TEXTS)
            coded = part.column("terms").flatten().dictionary_encode()
            lengths = pc.list_value_length(part.column("terms")).to_numpy(zero_copy_only=False)
            n_words = max(len(coded.dictionary), 1)
            places = np.repeat(np.arange(part.num_rows), lengths) * n_words + coded.indices.to_numpy(zero_copy_only=False)
            places, times = np.unique(places, return_counts=True)
            texts, words = np.divmod(places, n_words)
            norms = np.zeros(part.num_rows, dtype=np.int64)
            np.add.at(norms, texts, times * times)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (part.column("id"), coded.dictionary)]
            # Numbers travel as bytes, since blocks are copied for every block that they meet.
            numbers = [pa.array([values.astype(kind).tobytes()], pa.binary())
                       for values, kind in zip((norms, texts, words, times), NUMBERS.values())]
            yield pa.RecordBatch.from_arrays([*lists, *numbers], ["id", "vocabulary", *NUMBERS])


def packed_terms(texts: DataFrame, id_col: str, prefix: str, parts: int | None = None) -> DataFrame:
    """Term counts of all texts in blocks, with ``prefix`` before the column names.

    Texts with the same id count as one, and those without an id are left out.
    """
    ship_package(texts.sparkSession)
    rows = texts.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "text")
    repeated = not rows.groupBy("id").count().where("count > 1").isEmpty()
    rows = (rows.repartition(parts, "id") if parts else rows.repartition("id")).select("id", terms(F.col("text")).alias("terms"))
    if repeated:
        rows = rows.groupBy("id").agg(F.flatten(F.collect_list("terms")).alias("terms"))
    schema = f"id array<{rows.schema['id'].dataType.simpleString()}>, vocabulary array<string>"
    blocks = rows.mapInArrow(_pack, ", ".join([schema, *(f"{name} binary" for name in NUMBERS)]))
    return blocks.select(*(F.col(c).alias(prefix + c) for c in blocks.columns))


def _dot_products(number: dict[str, np.ndarray], d_words: np.ndarray, n_words: int, kind: type) -> np.ndarray:
    """Dot products of every question with every document, for term counts as in ``NUMBERS``.

    A question has few of its block's words, so only the document counts of its own words are added up.
    """
    dots = np.zeros((len(number["q_norm"]), len(number["d_norm"])), dtype=kind)
    for first in range(0, n_words, BLOCK_WORDS):
        end = min(first + BLOCK_WORDS, n_words)
        chosen = (d_words >= first) & (d_words < end)
        counts = np.zeros((end - first, dots.shape[1]), dtype=kind)
        counts[d_words[chosen] - first, number["d_text"][chosen]] = number["d_times"][chosen]
        chosen = (number["q_word"] >= first) & (number["q_word"] < end)
        words, times = number["q_word"][chosen] - first, number["q_times"][chosen].astype(kind)
        # Entries are in the order of their texts.
        ends = np.cumsum(np.bincount(number["q_text"][chosen], minlength=len(dots)))
        for question, (start, stop) in enumerate(zip([0, *ends[:-1]], ends)):
            dots[question] += times[start:stop] @ counts[words[start:stop]]
    return dots


def _best_pairs(pairs: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of every question, in the exact order of their ratios of dot**2 to d2, then by id."""
    dot, whole = (pairs[c].to_numpy() for c in ("dot", "d2"))
    if len(dot) and (dot.max() >= 3 * 10**9 or whole.max() >= 9 * 10**9):
        # Digits of larger numbers do not fit here; such pairs all stay.
        return pairs
    digits, rest = [dot * dot // whole], dot * dot % whole
    for _ in range(2):
        digits.append(rest * 10**9 // whole)
        rest = rest * 10**9 % whole
    ordered = pairs.select(["item_id", "doc_id"]).append_column("row", pa.array(np.arange(len(dot))))
    for place, values in enumerate(digits):
        ordered = ordered.append_column(f"place_{place}", pa.array(values))
    ordered = ordered.sort_by([("item_id", "ascending"), *((f"place_{place}", "descending") for place in range(3)),
                               ("doc_id", "ascending")])
    items = ordered["item_id"].combine_chunks()
    changes = pc.not_equal(items[1:], items[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.concatenate([[True], changes])) if len(items) else np.zeros(0, dtype=np.int64)
    place_in_item = np.arange(len(items)) - np.repeat(starts, np.diff(np.append(starts, len(items))))
    return pairs.take(ordered["row"].filter(pa.array(place_in_item < k)))


def _best_of_blocks(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best pairs of all blocks that a task reads, so that it hands on few pairs however many blocks these are."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, reduced = [], 0, 0
        for pairs in _pairs_of_blocks(batches, k):
            waiting.append(pairs)
            size += pairs.num_rows
            if size >= max(WAITING_PAIRS, 2 * reduced):
                waiting = _best_pairs(pa.Table.from_batches(waiting), k).to_batches()
                size = reduced = sum(x.num_rows for x in waiting)
                if reduced > WAITING_PAIRS:
                    yield from waiting
                    waiting, size, reduced = [], 0, 0
        if waiting:
            yield from _best_pairs(pa.Table.from_batches(waiting), k).to_batches()
    return best


def _pairs_of_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """For each meeting of two blocks, at least the ``k`` best documents of every question."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {side + name: batch.column(side + name)[row].values for side in ("q_", "d_") for name in ("id", "vocabulary")}
            number = {side + name: np.frombuffer(batch.column(side + name)[row].as_buffer(), kind)
                      for side in ("q_", "d_") for name, kind in NUMBERS.items()}
            # Words of the question block keep their numbers; other words of the documents get -1.
            same = pc.index_in(block["d_vocabulary"], block["q_vocabulary"]).fill_null(-1).to_numpy(zero_copy_only=False)
            d_words = same[number["d_word"]] if len(same) else number["d_word"]
            d_norm, q_norm = number["d_norm"], number["q_norm"]
            # Products of counts stay exact: none is above the product of the vectors' lengths.
            kind = np.float32 if float(d_norm.max()) * float(q_norm.max()) < 2.0**48 else np.float64
            dots = _dot_products(number, d_words, len(block["q_vocabulary"]), kind)
            worth = dots.astype(np.float64) ** 2 / np.maximum(d_norm, 1)
            last = max(len(d_norm) - k, 0)
            # A little below the k-th best, so that rounding loses no document; exact ranks follow.
            bound = np.partition(worth, last, axis=1)[:, last] * (1 - 1e-12)
            q, d = np.nonzero((worth >= bound[:, None]) & (dots > 0))
            yield pa.RecordBatch.from_arrays(
                [block["q_id"].take(pa.array(q)), block["d_id"].take(pa.array(d)), pa.array(dots[q, d].astype(np.int64)),
                 pa.array(q_norm[q]), pa.array(d_norm[d])], ["item_id", "doc_id", "dot", "q2", "d2"])


def cosine_scores(questions: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score, place) of at least the ``k`` most similar documents of every question.

    Every block of questions meets every block of documents, and of all meetings in a task only the best pairs stay. So
    memory and disk do not grow with the number of pairs. ``place`` orders the documents of a question exactly.
    """
    asked = packed_terms(questions, "item_id", "q_", -(-questions.count() // BLOCK_TEXTS) or 1)
    few = questions.limit(QUESTION_LIMIT + 1).count() <= QUESTION_LIMIT
    pairs = packed_terms(documents, "doc_id", "d_").crossJoin(F.broadcast(asked) if few else asked)
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((questions, "item_id"), (documents, "doc_id"))]
    best = pairs.mapInArrow(_best_of_blocks(k), "item_id {}, doc_id {}, dot bigint, q2 bigint, d2 bigint".format(*kinds))
    score = F.col("dot") / (F.sqrt(F.col("q2").cast("double")) * F.sqrt(F.col("d2").cast("double")))
    return best.select("item_id", "doc_id", score.alias("score"), ratio_digits(F.col("dot") * F.col("dot"), F.col("d2")).alias("place"))


def ratio_digits(part: Column, whole: Column) -> Column:
    """A whole part and 18 decimal digits of a ratio of positive whole numbers, to order ratios by.

    Equal ratios have equal digits, which rounded quotients do not promise. Ratios of numbers below 10**9 that differ have different digits.
    """
    rest, digits = part % whole, [F.call_function("div", part, whole)]
    for _ in range(2):
        scaled = rest * F.lit(10**9)
        rest = scaled % whole
        digits.append(F.call_function("div", scaled, whole))
    return F.array(*digits)


def retrieve_top_k(questions: DataFrame, documents: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` documents with a positive score per question, ranked."""
    scored = cosine_scores(questions, documents, k).where(F.col("score") > 0)
    window = Window.partitionBy("item_id").orderBy(F.col("place").desc(), F.col("doc_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def retrieval_quality(questions: DataFrame, articles: DataFrame, judgments: DataFrame, k: int = 3) -> DataFrame:
    """How many of the articles that readers judged relevant to a question are among the ``k`` retrieved for it.

    An article is relevant if more judgments of the pair say so than deny it. Every question gets a row; without relevant articles
    its recall is NULL.
    """
    hits = retrieve_top_k(questions.select(F.col("question_id").alias("item_id"), "text"),
                          articles.select(F.col("article_id").alias("doc_id"), "text"), k)
    votes = F.count_if("relevant") - F.count_if(~F.col("relevant"))
    relevant = (judgments.groupBy("question_id", "article_id").agg(votes.alias("votes")).where("votes > 0")
                .join(articles.select("article_id").distinct(), "article_id", "left_semi"))
    found = relevant.join(hits.select(F.col("item_id").alias("question_id"), F.col("doc_id").alias("article_id"), "rank"),
                          ["question_id", "article_id"], "left")
    counted = found.groupBy("question_id").agg(F.count(F.lit(1)).alias("relevant_articles"), F.count("rank").alias("relevant_hits"),
                                               F.min("rank").alias("first_hit_rank"))
    none = F.lit(0).cast("bigint")
    return questions.select("question_id").join(counted, "question_id", "left").select(
        "question_id", F.coalesce("relevant_articles", none).alias("relevant_articles"), F.coalesce("relevant_hits", none).alias("relevant_hits"),
        (F.col("relevant_hits") / F.col("relevant_articles")).alias("recall"), "first_hit_rank")


def assemble_prompts(questions: DataFrame, hits: DataFrame, documents: DataFrame,
                     instruction: str = INSTRUCTION) -> DataFrame:
    """One prompt per question: instruction, ranked hit texts, then the question.

    Hits are at most k per question, so the hit side is broadcast (after a
    size check) to pick the hit documents' texts out of the corpus, and each
    question gathers at most k texts.
    """
    texts = documents.select("doc_id", "text").join(
        bounded_broadcast(hits.select("item_id", "rank", "doc_id")), "doc_id")
    gathered = texts.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("ctx"))
    joined = questions.select("item_id", F.col("text").alias("question")).join(
        gathered, "item_id", "left")
    context = F.array_join(F.transform(F.coalesce("ctx", F.array()),
                                       lambda x: F.coalesce(x["text"], F.lit(""))),
                           CONTEXT_SEPARATOR)
    prompt = F.concat(F.lit(instruction), F.lit("\n\nContext:\n"), context,
                      F.lit("\n\nQuestion: "), F.coalesce("question", F.lit("")))
    return joined.select("item_id", F.coalesce(F.size("ctx"), F.lit(0)).cast("int")
                         .alias("n_context"), prompt.alias("prompt"))


def _unit_vectors(dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count how often each text has each slot, and scale the counts to length one."""
    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(first, BLOCK_TEXTS)
                sizes = pc.list_value_length(part.column("slots")).to_numpy(zero_copy_only=False)
                places = np.repeat(np.arange(part.num_rows), sizes) * dim + part.column("slots").flatten().to_numpy(zero_copy_only=False)
                counts = np.bincount(places, minlength=part.num_rows * dim).reshape(-1, dim)
                lengths = np.sqrt((counts * counts).sum(axis=1).astype(np.float64))
                vectors = (counts / np.where(lengths > 0, lengths, 1)[:, None]).astype(np.float32)
                ends = pa.array(np.arange(part.num_rows + 1) * dim, pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()))],
                                                 ["doc_id", "embedding"])
    return unit


def embed_documents(documents: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """L2-normalised hashed term-count vector of every document (``dim`` floats).

    Documents without terms get a zero vector, and texts with the same id count as one. Terms are counted text by text,
    so only texts that share an id are gathered.
    """
    ship_package(documents.sparkSession)
    slots = F.transform(terms(F.col("text")), lambda t: F.pmod(F.xxhash64(t), F.lit(dim)).cast("int"))
    rows = documents.select("doc_id", "text").repartition("doc_id").select("doc_id", slots.alias("slots"))
    if not documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("doc_id").agg(F.flatten(F.collect_list("slots")).alias("slots"))
    return rows.mapInArrow(_unit_vectors(dim), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, embedding array<float>")


def embed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every document and replace the stored embedding table."""
    wh = Warehouse.for_run(spark, "embeddings")
    return replace_table(wh, "document_embeddings",
                         embed_documents(read_table(spark, data_dir, "documents")))


def retrieve_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three documents per benchmark question; replaces the hit table."""
    wh = Warehouse.for_run(spark, "retrieval")
    hits = retrieve_top_k(read_table(spark, data_dir, "benchmark"),
                          read_table(spark, data_dir, "documents"), 3)
    return replace_table(wh, "hits", hits)


def retrieval_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the help articles retrieved for readers' questions."""
    return retrieval_quality(*(read_table(spark, data_dir, f"help_{name}") for name in ("questions", "articles", "judgments")))


def assemble_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "prompts")
    questions = read_table(spark, data_dir, "benchmark")
    documents = read_table(spark, data_dir, "documents")
    hits = replace_table(wh, "hits", retrieve_top_k(questions, documents, 3))
    return assemble_prompts(questions, hits, documents)


# Top three documents per question by term-count cosine, as DuckDB SQL.
RETRIEVE_TOP_K_SQL = r"""
WITH dt AS (
  SELECT doc_id, lower(t) AS term, COUNT(*) AS tf
  FROM (SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+')) AS t
        FROM documents) GROUP BY 1, 2
), qt AS (
  SELECT item_id, lower(t) AS term, COUNT(*) AS tf
  FROM (SELECT item_id, unnest(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+')) AS t
        FROM benchmark) GROUP BY 1, 2
), dn AS (SELECT doc_id, SUM(tf * tf) AS n2 FROM dt GROUP BY 1),
qn AS (SELECT item_id, SUM(tf * tf) AS n2 FROM qt GROUP BY 1),
dots AS (SELECT qt.item_id, dt.doc_id, SUM(dt.tf * qt.tf) AS dot
         FROM dt JOIN qt USING (term) GROUP BY 1, 2),
scored AS (
  SELECT d.item_id, d.doc_id, d.dot / (sqrt(qn.n2) * sqrt(dn.n2)) AS score,
         CAST(d.dot AS HUGEINT) * d.dot * 1000000000000000000 // CAST(dn.n2 AS HUGEINT) AS place
  FROM dots d JOIN dn USING (doc_id) JOIN qn USING (item_id)
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY place DESC, doc_id) AS rank
  FROM scored WHERE score > 0)
WHERE rank <= 3
"""

RETRIEVAL_QUALITY_SQL = f"""
WITH documents AS (SELECT article_id AS doc_id, text FROM help_articles),
benchmark AS (SELECT question_id AS item_id, text FROM help_questions),
hits AS ({RETRIEVE_TOP_K_SQL}),
relevant AS (
  SELECT question_id, article_id FROM help_judgments WHERE article_id IN (SELECT article_id FROM help_articles) GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE relevant) > COUNT(*) FILTER (WHERE NOT relevant))
SELECT q.question_id, COUNT(r.article_id) AS relevant_articles, COUNT(h.rank) AS relevant_hits,
       COUNT(h.rank) / NULLIF(COUNT(r.article_id), 0) AS recall, MIN(h.rank) AS first_hit_rank
FROM help_questions q LEFT JOIN relevant r USING (question_id)
LEFT JOIN hits h ON h.item_id = q.question_id AND h.doc_id = r.article_id GROUP BY q.question_id
"""

ASSEMBLE_PROMPTS_SQL = f"""
WITH hits AS ({RETRIEVE_TOP_K_SQL}),
ctx AS (
  SELECT h.item_id, COUNT(*) AS n,
         string_agg(coalesce(d.text, ''), chr(10) || '---' || chr(10) ORDER BY h.rank) AS context
  FROM hits h JOIN documents d USING (doc_id) GROUP BY 1
)
SELECT b.item_id, CAST(coalesce(ctx.n, 0) AS INTEGER) AS n_context,
       'Answer the question using only the context.' || chr(10) || chr(10) || 'Context:'
       || chr(10) || coalesce(ctx.context, '') || chr(10) || chr(10) || 'Question: '
       || coalesce(b.text, '') AS prompt
FROM benchmark b LEFT JOIN ctx USING (item_id)
"""
