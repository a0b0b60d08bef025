"""Corpus operators on small texts, most of them made up for the test."""

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripflow.llm import (extraction, fingerprints, language, likelihood, mixing, quality, reputation, warc)

WORDS = {"en": "the of and house water green river night stone light".split(),
         "xx": "zka uvo pirr ojjo qett wuuf brixt nyk zhol vrr".split()}


def made_up_docs(spark, n=120):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(WORDS[lang := rng.choice(["en", "xx"])], k=rng.choice([60, 90, 300]))), lang,
             "big" if k % 3 else "small", "extra") for k in range(n)]
    rows += [(n, None, "en", None, None), (n + 1, "", None, "big", None), (n + 2, "12 34 !", "en", "big", None),
             (None, "the house", "en", "big", None), rows[0], (n + 3, "water " * 30000, "en", "rare", None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics_and_classifier(spark):
    rng = random.Random(4)
    texts = [None, "", "a b", "é ü\nx\n\nx\n x", "a b c a b c # <", "x " * 500]
    good = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(500)}" for _ in range(80)) for _ in range(80)]
    texts += good + [" ".join(x + "###" for x in text.split()) for text in good]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 86)) for k in range(6, len(texts))] + [(999, None), (None, 1)],
                                   "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    judged = {r.doc_id: r for r in quality.judge_quality(docs, model).collect()}
    for k, text in enumerate(texts):
        assert tuple(judged[k][x] for x in quality.STATISTICS) == statistics(text or "")
        assert judged[k].kept == (6 <= k < 86), text
    assert quality.drop_low_quality(docs, model).count() == 80
    nothing = quality.fit_quality_model(docs, labels.limit(0))
    assert quality.drop_low_quality(docs, nothing).count() == 160


def test_languages_of_unseen_texts(spark):
    rows, docs = made_up_docs(spark)
    model = language.fit_language_model(docs.where("doc_id % 4 <> 2"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[k].lang_pred == lang and found[k].accepted for k, _, lang, *_ in rows[:120])
    assert [found[k].lang_pred for k in (120, 121, 122)] == ["und"] * 3
    assert language.drop_unknown_languages(docs, model).columns == docs.columns
    assert {r.lang_pred for r in language.identify_language(
        docs, language.fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_texts_without_a_letter_have_no_language(spark):
    _, docs = made_up_docs(spark)
    texts = ["½", "10²", "① ₂", "5 x", "é"]
    found = language.identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), language.fit_language_model(docs))
    assert [r.lang_pred == "und" for r in sorted(found.collect())] == [True, True, True, False, False]


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.expr("if(id % 10 = 0, 'small', 'big')").alias("source"),
        F.lit("mine").alias("count"))
    mixed = mixing.mix_sources(docs, {"small": 0.5})
    sizes = {r.source: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert mixed.columns == docs.columns
    assert sizes["small"] == pytest.approx(3000, rel=0.1) and sizes["big"] == pytest.approx(3000, rel=0.1)
    counts = docs.select(mixing.repeat_count(F.col("doc_id"), 20.0, 1).alias("n")).agg(F.avg("n"), F.var_samp("n")).first()
    assert counts[0] == pytest.approx(20, rel=0.02) and counts[1] == pytest.approx(20, rel=0.1)
    assert mixing.mix_sources(docs.limit(0), {"small": 0.5}).isEmpty()
    assert mixing.mix_sources(docs, {"small": 0.5}, copy_column="count").columns == docs.columns
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"small": 0.7, "big": 0.7})


def test_archives_store_each_payload_once(spark, tmp_path):
    pages = [(5, "http://a/", "same\r\n\r\nWARC/1.1"), (3, "http://b/\r\nX: y", "same\r\n\r\nWARC/1.1"), (4, None, "é" * 9),
             (7, "http://c/", None), (6, "http://d/", ""), (3, "http://b/", "same\r\n\r\nWARC/1.1"), (8, "u", "x" * 200000)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(docs, f"{tmp_path}/w")
    records = warc.read_archives(spark, f"{tmp_path}/w")
    stored = {r.payload for r in records.where("record_type = 'response'").collect()}
    assert stored == {html or "" for _, _, html in pages}
    found = warc.resolve_revisits(records).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.record_type == "revisit") == [
        (3, "revisit", 3), (5, "revisit", 3), (7, "revisit", 6)]
    html = {k: (x or "").encode() for k, _, x in pages}
    assert all(r.payload_bytes == len(html[r.page_id]) and r.payload_digest == warc.payload_digest(html[r.page_id]) for r in found)


def test_archives_can_be_read_together(spark, tmp_path):
    for k in range(2):
        pages = spark.createDataFrame([(10 * k + n, "http://a/", f"text {k}") for n in range(3)], "page_id long, url string, html string")
        warc.write_archives(pages, f"{tmp_path}/{k}")
    found = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/*")).collect()
    assert sorted((r.page_id, r.refers_to) for r in found) == [(0, None), (1, 0), (2, 0), (10, None), (11, 10), (12, 10)]


def test_rules_come_before_reputation(spark):
    urls = ["http://A.net/x", "http://example.net/en/1", "http://www.EXAMPLE.com/de/", "http://b.org/fr/?q", "http://net",
            None, "no scheme", "https://bad.site.com/a#b", "http://unknown.site.org/"]
    pages = [(k, u) for k, u in enumerate(urls)] + [(k, "http://bad.site.com/") for k in range(100, 160)]
    pages += [(k, f"http://h{k % 9}.fine.com/") for k in range(200, 400)]
    outcomes = spark.createDataFrame([(k, int(k >= 200)) for k, _ in pages if k >= 100], "page_id long, good int")
    found = {r.page_id: r for r in reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), outcomes).collect()}
    assert [(found[k].rule, found[k].verdict) for k in range(4)] == [
        ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    assert [found[k].host + found[k].path for k in range(9)] == [
        "a.net/x", "example.net/en/1", "www.example.com/de/", "b.org/fr/", "net", "", "", "bad.site.com/a", "unknown.site.org/"]
    assert [found[k].verdict for k in (7, 200)] == ["block", "allow"]


def test_toxic_documents_are_bad_outcomes(spark):
    pages = spark.createDataFrame([(k, f"http://a.com/{k}") for k in range(5)], "page_id long, url string")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (2, 0, 0), (3, 1, None)], "doc_id long, quality int, toxic int")
    assert {r.page_id: r.good for r in reputation.labelled_outcomes(pages, labels).collect()} == {0: 1, 1: 0, 2: 0, 3: 1}


def test_sketches_of_unlike_texts_rarely_need_a_second_try(spark):
    sets = spark.range(400).selectExpr("id AS k", "transform(sequence(1, 60), x -> xxhash64(id, x)) AS own",
                                       "transform(sequence(1, 60), x -> xxhash64(id, -x)) AS other")
    work = fingerprints.new_run_dir(spark, "test")
    found = fingerprints.compare_sets(sets, ["k"], work).collect()
    assert len(found) == 400 and {(r.likeness, len(r.only_left), len(r.only_right)) for r in found} == {(0.0, 60, 60)}
    assert spark.read.parquet(f"{work}-0").where("failed").count() < 40


def test_fingerprints_tell_how_much_is_shared(spark):
    rows, docs = made_up_docs(spark, 20)
    found = fingerprints.compare_with_edits(docs).collect()
    assert len(found) == len(rows)
    ordered = sorted(((k, t or "") for k, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    edited = Counter()
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        n = len(text) // 4
        edited[doc_id, len(text), hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == edited
    sets = spark.createDataFrame([(1, list(range(400)), list(range(100, 500))), (2, [], []), (3, [1], [2])],
                                 "k long, own array<long>, other array<long>")
    alike = fingerprints.compare_sets(sets, ["k"], fingerprints.new_run_dir(spark, "test"))
    assert {r.k: (r.likeness, sorted(r.only_left), sorted(r.only_right)) for r in alike.collect()} == {
        1: (0.6, list(range(100)), list(range(400, 500))), 2: (1.0, [], []), 3: (0.0, [1], [2])}


def test_a_word_put_in_changes_one_piece(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 12))) for _ in range(400)]
    texts = [words, ["new", *words], words[:200] + ["new"] + words[200:], []]
    first, *others = (set(r.digests) for r in spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "k int, text string")
                      .select("k", fingerprints.paragraph_digests(F.col("text")).alias("digests")).orderBy("k").collect())
    assert len(first) > 15 and others[2] == set()
    assert all(len(first ^ other) <= 3 for other in others[:2])
    one, two = (spark.range(1).select(fingerprints.paragraph_digests(F.lit(text)).alias("digests")).first().digests
                for text in ("a first line \n\n and a second", "and a second\na first line"))
    assert set(one) == set(two)


def test_likelihoods_beat_word_counts_on_unseen_texts(spark):
    rows, docs = made_up_docs(spark)
    found = likelihood.score_texts(docs, language.held_out(5, 1)).collect()
    learned = Counter()
    for r, (_, text, *_) in zip(sorted(found, key=lambda r: (r.doc_id is None, r.doc_id)),
                                sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        assert r.n_tokens == len((text or "").split()) + 1
        if not r.held_out:
            learned.update([*(text or "").split(), "\n"])
    total = sum(learned.values())
    texts = {k: [*(t or "").split(), "\n"] for k, t, *_ in rows}
    for r in found:
        assert r.train_tokens == total
        base = sum(math.log10((learned[w] + 0.5) / (total + 0.5 * (len(learned) + 1))) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in found if r.held_out and r.doc_id < 120]
    assert sum(r.score > r.base_score for r in unseen) > 0.9 * len(unseen)


def test_every_training_pass_covers_all_texts(spark):
    rng = np.random.default_rng(5)
    texts = [(rng.integers(0, 20, 8) + 20 * (k % 3)).astype(np.uint16) for k in range(4000)]
    chain = likelihood.first_chain()
    for _ in range(likelihood.PASSES):
        chain = likelihood.reestimate(likelihood.expected_counts(chain, texts))
    found = likelihood.train_chain(spark.createDataFrame([(bytearray(x.tobytes()),) for x in texts], "buckets binary"))
    assert np.allclose(found.moves, chain.moves) and np.allclose(found.emit, chain.emit)


def test_a_task_hands_on_few_bytes_of_counts(spark):
    texts = np.arange(likelihood.BUCKETS, dtype=np.uint16).reshape(-1, 64)
    batch = pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in texts], pa.binary())], names=["buckets"])
    handed = list(likelihood._count_states(likelihood.first_chain())([batch]))
    assert sum(x.nbytes for x in handed) < 4.1 * likelihood.BUCKETS * likelihood.STATES
    added = list(likelihood._add_states(iter(handed * 3)))
    want = 3 * likelihood.expected_counts(likelihood.first_chain(), list(texts))
    for state, counts in zip(added[0]["state"].to_pylist(), added[0]["counts"].to_pylist()):
        assert np.allclose(np.frombuffer(counts, np.float32), want[:, state])


def test_main_text_without_what_surrounds_it(spark):
    page = ("<html><head><title>T</title></head><body><nav>menu</nav><div class='cookie-notice'>ok</div><article><h1>A &amp; B</h1>"
            "<p>one\n two<br><p>three <b>four</b><script>x='</p>'</script><aside>side</aside><section id=comments><p>me</p></section>"
            "</article><!-- <p>no --><footer>foot</footer></body>")
    plain = "<body><div class=x>On every page</div><div class=y>Text {}</div></body>"
    rows = [(1, "http://a/", page), (2, "http://a/", None), (3, None, "<p>un<i>closed"), (4, "http://a/", "a < b")]
    rows += [(k, "http://plain/", plain.format(k)) for k in range(10, 40)]
    found = {r.page_id: r.text for r in extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\none two\nthree four"
    assert [found[k] for k in (2, 3, 4, 12)] == ["", "unclosed", "a < b", "Text 12"]


def test_copies_of_a_page_do_not_empty_a_host(spark):
    page = "<html><body><div>Menu</div><article><p>{}</p></article></body></html>"
    rows = [(k, "http://copies/", page.format("Same")) for k in range(12)]
    rows += [(k, "http://mixed/", page.format("Same" if k < 400 else f"Text {k}")) for k in range(100, 420)]
    found = {r.page_id: r.text for r in extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "Same" if k < 400 else f"Text {k}" for k, *_ in rows}


def test_wrappers_do_not_take_the_article_with_them():
    article = "<article><p>Text</p><section id=related-work><p>Earlier work</p></section><div class=related>More</div></article>"
    for wrapper in ("div class='layout has-sidebar'", "div class=no-sidebar", "div class=sidebar", "form", "div"):
        page = f"<body><{wrapper}><nav>Menu</nav>{article}<aside><article>Ad</article></aside></{wrapper.split()[0]}></body>"
        assert extraction.read_page(page)[0] == "Text\nEarlier work", wrapper
    assert extraction.read_page("<nav class=main>Menu</nav><div class=ad>Ad</div><p>Text</p>")[0] == "Text"


def test_what_a_site_repeats_is_removed_from_articles_too(spark):
    page = "<article><p>Text {}</p><div class=x>{}</div></article>"
    rows = [(k, "http://a/", page.format(k, "Own words" if k == 7 else "Read more on our site")) for k in range(100)]
    found = {r.page_id: r.text for r in extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "Text 7\nOwn words" if k == 7 else f"Text {k}" for k in range(100)}


def test_scores_add_up_over_all_paths_of_states():
    rng = np.random.default_rng(1)
    chain = likelihood.Chain(*(x / x.sum(axis=-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)))),
                             rng.random((5, 3)), np.full(3, 1 / 3))
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (1, 4, 2, 6)]
    for text, found in zip(texts, likelihood.log_likelihoods(chain, texts)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            chance = chain.first[path[0]] * chain.emit[text[0], path[0]]
            for before, state, token in zip(path, path[1:], text[1:]):
                chance *= chain.moves[before, state] * chain.emit[token, state]
            total += chance
        assert found == pytest.approx(math.log(total))


def test_shares_of_all_words_add_up_to_one(spark):
    texts = ["a a a b c", "d e f g a", "a b"]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate([*texts, *"abcdefg", "zz", ""])], "doc_id long, text string")
    found = {r.doc_id: r for r in likelihood.score_texts(docs, F.col("doc_id") > 2).collect()}
    assert found[10].n_known == 1 and found[3].n_known == 2 and all(r.score < 0 for r in found.values())
    assert sum(10 ** found[k].score for k in range(3, 12)) < 1


def test_titles_and_headings_that_repeat_stay(spark):
    page = "<article><h1>Weather report</h1><div><h2>Outlook</h2></div><p>Day {}</p><p>Sunny</p><ul class=x><li>Home</li><li>News</li></ul></article>"
    rows = [(k, "http://a/", page.format(k)) for k in range(30)]
    found = {r.page_id: r.text for r in extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Weather report\nOutlook\nDay {k}\nSunny" for k in range(30)}


def test_comments_and_menus_are_known_by_parts_of_their_names():
    for name in ("reader-comments", "comment-section", "comments__list", "site-nav", "sidebar-left"):
        assert extraction.read_page(f"<article><p>Text</p><div class='{name}'>Other</div></article>")[0] == "Text", name
    for name in ("has-sidebar", "no-comments", "related-work", "navy"):
        assert extraction.read_page(f"<article><p>Text</p><div class='{name}'>More</div></article>")[0] == "Text\nMore", name


def test_tags_that_never_end_take_no_time():
    start = time.process_time()
    for page in ("<" + "a" * 100_000, "<a " * 50_000, "<p>x</p>" + "<a " * 50_000):
        extraction.read_page(page)
    assert time.process_time() - start < 3
