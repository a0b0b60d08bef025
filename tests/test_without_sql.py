"""Queries whose result SQL cannot state exactly, checked by brute force,
round trips, error bounds and properties. Rows built here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.operators.conform import conform_trips
from tripflow.operators.writers import Warehouse, ensure_table
from tripflow.plans import analytics, retrieval, steps
from tripflow.plans.loading import hashed_rows, insert_new_ids, LANDED_TRIP
from tripflow.plans.staging import stage_trips_wide
from tripflow.schemas import CANONICAL_TRIP, HASHED_TRIP
from tripflow.session import session_conf
from tripflow.sources.tables import read_table, trip_tables
from tripflow.sources.transfer import fetch_files, publish_files
from tripflow.streaming.deliveries import DEDUP_COLUMNS, dedup_handler


def test_approximate_distinct_trips_within_five_percent(spark, small_dir):
    approx = {(r.taxi_type, r.trip_date): r.approx_distinct_trips
              for r in analytics.approx_daily_distinct_trips_job(spark, small_dir).collect()}
    exact_df = conform_trips(trip_tables(spark, small_dir)).select(
        "taxi_type", F.to_date("pickup_datetime").alias("trip_date"),
        analytics.row_id_hex().alias("id"))
    exact = {(r.taxi_type, r.trip_date): r.n for r in exact_df.groupBy("taxi_type", "trip_date")
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_row_id_collisions_found_against_brute_force(spark):
    rows = [(1, 23, "yellow"), (12, 3, "yellow"), (1, 23, "yellow"), (4, 5, "green")]
    base = {f.name: None for f in CANONICAL_TRIP.fields}
    data = []
    for pu, do, taxi in rows:
        row = dict(base, vendor_id=1, pickup_datetime=dt.datetime(2019, 3, 1, 9),
                   dropoff_datetime=dt.datetime(2019, 3, 1, 9, 20), pu_location_id=pu,
                   do_location_id=do, fare_amount=7.0, trip_distance=1.0, taxi_type=taxi)
        data.append(tuple(row[f.name] for f in CANONICAL_TRIP.fields))
    out = analytics.row_id_collisions(spark.createDataFrame(data, CANONICAL_TRIP)).collect()
    assert [(r.taxi_type, r.variants) for r in out] == [("yellow", 2)]


def test_profile_counts_nulls_not_nans(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "a"), (None, None)],
                               "x double, y string")
    out = [(r.position, r.column_name, r.data_type, r.null_count, r.row_count)
           for r in analytics.profile_table(df).orderBy("position").collect()]
    assert out == [(1, "x", "double", 1, 3), (2, "y", "string", 2, 3)]
    assert analytics.table_definition(df, "t") == "CREATE TABLE `t` (`x` DOUBLE, `y` STRING) USING parquet"


def test_embeddings_are_unit_vectors_and_equal_for_equal_texts(spark):
    docs = spark.createDataFrame([(1, "Red cab, red CAB!"), (2, "red cab red cab"),
                                  (3, None), (4, "Blue bus")], "doc_id bigint, text string")
    vecs = {r.doc_id: np.array(r.embedding) for r in
            retrieval.embed_documents(docs, dim=32).collect()}
    assert set(vecs) == {1, 2, 3, 4}
    assert np.allclose(vecs[1], vecs[2])
    assert math.isclose(float(np.linalg.norm(vecs[4])), 1.0, rel_tol=1e-6)
    assert float(np.abs(vecs[3]).sum()) == 0.0


def test_texts_with_the_same_id_are_embedded_as_one_and_terms_are_not_gathered(spark, capsys):
    docs = spark.createDataFrame([(1, "red cab"), (1, "cab"), (None, "bus"), (None, "bus"), (2, "red cab cab")],
                                 "doc_id bigint, text string")
    vecs = {r.doc_id: list(r.embedding) for r in retrieval.embed_documents(docs).collect()}
    assert len(vecs) == 3 and vecs[1] == vecs[2] and max(vecs[None]) == 1.0
    retrieval.embed_documents(docs.where("doc_id = 2")).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Aggregate" not in plan


def test_only_the_best_documents_of_a_block_are_kept(spark):
    questions = spark.range(50).selectExpr("id AS item_id", "concat('what is w', id) AS text")
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('what is w', id % 60, repeat(' more', int(id / 60))) AS text")
    scored = retrieval.cosine_scores(questions, docs.coalesce(1), 3)
    assert 50 * 3 <= scored.count() < 50 * 3000 / 10
    best = retrieval.retrieve_top_k(questions, docs, 1).collect()
    assert {(r.item_id, r.doc_id, round(r.score, 9)) for r in best} == {(k, k, 1.0) for k in range(50)}


def test_equal_documents_do_not_add_pairs_beyond_the_best(spark):
    questions = spark.range(20).selectExpr("id AS item_id", "concat('red cab ', id) AS text")
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'a red cab', 'a blue bus') AS text")
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert retrieval.cosine_scores(questions, docs, 3).count() <= 2 * 20 * 3
        hits = retrieval.retrieve_top_k(questions, docs, 3).collect()
    assert {(r.item_id, r.rank, r.doc_id) for r in hits} == {(q, n + 1, 2 * n) for q in range(20) for n in range(3)}


def test_dot_products_add_up_the_words_of_each_question(monkeypatch):
    monkeypatch.setattr(retrieval, "BLOCK_WORDS", 2)
    # Rows are texts and columns words; the second question and the last document are empty.
    questions = np.array([[1, 0, 2, 0, 1], [0, 0, 0, 0, 0], [0, 3, 0, 0, 0]])
    documents = np.array([[2, 1, 1, 0, 5], [0, 0, 4, 1, 0], [0, 0, 0, 0, 0]])
    number = {}
    for side, counts in (("q_", questions), ("d_", documents)):
        texts, words = np.nonzero(counts)
        number |= {side + "norm": (counts**2).sum(axis=1), side + "text": texts, side + "word": words, side + "times": counts[texts, words]}
    # A word of a document that no question has is numbered -1.
    d_words = np.where(number["d_word"] == 3, -1, number["d_word"])
    assert (retrieval._dot_products(number, d_words, 5, np.float32) == questions @ documents.T).all()


def test_retrieval_matches_brute_force_cosine(spark):
    docs = spark.createDataFrame([(1, "the red cab"), (2, "the red red cab"), (3, "a blue bus"),
                                  (4, "the red cab"), (5, None)], "doc_id bigint, text string")
    questions = spark.createDataFrame([(10, "Red cab?"), (11, "green"), (12, None)],
                                      "item_id bigint, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in
           retrieval.retrieve_top_k(questions, docs, 3).orderBy("item_id", "rank").collect()]

    def vec(text):
        import re
        counts = {}
        for term in re.findall(r"[^\W_]+", text or ""):
            counts[term.lower()] = counts.get(term.lower(), 0) + 1
        return counts

    def cos(a, b):
        dot = sum(v * b.get(k, 0) for k, v in a.items())
        na, nb = math.sqrt(sum(v * v for v in a.values())), math.sqrt(sum(v * v for v in b.values()))
        return dot / (na * nb) if na and nb else 0.0

    texts = {1: "the red cab", 2: "the red red cab", 3: "a blue bus", 4: "the red cab", 5: None}
    scores = sorted(((-cos(vec("Red cab?"), vec(t)), d) for d, t in texts.items()
                     if cos(vec("Red cab?"), vec(t)) > 0))
    assert got == [(10, i + 1, d) for i, (_, d) in enumerate(scores[:3])]


def test_prompts_hold_ranked_contexts_and_questions_without_hits(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "beta")], "doc_id bigint, text string")
    questions = spark.createDataFrame([(7, "beta?"), (8, "zeta")], "item_id bigint, text string")
    hits = retrieval.retrieve_top_k(questions, docs, 3)
    out = {r.item_id: (r.n_context, r.prompt)
           for r in retrieval.assemble_prompts(questions, hits, docs).collect()}
    head = "Answer the question using only the context.\n\nContext:\n"
    assert out[7] == (2, head + "beta\n---\nalpha beta\n\nQuestion: beta?")
    assert out[8] == (0, head + "\n\nQuestion: zeta")


def test_python_step_matches_pandas(spark, small_dir):
    wh = Warehouse.for_run(spark, "test_step")
    trips = conform_trips(trip_tables(spark, small_dir)).select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount")
    out = steps.python_table_step(wh, "speeds", trips, steps.trip_speeds,
                                  steps.TRIP_SPEED_SCHEMA)
    assert out.count() == trips.count()
    pdf = trips.toPandas()
    minutes = ((pdf.dropoff_datetime - pdf.pickup_datetime).dt.total_seconds() / 60).sum()
    assert math.isclose(out.agg(F.sum("trip_minutes")).first()[0], minutes, rel_tol=1e-9)


def test_fetch_and_publish_report_every_file(spark, tmp_path):
    remote = tmp_path / "remote" / "yellow"
    remote.mkdir(parents=True)
    (remote / "yellow_tripdata_2019-01.parquet").write_bytes(b"x" * 1000)
    manifest = spark.createDataFrame(
        [("yellow", "yellow_tripdata_2019-01.parquet"), ("yellow", "yellow_tripdata_2019-02.parquet")],
        "service string, file_name string")
    fetched = fetch_files(manifest, str(tmp_path / "remote"), str(tmp_path / "landing"))
    status = {r.file_name: (r.status, r.bytes) for r in fetched.collect()}
    assert status == {"yellow_tripdata_2019-01.parquet": ("ok", 1000),
                      "yellow_tripdata_2019-02.parquet": ("not_found", None)}
    published = publish_files(fetched, str(tmp_path / "lake"), wait=0.01).collect()
    assert [(r.status, r.attempts) for r in published] == [("ok", 1)]
    assert (tmp_path / "lake" / "yellow" / "yellow_tripdata_2019-01.parquet").stat().st_size == 1000


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 2), st.integers(0, 2)),
                min_size=1, max_size=12))
def test_loading_deliveries_in_any_split_equals_one_by_one(spark, spec):
    """Loading twice adds nothing, and one batch equals delivery-by-delivery loading."""
    base = {f.name: None for f in LANDED_TRIP.fields}
    data = []
    for zone, delivery, fare in spec:
        row = dict(base, vendor_id=1, pickup_datetime=dt.datetime(2019, 5, 1, 8),
                   dropoff_datetime=dt.datetime(2019, 5, 1, 8, 30), pu_location_id=zone,
                   do_location_id=2, fare_amount=float(fare), trip_distance=1.0,
                   taxi_type="yellow", extracted_at=dt.datetime(2019, 6, 1 + delivery),
                   source_file="yellow_tripdata_2019-05.parquet")
        data.append(tuple(row[f.name] for f in LANDED_TRIP.fields))
    rows = hashed_rows(spark.createDataFrame(data, LANDED_TRIP))
    wh = Warehouse.for_run(spark, "prop_load")
    ensure_table(wh, "one", HASHED_TRIP)
    ensure_table(wh, "all", HASHED_TRIP)
    for delivery in range(3):
        insert_new_ids(wh, "one", rows.where(F.dayofmonth("extracted_at") == 1 + delivery))
    insert_new_ids(wh, "all", rows)
    assert insert_new_ids(wh, "all", rows) == 0
    assert sorted(map(tuple, wh.read("one").collect())) == sorted(map(tuple, wh.read("all").collect()))


def test_dedup_stream_keeps_preferred_row_in_any_order_and_on_replay(spark):
    """Deliveries folded out of order, one replayed, equal a brute-force choice per trip.

    Trips repeat across deliveries with other tips and totals (some NULL): the
    earliest extraction wins, then the smallest values, NULL after all others.
    """
    base = {f.name: None for f in LANDED_TRIP.fields}

    def trip(zone, fare, day, tip, total, month=5):
        row = dict(base, vendor_id=1, pickup_datetime=dt.datetime(2019, month, 1, 8),
                   dropoff_datetime=dt.datetime(2019, month, 1, 8, 30), pu_location_id=zone,
                   do_location_id=2, fare_amount=fare, trip_distance=1.5, tip_amount=tip,
                   total_amount=total, taxi_type="yellow",
                   extracted_at=dt.datetime(2019, 7, day),
                   source_file=f"yellow_tripdata_2019-0{month}.parquet")
        return tuple(row[f.name] for f in LANDED_TRIP.fields)

    deliveries = [
        [trip(1, 5.0, 1, 1.0, 7.0), trip(1, 5.0, 1, None, 6.0), trip(2, 8.0, 1, 2.0, None)],
        [trip(1, 5.0, 2, 0.0, 1.0), trip(2, 8.0, 2, 0.5, 9.0), trip(3, 4.0, 2, None, None),
         trip(4, 6.0, 2, 1.0, 8.0, month=6)],
        [trip(3, 4.0, 3, 1.0, 5.0), trip(3, 4.0, 3, 1.0, 5.0), trip(2, 8.0, 1, 2.0, 3.0),
         trip(4, 6.0, 1, None, 8.0, month=6)],
    ]
    wh = Warehouse.for_run(spark, "dedup_stream")
    handle = dedup_handler(wh)
    for epoch, index in enumerate([1, 0, 2, 0]):
        handle(spark.createDataFrame(deliveries[index], LANDED_TRIP), epoch)

    names = [f.name for f in LANDED_TRIP.fields]
    kept = [c for c in DEDUP_COLUMNS if c != "unique_row_id"]
    order = ["extracted_at", *[c for c in kept if c != "extracted_at"]]
    groups = {}
    for row in (dict(zip(names, r)) for d in deliveries for r in d):
        key = tuple(row[c] for c in ("vendor_id", "pickup_datetime", "dropoff_datetime",
                                      "pu_location_id", "do_location_id", "fare_amount",
                                      "trip_distance"))
        groups.setdefault(key, []).append(row)
    expected = sorted(
        tuple(best[c] for c in kept)
        for best in (min(rows, key=lambda r: [(r[c] is None, r[c] or 0) for c in order])
                     for rows in groups.values()))
    stored = wh.read("trips_dedup")
    assert stored.select("unique_row_id").distinct().count() == stored.count() == len(groups)
    assert sorted(tuple(r) for r in stored.select(*kept).collect()) == expected


def test_staging_does_not_depend_on_input_partitioning(spark, small_dir):
    raw = conform_trips(trip_tables(spark, small_dir))
    lookup = read_table(spark, small_dir, "payment_types")
    a = sorted(map(tuple, stage_trips_wide(raw, lookup).collect()), key=str)
    b = sorted(map(tuple, stage_trips_wide(raw.repartition(3, "fare_amount"), lookup).collect()),
               key=str)
    assert a == b


def test_every_day_stays_within_five_percent(spark, data_root):
    trips = conform_trips(trip_tables(spark, f"{data_root}/sf0.1"))
    exact = {tuple(r)[:2]: r.n for r in trips.withColumn("id", analytics.row_id_hex())
             .groupBy("taxi_type", F.to_date("pickup_datetime")).agg(F.count_distinct("id").alias("n")).collect()}
    sketched = {tuple(r)[:2]: r[2] for r in analytics.approx_daily_distinct_trips(trips).collect()}
    assert set(sketched) == set(exact) and min(exact.values()) < 20 and max(exact.values()) > 300
    for key, n in exact.items():
        assert abs(sketched[key] - n) <= 0.05 * n


def test_keyed_records_are_fetched_and_parsed(spark, tmp_path):
    """Profile documents made up for the test, one JSON file per handle."""
    from tripflow.plans.players import latest_profiles, profiles_from_responses
    from tripflow.sources.transfer import fetch_keyed_records
    (tmp_path / "alpha.json").write_text(
        '{"player_key":"alpha","name":"A","followers":3,"country":"NL",'
        '"fetched_at":"2023-05-01 10:00:00"}')
    (tmp_path / "beta.json").write_text('{"player_key":"beta","name":null,"followers":1}')
    keys = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "key string")
    responses = fetch_keyed_records(keys, f"{tmp_path}/{{key}}.json")
    status = {r.record_key: r.status for r in responses.collect()}
    assert status == {"alpha": "ok", "beta": "ok", "gamma": "not_found"}
    players = latest_profiles(profiles_from_responses(responses))
    got = {r.player_key: (r.name, r.followers) for r in players.collect()}
    assert got == {"alpha": ("A", 3), "beta": (None, 1)}
