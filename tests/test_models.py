"""Test that each model performs well on held-out data without leaking it into training."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roompulse.graph.adjacency import Adjacency
from roompulse.models.categories import _propagate_labels, infer_categories
from roompulse.models.classifier import fit_probability
from roompulse.models.forecast import forecast_last_day
from roompulse.models.links import score_new_links
from roompulse.models.returns import predict_returns
from roompulse.models.schedules import hour_profiles, segment_rooms
from roompulse.plans import clauses, models
from roompulse.sources import archive
from tests.brute_force import roc_auc
from tests.builders import make_df, make_friend, history, recrawls, room_docs
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.odd_archive import make_edge_case_tables, write_archive

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def large(data):
    return str(data / "sf0.1")


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


def assert_same_scores(left_df, right_df, *columns):
    left_rows, right_rows = (
        sorted(df.select(*columns).collect()) for df in (left_df, right_df)
    )
    assert [row[:-1] for row in left_rows] == [row[:-1] for row in right_rows]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], abs=1e-7
    )


def test_forecast_beats_previous_day_baseline(spark, large):
    baseline = run_sql(
        large,
        """SELECT cate, date_trunc('hour', crawled_at) + INTERVAL 1 DAY AS hour_start,
                  sum(hot)::DOUBLE AS repeated
           FROM heat_history WHERE hot >= 0 GROUP BY ALL""",
    ).df()
    pdf = (
        models.category_heat_forecast(spark, large)
        .toPandas()
        .merge(baseline, how="left")
    )

    def mean_abs_log_error(forecast):
        return np.abs(np.log1p(forecast) - np.log1p(pdf.actual_hot)).mean()

    assert mean_abs_log_error(pdf.forecast_hot) < 0.9 * mean_abs_log_error(
        pdf.repeated.fillna(0)
    )


def test_forecast_covers_known_categories_without_last_day_leakage(spark):
    train_rows = [
        ("a", None, 100 * (day + 1), 1, day * MINUTES_PER_DAY, 0) for day in range(3)
    ]
    train_rows += [
        ("", None, 0, None, 0, 0),
        ("negative", None, -1, 1, 0, 0),
        (None, None, 5, 1, 0, 0),
    ]
    new_cate_df, known_cate_df = (
        forecast_last_day(
            history(spark, train_rows + [(cate, None, 7, 1, 3 * MINUTES_PER_DAY, 0)])
        )
        for cate in ("new", "a")
    )

    assert_same_scores(new_cate_df, known_cate_df, "cate", "hour_start", "forecast_hot")
    aggregations = F.count("*"), F.sum("actual_hot"), F.min("forecast_hot")
    per_category_df = known_cate_df.groupBy("cate").agg(*aggregations)
    assert_same_rows(per_category_df, [("a", 24, 7, 0.0), ("", 24, 0, 0.0)])


def test_return_probabilities_are_discriminative_and_calibrated(spark, large):
    pdf = models.room_return_prediction(spark, large).toPandas()
    assert roc_auc(pdf.probability, pdf.returned) > 0.72
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.05)


def test_return_probabilities_have_no_last_day_leakage(spark):
    rng = random.Random(1)
    live_probs = {
        (rid, day): rid / 60 + 0.2 for rid in range(-5, 60) for day in range(5)
    }
    live_room_days = {
        room_day for room_day, prob in live_probs.items() if rng.random() < prob
    }
    train_rows = [
        (None, None, None, rid, day * MINUTES_PER_DAY, 0) for rid, day in live_room_days
    ] * 2
    even_df, odd_df = (
        predict_returns(
            history(
                spark,
                train_rows
                + [("a", "x", 1, rid, 5 * MINUTES_PER_DAY, 0) for rid in returning_ids],
            )
        )
        for returning_ids in (range(0, 70, 2), range(1, 70, 2))
    )

    assert_same_scores(even_df, odd_df, "rid", "probability")
    room_ids = [rid for rid, _ in live_room_days]
    expected = [
        (rid, room_ids.count(rid), rid in range(0, 70, 2)) for rid in set(room_ids)
    ]
    assert_same_rows(even_df.drop("probability"), expected)


def test_return_probability_defaults_to_half_without_training_data(spark):
    crawl_minutes = {1: 0, 2: MINUTES_PER_DAY, 3: None}
    df = history(
        spark, [("a", "x", 1, rid, minute, 0) for rid, minute in crawl_minutes.items()]
    )
    assert_same_rows(predict_returns(df), [(1, 1, False, 0.5)])


def test_predict_returns_respects_training_window(spark):
    room_days = [(rid, day) for rid in range(30) for day in range(7)] + [(0, 10)]
    df = history(
        spark, [("a", "x", 1, rid, day * MINUTES_PER_DAY, 0) for rid, day in room_days]
    )
    three_day_prob, ten_day_prob = (
        predict_returns(df, days).first().probability for days in (3, 10)
    )
    assert three_day_prob == pytest.approx(1 / (3 * 30 + 2))
    assert ten_day_prob != pytest.approx(three_day_prob)


def test_classifier_detects_feature_differences_below_one_tenth(spark):
    train_df = spark.range(20_000).selectExpr(
        "id % 2 * 0.04D AS x", "id % 2 = 1 AS outcome"
    )
    probability = fit_probability(train_df, ["x"], "outcome")
    scores = dict(train_df.select("outcome", probability).distinct().collect())
    assert scores[False] < 0.4 and scores[True] > 0.6


def test_segments_are_compact_and_rooms_are_assigned_to_nearest_centroid(spark, large):
    profiles_df = hour_profiles(archive.heat_history(spark, large)).select(
        "rid", "profile"
    )
    pdf = (
        models.room_schedule_clusters(spark, large).join(profiles_df, "rid").toPandas()
    )
    points = np.array(list(pdf.profile))
    labels = pdf.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.99
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() < 0.65 * total_sum_of_squares


def test_equal_profiles_share_segment_and_ties_resolve_to_earlier_hour(spark):
    crawl_minutes = {
        1: [0, 60, 60, 60],
        -2: [1, 61],
        3: [600, 601, 0],
        None: [0],
        4: [None],
    }
    df = history(
        spark,
        [
            ("a", "x", 1, rid, minute, 0)
            for rid in crawl_minutes
            for minute in crawl_minutes[rid]
        ],
    )
    actual = {row.rid: row for row in segment_rooms(df).collect()}

    assert {rid: row.peak_hour for rid, row in actual.items()} == {1: 2, -2: 2, 3: 12}
    assert actual[1].segment == actual[-2].segment != actual[3].segment


def test_category_inference_accuracy_on_held_out_rooms(spark, data):
    pdf = models.room_category_from_friends(spark, str(data / "sf0.01")).toPandas()
    held_out_pdf = pdf[pdf.held_out & pdf.known_cate.notna()]
    assert (held_out_pdf.predicted_cate == held_out_pdf.known_cate).mean() > 0.35


def test_low_weight_labels_are_propagated(spark):
    edges_df = make_df(
        spark,
        [(1, 3, 99), (2, 3, 1), (3, 4, 1)],
        "src bigint, dst bigint, weight bigint",
    )
    seeds_df = make_df(spark, [(1, "loud"), (2, "faint")], "id bigint, cate string")
    with Adjacency(edges_df) as adjacency:
        scores_df = _propagate_labels(adjacency, seeds_df).where("id = 4")
        assert_same_rows(scores_df, [(4, "loud", 990_000), (4, "faint", 10_000)])


def test_held_out_categories_are_not_propagated(spark):
    docs_df = room_docs(
        spark,
        [(5, [make_friend(1), None]), (10, [make_friend(-15)]), (7, [make_friend(7)])],
    )
    categories = {
        1: "near",
        2: "common",
        3: "common",
        5: "hidden",
        10: "hidden",
        -15: "hidden",
    }
    history_df = history(
        spark, [(cate, None, None, rid, None, 0) for rid, cate in categories.items()]
    )

    assert_same_rows(
        infer_categories(docs_df, history_df),
        [
            (1, "near", False, "near"),
            (5, "hidden", True, "near"),
            (10, "hidden", True, "common"),
            (-15, "hidden", True, "common"),
        ],
    )


def test_link_prediction_auc_on_held_out_rooms(spark, large):
    held_out_df = models.friend_link_prediction(spark, large).where(
        "held_out AND added IS NOT NULL"
    )
    held_out_pdf = held_out_df.toPandas()
    assert roc_auc(held_out_pdf.score, held_out_pdf.added) > 0.74


def test_all_two_hop_candidates_are_scored_without_held_out_recrawls(
    salting_spark, odd
):
    docs_df = archive.room_docs(salting_spark, odd)
    recrawls_df = archive.room_recrawls(salting_spark, odd)
    scores_df = score_new_links(docs_df, recrawls_df)
    candidates_sql = f"""
        WITH {clauses.ENTRIES},
        pairs(own, other) AS (
            SELECT one.rid, two.friend_rid
            FROM links AS one JOIN links AS two ON two.rid = one.friend_rid
            WHERE one.rid <> two.friend_rid EXCEPT FROM links)
        SELECT own, other,
               (SELECT bool_or(list_contains([f.rid FOR f IN anchor_friends], other) IS TRUE)
                FROM room_recrawls WHERE rid = own),
               own % 5 = 0
        FROM pairs"""

    assert_same_rows(scores_df.drop("score"), run_sql(odd, candidates_sql).fetchall())
    assert scores_df.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    train_only_scores_df = score_new_links(docs_df, recrawls_df.where("rid % 5 <> 0"))
    assert_same_scores(scores_df, train_only_scores_df, "rid", "candidate_rid", "score")


def test_links_are_scored_without_recrawls(spark):
    docs_df = room_docs(
        spark, [(1, [make_friend(2)]), (2, [make_friend(3), make_friend(1)])]
    )
    assert_same_rows(
        score_new_links(docs_df, recrawls(spark, [])), [(1, 3, None, False, 0.5)]
    )


def test_label_scores_are_shuffled_as_whole_vectors(spark):
    edges_df = make_df(
        spark, [(1, 2, 50), (2, 1, 50)], "src bigint, dst bigint, weight bigint"
    )
    seeds_df = make_df(spark, [(1, "a"), (2, "a"), (3, "b")], "id bigint, cate string")
    with Adjacency(edges_df) as adjacency:
        scores_df = _propagate_labels(adjacency, seeds_df)
        assert not re.search(
            r"hashpartitioning\(id#\w+, [a-z_]", physical_plan(scores_df)
        )
        assert_same_rows(
            scores_df, [(1, "a", 1_500_000), (2, "a", 1_500_000), (3, "b", 500_000)]
        )
