"""Evaluate the models on held-out data, recomputing every metric outside Spark."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from shelfroute.operators.running import CHUNK_ROWS_SETTING
from shelfroute.plans.loading.sql import CLEAN_FEEDS
from shelfroute.plans.models import TRAINING_CUTOFF
from shelfroute.plans.models.demand import forecast_stop_demand
from shelfroute.plans.models.late_returns import LatenessModel, late_return_risk
from shelfroute.plans.models.recommendations import (
    ANY_TASTE,
    get_top_unread_books,
    recommend_books,
)
from shelfroute.plans.models.topics import TopicModel, predict_book_topics
from shelfroute.plans.reports.sql import PERSONAL_READS
from shelfroute.sources.database import Database
from tests.support import (
    timestamp_at,
    book,
    copy,
    day,
    edition,
    loan,
    read_published,
    query,
    records,
    rows,
    settings,
    user,
    make_visit,
)


def read_quality_metrics(spark, output_dir):
    (metrics,) = records(read_published(spark, output_dir, "quality"))
    return metrics


def test_late_loans_get_higher_risk_scores(spark, sample_dir, output_dir):
    risks = {
        row[:3]: row[3] for row in rows(late_return_risk(spark, sample_dir, output_dir))
    }
    labels_sql = f"""
        SELECT signature, user_id, stopdate,
               (timezone('UTC', returned_at)::DATE > stopdate + 14) IS NOT FALSE
        FROM loans WHERE loan_type = 'L' AND stopdate >= '{TRAINING_CUTOFF}'"""
    was_late = {row[:3]: row[3] for row in rows(query(sample_dir, labels_sql))}
    assert risks.keys() == was_late.keys()
    assert all(0 < risk < 1 for risk in risks.values())

    due = [key for key in risks if key[2] < day(-14)]
    late, on_time = (
        [risks[key] for key in due if was_late[key] is flag] for flag in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in late for b in on_time)
        / len(late)
        / len(on_time)
    )
    assert auc > 0.7
    assert read_quality_metrics(spark, output_dir) == pytest.approx(
        {"n_loans": len(due), "area_under_roc": auc}, abs=1e-3
    )


def test_risk_has_no_label_leakage_and_saved_model_reproduces_scores(
    spark, library, output_dir
):
    history = [loan(f"C{n}", "SLOW", day(-300)) for n in range(5)]
    history += [
        loan(f"C{n}", "FAST", day(-300), returned_at=timestamp_at(-286, 23))
        for n in range(9)
    ]
    held_out = [loan(user_id=user_id) for user_id in ("FAST", "NEW", "?")]
    held_out += [loan(user_id="SLOW", returned_at=timestamp_at(1))]
    data_dir = library(
        loans=history + held_out, users=map(user, ["SLOW", "FAST", "NEW"])
    )
    risks = dict(rows(late_return_risk(spark, data_dir, output_dir), "user_id", "risk"))
    assert risks["FAST"] < risks["NEW"] < risks["?"] < risks["SLOW"]

    db = Database(spark, data_dir)
    rescored_df = LatenessModel.load(spark, output_dir).score(
        db["loans"].select("user_id"), db["users"]
    )
    assert dict(rows(rescored_df)) == risks


def test_risk_defaults_to_half_without_training_data(spark, library):
    assert rows(late_return_risk(spark, library(loans=[loan()])), "risk") == [(0.5,)]


def test_topic_accuracy_beats_baseline(spark, sample_dir, output_dir):
    predictions = {
        row[:2]: row[2:]
        for row in rows(predict_book_topics(spark, sample_dir, output_dir))
    }
    labels_sql = """
        SELECT title, author, topic FROM books
        WHERE content_notes IS NOT NULL AND (topic IS NULL OR pub_date >= 2020)"""
    topics = {row[:2]: row[2] for row in rows(query(sample_dir, labels_sql))}
    assert predictions.keys() == topics.keys()
    assert all(0 < confidence <= 1 for _, confidence in predictions.values())
    accuracy = mean(
        predictions[key][0] == topic for key, topic in topics.items() if topic
    )
    metrics = read_quality_metrics(spark, output_dir)
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy > metrics["baseline_accuracy"] + 0.5


def test_topic_prediction_uses_full_text_without_label_leakage(
    spark, library, output_dir
):
    data_dir = library(
        books=[
            book("1", topic="sea", content_notes="waves salt"),
            book("2", topic="sea", content_notes="salt", pub_date=2019),
            book("3", topic="land", content_notes="hay"),
            book(
                "long",
                topic="sea",
                content_notes="zzz " * 5000 + "Hay, HAY!",
                pub_date=2020,
            ),
            book("wordless", content_notes="?!"),
        ]
    )
    predictions = rows(
        predict_book_topics(spark, data_dir, output_dir), "title", "predicted_topic"
    )
    assert predictions == [("long", "land"), ("wordless", "sea")]
    unseen_df = spark.createDataFrame([book("new", content_notes="hay hay hay")])
    assert rows(
        TopicModel.load(spark, output_dir).predict(unseen_df), "predicted_topic"
    ) == [("land",)]


def test_token_contributes_to_any_number_of_topics(spark, library):
    notes = {"sea": "sea salt", "farm": "hay barn"}
    labeled_books = [
        book(f"{kind}{n}", topic=f"{kind}{n}", content_notes=notes[kind])
        for kind in notes
        for n in range(60)
    ]
    data_dir = library(
        books=[
            *labeled_books,
            *(book(kind, content_notes=notes[kind]) for kind in notes),
        ]
    )
    # Each of the two tokens doubles the odds of 60 topics and leaves the other 60 unchanged.
    for title, _, topic, confidence in rows(predict_book_topics(spark, data_dir)):
        assert topic.startswith(title)
        assert confidence == pytest.approx(4 / (60 * 4 + 60))


def test_predicted_topic_is_null_without_training_data(spark, library):
    data_dir = library(books=[book(content_notes="waves")])
    assert rows(predict_book_topics(spark, data_dir)) == [("Tides", "Ann", None, None)]


def test_forecast_halves_mae_of_global_mean_baseline(spark, sample_dir, output_dir):
    forecast_df = forecast_stop_demand(spark, sample_dir, output_dir)
    forecast = {row[:3]: row[3] for row in rows(forecast_df)}
    demand_sql = f"""
        WITH {CLEAN_FEEDS} SELECT town, province, stopdate, count(*) FILTER (loan_type = 'L')
        FROM visits LEFT JOIN loans USING (town, province, stopdate) GROUP BY ALL"""
    demand = {row[:3]: row[3] for row in rows(query(sample_dir, demand_sql))}
    assert forecast.keys() == {key for key in demand if key[2] >= TRAINING_CUTOFF}

    global_mean = mean(n for key, n in demand.items() if key[2] < TRAINING_CUTOFF)
    held_out = [key for key in forecast if key[2] < day(-14)]
    mae = mean(abs(demand[key] - forecast[key]) for key in held_out)
    baseline_mae = mean(abs(demand[key] - global_mean) for key in held_out)
    assert mae < baseline_mae / 2
    assert read_quality_metrics(spark, output_dir) == pytest.approx(
        {
            "n_visits": len(held_out),
            "mean_absolute_error": mae,
            "baseline_error": baseline_mae,
        }
    )


@pytest.mark.parametrize("n_past_loans", [0, 3])
def test_forecast_for_unseen_town_falls_back_to_global_mean(
    spark, library, n_past_loans
):
    data_dir = library(
        raw_busstops=[make_visit(town="Nova"), *[make_visit(day(-300))] * n_past_loans],
        loans=[
            loan(town="Nova"),
            *(loan(f"C{n}", stopdate=day(-300)) for n in range(n_past_loans)),
        ],
    )
    assert rows(forecast_stop_demand(spark, data_dir)) == [
        ("Nova", "Norte", day(), n_past_loans)
    ]


def check_suggestions(spark, data_dir, output_dir):
    """Assert recommendations are complete, unread and sorted. Return (hits, baseline_hits)."""
    train_reads = defaultdict(set)
    test_reads = defaultdict(set)
    popularity = Counter()
    for user_id, stopdate, *book_key in rows(query(data_dir, PERSONAL_READS)):
        (train_reads if stopdate < TRAINING_CUTOFF else test_reads)[user_id].add(
            tuple(book_key)
        )
        popularity.update([tuple(book_key)] * (stopdate < TRAINING_CUTOFF))
    ranking = sorted(popularity, key=lambda book_key: (-popularity[book_key], book_key))
    recommendations = defaultdict(list)
    for user_id, rank, title, author, score in rows(
        recommend_books(spark, data_dir, output_dir)
    ):
        recommendations[user_id].append((rank, (title, author), score))

    hits = baseline_hits = 0
    assert recommendations.keys() <= train_reads.keys()
    for user_id, read_books in train_reads.items():
        unread = [candidate for candidate in ranking if candidate not in read_books]
        ranks, books, scores = (
            zip(*recommendations[user_id]) if unread else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(unread)) + 1))
        assert len(set(books) & set(unread)) == len(books)
        assert list(scores) == sorted(scores, reverse=True)
        hits += bool(test_reads[user_id] & set(books))
        baseline_hits += bool(test_reads[user_id] & set(unread[:10]))
    expected_metrics = {
        "n_users": len(train_reads),
        "n_hits": hits,
        "n_baseline_hits": baseline_hits,
    }
    assert read_quality_metrics(spark, output_dir) == expected_metrics
    return hits, baseline_hits


def test_recommendations_beat_popularity_regardless_of_chunk_size(
    spark, sample_dir, output_dir
):
    hits, baseline_hits = check_suggestions(spark, sample_dir, output_dir)
    assert hits > 1.5 * baseline_hits
    with settings(spark, {CHUNK_ROWS_SETTING: "20"}):
        chunked_df = recommend_books(spark, sample_dir)
    assert rows(chunked_df) == rows(read_published(spark, output_dir, "suggestions"))


def test_recommendations_with_few_unread_books(spark, crowded_dir, output_dir):
    check_suggestions(spark, crowded_dir, output_dir)


def test_small_reader_clusters_get_cluster_specific_recommendations(spark, library):
    # The large cluster has all the popular books. Each user read all but one book in their cluster.
    clusters = {"A": (40, 20), "B": (4, 4), "C": (4, 4)}
    reads = [
        (f"{cluster}-{reader}", f"{cluster}{number}")
        for cluster, (n_readers, n_books) in clusters.items()
        for reader in range(n_readers)
        for number in range(n_books)
        if number != reader % n_books
    ]
    readers, titles = map(set, zip(*reads))
    data_dir = library(
        users=[user(reader) for reader in readers],
        editions=[edition(title, title) for title in titles],
        copies=[copy(title, title) for title in titles],
        loans=[loan(title, reader, day(-300)) for reader, title in reads],
    )
    personalized_df = recommend_books(spark, data_dir).filter(
        "score > 0 AND user_id NOT LIKE 'A%'"
    )
    assert rows(personalized_df, "user_id", "title") == [
        (f"{cluster}-{number}", f"{cluster}{number}")
        for cluster in "BC"
        for number in range(4)
    ]


def test_top_unread_books_match_exhaustive_search(spark):
    rng, books = random.Random(7), range(1, 121)
    books_by_user = {
        f"U{size}": rng.sample(books, size)
        for size in (1, 2, 9, 60, 110, 117, 119, 120)
    }
    ranked = {ANY_TASTE: [(0.0, target) for target in books]} | {
        source: sorted(
            (-rng.randrange(1, 5) / 4, target) for target in rng.sample(books, n_links)
        )
        for source in books
        for n_links in [rng.choice([0, 3, 100])]
    }
    links = [
        (source, target, abs(score), rank)
        for source, candidates in ranked.items()
        for rank, (score, target) in enumerate(candidates, 1)
    ]
    expected = []
    for user_id, read_books in books_by_user.items():
        scores = {}
        for score, target in sorted(
            link for taste in (*read_books, ANY_TASTE) for link in ranked[taste]
        ):
            scores.setdefault(target, abs(score))
        unread = [target for target in scores if target not in read_books][:3]
        expected += [
            (user_id, rank, target, scores[target])
            for rank, target in enumerate(unread, 1)
        ]

    reads = [
        (user_id, source)
        for user_id, read_books in books_by_user.items()
        for source in read_books
    ]
    actual_df = get_top_unread_books(
        spark.createDataFrame(reads, "user_id string, book long"),
        spark.createDataFrame(reads, "user_id string, taste long"),
        spark.createDataFrame(links, "taste long, book long, score double, place long"),
        n=3,
    )
    assert rows(actual_df, "user_id", "place", "book", "score") == sorted(expected)
