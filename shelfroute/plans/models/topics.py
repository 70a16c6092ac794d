"""Naive Bayes classifier that predicts a book's topic from its content notes.

The model is a table of word-topic weights, so neither the vocabulary nor the list of topics has to
fit on one machine. Each topic's word frequencies are smoothed with the corpus frequencies. A word
that never occurs in a topic then has a weight of exactly zero, which keeps the table sparse.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from shelfroute.operators.joins import lookup
from shelfroute.plans.catalog import BOOK_KEY
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import publishing
from shelfroute.sources.scratch import materialize

RECENT_FROM_YEAR = 2020
# Weight of a topic's word frequencies relative to the corpus frequencies.
TOPIC_BLEND = 0.5


class TopicModel(NamedTuple):
    word_weights: DataFrame
    topic_shares: DataFrame

    @classmethod
    def fit(cls, books: DataFrame) -> TopicModel:
        """Fit the model on books that have both ``content_notes`` and a ``topic``."""
        word_counts = materialize(
            books.select("topic", _words()).groupBy("word", "topic").count()
        )

        def sum_counts(name: str, *key: str) -> DataFrame:
            return word_counts.groupBy(*key).agg(F.sum("count").alias(name))

        share_of_word = col("count") / col("word_uses")
        lift = share_of_word * sum_counts("all_uses").scalar() / col("topic_uses")
        word_weights = (
            lookup(word_counts, sum_counts("word_uses", "word"), "word")
            .transform(lookup, sum_counts("topic_uses", "topic"), "topic")
            .select("word", "topic", log1p(TOPIC_BLEND * lift).alias("weight"))
        )
        prior = col("count") / books.agg(count("*")).scalar()
        topic_shares = (
            books.groupBy("topic").count().select("topic", prior.alias("share"))
        )
        return cls(word_weights, topic_shares)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> TopicModel:
        """Load the latest model published to ``output_dir`` by :func:`predict_book_topics`."""
        return cls(*map(Database(spark, output_dir).read, cls._fields))

    def commonest(self) -> Column:
        """Return the ``share`` and ``topic`` of the most frequent topic in the training set."""
        return self.topic_shares.agg(F.max(struct("share", "topic"))).scalar()

    def predict(self, books: DataFrame) -> DataFrame:
        """Return ``predicted_topic`` and ``confidence`` per book, using only ``content_notes``.

        A topic that shares no words with a book still has its prior probability. Of these, only the
        most frequent topic can be predicted; the others only lower the confidence.
        """
        default_topic = self.commonest()["topic"].alias("topic")
        scores = (
            lookup(
                books.select(*BOOK_KEY, _words()), self.word_weights, "word", "inner"
            )
            .drop("word")
            .unionByName(
                books.select(*BOOK_KEY, default_topic, lit(0.0).alias("weight"))
            )
            .groupBy(*BOOK_KEY, "topic")
            .agg(F.sum("weight").alias("evidence"))
            .transform(lookup, self.topic_shares, "topic")
            .withColumn("score", col("evidence") + log("share"))
        )
        best_scores = scores.groupBy(*BOOK_KEY).agg(
            F.max(struct("score", "topic")).alias("best")
        )
        scored_odds = F.sum(exp(col("score") - col("best.score")))
        unscored_odds = (1 - F.sum("share")) * exp(-F.max("best.score"))
        confidence = 1 / (scored_odds + greatest(unscored_odds, lit(0.0)))
        return (
            lookup(scores, best_scores, BOOK_KEY)
            .groupBy(*BOOK_KEY, col("best.topic").alias("predicted_topic"))
            .agg(confidence.alias("confidence"))
        )


def predict_book_topics(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    recent_from: int = RECENT_FROM_YEAR,
) -> DataFrame:
    """Train on older labelled books and predict topics for recent or unlabelled books.

    Publishes the model, ``predicted_topics``, and ``quality`` metrics for the labelled scored books.
    """
    books = Database(spark, data_dir)["books"].dropna(subset="content_notes")
    is_older = col("pub_date").isNull() | (col("pub_date") < recent_from)
    is_training = col("topic").isNotNull() & is_older
    books_to_score = books.filter(~is_training)

    def accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("topic")).cast("int"))

    with publishing(spark, output_dir) as version:
        model = TopicModel(
            **version.write_all(TopicModel.fit(books.filter(is_training))._asdict())
        )
        predictions = version.write(
            "predicted_topics", model.predict(books_to_score.drop("topic"))
        )
        metrics = (
            predictions.join(books_to_score.dropna(subset="topic"), BOOK_KEY)
            .withColumn("commonest", model.commonest()["topic"])
            .agg(
                count("*").alias("n_books"),
                accuracy("predicted_topic").alias("accuracy"),
                accuracy("commonest").alias("baseline_accuracy"),
            )
        )
        version.write("quality", metrics)
    return predictions


def _words() -> Column:
    words = regexp_extract_all(lower("content_notes"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(words).alias("word")
