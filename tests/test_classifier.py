"""Tests for the classifier's scoring formula and shuffle volume."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_frame, shuffle_volume
from tidymill.operators import classifier

SCHEMA = "id int, features array<string>, category string"


def examples(num_rows: int, labels: int) -> list[tuple]:
    """Generate labelled rows, each with five common features and one rare feature."""
    rng = random.Random(0)
    common_features = [f"common{n}" for n in range(30)]
    return [
        (
            n,
            [*rng.sample(common_features, 5), f"rare{n // 2}"],
            f"label{rng.randrange(labels)}",
        )
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("broadcast_votes", [0, 50, 100_000])
def test_predictions_match_formula_for_any_broadcast_limit(
    spark, monkeypatch, broadcast_votes
):
    monkeypatch.setattr(classifier, "BROADCAST_VOTES", broadcast_votes)
    rows = examples(200, labels=5)
    train_rows = rows[::2]
    test_rows = [*rows, (-1, [], None), (-2, ["unseen"], None)]
    label_counts = Counter(label for *_, label in train_rows)
    pair_counts = Counter(
        (f, label) for _, features, label in train_rows for f in features
    )

    def score(features: list[str], label: str) -> int:
        prior = label_counts[label] / len(train_rows)
        weights = [
            math.log1p(pair_counts[f, label] / (prior * classifier.SMOOTHING))
            for f in features
        ]
        return sum(round(term * 1e6) for term in [math.log(prior), *weights])

    train_df = make_frame(spark, SCHEMA, train_rows)
    features = F.col("features")
    model = classifier.train_classifier(train_df, features, F.col("category"))
    expected = [
        (n, min((-score(x, y), y) for y in label_counts)[1]) for n, x, _ in test_rows
    ]
    assert_same_rows(
        model.predict(make_frame(spark, SCHEMA, test_rows), ["id"], features), expected
    )


def test_predict_avoids_shuffling_a_row_per_feature_label_pair(spark, as_if_large):
    df = make_frame(spark, SCHEMA, examples(2_000, labels=40))
    features = F.col("features")
    model = classifier.train_classifier(df, features, F.col("category"))
    volume = shuffle_volume(
        spark, lambda: model.predict(df, ["id"], features).collect()
    )
    assert 0 < volume["rows"] < 20 * 2_000
