"""Learned jobs: held-out quality, output shape, and fixed-point checks of the clustering."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyspark.plans import models


def _auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_medal_model_scores_later_games_with_auc_above_060(spark, sf001, odd, name):
    from tallyspark.sources.tables import read_table

    source = sf001 if name == "sf0.01" else odd
    scored = models.medal_probability_model(spark, source)
    labels = (
        models.entry_features(read_table(spark, source, "athlete_events"))
        .filter("year >= 2008")
        .select("athlete_id", "games", "event", "label")
    )
    joined = scored.toPandas()
    truth = labels.toPandas()
    assert len(joined) == len(truth)
    assert joined.p_medal.between(0, 1).all()
    # Same rows in the same order: scoring is a projection of the filtered entries.
    assert (joined.athlete_id.to_numpy() == truth.athlete_id.to_numpy()).all()
    assert _auc(joined.p_medal.to_numpy(), truth.label.to_numpy()) >= 0.60


def test_genre_model_learns_words_that_mark_genres(spark, scratch):
    # Made-up catalog rows for the test: each genre has its own marker word in the description.
    rows = []
    marks = {"Comedies": "laugh", "Dramas": "tears", "Thrillers": "chase"}
    for i in range(300):
        genre = list(marks)[i % 3]
        rows.append((f"s{i}", f"a {marks[genre]} story number {i} of the {marks[genre]}", genre, "2024-01-01 00:00:00"))
    df = spark.createDataFrame(rows, "show_id string, description string, listed_in string, updated_at string").selectExpr(
        "show_id", "'Movie' AS type", "show_id AS title", "CAST(NULL AS STRING) AS director", "CAST(NULL AS STRING) AS cast",
        "CAST(NULL AS STRING) AS country", "CAST(NULL AS STRING) AS date_added", "2000 AS release_year", "'R' AS rating",
        "'90 min' AS duration", "listed_in", "description", "CAST(updated_at AS TIMESTAMP) AS updated_at",
    )
    df.write.parquet(f"{scratch}/titles.parquet")
    out = models.genre_from_description(spark, scratch).toPandas()
    assert len(out) == 300
    held = out[out.held_out]
    assert 20 <= len(held) <= 100
    hits = held.apply(lambda r: r.predicted[0] in list(r.actual), axis=1).mean()
    assert hits > 0.95
    assert all(list(p) == sorted(p, reverse=True) for p in out.probabilities)


def test_genre_model_on_catalog_shape(spark, sf001):
    out = models.genre_from_description(spark, sf001)
    assert out.columns == ["show_id", "predicted", "probabilities", "actual", "held_out"]
    pdf = out.toPandas()
    assert pdf.show_id.is_unique
    assert (pdf.predicted.map(len) == 3).all()


def test_body_clusters_are_a_lloyd_fixed_point(spark, sf001):
    out = models.body_type_clusters(spark, sf001).toPandas()
    assert not out.duplicated(["sport", "athlete_id"]).any()
    for sport, grp in out.groupby("sport"):
        assert grp.body_type.nunique() <= 3
        # Centres are the means of their members, and heights of centres are ordered by body type.
        centres = grp.groupby("body_type")[["center_height", "center_weight"]].first()
        means = grp.groupby("body_type")[["height", "weight"]].mean()
        assert np.allclose(centres.to_numpy(), means.to_numpy(), rtol=1e-3, atol=1e-3), sport
        assert centres.center_height.is_monotonic_increasing
