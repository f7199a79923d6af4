"""Test that models beat naive baselines on held-out movies without data leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinolake.learning import estimates, queries
from kinolake.learning.features import held_out
from kinolake.learning.genres import predict_genre
from kinolake.sources.catalogue import Catalogue
from tests.support import connect, write_inputs

MOVIES = "(FROM title_basics WHERE titletype = 'movie' AND isadult = 0)"
MOVIES_WITH_DOCUMENTS = f"SELECT tconst FROM {MOVIES} JOIN tmdb_raw ON imdb_id = tconst"


def error_ratio(y_true, y_pred, is_held_out):
    """Return the model's holdout RMSE divided by that of a training-mean baseline."""
    has_label = ~np.isnan(y_true)
    is_test = has_label & is_held_out
    baseline = y_true[has_label & ~is_held_out].mean()
    return np.linalg.norm((y_true - y_pred)[is_test]) / np.linalg.norm(
        (y_true - baseline)[is_test]
    )


def predictions(df):
    return dict(df.select("imdb_title_id", df.columns[-1]).collect())


def ids(folder, sql):
    return {tconst for (tconst,) in connect(folder).sql(sql).fetchall()}


def test_revenue_estimates_beat_mean_baseline(spark, sample_dir):
    pdf = queries.revenue_estimates(spark, sample_dir).toPandas()
    assert (pdf.held_out == pdf.imdb_title_id.str[-1].isin(["0", "1"])).all()
    assert error_ratio(np.log(pdf.revenue), pdf.log_estimate, pdf.held_out) < 0.75


def test_rating_forecast_beats_mean_baseline(spark, sample_dir):
    pdf = queries.rating_forecast(spark, sample_dir).toPandas()
    assert error_ratio(pdf.imdb_avg_rating, pdf.forecast, pdf.held_out) < 0.93


def test_genre_predictions_beat_majority_class_baseline(spark, sample_dir):
    relation = connect(sample_dir).sql(
        f"SELECT tconst, string_split(genres, ',') FROM {MOVIES}"
    )
    genres = dict(relation.fetchall())
    predicted = queries.genre_from_overview(spark, sample_dir).collect()
    rows = [
        (genres[movie], is_test, pred)
        for movie, is_test, pred in predicted
        if genres[movie]
    ]
    train_counts = Counter(
        genre for labels, is_test, _ in rows if not is_test for genre in labels
    )
    ((baseline, _),) = train_counts.most_common(1)
    gains = [
        (pred in labels) - (baseline in labels)
        for labels, is_test, pred in rows
        if is_test
    ]
    assert np.mean(gains) > 0.1


def test_held_out_revenues_do_not_affect_estimates(spark, awkward_dir):
    inputs = Catalogue(spark, awkward_dir)
    perturbed = F.when(held_out(), 7).otherwise(F.col("revenue"))
    original_preds, perturbed_preds = (
        predictions(
            estimates.estimate_revenue(inputs.movies(), inputs.ratings(), documents)
        )
        for documents in (
            inputs.documents(),
            inputs.documents().withColumn("revenue", perturbed),
        )
    )
    assert original_preds.keys() == ids(
        awkward_dir, f"{MOVIES_WITH_DOCUMENTS} WHERE budget > 0"
    )
    assert np.isfinite(list(original_preds.values())).all()
    assert perturbed_preds == pytest.approx(original_preds)


def test_held_out_ratings_and_votes_do_not_affect_forecasts(spark, awkward_dir):
    inputs = Catalogue(spark, awkward_dir)
    perturbed = {
        "imdb_avg_rating": F.when(held_out(), 2.0).otherwise(F.col("imdb_avg_rating")),
        "imdb_total_votes": F.lit(1),
    }
    original_preds, perturbed_preds = (
        predictions(
            estimates.forecast_rating(inputs.movies(), ratings, inputs.credits())
        )
        for ratings in (inputs.ratings(), inputs.ratings().withColumns(perturbed))
    )
    assert original_preds.keys() == ids(awkward_dir, f"SELECT tconst FROM {MOVIES}")
    assert all(1 <= forecast <= 10 for forecast in original_preds.values())
    assert perturbed_preds == pytest.approx(original_preds)


def test_held_out_genres_do_not_affect_predictions(spark, awkward_dir):
    inputs = Catalogue(spark, awkward_dir)
    perturbed = F.when(held_out(), "Secret").otherwise(F.col("genres"))
    original_preds, perturbed_preds = (
        predictions(predict_genre(movies, inputs.documents()))
        for movies in (inputs.movies(), inputs.movies().withColumn("genres", perturbed))
    )
    assert original_preds.keys() == ids(
        awkward_dir, f"{MOVIES_WITH_DOCUMENTS} WHERE overview <> ''"
    )
    assert None not in original_preds.values()
    assert perturbed_preds == original_preds


def test_genre_model_handles_many_classes_and_trains_on_all_overviews(spark, tmp_path):
    genres = {f"tt{n}": f"Genre{n // 10}" for n in range(800)}
    movies = [
        (key, "movie", "A", "A", 0, 2021, None, 90, genre)
        for key, genre in genres.items()
    ]
    documents = [
        {"imdb_id": tconst, "overview": overview}
        for tconst, genre in genres.items()
        for overview in (f"of {genre}", "the longest overview says nothing")
    ]
    folder = write_inputs(tmp_path, title_basics=movies, tmdb_raw=documents)
    assert predictions(queries.genre_from_overview(spark, folder)) == genres


@pytest.mark.parametrize(
    ("tconst", "expected"),
    [("tt10", [None, None, None]), ("tt12", [np.log(9), 6.5, "Drama"])],
)
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, tconst, expected
):
    folder = write_inputs(
        tmp_path,
        title_basics=[(tconst, "movie", "A", "A", 0, 2021, None, 90, "Drama")],
        title_ratings=[(tconst, 6.5, 10)],
        tmdb_raw=[{"imdb_id": tconst, "budget": 3, "revenue": 9, "overview": "..."}],
    )
    models = (
        queries.revenue_estimates,
        queries.rating_forecast,
        queries.genre_from_overview,
    )
    actual = [predictions(model(spark, folder))[tconst] for model in models]
    assert actual == pytest.approx(expected)
    assert predictions(queries.movie_segments(spark, folder)) == {tconst: 0}


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_segments_converge_to_compact_clusters(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    features = connect(folder).sql(f"""
        SELECT tconst, [averagerating, startyear, ln(numvotes), ln(runtimeminutes)]
        FROM {MOVIES} JOIN title_ratings USING (tconst)
        WHERE averagerating + startyear IS NOT NULL AND numvotes > 0 AND runtimeminutes > 0
    """)
    features, preds = dict(features.fetchall()), predictions(
        queries.movie_segments(spark, folder)
    )
    assert preds.keys() == features.keys() and set(preds.values()) == set(range(8))

    points, labels = np.array([features[movie] for movie in preds]), np.array(
        list(preds.values())
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
